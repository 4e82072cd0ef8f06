"""Ingest bookkeeping: which staged files still need work, run summaries, and replies to Bronze.

The ledger holds one row per document attempt (source_path, modification_time, length, batch_id,
outcome, row_count, attempts, error). A file version counts as ingested once the ledger holds a
SUCCESS for exactly that path, time and length; every other file stays pending, so a changed file
is picked up again and a failed one is retried by the next run.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kpilake.operators import extract as X
from kpilake.operators.records import records_to_bronze
from kpilake.schema import BRONZE_SCHEMA
from kpilake.session import work_dir
from kpilake.sources.tables import read_written

VERSION = X.FILE_VERSION
DOCUMENT = ["batch_id", "source_path"]
LEDGER_COLUMNS = [
    "source_path",
    "modification_time",
    "length",
    "batch_id",
    "outcome",
    "row_count",
    "attempts",
    "error",
]


class IngestError(RuntimeError):
    """A run whose documents all failed: nothing could be read from any of them."""


class BronzeBatch(NamedTuple):
    """Bronze rows of a run and the per-document outcome list that goes to the ledger.

    ``outcomes_of`` gives the same list from Bronze rows that are stored already, if the list is taken from them.
    """

    bronze: DataFrame
    outcomes: DataFrame
    outcomes_of: Callable[[DataFrame], DataFrame] | None = None


def ingested_versions(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("outcome") == "SUCCESS").select(
        F.col("source_path").alias("path"), "modification_time", "length"
    )


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Staged files, all columns, whose current version has no SUCCESS in the ledger (anti-join)."""
    return files.join(ingested_versions(ledger), on=VERSION, how="left_anti")


def pending_documents(files: DataFrame, ledger: DataFrame) -> DataFrame:
    return pending_files(files.select(*VERSION), ledger)


def ingest_run_summary(ledger: DataFrame) -> DataFrame:
    """Per batch_id: distinct documents, rows per outcome, rows produced and whether the run failed."""

    def outcome_rows(name: str) -> F.Column:
        return F.count(F.when(F.col("outcome") == name, F.lit(1))).cast("long")

    summary = ledger.groupBy("batch_id").agg(
        F.countDistinct("source_path").cast("long").alias("documents"),
        outcome_rows("SUCCESS").alias("succeeded"),
        outcome_rows("FAILED").alias("failed"),
        outcome_rows("UNSUPPORTED").alias("unsupported"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("rows"),
    )
    return summary.withColumn(
        "run_failed", (F.col("succeeded") == 0) & (F.col("failed") > 0)
    ).withColumn("batch_id", F.col("batch_id").cast("long"))


def next_batch_id(*tables: DataFrame) -> int:
    """One more than the newest batch in the given tables (ledger, Bronze), 1 if they are empty.

    Deduplication keeps the newest batch's row, so a new batch must be newer than every batch in Bronze too.
    """
    newest = [t.agg(F.max("batch_id")).first()[0] for t in tables]
    return max((int(n) for n in newest if n is not None), default=0) + 1


def _kept_rows(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(*DOCUMENT).agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def documents_to_bronze(
    files: DataFrame,
    ledger: DataFrame,
    batch_id: int,
    extractor_factory=None,
    answers: DataFrame | None = None,
    **retry,
) -> BronzeBatch:
    """One Bronze batch from the staged files that are listed by the scan rules and still pending.

    ``answers`` holds replies that an extractor has given already; only files without one are extracted now.

    Replies are computed once and checkpointed to the session's checkpoint folder, so a model
    extractor is never called twice for a document even though both outputs read the replies.
    Unsupported files get outcome UNSUPPORTED; a supported file is SUCCESS when it yields at least
    one Bronze row and FAILED otherwise (with the extractor's error, or a note that no KPI row came).
    """
    pending = pending_files(X.listed_files(files), ledger).withColumn("extension", X.extension("path"))
    supported = pending.filter(F.col("extension").isin(*X.SUPPORTED_EXTENSIONS))

    work_dir(supported.sparkSession)
    if answers is not None:
        known = X.answers_from_table(supported, answers)
        supported = supported.join(answers.select(*VERSION), VERSION, "left_anti")
    replies = X.extract_records(supported.drop("extension"), extractor_factory, **retry)
    if answers is not None:
        replies = replies.unionByName(known)
    replies = replies.withColumn("batch_id", F.lit(batch_id).cast("long")).checkpoint(eager=True)
    bronze = records_to_bronze(X.parse_records_json(replies))

    docs = pending.select(
        F.col("path").alias("source_path"), "modification_time", "length", "extension"
    )

    def outcomes_of(rows: DataFrame) -> DataFrame:
        return (
            docs.join(replies.drop("batch_id"), "source_path", "left")
            .join(_kept_rows(rows.where(F.col("batch_id") == batch_id)).drop("batch_id"), "source_path", "left")
            .select(
                "source_path",
                "modification_time",
                "length",
                F.lit(batch_id).cast("long").alias("batch_id"),
                F.when(~F.coalesce(F.col("extension").isin(*X.SUPPORTED_EXTENSIONS), F.lit(False)), "UNSUPPORTED")
                .when(F.col("row_count") > 0, "SUCCESS")
                .otherwise("FAILED")
                .alias("outcome"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
                F.when(F.col("row_count") > 0, F.lit(None).cast("string"))
                .when(F.col("extension").isin(*X.SUPPORTED_EXTENSIONS), F.coalesce("error", F.lit("no KPI rows in reply")))
                .otherwise(F.lit("unsupported file type"))
                .alias("error"),
            )
        )

    return BronzeBatch(bronze, outcomes_of(bronze), outcomes_of)


def extraction_results_to_bronze(results: DataFrame) -> BronzeBatch:
    """Bronze rows from stored replies, and the replies that yielded no row, listed as failed."""
    replies = X.unique_replies(results.select("batch_id", "source_path", "response", "error"))
    bronze = records_to_bronze(X.parse_records_json(replies))
    failed = (
        replies.select(F.col("batch_id").cast("long").alias("batch_id"), "source_path", "error")
        .join(_kept_rows(bronze), DOCUMENT, "left_anti")
        .select(
            *DOCUMENT,
            F.lit("FAILED").alias("outcome"),
            F.coalesce(F.col("error"), F.lit("no KPI rows in reply")).alias("error"),
        )
    )
    return BronzeBatch(bronze, failed)


def append_batch(batch: BronzeBatch, bronze_path: str, ledger_path: str) -> None:
    """Write a run's Bronze rows partitioned by batch_id and its outcomes to the ledger.

    Both writes replace only the run's own batch_id partition (dynamic overwrite), so re-running a
    run after a lost executor or a failed job leaves one copy, never two.

    The outcomes count the Bronze rows as they were written, so replies aren't parsed and deduplicated a second time. A run
    without rows replaces no partition; what an earlier attempt left there isn't counted.
    """
    counted = Observation()
    (
        batch.bronze.observe(counted, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(bronze_path)
    )
    outcomes = batch.outcomes
    if batch.outcomes_of and counted.get["rows"]:
        outcomes = batch.outcomes_of(read_written(outcomes.sparkSession, bronze_path, BRONZE_SCHEMA))
    (
        outcomes.select(*LEDGER_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(ledger_path)
    )
