"""How results came about over time: restated values, series of failed quarters, documents without a quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpilake.functions import nfc, period_sort_key, record_checksum, source_basename
from kpilake.operators.batches import consumed_batches
from kpilake.operators.marts import filter_evaluated
from kpilake.schema import FAIL, KEY, SILVER_COLUMNS, UNKNOWN_PERIOD

RESULT = ["target_text", "actual_text", "status"]
# q, quy or quý, a quarter, perhaps nam or năm, and a year, parted by nothing or by spaces, '_', '-' or '.'.
FILE_NAME_QUARTER = r"(?iu)(?<![\p{L}\p{Nd}])q(?:u[yý])?[\s_.-]*([1-4])[\s_.-]*(?:n[aă]m[\s_.-]*)?([0-9]{4})(?!\p{Nd})"


def restatements(bronze: DataFrame) -> DataFrame:
    """Submissions whose target, achieved value or status differs from the KPI's submission just before.

    A document may list a KPI twice; its batch then counts with the row that deduplication keeps. The window
    sorts one row per batch, after rows of equal batch are aggregated.
    """
    values = F.struct("source_path", *RESULT, "actual_value")
    submissions = (
        bronze.where(F.col("period") != UNKNOWN_PERIOD)
        .groupBy(*KEY, "batch_id")
        .agg(F.max_by(values, F.struct("source_path", -F.col("row_pos"))).alias("now"))
    )
    by_batch = Window.partitionBy(*KEY).orderBy("batch_id")
    pairs = submissions.select(
        "*", F.lag("now").over(by_batch).alias("before"), F.lag("batch_id").over(by_batch).alias("prev_batch_id")
    )
    same = F.struct(*[F.col(f"now.{c}") for c in RESULT]).eqNullSafe(F.struct(*[F.col(f"before.{c}") for c in RESULT]))
    texts = [F.col(f"{side}.{c}").alias(f"{prefix}{c}") for c in RESULT for side, prefix in (("before", "prev_"), ("now", ""))]
    return pairs.where(F.col("prev_batch_id").isNotNull() & ~same).select(
        *KEY, "batch_id", "prev_batch_id", "now.source_path", *texts,
        (F.col("now.actual_value") - F.col("before.actual_value")).alias("value_change"),
    )


def failure_streaks(silver: DataFrame) -> DataFrame:
    """Unbroken series of failed quarters per KPI, with the last cause and action and the result that ended it.

    Quarters that were not due or have no row do not end a series.
    """
    in_time = Window.partitionBy("kpi_code").orderBy(F.col("sk").asc_nulls_first(), "period")
    failed = F.col("status") == FAIL
    rows = filter_evaluated(silver).withColumn("sk", period_sort_key("period")).select(
        "kpi_code", "unit_code", "period", "status", "cause", "corrective_action",
        F.row_number().over(in_time).alias("place"),
        F.count_if(~failed).over(in_time).alias("passed_before"),
        F.lead("period").over(in_time).alias("next_period"),
        F.lead("status").over(in_time).alias("next_status"),
    )
    last = F.struct("unit_code", "period", "cause", "corrective_action", "next_period", "next_status")
    streaks = rows.where(failed).groupBy("kpi_code", "passed_before").agg(
        F.min_by("period", "place").alias("first_period"),
        F.max_by(last, "place").alias("last"),
        F.count(F.lit(1)).alias("failed_periods"),
    )
    return streaks.select(
        "kpi_code", "last.unit_code", "first_period", F.col("last.period").alias("last_period"), "failed_periods",
        "last.cause", "last.corrective_action", "last.next_period", "last.next_status",
    )


def stated_quarter(file_name: Column) -> Column:
    """The first quarter that a file name in NFC states, as Qn/yyyy; NULL if there is none."""
    quarter, year = (F.regexp_extract(file_name, FILE_NAME_QUARTER, i) for i in (1, 2))
    return F.when(year != "", F.concat(F.lit("Q"), quarter, F.lit("/"), year))


def with_stated_periods(bronze: DataFrame) -> DataFrame:
    """Bronze rows of unknown period with the quarter that their file's name states, and the checksum that goes with it.

    ``repaired`` marks them. Rows whose file names none keep the unknown period.
    """
    stated = F.when(F.col("period") == UNKNOWN_PERIOD, stated_quarter(F.col("file_name")))
    named = bronze.withColumn("file_name", nfc(source_basename("source_path"))).withColumn("stated", stated)
    repaired = named.withColumn("period", F.coalesce("stated", "period")).withColumn("repaired", F.col("stated").isNotNull())
    parts = ["source_path", "kpi_code", "period", "frequency", "target_text", "actual_text", "status"]
    checksum = F.when(F.col("repaired"), record_checksum(*parts)).otherwise(F.col("checksum"))
    return repaired.withColumn("checksum", checksum).select(*bronze.columns, "repaired")


def results_taken_back(undone: DataFrame, silver: DataFrame) -> DataFrame:
    """KPI results of ``undone`` that ``silver`` lacks (WITHDRAWN) or has with other values (RESTORED)."""
    values = [c for c in SILVER_COLUMNS[:-2] if c not in KEY]
    shown = ["source_file", "status", "actual_text", "actual_value"]
    before = undone.select(*KEY, F.struct(*values).alias("undone"))
    both = before.join(silver.select(*KEY, F.struct(*values).alias("now")), KEY, "left")
    return both.where(~F.col("undone").eqNullSafe(F.col("now"))).select(
        *KEY, F.when(F.col("now").isNull(), "WITHDRAWN").otherwise("RESTORED").alias("change"),
        *[F.col(f"undone.{c}").alias(f"undone_{c}") for c in shown], *[F.col(f"now.{c}").alias(c) for c in shown],
    )


def missing_period_proposals(bronze: DataFrame, silver: DataFrame, log: DataFrame) -> DataFrame:
    """The quarter that the file name states, for each document of a batch that has rows of unknown period.

    ``pending`` tells whether the batch blocks the next Silver run, ``overwrites`` how many KPIs Silver
    already has for the proposed quarter.
    """
    document = ["batch_id", "source_path"]
    codes = bronze.where(F.col("period") == UNKNOWN_PERIOD).groupBy(*document, "kpi_code").agg(F.count(F.lit(1)).alias("n"))
    name = nfc(source_basename("source_path"))
    codes = codes.withColumn("file_name", name).withColumn("proposed_period", stated_quarter(F.col("file_name")))
    held = silver.select("kpi_code", F.col("period").alias("proposed_period"), F.lit(1).alias("held")).distinct()
    documents = codes.join(held, ["kpi_code", "proposed_period"], "left").groupBy(*document, "proposed_period").agg(
        F.sum("n").alias("rows"), F.count("held").alias("overwrites")
    )
    consumed = consumed_batches(log).withColumn("consumed", F.lit(True))
    return documents.join(consumed, "batch_id", "left").select(
        *document, F.col("consumed").isNull().alias("pending"), "rows", "proposed_period", "overwrites"
    )
