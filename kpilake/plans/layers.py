"""One refresh of all layers: staged files to Bronze, Bronze to Silver, Silver to Gold.

The three runs go in order and the refresh stops at the first failure. Inputs are the tables of a
lake root; everything a run writes goes below an output folder, laid out so that nothing written is
ever rewritten:

- ``bronze/bronze_kpis/batch_id=<b>/`` and ``ingest_ledger/batch_id=<b>/``: the new batch and its
  per-document outcomes (a re-run of the same batch replaces only its own partition);
- ``silver/silver_kpis/run=<run_id>/period=<p>/``: the merged rows of the periods the run touched;
- ``silver/discarded/run=<run_id>/``: the Bronze rows that lost the dedup, when there are any;
- ``gold/<mart>/run=<run_id>/``: the four marts of the Gold run;
- ``publish_log/seq=<n>/``: one folder per log entry (stage, publish), appended, never changed;
- ``lineage/seq=<n>/``: the table-level lineage edges after each publish.

Silver and the marts are written once, under the run's id; the gates read what was written, and a run becomes
visible only through the log entry that publishes it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilake.functions import run_label
from kpilake.operators import batches as B
from kpilake.operators import catalog as C
from kpilake.operators import ingest as I
from kpilake.operators import marts as M
from kpilake.operators import quality as Q
from kpilake.operators import silver as S
from kpilake.plans.catalog import published_silver, read_log
from kpilake.plans.ingest import model_answers, staged_files
from kpilake.schema import (
    BRONZE_SCHEMA, DEFAULT_RUN_ID, DEFAULT_RUN_TS, MARTS, ORDERING, PUBLISH_LOG_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA,
)
from kpilake.session import work_dir
from kpilake.sources.tables import conform, read_bronze, read_silver_table, read_table, read_written

logger = logging.getLogger(__name__)

REPORT_SCHEMA = "step string, status string, run_id string, rows bigint, detail string"


def _ledger(spark: SparkSession, root: str, out: str) -> DataFrame:
    ledger = read_table(spark, root, "ingest_ledger")
    return ledger.unionByName(read_written(spark, f"{out}/ingest_ledger", ledger.schema))


def all_bronze(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The Bronze batches of ``root`` and those that jobs have written below ``out``."""
    return read_bronze(spark, root).unionByName(read_written(spark, f"{out}/bronze/bronze_kpis", BRONZE_SCHEMA))


def ingest_step(
    spark: SparkSession, root: str, out: str, files: DataFrame | None = None, batch_id: int | None = None,
    answers: DataFrame | None = None,
) -> tuple[str, int, str, int]:
    """(status, rows, detail, batch_id) of the Bronze run; FAILED when documents were pending but none gave a row."""
    files = files if files is not None else read_table(spark, root, "report_files")
    ledger = _ledger(spark, root, out)
    batch_id = batch_id if batch_id is not None else I.next_batch_id(ledger, all_bronze(spark, root, out))
    batch = I.documents_to_bronze(files, ledger, batch_id, answers=answers)
    I.append_batch(batch, f"{out}/bronze/bronze_kpis", f"{out}/ingest_ledger")
    written = read_written(spark, f"{out}/ingest_ledger", ledger.schema).where(F.col("batch_id") == batch_id)
    outcomes = written.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"), F.sum("row_count").alias("rows")).collect()
    if not outcomes:
        return "SKIPPED", 0, "no pending documents", batch_id
    counts, rows = {r.outcome: r.n for r in outcomes}, sum(r.rows for r in outcomes)
    detail = ", ".join(f"{k}={v}" for k, v in sorted(counts.items()))
    if rows == 0 and counts.get("FAILED", 0) > 0:
        return "FAILED", 0, f"every document failed ({detail})", batch_id
    return "SUCCESS", rows, detail, batch_id


def _publish(commit: DataFrame, root: str, out: str) -> None:
    """Append a publish to main and store the lineage edges that the log now implies.

    The edges only describe what was published, so failing to store them is logged and doesn't fail the run.
    """
    spark = commit.sparkSession
    seq = C.append_commit(commit, f"{out}/publish_log")
    try:
        edges = C.lineage_edges(read_log(spark, root, out))
        edges.coalesce(1).write.mode("errorifexists").parquet(f"{out}/lineage/seq={seq}")
    except Exception:
        logger.exception("lineage of commit %s was not stored", seq)


def write_counted(df: DataFrame, folder: str, *partition_by: str) -> int:
    """Write ``df`` to the new ``folder`` and return how many rows that were, counted on the way."""
    counted = Observation()
    df.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
    return counted.get["rows"]


def write_discards(
    pending: DataFrame, out: str, run_ts: datetime, run_id: str, winners: DataFrame | None = None
) -> DataFrame:
    """Write the pending rows that lose the dedup to the run's audit folder, if there are any, and read them back."""
    losers = S.dedup_discarded(pending, winners).select(
        *SILVER_COLUMNS[:-2], F.lit(run_ts).cast("timestamp").alias("ingested_at"), F.lit(run_id).alias("run_id"), *ORDERING
    )
    folder = f"{out}/silver/discarded/run={run_id}"
    if not losers.isEmpty():
        losers.write.mode("errorifexists").parquet(folder)
    return read_written(losers.sparkSession, folder, losers.schema)


def periods_of(df: DataFrame) -> DataFrame:
    """The periods in ``df``. They are quarters, each with a folder in Silver: few enough to broadcast, however many rows there are."""
    return F.broadcast(df.select("period").distinct())


def stage_silver(
    spark: SparkSession, root: str, out: str, winners: DataFrame, run_ts: datetime, run_id: str
) -> tuple[int, DataFrame]:
    """Write the periods that a run touches under its id, hidden from main: the rows written and the merged Silver.

    ``winners`` holds one Bronze row per (kpi_code, period). It is read twice, so it should be checkpointed.
    """
    log, silver = read_log(spark, root, out), current_silver(spark, root, out)
    staged = S.upsert_by_key(silver.join(periods_of(winners), "period", "left_semi"), S.stamp_run(winners, run_ts, run_id))
    folder = f"{out}/silver/silver_kpis/run={run_id}"
    rows = write_counted(staged, folder, "period")
    staged = read_written(spark, folder, staged.schema)
    periods = periods_of(staged)
    items = periods.select(F.lit("silver_kpis").alias("table_name"), "period", F.lit(run_id).alias("run_id"))
    C.append_commit(
        C.commit_rows(
            items, seq=C.next_seq(log), base_seq=C.head_seq(log, C.MAIN), action="STAGE", ref=run_id, ref_type=C.BRANCH,
            author="kpilake", message=f"stage {run_id}", commit_time=run_ts,
        ),
        f"{out}/publish_log",
    )
    return rows, silver.join(periods, "period", "left_anti").select(*SILVER_COLUMNS).unionByName(staged)


def merge_winners(
    spark: SparkSession, root: str, out: str, winners: DataFrame, batches: list[int], run_ts: datetime, run_id: str
) -> tuple[int, DataFrame]:
    """Stage ``winners``, gate the merged Silver as it was written and publish it, which retires ``batches``.

    A refusal raises DataQualityError: main stays as it was and the batches stay pending.
    """
    rows, merged = stage_silver(spark, root, out, winners, run_ts, run_id)
    Q.enforce(Q.silver_rules(merged), "silver gate")
    log = read_log(spark, root, out)
    _publish(C.publish_run(log, run_id, True, consumed=batches, commit_time=run_ts), root, out)
    return rows, merged


def pending_input(spark: SparkSession, root: str, out: str, exclude: Sequence[int] = ()) -> tuple[DataFrame, list[int]]:
    """The rows and the ids of the Bronze batches that the next Silver run reads."""
    log, bronze = read_log(spark, root, out), all_bronze(spark, root, out)
    if exclude:
        bronze = bronze.where(~F.col("batch_id").isin(*exclude))
    batches = sorted(r.batch_id for r in B.pending_batches(bronze, log).select("batch_id").collect())
    return B.pending_rows(bronze, log, batches), batches


def silver_step(
    spark: SparkSession, root: str, out: str, run_ts: datetime, run_id: str, exclude: Sequence[int] = ()
) -> tuple[str, int, str, DataFrame]:
    """(status, rows written, detail, merged Silver) of a Silver run over the pending Bronze batches of ``root`` and ``out``.

    After a refusal, which raises DataQualityError, a later run can name the blocking batches in ``exclude``.
    """
    pending, batches = pending_input(spark, root, out, exclude)
    if not batches:
        return "SKIPPED", 0, "no pending Bronze batch", current_silver(spark, root, out)
    work_dir(spark)
    winners = S.dedup_latest(pending).checkpoint()
    write_discards(pending, out, run_ts, run_id, winners)
    rows, merged = merge_winners(spark, root, out, winners, batches, run_ts, run_id)
    return "SUCCESS", rows, f"batches={batches}", merged


def publish_marts(spark: SparkSession, root: str, out: str, run_ts: datetime, run_id: str) -> None:
    """Make a run's four marts visible on main with one commit."""
    log = read_log(spark, root, out)
    items = spark.createDataFrame([(m, None, run_id) for m in MARTS], "table_name string, period string, run_id string")
    main_items = C.ref_state(log, C.MAIN).join(items.select("table_name"), "table_name", "left_anti")
    commit = C.commit_rows(
        main_items.unionByName(items), seq=C.next_seq(log), base_seq=C.head_seq(log, C.MAIN), action="PUBLISH", ref=C.MAIN,
        ref_type=C.BRANCH, author="kpilake", message=f"publish {run_id}", commit_time=run_ts,
        properties={"run_id": run_id},
    )
    _publish(commit, root, out)


def gold_step(
    spark: SparkSession, root: str, out: str, silver: DataFrame, run_ts: datetime, run_id: str
) -> tuple[str, int, str]:
    """(status, rows, detail) of a Gold run: the marts of ``silver`` written under the run's id, gated, then published.

    A refusal raises DataQualityError and leaves main's marts as they were.
    """
    if silver.isEmpty():
        return "SKIPPED", 0, "Silver is empty"
    marts, counts = {}, {}
    for name, mart in M.build_marts(silver, read_table(spark, root, "units"), run_ts).items():
        folder = f"{out}/gold/{name}/run={run_id}"
        counts[name] = write_counted(mart, folder)
        marts[name] = read_written(spark, folder, mart.schema)
    Q.enforce(Q.gold_rules(marts["unit_summary"], marts["kpi_detail"]), "gold gate")
    publish_marts(spark, root, out, run_ts, run_id)
    return "SUCCESS", sum(counts.values()), ", ".join(f"{n}={c}" for n, c in counts.items())


def silver_discards(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, run_id: str = DEFAULT_RUN_ID, out: str | None = None
) -> DataFrame:
    """The audit rows that a Silver run writes: pending Bronze rows that lose to a newer submission."""
    pending = B.pending_rows(read_bronze(spark, root), read_table(spark, root, "publish_log"))
    return write_discards(pending, out or f"{work_dir(spark)}/discards-{uuid4().hex}", run_ts, run_id)


def current_silver(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Silver as main has it: each period from the refresh that main's newest entry names, else as given.

    A rollback is such an entry too, so the next refresh starts from the state it restored.
    """
    base = read_silver_table(spark, root).select(*SILVER_COLUMNS)
    items = C.ref_state(read_log(spark, root, out), C.MAIN).filter(F.col("table_name") == "silver_kpis")
    live = published_silver(spark, out, items)
    return base.join(periods_of(live), "period", "left_anti").unionByName(live).select(*SILVER_COLUMNS)


def refresh_all_layers(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    files: DataFrame | None = None,
    answers: DataFrame | None = None,
) -> DataFrame:
    """Run the three layer jobs in order, stopping at the first failure; one report row per step run.

    ``files`` limits the Bronze run to some staged files (a stream's micro-batch); by default all
    staged files of ``root`` are considered and the ledger decides which are pending. ``answers`` are replies that a model
    extractor has given already.
    """
    out = (out or f"{work_dir(spark)}/refresh-{run_label('lake', datetime.now())}").rstrip("/")
    report: list[tuple] = []
    status, rows, detail, batch_id = ingest_step(spark, root, out, files, answers=answers)
    report.append(("documents_to_bronze", status, f"batch_{batch_id}", rows, detail))
    if status != "FAILED":
        step, run_id = "bronze_to_silver", run_label("run_silver", run_ts)
        try:
            status, rows, detail, merged = silver_step(spark, root, out, run_ts, run_id)
            report.append((step, status, run_id, rows, detail))
            step, run_id = "silver_to_gold", run_label("run_gold", run_ts)
            status, rows, detail = gold_step(spark, root, out, merged, run_ts, run_id)
            report.append((step, status, run_id, rows, detail))
        except Q.DataQualityError as refusal:
            report.append((step, "FAILED", run_id, 0, str(refusal)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


# The columns of what a refresh writes, over all tables that it writes to.
OUTPUT_COLUMNS = (
    "written_to string, source_path string, outcome string, row_count bigint, source_file string, kpi_code string, unit_code string,"
    " unit_name string, period string, status string, target_value double, actual_value double, cause string,"
    " corrective_action string, prev_period string, prev_actual_value double, growth_pct double, evaluated_count bigint,"
    " passed_count bigint, failed_count bigint, completion_pct double, first_period string, last_period string, action string,"
    " table_name string"
)


def refresh_and_read_back(spark: SparkSession, root: str, out: str | None = None, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Refresh all layers from every staged file, PDFs included; each row that this wrote, read back, with its table.

    These are the ledger rows of the new batch, the rows that won in the Silver run, the four marts and main's log entries.
    A refresh that stopped early has left fewer of them. Columns that a table lacks are NULL.
    """
    out = out or f"{work_dir(spark)}/refresh-{uuid4().hex}"
    before = C.next_seq(read_log(spark, root, out))
    report = refresh_all_layers(spark, root, out, run_ts, staged_files(spark, root), model_answers(spark, root))
    run = {r.step: r.run_id for r in report.collect() if r.status != "SKIPPED"}
    ledger = read_written(spark, f"{out}/ingest_ledger", read_table(spark, root, "ingest_ledger").schema)
    batch_id = int(run.get("documents_to_bronze", "batch_0").removeprefix("batch_"))
    written = {"ingest_ledger": ledger.where(F.col("batch_id") == batch_id)}
    if "bronze_to_silver" in run:
        silver = read_written(spark, f"{out}/silver/silver_kpis/run={run['bronze_to_silver']}", SILVER_SCHEMA)
        written["silver_kpis"] = silver.where(F.col("run_id") == run["bronze_to_silver"])
    log = read_written(spark, f"{out}/publish_log", PUBLISH_LOG_SCHEMA)
    on_main = (F.col("seq") >= before) & (F.col("ref") == C.MAIN)
    written["publish_log"] = log.where(on_main)
    if "silver_to_gold" in run and not log.where(on_main & F.col("message").contains(run["silver_to_gold"])).isEmpty():
        written |= {name: spark.read.parquet(f"{out}/gold/{name}/run={run['silver_to_gold']}") for name in MARTS}
    columns = T.StructType.fromDDL(OUTPUT_COLUMNS)
    rows = [conform(df.withColumn("written_to", F.lit(name)), columns) for name, df in written.items()]
    return reduce(DataFrame.unionByName, rows)
