"""Silver runs that went wrong or would: which rows block one, running it all the same, and undoing one.

All write below an output folder like a refresh, by default a new one, and never change what is there.
"""

from __future__ import annotations

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilake.operators import catalog as C
from kpilake.operators import history as H
from kpilake.operators import quality as Q
from kpilake.operators import silver as S
from kpilake.plans import layers
from kpilake.plans.catalog import read_log, silver_as_of
from kpilake.schema import BRONZE_SCHEMA, DEFAULT_RUN_TS, KEY, UNKNOWN_PERIOD
from kpilake.session import work_dir
from kpilake.sources.tables import read_written

logger = logging.getLogger(__name__)


def _new_folder(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/repairs-{uuid4().hex}"


def full_merge_faults(
    spark: SparkSession, root: str, out: str | None = None, run_ts: datetime = DEFAULT_RUN_TS, run_id: str = "run_full_merge"
) -> DataFrame:
    """Merge the whole Bronze history into Silver on a branch, and list the rows for which the gate refuses it.

    A row comes once for each rule that it breaks. The staged table stays readable under ``run_id``; main is never
    changed, not even if the gate passes, which gives no rows.
    """
    out = out or _new_folder(spark)
    work_dir(spark)
    winners = S.dedup_latest(layers.all_bronze(spark, root, out)).checkpoint()
    _, staged = layers.stage_silver(spark, root, out, winners, run_ts, run_id)
    try:
        Q.enforce(Q.silver_rules(staged), "silver gate")
    except Q.DataQualityError as refusal:
        logger.warning("%s: %s", run_id, refusal)
    return Q.silver_faults(staged).select(
        "rule", *KEY, "unit_code", "status", "source_file", "checksum", F.col("run_id").eqNullSafe(run_id).alias("written_by_run")
    )


def quarantined_rows(spark: SparkSession, out: str) -> DataFrame:
    """Bronze rows that repaired runs set aside, as no quarter is known for them."""
    return read_written(spark, f"{out}/bronze/quarantine", BRONZE_SCHEMA)


def repaired_run(
    spark: SparkSession, root: str, out: str | None = None, run_ts: datetime = DEFAULT_RUN_TS, run_id: str = "run_repaired"
) -> DataFrame:
    """Run Silver over the pending batches although some documents have no known period; the rows that won.

    Such documents take the quarter that their file name states. Rows without one go to quarantine, in a folder per
    batch. Bronze stays as it is. ``prev_`` columns show what Silver had before.
    """
    out = out or _new_folder(spark)
    work_dir(spark)
    before = layers.current_silver(spark, root, out)
    pending, batches = layers.pending_input(spark, root, out)
    pending = H.with_stated_periods(pending)
    unknown = F.col("period").eqNullSafe(UNKNOWN_PERIOD)
    aside = pending.where(unknown).drop("repaired")
    aside.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
        f"{out}/bronze/quarantine"
    )
    known = pending.where(~unknown)
    winners = S.dedup_latest(known, "repaired").checkpoint()
    if batches:
        layers.write_discards(known, out, run_ts, run_id, winners)
        layers.merge_winners(spark, root, out, winners, batches, run_ts, run_id)
    previous = before.select(*KEY, F.col("status").alias("prev_status"), F.col("actual_text").alias("prev_actual_text"))
    return winners.join(previous, KEY, "left").select(
        *KEY, "unit_code", "status", "target_text", "actual_text", "actual_value", "checksum", "batch_id", "source_path",
        "row_pos", "repaired", "prev_status", "prev_actual_text",
    )


def _tag(spark: SparkSession, root: str, out: str, tag: str) -> None:
    if C.append_commit(C.tag_release(read_log(spark, root, out), tag), f"{out}/publish_log") is None:
        raise C.CatalogError(f"tag {tag!r} exists already, or main is empty")


def undone_run(
    spark: SparkSession, root: str, out: str | None = None, run_ts: datetime = DEFAULT_RUN_TS, run_id: str = "run_undone",
    before: str = "before_run", after: str = "after_run",
) -> DataFrame:
    """Publish a Silver run between two releases, roll main back to the first; the KPI results that this takes back.

    The run reads the pending rows of known period. Its batches don't become pending again, and the release ``after``
    keeps its results readable. Only periods that differ between the two states are compared.
    """
    out = out or _new_folder(spark)
    work_dir(spark)
    _tag(spark, root, out, before)
    pending, batches = layers.pending_input(spark, root, out)
    if batches:
        winners = S.dedup_latest(pending.where(F.col("period") != UNKNOWN_PERIOD)).checkpoint()
        layers.merge_winners(spark, root, out, winners, batches, run_ts, run_id)
    _tag(spark, root, out, after)
    C.append_commit(C.rollback_release(read_log(spark, root, out), before), f"{out}/publish_log")

    log = read_log(spark, root, out)
    changed = C.tag_items(log, after).exceptAll(C.ref_state(log, C.MAIN)).where("table_name = 'silver_kpis'").select("period")
    undone, now = silver_as_of(spark, root, after, out), layers.current_silver(spark, root, out)
    return H.results_taken_back(undone.join(changed, "period", "left_semi"), now.join(changed, "period", "left_semi"))
