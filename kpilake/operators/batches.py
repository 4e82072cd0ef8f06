"""Which Bronze batches a Silver run still has to read.

A batch is consumed once a publish to main lists it. The consumed ids come from the publish log, one
entry per run, so the set grows with the number of runs rather than with the data; Spark
broadcasts it while it is small. When Bronze is stored partitioned by
``batch_id`` the semi-join also prunes whole partitions at scan time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN = "main"


def consumed_batches(publish_log: DataFrame, ref: str = MAIN) -> DataFrame:
    """Distinct batch ids listed by PUBLISH entries of ``ref``."""
    return (
        publish_log.filter((F.col("action") == "PUBLISH") & (F.col("ref") == ref))
        .select(F.explode("consumed_batches").alias("batch_id"))
        .filter(F.col("batch_id").isNotNull())
        .distinct()
    )


def pending_batches(bronze: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Bronze batches no publish to main has consumed, with their row counts."""
    counts = bronze.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.join(consumed_batches(publish_log), "batch_id", "left_anti")


def pending_rows(bronze: DataFrame, publish_log: DataFrame, batches: Sequence[int] | None = None) -> DataFrame:
    """Every Bronze row of a pending batch, columns unchanged.

    ``batches`` are the ids from ``pending_batches``, if the caller has them: then only those rows leave the scan, and
    the history that was consumed long ago isn't shuffled to be joined with the log.
    """
    if batches is not None:
        return bronze.filter(F.col("batch_id").isin(*batches))
    consumed = consumed_batches(publish_log)
    return bronze.join(consumed, "batch_id", "left_anti").select(*bronze.columns)


def latest_batch(bronze: DataFrame) -> DataFrame:
    """Rows of the greatest batch_id; raises when Bronze is empty."""
    newest = bronze.agg(F.max("batch_id").alias("m")).first()["m"]
    if newest is None:
        raise ValueError("Bronze has no rows")
    return bronze.filter(F.col("batch_id") == F.lit(newest))
