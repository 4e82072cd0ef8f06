"""Silver kept current from KPI messages as they arrive.

Every message is a version of its (kpi_code, period), ordered by event time, then partition, then offset, and the greatest
version wins whenever it comes. So nothing depends on the order of delivery, on how messages are split into micro-batches or
on replays, and no state has to be kept: each micro-batch adds the newest version that it saw of each key, and a reader takes
the greatest of all.

Below the output folder lie:

- ``changes/batch_id=<n>/``: the versions that a micro-batch added;
- ``published/batch_id=<n>/``: its mark, written once the Silver gate has passed the table that readers would see with it;
- ``quarantine/batch_id=<n>/``: messages that don't parse or name no period;
- ``checkpoint/``: what was read. A micro-batch that is repeated after a failure replaces its own folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilake.functions import clean_code, nfc
from kpilake.operators import quality as Q
from kpilake.operators.silver import upsert_by_key
from kpilake.schema import KEY, SILVER_COLUMNS, SILVER_SCHEMA, UNKNOWN_PERIOD
from kpilake.sources.tables import read_written
from kpilake.streaming import events as EV

VERSION = ["ingested_at", "partition", "offset"]
RUN_ID = "message_stream"
CHANGE_SCHEMA = T.StructType([
    *(SILVER_SCHEMA[c] for c in SILVER_COLUMNS), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
MARK_SCHEMA = T.StructType([T.StructField("passed", T.BooleanType()), T.StructField("batch_id", T.LongType())])


def newest_versions(changes: DataFrame, code: Column | str = "kpi_code") -> DataFrame:
    """The greatest version of each KPI and period, all columns. ``code`` tells the KPIs apart."""
    newest = F.max_by(F.struct(*changes.columns), F.struct(*VERSION))
    return changes.groupBy(code, "period").agg(newest.alias("newest")).select("newest.*")


def silver_changes(parsed: DataFrame, batch_id: int) -> DataFrame:
    """The versions in a micro-batch of parsed messages: Silver rows stamped with their event time, one per key.

    Only the code is cleaned to tell which message is the newest of its key; the older ones are dropped as they came.
    """
    named = EV.message_records(parsed).where(F.col("period") != UNKNOWN_PERIOD)
    newest = newest_versions(named.withColumn("ingested_at", F.col("event_time")), clean_code(nfc("kpi_code")))
    rows = EV.message_rows(newest, batch_id).withColumn("ingested_at", F.col("event_time"))
    return rows.withColumn("run_id", F.lit(RUN_ID)).select(*CHANGE_SCHEMA.fieldNames())


def quarantined(parsed: DataFrame, batch_id: int) -> DataFrame:
    """Messages that don't parse, and KPI records that name no period."""
    nameless = EV.message_records(parsed).where(F.col("period") == UNKNOWN_PERIOD).select("partition", "offset").distinct()
    reasons = parsed.join(nameless.withColumn("nameless", F.lit("no period")), ["partition", "offset"], "left")
    reason = F.coalesce("reason", "nameless")
    return reasons.where(reason.isNotNull()).select(
        "partition", "offset", "key", "value", reason.alias("reason"), F.lit(batch_id).cast("long").alias("batch_id")
    )


def merged_silver(
    silver: DataFrame, out: str, with_batch: int | None = None, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """``silver`` with the published changes below ``out``, and those of ``with_batch``, which may not be published yet.

    Choosing the newest version carries whole rows. A reader that needs only some ``columns``, the key among them, names them.
    """
    spark = silver.sparkSession
    changes = read_written(spark, f"{out}/changes", CHANGE_SCHEMA)
    passed = read_written(spark, f"{out}/published", MARK_SCHEMA).select("batch_id")
    visible = changes.join(passed, "batch_id", "left_semi")
    if with_batch is not None:
        own = F.col("batch_id") == with_batch
        visible = visible.where(~own).unionByName(changes.where(own))
    # A key has one version per micro-batch at most. Dealt out by key first, a task sorts its share and not a whole file.
    visible = visible.select(*dict.fromkeys([*columns, *VERSION])).repartition(*KEY)
    return upsert_by_key(silver, newest_versions(visible), columns)


def apply_messages(silver: DataFrame, out: str):
    """The ``foreachBatch`` body. A batch that the Silver gate refuses stops the stream and stays unseen."""

    def apply(messages: DataFrame, batch_id: int) -> None:
        # Taking the newest versions sorts whole messages. Dealt out by their ids, a task has a bounded share of them, however
        # large the files are and however many messages one key has.
        parsed = EV.parse_messages(messages.repartition("partition", "offset")).persist()
        try:
            EV.overwrite_partition(quarantined(parsed, batch_id), f"{out}/quarantine")
            EV.overwrite_partition(silver_changes(parsed, batch_id), f"{out}/changes")
        finally:
            parsed.unpersist()
        Q.enforce(Q.silver_rules(merged_silver(silver, out, batch_id, Q.SILVER_RULE_COLUMNS)), "silver gate")
        mark = messages.sparkSession.createDataFrame([(True, batch_id)], MARK_SCHEMA)
        EV.overwrite_partition(mark, f"{out}/published")

    return apply


def follow_messages(messages: DataFrame, silver: DataFrame, out: str) -> DataFrame:
    """Apply the stream of ``messages`` that have arrived to ``silver``; the table that readers then see."""
    query = (
        messages.writeStream.foreachBatch(apply_messages(silver, out))
        .option("checkpointLocation", f"{out}/checkpoint")
        .queryName(f"events_to_silver_{uuid.uuid4().hex[:8]}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merged_silver(silver, out)
