"""KPI records arriving as JSON messages, appended to Bronze exactly once per message.

A message is identified by (partition, offset). The stream:

1. reads the topic with an explicit schema (a message table here; ``read_kafka`` gives the same
   columns from a broker when its connector is on the classpath);
2. drops replays with a streaming ``dropDuplicates`` on (partition, offset); there is no watermark
   because late messages must be kept, so the seen-keys state lives in the RocksDB state store,
   which keeps it on disk and in the checkpoint rather than on the heap;
3. parses ``value`` with ``from_json`` and a corrupt-record column: text that is not one JSON object
   goes to the quarantine output with its partition and offset;
4. cleans the records exactly like extracted records (no period vote: each message stands alone);
5. writes each micro-batch in ``foreachBatch`` to a ``batch_id=<id>`` partition with dynamic
   overwrite. A micro-batch replayed after a failure has the same id and the same input (the offset
   log fixes it), so the replay replaces its own partition: no row is lost or written twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilake.functions import extract_period, nfc, strip
from kpilake.functions.json_text import is_one_json_value
from kpilake.operators.records import bronze_rows, is_kpi_code, normalize_records
from kpilake.schema import BRONZE_DATA_COLUMNS, RECORD_FIELDS, UNKNOWN_PERIOD
from kpilake.session import work_dir
from kpilake.sources.tables import read_written

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

CORRUPT = "_corrupt_record"
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in [*RECORD_FIELDS, "source_path", CORRUPT]]
)
MESSAGE_ID = ["partition", "offset"]
EVENT_BRONZE_COLUMNS = [*BRONZE_DATA_COLUMNS, "batch_id", "source_path", "partition", "offset"]
QUARANTINE_COLUMNS = ["partition", "offset", "key", "value", "reason", "batch_id"]

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_event_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored as Parquet under ``path`` (a folder, or a single file), read as a stream.

    New files arriving anywhere below the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The same columns from a Kafka topic (needs the Spark Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("event_time"),
    )


def parse_messages(events: DataFrame) -> DataFrame:
    """Adds ``msg`` (the parsed object) and ``reason`` (NULL for a usable message)."""
    msg = F.from_json("value", MESSAGE_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT})
    is_object = (
        F.col("msg").isNotNull()
        & F.col(f"msg.{CORRUPT}").isNull()
        & strip(F.col("value")).startswith("{")
        & is_one_json_value(F.col("value"))
    )
    return events.withColumn("msg", msg).withColumn(
        "reason",
        F.when(F.col("value").isNull(), F.lit("value is NULL"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("value is not one JSON object")),
    )


def message_records(parsed: DataFrame) -> DataFrame:
    """Usable messages as records, row_pos standing for the offset, period from the record itself."""
    ok = parsed.filter(F.col("reason").isNull())
    fields = [F.col(f"msg.{f}").alias(f) for f in RECORD_FIELDS if f != "period"]
    own = extract_period(nfc(F.col("msg.period")))
    records = ok.select(
        "partition",
        "offset",
        "event_time",
        F.coalesce(F.col("msg.source_path"), F.col("key")).alias("source_path"),
        *fields,
        F.coalesce(own, F.lit(UNKNOWN_PERIOD)).alias("period"),
    ).filter(is_kpi_code(F.col("kpi_code")))
    return records


def message_rows(records: DataFrame, batch_id: int) -> DataFrame:
    """Message records of one micro-batch cleaned like extracted records, with partition, offset and event_time."""
    normalized = normalize_records(
        records.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn(
            "row_pos", F.col("offset")
        )
    )
    return bronze_rows(normalized, keep=("partition", "offset", "event_time"))


def events_to_bronze(records: DataFrame, batch_id: int) -> DataFrame:
    """Message records of one micro-batch as Bronze rows keyed by (partition, offset)."""
    return message_rows(records, batch_id).select(*EVENT_BRONZE_COLUMNS)


def overwrite_partition(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def write_micro_batch(bronze_path: str, quarantine_path: str):
    """The ``foreachBatch`` body: Bronze rows and quarantined messages of one micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        try:
            bad = parsed.filter(F.col("reason").isNotNull()).select(
                "partition", "offset", "key", "value", "reason", F.lit(batch_id).cast("long").alias("batch_id")
            )
            overwrite_partition(bad, quarantine_path)
            overwrite_partition(events_to_bronze(message_records(parsed), batch_id), bronze_path)
        finally:
            parsed.unpersist()

    return write


def start_events_to_bronze(
    events: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the exactly-once append of messages to Bronze; returns the StreamingQuery."""
    spark = events.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").find("RocksDB") < 0:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    unique = events.dropDuplicates(MESSAGE_ID)
    writer = (
        unique.writeStream.foreachBatch(write_micro_batch(bronze_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"events_to_bronze_{uuid.uuid4().hex[:8]}")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_bronze_output(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The Bronze rows the stream has committed so far, columns in Bronze order."""
    schema = T.StructType(
        [
            *[
                T.StructField(c, T.DoubleType() if c in ("target_value", "actual_value") else T.StringType())
                for c in BRONZE_DATA_COLUMNS
            ],
            T.StructField("source_path", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    return read_written(spark, bronze_path, schema).select(*EVENT_BRONZE_COLUMNS)


def run_events_to_bronze(spark: SparkSession, events_path: str, out_dir: str | None = None) -> DataFrame:
    """Process every message under ``events_path`` now and return the Bronze rows written.

    ``out_dir`` holds bronze/, quarantine/ and checkpoint/; running again with the same folder
    resumes from the checkpoint and adds only new messages. Without one, a fresh folder under the
    session's checkpoint folder is used.
    """
    out = (out_dir or f"{work_dir(spark)}/events-{uuid.uuid4().hex}").rstrip("/")
    query = start_events_to_bronze(
        read_event_files(spark, events_path),
        f"{out}/bronze",
        f"{out}/quarantine",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_bronze_output(spark, f"{out}/bronze")
