"""Report files arriving in a staging table: each micro-batch runs one refresh of all layers.

The stream reads the staged-file table (path, modification_time, length, content) with an explicit
schema; every micro-batch hands its files to the refresh, which ingests those still pending per the
ledger, merges the pending Bronze batches into Silver and rebuilds the marts. The streaming
checkpoint records which input files were handed over, so after a stop the stream resumes with the
files that arrived since; the ledger makes a replayed micro-batch skip files it already ingested.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kpilake.plans import layers
from kpilake.session import work_dir
from kpilake.sources.tables import read_written

REPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_report_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged-file rows stored as Parquet under ``path`` (a folder or one file), as a stream."""
    reader = spark.readStream.schema(REPORT_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report files dropped into ``folder`` as a stream of the same columns (binaryFile source)."""
    raw = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return raw.selectExpr("path", "modificationTime AS modification_time", "length", "content")


def refresh_each_batch(root: str, out: str):
    """The ``foreachBatch`` body: one refresh of all layers over the micro-batch's files."""

    def run(files: DataFrame, batch_id: int) -> None:
        run_ts = datetime.now(timezone.utc).replace(microsecond=0)
        report = layers.refresh_all_layers(files.sparkSession, root, out, run_ts, files=files)
        report.write.mode("overwrite").parquet(f"{out}/refresh_reports/batch={batch_id}")

    return run


def start_report_stream(files: DataFrame, root: str, out: str, checkpoint_path: str, available_now: bool = True):
    writer = (
        files.writeStream.foreachBatch(refresh_each_batch(root, out))
        .option("checkpointLocation", checkpoint_path)
        .queryName(f"report_files_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_report_stream(spark: SparkSession, root: str, files_path: str, out_dir: str | None = None) -> DataFrame:
    """Process the staged files that have arrived, then return every refresh report written so far."""
    out = (out_dir or f"{work_dir(spark)}/reports-{uuid.uuid4().hex}").rstrip("/")
    query = start_report_stream(read_report_files(spark, files_path), root, out, f"{out}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_written(spark, f"{out}/refresh_reports", T.StructType.fromDDL(f"{layers.REPORT_SCHEMA}, batch int"))
