"""Extractor replies kept as they arrive, so that an interrupted run goes on where it stopped.

The store is a folder of Parquet files with one row each time a document was asked for. Files are asked for in tasks of a few
documents, and a task's rows are in the store as soon as it ends: whatever stops the job later, they stay. The next run asks
only for the files that have no reply in their current version.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilake.operators.extract import FILE_VERSION, SUPPORTED_EXTENSIONS, extension, extract_with_retry, listed_files
from kpilake.sources.tables import read_written

ASKED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType()), T.StructField("length", T.LongType()),
    T.StructField("response", T.StringType()), T.StructField("attempts", T.IntegerType()), T.StructField("error", T.StringType()),
])


def extractable(files: DataFrame) -> DataFrame:
    """The files that an ingest run reads and an extractor can answer for."""
    return listed_files(files).where(extension("path").isin(*SUPPORTED_EXTENSIONS))


def asked(spark: SparkSession, store: str) -> DataFrame:
    """Every answer in the store, failures included."""
    return read_written(spark, store, ASKED_SCHEMA)


def replies(spark: SparkSession, store: str) -> DataFrame:
    """Per version of a file: how often it was asked for (calls), its reply, and the error if it has none."""
    answer = F.max_by(F.struct("response", "attempts", "error"), F.col("response").isNotNull())
    found = asked(spark, store).groupBy(*FILE_VERSION).agg(F.count(F.lit(1)).alias("calls"), answer.alias("answer"))
    return found.select(*FILE_VERSION, "calls", "answer.*")


def ask_missing(files: DataFrame, store: str, ask: Callable[[DataFrame], DataFrame], documents_per_task: int = 1) -> None:
    """Ask for every one of ``files`` without a reply in the store, and store each answer when its task ends.

    ``ask`` turns files into rows of ``ASKED_SCHEMA`` without shuffling them; see ``asking_extractor``.
    """
    known = asked(files.sparkSession, store).where("response is not null").select(*FILE_VERSION)
    missing = extractable(files).join(known, FILE_VERSION, "left_anti")
    count = missing.count()
    if count:
        answers = ask(missing.repartition(ceil(count / documents_per_task)))
        # By this rule a task's files move to their place when it ends, not when the job does.
        answers.select(*ASKED_SCHEMA.fieldNames()).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").mode("append").parquet(store)


def asking_extractor(extractor_factory, **retry) -> Callable[[DataFrame], DataFrame]:
    """An ``ask`` that calls a model extractor for each document, with retries on quota errors."""
    return lambda files: extract_with_retry(files, extractor_factory, with_version=True, **retry)


def asking_table(answers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """An ``ask`` that looks answers up in a table by path, modification_time and length."""
    known = answers.select(*ASKED_SCHEMA.fieldNames())
    return lambda files: files.select(*FILE_VERSION).join(known, FILE_VERSION)
