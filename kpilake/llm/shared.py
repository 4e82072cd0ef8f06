"""Helpers the corpus jobs share: intermediate tables in the cluster's shared folder, text columns."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilake.session import work_dir


def stored_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's shared folder."""
    return f"{work_dir(spark)}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps neither recompute it nor depend on the executors that made it, and Spark plans
    joins with it from its real size.
    """
    spark = df.sparkSession
    path = stored_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
