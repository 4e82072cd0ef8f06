"""Table access by name under a lake root: ``<root>/<name>.parquet`` (a file or a directory).

Any Hadoop-compatible URI works as the root. Readers select only what callers use, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilake.schema import BRONZE_SCHEMA, REPORT_FILES_SCHEMA, SILVER_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, casting present ones and filling absent ones with NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _if_present(spark: SparkSession, schema: T.StructType, read: Callable[[], DataFrame]) -> DataFrame:
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], schema)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What jobs have written to ``path`` so far: no rows if it does not exist yet. Any other failure is raised."""
    return _if_present(spark, schema, lambda: spark.read.schema(schema).parquet(path).select(*schema.fieldNames()))


def read_folder(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """The files below ``folder`` as rows of staged files; none if it does not exist.

    ``names`` is a glob for file names. Contents are read only by a query that uses them.
    """

    def read() -> DataFrame:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", names)
        return files.load(folder).selectExpr("path", "modificationTime AS modification_time", "length", "content")

    return _if_present(spark, REPORT_FILES_SCHEMA, read)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """All Bronze batches; those that lack a column read it as NULL."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(table_path(root, "bronze_kpis")).select(*BRONZE_SCHEMA.fieldNames())


def read_silver_table(spark: SparkSession, root: str) -> DataFrame:
    """The Silver table as stored; files written before a column existed read it as NULL."""
    return spark.read.schema(SILVER_SCHEMA).parquet(table_path(root, "silver_kpis")).select(*SILVER_SCHEMA.fieldNames())
