"""Listing, preview, count and status jobs over a lake root."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilake.operators import batches as B
from kpilake.operators import marts as M
from kpilake.operators import preview as P
from kpilake.schema import DEFAULT_RUN_TS, MARTS
from kpilake.sources.tables import read_bronze, read_silver_table, read_table


def _silver_units(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_silver_table(spark, root), read_table(spark, root, "units")


def silver_listing(spark: SparkSession, root: str) -> DataFrame:
    return P.silver_listing(read_silver_table(spark, root))


def summary_listing(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return P.summary_listing(M.unit_summary(read_silver_table(spark, root), run_ts))


def comparison_listing(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    comparison = M.period_comparison(*_silver_units(spark, root), run_ts)
    return P.comparison_listing(M.comparable_rows(comparison))


def dictionary_listing(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return P.dictionary_listing(M.kpi_dictionary(*_silver_units(spark, root), run_ts))


def bronze_preview(spark: SparkSession, root: str, n: int = P.PREVIEW_DEFAULT) -> DataFrame:
    P.check_preview_size(n)
    return P.preview_bronze(B.latest_batch(read_bronze(spark, root)), n)


def silver_preview(spark: SparkSession, root: str, n: int = P.PREVIEW_DEFAULT) -> DataFrame:
    return P.preview_silver(read_silver_table(spark, root), n)


def gold_preview(
    spark: SparkSession,
    root: str,
    table: str = "kpi_detail",
    n: int = P.PREVIEW_DEFAULT,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    if table not in MARTS:
        raise ValueError(f"unknown mart {table!r}; expected one of {MARTS}")
    P.check_preview_size(n)
    mart = M.build_marts(*_silver_units(spark, root), run_ts)[table]
    return P.preview_mart(mart, table, n)


def row_counts(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    silver, units = _silver_units(spark, root)
    marts = M.build_marts(silver, units, run_ts)
    tables = {"bronze_kpis": B.latest_batch(read_bronze(spark, root)), "silver_kpis": silver}
    tables.update({m: marts[m] for m in MARTS})
    return P.table_row_counts(tables)


def layer_status(spark: SparkSession, root: str) -> DataFrame:
    """One row of four flags; a layer whose table cannot be read reports False."""

    def pending() -> DataFrame:
        return B.pending_batches(read_bronze(spark, root), read_table(spark, root, "publish_log"))

    def detail() -> DataFrame:
        return M.kpi_detail(*_silver_units(spark, root), DEFAULT_RUN_TS)

    flags = (
        P.has_rows(pending),
        P.has_rows(lambda: read_bronze(spark, root)),
        P.has_rows(lambda: read_silver_table(spark, root)),
        P.has_rows(detail),
    )
    return spark.createDataFrame(
        [flags], "bronze_pending boolean, bronze_data boolean, silver_data boolean, gold_data boolean"
    )


def silver_display(spark: SparkSession, root: str, labels: dict[str, str] | None = None) -> DataFrame:
    preview = P.preview_silver(read_silver_table(spark, root), P.PREVIEW_DEFAULT)
    order = [
        F.col("ingested_at").desc_nulls_last(),
        F.col("kpi_code").asc_nulls_first(),
        F.col("period").asc_nulls_first(),
    ]
    return P.display_projection(preview, order, labels)
