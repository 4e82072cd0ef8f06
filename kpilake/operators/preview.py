"""Sorted listings, previews, row counts and layer status for the reporting front end.

Listings and previews are top-n reads: ``orderBy(...).limit(n)`` plans as a TakeOrderedAndProject,
so each task keeps only its own best n rows and a single small merge picks the final n; the table
is never sorted as a whole. A preview's total is one bounded aggregate (a single-row action).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpilake.functions import period_sort_key
from kpilake.schema import MART_KEYS, SILVER_COLUMNS

PREVIEW_DEFAULT, PREVIEW_MAX = 50, 500

# How many rows each printed report shows.
SILVER_LISTING_ROWS = 100
SUMMARY_LISTING_ROWS = 20
COMPARISON_LISTING_ROWS = 50
DICTIONARY_LISTING_ROWS = 50

SILVER_LISTING_COLUMNS = [
    "kpi_code",
    "unit_code",
    "period",
    "frequency",
    "target_text",
    "actual_text",
    "status",
]


def check_preview_size(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or not 1 <= n <= PREVIEW_MAX:
        raise ValueError(f"preview size must be an integer from 1 to {PREVIEW_MAX}, got {n!r}")
    return n


def _chrono(period: str = "period") -> list[F.Column]:
    return [period_sort_key(period).asc_nulls_first(), F.col(period).asc_nulls_first()]


def silver_listing(silver: DataFrame, n: int = SILVER_LISTING_ROWS) -> DataFrame:
    """Seven Silver columns, first ``n`` rows by unit, code and chronological period."""
    return (
        silver.orderBy(F.col("unit_code").asc_nulls_first(), F.col("kpi_code").asc_nulls_first(), *_chrono())
        .limit(n)
        .select(*SILVER_LISTING_COLUMNS)
    )


def summary_listing(summary: DataFrame, n: int = SUMMARY_LISTING_ROWS) -> DataFrame:
    """First ``n`` unit-summary rows by unit, then period in time order."""
    return summary.orderBy(F.col("unit_code").asc_nulls_first(), *_chrono()).limit(n)


def comparison_listing(comparable: DataFrame, n: int = COMPARISON_LISTING_ROWS) -> DataFrame:
    """First ``n`` comparable rows by code, then period in time order (Q4/2025 before Q1/2026)."""
    return comparable.orderBy(F.col("kpi_code").asc_nulls_first(), *_chrono()).limit(n)


def dictionary_listing(dictionary: DataFrame, n: int = DICTIONARY_LISTING_ROWS) -> DataFrame:
    """First ``n`` dictionary entries by unit, then code."""
    return dictionary.orderBy(F.col("unit_code").asc_nulls_first(), F.col("kpi_code").asc_nulls_first()).limit(n)


def row_count(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])


def with_total(top: DataFrame, total: int) -> DataFrame:
    return top.withColumn("total_rows", F.lit(total).cast("long"))


def preview_bronze(batch: DataFrame, n: int = PREVIEW_DEFAULT) -> DataFrame:
    """First ``n`` rows of a Bronze batch by file and position, with the batch's row count."""
    check_preview_size(n)
    top = batch.orderBy(F.col("source_path").asc_nulls_first(), F.col("row_pos").asc_nulls_first()).limit(n)
    return with_total(top, row_count(batch))


def preview_silver(silver: DataFrame, n: int = PREVIEW_DEFAULT) -> DataFrame:
    """The ``n`` most recently ingested Silver rows (key breaks ties), with the table's row count."""
    check_preview_size(n)
    top = (
        silver.orderBy(
            F.col("ingested_at").desc_nulls_last(),
            F.col("kpi_code").asc_nulls_first(),
            F.col("period").asc_nulls_first(),
        )
        .limit(n)
        .select(*SILVER_COLUMNS)
    )
    return with_total(top, row_count(silver))


def preview_mart(mart: DataFrame, table: str, n: int = PREVIEW_DEFAULT) -> DataFrame:
    """The newest ``n`` rows of a mart (its key breaks ties), with the mart's row count."""
    if table not in MART_KEYS:
        raise ValueError(f"unknown mart {table!r}; expected one of {sorted(MART_KEYS)}")
    check_preview_size(n)
    keys = [F.col(k).asc_nulls_first() for k in MART_KEYS[table]]
    top = mart.orderBy(F.col("built_at").desc_nulls_last(), *keys).limit(n)
    return with_total(top, row_count(mart))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) per named table, as one union of per-table aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def has_rows(df_factory) -> bool:
    """Whether the frame built by ``df_factory()`` has a row; any read or plan error reads as False."""
    try:
        return df_factory().limit(1).count() > 0
    except Exception:
        return False


def display_projection(preview: DataFrame, order: list[F.Column], labels: dict[str, str] | None = None) -> DataFrame:
    """Every column as text (NULL as ''), labelled for display, rows numbered from 1 in ``order``.

    ``preview`` is a bounded top-n result, so numbering it with a single window is cheap.
    """
    labels = labels or {}
    w = Window.orderBy(*order)
    return preview.select(
        F.row_number().over(w).alias("row_no"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(labels.get(c, c)) for c in preview.columns],
    )
