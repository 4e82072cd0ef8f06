"""Gold marts, each a pure function of Silver (and the unit dimension).

- unit_summary: one hash aggregation per (period, unit); map-side combine bounds the shuffle.
- kpi_detail: Silver with the unit name from a size-checked broadcast join.
- period_comparison: ``lag`` over each KPI's rows in time order. Silver holds one row per
  (kpi_code, period), so a window partition is bounded by the number of distinct periods.
- kpi_dictionary: first and last period and the earliest objective via min/max of structs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpilake.functions import completion_pct, growth_pct, period_sort_key
from kpilake.operators.joins import lookup_unit_name
from kpilake.schema import (
    FAIL,
    KPI_DETAIL_COLUMNS,
    KPI_DICTIONARY_COLUMNS,
    NOT_DUE,
    PASS,
    PERIOD_COMPARISON_COLUMNS,
    UNIT_SUMMARY_COLUMNS,
)

# Constant columns of the dictionary: where each KPI's rows are found, and the join column.
DICTIONARY_SOURCES = {
    "detail_table": "kpi_detail",
    "summary_table": "unit_summary",
    "comparison_table": "period_comparison",
    "join_key": "kpi_code",
}


def _built_at(run_ts: datetime) -> F.Column:
    return F.lit(run_ts).cast("timestamp").alias("built_at")


def filter_evaluated(silver: DataFrame) -> DataFrame:
    """Rows that were due for evaluation: status present and not NOT_DUE."""
    return silver.filter(F.col("status").isNotNull() & (F.col("status") != NOT_DUE))


def unit_summary(silver: DataFrame, run_ts: datetime) -> DataFrame:
    """Per (period, unit): evaluated, passed and failed rows and the completion rate."""
    agg = (
        filter_evaluated(silver)
        .groupBy("period", "unit_code")
        .agg(
            F.count(F.lit(1)).alias("evaluated_count"),
            F.count_if(F.col("status") == PASS).alias("passed_count"),
            F.count_if(F.col("status") == FAIL).alias("failed_count"),
        )
    )
    return agg.select(
        "period",
        "unit_code",
        F.col("evaluated_count").cast("long"),
        F.col("passed_count").cast("long"),
        F.col("failed_count").cast("long"),
        completion_pct("passed_count", "evaluated_count").alias("completion_pct"),
        _built_at(run_ts),
    ).select(*UNIT_SUMMARY_COLUMNS)


def kpi_detail(silver: DataFrame, units: DataFrame, run_ts: datetime) -> DataFrame:
    """Every Silver row with its unit's name, without target_value, checksum and run stamps."""
    return lookup_unit_name(silver, units).withColumn("built_at", _built_at(run_ts)).select(
        *KPI_DETAIL_COLUMNS
    )


def period_comparison(silver: DataFrame, units: DataFrame, run_ts: datetime) -> DataFrame:
    """Each KPI row against the previous observed row of that KPI, with growth."""
    w = Window.partitionBy("kpi_code").orderBy(F.col("sk").asc_nulls_first(), F.col("period"))
    ordered = silver.select(
        "kpi_code", "unit_code", "period", "actual_value", period_sort_key("period").alias("sk")
    ).select(
        "kpi_code",
        "unit_code",
        "period",
        "actual_value",
        F.lag("period").over(w).alias("prev_period"),
        F.lag("actual_value").over(w).alias("prev_actual_value"),
    )
    return (
        lookup_unit_name(ordered, units)
        .withColumn("growth_pct", growth_pct("actual_value", "prev_actual_value"))
        .withColumn("built_at", _built_at(run_ts))
        .select(*PERIOD_COMPARISON_COLUMNS)
    )


def comparable_rows(comparison: DataFrame) -> DataFrame:
    """Comparison rows that carry a growth figure."""
    return comparison.filter(F.col("growth_pct").isNotNull())


def kpi_dictionary(silver: DataFrame, units: DataFrame, run_ts: datetime) -> DataFrame:
    """One entry per (kpi_code, unit_code): earliest objective, first and last period, sources."""
    sk = period_sort_key("period")
    span = F.struct(sk.alias("sk"), F.col("period"))
    first_objective = F.when(
        F.col("objective").isNotNull(), F.struct(sk.alias("sk"), F.col("period"), F.col("objective"))
    )
    agg = silver.groupBy("kpi_code", "unit_code").agg(
        F.min(span).alias("first"),
        F.max(span).alias("last"),
        F.min(first_objective).alias("obj"),
    )
    out = agg.select(
        "kpi_code",
        "unit_code",
        F.col("obj.objective").alias("objective"),
        F.col("first.period").alias("first_period"),
        F.col("last.period").alias("last_period"),
        *[F.lit(v).alias(k) for k, v in DICTIONARY_SOURCES.items()],
        _built_at(run_ts),
    )
    return lookup_unit_name(out, units).select(*KPI_DICTIONARY_COLUMNS)


def build_marts(silver: DataFrame, units: DataFrame, run_ts: datetime) -> dict[str, DataFrame]:
    """The four marts of one Gold run, all stamped with the same build time."""
    return {
        "unit_summary": unit_summary(silver, run_ts),
        "kpi_detail": kpi_detail(silver, units, run_ts),
        "period_comparison": period_comparison(silver, units, run_ts),
        "kpi_dictionary": kpi_dictionary(silver, units, run_ts),
    }
