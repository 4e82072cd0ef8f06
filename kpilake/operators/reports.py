"""Reports over Silver for the people who follow the KPIs: gaps in reporting, doubtful verdicts and a yearly scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpilake.functions import completion_pct
from kpilake.operators.joins import lookup_unit_name
from kpilake.schema import FAIL, NOT_DUE, PASS

QUARTER = r"^Q[1-4]/[0-9]{4}\z"


def _by_quarter(silver: DataFrame) -> DataFrame:
    """Rows that name a quarter, with ``quarter`` counting quarters from the year 0."""
    named = silver.where(F.col("period").rlike(QUARTER))
    return named.withColumn("quarter", F.substring("period", 4, 4).cast("int") * 4 + F.substring("period", 2, 1).cast("int") - 1)


def _label(quarter: Column) -> Column:
    year = F.lpad(F.floor(quarter / 4).cast("string"), 4, "0")
    return F.concat(F.lit("Q"), (quarter % 4 + 1).cast("string"), F.lit("/"), year)


def reporting_gaps(silver: DataFrame) -> DataFrame:
    """The quarters that a KPI's reports leave out, up to the newest quarter of the table, one row per unbroken gap.

    Any row counts as a report, also one that wasn't due. next_reported is NULL where the gap is still open.
    """
    rows = _by_quarter(silver).select("kpi_code", "unit_code", "quarter").dropDuplicates(["kpi_code", "quarter"])
    newest = rows.agg(F.max("quarter")).first()[0]
    in_time = Window.partitionBy("kpi_code").orderBy("quarter")  # a row per quarter at most
    following = rows.withColumn("next", F.lead("quarter").over(in_time))
    last = F.coalesce(F.col("next") - 1, F.lit(newest).cast("int"))
    return following.withColumn("last", last).where(F.col("last") > F.col("quarter")).select(
        "kpi_code", "unit_code", _label(F.col("quarter")).alias("last_reported"), _label(F.col("quarter") + 1).alias("first_missing"),
        _label(F.col("last")).alias("last_missing"), (F.col("last") - F.col("quarter")).cast("long").alias("missing_quarters"),
        _label(F.col("next")).alias("next_reported"),
    )


def verdict_conflicts(silver: DataFrame) -> DataFrame:
    """Results whose verdict contradicts their numbers, given which way the KPI's other results are judged.

    For most KPIs a higher value is better, for some a lower one. The direction that more of a KPI's results agree with is
    its own; a KPI without such a direction has no rows.
    """
    target, actual, passed = F.col("target_value"), F.col("actual_value"), F.col("status") == PASS
    usable = F.col("status").isin(PASS, FAIL) & target.isNotNull() & actual.isNotNull() & ~F.isnan(target) & ~F.isnan(actual)
    judged = silver.where(usable).select("*", (passed == (actual >= target)).alias("HIGHER"), (passed == (actual <= target)).alias("LOWER"))
    votes = judged.groupBy("kpi_code").agg(
        F.count(F.lit(1)).alias("counted_rows"), F.count_if("HIGHER").alias("higher"), F.count_if("LOWER").alias("lower")
    )
    direction = F.when(F.col("higher") > F.col("lower"), "HIGHER").when(F.col("lower") > F.col("higher"), "LOWER")
    votes = votes.select("kpi_code", "counted_rows", direction.alias("direction"), F.greatest("higher", "lower").alias("fitting_rows"))
    fits = F.when(F.col("direction") == "HIGHER", F.col("HIGHER")).when(F.col("direction") == "LOWER", F.col("LOWER"))
    return judged.join(votes, "kpi_code").where(~fits).select(
        "kpi_code", "period", "unit_code", "direction", "target_text", "actual_text", "target_value", "actual_value", "status",
        "counted_rows", "fitting_rows",
    )


def annual_scorecard(silver: DataFrame, units: DataFrame) -> DataFrame:
    """One row per KPI and year: the level and verdict of each quarter, and the completion rate of the year.

    Unit and objective are those of the year's latest report. Quarters without one are NULL.
    """
    rows = _by_quarter(silver).withColumn("year", F.floor(F.col("quarter") / 4).cast("int"))
    evaluated = F.col("status").isNotNull() & (F.col("status") != NOT_DUE)
    quarters = [
        F.max(F.when(F.col("quarter") % 4 == n, F.struct("actual_text", "status"))).alias(f"q{n + 1}") for n in range(4)
    ]
    years = rows.groupBy("kpi_code", "year").agg(
        F.max_by(F.struct("unit_code", "objective"), "quarter").alias("latest"), *quarters,
        F.count_if(evaluated).alias("evaluated_count"), F.count_if(F.col("status") == PASS).alias("passed_count"),
    )
    shown = [F.col(f"q{n}.{field}").alias(f"q{n}_{name}") for n in range(1, 5) for field, name in (("actual_text", "actual"), ("status", "status"))]
    cards = years.select("kpi_code", "year", "latest.*", *shown, "evaluated_count", "passed_count")
    return lookup_unit_name(cards, units).select(
        "kpi_code", "year", "unit_code", "unit_name", "objective", *[f"q{n}_{name}" for n in range(1, 5) for name in ("actual", "status")],
        "evaluated_count", "passed_count", completion_pct("passed_count", "evaluated_count").alias("completion_pct"),
    )
