"""Data-quality rules and the Silver and Gold gates.

Every rule yields rows of (table_name, rule, violations, passed). The Silver gate scans its table once,
in one aggregation that groups by checksum (which also yields row count, NULL and sentinel counts) and by
the business key; it combines map-side, so hot keys are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilake.schema import KEY, QUALITY_SCHEMA, UNKNOWN_PERIOD

# What silver_rules reads of its table.
SILVER_RULE_COLUMNS = [*KEY, "status", "checksum"]


class DataQualityError(RuntimeError):
    """A gate rejected a run; ``report`` holds every rule's result."""

    def __init__(self, message: str, report: list[tuple] | None = None):
        super().__init__(message)
        self.report = report or []


def _rows(table_name: str, pairs: list[tuple[str, F.Column]]) -> list[F.Column]:
    return [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule).alias("rule"),
            v.cast("long").alias("violations"),
            (v == 0).alias("passed"),
        )
        for rule, v in pairs
    ]


def _explode(df: DataFrame, structs: list[F.Column]) -> DataFrame:
    return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _group_counts() -> list[F.Column]:
    """Of each group of rows: how many there are, how many lack a code or status and how many have no known period."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("kpi_code").isNull() | F.col("status").isNull()).alias("nulls"),
        F.count_if(F.col("period") == UNKNOWN_PERIOD).alias("unknown"),
    ]


def _checksum_totals(groups: F.Column) -> list[F.Column]:
    """Totals of ``_group_counts`` over those ``groups`` that are the rows of one checksum."""
    totals = {"rows": F.col("n"), "nulls": F.col("nulls"), "unknown": F.col("unknown"), "surplus": F.col("n") - 1}
    return [F.coalesce(F.sum(F.when(groups, v)), F.lit(0)).alias(name) for name, v in totals.items()]


def _repeated_keys(groups: F.Column) -> F.Column:
    """How many of those ``groups`` that are the rows of one key have more than one."""
    return F.count_if(groups & (F.col("n") > 1)).alias("dup_keys")


def _checksum_stats(df: DataFrame) -> DataFrame:
    return df.groupBy("checksum").agg(*_group_counts()).agg(*_checksum_totals(F.lit(True)))


def _key_stats(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).agg(_repeated_keys(F.lit(True)))


def check_non_empty(df: DataFrame, table_name: str) -> DataFrame:
    """1 violation when the table has no rows."""
    stats = df.limit(1).agg(F.count(F.lit(1)).alias("n"))
    return _explode(stats, _rows(table_name, [("non_empty", F.when(F.col("n") == 0, 1).otherwise(0))]))


def check_not_null(df: DataFrame, table_name: str) -> DataFrame:
    """Rows whose kpi_code or status is NULL."""
    stats = df.agg(F.count_if(F.col("kpi_code").isNull() | F.col("status").isNull()).alias("v"))
    return _explode(stats, _rows(table_name, [("not_null", F.col("v"))]))


def check_unique_checksum(df: DataFrame, table_name: str) -> DataFrame:
    """Rows minus distinct checksums (NULL counts as one value)."""
    stats = _checksum_stats(df)
    return _explode(stats, _rows(table_name, [("unique_checksum", F.col("surplus"))]))


def check_unique_key(df: DataFrame, table_name: str) -> DataFrame:
    """(kpi_code, period) groups with more than one row; NULL keys group together."""
    return _explode(_key_stats(df), _rows(table_name, [("unique_key", F.col("dup_keys"))]))


def check_known_period(df: DataFrame, table_name: str) -> DataFrame:
    """Rows whose period is the unknown-period sentinel."""
    stats = df.agg(F.count_if(F.col("period") == UNKNOWN_PERIOD).alias("v"))
    return _explode(stats, _rows(table_name, [("known_period", F.col("v"))]))


def check_range(
    df: DataFrame, table_name: str, column: str = "completion_pct", lo: float = 0.0, hi: float = 100.0,
    rule: str = "completion_range",
) -> DataFrame:
    """Values outside [lo, hi]; NULL passes."""
    stats = df.agg(F.count_if(~F.col(column).between(lo, hi)).alias("v"))
    return _explode(stats, _rows(table_name, [(rule, F.col("v"))]))


def silver_rules(df: DataFrame, table_name: str = "silver_kpis") -> DataFrame:
    """The five Silver rules in gate order. ``df`` is computed once: one aggregation groups it by checksum and by key."""
    groups = df.groupingSets([["checksum"], KEY], "checksum", *KEY).agg(
        *_group_counts(), (F.grouping("checksum") == 0).alias("by_checksum")
    )
    stats = groups.agg(*_checksum_totals(F.col("by_checksum")), _repeated_keys(~F.col("by_checksum")))
    violations = [
        ("non_empty", F.when(F.col("rows") == 0, 1).otherwise(0)),
        ("not_null", F.col("nulls")),
        ("unique_checksum", F.col("surplus")),
        ("unique_key", F.col("dup_keys")),
        ("known_period", F.col("unknown")),
    ]
    return _explode(stats, _rows(table_name, violations)).select(*QUALITY_SCHEMA.fieldNames())


def silver_faults(df: DataFrame) -> DataFrame:
    """Each row of ``df`` once per Silver rule that it breaks, with the rule's name in ``rule``.

    Of rows that share a checksum or a key, all are listed. As in the gate, NULLs count as equal.
    """
    marked = df
    for rule, columns in (("unique_checksum", ["checksum"]), ("unique_key", KEY)):
        shared = df.groupBy(*[F.col(c).alias(f"{rule}_{c}") for c in columns]).count().where("count > 1")
        shared = shared.withColumnRenamed("count", rule)
        same = [F.col(c).eqNullSafe(F.col(f"{rule}_{c}")) for c in columns]
        marked = marked.join(shared, same, "left").select(*marked.columns, rule)
    broken = {
        "not_null": F.col("kpi_code").isNull() | F.col("status").isNull(),
        "unique_checksum": F.col("unique_checksum").isNotNull(),
        "unique_key": F.col("unique_key").isNotNull(),
        "known_period": F.col("period") == UNKNOWN_PERIOD,
    }
    rules = F.array_compact(F.array(*[F.when(fault, rule) for rule, fault in broken.items()]))
    return marked.select(F.explode(rules).alias("rule"), *df.columns)


def gold_rules(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Gold gate: non_empty and completion_range on the summary, non_empty on the detail."""
    return (
        check_non_empty(summary, "unit_summary")
        .unionByName(check_range(summary, "unit_summary"))
        .unionByName(check_non_empty(detail, "kpi_detail"))
    )


def enforce(report: DataFrame, gate: str) -> list[tuple]:
    """Collect a gate's (few) result rows and raise at the first failing rule, in order."""
    rows = [tuple(r) for r in report.collect()]
    for table_name, rule, violations, passed in rows:
        if not passed:
            raise DataQualityError(
                f"{gate} rejected: rule {rule} on {table_name} has {violations} violations", rows
            )
    return rows


def batch_gate_report(pending: DataFrame) -> DataFrame:
    """Per pending Bronze batch: rows, UNKNOWN_KY rows, repeated checksums and whether it blocks."""
    per_checksum = pending.groupBy("batch_id", "checksum").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("period") == UNKNOWN_PERIOD).alias("unknown"),
    )
    return per_checksum.groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("unknown").cast("long").alias("unknown_period_rows"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated_checksum_rows"),
    ).withColumn("blocking", F.col("unknown_period_rows") > 0)
