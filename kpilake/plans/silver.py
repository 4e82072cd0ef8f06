"""Silver-layer jobs over a lake root: pending batches, dedup, upsert and the Silver gate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kpilake.operators import batches as B
from kpilake.operators import quality as Q
from kpilake.operators import silver as S
from kpilake.schema import BRONZE_COLUMNS, DEFAULT_RUN_ID, DEFAULT_RUN_TS, SILVER_COLUMNS
from kpilake.sources.tables import read_bronze, read_silver_table, read_table

# Reference SQL (DuckDB dialect) for the Silver jobs whose result plain SQL states exactly.
PENDING_BATCHES_SQL = """
SELECT batch_id, count(*) AS rows
FROM bronze_kpis
WHERE batch_id NOT IN (
  SELECT unnest(consumed_batches) FROM publish_log WHERE action = 'PUBLISH' AND ref = 'main')
GROUP BY batch_id
"""

LATEST_PER_KEY_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY kpi_code, period ORDER BY batch_id DESC, source_path DESC, row_pos ASC) AS rk
  FROM bronze_kpis)
WHERE rk = 1
"""

DISCARDED_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY kpi_code, period ORDER BY batch_id DESC, source_path DESC, row_pos ASC) AS rk
  FROM bronze_kpis)
WHERE rk > 1
"""

NEWEST_BATCH_SQL = """
SELECT * FROM bronze_kpis WHERE batch_id = (SELECT max(batch_id) FROM bronze_kpis)
"""

PENDING_ROWS_SQL = """
SELECT * FROM bronze_kpis
WHERE batch_id NOT IN (
  SELECT unnest(consumed_batches) FROM publish_log WHERE action = 'PUBLISH' AND ref = 'main')
"""

# The Silver rules as SQL, one row per table: each rule's violation count and the rows it counts.
_RULE_VIOLATIONS = {
    "non_empty": ("CASE WHEN count(*) = 0 THEN 1 ELSE 0 END", "{table}"),
    "not_null": ("count(*) FILTER (WHERE kpi_code IS NULL OR status IS NULL)", "{table}"),
    "unique_checksum": (
        "count(*) - count(DISTINCT checksum) - coalesce(max(CASE WHEN checksum IS NULL THEN 1 ELSE 0 END), 0)",
        "{table}",
    ),
    "unique_key": ("count(*)", "(SELECT 1 FROM {table} GROUP BY kpi_code, period HAVING count(*) > 1)"),
    "known_period": ("count(*) FILTER (WHERE period = 'UNKNOWN_KY')", "{table}"),
}


def _rule_sql(rule: str, tables: tuple[str, ...] = ("bronze_kpis", "silver_kpis")) -> str:
    violations, source = _RULE_VIOLATIONS[rule]
    parts = [
        f"SELECT '{t}' AS table_name, '{rule}' AS rule, CAST({violations} AS BIGINT) AS violations"
        f" FROM {source.format(table=t)}"
        for t in tables
    ]
    return "SELECT table_name, rule, violations, violations = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")"


NON_EMPTY_SQL = _rule_sql("non_empty")
NOT_NULL_SQL = _rule_sql("not_null")
UNIQUE_CHECKSUM_SQL = _rule_sql("unique_checksum")
UNIQUE_KEY_SQL = _rule_sql("unique_key")
KNOWN_PERIOD_SQL = _rule_sql("known_period")

_SILVER_COLUMNS_SQL = ", ".join(SILVER_COLUMNS)
_DEDUP_RANK = "row_number() OVER (PARTITION BY kpi_code, period ORDER BY batch_id DESC, source_path DESC, row_pos ASC)"


def _upsert_sql(bronze_rows: str) -> str:
    """Silver upserted with the deduplicated ``bronze_rows``, stamped with the default run."""
    return f"""
WITH src AS (
  SELECT * EXCLUDE (batch_id, source_path, row_pos, rk),
         TIMESTAMPTZ '2027-01-01 00:00:00+00' AS ingested_at, 'run_default' AS run_id
  FROM (SELECT *, {_DEDUP_RANK} AS rk FROM ({bronze_rows})) WHERE rk = 1
)
SELECT {_SILVER_COLUMNS_SQL} FROM silver_kpis s
WHERE NOT EXISTS (SELECT 1 FROM src WHERE src.kpi_code = s.kpi_code AND src.period = s.period)
UNION ALL
SELECT {_SILVER_COLUMNS_SQL} FROM src
"""


UPSERT_SQL = _upsert_sql("SELECT * FROM bronze_kpis")
MERGED_SILVER_SQL = _upsert_sql(PENDING_ROWS_SQL)

SILVER_GATE_SQL = " UNION ALL ".join(
    _rule_sql(rule, (f"({MERGED_SILVER_SQL})",)).replace(f"'({MERGED_SILVER_SQL})' AS table_name", "'silver_kpis' AS table_name")
    for rule in ("non_empty", "not_null", "unique_checksum", "unique_key", "known_period")
)

BATCH_FAULTS_SQL = """
SELECT batch_id, count(*) AS rows,
       count(*) FILTER (WHERE period = 'UNKNOWN_KY') AS unknown_period_rows,
       count(*) - count(DISTINCT checksum) - max(CASE WHEN checksum IS NULL THEN 1 ELSE 0 END)
         AS repeated_checksum_rows,
       count(*) FILTER (WHERE period = 'UNKNOWN_KY') > 0 AS blocking
FROM bronze_kpis
WHERE batch_id NOT IN (
  SELECT unnest(consumed_batches) FROM publish_log WHERE action = 'PUBLISH' AND ref = 'main')
GROUP BY batch_id
"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "publish_log")


def pending(spark: SparkSession, root: str) -> DataFrame:
    return B.pending_batches(read_bronze(spark, root), _log(spark, root))


def pending_rows(spark: SparkSession, root: str) -> DataFrame:
    return B.pending_rows(read_bronze(spark, root), _log(spark, root)).select(*BRONZE_COLUMNS)


def newest_batch(spark: SparkSession, root: str) -> DataFrame:
    return B.latest_batch(read_bronze(spark, root))


def winners(spark: SparkSession, root: str) -> DataFrame:
    return S.dedup_latest(read_bronze(spark, root))


def losers(spark: SparkSession, root: str) -> DataFrame:
    return S.dedup_discarded(read_bronze(spark, root)).select(*BRONZE_COLUMNS)


def upsert(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, run_id: str = DEFAULT_RUN_ID
) -> DataFrame:
    source = S.stamp_run(S.dedup_latest(read_bronze(spark, root)), run_ts, run_id)
    return S.upsert_by_key(read_silver_table(spark, root), source)


def merged_silver(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, run_id: str = DEFAULT_RUN_ID
) -> DataFrame:
    """Silver as a Silver run would publish it: the pending Bronze rows deduplicated and upserted."""
    rows = B.pending_rows(read_bronze(spark, root), _log(spark, root))
    merged, _, _ = S.merge_pending(read_silver_table(spark, root), rows, run_ts, run_id)
    return merged


def _both(spark: SparkSession, root: str, check) -> DataFrame:
    return check(read_bronze(spark, root), "bronze_kpis").unionByName(
        check(read_silver_table(spark, root), "silver_kpis")
    )


def non_empty(spark: SparkSession, root: str) -> DataFrame:
    return _both(spark, root, Q.check_non_empty)


def not_null(spark: SparkSession, root: str) -> DataFrame:
    return _both(spark, root, Q.check_not_null)


def unique_checksum(spark: SparkSession, root: str) -> DataFrame:
    return _both(spark, root, Q.check_unique_checksum)


def unique_key(spark: SparkSession, root: str) -> DataFrame:
    return _both(spark, root, Q.check_unique_key)


def known_period(spark: SparkSession, root: str) -> DataFrame:
    return _both(spark, root, Q.check_known_period)


def gate(spark: SparkSession, root: str) -> DataFrame:
    """The five Silver rules on the table this run would publish."""
    return Q.silver_rules(merged_silver(spark, root), "silver_kpis")


def batch_faults(spark: SparkSession, root: str) -> DataFrame:
    return Q.batch_gate_report(B.pending_rows(read_bronze(spark, root), _log(spark, root)))
