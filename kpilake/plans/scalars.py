"""Lookup jobs that show what each cleaning rule does to every distinct raw value.

Each job reads one column family of a lake table, takes the distinct values (a shuffle-side
aggregation whose output is bounded by the number of distinct texts, not rows) and applies the
rule as a native Column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilake.functions import (
    extract_period,
    nfc,
    normalize_status,
    parse_measure,
    period_sort_key,
    record_checksum,
    unit_from_code,
)
from kpilake.operators.records import is_kpi_code
from kpilake.plans.records import SQL_WHITESPACE
from kpilake.sources.tables import read_bronze, read_table

# Reference SQL (DuckDB dialect) for the period rules over every distinct raw period text.
PERIOD_LABELS_SQL = """
SELECT DISTINCT period AS period_text, nullif(regexp_extract(upper(period), 'Q[1-4]/[0-9]{4}'), '') AS period
FROM raw_kpi_records WHERE period IS NOT NULL
"""

SORT_KEYS_SQL = """
SELECT DISTINCT period AS period_text,
       CASE WHEN regexp_matches(period, 'Q[0-9]/[0-9]{4}') THEN CAST(regexp_extract(period, 'Q([0-9])/([0-9]{4})', 2) AS INT) * 10 + CAST(regexp_extract(period, 'Q([0-9])/([0-9]{4})', 1) AS INT) END AS sort_key
FROM raw_kpi_records WHERE period IS NOT NULL
"""

# Reference SQL (DuckDB dialect) for the cleaning rules over every distinct raw value.
_VERDICT = """CASE WHEN contains(st, 'KHÔNG ĐẠT') OR contains(st, 'FAILED') THEN 'KHÔNG ĐẠT'
            WHEN contains(st, 'CHƯA ĐẾN KỲ') OR contains(st, 'NOT DUE') THEN 'CHƯA ĐẾN KỲ ĐÁNH GIÁ'
            WHEN contains(st, 'ĐẠT') OR contains(st, 'PASSED') OR contains(st, 'SUCCESS') THEN 'ĐẠT'
            ELSE trim(replace(st, chr(10), ' '), {ws}) END"""

STATUS_LOOKUP_SQL = f"""
WITH t AS (
  SELECT raw_status, trim(upper(coalesce(nfc_normalize(raw_status), 'N/A')), {SQL_WHITESPACE}) AS st
  FROM (SELECT DISTINCT status AS raw_status FROM raw_kpi_records)
)
SELECT raw_status, {_VERDICT.format(ws=SQL_WHITESPACE)} AS status FROM t
"""

MEASURE_LOOKUP_SQL = f"""
WITH texts AS (
  SELECT DISTINCT text FROM (
    SELECT target_text AS text FROM raw_kpi_records UNION ALL SELECT actual_text FROM raw_kpi_records)
  WHERE text IS NOT NULL
), c AS (
  SELECT text, trim(text, {SQL_WHITESPACE}) AS s,
         trim(replace(replace(trim(text, {SQL_WHITESPACE}), '%', ''), ',', '.'), {SQL_WHITESPACE}) AS cand
  FROM texts
)
SELECT text,
       CASE WHEN s IN ('', 'N/A') THEN NULL
            WHEN regexp_full_match(cand, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(cand AS DOUBLE) END AS value
FROM c
"""

UNIT_LOOKUP_SQL = f"""
SELECT kpi_code,
       trim(split_part(upper(trim(nfc_normalize(kpi_code), {SQL_WHITESPACE})), '-', 1), {SQL_WHITESPACE}) AS unit_code
FROM (SELECT DISTINCT kpi_code FROM raw_kpi_records WHERE contains(upper(kpi_code), 'MT'))
"""

CHECKSUM_AUDIT_SQL = f"""
WITH f AS (
  SELECT batch_id, source_path, row_pos, checksum AS stored,
         sha256(concat_ws('_',
           trim(coalesce(source_path, ''), {SQL_WHITESPACE}),
           upper(trim(coalesce(kpi_code, ''), {SQL_WHITESPACE})),
           upper(trim(coalesce(period, ''), {SQL_WHITESPACE})),
           lower(trim(coalesce(frequency, ''), {SQL_WHITESPACE})),
           lower(trim(coalesce(target_text, ''), {SQL_WHITESPACE})),
           lower(trim(coalesce(actual_text, ''), {SQL_WHITESPACE})),
           trim(coalesce(status, ''), {SQL_WHITESPACE}))) AS checksum
  FROM bronze_kpis
)
SELECT batch_id, source_path, row_pos, checksum, coalesce(checksum = stored, false) AS matches FROM f
"""


def status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw status (NULL included) with its normalised verdict."""
    raw = read_table(spark, root, "raw_kpi_records").select(F.col("status").alias("raw_status")).distinct()
    return raw.select("raw_status", normalize_status(nfc(F.col("raw_status"))).alias("status"))


def measure_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-NULL target or achieved text with its parsed number."""
    raw = read_table(spark, root, "raw_kpi_records")
    texts = (
        raw.select(F.explode(F.array("target_text", "actual_text")).alias("text"))
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    return texts.select("text", parse_measure(F.col("text")).alias("value"))


def checksum_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze row's recomputed fingerprint and whether it equals the stored one."""
    bronze = read_bronze(spark, root)
    fresh = record_checksum(
        "source_path", "kpi_code", "period", "frequency", "target_text", "actual_text", "status"
    )
    return bronze.select(
        "batch_id",
        "source_path",
        "row_pos",
        fresh.alias("checksum"),
        F.coalesce(fresh == F.col("checksum"), F.lit(False)).alias("matches"),
    )


def unit_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct KPI-row code with the unit it belongs to."""
    codes = (
        read_table(spark, root, "raw_kpi_records")
        .select("kpi_code")
        .filter(is_kpi_code(F.col("kpi_code")))
        .distinct()
    )
    return codes.select("kpi_code", unit_from_code(nfc(F.col("kpi_code"))).alias("unit_code"))


def _period_texts(spark: SparkSession, root: str) -> DataFrame:
    return (
        read_table(spark, root, "raw_kpi_records")
        .select(F.col("period").alias("period_text"))
        .filter(F.col("period_text").isNotNull())
        .distinct()
    )


def period_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-NULL raw period text with the quarter label found in it."""
    return _period_texts(spark, root).select("period_text", extract_period("period_text").alias("period"))


def sort_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-NULL raw period text with its chronological sort key."""
    return _period_texts(spark, root).select(
        "period_text", period_sort_key("period_text").alias("sort_key")
    )
