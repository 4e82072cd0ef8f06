"""Record-level jobs over the extracted records of a lake root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpilake.functions.text import WHITESPACE_CHARS
from kpilake.operators import records as R
from kpilake.sources.tables import read_table

# Reference SQL (DuckDB dialect) for the record jobs whose result plain SQL states exactly.
KPI_ROWS_SQL = """
SELECT batch_id, source_path, row_pos, kpi_code, period, objective, frequency,
       target_text, actual_text, status, cause, corrective_action
FROM raw_kpi_records
WHERE contains(upper(kpi_code), 'MT')
"""

DOCUMENT_PERIODS_SQL = """
WITH kept AS (
  SELECT DISTINCT batch_id, source_path, row_pos,
         regexp_extract(upper(period), 'Q[1-4]/[0-9]{4}') AS vote
  FROM raw_kpi_records WHERE contains(upper(kpi_code), 'MT')
), tally AS (
  SELECT batch_id, source_path, nullif(vote, '') AS vote, count(*) AS n
  FROM kept GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY batch_id, source_path
    ORDER BY vote IS NULL, n DESC,
             CAST(substr(vote, 4, 4) AS INT) * 10 + CAST(substr(vote, 2, 1) AS INT) DESC) AS rk
  FROM tally
)
SELECT batch_id, source_path, vote AS period, CASE WHEN vote IS NULL THEN 0 ELSE n END AS votes
FROM ranked WHERE rk = 1
"""


def _sql_chars(text: str) -> str:
    """A DuckDB expression spelling ``text`` with chr() calls, for characters that do not print."""
    return "(" + " || ".join(f"chr({ord(c)})" for c in text) + ")"


# The white-space set that strip() removes, as a DuckDB expression for trim().
SQL_WHITESPACE = _sql_chars(WHITESPACE_CHARS)
_WS = SQL_WHITESPACE

BRONZE_ROWS_SQL = rf"""
WITH uniq AS (
  SELECT * FROM raw_kpi_records
  QUALIFY row_number() OVER (PARTITION BY batch_id, source_path, row_pos) = 1
), kept AS (
  SELECT batch_id, source_path, row_pos,
         nfc_normalize(kpi_code) AS kpi_code,
         nullif(regexp_extract(upper(nfc_normalize(period)), 'Q[1-4]/[0-9]{{4}}'), '') AS vote,
         coalesce(nfc_normalize(objective), 'N/A') AS objective,
         coalesce(nfc_normalize(frequency), 'N/A') AS frequency,
         coalesce(nfc_normalize(target_text), 'N/A') AS target_text,
         coalesce(nfc_normalize(actual_text), 'N/A') AS actual_text,
         coalesce(nfc_normalize(status), 'N/A') AS status,
         coalesce(nfc_normalize(cause), '') AS cause,
         coalesce(nfc_normalize(corrective_action), '') AS corrective_action
  FROM uniq WHERE contains(upper(kpi_code), 'MT')
), tally AS (
  SELECT batch_id, source_path, vote, count(*) AS n FROM kept WHERE vote IS NOT NULL GROUP BY ALL
), winner AS (
  SELECT batch_id, source_path, vote AS voted FROM tally
  QUALIFY row_number() OVER (
    PARTITION BY batch_id, source_path
    ORDER BY n DESC, CAST(substr(vote, 4, 4) AS INT) * 10 + CAST(substr(vote, 2, 1) AS INT) DESC) = 1
), rec AS (
  SELECT k.*, upper(trim(k.kpi_code, {_WS})) AS code,
         trim(coalesce(w.voted, 'UNKNOWN_KY'), {_WS}) AS doc_period,
         trim(upper(k.status), {_WS}) AS st,
         trim(k.target_text, {_WS}) AS t_text, trim(k.actual_text, {_WS}) AS a_text,
         trim(trim(replace(replace(trim(k.target_text, {_WS}), '%', ''), ',', '.')), {_WS}) AS t_num,
         trim(trim(replace(replace(trim(k.actual_text, {_WS}), '%', ''), ',', '.')), {_WS}) AS a_num
  FROM kept k LEFT JOIN winner w ON w.batch_id = k.batch_id AND w.source_path = k.source_path
), clean AS (
  SELECT *,
         CASE WHEN contains(st, 'KHÔNG ĐẠT') OR contains(st, 'FAILED') THEN 'KHÔNG ĐẠT'
              WHEN contains(st, 'CHƯA ĐẾN KỲ') OR contains(st, 'NOT DUE') THEN 'CHƯA ĐẾN KỲ ĐÁNH GIÁ'
              WHEN contains(st, 'ĐẠT') OR contains(st, 'PASSED') OR contains(st, 'SUCCESS') THEN 'ĐẠT'
              ELSE trim(replace(st, chr(10), ' '), {_WS}) END AS verdict
  FROM rec
)
SELECT regexp_extract(source_path, '[^/]*$') AS source_file,
       code AS kpi_code,
       trim(split_part(code, '-', 1), {_WS}) AS unit_code,
       doc_period AS period,
       trim(objective, {_WS}) AS objective,
       trim(frequency, {_WS}) AS frequency,
       t_text AS target_text,
       CASE WHEN t_text IN ('', 'N/A') THEN NULL
            WHEN regexp_full_match(t_num, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t_num AS DOUBLE) END AS target_value,
       a_text AS actual_text,
       CASE WHEN a_text IN ('', 'N/A') THEN NULL
            WHEN regexp_full_match(a_num, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(a_num AS DOUBLE) END AS actual_value,
       verdict AS status,
       trim(cause, {_WS}) AS cause,
       trim(corrective_action, {_WS}) AS corrective_action,
       sha256(concat_ws('_', trim(source_path, {_WS}), upper(code), upper(doc_period),
                        lower(trim(frequency, {_WS})), lower(t_text), lower(a_text), trim(verdict, {_WS})))
         AS checksum,
       batch_id, source_path, row_pos
FROM clean
"""


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_kpi_records")


def kpi_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_kpi_rows(_raw(spark, root))


def document_periods(spark: SparkSession, root: str) -> DataFrame:
    return R.modal_period(_raw(spark, root))


def document_period_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return R.period_conflicts(_raw(spark, root))


def record_periods(spark: SparkSession, root: str) -> DataFrame:
    return R.assign_document_period(_raw(spark, root))


def bronze_from_records(spark: SparkSession, root: str) -> DataFrame:
    return R.records_to_bronze(_raw(spark, root))
