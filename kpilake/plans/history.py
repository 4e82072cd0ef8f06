"""Reports on how results came about, over a lake root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpilake.operators import history as H
from kpilake.operators import reports as R
from kpilake.sources.tables import read_bronze, read_silver_table, read_table

RESTATEMENTS_SQL = """
WITH submissions AS (
  SELECT * FROM bronze_kpis WHERE period <> 'UNKNOWN_KY'
  QUALIFY row_number() OVER (PARTITION BY kpi_code, period, batch_id ORDER BY source_path DESC, row_pos) = 1
), pairs AS (
  SELECT *, lag(batch_id) OVER w AS prev_batch_id, lag(target_text) OVER w AS prev_target_text,
         lag(actual_text) OVER w AS prev_actual_text, lag(status) OVER w AS prev_status, lag(actual_value) OVER w AS prev_value
  FROM submissions WINDOW w AS (PARTITION BY kpi_code, period ORDER BY batch_id)
)
SELECT kpi_code, period, batch_id, prev_batch_id, source_path, prev_target_text, target_text, prev_actual_text, actual_text,
       prev_status, status, actual_value - prev_value AS value_change
FROM pairs
WHERE prev_batch_id IS NOT NULL AND (target_text IS DISTINCT FROM prev_target_text
  OR actual_text IS DISTINCT FROM prev_actual_text OR status IS DISTINCT FROM prev_status)
"""


def restated_results(spark: SparkSession, root: str) -> DataFrame:
    return H.restatements(read_bronze(spark, root))


def failed_series(spark: SparkSession, root: str) -> DataFrame:
    return H.failure_streaks(read_silver_table(spark, root))


def period_proposals(spark: SparkSession, root: str) -> DataFrame:
    return H.missing_period_proposals(
        read_bronze(spark, root), read_silver_table(spark, root), read_table(spark, root, "publish_log")
    )


def gaps(spark: SparkSession, root: str) -> DataFrame:
    """The quarters missing from each KPI's reports."""
    return R.reporting_gaps(read_silver_table(spark, root))


def doubtful_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Results whose verdict contradicts their numbers."""
    return R.verdict_conflicts(read_silver_table(spark, root))


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Each KPI's year in one row."""
    return R.annual_scorecard(read_silver_table(spark, root), read_table(spark, root, "units"))
