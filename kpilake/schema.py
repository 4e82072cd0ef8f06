"""Column names, status labels and table schemas shared by every layer."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# Normalised verdicts, as written in the reports (Vietnamese).
PASS = "ĐẠT"
FAIL = "KHÔNG ĐẠT"
NOT_DUE = "CHƯA ĐẾN KỲ ĐÁNH GIÁ"

# Sentinel period for a document whose period could not be voted.
UNKNOWN_PERIOD = "UNKNOWN_KY"

# Default build time used when a caller gives none, so reruns are repeatable.
DEFAULT_RUN_TS = datetime(2027, 1, 1, 0, 0, 0, tzinfo=timezone.utc)
DEFAULT_RUN_ID = "run_default"

KEY = ["kpi_code", "period"]
ORDERING = ["batch_id", "source_path", "row_pos"]

# The nine fields an extractor returns for each KPI row.
RECORD_FIELDS = [
    "kpi_code",
    "period",
    "objective",
    "frequency",
    "target_text",
    "actual_text",
    "status",
    "cause",
    "corrective_action",
]
# Fields that default to '' rather than 'N/A' when missing.
EMPTY_DEFAULT_FIELDS = ("cause", "corrective_action")

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

RAW_RECORD_COLUMNS = ["batch_id", "source_path", "row_pos", *RECORD_FIELDS]

BRONZE_DATA_COLUMNS = [
    "source_file",
    "kpi_code",
    "unit_code",
    "period",
    "objective",
    "frequency",
    "target_text",
    "target_value",
    "actual_text",
    "actual_value",
    "status",
    "cause",
    "corrective_action",
    "checksum",
]
BRONZE_COLUMNS = [*BRONZE_DATA_COLUMNS, *ORDERING]
SILVER_COLUMNS = [*BRONZE_DATA_COLUMNS, "ingested_at", "run_id"]

_DOUBLES = {"target_value", "actual_value"}
_LONGS = {"batch_id", "row_pos"}


def _field(name: str) -> T.StructField:
    if name in _DOUBLES:
        return T.StructField(name, T.DoubleType())
    if name in _LONGS:
        return T.StructField(name, T.LongType())
    if name == "ingested_at":
        return T.StructField(name, T.TimestampType())
    return T.StructField(name, T.StringType())


BRONZE_SCHEMA = T.StructType([_field(c) for c in BRONZE_COLUMNS])
SILVER_SCHEMA = T.StructType([_field(c) for c in SILVER_COLUMNS])

# Gold marts: column order is part of the published contract.
UNIT_SUMMARY_COLUMNS = [
    "period",
    "unit_code",
    "evaluated_count",
    "passed_count",
    "failed_count",
    "completion_pct",
    "built_at",
]
KPI_DETAIL_COLUMNS = [
    "kpi_code",
    "unit_code",
    "unit_name",
    "period",
    "objective",
    "frequency",
    "target_text",
    "actual_text",
    "actual_value",
    "status",
    "cause",
    "corrective_action",
    "source_file",
    "built_at",
]
PERIOD_COMPARISON_COLUMNS = [
    "kpi_code",
    "unit_code",
    "unit_name",
    "period",
    "actual_value",
    "prev_period",
    "prev_actual_value",
    "growth_pct",
    "built_at",
]
KPI_DICTIONARY_COLUMNS = [
    "kpi_code",
    "unit_code",
    "unit_name",
    "objective",
    "first_period",
    "last_period",
    "detail_table",
    "summary_table",
    "comparison_table",
    "join_key",
    "built_at",
]

MART_KEYS = {
    "unit_summary": ["period", "unit_code"],
    "kpi_detail": ["kpi_code", "period"],
    "period_comparison": ["kpi_code", "period"],
    "kpi_dictionary": ["kpi_code", "unit_code"],
}
MARTS = list(MART_KEYS)

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

PUBLISH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("base_seq", T.LongType()),
        T.StructField("commit_hash", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("ref_type", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("consumed_batches", T.ArrayType(T.LongType())),
        T.StructField("author", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("properties", T.StringType()),
    ]
)

INGEST_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

REPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
