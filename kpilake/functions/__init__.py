"""Scalar rules as native Spark Column expressions (plus NFC, the one Arrow-batched helper)."""

from kpilake.functions.keys import (
    clean_code,
    record_checksum,
    run_label,
    source_basename,
    unit_from_code,
)
from kpilake.functions.measure import parse_measure
from kpilake.functions.metrics import completion_pct, growth_pct
from kpilake.functions.period import default_period, extract_period, period_sort_key
from kpilake.functions.status import normalize_status
from kpilake.functions.text import collapse_spaces, nfc, nfc_columns, strip

__all__ = [
    "clean_code",
    "collapse_spaces",
    "completion_pct",
    "default_period",
    "extract_period",
    "growth_pct",
    "nfc",
    "nfc_columns",
    "normalize_status",
    "parse_measure",
    "period_sort_key",
    "record_checksum",
    "run_label",
    "source_basename",
    "strip",
    "unit_from_code",
]
