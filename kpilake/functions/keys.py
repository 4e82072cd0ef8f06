"""Derived keys: unit code, file name, record fingerprint and run labels."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpilake.functions.text import col_of, strip


def clean_code(c: Column | str) -> Column:
    return F.upper(strip(col_of(c)))


def unit_from_code(c: Column | str) -> Column:
    """Text before the first '-', stripped and upper-cased; the whole code when it has no hyphen."""
    return strip(F.substring_index(clean_code(c), "-", 1))


def source_basename(c: Column | str) -> Column:
    """File name: the text after the last '/'."""
    return F.substring_index(col_of(c), "/", -1)


def record_checksum(
    source_path: Column | str,
    kpi_code: Column | str,
    period: Column | str,
    frequency: Column | str,
    target_text: Column | str,
    actual_text: Column | str,
    status: Column | str,
) -> Column:
    """SHA-256 hex over seven stripped parts joined by '_'; NULL parts count as ''.

    The full object key is part of the fingerprint, so renaming a file changes it; objective,
    cause and action are not, so editing them does not.
    """

    def part(c: Column | str) -> Column:
        return strip(F.coalesce(col_of(c), F.lit("")))

    text = F.concat_ws(
        "_",
        part(source_path),
        F.upper(part(kpi_code)),
        F.upper(part(period)),
        F.lower(part(frequency)),
        F.lower(part(target_text)),
        F.lower(part(actual_text)),
        part(status),
    )
    return F.sha2(text, 256)


def run_label(prefix: str, ts: datetime, unique: bool = True) -> str:
    """'<prefix>_YYYYMMDD_HHMMSS', plus a short random suffix so two runs in one second differ."""
    label = f"{prefix}_{ts.strftime('%Y%m%d_%H%M%S')}"
    return f"{label}_{uuid.uuid4().hex[:8]}" if unique else label
