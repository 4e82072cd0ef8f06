"""Rates shown in the marts, rounded half up to two decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpilake.functions.text import col_of


def completion_pct(passed: Column | str, evaluated: Column | str) -> Column:
    """passed / evaluated * 100; NULL when nothing was evaluated."""
    return F.round(F.try_divide(col_of(passed), col_of(evaluated)) * 100, 2)


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous * 100; NULL if either is NULL or previous is 0."""
    cur, prev = col_of(current).cast("double"), col_of(previous).cast("double")
    return F.round(F.try_divide(cur - prev, prev) * 100, 2)
