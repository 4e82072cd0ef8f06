"""Measure parsing: target and achieved texts to numbers, with a comma as the decimal mark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpilake.functions.text import col_of, strip

# Optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_measure(c: Column | str) -> Column:
    """'86,17%' -> 86.17, '1,000' -> 1.0; blank, 'N/A' and anything not plainly numeric -> NULL."""
    stripped = strip(col_of(c))
    candidate = strip(F.translate(stripped, ",%", "."))
    return (
        F.when((stripped == "") | (stripped == "N/A"), F.lit(None).cast("double"))
        .when(candidate.rlike(NUMBER_PATTERN), candidate.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
