"""Quarter labels: finding them in free text and ordering them in time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpilake.functions.text import col_of
from kpilake.schema import UNKNOWN_PERIOD

QUARTER_LABEL = r"Q[1-4]/[0-9]{4}"
SORT_KEY_PATTERN = r"Q([0-9])/([0-9]{4})"


def extract_period(c: Column | str) -> Column:
    """First 'Qn/yyyy' (n in 1..4) of the upper-cased text, or NULL."""
    return F.regexp_substr(F.upper(col_of(c)), F.lit(QUARTER_LABEL))


def period_sort_key(c: Column | str) -> Column:
    """year * 10 + quarter digit of the first case-sensitive 'Qd/yyyy' match, else NULL."""
    c = col_of(c)
    year = F.regexp_extract(c, SORT_KEY_PATTERN, 2).cast("int")
    quarter = F.regexp_extract(c, SORT_KEY_PATTERN, 1).cast("int")
    return F.when(c.rlike(SORT_KEY_PATTERN), year * 10 + quarter).cast("int")


def default_period(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(UNKNOWN_PERIOD))
