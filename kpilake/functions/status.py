"""Status normalisation: free-text verdicts to PASS, FAIL or NOT_DUE by substring rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpilake.functions.text import col_of, collapse_spaces, strip
from kpilake.schema import FAIL, NOT_DUE, PASS

# Substrings tested on the upper-cased text, in order; the first rule that matches wins.
FAIL_MARKERS = ("KHÔNG ĐẠT", "FAILED")
NOT_DUE_MARKERS = ("CHƯA ĐẾN KỲ", "NOT DUE")
PASS_MARKERS = ("ĐẠT", "PASSED", "SUCCESS")
# Negated passes that the default rules read as PASS; strict mode reads them as FAIL.
STRICT_FAIL_MARKERS = ("CHƯA ĐẠT", "NOT PASSED", "UNSUCCESSFUL")


def _any(c: Column, markers: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for m in markers:
        cond = cond | c.contains(m)
    return cond


def normalize_status(c: Column | str, strict: bool = False) -> Column:
    """Normalised verdict of a status text that is already in NFC.

    NULL reads as 'N/A'. By default a substring match decides, so negations such as 'CHƯA ĐẠT'
    contain 'ĐẠT' and count as a pass; ``strict=True`` collapses inner white space first and treats
    those negations as failures. Unrecognised text is returned upper-cased and stripped, with
    line breaks turned into spaces.
    """
    text = strip(F.upper(F.coalesce(col_of(c), F.lit("N/A"))))
    probe = collapse_spaces(text) if strict else text
    fail = _any(probe, FAIL_MARKERS + (STRICT_FAIL_MARKERS if strict else ()))
    return (
        F.when(fail, F.lit(FAIL))
        .when(_any(probe, NOT_DUE_MARKERS), F.lit(NOT_DUE))
        .when(_any(probe, PASS_MARKERS), F.lit(PASS))
        .otherwise(strip(F.regexp_replace(text, "\n", " ")))
    )
