"""Text cleaning as native Column expressions.

Stripping follows Python's ``str.strip()``: every Unicode white-space character is removed at both
ends, including the information separators U+001C to U+001F, while inner white space is kept.
Unicode NFC is the one step Spark has no native function for; it is applied through an Arrow-batched
pandas UDF that only receives values which can change under NFC, so clean text never leaves the JVM.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Characters Python's str.isspace() accepts, as a regex class usable by Java regex and RE2.
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# The same characters as a plain set, for trimming without a regex.
WHITESPACE_CHARS = "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def collapse_spaces(c: Column | str) -> Column:
    """Turn every run of white space into one space, then strip."""
    return strip(F.regexp_replace(col_of(c), f"{WHITESPACE_CLASS}+", " "))


@functools.lru_cache(maxsize=1)
def nfc_unstable_chars() -> str:
    """The characters whose presence means NFC may change a string, as one string.

    Derived from the running Python's Unicode database: every combining mark, characters that NFC
    rewrites on their own, and characters that compose with a preceding one. A string with none of
    them is already in NFC.
    """
    unstable: set[int] = set()
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.category(ch).startswith("M") or unicodedata.combining(ch):
            unstable.add(cp)
        elif unicodedata.normalize("NFC", ch) != ch:
            unstable.add(cp)
        decomposition = unicodedata.decomposition(ch)
        if decomposition and not decomposition.startswith("<"):
            parts = decomposition.split()
            if len(parts) == 2:
                unstable.add(int(parts[1], 16))
    # Hangul vowel and trailing jamo compose with a preceding syllable part.
    unstable.update(range(0x1161, 0x1176))
    unstable.update(range(0x11A8, 0x11C3))
    return "".join(chr(cp) for cp in sorted(unstable))


def may_change_under_nfc(c: Column) -> Column:
    """True when ``c`` holds a character NFC can change: deleting those characters shortens it.

    ``translate`` looks each character up in a hash table, far cheaper than a regex class of
    thousands of code points.
    """
    return F.length(F.translate(c, nfc_unstable_chars(), "")) < F.length(c)


@pandas_udf(T.StringType())
def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: v if v is None else unicodedata.normalize("NFC", v))


def nfc(c: Column | str) -> Column:
    """Unicode NFC. Only values containing a character that NFC can change are sent to Python."""
    c = col_of(c)
    return F.coalesce(_nfc_batch(F.when(may_change_under_nfc(c), c)), c)


@pandas_udf(T.ArrayType(T.StringType()))
def _nfc_arrays(values: pd.Series) -> pd.Series:
    def one(texts):
        if texts is None:
            return None
        return [v if v is None else unicodedata.normalize("NFC", v) for v in texts]

    return values.map(one)


def nfc_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """NFC of several text columns with one pre-check and one Python call per row that needs it.

    The columns of a row are tested together (one check over their concatenation); only rows with a
    character NFC can change send their values, as one array, to the Arrow-batched helper.
    """
    probe = may_change_under_nfc(F.concat_ws("\u0001", *[F.col(n) for n in names]))
    fixed = "_nfc_fixed"
    out = df.withColumn(fixed, _nfc_arrays(F.when(probe, F.array(*[F.col(n) for n in names]))))
    for i, n in enumerate(names):
        out = out.withColumn(n, F.when(F.col(fixed).isNotNull(), F.col(fixed)[i]).otherwise(F.col(n)))
    return out.drop(fixed)

