"""Scalar rules as Column expressions, checked row by row against plain Python expectations."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from kpilake.functions import (
    extract_period,
    nfc,
    normalize_status,
    parse_measure,
    period_sort_key,
    record_checksum,
    unit_from_code,
)
from kpilake.schema import FAIL, NOT_DUE, PASS


def _eval(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_status_rules(spark):
    values = ["Đạt", "không đạt ", "Chưa đến kỳ đánh giá", "PASSED", "failed", None, "On hold\nlater", "CHƯA ĐẠT"]
    assert _eval(spark, normalize_status, values) == [PASS, FAIL, NOT_DUE, PASS, FAIL, "N/A", "ON HOLD LATER", PASS]
    strict = _eval(spark, lambda c: normalize_status(c, strict=True), ["CHƯA  ĐẠT", "Not passed"])
    assert strict == [FAIL, FAIL]


def test_measure_rules(spark):
    values = ["86,17%", "1,000", " 42 ", "N/A", "", "≥ 90%", "1.227,5", "-3.5e2", None, "abc"]
    assert _eval(spark, parse_measure, values) == [86.17, 1.0, 42.0, None, None, None, None, -350.0, None, None]


def test_period_rules(spark):
    values = ["Quý q2/2025 và Q3/2025", "Q5/2025", "n/a", None, "q1/2026"]
    assert _eval(spark, extract_period, values) == ["Q2/2025", None, None, None, "Q1/2026"]
    keys = _eval(spark, period_sort_key, ["Q1/2026", "Q4/2025", "q1/2026", "UNKNOWN_KY", "Q9/2020"])
    assert keys == [20261, 20254, None, None, 20209]


def test_unit_from_code(spark):
    assert _eval(spark, unit_from_code, [" vp-mt01", "KT-MT-02", "NOHYPHEN", "-MT01"]) == ["VP", "KT", "NOHYPHEN", ""]


@pytest.mark.parametrize(
    "text",
    [
        "Đạt",
        unicodedata.normalize("NFD", "Không đạt"),
        "Å and Å",  # composes to Å; the Angstrom sign is rewritten on its own
        "각",  # Hangul jamo compose into one syllable
        "plain ascii",
        None,
    ],
)
def test_nfc_matches_python(spark, text):
    expected = None if text is None else unicodedata.normalize("NFC", text)
    assert _eval(spark, nfc, [text]) == [expected]


def test_checksum_ignores_case_and_outer_space_of_texts(spark):
    df = spark.createDataFrame(
        [("s/a.docx", " vp-mt01", "q1/2026", "Quý", "90%", "92%", PASS), ("s/a.docx", "VP-MT01", "Q1/2026", "quý ", "90%", "92%", PASS)],
        "p string, k string, q string, f string, t string, a string, s string",
    )
    sums = [r.c for r in df.select(record_checksum("p", "k", "q", "f", "t", "a", "s").alias("c")).collect()]
    assert sums[0] == sums[1] and len(sums[0]) == 64
