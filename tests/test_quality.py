"""Quality rules, gates and listings against values worked out by hand. All rows are made up."""

from __future__ import annotations

import pytest

from kpilake.operators import preview, quality

ROWS = [
    ("A-MT01", "Q1/2025", "x", "c1"), ("A-MT01", "Q1/2025", "x", "c1"), ("A-MT01", "Q1/2025", None, "c2"),
    (None, "Q4/2024", "x", None), (None, "Q4/2024", "x", None), ("B-MT01", "UNKNOWN_KY", "x", "c3"),
]


@pytest.fixture
def silver(spark):
    return spark.createDataFrame(ROWS, "kpi_code string, period string, status string, checksum string")


def _found(report):
    return [(r.rule, r.violations, r.passed) for r in report.collect()]


def test_each_rule_counts_its_violations(silver):
    expected = [("non_empty", 0), ("not_null", 3), ("unique_checksum", 2), ("unique_key", 2), ("known_period", 1)]
    expected = [(rule, n, n == 0) for rule, n in expected]
    assert _found(quality.silver_rules(silver)) == expected
    checks = (
        quality.check_non_empty, quality.check_not_null, quality.check_unique_checksum, quality.check_unique_key,
        quality.check_known_period,
    )
    assert [_found(check(silver, "t"))[0] for check in checks] == expected
    assert _found(quality.check_non_empty(silver.limit(0), "t")) == [("non_empty", 1, False)]


def test_the_silver_gate_reads_its_table_once(silver, tmp_path):
    silver.write.parquet(f"{tmp_path}/silver")
    report = quality.silver_rules(silver.sparkSession.read.parquet(f"{tmp_path}/silver"))
    assert report._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert _found(report) == _found(quality.silver_rules(silver))
    assert _found(quality.silver_rules(silver.limit(0)))[0] == ("non_empty", 1, False)


def test_gold_gate_refuses_impossible_rates(spark):
    summary = spark.createDataFrame([(100.0,), (0.0,), (None,), (100.5,), (-1.0,)], "completion_pct double")
    report = quality.gold_rules(summary, summary)
    assert _found(report) == [("non_empty", 0, True), ("completion_range", 2, False), ("non_empty", 0, True)]
    with pytest.raises(quality.DataQualityError, match="completion_range on unit_summary has 2"):
        quality.enforce(report, "gold gate")


def test_listings_follow_time_and_previews_count_all_rows(spark):
    periods = [("B", "Q1/2026"), ("A", "Q1/2026"), ("A", "Q4/2025"), ("A", "Q2/2025")]
    table = spark.createDataFrame(periods, "unit_code string, period string")
    assert [tuple(r) for r in preview.summary_listing(table, 3).collect()] == [("A", "Q2/2025"), ("A", "Q4/2025"), ("A", "Q1/2026")]
    batch = spark.createDataFrame([("b", 0), ("a", 1), ("a", 0)], "source_path string, row_pos long")
    assert [tuple(r) for r in preview.preview_bronze(batch, 2).collect()] == [("a", 0, 3), ("a", 1, 3)]
    with pytest.raises(ValueError):
        preview.preview_bronze(batch, 501)
