"""Reports over made-up Silver rows, with results written by hand."""

from __future__ import annotations

from conftest import rows

from kpilake.operators import reports as R

FIELDS = "kpi_code string, period string, unit_code string, objective string, target_text string, actual_text string, target_value double, actual_value double, status string"
PASS, FAIL, LATER = "ĐẠT", "KHÔNG ĐẠT", "CHƯA ĐẾN KỲ ĐÁNH GIÁ"


def silver(spark, *results):
    """Rows of (kpi_code, period, target, actual, status)."""
    return spark.createDataFrame([(k, p, k[:1], f"{k} {p}", str(t), str(a), t, a, s) for k, p, t, a, s in results], FIELDS)


def test_gaps_in_reporting(spark):
    table = silver(
        spark, ("A1", "Q3/2025", None, None, LATER), ("A1", "Q2/2026", None, None, PASS), ("B1", "Q4/2025", None, None, FAIL),
        ("B1", "UNKNOWN_KY", None, None, PASS), ("C1", "Q2/2026\n", None, None, PASS), ("D1", "Q2/2026", None, None, None),
    )
    assert rows(R.reporting_gaps(table)) == [
        ("A1", "A", "Q3/2025", "Q4/2025", "Q1/2026", 2, "Q2/2026"), ("B1", "B", "Q4/2025", "Q1/2026", "Q2/2026", 2, None),
    ]
    assert R.reporting_gaps(table.limit(0)).collect() == []


def test_verdicts_against_numbers(spark):
    table = silver(
        spark, ("A1", "Q1/2026", 10.0, 12.0, PASS), ("A1", "Q2/2026", 10.0, 8.0, FAIL), ("A1", "Q3/2026", 10.0, 7.0, PASS),
        ("B1", "Q1/2026", 15.0, 18.0, FAIL), ("B1", "Q2/2026", 15.0, 11.0, PASS), ("B1", "Q3/2026", 15.0, 20.0, PASS),
        ("C1", "Q1/2026", 1.0, 2.0, PASS), ("C1", "Q2/2026", 1.0, 2.0, FAIL), ("D1", "Q1/2026", None, 2.0, FAIL), ("A1", "Q4/2026", 1.0, float("nan"), PASS),
    )
    found = [(r.kpi_code, r.period, r.direction, r.counted_rows, r.fitting_rows) for r in R.verdict_conflicts(table).collect()]
    assert sorted(found) == [("A1", "Q3/2026", "HIGHER", 3, 2), ("B1", "Q3/2026", "LOWER", 3, 2)]


def test_scorecard_of_a_year(spark):
    units = spark.createDataFrame([("A", "Unit A")], "unit_code string, unit_name string")
    table = silver(
        spark, ("A1", "Q1/2026", 1.0, 2.0, PASS), ("A1", "Q3/2026", 1.0, 0.0, FAIL), ("A1", "Q4/2026", 1.0, None, LATER), ("B1", "Q2/2025", 1.0, None, None),
    )
    assert rows(R.annual_scorecard(table, units)) == [
        ("A1", 2026, "A", "Unit A", "A1 Q4/2026", "2.0", PASS, None, None, "0.0", FAIL, "None", LATER, 2, 1, 50.0),
        ("B1", 2025, "B", None, "B1 Q2/2025", None, None, "None", None, None, None, None, None, 0, 0, None),
    ]
