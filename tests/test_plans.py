"""Physical plans: Silver and Gold stay in the JVM, and scans read only the columns they need."""

from __future__ import annotations

import pytest

from kpilake.plans import ingest, silver


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _read_schemas(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if line.startswith("ReadSchema:")]


@pytest.mark.parametrize(
    "job",
    [silver.winners, silver.pending, silver.merged_silver],
)
def test_no_python_in_silver_and_gold(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_listing_and_pending_scans_skip_file_contents(spark, sf001, capsys):
    for job in (ingest.scanned, ingest.pending_files, ingest.routed):
        schemas = _read_schemas(_plan(job(spark, sf001), capsys))
        assert schemas and all("content" not in s for s in schemas)
