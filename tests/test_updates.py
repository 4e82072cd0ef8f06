"""Marts updated from changes equal rebuilt ones, and interrupted extraction goes on where it stopped."""

from __future__ import annotations

import os
import random
from datetime import datetime, timezone

import pytest
from conftest import rows
from pyspark.sql import functions as F
from kpilake.operators import reply_store as R
from kpilake.operators import silver as S
from kpilake.plans import ingest
from kpilake.schema import  SILVER_COLUMNS, SILVER_SCHEMA
from kpilake.sources.tables import read_table

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
DAY = datetime(2026, 1, 5, tzinfo=timezone.utc)


def made_up_silver(spark, rng: random.Random, n: int, run: str):
    """Silver rows of few KPIs and quarters, so that merges often meet; KPIs change their unit and objective."""
    found = {}
    for _ in range(n):
        key = (f"K{rng.randrange(6)}", f"Q{rng.randint(1, 4)}/{rng.randint(2024, 2025)}")
        row = dict.fromkeys(SILVER_COLUMNS) | {
            "kpi_code": key[0], "period": key[1], "unit_code": rng.choice("AB"), "objective": rng.choice([None, "x", "y"]),
            "actual_value": rng.choice([None, 0.0, 1.0, 2.0]), "status": rng.choice(["ĐẠT", "KHÔNG ĐẠT", "CHƯA ĐẾN KỲ ĐÁNH GIÁ"]), "run_id": run,
        }
        found[key] = tuple(row[c] for c in SILVER_COLUMNS)
    return spark.createDataFrame(list(found.values()), SILVER_SCHEMA)


def test_replies_survive_a_run_that_fails(spark, tmp_path):
    store, files = f"{tmp_path}/replies", spark.createDataFrame(
        [(f"staging/{n:02}.pdf", DAY, 9, bytearray(b"%PDF")) for n in range(12)] + [("staging/x.png", DAY, 9, bytearray(b"p"))],
        "path string, modification_time timestamp, length long, content binary",
    )

    def factory(broken: str | None):
        def extract(document: dict) -> str:
            if document["path"] == broken:
                raise SystemExit("the worker dies")  # not an extractor's error, so the job fails
            if document["path"].endswith("03.pdf"):
                raise ValueError("unreadable")
            return "[]"

        return lambda: extract

    with pytest.raises(Exception):
        R.ask_missing(files, store, R.asking_extractor(factory("staging/11.pdf")))
    before = {r.path for r in R.asked(spark, store).where("response is not null").collect()}
    assert before and "staging/11.pdf" not in before
    R.ask_missing(files, store, R.asking_extractor(factory(None)))
    found = {r.path: (r.calls, r.response, r.error) for r in R.replies(spark, store).collect()}
    assert len(found) == 12 and found["staging/03.pdf"][1:] == (None, "ValueError: unreadable")
    assert all(found[path][:2] == (1, "[]") for path in before | {"staging/11.pdf"})
    changed = files.withColumn("length", F.lit(10).cast("long")).where("path like '%00.pdf'")
    R.ask_missing(changed, store, R.asking_extractor(factory(None)))
    assert R.replies(spark, store).where("path like '%00.pdf'").count() == 2


def test_extraction_in_two_runs(spark):
    found = {r.path: r for r in ingest.extraction_in_two_runs(spark, ROOT).collect()}
    files = R.extractable(read_table(spark, ROOT, "pdf_reports")).collect()
    first = sorted(r.path for r in files)[: len(files) // 2]
    want = {r.path: (2 if r.path in first and r.response is None else 1, r.response, r.error) for r in files}
    assert {path: (r.calls, r.response, r.error) for path, r in found.items()} == want
