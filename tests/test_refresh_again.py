"""Refreshes into a folder that earlier ones have written to, and reading back what they left."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from conftest import rows
from pyspark.sql import functions as F

from kpilake.operators import catalog as C
from kpilake.plans import catalog, layers
from kpilake.schema import MARTS, PUBLISH_LOG_SCHEMA
from kpilake.sources.tables import read_table

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
DAY = datetime(2027, 2, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """An output folder after one refresh with PDFs, and what that refresh reported to have written."""
    out = str(tmp_path_factory.mktemp("refreshed"))
    return out, layers.refresh_and_read_back(spark, ROOT, out).cache()


def test_refresh_returns_what_it_wrote(spark, refreshed):
    out, written = refreshed
    count = {r.written_to: r["count"] for r in written.groupBy("written_to").count().collect()}
    assert set(count) == {"ingest_ledger", "silver_kpis", "publish_log", *MARTS}
    for name in MARTS:
        assert spark.read.parquet(f"{out}/gold/{name}").count() == count[name]
    pdfs = read_table(spark, ROOT, "pdf_reports").select(F.col("path").alias("source_path"))
    ledger = written.where("written_to = 'ingest_ledger'")
    assert ledger.join(pdfs, "source_path").count() == pdfs.count()
    assert ledger.join(pdfs, "source_path").where("outcome = 'SUCCESS'").count() > 0
    assert written.where("written_to = 'publish_log'").select("action").distinct().collect() == [("PUBLISH",)]


def test_second_refresh_with_nothing_to_read(spark, refreshed):
    """Files that stay pending because they are unsupported or fail give a batch without rows, which is no error."""
    out, _ = refreshed
    before = rows(layers.current_silver(spark, ROOT, out))
    report = {r.step: r for r in layers.refresh_all_layers(spark, ROOT, out, DAY, read_table(spark, ROOT, "report_files").where("path not ilike '%.pdf'")).collect()}
    assert report["documents_to_bronze"].rows == 0
    assert report.get("bronze_to_silver") is None or report["bronze_to_silver"].status == "SKIPPED"
    assert rows(layers.current_silver(spark, ROOT, out)) == before


def test_lone_failing_pdf(spark, tmp_path):
    pdf = spark.createDataFrame([("staging/new.pdf", DAY, 3, bytearray(b"%PD"))], "path string, modification_time timestamp, length long, content binary")
    report = layers.refresh_all_layers(spark, ROOT, str(tmp_path), DAY, files=pdf).collect()
    assert [(r.step, r.status, r.rows) for r in report] == [("documents_to_bronze", "FAILED", 0)]
    ledger = spark.read.parquet(f"{tmp_path}/ingest_ledger").collect()
    assert [(r.source_path, r.outcome) for r in ledger] == [("staging/new.pdf", "FAILED")]


def test_release_cut_after_a_refresh_reads_back(spark, refreshed):
    out, _ = refreshed
    log = catalog.read_log(spark, ROOT, out)
    C.append_commit(C.tag_release(log, "after_refresh"), f"{out}/publish_log")
    now = layers.current_silver(spark, ROOT, out)
    found = catalog.silver_as_of(spark, ROOT, "after_refresh", out)
    assert rows(found) == rows(now)
    assert "dynamicpruning" in found._jdf.queryExecution().toString().lower()
    run_id = catalog.newest_staged_run(log)
    wrote = now.where(F.col("run_id") == run_id)
    assert wrote.count() > 0 and rows(catalog.staged_run(spark, ROOT, run_id, out)) == rows(wrote)


def test_publishing_survives_a_lineage_error(spark, tmp_path, monkeypatch):
    def broken(log):
        raise OSError("made up")

    monkeypatch.setattr(C, "lineage_edges", broken)
    items = spark.createDataFrame([("silver_kpis", "Q1/2026", "r")], "table_name string, period string, run_id string")
    commit = C.commit_rows(items, seq=900_000, base_seq=None, action="PUBLISH", ref="main", ref_type="BRANCH", author="a", message="m")
    layers._publish(commit, ROOT, str(tmp_path))
    assert spark.read.schema(PUBLISH_LOG_SCHEMA).parquet(f"{tmp_path}/publish_log").count() == 1
