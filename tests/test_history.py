"""Restatements, failed series, period proposals and what releases change, on small tables made up for the tests."""

from __future__ import annotations

import os
import unicodedata

import pytest
from conftest import duck, rows

from kpilake.operators import catalog as C
from kpilake.operators import history as H
from kpilake.operators import quality as Q
from kpilake.plans import catalog, history, layers
from kpilake.plans.catalog import read_log
from kpilake.schema import DEFAULT_RUN_TS, FAIL, NOT_DUE, PASS

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
LOG = "seq long, action string, ref string, ref_type string, table_name string, period string, run_id string, commit_time timestamp, commit_hash string, consumed_batches array<long>"


def _log(spark, entries):
    return spark.createDataFrame([(*e, DEFAULT_RUN_TS, "h", []) for e in entries], LOG)


def test_restatements_match_reference_sql(spark, sf001):
    assert rows(history.restated_results(spark, sf001)) == duck(history.RESTATEMENTS_SQL, sf001, ["bronze_kpis"])


def test_failed_series(spark):
    quarters = [("Q1/2025", FAIL), ("Q2/2025", NOT_DUE), ("Q4/2025", FAIL), ("Q1/2026", PASS), ("Q2/2026", FAIL), ("Q3/2026", None)]
    silver = spark.createDataFrame(
        [("A", "U", p, s, f"cause {p}", None) for p, s in quarters],
        "kpi_code string, unit_code string, period string, status string, cause string, corrective_action string",
    )
    assert rows(H.failure_streaks(silver)) == [
        ("A", "U", "Q1/2025", "Q4/2025", 2, "cause Q4/2025", None, "Q1/2026", PASS),
        ("A", "U", "Q2/2026", "Q2/2026", 1, "cause Q2/2026", None, None, None),
    ]


@pytest.mark.parametrize("name, period", [
    ("a/BM08_PM_quy_3_nam_2020_17.pdf", "Q3/2020"), (unicodedata.normalize("NFD", "QUÝ 1 - NĂM 2021.docx"), "Q1/2021"),
    ("x/q42019.pdf", "Q4/2019"), ("aq1_2020.pdf", None), ("q1_20201.pdf", None), ("q5_2020.pdf", None), ("q1_2020/a.pdf", None),
])
def test_period_from_file_name(spark, name, period):
    bronze = spark.createDataFrame([("A", "UNKNOWN_KY", 1, name)] * 2, "kpi_code string, period string, batch_id long, source_path string")
    silver = spark.createDataFrame([("A", "Q3/2020")], "kpi_code string, period string")
    found = H.missing_period_proposals(bronze, silver, _log(spark, []))
    assert rows(found) == [(1, name, True, 2, period, int(period == "Q3/2020"))]


def test_release_changes_and_unreferenced_runs(spark):
    log = _log(spark, [
        (1, "STAGE", "r0", "BRANCH", "s", "Q1", "r0"), (2, "DROP", "r0", "BRANCH", None, None, None),
        (3, "TAG", "v1", "TAG", "s", "Q1", "r1"), (3, "TAG", "v1", "TAG", "s", "Q2", "r1"), (3, "TAG", "v1", "TAG", "m", None, "g1"),
        (4, "TAG", "v2", "TAG", "s", "Q1", "r2"), (4, "TAG", "v2", "TAG", "m", None, "g1"), (4, "TAG", "v2", "TAG", "s", "Q3", "r2"),
    ])
    later = [r for r in rows(C.release_changes(log)) if r[0] == "v2"]
    assert later == [
        ("v2", "v1", "s", "Q1", "CHANGED", "r1", "r2"), ("v2", "v1", "s", "Q2", "REMOVED", "r1", None), ("v2", "v1", "s", "Q3", "ADDED", None, "r2"),
    ]
    silver = spark.createDataFrame([("r9",)], "run_id string")
    assert [r.run_id for r in C.unreferenced_runs(log, silver).collect()] == ["r0"]
    assert not any(r.published for r in C.table_registry(log).collect())


def test_written_commits_can_be_read_back(spark, tmp_path):
    out = str(tmp_path)
    before = read_log(spark, ROOT, out)
    tag, main = catalog.newest_tag(before), rows(C.ref_state(before, C.MAIN))
    written = catalog.release_and_roll_back(spark, ROOT, out=out).collect()
    assert {r.commit_no for r in written} == {1, 2, 3}
    after = read_log(spark, ROOT, out)
    assert rows(C.ref_state(after, "release_check")) == main
    assert rows(C.ref_state(after, C.MAIN)) == rows(C.ref_state(after, tag))
    retired = next(r.ref for r in written if r.commit_no == 3)
    assert retired not in {r.ref for r in C.list_refs(after).collect()}


def test_refused_silver_run_leaves_main_and_batches(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.1", str(tmp_path)
    before = rows(C.ref_state(read_log(spark, root, out), C.MAIN))
    with pytest.raises(Q.DataQualityError):
        layers.silver_step(spark, root, out, DEFAULT_RUN_TS, "refused")
    log = read_log(spark, root, out)
    assert rows(C.ref_state(log, C.MAIN)) == before
    pending = layers.B.pending_batches(layers.read_bronze(spark, root), log)
    faulty = layers.read_bronze(spark, root).where("period = 'UNKNOWN_KY'").join(pending, "batch_id").select("batch_id").distinct()
    blocking = [r.batch_id for r in faulty.collect()]
    assert blocking
    status, _, _, _ = layers.silver_step(spark, root, out, DEFAULT_RUN_TS, "accepted", exclude=blocking)
    assert status in ("SUCCESS", "SKIPPED")
