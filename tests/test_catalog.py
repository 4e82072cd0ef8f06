"""Publishing, tags, rollback and as-of reads as rows of the append-only publish log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kpilake.operators import catalog as C


def _items(spark, rows):
    return spark.createDataFrame(rows, "table_name string, period string, run_id string")


def _solid(df):
    """The small made-up log as literal rows, so each step does not recompute the whole history."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _commit(log, items, seq, action, ref, ref_type=C.BRANCH, consumed=None):
    return _solid(log.unionByName(
        C.commit_rows(
            items, seq=seq, base_seq=C.head_seq(log, C.MAIN), action=action, ref=ref, ref_type=ref_type,
            author="test", message=action.lower(), consumed=consumed,
        )
    ))


@pytest.fixture()
def log(spark):
    """A made-up history: run r1 staged and published Q1 and Q2; run r2 staged Q2 only."""
    log = C.empty_log(spark)
    r1 = _items(spark, [("silver_kpis", "Q1/2026", "r1"), ("silver_kpis", "Q2/2026", "r1")])
    log = _commit(log, r1, 1, "STAGE", "r1")
    log = _commit(log, r1, 2, "PUBLISH", C.MAIN, consumed=[10, 11])
    log = _commit(log, _items(spark, [("silver_kpis", "Q2/2026", "r2")]), 3, "STAGE", "r2")
    return log


def _state(log, ref):
    return sorted(tuple(r) for r in C.ref_state(log, ref).collect())


def test_publish_replaces_only_staged_periods(spark, log):
    entry = C.publish_run(log, "r2", gate_passed=True, consumed=[12])
    after = _solid(log.unionByName(entry))
    assert _state(after, C.MAIN) == [("silver_kpis", "Q1/2026", "r1"), ("silver_kpis", "Q2/2026", "r2")]
    assert {tuple(r.consumed_batches) for r in entry.collect()} == {(12,)}


def test_rejected_run_leaves_main_unchanged(spark, log):
    assert C.publish_run(log, "r2", gate_passed=False).count() == 0
    assert C.publish_run(log, "never_staged", gate_passed=True).count() == 0
    assert _state(log, C.MAIN) == [("silver_kpis", "Q1/2026", "r1"), ("silver_kpis", "Q2/2026", "r1")]


def test_tag_never_moves_and_rollback_restores_it(spark, log):
    tagged = _solid(log.unionByName(C.tag_release(log, "v1")))
    assert _state(tagged, "v1") == _state(log, C.MAIN)
    published = _solid(tagged.unionByName(C.publish_run(tagged, "r2", gate_passed=True)))
    assert C.tag_release(published, "v1").count() == 0
    assert _state(published, "v1") == _state(log, C.MAIN)

    rolled = _solid(published.unionByName(C.rollback_release(published, "v1")))
    assert _state(rolled, C.MAIN) == _state(log, C.MAIN)
    assert rolled.agg(F.max("seq")).first()[0] == published.agg(F.max("seq")).first()[0] + 1


def test_as_of_read_and_unknown_tag(spark, log):
    tagged = _solid(log.unionByName(C.tag_release(log, "v1")))
    silver = spark.createDataFrame(
        [("VP-MT01", "Q1/2026", "r1"), ("VP-MT01", "Q2/2026", "r1"), ("VP-MT01", "Q2/2026", "r2")],
        "kpi_code string, period string, run_id string",
    )
    got = sorted(tuple(r) for r in C.read_as_of(silver, tagged, "v1").select("period", "run_id").collect())
    assert got == [("Q1/2026", "r1"), ("Q2/2026", "r1")]
    with pytest.raises(C.CatalogError):
        C.read_as_of(silver, tagged, "missing")
