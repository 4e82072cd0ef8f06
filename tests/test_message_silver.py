"""Silver from messages: the same table however messages are split, ordered, repeated or interrupted."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

import pytest
from conftest import rows
from pyspark.sql import functions as F

from kpilake.operators.quality import DataQualityError
from kpilake.plans import streams
from kpilake.schema import SILVER_COLUMNS, SILVER_SCHEMA
from kpilake.sources.tables import read_silver_table
from kpilake.streaming import events as EV
from kpilake.streaming import silver as SS

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
START = datetime(2026, 4, 2, 8)


def made_up_messages(seed: int = 0) -> list[tuple]:
    """Results of five KPIs in three quarters, each reported several times, with ties in time and unusable messages."""
    rng, found = random.Random(seed), []
    for n in range(120):
        record = {"kpi_code": f"vp-mt0{rng.randrange(5)}", "period": f"Q{rng.randint(1, 3)}/2026", "actual_text": str(n), "status": "Đạt"}
        if n % 10 == 0:
            record["period"] = "later"
        value = None if n % 17 == 0 else "{" if n % 19 == 0 else json.dumps(record)
        found.append(("t", n % 3, n // 3, "k/a.docx", value, START + timedelta(hours=rng.randrange(20))))
    return found


def expected(messages: list[tuple]) -> dict[tuple, str]:
    best: dict[tuple, tuple] = {}
    for _, partition, offset, _, value, at in messages:
        record = json.loads(value) if value and len(value) > 1 else {"period": "later"}
        if record["period"] != "later":
            key = (record["kpi_code"].upper(), record["period"])
            best[key] = max(best.get(key, (datetime.min, 0, 0, "")), (at, partition, offset, record["actual_text"]))
    return {key: value[-1] for key, value in best.items()}


@pytest.fixture
def silver(spark):
    columns = dict.fromkeys(SILVER_COLUMNS) | {"status": "ĐẠT", "ingested_at": datetime(2030, 1, 1), "run_id": "r"}
    old = [columns | {"kpi_code": code, "period": "Q1/2026", "actual_text": "old", "checksum": code} for code in ("VP-MT00", "KT-MT01")]
    return spark.createDataFrame([tuple(row[c] for c in SILVER_COLUMNS) for row in old], SILVER_SCHEMA)


@pytest.mark.parametrize("parts", [1, 4])
def test_order_and_splits_do_not_matter(spark, silver, tmp_path, parts):
    messages = made_up_messages()
    want = {("KT-MT01", "Q1/2026"): "old"} | expected(messages)
    delivered = [*messages, *messages[::7]]  # some come twice
    random.Random(parts).shuffle(delivered)
    for part in range(parts):  # each part arrives after a stop and a restart
        frame = spark.createDataFrame(delivered[part::parts], EV.EVENT_SCHEMA)
        frame.coalesce(1).write.parquet(f"{tmp_path}/inbox/{part}")
        found = SS.follow_messages(EV.read_event_files(spark, f"{tmp_path}/inbox"), silver, f"{tmp_path}/out")
    assert {(r.kpi_code, r.period): r.actual_text for r in found.collect()} == want
    assert found.count() == len(want) and found.columns == SILVER_COLUMNS
    bad = {(p, o) for _, p, o, _, v, _ in messages if v is None or v == "{" or '"later"' in v}
    assert {(r.partition, r.offset) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()} == bad
    again = SS.follow_messages(EV.read_event_files(spark, f"{tmp_path}/inbox"), silver, f"{tmp_path}/out")
    assert rows(again) == rows(found)


def test_messages_are_dealt_out_before_they_are_sorted(spark, silver, tmp_path, monkeypatch):
    plans, parse = [], EV.parse_messages

    def seen(messages):
        plans.append(messages._jdf.queryExecution().optimizedPlan().toString())
        return parse(messages)

    monkeypatch.setattr(EV, "parse_messages", seen)
    SS.apply_messages(silver, str(tmp_path))(spark.createDataFrame(made_up_messages(), EV.EVENT_SCHEMA), 0)
    plans.append(SS.merged_silver(silver, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString())
    assert "RepartitionByExpression [partition#" in plans[0] and "RepartitionByExpression [kpi_code#" in plans[1]


def test_only_the_newest_message_of_a_key_is_cleaned(spark, monkeypatch):
    # Made-up messages: the same code in other letters, spaces and Unicode forms, replays, and some without a time.
    codes = ["\u0110\u1ea0-mt1", "  \u0111a\u0323-MT1\t", "\u0110A\u0323-Mt1", "kt-mt2", "KT-MT2 ", None, "kt-2"]
    sent = [
        ("t", 0, n, None, json.dumps({"kpi_code": code, "period": "q1/2026", "actual_text": str(n)}), at)
        for n, (code, at) in enumerate(zip(codes, [START, START + timedelta(hours=1), None, None, None, START, START], strict=True))
    ]
    cleaned, clean = [], EV.message_rows

    def seen(records, batch_id):
        cleaned.append(records.count())
        return clean(records, batch_id)

    monkeypatch.setattr(EV, "message_rows", seen)
    found = SS.silver_changes(EV.parse_messages(spark.createDataFrame(sent * 2, EV.EVENT_SCHEMA)), 7).collect()
    assert cleaned == [2]
    assert {(r.kpi_code, r.period, r.actual_text, r.ingested_at, r.offset, r.batch_id) for r in found} == {
        ("\u0110\u1ea0-MT1", "Q1/2026", "1", START + timedelta(hours=1), 1, 7), ("KT-MT2", "Q1/2026", "4", None, 4, 7),
    }
    assert len(found) == 2


def test_the_gate_reads_published_batches_and_its_own(spark, silver, tmp_path):
    parsed = EV.parse_messages(spark.createDataFrame(made_up_messages(), EV.EVENT_SCHEMA))
    for batch in range(3):
        part = parsed.where(F.col("partition") == batch)
        EV.overwrite_partition(SS.silver_changes(part, batch), f"{tmp_path}/changes")
    EV.overwrite_partition(spark.createDataFrame([(True, 0)], SS.MARK_SCHEMA), f"{tmp_path}/published")

    def merged(*batches):
        return {("KT-MT01", "Q1/2026"): "old"} | expected([m for m in made_up_messages() if m[1] in batches])

    for with_batch, batches in ((None, [0]), (0, [0]), (2, [0, 2])):
        found = SS.merged_silver(silver, str(tmp_path), with_batch).collect()
        want = {("VP-MT00", "Q1/2026"): "old"} | merged(*batches)
        assert {(r.kpi_code, r.period): r.actual_text for r in found} == want and len(found) == len(want)


def test_the_gate_carries_only_the_columns_that_it_checks(spark, silver, tmp_path, monkeypatch):
    gated, rules = [], SS.Q.silver_rules

    def seen(table):
        gated.append((table._jdf.queryExecution().optimizedPlan().toString(), rows(rules(table))))
        return rules(table)

    monkeypatch.setattr(SS.Q, "silver_rules", seen)
    SS.apply_messages(silver, str(tmp_path))(spark.createDataFrame(made_up_messages(), EV.EVENT_SCHEMA), 0)
    (plan, found), = gated
    newest = [line for line in plan.splitlines() if "max_by" in line]
    assert newest and all("checksum" in line and "corrective_action" not in line for line in newest)
    assert found == rows(rules(SS.merged_silver(silver, str(tmp_path))))


def test_refused_batches_stay_unseen(spark, silver, tmp_path):
    twice = silver.unionByName(silver)  # breaks the unique key, so the gate refuses
    spark.createDataFrame(made_up_messages(), EV.EVENT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/inbox")
    with pytest.raises(Exception) as refusal:
        SS.follow_messages(EV.read_event_files(spark, f"{tmp_path}/inbox"), twice, f"{tmp_path}/out")
    assert DataQualityError.__name__ in str(refusal.value)
    assert rows(SS.merged_silver(twice, f"{tmp_path}/out")) == rows(twice)


def test_given_messages_reach_silver(spark):
    found = streams.events_silver(spark, ROOT)
    old = read_silver_table(spark, ROOT)
    keys = found.select("kpi_code", "period")
    assert keys.distinct().count() == found.count() >= old.count()
    assert found.where("period = 'UNKNOWN_KY'").isEmpty() and not found.where(f"run_id = '{SS.RUN_ID}'").isEmpty()
