"""The message stream: exactly once across restarts and replays, quarantine, equal to a batch run."""

from __future__ import annotations

import tempfile
from datetime import datetime

from conftest import rows

from kpilake.streaming import events as EV


def _messages(spark, items, folder, name):
    ts = datetime(2026, 4, 2, 8, 0, 0)
    df = spark.createDataFrame(
        [("kpi.records", p, o, k, v, ts) for p, o, k, v in items],
        EV.EVENT_SCHEMA,
    )
    df.coalesce(1).write.parquet(f"{folder}/{name}")


# Made-up messages: two good records, a replay of the first, a record without source_path (the key
# stands in), a non-KPI row, a JSON array, broken text and a NULL value.
FIRST = [
    (0, 0, "k/a.docx", '{"kpi_code": "vp-mt01", "period": "q1/2026", "status": "Đạt", "source_path": "s/a.docx"}'),
    (0, 1, "k/a.docx", '{"kpi_code": "VP-MT02", "period": "Quý 2", "actual_text": "90,5%", "source_path": "s/a.docx"}'),
    (1, 0, "k/b.docx", '{"kpi_code": "KT-MT01", "period": "Q3/2026"}'),
    (1, 1, "k/b.docx", '{"kpi_code": "TOTAL", "period": "Q3/2026"}'),
    (1, 2, "k/b.docx", '[{"kpi_code": "KT-MT01"}]'),
    (1, 3, "k/b.docx", '{"kpi_code": "KT-MT0'),
    (1, 4, "k/b.docx", None),
]
SECOND = [
    (0, 0, "k/a.docx", FIRST[0][3]),  # replayed message
    (0, 2, "k/c.docx", '{"kpi_code": "HT-MT05", "period": "Q4/2026", "source_path": "s/c.docx"}'),
]


def test_stream_is_exactly_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="events-")
    inbox, out = f"{root}/inbox", f"{root}/out"
    _messages(spark, FIRST, inbox, "part1")

    first = EV.run_events_to_bronze(spark, inbox, out)
    got = {(r.partition, r.offset): r for r in first.collect()}
    assert sorted(got) == [(0, 0), (0, 1), (1, 0)]
    assert got[(0, 0)].kpi_code == "VP-MT01" and got[(0, 0)].period == "Q1/2026"
    assert got[(0, 1)].period == "UNKNOWN_KY" and got[(0, 1)].actual_value == 90.5
    assert got[(1, 0)].source_path == "k/b.docx" and got[(1, 0)].source_file == "b.docx"

    quarantine = {(r.partition, r.offset) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantine == {(1, 2), (1, 3), (1, 4)}

    # A restart with nothing new adds nothing; new files, replay included, add only new messages.
    assert rows(EV.run_events_to_bronze(spark, inbox, out)) == rows(first)
    _messages(spark, SECOND, inbox, "part2")
    after = EV.run_events_to_bronze(spark, inbox, out)
    assert sorted((r.partition, r.offset) for r in after.collect()) == [(0, 0), (0, 1), (0, 2), (1, 0)]


def test_stream_equals_batch_over_same_messages(spark, sf001):
    streamed = EV.run_events_to_bronze(spark, f"{sf001}/kpi_events.parquet")
    batch = spark.read.parquet(f"{sf001}/kpi_events.parquet").dropDuplicates(EV.MESSAGE_ID)
    expected = EV.events_to_bronze(EV.message_records(EV.parse_messages(batch)), 0)
    cols = [c for c in EV.EVENT_BRONZE_COLUMNS if c != "batch_id"]
    assert rows(streamed.select(*cols)) == rows(expected.select(*cols))


def test_report_stream_refreshes_each_arrival_once(spark, data_dir):
    from pyspark.sql import functions as F

    from kpilake.streaming import reports as RS

    root = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="reports-")
    inbox, out = f"{folder}/inbox", f"{folder}/out"
    staged = spark.read.parquet(f"{root}/report_files.parquet")
    first_half = F.abs(F.hash("path")) % 2 == 0
    staged.filter(first_half).coalesce(1).write.parquet(f"{inbox}/arrival1")

    first = RS.run_report_stream(spark, root, inbox, out)
    assert first.filter(F.col("step") == "documents_to_bronze").count() == 1
    assert RS.run_report_stream(spark, root, inbox, out).count() == first.count()

    staged.filter(~first_half).coalesce(1).write.parquet(f"{inbox}/arrival2")
    second = RS.run_report_stream(spark, root, inbox, out)
    ingests = second.filter(F.col("step") == "documents_to_bronze").collect()
    assert len(ingests) == 2 and len({r.run_id for r in ingests}) == 2
    ledger = spark.read.parquet(f"{out}/ingest_ledger")
    assert ledger.select("source_path").distinct().count() == ledger.count()
