"""Strict JSON reading, stream inputs and the state that a refresh starts from. All inputs are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kpilake.operators import catalog as C
from kpilake.operators import ingest as I
from kpilake.operators.extract import parse_records_json
from kpilake.plans import layers
from kpilake.plans.catalog import read_log
from kpilake.schema import SILVER_COLUMNS
from kpilake.sources.tables import read_silver_table, read_table, read_written
from kpilake.streaming import events

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("text", ["[{}] [{}]", "[{'kpi_code': 'a'}]", '[{"kpi_code": NaN}]', '[{}],[{}]', "[{}", '{"a": 1}', '"[{}]"', None])
def test_replies_that_are_not_one_array_give_no_records(spark, text):
    replies = spark.createDataFrame([(1, "f", text)], "batch_id long, source_path string, response string")
    assert parse_records_json(replies).count() == 0


def test_only_object_elements_are_records(spark):
    text = r'''[{"kpi_code": "a", "kpi_code": "b"}, {"kpi_code": "c"}, 3, null, ["{"]]'''
    quoted = r'''[{"kpi_code": "a"}, "{\"kpi_code\": \"x\"}", {"kpi_code": "{c"}]'''
    replies = spark.createDataFrame([(1, "f", text), (1, "g", quoted)], "batch_id long, source_path string, response string")
    found = sorted((r.source_path, r.row_pos, r.kpi_code) for r in parse_records_json(replies).collect())
    assert found == [("f", 0, "b"), ("f", 1, "c"), ("g", 0, "a"), ("g", 2, "{c")]


def test_messages_that_are_not_one_object_are_refused(spark):
    texts = ['{"kpi_code": "a"}', ' {"kpi_code": "a", "kpi_code": "b"}\n', "{} {}", "{}}", "{} x}", "{'a': 1}", "[{}]", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, value string")
    usable = events.parse_messages(frame).where("reason is null").select("n").collect()
    assert sorted(r.n for r in usable) == [0, 1]


def test_stream_reads_only_its_own_folder(spark, tmp_path):
    message = "'t' topic, 0 partition, {n}L offset, 'k' key, '{{}}' value, timestamp'2025-01-01' event_time"
    for n, folder in enumerate(["inbox", "inbox_archive"]):
        spark.sql("select " + message.format(n=n)).write.parquet(str(tmp_path / folder))
    query = events.read_event_files(spark, str(tmp_path / "inbox")).writeStream.format("memory").queryName("seen")
    query.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "c")).start().awaitTermination()
    assert [r.offset for r in spark.table("seen").collect()] == [0]


def test_only_a_missing_folder_counts_as_nothing_written(spark, tmp_path):
    schema = spark.range(0).schema
    assert read_written(spark, str(tmp_path / "none"), schema).count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "a.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception) as error:
        read_written(spark, str(tmp_path / "broken"), schema).count()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_new_batches_are_newer_than_bronze(spark):
    ledger, bronze = (spark.createDataFrame([(n,)], "batch_id long") for n in (4, 9))
    assert I.next_batch_id(ledger, bronze) == 10


def test_silver_follows_a_rollback(spark, tmp_path):
    out = str(tmp_path)
    log = read_table(spark, ROOT, "publish_log")
    base = read_silver_table(spark, ROOT).select(*SILVER_COLUMNS)
    period = base.first()["period"]
    C.append_commit(C.tag_release(log, "before-refresh"), f"{out}/publish_log")
    one = base.where(base["period"] == period).limit(1)
    one.write.partitionBy("period").parquet(f"{out}/silver/silver_kpis/run=new")
    log = read_log(spark, ROOT, out)
    items = spark.createDataFrame([("silver_kpis", period, "new")], "table_name string, period string, run_id string")
    seq = C.next_seq(log)
    publish = C.commit_rows(items, seq=seq, base_seq=None, action="PUBLISH", ref=C.MAIN, ref_type=C.BRANCH, author="a", message="m")
    C.append_commit(publish, f"{out}/publish_log")
    assert layers.current_silver(spark, ROOT, out).where(F.col("period") == period).count() == 1
    log = read_log(spark, ROOT, out)
    C.append_commit(C.rollback_release(log, "before-refresh"), f"{out}/publish_log")
    assert layers.current_silver(spark, ROOT, out).count() == base.count()
