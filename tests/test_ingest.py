"""Staged files, DOCX parsing, the table extractor, reply parsing and the ingest ledger."""

from __future__ import annotations

import io
import json
import zipfile
from datetime import datetime

import pandas as pd
import pytest
from conftest import duck, rows
from pyspark.sql import functions as F

from kpilake.operators import extract as X
from kpilake.operators import ingest as I
from kpilake.plans import ingest as P
from kpilake.schema import FAIL, PASS

W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"


def _p(text: str) -> str:
    return f"<w:p><w:r><w:t>{text}</w:t></w:r></w:p>"


def _row(cells: list[str]) -> str:
    return "<w:tr>" + "".join(f"<w:tc>{_p(c) if c else '<w:p/>'}</w:tc>" for c in cells) + "</w:tr>"


def make_docx(paragraphs: list[str], table: list[list[str]]) -> bytes:
    body = "".join(_p(x) for x in paragraphs) + "<w:tbl>" + "".join(_row(r) for r in table) + "</w:tbl>"
    xml = f'<?xml version="1.0" encoding="UTF-8"?><w:document xmlns:w="{W}"><w:body>{body}</w:body></w:document>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


# A made-up quarterly report: title with its period, a header row, the numbering row that repeats on
# every page, two KPI rows (one code split over two lines, one without its hyphen) and a blank row.
REPORT = make_docx(
    ["BÁO CÁO KẾT QUẢ THỰC HIỆN MỤC TIÊU CHẤT LƯỢNG", "QUÝ 1/2025"],
    [
        ["STT", "Mục tiêu", "Tần suất", "Chỉ tiêu", "Kết quả", "Đánh giá", "Nguyên nhân", "Biện pháp"],
        ["(1)", "(2)", "(3)", "(4)", "(5)", "(6)", "(7)", "(8)"],
        ["VP-\nMT01", "Tăng  tỷ lệ", "Quý", "≥ 90%", "92,5%", "Đạt", "", ""],
        ["KTMT02", "Giảm sự cố", "Năm", "5", "7", "Không đạt", "Thiếu người", "Tuyển thêm"],
        ["", "", "", "", "", "", "", ""],
    ],
)


def files_df(spark, items):
    ts = datetime(2025, 4, 1, 8, 0, 0)
    return spark.createDataFrame(
        [(p, ts, len(c), c) for p, c in items],
        "path string, modification_time timestamp, length bigint, content binary",
    )


def test_parse_docx_text_and_rows():
    text, ok, error, table = X.parse_docx(REPORT)
    assert ok and error is None
    assert text.splitlines()[:2] == ["BÁO CÁO KẾT QUẢ THỰC HIỆN MỤC TIÊU CHẤT LƯỢNG", "QUÝ 1/2025"]
    assert "VP-" in text.splitlines() and "MT01" in text.splitlines()
    assert len(table) == 5 and table[2][0] == "VP-\nMT01"


@pytest.mark.parametrize(
    "content,ok,text",
    [
        (b"not a zip at all", False, None),
        (make_docx([], []), False, ""),
        (make_docx(["   "], []), False, "   "),
    ],
)
def test_parse_docx_failures(content, ok, text):
    got_text, got_ok, error, _ = X.parse_docx(content)
    assert got_ok is ok and got_text == text and error


def test_zip_without_document_part():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("other.xml", "<x/>")
    text, ok, error, _ = X.parse_docx(buf.getvalue())
    assert (text, ok) == ("", False) and error


def test_docx_text_and_table_extractor(spark):
    files = files_df(spark, [("staging/q1/Report.DOCX", REPORT), ("staging/q1/bad.docx", b"PK broken")])
    texts = {r.path: r for r in X.docx_text(files).collect()}
    assert texts["staging/q1/Report.DOCX"].ok and not texts["staging/q1/bad.docx"].ok
    assert texts["staging/q1/bad.docx"].text is None and texts["staging/q1/bad.docx"].error

    recs = X.extract_table_rows(X.docx_documents(files)).orderBy("table_pos").collect()
    assert [r.kpi_code for r in recs] == ["VP-MT01", "KT-MT02"]
    first = recs[0]
    assert (first.period, first.objective, first.target_text, first.actual_text, first.status) == (
        "Q1/2025",
        "Tăng tỷ lệ",
        "≥ 90%",
        "92,5%",
        "Đạt",
    )
    assert (first.cause, first.corrective_action) == ("", "")
    assert recs[1].cause == "Thiếu người"


def test_offline_extractor_reply_feeds_bronze(spark):
    files = files_df(spark, [("staging/q1/report.docx", REPORT), ("staging/q1/scan.pdf", b"%PDF-1.4")])
    replies = {r.source_path: r for r in X.extract_records(files).collect()}
    assert replies["staging/q1/scan.pdf"].response is None and replies["staging/q1/scan.pdf"].error
    records = json.loads(replies["staging/q1/report.docx"].response)
    assert [r["kpi_code"] for r in records] == ["VP-MT01", "KT-MT02"]

    batch = I.documents_to_bronze(files, spark.createDataFrame([], _ledger_schema()), batch_id=7)
    bronze = batch.bronze.orderBy("row_pos").collect()
    assert [(b.kpi_code, b.unit_code, b.period, b.status, b.actual_value) for b in bronze] == [
        ("VP-MT01", "VP", "Q1/2025", PASS, 92.5),
        ("KT-MT02", "KT", "Q1/2025", FAIL, 7.0),
    ]
    outcomes = {o.source_path: (o.outcome, o.row_count, o.batch_id) for o in batch.outcomes.collect()}
    assert outcomes == {
        "staging/q1/report.docx": ("SUCCESS", 2, 7),
        "staging/q1/scan.pdf": ("FAILED", 0, 7),
    }


def test_outcomes_count_the_rows_that_were_written(spark, tmp_path, monkeypatch):
    # Made-up reports: two with KPI rows, one that can't be read and one of another type.
    staged = [("q1/a.docx", REPORT), ("q1/b.docx", REPORT), ("q1/scan.pdf", b"%PDF-1.4"), ("q1/bad.docx", b"no zip")]
    bronze, ledger, plans, kept_rows = f"{tmp_path}/bronze", f"{tmp_path}/ledger", [], I._kept_rows

    def seen(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return kept_rows(rows)

    def append(files, batch_id):
        batch = I.documents_to_bronze(files_df(spark, files), spark.createDataFrame([], _ledger_schema()), batch_id)
        want = rows(batch.outcomes.select(*I.LEDGER_COLUMNS))
        monkeypatch.setattr(I, "_kept_rows", seen)
        I.append_batch(batch, bronze, ledger)
        monkeypatch.setattr(I, "_kept_rows", kept_rows)
        assert rows(spark.read.parquet(ledger).where(F.col("batch_id") == batch_id).select(*I.LEDGER_COLUMNS)) == want
        return {r[0]: r[4:6] for r in want}

    failed = {"q1/scan.pdf": ("FAILED", 0), "q1/bad.docx": ("FAILED", 0)}
    assert append(staged, 6) == append(staged, 7) == failed | {"q1/a.docx": ("SUCCESS", 2), "q1/b.docx": ("SUCCESS", 2)}
    assert len(plans) == 2 and not any("Join" in plan or "Aggregate" in plan for plan in plans)
    # Repeated with unreadable reports, a batch has no rows of its own; those of the first attempt don't count.
    assert append([(path, b"no zip") for path, _ in staged[:2]], 7) == {"q1/a.docx": ("FAILED", 0), "q1/b.docx": ("FAILED", 0)}


def _ledger_schema() -> str:
    return (
        "source_path string, modification_time timestamp, length bigint, batch_id bigint, "
        "outcome string, row_count bigint, attempts int, error string"
    )


def test_call_with_retry_retries_only_quota_errors():
    waits: list[float] = []
    calls = iter([RuntimeError("429 RESOURCE_EXHAUSTED"), RuntimeError("quota exceeded"), "[]"])

    def call():
        item = next(calls)
        if isinstance(item, Exception):
            raise item
        return item

    assert X.call_with_retry(call, sleep=waits.append) == ("[]", 3, None)
    assert waits == [15.0, 30.0]

    waits.clear()

    def broken():
        raise ValueError("bad document")

    reply, attempts, error = X.call_with_retry(broken, sleep=waits.append)
    assert (reply, attempts, waits) == (None, 1, []) and "bad document" in error

    def always_quota():
        raise RuntimeError("429")

    assert X.call_with_retry(always_quota, sleep=waits.append)[1] == 3


def test_parse_records_json_edge_cases(spark):
    # Made-up extractor replies, including malformed ones.
    replies = [
        (1, "a.docx", '[{"kpi_code": "VP-MT01", "period": null, "target_text": 90, "status": true}, 5, {"cause": null}]'),
        (1, "b.docx", '```json\n[{"kpi_code": "X"}]\n```'),
        (1, "c.docx", '{"kpi_code": "VP-MT01"}'),
        (1, "d.docx", '[{"kpi_code": "VP-MT01"'),
        (2, "e.docx", None),
        (2, "f.docx", "[]"),
    ]
    df = spark.createDataFrame(replies, "batch_id long, source_path string, response string")
    got = X.parse_records_json(df).orderBy("source_path", "row_pos").collect()
    assert [(r.source_path, r.row_pos) for r in got] == [("a.docx", 0), ("a.docx", 2)]
    a0, a2 = got
    assert (a0.kpi_code, a0.period, a0.target_text, a0.status, a0.cause) == ("VP-MT01", "N/A", "90", "true", "")
    assert (a2.kpi_code, a2.cause, a2.corrective_action) == ("N/A", "", "")


def test_scan_route_pending_summary_match_sql(spark, sf001):
    def ts_free(df_rows):
        return sorted(tuple(x for x in r if not isinstance(x, datetime)) for r in df_rows)

    assert ts_free(rows(P.scanned(spark, sf001))) == ts_free(duck(P.SCANNED_FILES_SQL, sf001, ["report_files"]))
    assert rows(P.routed(spark, sf001)) == duck(P.ROUTED_FILES_SQL, sf001, ["report_files"])
    tables = ["report_files", "ingest_ledger"]
    assert ts_free(rows(P.pending_files(spark, sf001))) == ts_free(duck(P.PENDING_FILES_SQL, sf001, tables))
    assert rows(P.run_summary(spark, sf001)) == duck(P.RUN_SUMMARY_SQL, sf001, ["ingest_ledger"])


def test_odd_tables_ingest_jobs_run(spark, odd_dir):
    for job in (P.scanned, P.routed, P.pending_files, P.run_summary, P.outcomes, P.stored_replies_to_bronze):
        job(spark, odd_dir).count()


def test_document_outcomes_flags_failed_runs(spark):
    df = spark.createDataFrame(
        [
            (1, "a", '[{"kpi_code": "VP-MT01"}, {"kpi_code": "header"}]'),
            (1, "b", "not json"),
            (2, "c", '[{"kpi_code": "no code"}]'),
            (2, "c", '[{"kpi_code": "no code"}]'),
        ],
        "batch_id long, source_path string, response string",
    )
    got = {(r.batch_id, r.source_path): (r.kept_rows, r.outcome, r.run_failed) for r in X.document_outcomes(df).collect()}
    assert got == {
        (1, "a"): (1, "SUCCESS", False),
        (1, "b"): (0, "FAILED", False),
        (2, "c"): (0, "FAILED", True),
    }


def test_pending_version_rules(spark):
    t1, t2 = datetime(2025, 1, 1), datetime(2025, 2, 1)
    files = spark.createDataFrame(
        [("a.docx", t1, 10), ("b.docx", t2, 10), ("c.docx", t1, 10), ("A.docx", t1, 10)],
        "path string, modification_time timestamp, length bigint",
    )
    ledger = spark.createDataFrame(
        [
            ("a.docx", t1, 10, 1, "SUCCESS", 3, 1, None),
            ("b.docx", t1, 10, 1, "SUCCESS", 3, 1, None),
            ("c.docx", t1, 10, 1, "FAILED", 0, 3, "429"),
        ],
        _ledger_schema(),
    )
    assert sorted(r.path for r in I.pending_documents(files, ledger).collect()) == ["A.docx", "b.docx", "c.docx"]
    assert I.next_batch_id(ledger) == 2
    assert I.next_batch_id(ledger.limit(0)) == 1


def test_extract_with_retry_runs_a_client_per_partition(spark):
    class FlakyClient:
        """A made-up model client: the first call for each document hits a quota error."""

        def __init__(self):
            self.seen: set[str] = set()

        def __call__(self, document: dict) -> str:
            if document["path"] not in self.seen:
                self.seen.add(document["path"])
                raise RuntimeError("429 RESOURCE_EXHAUSTED")
            return json.dumps([{"kpi_code": "VP-MT01", "period": "Q1/2025", "status": "Đạt"}])

    files = files_df(spark, [("staging/q1/report.docx", REPORT), ("staging/q1/scan.PDF", b"%PDF-1.4"), ("x.txt", b"t")])
    got = {
        r.source_path: (r.attempts, r.error, json.loads(r.response)[0]["kpi_code"])
        for r in X.extract_with_retry(files, FlakyClient, waits=(0.0, 0.0), partitions=2).collect()
    }
    assert got == {
        "staging/q1/report.docx": (2, None, "VP-MT01"),
        "staging/q1/scan.PDF": (2, None, "VP-MT01"),
    }


def test_parsed_documents_of_a_batch_are_not_held_together():
    large = make_docx(["long " * 1_000_000], [["VP-MT01", "x"]])
    batch = pd.DataFrame({"path": ["a.docx", "b.docx", "c.docx", "d.docx"], "content": [large, large, REPORT, b"no archive"]})
    frames = list(X._docx_batches(iter([batch])))
    assert [list(f["path"]) for f in frames] == [["a.docx"], ["b.docx"], ["c.docx", "d.docx"]]
    assert [tuple(r) for f in frames for r in f[["text", "ok", "error", "table_rows"]].itertuples(index=False)] == [
        X.parse_docx(c) for c in batch["content"]
    ]


def test_replies_are_handed_on_before_all_documents_are_asked_for():
    asked = []

    def answers():
        for n in range(5):
            asked.append(n)
            yield f"{n}.docx", "[]" * 1_500_000, 1, None

    columns = X.REPLY_SCHEMA.fieldNames()
    frames = X.in_pieces(answers(), columns)
    assert list(next(frames)["source_path"]) == ["0.docx", "1.docx"] and asked == [0, 1]
    assert [list(f["source_path"]) for f in frames] == [["2.docx", "3.docx"], ["4.docx"]]


def test_both_offline_extractors_give_the_same_records(spark, data_dir):
    def records(replies):
        return {r.source_path: r.response and json.loads(r.response) for r in replies.collect()}

    root = f"{data_dir}/sf0.001"
    found = records(P.replies(spark, root))
    assert any(found.values()) and found == records(P.replies_with_retry(spark, root))
