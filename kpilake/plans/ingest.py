"""Ingest jobs over a lake root: staged report files to extractor replies to Bronze rows."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilake.operators import extract as X
from kpilake.operators import ingest as I
from kpilake.operators import reply_store as R
from kpilake.plans.records import BRONZE_ROWS_SQL
from kpilake.schema import INGEST_LEDGER_SCHEMA
from kpilake.session import work_dir
from kpilake.sources.tables import read_bronze, read_table, read_written

# Reference SQL (DuckDB dialect) for the jobs whose result plain SQL states exactly.
SCANNED_FILES_SQL = """
SELECT path, modification_time, length, regexp_extract(path, '[^/]*$') AS file_name
FROM report_files
WHERE length > 0
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
"""

ROUTED_FILES_SQL = """
SELECT path,
       nullif(lower(regexp_extract(path, '(\\.[^./]+)$', 1)), '') AS extension,
       coalesce(lower(regexp_extract(path, '(\\.[^./]+)$', 1)) IN ('.pdf', '.docx'), false) AS supported
FROM report_files
"""

PENDING_FILES_SQL = """
SELECT f.path, f.modification_time, f.length
FROM report_files f
WHERE NOT EXISTS (
  SELECT 1 FROM ingest_ledger l
  WHERE l.outcome = 'SUCCESS' AND l.source_path = f.path
    AND l.modification_time = f.modification_time AND l.length = f.length)
"""

RUN_SUMMARY_SQL = """
SELECT batch_id,
       count(DISTINCT source_path) AS documents,
       count(*) FILTER (WHERE outcome = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE outcome = 'FAILED') AS failed,
       count(*) FILTER (WHERE outcome = 'UNSUPPORTED') AS unsupported,
       coalesce(sum(row_count), 0) AS rows,
       count(*) FILTER (WHERE outcome = 'SUCCESS') = 0
         AND count(*) FILTER (WHERE outcome = 'FAILED') > 0 AS run_failed
FROM ingest_ledger
GROUP BY batch_id
"""

PARSED_REPLIES_SQL = """
WITH replies AS (
  SELECT batch_id, source_path, response FROM extraction_results
  WHERE response IS NOT NULL AND json_valid(response) AND json_type(response::JSON) = 'ARRAY'
), elements AS (
  SELECT batch_id, source_path, (u.i - 1) AS row_pos, u.elem
  FROM replies, unnest(CAST(response::JSON AS JSON[])) WITH ORDINALITY AS u(elem, i)
)
SELECT batch_id, source_path, row_pos,
       coalesce(json_extract_string(elem, '$.kpi_code'), 'N/A') AS kpi_code,
       coalesce(json_extract_string(elem, '$.period'), 'N/A') AS period,
       coalesce(json_extract_string(elem, '$.objective'), 'N/A') AS objective,
       coalesce(json_extract_string(elem, '$.frequency'), 'N/A') AS frequency,
       coalesce(json_extract_string(elem, '$.target_text'), 'N/A') AS target_text,
       coalesce(json_extract_string(elem, '$.actual_text'), 'N/A') AS actual_text,
       coalesce(json_extract_string(elem, '$.status'), 'N/A') AS status,
       coalesce(json_extract_string(elem, '$.cause'), '') AS cause,
       coalesce(json_extract_string(elem, '$.corrective_action'), '') AS corrective_action
FROM elements WHERE json_type(elem) = 'OBJECT'
"""

DOCUMENT_OUTCOMES_SQL = """
WITH replies AS (
  SELECT DISTINCT batch_id, source_path, response FROM extraction_results
), elements AS (
  SELECT batch_id, source_path, u.elem
  FROM replies, unnest(CAST(response::JSON AS JSON[])) AS u(elem)
  WHERE response IS NOT NULL AND json_valid(response) AND json_type(response::JSON) = 'ARRAY'
), kept AS (
  SELECT batch_id, source_path, count(*) AS n FROM elements
  WHERE json_type(elem) = 'OBJECT' AND contains(upper(json_extract_string(elem, '$.kpi_code')), 'MT')
  GROUP BY batch_id, source_path
), docs AS (
  SELECT r.batch_id, r.source_path, coalesce(k.n, 0) AS kept_rows
  FROM (SELECT DISTINCT batch_id, source_path FROM replies) r
  LEFT JOIN kept k ON k.batch_id = r.batch_id AND k.source_path = r.source_path
)
SELECT batch_id, source_path, kept_rows,
       CASE WHEN kept_rows > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS outcome,
       NOT bool_or(kept_rows > 0) OVER (PARTITION BY batch_id) AS run_failed
FROM docs
"""

# Bronze rows from stored replies: the replies parsed as above, then cleaned like extracted records.
STORED_REPLIES_BRONZE_SQL = BRONZE_ROWS_SQL.replace(
    "SELECT * FROM raw_kpi_records", f"SELECT * FROM ({PARSED_REPLIES_SQL})"
)


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_files")


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extraction_results")


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_ledger")


def scanned(spark: SparkSession, root: str) -> DataFrame:
    return X.scan_documents(_files(spark, root))


def routed(spark: SparkSession, root: str) -> DataFrame:
    return X.route_by_extension(_files(spark, root))


def texts(spark: SparkSession, root: str) -> DataFrame:
    return X.docx_text(_files(spark, root))


def table_records(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_table_rows(X.docx_documents(_files(spark, root)))


def replies(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_records(_files(spark, root))


def table_extractor():
    """An offline extractor callable with the model-extractor interface, for DOCX tables.

    It answers with the same records as the offline extraction on Spark, as a JSON array.
    """

    def extract(document: dict) -> str:
        if document["extension"] != ".docx":
            raise ValueError("PDF needs a model extractor")
        text, ok, error, rows = X.parse_docx(document["content"])
        if not ok:
            raise ValueError(error)
        return json.dumps(X.table_rows_as_records(text, rows), ensure_ascii=False)

    return extract


def replies_with_retry(spark: SparkSession, root: str) -> DataFrame:
    return X.extract_with_retry(_files(spark, root), table_extractor)


def parsed_replies(spark: SparkSession, root: str) -> DataFrame:
    return X.parse_records_json(_results(spark, root))


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    return X.document_outcomes(_results(spark, root))


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    return I.pending_documents(_files(spark, root), _ledger(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.ingest_run_summary(_ledger(spark, root))


def stored_replies_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    return I.extraction_results_to_bronze(_results(spark, root)).bronze


def staged_files(spark: SparkSession, root: str) -> DataFrame:
    """All staged files: the report files and the PDFs whose replies a model extractor has left in a table."""
    pdfs = read_table(spark, root, "pdf_reports").select(*X.FILE_VERSION, "content")
    return _files(spark, root).select(*pdfs.columns).unionByName(pdfs)


def model_answers(spark: SparkSession, root: str) -> DataFrame:
    """The model extractor's reply to each version of a PDF."""
    return read_table(spark, root, "pdf_reports").drop("content")


def new_batch(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of one new batch built from the files the ledger has not ingested yet."""
    files, ledger = _files(spark, root), _ledger(spark, root)
    batch_id = I.next_batch_id(ledger, read_bronze(spark, root))
    return I.documents_to_bronze(files, ledger, batch_id).bronze


def ingest_pending(
    spark: SparkSession, files: DataFrame, ledger: DataFrame, batch_id: int, out: str, answers: DataFrame | None = None
) -> DataFrame:
    """Write one Bronze batch from the pending ``files`` and its ledger rows below ``out``; the ledger rows, read back.

    Raises IngestError, after both are written, if documents failed and none gave a record.
    """
    I.append_batch(
        I.documents_to_bronze(files, ledger, batch_id, answers=answers), f"{out}/bronze/bronze_kpis", f"{out}/ingest_ledger"
    )
    written = read_written(spark, f"{out}/ingest_ledger", INGEST_LEDGER_SCHEMA).where(F.col("batch_id") == batch_id)
    summary = I.ingest_run_summary(written).first()
    if summary and summary.run_failed:
        raise I.IngestError(f"batch {batch_id}: {summary.failed} documents failed and none gave a record")
    return written


def new_batch_outcomes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest every pending staged file, PDFs included, as one batch; its ledger rows: outcome, kept rows, attempts, error."""
    out = out or f"{work_dir(spark)}/ingest-{uuid4().hex}"
    ledger = _ledger(spark, root)
    batch_id = I.next_batch_id(ledger, read_bronze(spark, root))
    answers = model_answers(spark, root)
    return ingest_pending(spark, staged_files(spark, root), ledger, batch_id, out, answers).select(*I.LEDGER_COLUMNS)


def extraction_in_two_runs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Extract the PDFs in a run that ends after half of them and one that goes on from its stored replies.

    One row per file, with the number of times that it was asked for in both.
    """
    store = store or f"{work_dir(spark)}/replies-{uuid4().hex}"
    pdfs = read_table(spark, root, "pdf_reports")
    files = R.extractable(pdfs.select(*X.FILE_VERSION))
    first = files.orderBy("path").limit(files.count() // 2)
    for run in (first, files):
        R.ask_missing(run, store, R.asking_table(pdfs))
    return R.replies(spark, store).select("path", "modification_time", "length", "calls", "response", "error")
