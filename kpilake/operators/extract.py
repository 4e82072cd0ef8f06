"""Staged report files to extracted KPI records.

- ``scan_documents`` / ``route_by_extension``: listing rules as Column expressions.
- ``docx_text``: the one per-file step Spark cannot express (unzip, parse WordprocessingML). It runs
  in ``mapInPandas`` with the standard library only, one file at a time inside Arrow batches that the
  session bounds by bytes. It emits the plain text and the table rows of each document, a few documents
  at a time.
- ``extract_table_rows`` / ``table_replies``: the offline default extractor, written as Spark
  expressions over the exploded table rows (header filtering, cell repair); each document is
  parsed once and its reply regrouped from its own rows.
- ``extract_records`` / ``extract_with_retry``: a pluggable extractor (for example a hosted model
  client) called per document inside ``mapInPandas``, created once per partition, with bounded
  retries on quota errors. Concurrency against an external service is set by the caller's
  ``partitions`` argument.
- ``parse_records_json``: the stored replies to one row per record with ``from_json``.
"""

from __future__ import annotations

import io
import re
import time
import zipfile
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilake.functions import collapse_spaces, source_basename, strip
from kpilake.functions.json_text import is_object, json_array_elements, object_text, only_array
from kpilake.operators.records import is_kpi_code
from kpilake.schema import EMPTY_DEFAULT_FIELDS, RECORD_FIELDS, RECORD_SCHEMA

SUPPORTED_EXTENSIONS = (".pdf", ".docx")
FILE_VERSION = ["path", "modification_time", "length"]
WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
DOCUMENT_PART = "word/document.xml"

DOCX_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("table_rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

# First cells that mark a table's header rows: column titles and the "(1) ... (8)" numbering row.
HEADER_CELL_PATTERN = r"^(\(\s*[0-9]+\s*\)|STT|MÃ CHỈ TIÊU|MÃ MỤC TIÊU|TT)$"
# A KPI code written with or without its hyphen, possibly split by white space.
CODE_REPAIR_PATTERN = r"^(\p{L}+)-?(MT[0-9]+.*)$"
# The report period in a title or a 'Kỳ báo cáo' line, e.g. 'QUÝ 1/2025' or 'QUÝ 1 NĂM 2025'.
TITLE_PERIOD_PATTERN = r"QUÝ\s*([1-4])\s*(?:/|NĂM)\s*([0-9]{4})"

# Cell positions of the eight-column KPI table.
TABLE_CELLS = {
    "kpi_code": 1,
    "objective": 2,
    "frequency": 3,
    "target_text": 4,
    "actual_text": 5,
    "status": 6,
    "cause": 7,
    "corrective_action": 8,
}

# About how many bytes of results a Python worker gathers before it hands them on.
PIECE_BYTES = 4 << 20

# Errors that mean the extraction service asked us to slow down.
QUOTA_MARKERS = ("429", "RESOURCE_EXHAUSTED", "quota")


def extension(path: Column | str) -> Column:
    """Lower-cased final '.'-suffix of the path, dot included; NULL when the name has none."""
    p = F.col(path) if isinstance(path, str) else path
    ext = F.lower(F.regexp_extract(p, r"(\.[^./]+)$", 1))
    return F.when(ext != "", ext)


def listed_files(files: DataFrame) -> DataFrame:
    """Staged files an ingest run reads, all columns: non-empty, name not starting with '_' or '.'."""
    name = source_basename(F.col("path"))
    return files.filter((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))


def scan_documents(files: DataFrame) -> DataFrame:
    """The listing of the files an ingest run reads, with their names."""
    return listed_files(files).select(
        "path", "modification_time", "length", source_basename(F.col("path")).alias("file_name")
    )


def route_by_extension(files: DataFrame) -> DataFrame:
    ext = extension("path")
    return files.select(
        "path",
        ext.alias("extension"),
        F.coalesce(ext.isin(*SUPPORTED_EXTENSIONS), F.lit(False)).alias("supported"),
    )


def _paragraph_text(p: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in p.iter(f"{WORD_NS}t"))


def _cell_text(tc: ElementTree.Element) -> str:
    parts = [_paragraph_text(p) for p in tc.iter(f"{WORD_NS}p")]
    return "\n".join(x for x in parts if x)


def parse_docx(content: bytes | None) -> tuple[str | None, bool, str | None, list[list[str]] | None]:
    """(text, ok, error, table_rows) of one DOCX file.

    Text joins the non-empty paragraphs (nested ones included) with '\\n'. A missing document part
    gives '' (and fails as blank). Table rows list each row's cell texts, in document order.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as z:
            if DOCUMENT_PART not in z.namelist():
                return "", False, "document has no text", []
            xml = z.read(DOCUMENT_PART)
    except Exception as e:  # a corrupt or truncated zip fails only this document
        return None, False, f"not a readable DOCX archive: {type(e).__name__}", None
    try:
        root = ElementTree.fromstring(xml)
    except ElementTree.ParseError as e:
        return None, False, f"document XML does not parse: {e}", None
    paragraphs = [_paragraph_text(p) for p in root.iter(f"{WORD_NS}p")]
    text = "\n".join(x for x in paragraphs if x)
    rows = [[_cell_text(tc) for tc in tr.findall(f"{WORD_NS}tc")] for tr in root.iter(f"{WORD_NS}tr")]
    if not text.strip():
        return text, False, "document has no text", rows
    return text, True, None, rows


def _room(value: object) -> int:
    """About how many bytes a text, a number or nested lists of them take in Python."""
    if isinstance(value, list):
        return 64 + sum(map(_room, value))
    return 64 + (len(value) if isinstance(value, str) else 0)


def in_pieces(results: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Results per document as data frames of bounded size.

    Parsed documents take many times the room of their zipped files, so those of a whole batch aren't held together.
    """
    held, room = [], 0
    for result in results:
        held.append(result)
        room += sum(map(_room, result))
        if room >= PIECE_BYTES:
            yield pd.DataFrame(held, columns=columns)
            held, room = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _docx_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parsed = ((path, *parse_docx(content)) for batch in batches for path, content in zip(batch["path"], batch["content"]))
    return in_pieces(parsed, DOCX_SCHEMA.fieldNames())


def docx_documents(files: DataFrame) -> DataFrame:
    """Every '.docx' file parsed: path, text, ok, error and table_rows."""
    docx = files.filter(extension("path") == ".docx").select("path", "content")
    return docx.mapInPandas(_docx_batches, DOCX_SCHEMA)


def docx_text(files: DataFrame) -> DataFrame:
    return docx_documents(files).select("path", "text", "ok", "error")


def document_period(text: Column) -> Column:
    """'Qn/yyyy' from the report's title or period line, else 'N/A'."""
    up = F.upper(text)
    q = F.regexp_extract(up, TITLE_PERIOD_PATTERN, 1)
    y = F.regexp_extract(up, TITLE_PERIOD_PATTERN, 2)
    return F.when(q != "", F.concat(F.lit("Q"), q, F.lit("/"), y)).otherwise(F.lit("N/A"))


def repair_code(cell: Column) -> Column:
    """Upper-case, drop inner white space (codes split over lines) and restore a missing hyphen."""
    squeezed = F.upper(F.regexp_replace(cell, r"\s+", ""))
    return F.regexp_replace(squeezed, CODE_REPAIR_PATTERN, "$1-$2")


def _table_record(cells: Column, pos: Column, period: Column) -> Column:
    """One table row's record as a struct: position, whether it is a data row, and the nine fields."""
    cell = {f: collapse_spaces(F.try_element_at(cells, F.lit(i))) for f, i in TABLE_CELLS.items()}
    first = F.upper(F.coalesce(cell["kpi_code"], F.lit("")))
    is_data = ~first.rlike(HEADER_CELL_PATTERN) & F.array_join(cells, "").rlike(r"\S")
    fields = {
        "kpi_code": repair_code(F.coalesce(F.try_element_at(cells, F.lit(1)), F.lit(""))),
        "period": period,
    }
    for f in RECORD_FIELDS:
        if f not in fields:
            default = "" if f in EMPTY_DEFAULT_FIELDS else "N/A"
            v = cell[f]
            fields[f] = F.when(v.isNull() | (v == ""), F.lit(default)).otherwise(v)
    return F.struct(
        pos.cast("long").alias("table_pos"),
        is_data.alias("is_data"),
        *[fields[f].alias(f) for f in RECORD_FIELDS],
    )


def _table_rows(documents: DataFrame, *keep: str) -> DataFrame:
    """One row per table row of each document (documents without rows kept, with NULL cells)."""
    return documents.select(
        F.col("path").alias("source_path"),
        *keep,
        document_period(F.col("text")).alias("doc_period"),
        F.posexplode_outer("table_rows").alias("table_pos", "cells"),
    )


def extract_table_rows(documents: DataFrame) -> DataFrame:
    """Nine-field records from the KPI tables of parsed documents, one per table data row.

    Header rows, repeated on every page, and blank rows are dropped. Cells are stripped and their
    inner white space collapsed; a missing cell gives 'N/A' (or '' for cause and action). Every
    record carries the document's period from its title.
    """
    rows = _table_rows(documents.filter(F.col("ok")))
    rec = _table_record(F.col("cells"), F.col("table_pos"), F.col("doc_period"))
    return (
        rows.filter(F.col("cells").isNotNull())
        .select("source_path", rec.alias("r"))
        .filter(F.col("r.is_data"))
        .select("source_path", "r.table_pos", *[F.col(f"r.{f}") for f in RECORD_FIELDS])
    )


def table_rows_as_records(text: str | None, rows: list[list[str]] | None) -> list[dict[str, str]]:
    """The records of ``extract_table_rows`` for one parsed document, for extractors that answer per document."""
    title = re.search(TITLE_PERIOD_PATTERN, (text or "").upper())
    period = f"Q{title[1]}/{title[2]}" if title else "N/A"
    letters = CODE_REPAIR_PATTERN.replace(r"\p{L}", r"[^\W\d_]")
    out = []
    for cells in rows or []:
        values = {f: " ".join(cells[i - 1].split()) if i <= len(cells) else "" for f, i in TABLE_CELLS.items()}
        if re.match(HEADER_CELL_PATTERN, values["kpi_code"].upper()) or not "".join(cells).strip():
            continue
        record = {f: v or ("" if f in EMPTY_DEFAULT_FIELDS else "N/A") for f, v in values.items()}
        record["kpi_code"] = re.sub(letters, r"\1-\2", "".join(values["kpi_code"].split()).upper())
        out.append(record | {"period": period})
    return out


def table_replies(documents: DataFrame) -> DataFrame:
    """Per parsed document: the default extractor's reply or its parse error.

    The reply is a JSON array of the document's records in table order. Rows are regrouped by
    document, a group bounded by the size of one file; every document is parsed once.
    """
    rows = _table_rows(documents, "ok", "error")
    rec = _table_record(F.col("cells"), F.col("table_pos"), F.col("doc_period"))
    entry = F.when(
        F.col("cells").isNotNull() & rec["is_data"],
        F.struct(rec["table_pos"].alias("pos"), F.struct(*[rec[f].alias(f) for f in RECORD_FIELDS]).alias("r")),
    )
    per_doc = rows.groupBy("source_path").agg(
        F.first("ok").alias("ok"),
        F.first("error").alias("error"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    return per_doc.select(
        "source_path",
        F.when(F.col("ok"), F.to_json(F.col("entries.r"))).alias("response"),
        "error",
    )


# ---- pluggable extractor -------------------------------------------------------------------------

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def is_quota_error(error: BaseException) -> bool:
    message = str(error)
    return any(m.lower() in message.lower() for m in QUOTA_MARKERS)


def call_with_retry(
    call: Callable[[], str],
    max_attempts: int = 3,
    waits: tuple[float, ...] = (15.0, 30.0),
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[str | None, int, str | None]:
    """(reply, attempts, error). Only quota errors are retried, after the given waits."""
    attempt = 0
    while True:
        attempt += 1
        try:
            return call(), attempt, None
        except Exception as e:  # the extractor's failure becomes this document's outcome
            if attempt >= max_attempts or not is_quota_error(e):
                return None, attempt, f"{type(e).__name__}: {e}"
            sleep(waits[min(attempt - 1, len(waits) - 1)])


def extract_with_retry(
    files: DataFrame,
    extractor_factory: Callable[[], Callable[[dict], str]],
    *,
    max_attempts: int = 3,
    waits: tuple[float, ...] = (15.0, 30.0),
    pause_after_document: float = 0.0,
    partitions: int | None = None,
    with_version: bool = False,
) -> DataFrame:
    """Call a user extractor once per supported document: (source_path, response, attempts, error).

    ``with_version`` gives path, modification_time and length in place of source_path.

    ``extractor_factory()`` runs once per partition (a client is created there, not per row) and
    returns ``extract(document) -> json``, where ``document`` has path, extension, content and, for
    DOCX, text. ``partitions`` caps how many documents are extracted at the same time.
    """
    version = [F.unix_micros("modification_time").alias("micros"), "length"] if with_version else []
    docs = files.select("path", "content", extension("path").alias("extension"), *version)
    docs = docs.filter(F.col("extension").isin(*SUPPORTED_EXTENSIONS))
    if partitions:
        docs = docs.repartition(partitions)

    more = ["micros", "length"] if with_version else []

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        extract = extractor_factory()
        for batch in batches:
            for rec in batch.to_dict("records"):
                doc = {
                    "path": rec["path"],
                    "extension": rec["extension"],
                    "content": rec["content"],
                    "text": parse_docx(rec["content"])[0] if rec["extension"] == ".docx" else None,
                }
                reply, attempts, error = call_with_retry(lambda: extract(doc), max_attempts, waits)
                yield rec["path"], reply, attempts, error, *[rec[c] for c in more]
                if pause_after_document:
                    time.sleep(pause_after_document)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return in_pieces(answers(batches), [*REPLY_SCHEMA.fieldNames(), *more])

    if not with_version:
        return docs.mapInPandas(run, REPLY_SCHEMA)
    found = docs.mapInPandas(run, T.StructType([*REPLY_SCHEMA, *[T.StructField(c, T.LongType()) for c in more]]))
    return found.select(
        F.col("source_path").alias("path"), F.timestamp_micros("micros").alias("modification_time"), "length", "response", "attempts", "error"
    )


def extract_records(
    files: DataFrame,
    extractor_factory: Callable[[], Callable[[dict], str]] | None = None,
    **retry,
) -> DataFrame:
    """A JSON reply of nine-field records per supported document.

    Without an extractor the offline table extractor answers for DOCX files (all on Spark); PDFs
    and other layouts then fail with a clear error, since reading them needs a model extractor.
    """
    if extractor_factory is not None:
        return extract_with_retry(files, extractor_factory, **retry)
    docx = table_replies(docx_documents(files))
    pdf = files.filter(extension("path") == ".pdf").select(
        F.col("path").alias("source_path"),
        F.lit(None).cast("string").alias("response"),
        F.lit("PDF needs a model extractor").alias("error"),
    )
    return docx.unionByName(pdf).select("source_path", "response", F.lit(1).alias("attempts"), "error")


def answers_from_table(files: DataFrame, answers: DataFrame) -> DataFrame:
    """Replies for the ``files`` that ``answers`` (path, modification_time, length, response, attempts, error) knows.

    For extractors that work apart from Spark and leave their replies in a table. An answer counts for exactly the
    version of the file that it was given for; files without one have no row.
    """
    known = answers.select(*FILE_VERSION, "response", "attempts", "error").dropDuplicates(FILE_VERSION)
    found = files.select(*FILE_VERSION).join(known, FILE_VERSION)
    return found.select(F.col("path").alias("source_path"), "response", F.col("attempts").cast("int").alias("attempts"), "error")


# ---- stored replies ------------------------------------------------------------------------------


def parse_records_json(replies: DataFrame) -> DataFrame:
    """One row per JSON object in each reply that is, as a whole, a JSON array.

    row_pos counts every array element from 0. A missing key or JSON null gives 'N/A' ('' for cause
    and action); other values are kept as text, numbers and booleans as their JSON text.
    """
    parsed = replies.select(
        F.col("batch_id").cast("long").alias("batch_id"), "source_path", json_array_elements(F.col("response")).alias("parsed")
    )
    elements = parsed.select("batch_id", "source_path", F.posexplode(only_array(F.col("parsed"))).alias("row_pos", "element"))
    exploded = elements.filter(is_object(F.col("element"))).withColumn("element", object_text(F.col("element")))
    rec = F.from_json(F.col("element"), RECORD_SCHEMA)
    fields = []
    for f in RECORD_FIELDS:
        default = "" if f in EMPTY_DEFAULT_FIELDS else "N/A"
        fields.append(F.coalesce(rec.getField(f), F.lit(default)).alias(f))
    return exploded.select("batch_id", "source_path", F.col("row_pos").cast("long").alias("row_pos"), *fields)


def unique_replies(results: DataFrame) -> DataFrame:
    """One reply per (batch_id, source_path); repeats of a reply are identical copies."""
    return results.dropDuplicates(["batch_id", "source_path"])


def document_outcomes(results: DataFrame) -> DataFrame:
    """Per reply: kept KPI records, SUCCESS or FAILED, and whether its whole run failed.

    The per-run verdict is a grouped aggregate joined back on batch_id, so no run is gathered into
    one task.
    """
    replies = unique_replies(results.select("batch_id", "source_path", "response"))
    kept = (
        parse_records_json(replies)
        .filter(is_kpi_code(F.col("kpi_code")))
        .groupBy("batch_id", "source_path")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    docs = replies.select(F.col("batch_id").cast("long").alias("batch_id"), "source_path").join(
        kept, ["batch_id", "source_path"], "left"
    )
    docs = docs.withColumn("kept_rows", F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long"))
    runs = docs.groupBy("batch_id").agg(F.max(F.col("kept_rows") > 0).alias("any_success"))
    return docs.join(runs, "batch_id", "left").select(
        "batch_id",
        "source_path",
        "kept_rows",
        F.when(F.col("kept_rows") > 0, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("outcome"),
        (~F.col("any_success")).alias("run_failed"),
    )
