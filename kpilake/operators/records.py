"""Extracted records to Bronze rows: KPI-row filter, per-document period vote and cleaning.

A document is (batch_id, source_path) and a record is (batch_id, source_path, row_pos); exact repeats
of a record count once. The vote is a two-level aggregation (document x period, then document), so a
document holding a large share of all rows is combined map-side and never gathered into one task;
the voted period goes back to the records through an equi-join on the document key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.functions import (
    clean_code,
    extract_period,
    nfc,
    nfc_columns,
    normalize_status,
    parse_measure,
    period_sort_key,
    record_checksum,
    source_basename,
    strip,
    unit_from_code,
)
from kpilake.schema import (
    BRONZE_COLUMNS,
    EMPTY_DEFAULT_FIELDS,
    RAW_RECORD_COLUMNS,
    RECORD_FIELDS,
    UNKNOWN_PERIOD,
)

DOCUMENT = ["batch_id", "source_path"]
RECORD = ["batch_id", "source_path", "row_pos"]


def is_kpi_code(code) -> F.Column:
    """A KPI row's code contains 'MT' once upper-cased; NULL codes are not KPI rows."""
    return F.coalesce(F.upper(code).contains("MT"), F.lit(False))


def filter_kpi_rows(records: DataFrame) -> DataFrame:
    """Records whose code contains 'MT' in any letter case, returned unchanged (repeats kept)."""
    return records.filter(is_kpi_code(F.col("kpi_code")))


def normalize_records(records: DataFrame) -> DataFrame:
    """NFC every text field and give missing fields their defaults ('N/A', or '' for cause/action)."""
    records = nfc_columns(records, RECORD_FIELDS)
    cols = [F.col(c) for c in records.columns if c not in RECORD_FIELDS]
    for f in RECORD_FIELDS:
        value = F.col(f)
        if f in EMPTY_DEFAULT_FIELDS:
            value = F.coalesce(value, F.lit(""))
        elif f not in ("kpi_code", "period"):
            value = F.coalesce(value, F.lit("N/A"))
        cols.append(value.alias(f))
    return records.select(*cols)


def kept_records(raw: DataFrame) -> DataFrame:
    """Unique KPI records with their vote (the quarter label of their own period, or NULL)."""
    return (
        filter_kpi_rows(raw.select(*RAW_RECORD_COLUMNS))
        .distinct()  # repeats of a record are identical copies
        .withColumn("vote", extract_period(nfc(F.col("period"))))
    )


def document_votes(kept: DataFrame) -> DataFrame:
    """Per document: winning period, its votes, the distinct votes and the records without a vote.

    The most frequent vote wins; a tie goes to the later quarter.
    """
    per_period = kept.groupBy(*DOCUMENT, "vote").agg(F.count(F.lit(1)).alias("n"))
    ranked = F.when(
        F.col("vote").isNotNull(),
        F.struct(F.col("n"), period_sort_key(F.col("vote")).alias("sk"), F.col("vote")),
    )
    return per_period.groupBy(*DOCUMENT).agg(
        F.max(ranked).alias("best"),
        F.sort_array(F.collect_list("vote")).alias("periods"),
        F.coalesce(F.sum(F.when(F.col("vote").isNull(), F.col("n"))), F.lit(0)).alias(
            "missing_rows"
        ),
    )


def modal_period(raw: DataFrame) -> DataFrame:
    """One row per document with a kept record: voted period (NULL if no votes) and its votes."""
    return document_votes(kept_records(raw)).select(
        *DOCUMENT,
        F.col("best.vote").alias("period"),
        F.coalesce(F.col("best.n"), F.lit(0)).cast("long").alias("votes"),
    )


def period_conflicts(raw: DataFrame) -> DataFrame:
    """Documents whose kept rows name several periods (mixed) or none (missing_rows)."""
    return document_votes(kept_records(raw)).select(
        *DOCUMENT,
        F.col("periods"),
        (F.size("periods") > 1).alias("mixed"),
        F.col("missing_rows").cast("long").alias("missing_rows"),
    )


def _with_document_period(kept: DataFrame) -> DataFrame:
    """``kept`` with the voted period of each record's document in ``doc_period``.

    NULLs are compared as equal, though a record without a document takes no vote. A plain equality would have Spark filter
    NULLs from the votes' side only; without that filter both sides are alike, and records are read and deduplicated once.
    """
    votes = document_votes(kept).select(F.col("best.vote").alias("voted"), *[F.col(c).alias(f"voting_{c}") for c in DOCUMENT])
    same_document = [F.col(c).eqNullSafe(F.col(f"voting_{c}")) for c in DOCUMENT]
    voted = F.when(F.col("batch_id").isNotNull() & F.col("source_path").isNotNull(), F.col("voted"))
    return kept.join(votes, same_document, "left").select(
        *kept.columns, F.coalesce(voted, F.lit(UNKNOWN_PERIOD)).alias("doc_period")
    )


def assign_document_period(raw: DataFrame) -> DataFrame:
    """Every kept record with its own quarter label and its document's voted period."""
    return _with_document_period(kept_records(raw)).select(
        *RECORD, F.col("vote").alias("record_period"), F.col("doc_period").alias("period")
    )


def bronze_rows(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean normalised records that already carry ``period``: the 17 Bronze columns.

    Text is stripped (inner space kept), the code upper-cased; unit, file name, verdict, numbers
    and fingerprint are derived with native expressions. ``keep`` columns are passed through last.
    """
    t = {f: strip(F.col(f)) for f in RECORD_FIELDS if f not in ("kpi_code", "status")}
    code = clean_code(F.col("kpi_code"))
    status = normalize_status(F.col("status"))
    out = records.select(
        source_basename(F.col("source_path")).alias("source_file"),
        code.alias("kpi_code"),
        unit_from_code(code).alias("unit_code"),
        t["period"].alias("period"),
        t["objective"].alias("objective"),
        t["frequency"].alias("frequency"),
        t["target_text"].alias("target_text"),
        parse_measure(t["target_text"]).alias("target_value"),
        t["actual_text"].alias("actual_text"),
        parse_measure(t["actual_text"]).alias("actual_value"),
        status.alias("status"),
        t["cause"].alias("cause"),
        t["corrective_action"].alias("corrective_action"),
        F.col("batch_id").cast("long").alias("batch_id"),
        F.col("source_path"),
        F.col("row_pos").cast("long").alias("row_pos"),
        *keep,
    )
    checksum = record_checksum(
        "source_path", "kpi_code", "period", "frequency", "target_text", "actual_text", "status"
    )
    return out.withColumn("checksum", checksum).select(*BRONZE_COLUMNS, *keep)


def records_to_bronze(raw: DataFrame) -> DataFrame:
    """Raw extracted records -> Bronze rows, one per unique KPI record, with the voted period."""
    kept = kept_records(raw)
    with_period = _with_document_period(kept)
    normalized = normalize_records(
        with_period.drop("period", "vote").withColumnRenamed("doc_period", "period")
    )
    return bronze_rows(normalized)
