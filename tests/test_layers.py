"""Records to Bronze, Silver dedup and upsert, Gold marts: SQL comparisons and properties."""

from __future__ import annotations

from conftest import duck, rows
from pyspark.sql import functions as F

from kpilake.operators import records as R
from kpilake.operators import silver as S
from kpilake.plans import records, silver
from kpilake.schema import BRONZE_COLUMNS, DEFAULT_RUN_ID, DEFAULT_RUN_TS
from kpilake.sources.tables import read_bronze, read_silver_table


def test_kpi_rows_and_votes_match_sql(spark, sf001):
    assert rows(records.kpi_rows(spark, sf001)) == duck(records.KPI_ROWS_SQL, sf001, ["raw_kpi_records"])
    got = rows(records.document_periods(spark, sf001))
    assert got == duck(records.DOCUMENT_PERIODS_SQL, sf001, ["raw_kpi_records"])


def test_vote_examples(spark):
    recs = [
        ("Q1/2026", 0), ("q1/2026 ", 1), ("Q2/2026", 2),  # two Q1 beat one Q2
    ]
    df = spark.createDataFrame(
        [(1, "a", pos, "VP-MT01", p) for p, pos in recs]
        + [(1, "b", i, "VP-MT01", "N/A") for i in range(5)]
        + [(1, "b", 5, "VP-MT01", "Quý Q1/2026"), (1, "b", 5, "VP-MT01", "Quý Q1/2026")]
        + [(1, "c", 0, "VP-MT01", "Q1/2026"), (1, "c", 1, "VP-MT01", "Q2/2026")]
        + [(1, "d", 0, "TOTAL", "Q1/2026"), (1, "e", 0, "VP-MT09", None)],
        "batch_id long, source_path string, row_pos long, kpi_code string, period string",
    )
    for f in ("objective", "frequency", "target_text", "actual_text", "status", "cause", "corrective_action"):
        df = df.withColumn(f, F.lit(None).cast("string"))
    got = {r.source_path: (r.period, r.votes) for r in R.modal_period(df).collect()}
    assert got == {"a": ("Q1/2026", 2), "b": ("Q1/2026", 1), "c": ("Q2/2026", 1), "e": (None, 0)}
    bronze = {r.source_path: r.period for r in R.records_to_bronze(df).collect()}
    assert bronze["e"] == "UNKNOWN_KY" and bronze["a"] == "Q1/2026"


def test_records_are_deduplicated_once(spark, sf001):
    bronze = records.bronze_from_records(spark, sf001)
    bronze.collect()
    plan = bronze._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_records_without_a_document_take_no_vote(spark):
    # Made-up records: some without a batch, path or position, and some that come twice.
    found = [
        (1, "k/a", 0, "Q1/2026"), (1, "k/a", 0, "Q1/2026"), (1, "k/a", 0, "Q2/2026"), (1, "k/a", None, "Q2/2026"), (1, "k/a", None, None),
        (1, None, 0, "Q1/2026"), (1, None, 0, "Q1/2026"), (None, "k/a", 0, "Q1/2026"), (None, None, None, "Q3/2026"), (0, "", 0, "Q4/2026"),
    ]
    df = spark.createDataFrame(
        [(b, s, pos, "VP-MT01", p, *[None] * 7) for b, s, pos, p in found],
        "batch_id long, source_path string, row_pos long, kpi_code string, period string, objective string, frequency string,"
        " target_text string, actual_text string, status string, cause string, corrective_action string",
    )
    got = rows(R.records_to_bronze(df).select("batch_id", "source_path", "row_pos", "period"))
    unknown = "UNKNOWN_KY"
    want = [
        (0, "", 0, "Q4/2026"), *[(1, "k/a", 0, "Q2/2026")] * 2, *[(1, "k/a", None, "Q2/2026")] * 2, (1, None, 0, unknown),
        (None, "k/a", 0, unknown), (None, None, None, unknown),
    ]
    assert got == want


def test_dedup_matches_sql_and_partitions_input(spark, sf001):
    got = rows(silver.winners(spark, sf001).select(*BRONZE_COLUMNS))
    assert got == duck(silver.LATEST_PER_KEY_SQL, sf001, ["bronze_kpis"])
    bronze = read_bronze(spark, sf001)
    kept, lost = S.dedup_latest(bronze), S.dedup_discarded(bronze)
    assert kept.count() + lost.count() == bronze.count()
    assert kept.select("kpi_code", "period").distinct().count() == kept.count()


def test_pending_batches_match_sql(spark, sf001):
    assert rows(silver.pending(spark, sf001)) == duck(
        silver.PENDING_BATCHES_SQL, sf001, ["bronze_kpis", "publish_log"]
    )


def test_upsert_is_idempotent(spark, sf001):
    source = S.stamp_run(S.dedup_latest(read_bronze(spark, sf001)), DEFAULT_RUN_TS, DEFAULT_RUN_ID)
    once = S.upsert_by_key(read_silver_table(spark, sf001), source)
    twice = S.upsert_by_key(once, source)
    assert rows(once) == rows(twice)
    assert once.select("kpi_code", "period").distinct().count() == once.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_kpi_records.parquet")
    a = rows(R.records_to_bronze(raw))
    b = rows(R.records_to_bronze(raw.repartition(13, "row_pos")))
    assert a == b
