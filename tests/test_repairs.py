"""Blocked, repaired and undone Silver runs, and imported Bronze files, on a small lake made up for the tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import rows
from pyspark.sql import functions as F

from kpilake.functions import record_checksum
from kpilake.operators import batches as B
from kpilake.operators import catalog as C
from kpilake.plans import catalog, imports, layers, repairs
from kpilake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, DEFAULT_RUN_TS, FAIL, PASS, SILVER_COLUMNS, SILVER_SCHEMA
from kpilake.sources.tables import read_folder, table_path

UNKNOWN = "UNKNOWN_KY"


def bronze_row(batch, path, pos, code, period, status=PASS, checksum=None):
    values = {
        "batch_id": batch, "source_path": path, "row_pos": pos, "source_file": path.split("/")[-1], "kpi_code": code,
        "unit_code": "A", "period": period, "status": status, "actual_text": str(batch), "checksum": checksum or f"{batch}-{path}-{pos}",
    }
    return tuple(values.get(c) for c in BRONZE_COLUMNS)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Batch 1 is merged, batch 2 is pending and holds two documents of unknown period."""
    root = str(tmp_path_factory.mktemp("lake"))
    bronze = [
        bronze_row(1, "s/a.docx", 0, "A-1", "Q1/2026"), bronze_row(1, "s/a.docx", 1, "A-2", "Q1/2026"),
        bronze_row(2, "s/b.docx", 0, "A-1", "Q1/2026", FAIL), bronze_row(2, "s/b.docx", 1, "A-3", "Q2/2026", None),
        bronze_row(2, "s/c_quy_2_2026.docx", 0, "A-2", UNKNOWN), bronze_row(2, "s/c_quy_2_2026.docx", 1, "A-1", UNKNOWN),
        bronze_row(2, "s/d.docx", 0, "A-9", UNKNOWN, checksum="same"), bronze_row(2, "s/d.docx", 1, "A-8", UNKNOWN, checksum="same"),
    ]
    bronze = spark.createDataFrame(bronze, BRONZE_SCHEMA)
    bronze.write.parquet(table_path(root, "bronze_kpis"))
    merged = [{**r.asDict(), "ingested_at": DEFAULT_RUN_TS, "run_id": "r1"} for r in bronze.where("batch_id = 1").collect()]
    silver = spark.createDataFrame([tuple(r[c] for c in SILVER_COLUMNS) for r in merged], SILVER_SCHEMA)
    silver.write.parquet(table_path(root, "silver_kpis"))
    items = spark.createDataFrame([("silver_kpis", "Q1/2026", "r1")], "table_name string, period string, run_id string")
    C.commit_rows(
        items, seq=1, base_seq=None, action="PUBLISH", ref="main", ref_type="BRANCH", author="a", message="m", consumed=[1]
    ).write.parquet(table_path(root, "publish_log"))
    return root


def test_faults_of_a_refused_run(spark, lake, tmp_path):
    out = str(tmp_path)
    before = rows(layers.current_silver(spark, lake, out))
    found = rows(repairs.full_merge_faults(spark, lake, out).select("rule", "kpi_code", "period", "written_by_run"))
    assert found == [
        ("known_period", "A-1", UNKNOWN, True), ("known_period", "A-2", UNKNOWN, True), ("known_period", "A-8", UNKNOWN, True),
        ("known_period", "A-9", UNKNOWN, True), ("not_null", "A-3", "Q2/2026", True), ("unique_checksum", "A-8", UNKNOWN, True),
        ("unique_checksum", "A-9", UNKNOWN, True),
    ]
    assert rows(layers.current_silver(spark, lake, out)) == before
    assert catalog.staged_run(spark, lake, "run_full_merge", out).count() == 8 - 1


@pytest.fixture(scope="module")
def mended(spark, lake, tmp_path_factory):
    """The same lake with a status in every row."""
    root = str(tmp_path_factory.mktemp("mended"))
    for name in ("bronze_kpis", "silver_kpis", "publish_log"):
        table = spark.read.parquet(table_path(lake, name))
        (table.na.fill({"status": PASS}) if name == "bronze_kpis" else table).write.parquet(table_path(root, name))
    return root


def test_repaired_run(spark, mended, tmp_path):
    out = str(tmp_path)
    found = repairs.repaired_run(spark, mended, out).cache()
    assert rows(found.select("kpi_code", "period", "status", "repaired", "prev_status")) == [
        ("A-1", "Q1/2026", FAIL, False, PASS), ("A-1", "Q2/2026", PASS, True, None), ("A-2", "Q2/2026", PASS, True, None),
        ("A-3", "Q2/2026", PASS, False, None),
    ]
    fresh = record_checksum("source_path", "kpi_code", "period", F.lit(None), "target_text", "actual_text", "status")
    assert found.where("repaired").where(fresh == F.col("checksum")).count() == 2
    assert {r.kpi_code for r in repairs.quarantined_rows(spark, out).collect()} == {"A-8", "A-9"}
    log = catalog.read_log(spark, mended, out)
    assert B.pending_batches(layers.all_bronze(spark, mended, out), log).isEmpty()
    assert layers.current_silver(spark, mended, out).count() == 5
    assert repairs.repaired_run(spark, mended, out, run_id="again").isEmpty()


def test_undone_run(spark, mended, tmp_path):
    out = str(tmp_path)
    before = rows(layers.current_silver(spark, mended, out))
    found = repairs.undone_run(spark, mended, out)
    assert rows(found.select("kpi_code", "period", "change", "undone_status", "status")) == [
        ("A-1", "Q1/2026", "RESTORED", FAIL, PASS), ("A-3", "Q2/2026", "WITHDRAWN", PASS, None),
    ]
    assert rows(layers.current_silver(spark, mended, out)) == before
    assert rows(catalog.silver_as_of(spark, mended, "before_run", out)) == before
    assert catalog.silver_as_of(spark, mended, "after_run", out).count() == 3
    assert B.pending_batches(layers.all_bronze(spark, mended, out), catalog.read_log(spark, mended, out)).isEmpty()
    with pytest.raises(C.CatalogError):
        repairs.undone_run(spark, mended, out)


def old_file(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_import_of_bronze_files(spark, tmp_path):
    lake, out = tmp_path / "old", str(tmp_path / "new")
    old_file(lake / "bronze_archive" / "f1.parquet", ma_chi_tieu=["A-1", "A-1"], file_nguon=["x.docx", "x.docx"])
    old_file(lake / "bronze" / "f2.parquet", ma_chi_tieu=["A-2"], muc_dat_numeric=[1.5])

    def imported():
        found = imports.import_bronze_files(spark, str(lake), out)
        return rows(found.select("file_no", "file_row", "pending", "kpi_code", "source_file", "actual_value"))

    first = [(1, 0, False, "A-1", "x.docx", None), (1, 1, False, "A-1", "x.docx", None), (2, 0, True, "A-2", None, 1.5)]
    assert imported() == first
    assert imported() == first
    (lake / "bronze" / "f2.parquet").rename(lake / "bronze_archive" / "f2.parquet")
    old_file(lake / "bronze" / "f3.parquet", ma_chi_tieu=["A-3"])
    assert imported() == [*first[:2], (2, 0, False, "A-2", None, 1.5), (3, 0, True, "A-3", None, None)]


def test_folder_of_staged_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.pdf").write_bytes(b"%PDF")
    found = read_folder(spark, str(tmp_path))
    assert [(r.path.split("/")[-1], r.length, bytes(r.content)) for r in found.collect()] == [("a.pdf", 4, b"%PDF")]
    assert read_folder(spark, str(tmp_path / "none")).isEmpty()
