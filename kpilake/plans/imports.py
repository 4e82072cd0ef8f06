"""Taking over the Bronze files of a lake that kept one file per ingest run, without batch ids.

Such a lake holds files still to be merged in ``bronze`` and merged ones in ``bronze_archive``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilake.functions import source_basename
from kpilake.operators import batches as B
from kpilake.operators import catalog as C
from kpilake.operators.ingest import next_batch_id
from kpilake.plans.catalog import read_log
from kpilake.plans.layers import all_bronze
from kpilake.schema import BRONZE_COLUMNS, BRONZE_DATA_COLUMNS, BRONZE_SCHEMA, PUBLISH_LOG_SCHEMA
from kpilake.sources.tables import read_folder, read_written

# Column names of the files, in the order of Bronze's own.
FILE_COLUMNS = [
    "file_nguon", "ma_chi_tieu", "nhom_don_vi", "quy_danh_gia", "noi_dung_muc_tieu", "dinh_ky_thu_thap", "muc_dang_ky",
    "muc_dang_ky_numeric", "muc_dat", "muc_dat_numeric", "ket_qua_he_thong", "nguyen_nhan", "hanh_dong_khac_phuc",
    "checksum_sha256",
]
FOLDERS = {"bronze": False, "bronze_archive": True}
REGISTER_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("batch_id", T.LongType())])


def _listed(spark: SparkSession, lake: str) -> DataFrame:
    """(name, archived) of each file; one found in both folders is being archived and counts as archived."""
    found = [
        read_folder(spark, f"{lake}/{folder}", "*.parquet").select(source_basename("path").alias("name"), F.lit(archived).alias("archived"))
        for folder, archived in FOLDERS.items()
    ]
    return reduce(DataFrame.unionByName, found).groupBy("name").agg(F.max("archived").alias("archived"))


def _rows(spark: SparkSession, lake: str) -> DataFrame:
    """The rows of all files under Bronze's names, with file name and place; columns that a file lacks are NULL."""
    types = T.StructType([T.StructField(old, BRONZE_SCHEMA[new].dataType) for old, new in zip(FILE_COLUMNS, BRONZE_DATA_COLUMNS)])
    columns = [F.col(old).alias(new) for old, new in zip(FILE_COLUMNS, BRONZE_DATA_COLUMNS)]
    place = [F.col("_metadata.file_name").alias("name"), F.col("_metadata.row_index").alias("row_pos")]
    found = []
    for folder, archived in FOLDERS.items():
        if not read_folder(spark, f"{lake}/{folder}", "*.parquet").select("path").isEmpty():
            files = spark.read.schema(types).option("pathGlobFilter", "*.parquet").parquet(f"{lake}/{folder}")
            found.append(files.select(*columns, *place, F.lit(archived).alias("archived")))
    return reduce(DataFrame.unionByName, found)


def import_bronze_files(spark: SparkSession, lake: str, out: str, root: str | None = None) -> DataFrame:
    """Write each file of ``lake`` as one Bronze batch below ``out``, in order of file names; all imported rows, read back.

    ``root`` is the lake root that refreshes will read beside ``out``, if there is one: batches and log entries are numbered
    after its own. Archived files count as merged, so they never become pending. The import may be repeated, also after it
    stopped midway: it adds only files that are new, and retires those archived since. The files don't tell the object
    key of a document, so ``source_path`` is its file name.
    """
    register = f"{out}/imported_files"
    log_folder, bronze_folder = f"{out}/publish_log", f"{out}/bronze/bronze_kpis"

    def log() -> DataFrame:
        return read_log(spark, root, out) if root else read_written(spark, log_folder, PUBLISH_LOG_SCHEMA)

    # Names get their numbers first, so that a repeated import gives the same ones.
    listed, known = _listed(spark, lake), read_written(spark, register, REGISTER_SCHEMA)
    written = read_written(spark, bronze_folder, BRONZE_SCHEMA)
    first = next_batch_id(known, all_bronze(spark, root, out) if root else written)
    number = F.row_number().over(Window.orderBy("name")) + (first - 1)  # one row per file
    new = listed.join(known, "name", "left_anti").select("name", number.cast("long").alias("batch_id"))
    if not new.isEmpty():
        new.coalesce(1).write.mode("errorifexists").parquet(f"{register}/first_batch={first}")
    known = read_written(spark, register, REGISTER_SCHEMA)
    files = listed.join(known, "name")

    merged = files.where("archived").join(B.consumed_batches(log()), "batch_id", "left_anti").select("batch_id")
    merged = sorted(r.batch_id for r in merged.collect())  # one number per file, as the log entry lists them
    if merged:
        items = C.ref_state(log(), C.MAIN)
        if items.where("table_name = 'silver_kpis'").isEmpty():
            items = items.unionByName(spark.createDataFrame([("silver_kpis", None, None)], items.schema))
        commit = C.commit_rows(
            items, seq=C.next_seq(log()), base_seq=C.head_seq(log(), C.MAIN), action="PUBLISH", ref=C.MAIN, ref_type=C.BRANCH,
            author="kpilake", message="import of merged Bronze files", consumed=merged,
        )
        C.append_commit(commit, log_folder)

    missing = files.join(written.select("batch_id").distinct(), "batch_id", "left_anti")
    if not missing.isEmpty():
        rows = _rows(spark, lake).join(missing, ["name", "archived"]).withColumn("source_path", F.col("source_file"))
        rows.select(*BRONZE_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id"
        ).parquet(bronze_folder)

    file_no = F.row_number().over(Window.orderBy("name")).cast("long").alias("file_no")
    merged = B.consumed_batches(log()).withColumn("merged", F.lit(True))
    numbers = known.select("batch_id", file_no).join(merged, "batch_id", "left")
    return read_written(spark, bronze_folder, BRONZE_SCHEMA).join(numbers, "batch_id").select(
        "file_no", F.col("row_pos").alias("file_row"), F.col("merged").isNull().alias("pending"), *BRONZE_DATA_COLUMNS
    )
