"""Catalog jobs over a lake root's publish log and Silver table.

Parameters a job needs but a caller leaves out are taken from the log itself: the newest tag, the
newest staged run, the newest live run branch.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilake.operators import catalog as C
from kpilake.operators.marts import unit_summary
from kpilake.schema import DEFAULT_RUN_TS, PUBLISH_LOG_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from kpilake.session import work_dir
from kpilake.sources.tables import read_silver_table, read_table, read_written


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "publish_log")


def read_log(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The log of ``root`` with the commits that jobs appended below ``out``."""
    return _log(spark, root).unionByName(read_written(spark, f"{out}/publish_log", PUBLISH_LOG_SCHEMA))


def published_silver(spark: SparkSession, out: str, items: DataFrame) -> DataFrame:
    """The Silver rows of the ``items`` (period, run_id) that refreshes have written below ``out``.

    A run's rows lie in a folder per period, so only the folders that the items name are read. Items whose data is
    elsewhere, or gone, add nothing.
    """
    schema = T.StructType([*(SILVER_SCHEMA[c] for c in SILVER_COLUMNS), T.StructField("run", T.StringType())])
    written = read_written(spark, f"{out}/silver/silver_kpis", schema)
    named = items.select("period", F.col("run_id").alias("run"))
    return written.join(named, ["period", "run"], "left_semi").select(*SILVER_COLUMNS)


def _newest_tag(log: DataFrame) -> str | None:
    return log.filter(F.col("ref_type") == C.TAG).agg(F.max_by("ref", F.struct("seq", "ref")).alias("t")).first()["t"]


def newest_tag(log: DataFrame) -> str:
    tag = _newest_tag(log)
    if tag is None:
        raise C.CatalogError("the publish log holds no tag")
    return tag


def newest_staged_run(log: DataFrame) -> str:
    row = (
        log.filter((F.col("action") == "STAGE") & F.col("run_id").isNotNull())
        .agg(F.max_by("run_id", F.struct("seq", "run_id")).alias("r"))
        .first()
    )
    if row["r"] is None:
        raise C.CatalogError("the publish log holds no staged run")
    return row["r"]


def _newest_live_branch(log: DataFrame) -> str | None:
    live = C.list_refs(log).filter((F.col("ref_type") == C.BRANCH) & (F.col("ref") != C.MAIN))
    newest = log.groupBy("ref").agg(F.max("seq").alias("s")).join(live, "ref", "left_semi")
    return newest.agg(F.max_by("ref", F.struct("s", "ref")).alias("r")).first()["r"]


def newest_live_branch(log: DataFrame) -> str:
    branch = _newest_live_branch(log)
    if branch is None:
        raise C.CatalogError("no live branch besides main")
    return branch


def history(spark: SparkSession, root: str, ref: str = C.MAIN, n: int = C.HISTORY_DEFAULT) -> DataFrame:
    return C.publish_history(_log(spark, root), ref, n)


def refs(spark: SparkSession, root: str) -> DataFrame:
    return C.list_refs(_log(spark, root))


def silver_as_of(spark: SparkSession, root: str, tag: str | None = None, out: str | None = None) -> DataFrame:
    """Silver as it stood at a release: the newest one by default. ``out`` is where refreshes write, if any ran."""
    log = read_log(spark, root, out) if out else _log(spark, root)
    tag = tag or newest_tag(log)
    given = C.read_as_of(read_silver_table(spark, root), log, tag).select(*SILVER_COLUMNS)
    if not out:
        return given
    items = C.tag_items(log, tag).where(F.col("table_name") == "silver_kpis")
    return given.unionByName(published_silver(spark, out, items))


def release_summary(spark: SparkSession, root: str, tag: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return unit_summary(silver_as_of(spark, root, tag), run_ts)


def new_tag(spark: SparkSession, root: str, tag: str = "release_next") -> DataFrame:
    return C.tag_release(_log(spark, root), tag).select(*C.ITEM, "action", "ref", "ref_type")


def rollback(spark: SparkSession, root: str, tag: str | None = None) -> DataFrame:
    log = _log(spark, root)
    return C.rollback_release(log, tag or newest_tag(log)).select(*C.ITEM, "action", "ref", "ref_type")


def publish(spark: SparkSession, root: str, run_id: str | None = None, gate_passed: bool = True) -> DataFrame:
    log = _log(spark, root)
    run_id = run_id or newest_staged_run(log)
    return C.publish_run(log, run_id, gate_passed).select(*C.ITEM, "action", "ref")


def retire(spark: SparkSession, root: str, ref: str | None = None) -> DataFrame:
    log = _log(spark, root)
    return C.retire_run(log, ref or newest_live_branch(log)).select("ref", "action", "ref_type")


def staged_run(spark: SparkSession, root: str, run_id: str | None = None, out: str | None = None) -> DataFrame:
    """The Silver rows that a run wrote, published or refused: of the newest staged run by default.

    With ``out``, where refreshes write, a run of theirs is found too.
    """
    run_id = run_id or newest_staged_run(read_log(spark, root, out) if out else _log(spark, root))
    given = C.read_staged_run(read_silver_table(spark, root), run_id)
    if not out:
        return given
    written = read_written(spark, f"{out}/silver/silver_kpis/run={run_id}", SILVER_SCHEMA)
    return given.select(*SILVER_COLUMNS).unionByName(C.read_staged_run(written, run_id).select(*SILVER_COLUMNS))


def lineage(spark: SparkSession, root: str) -> DataFrame:
    return C.lineage_edges(_log(spark, root))


def registry(spark: SparkSession, root: str) -> DataFrame:
    return C.table_registry(_log(spark, root))


def changes_by_release(spark: SparkSession, root: str) -> DataFrame:
    return C.release_changes(_log(spark, root))


def runs_to_delete(spark: SparkSession, root: str) -> DataFrame:
    return C.unreferenced_runs(_log(spark, root), read_silver_table(spark, root))


def release_and_roll_back(spark: SparkSession, root: str, tag: str = "release_check", out: str | None = None) -> DataFrame:
    """Cut a release, roll main back to the release before, retire the newest run branch; the log rows written.

    The commits are appended below ``out`` and read back. A step that finds no earlier release or no live
    branch is left out.
    """
    out = out or f"{work_dir(spark)}/releases-{uuid4().hex}"

    log = read_log(spark, root, out)
    previous, branch = _newest_tag(log), _newest_live_branch(log)
    steps = [(1, C.tag_release, tag), (2, C.rollback_release, previous), (3, C.retire_run, branch)]
    numbers = []
    for number, commit, name in steps:
        if name is not None:
            seq = C.append_commit(commit(read_log(spark, root, out), name), f"{out}/publish_log")
            if seq is not None:
                numbers.append((number, seq))
    commits = spark.createDataFrame(numbers, "commit_no int, seq long")
    rows = read_written(spark, f"{out}/publish_log", PUBLISH_LOG_SCHEMA).join(F.broadcast(commits), "seq")
    return rows.select("commit_no", "seq", "commit_hash", "action", "ref", "ref_type", *C.ITEM)
