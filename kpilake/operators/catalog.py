"""Branches, tags, publishes and rollbacks as rows of an append-only publish log.

A commit is one ``seq``; it carries one row per item (table_name, period, run_id) live on its ref
after it, so a ref's state is the item set of its newest commit. Publishing, tagging and rolling back
only append a commit; no data file is rewritten. The log grows with runs times periods, never with
the number of records, so the few scalars a decision needs (newest seq, whether a ref exists) are
bounded single-row actions.
"""

from __future__ import annotations

import hashlib
import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpilake.schema import DEFAULT_RUN_TS, PUBLISH_LOG_SCHEMA

MAIN = "main"
BRANCH = "BRANCH"
TAG = "TAG"
ITEM = ["table_name", "period", "run_id"]
COMMIT_FIELDS = ["commit_hash", "author", "message", "commit_time", "properties"]
HISTORY_DEFAULT, HISTORY_MAX = 50, 200

# The tables of the lake with their layer and the label that people see. Lineage may name these only.
TABLE_REGISTRY = {
    "bronze_kpis": ("bronze", "Bronze"),
    "silver_kpis": ("silver", "Silver"),
}


class CatalogError(ValueError):
    """A ref or tag that an operation needs does not exist, or may not be used."""


def ref_state(log: DataFrame, ref: str) -> DataFrame:
    """Items (table_name, period, run_id) of ``ref``'s newest commit."""
    on_ref = log.filter(F.col("ref") == ref)
    head = on_ref.agg(F.max("seq").alias("s"))
    return on_ref.join(head, on_ref["seq"] == head["s"], "left_semi").select(*ITEM).distinct()


def ref_heads(log: DataFrame) -> DataFrame:
    """The rows of every ref's newest commit."""
    heads = log.groupBy("ref").agg(F.max("seq").alias("seq"))
    return log.join(heads, ["ref", "seq"], "left_semi")


def ref_exists(log: DataFrame, ref: str) -> bool:
    return log.filter(F.col("ref") == ref).limit(1).count() > 0


def _require_tag(log: DataFrame, tag: str) -> None:
    if log.filter((F.col("ref") == tag) & (F.col("ref_type") == TAG)).limit(1).count() == 0:
        raise CatalogError(f"unknown tag {tag!r}")


def list_refs(log: DataFrame) -> DataFrame:
    """Every live ref: its type and head commit hash; refs whose newest row is a DROP are gone."""
    head = log.groupBy("ref").agg(
        F.max_by(F.struct("action", "ref_type", "commit_hash"), F.col("seq")).alias("h")
    )
    return head.filter(F.col("h.action") != "DROP").select(
        "ref", F.col("h.ref_type").alias("ref_type"), F.col("h.commit_hash").alias("commit_hash")
    )


def publish_history(log: DataFrame, ref: str = MAIN, n: int = HISTORY_DEFAULT) -> DataFrame:
    """The ``n`` newest commits of ``ref``, newest first, one row each."""
    if not isinstance(n, int) or isinstance(n, bool) or not 1 <= n <= HISTORY_MAX:
        raise CatalogError(f"history size must be an integer from 1 to {HISTORY_MAX}, got {n!r}")
    commits = (
        log.filter(F.col("ref") == ref)
        .groupBy("seq")
        .agg(*[F.first(c).alias(c) for c in COMMIT_FIELDS])
        .orderBy(F.col("seq").desc())
        .limit(n)
    )
    total = Window.partitionBy(F.lit(0))
    return commits.select("seq", *COMMIT_FIELDS, F.count(F.lit(1)).over(total).alias("total")).orderBy(
        F.col("seq").desc()
    )


def next_seq(log: DataFrame) -> int:
    top = log.agg(F.max("seq").alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1


def head_seq(log: DataFrame, ref: str) -> int | None:
    return log.filter(F.col("ref") == ref).agg(F.max("seq").alias("m")).first()["m"]


def commit_rows(
    items: DataFrame,
    *,
    seq: int,
    base_seq: int | None,
    action: str,
    ref: str,
    ref_type: str,
    author: str,
    message: str,
    commit_time: datetime = DEFAULT_RUN_TS,
    properties: dict[str, str] | None = None,
    consumed: list[int] | None = None,
) -> DataFrame:
    """One full publish-log row per item, all sharing the commit's fields."""
    props = json.dumps(properties or {}, ensure_ascii=False, sort_keys=True)
    digest = hashlib.sha256(f"{seq}|{ref}|{action}|{commit_time.isoformat()}|{props}".encode()).hexdigest()
    consumed_col = F.array(*[F.lit(int(b)) for b in (consumed or [])]).cast("array<bigint>")
    cols = {
        "seq": F.lit(seq).cast("long"),
        "base_seq": F.lit(base_seq).cast("long"),
        "commit_hash": F.lit(digest),
        "action": F.lit(action),
        "ref": F.lit(ref),
        "ref_type": F.lit(ref_type),
        "table_name": F.col("table_name"),
        "period": F.col("period"),
        "run_id": F.col("run_id"),
        "consumed_batches": F.when(F.col("table_name") == "silver_kpis", consumed_col).otherwise(
            F.array().cast("array<bigint>")
        ),
        "author": F.lit(author),
        "message": F.lit(message),
        "commit_time": F.lit(commit_time).cast("timestamp"),
        "properties": F.lit(props),
    }
    return items.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in PUBLISH_LOG_SCHEMA.fields])


def append_commit(commit: DataFrame, folder: str) -> int | None:
    """Append a commit's rows to the log in ``folder``, as a whole, and return its seq; None if it has no rows.

    Each commit is a folder of its own and is never changed. One that exists already means that another writer
    took the seq, which raises an error.
    """
    seq = commit.agg(F.max("seq").alias("seq")).first()["seq"]
    if seq is not None:
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/seq={seq}")
    return seq


def tag_items(log: DataFrame, tag: str) -> DataFrame:
    """Items of a tag's newest commit; an unknown tag is an error."""
    _require_tag(log, tag)
    return ref_state(log.filter(F.col("ref_type") == TAG), tag)


def tag_release(log: DataFrame, tag: str, **commit) -> DataFrame:
    """A TAG commit naming main's current items, or no rows when ``tag`` is already used."""
    items = ref_state(log, MAIN)
    if ref_exists(log, tag):
        items = items.limit(0)
    return commit_rows(
        items,
        seq=next_seq(log),
        base_seq=head_seq(log, MAIN),
        action="TAG",
        ref=tag,
        ref_type=TAG,
        author=commit.get("author", "kpilake"),
        message=commit.get("message", f"tag {tag}"),
        commit_time=commit.get("commit_time", DEFAULT_RUN_TS),
        properties={"tag": tag},
    )


def rollback_release(log: DataFrame, tag: str, **commit) -> DataFrame:
    """A main commit restoring a tag's items; the data files stay as they are."""
    items = tag_items(log, tag)
    return commit_rows(
        items,
        seq=next_seq(log),
        base_seq=head_seq(log, MAIN),
        action="ROLLBACK",
        ref=MAIN,
        ref_type=BRANCH,
        author=commit.get("author", "kpilake"),
        message=commit.get("message", f"rollback to {tag}"),
        commit_time=commit.get("commit_time", DEFAULT_RUN_TS),
        properties={"tag": tag},
    )


def staged_items(log: DataFrame, run_id: str) -> DataFrame:
    """(table_name, period) pairs a run staged: its STAGE rows that carry its own run_id."""
    return (
        log.filter((F.col("action") == "STAGE") & (F.col("run_id") == run_id))
        .select("table_name", "period")
        .distinct()
    )


def publish_items(log: DataFrame, run_id: str) -> DataFrame:
    """Main's items with every (table_name, period) the run staged taken over by the run."""
    staged = staged_items(log, run_id)
    main = ref_state(log, MAIN)
    same = (main["table_name"].eqNullSafe(staged["table_name"])) & (main["period"].eqNullSafe(staged["period"]))
    kept = main.join(staged, same, "left_anti")
    return kept.unionByName(staged.withColumn("run_id", F.lit(run_id)))


def publish_run(log: DataFrame, run_id: str, gate_passed: bool, consumed: list[int] | None = None, **commit) -> DataFrame:
    """A PUBLISH commit to main for a run whose gate passed; no rows otherwise."""
    has_stage = staged_items(log, run_id).limit(1).count() > 0
    items = publish_items(log, run_id)
    if not (gate_passed and has_stage):
        items = items.limit(0)
    return commit_rows(
        items,
        seq=next_seq(log),
        base_seq=head_seq(log, MAIN),
        action="PUBLISH",
        ref=MAIN,
        ref_type=BRANCH,
        author=commit.get("author", "kpilake"),
        message=commit.get("message", f"publish {run_id}"),
        commit_time=commit.get("commit_time", DEFAULT_RUN_TS),
        properties={"run_id": run_id, **commit.get("properties", {})},
        consumed=consumed,
    )


def retire_run(log: DataFrame, ref: str, **commit) -> DataFrame:
    """A DROP row for a live branch other than main; no rows when it is absent or already dropped."""
    if ref == MAIN:
        raise CatalogError("main cannot be retired")
    head = log.filter(F.col("ref") == ref).agg(F.max_by("action", "seq").alias("a")).first()["a"]
    items = log.sparkSession.createDataFrame([(None, None, None)], "table_name string, period string, run_id string")
    if head is None or head == "DROP":
        items = items.limit(0)
    return commit_rows(
        items,
        seq=next_seq(log),
        base_seq=head_seq(log, MAIN),
        action="DROP",
        ref=ref,
        ref_type=BRANCH,
        author=commit.get("author", "kpilake"),
        message=commit.get("message", f"retire {ref}"),
        commit_time=commit.get("commit_time", DEFAULT_RUN_TS),
    )


def read_as_of(silver: DataFrame, log: DataFrame, tag: str) -> DataFrame:
    """Silver rows whose (period, run_id) is a Silver item of the tag."""
    _require_tag(log, tag)
    items = (
        log.filter((F.col("ref") == tag) & (F.col("ref_type") == TAG) & (F.col("table_name") == "silver_kpis"))
        .select("period", "run_id")
        .distinct()
    )
    return silver.join(items, ["period", "run_id"], "left_semi")


def read_staged_run(silver: DataFrame, run_id: str) -> DataFrame:
    return silver.filter(F.col("run_id") == run_id)


def lineage_edges(log: DataFrame) -> DataFrame:
    """Table-level edges implied by what main has published: Bronze to Silver, Silver to each mart."""
    published = log.filter((F.col("action") == "PUBLISH") & (F.col("ref") == MAIN)).select("table_name").distinct()
    to_table = F.col("table_name")
    from_table = F.when(to_table == "silver_kpis", F.lit("bronze_kpis")).otherwise(F.lit("silver_kpis"))
    registry = F.array(*[F.lit(t) for t in TABLE_REGISTRY])
    edges = published.select(from_table.alias("from_table"), to_table.alias("to_table")).filter(
        F.array_contains(registry, F.col("from_table")) & F.array_contains(registry, F.col("to_table"))
        & (F.col("from_table") != F.col("to_table"))
    )
    sql_text = F.when(
        F.col("to_table") == "silver_kpis",
        F.lit("MERGE INTO silver_kpis USING dedup(pending bronze_kpis) ON (kpi_code, period)"),
    ).otherwise(F.concat(F.lit("INSERT OVERWRITE "), F.col("to_table"), F.lit(" SELECT ... FROM silver_kpis")))
    description = F.concat(F.col("to_table"), F.lit(" is built from "), F.col("from_table"))
    return edges.select("from_table", "to_table", sql_text.alias("sql_text"), description.alias("description"))


def table_registry(log: DataFrame) -> DataFrame:
    """The lake's tables with layer and label, and whether main has published them."""
    rows = [(name, *rest) for name, rest in TABLE_REGISTRY.items()]
    tables = log.sparkSession.createDataFrame(rows, "table_name string, layer string, label string")
    live = ref_state(log, MAIN).where(F.col("table_name") != "bronze_kpis").select("table_name").distinct()
    live = live.withColumn("live", F.lit(True))
    return tables.join(live, "table_name", "left").select(*tables.columns, F.col("live").isNotNull().alias("published"))


def release_changes(log: DataFrame) -> DataFrame:
    """What each release added, replaced or removed against the release before it."""
    tagged = ref_heads(log.where(F.col("ref_type") == TAG))
    releases = tagged.select("ref", "seq").distinct()
    in_order = Window.orderBy("seq", "ref")  # one row per release
    releases = releases.select(
        F.col("ref").alias("tag"), F.lag("ref").over(in_order).alias("prev_tag"), F.lead("ref").over(in_order).alias("next_tag")
    )
    items = tagged.groupBy(F.col("ref").alias("tag"), "table_name", "period").agg(F.max("run_id").alias("run"))
    items = items.join(releases, "tag")
    absent = F.lit(None).cast("struct<run: string>")
    now = items.select("tag", "prev_tag", "table_name", "period", F.struct("run").alias("now"), absent.alias("before"))
    before = items.where("next_tag is not null").select(
        F.col("next_tag").alias("tag"), F.col("tag").alias("prev_tag"), "table_name", "period",
        absent.alias("now"), F.struct("run").alias("before"),
    )
    both = now.unionByName(before).groupBy("tag", "prev_tag", "table_name", "period").agg(
        F.max("now").alias("now"), F.max("before").alias("before")
    )
    change = F.when(F.col("before").isNull(), "ADDED").when(F.col("now").isNull(), "REMOVED").otherwise("CHANGED")
    return both.where(~F.col("now").eqNullSafe(F.col("before"))).select(
        "tag", "prev_tag", "table_name", "period", change.alias("change"),
        F.col("before.run").alias("prev_run_id"), F.col("now.run").alias("run_id"),
    )


def unreferenced_runs(log: DataFrame, silver: DataFrame) -> DataFrame:
    """Runs that neither a live ref's newest commit nor the Silver table names: their data can be deleted."""
    needed = ref_heads(log).join(list_refs(log).select("ref"), "ref", "left_semi").select("run_id")
    runs = log.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        F.max("seq").alias("last_seq"), F.max("commit_time").alias("last_commit_time")
    )
    return runs.join(needed, "run_id", "left_anti").join(silver.select("run_id"), "run_id", "left_anti")


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PUBLISH_LOG_SCHEMA)
