"""Streaming jobs over a lake root, run to completion on what has arrived."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kpilake.session import work_dir
from kpilake.sources.tables import read_silver_table, table_path
from kpilake.streaming import events as EV
from kpilake.streaming import reports as RS
from kpilake.streaming import silver as SS


def events_bronze(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Bronze rows of every message in ``kpi_events``, appended exactly once by the event stream."""
    return EV.run_events_to_bronze(spark, table_path(root, "kpi_events"), out_dir)


def report_files_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Refresh reports of the stream over ``report_files``: one refresh of all layers per micro-batch."""
    return RS.run_report_stream(spark, root, table_path(root, "report_files"), out_dir)


def events_silver(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Silver with every message in ``kpi_events`` applied: per KPI and quarter the newest message replaces the row."""
    out = (out_dir or f"{work_dir(spark)}/silver-stream-{uuid4().hex}").rstrip("/")
    messages = EV.read_event_files(spark, table_path(root, "kpi_events"))
    return SS.follow_messages(messages, read_silver_table(spark, root), out)
