"""Lookups against dimension tables. Spark picks the join by the sizes it knows or measures."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_unit_name(df: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``unit_name`` by exact ``unit_code`` match; unknown units keep their row with NULL."""
    names = units.select("unit_code", "unit_name").dropDuplicates(["unit_code"])
    return df.join(names, on="unit_code", how="left")
