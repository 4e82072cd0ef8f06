"""Bronze to Silver: newest-submission dedup by business key and a type-1 upsert.

The winner of each (kpi_code, period) group is found with ``max_by`` rather than a ranking window, so
partial aggregation (a sort, as it holds text) collapses a hot key map-side before the shuffle. The
losers are the anti-join of the input with the winners on the full record identity.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilake.schema import BRONZE_COLUMNS, KEY, ORDERING, SILVER_COLUMNS


def _newest_first(df: DataFrame) -> F.Column:
    # Greatest batch_id, then greatest source_path, then smallest row_pos.
    return F.struct(F.col("batch_id"), F.col("source_path"), -F.col("row_pos"))


def dedup_latest(bronze: DataFrame, *others: str) -> DataFrame:
    """One Bronze row per (kpi_code, period): the newest submission; a doubled code keeps its first row.

    ``others`` names columns to keep besides those of Bronze.
    """
    cols = [*[c for c in BRONZE_COLUMNS if c in bronze.columns], *others]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), _newest_first(bronze))
    return bronze.groupBy(*KEY).agg(winner.alias("w")).select(*[F.col(f"w.{c}").alias(c) for c in cols])


def dedup_discarded(bronze: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Every Bronze row that is not its group's winner; winners plus losers equal the input."""
    winners = dedup_latest(bronze) if winners is None else winners
    ident = [*KEY, *ORDERING]
    return bronze.join(winners.select(*ident), on=ident, how="left_anti")


def stamp_run(df: DataFrame, run_ts: datetime, run_id: str) -> DataFrame:
    """Silver columns of deduplicated Bronze rows, stamped with the run's time and id."""
    return df.select(
        *[F.col(c) for c in SILVER_COLUMNS[:-2]],
        F.lit(run_ts).cast("timestamp").alias("ingested_at"),
        F.lit(run_id).alias("run_id"),
    )


def upsert_by_key(target: DataFrame, source: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Type-1 upsert on (kpi_code, period): a matching source row replaces the target row entirely.

    ``source`` must hold one row per key. Nothing is deleted; NULLs in the source overwrite.
    ``columns``, the key among them, are those of the result.
    """
    kept = target.select(*columns).join(source.select(*KEY), on=KEY, how="left_anti")
    return kept.select(*columns).unionByName(source.select(*columns))


def merge_pending(
    silver: DataFrame, pending: DataFrame, run_ts: datetime, run_id: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deduplicate pending Bronze rows and upsert them: (merged, winners, losers)."""
    winners = dedup_latest(pending)
    losers = dedup_discarded(pending, winners)
    merged = upsert_by_key(silver, stamp_run(winners, run_ts, run_id))
    return merged, winners, losers
