"""kpilake: a Spark-native pipeline that turns quarterly KPI reports into audited reporting tables.

Layers: staged report files -> Bronze (cleaned, fingerprinted records, one batch per ingest run)
-> Silver (one row per KPI and quarter, upserted and gated) -> Gold (four marts).
Publishing, release tags, history and lineage are kept as ordinary append-only tables.
"""

__version__ = "0.1.0"
