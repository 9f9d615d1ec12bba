"""Keyed upsert of a batch of stock counts into the inventory snapshot.

For every key in the batch the update with the highest sequence number wins
and replaces the whole row, whatever its timestamp says; rows delivered twice
under one sequence number are copies and count once. Keys new to the snapshot
are added and untouched snapshot rows stay. Applying the same batch again
changes nothing.

Plan: the batch is reduced to its latest row per key with ``max_by`` (a
partial aggregate, so a key updated very often costs one row per task), the
snapshot rows whose key is in the batch are removed with an anti-join, and the
latest rows are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STOCK_KEYS = ("product_id", "warehouse_id")
SNAPSHOT_COLUMNS = ["product_id", "warehouse_id", "stock_quantity", "reserved_quantity",
                    "last_updated"]


def latest_updates(updates: DataFrame, keys: tuple[str, ...] = STOCK_KEYS,
                   sequence: str = "update_seq") -> DataFrame:
    """The highest-sequence update per key, with its sequence number."""
    rest = [c for c in updates.columns if c not in keys]
    latest = F.max_by(F.struct(*rest), F.col(sequence)).alias("latest")
    return updates.groupBy(*keys).agg(latest).select(
        *keys, *(F.col(f"latest.{c}").alias(c) for c in rest))


def upsert(snapshot: DataFrame, updates: DataFrame, keys: tuple[str, ...] = STOCK_KEYS,
           sequence: str = "update_seq", columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """The snapshot after applying the batch: one row per key."""
    latest = latest_updates(updates, keys, sequence)
    kept = snapshot.select(*columns).join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest.select(*columns))
