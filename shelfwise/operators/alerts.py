"""Restock alerts: stock updates that take a product at a warehouse down to its reorder point."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rounding import round_exact
from shelfwise.operators.restock import available_inventory, policy_levels
from shelfwise.operators.upsert import STOCK_KEYS
from shelfwise.sources.tables import DIMENSION_ROWS, small_table


def available_updates(updates: DataFrame) -> DataFrame:
    """Each update's sequence number, key and available stock."""
    return updates.select("update_seq", *STOCK_KEYS, (F.col("stock_quantity") - F.col("reserved_quantity")).alias("available_quantity"))


def judge_updates(updates: DataFrame, snapshot: DataFrame, velocity: DataFrame, shipment_time: DataFrame,
                  **policy) -> DataFrame:
    """Whether each new update, and each one that follows a new one, raises an alert.

    ``updates`` has the columns of ``available_updates`` and ``is_new``. Updates
    count in the order of ``update_seq``, whenever they arrive; so a late one can
    change the verdict on the next update of its key, but on no other. Rows
    repeated under one sequence number count once. Before a key's first update
    its stock is that of the snapshot, and above any reorder point if it has none.
    """
    keys = list(STOCK_KEYS)
    once = updates.groupBy(*keys, "update_seq").agg(
        F.max("available_quantity").alias("available_quantity"), F.bool_and("is_new").alias("is_new"))
    start = available_inventory(snapshot).groupBy(*keys).agg(F.max("available_quantity").alias("available_quantity"))
    known = once.unionByName(start.join(once.select(*keys).distinct(), keys, "left_semi"), allowMissingColumns=True)
    in_turn = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("update_seq"))
    steps = known.select(
        "*", F.lag("available_quantity").over(in_turn).alias("before"), F.lag("is_new").over(in_turn).alias("follows_new")
    ).where("update_seq IS NOT NULL AND (is_new OR follows_new)")
    times = small_table(shipment_time.select("warehouse_id", "avg_shipment_time_days"), DIMENSION_ROWS)
    rows = steps.join(velocity.select(*keys, "sales_velocity_per_day"), keys, "left").join(times, "warehouse_id", "left")
    levels = policy_levels(rows, ["update_seq", *keys, "before"], F.col("sales_velocity_per_day"), F.col("avg_shipment_time_days"), **policy)
    was_above = F.col("before").isNull() | (F.col("before") > F.col("reorder"))
    return levels.select("update_seq", *keys, F.col("a").alias("available_stock"), round_exact(F.col("reorder"), 1).alias("reorder_point"),
                         F.coalesce((F.col("a") <= F.col("reorder")) & was_above, F.lit(False)).alias("raised"))
