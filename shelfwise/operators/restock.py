"""Restock recommendations: what to reorder, where, how much and how urgently.

Per product and warehouse of the stock snapshot, with available stock ``a``,
daily sales velocity ``v`` and the warehouse's mean shipment time ``t``:

    safety_stock  = 14 v
    reorder_point = v (t + 7)
    target_stock  = safety_stock + 30 v

A row is recommended when ``a <= reorder_point`` (unrounded). The quantity is
``max(1, floor(target_stock - a))`` and the urgency ``(reorder_point - a) /
reorder_point * 100``. No sales gives ``v = 0.1``; a warehouse without
deliveries, or with a mean of exactly 0 days, gives ``t = 5``.

Plan: two aggregates (velocity per product and warehouse, shipment time per
warehouse), each reduced partially before its shuffle, then two left joins onto
the snapshot at its own grain. The per-warehouse table is tiny, so adaptive
execution broadcasts it once its size is measured.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import metrics as M
from shelfwise.functions.rounding import round_exact
from shelfwise.operators.demand import AS_OF, sales_velocity
from shelfwise.operators.ranking import top_k
from shelfwise.sources.tables import DIMENSION_ROWS, small_result

RECOMMENDATION_COLUMNS = [
    "product_id", "warehouse_id", "recommended_restock_quantity", "current_available_stock",
    "sales_velocity_per_day", "avg_shipment_time_days", "reorder_point", "safety_stock",
    "target_stock", "urgency_score",
]


def available_inventory(snapshot: DataFrame) -> DataFrame:
    """Stock, reserved and available (stock - reserved, not clamped) per snapshot row."""
    return snapshot.select(
        "product_id", "warehouse_id", "stock_quantity", "reserved_quantity",
        (F.col("stock_quantity") - F.col("reserved_quantity")).alias("available_quantity"),
    )


def warehouse_shipment_time(shipments: DataFrame, delivered_by: str | dt.date | None = None,
                            zero_mean_days: float = M.NO_DELIVERY_DAYS) -> DataFrame:
    """Mean ship-to-delivery days per warehouse over delivered shipments.

    Delivered means ``actual_delivery`` is set, whatever the status says. With
    ``delivered_by``, deliveries after that day count as not delivered. A mean
    of exactly 0 is reported as ``zero_mean_days``.
    """
    delivered = F.col("actual_delivery").isNotNull()
    if delivered_by is not None:
        delivered = delivered & (F.col("actual_delivery") <= M.as_date(delivered_by))
    mean = F.avg(M.delivery_days(F.col("actual_delivery"), F.col("ship_date")))
    return (
        shipments.filter(delivered)
        .groupBy("warehouse_id")
        .agg(F.count(F.lit(1)).alias("delivered_shipments"), mean.alias("mean_days"))
        .select(
            "warehouse_id", "delivered_shipments",
            F.when(F.col("mean_days") == 0, F.lit(zero_mean_days))
            .otherwise(F.col("mean_days")).alias("avg_shipment_time_days"),
        )
    )


def recommend(inventory: DataFrame, velocity: DataFrame, shipment_time: DataFrame,
              extra_keys: tuple[str, ...] = (), **policy) -> DataFrame:
    """Apply the restock policy to inventory joined with velocity and shipment time.

    ``inventory`` has product_id, warehouse_id, available_quantity; ``velocity``
    has the keys and sales_velocity_per_day; ``shipment_time`` has warehouse_id
    and avg_shipment_time_days. ``extra_keys`` (such as an as-of date) are join
    keys present in all three inputs and carried to the output.
    """
    keys = [*extra_keys, "product_id", "warehouse_id"]
    return apply_policy(with_rates(inventory, velocity, shipment_time, extra_keys), keys, F.col("sales_velocity_per_day"),
                        F.col("avg_shipment_time_days"), **policy)


def with_rates(inventory: DataFrame, velocity: DataFrame, shipment_time: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Inventory joined with the sales velocity of its row and the shipment time of its warehouse."""
    keys = [*extra_keys, "product_id", "warehouse_id"]
    # One row per warehouse: broadcast, so the inventory is never shuffled onto so few keys.
    times = small_result(shipment_time.select(*extra_keys, "warehouse_id", "avg_shipment_time_days"), DIMENSION_ROWS)
    return (
        inventory.select(*keys, "available_quantity")
        .join(velocity.select(*keys, "sales_velocity_per_day"), keys, "left")
        .join(times, [*extra_keys, "warehouse_id"], "left")
    )


def needs_and_surpluses(snapshot: DataFrame, orders: DataFrame, shipments: DataFrame, as_of: str | dt.date = AS_OF,
                        velocity_days: int = M.VELOCITY_DAYS, **policy) -> DataFrame:
    """Units that each snapshot row needs (``gives`` false) or has above its target stock (``gives`` true).

    Needs are the restock recommendations, by urgency; surpluses of at least one unit go by size.
    """
    rates = with_rates(available_inventory(snapshot), sales_velocity(orders, shipments, as_of, velocity_days), warehouse_shipment_time(shipments))
    keys = ["product_id", "warehouse_id"]
    levels = policy_levels(rates, keys, F.col("sales_velocity_per_day"), F.col("avg_shipment_time_days"), **policy)
    a = F.col("a").cast("double")
    surplus = F.floor(a - F.col("target")).cast("bigint")
    split = levels.withColumn("gives", a > F.col("reorder")).withColumn(
        "units", F.when(F.col("gives"), surplus).otherwise(M.restock_quantity(F.col("target"), F.col("a"))))
    urgency = round_exact(M.urgency_score(F.col("reorder"), F.col("a")), 1)
    return split.filter("units >= 1").select(*keys, "gives", "units", F.when(F.col("gives"), F.col("units").cast("double")).otherwise(urgency).alias("priority"))


def policy_levels(rows: DataFrame, keys: list[str], velocity: Column, shipment_days: Column,
                  safety_days: int | Column = M.SAFETY_STOCK_DAYS,
                  threshold_days: int | Column = M.RESTOCK_THRESHOLD_DAYS,
                  replenish_days: int = M.REPLENISH_DAYS,
                  no_sales_velocity: float = M.NO_SALES_VELOCITY,
                  no_delivery_days: float = M.NO_DELIVERY_DAYS) -> DataFrame:
    """Stock ``a``, velocity ``v``, shipment time ``t`` and the unrounded safety, reorder and target levels.

    Missing velocity falls back to the no-sales velocity; missing or zero
    shipment time to the default days.
    """
    v = F.coalesce(velocity, F.lit(no_sales_velocity))
    t = F.coalesce(F.nullif(shipment_days, F.lit(0.0)), F.lit(no_delivery_days))
    a = F.col("available_quantity")
    return rows.select(
        *keys, a.alias("a"), v.alias("v"), t.alias("t"),
        M.safety_stock(v, safety_days).alias("safety"),
        M.reorder_point(v, t, threshold_days).alias("reorder"),
    ).withColumn("target", M.target_stock(F.col("v"), F.col("safety"), replenish_days))


def apply_policy(rows: DataFrame, keys: list[str], velocity: Column, shipment_days: Column, **policy) -> DataFrame:
    """The recommendation columns for rows with available_quantity; rows above their reorder point drop out."""
    levels = policy_levels(rows, keys, velocity, shipment_days, **policy)
    return levels.filter(F.col("a").cast("double") <= F.col("reorder")).select(
        *keys,
        M.restock_quantity(F.col("target"), F.col("a")).alias("recommended_restock_quantity"),
        F.col("a").alias("current_available_stock"),
        round_exact(F.col("v"), 2).alias("sales_velocity_per_day"),
        round_exact(F.col("t"), 1).alias("avg_shipment_time_days"),
        round_exact(F.col("reorder"), 1).alias("reorder_point"),
        round_exact(F.col("safety"), 1).alias("safety_stock"),
        round_exact(F.col("target"), 1).alias("target_stock"),
        round_exact(M.urgency_score(F.col("reorder"), F.col("a")), 1).alias("urgency_score"),
    )


def restock_recommendations(snapshot: DataFrame, orders: DataFrame, shipments: DataFrame,
                            as_of: str | dt.date = AS_OF, velocity_days: int = M.VELOCITY_DAYS,
                            **policy) -> DataFrame:
    """Recommendations for every snapshot row at or below its reorder point."""
    velocity = sales_velocity(orders, shipments, as_of, velocity_days)
    return recommend(available_inventory(snapshot), velocity,
                     warehouse_shipment_time(shipments), **policy)


def urgency_order(*leading: str) -> list[Column]:
    """Most urgent first (rounded score, NULL last), then product and warehouse."""
    return [*(F.col(c) for c in leading), F.desc_nulls_last("urgency_score"),
            F.asc("product_id"), F.asc("warehouse_id")]


def sort_by_urgency(recs: DataFrame) -> DataFrame:
    return recs.orderBy(*urgency_order())


def top_restocks(recs: DataFrame, k: int = 10) -> DataFrame:
    """The k most urgent recommendations, numbered 1..k (a top-k, planned as one sort-limit)."""
    return top_k(recs, urgency_order(), k, "priority", RECOMMENDATION_COLUMNS)


def restock_core(recs: DataFrame) -> DataFrame:
    """The published list: product, warehouse and quantity."""
    return recs.select("product_id", "warehouse_id", "recommended_restock_quantity")


def restock_by_warehouse(recs: DataFrame) -> DataFrame:
    """Products and units to restock per warehouse, over all recommendations."""
    return recs.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("products_to_restock"),
        F.sum("recommended_restock_quantity").alias("total_units"),
    )
