"""Demand from the order book: fulfilled orders and their shipping warehouses.

An order names a product but no warehouse; demand reaches a warehouse only
through the order's shipments. An order with n shipments from a warehouse
counts its full quantity n times there, since shipments carry no quantity.

Scale: the order-shipment join is on ``order_id``, a key with at most a few
rows per value, so it shuffles evenly even when one product or warehouse holds
a large share of orders. The per-(product, warehouse) sums aggregate partially
before their shuffle, so a best-selling product costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.metrics import VELOCITY_DAYS, lookback_cutoff
from shelfwise.schemas import FULFILLED_STATUSES

AS_OF = "2026-06-30"


def fulfilled_orders(orders: DataFrame, as_of: str | dt.date = AS_OF,
                     days: int | None = VELOCITY_DAYS) -> DataFrame:
    """Shipped or Delivered orders (exact status), dated on or after ``as_of - days``.

    The window has no upper bound: orders dated after ``as_of`` are kept.
    ``days=None`` keeps every fulfilled order.
    """
    keep = F.col("order_status").isin(*FULFILLED_STATUSES)
    if days is not None:
        keep = keep & (F.col("order_date") >= lookback_cutoff(as_of, days))
    return orders.filter(keep)


def shipped_order_lines(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each order paired with each of its shipments; unshipped orders drop out."""
    ship = shipments.select(
        "shipment_id", "order_id", "warehouse_id", "carrier_id", "service_level", "ship_date")
    return orders.join(ship, "order_id", "inner").select(
        "shipment_id", "order_id", "customer_id", "product_id", "order_date", "order_status",
        "quantity", "warehouse_id", "carrier_id", "service_level", "ship_date",
    )


def demand_lines(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Fulfilled orders paired with their shipments: ``order_date``, product, warehouse and ``quantity``.

    Filters on the date reach the scan of the orders.
    """
    fulfilled = fulfilled_orders(orders, days=None).select("order_id", "product_id", "order_date", "quantity")
    return fulfilled.join(shipments.select("order_id", "warehouse_id"), "order_id", "inner").drop("order_id")


def daily_demand(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Order-shipment pairs and their units per day, product and shipping warehouse.

    These rows can stand in for ``demand_lines``: ``quantity`` is their sum, ``pairs`` their number.
    """
    return demand_lines(orders, shipments).groupBy("order_date", "product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("quantity").alias("quantity"))


def demand_since(lines: DataFrame, as_of: str | dt.date = AS_OF, days: int = VELOCITY_DAYS) -> DataFrame:
    """Pairs and units per (product_id, warehouse_id) over the lookback, from demand lines or daily demand."""
    pairs = F.sum("pairs") if "pairs" in lines.columns else F.count(F.lit(1))
    return lines.filter(F.col("order_date") >= lookback_cutoff(as_of, days)).groupBy("product_id", "warehouse_id").agg(
        pairs.alias("order_frequency"), F.sum("quantity").alias("total_demand"))


def sales_velocity(orders: DataFrame, shipments: DataFrame, as_of: str | dt.date = AS_OF,
                   days: int = VELOCITY_DAYS) -> DataFrame:
    """Units sold per day over the lookback, per product and shipping warehouse."""
    return velocity_of(demand_lines(orders, shipments), as_of, days)


def velocity_of(lines: DataFrame, as_of: str | dt.date = AS_OF, days: int = VELOCITY_DAYS) -> DataFrame:
    """The sales velocity from demand lines or daily demand."""
    return demand_since(lines, as_of, days).select(
        "product_id", "warehouse_id",
        F.col("total_demand").alias("total_sold"),
        (F.col("total_demand").cast("double") / F.lit(float(days))).alias("sales_velocity_per_day"),
    )


def demand_profile(orders: DataFrame, shipments: DataFrame, as_of: str | dt.date = AS_OF,
                   days: int = VELOCITY_DAYS) -> DataFrame:
    """Pairs, units, units per pair and daily rate per product and shipping warehouse."""
    return profile_of(demand_lines(orders, shipments), as_of, days)


def profile_of(lines: DataFrame, as_of: str | dt.date = AS_OF, days: int = VELOCITY_DAYS) -> DataFrame:
    """The demand profile from demand lines or daily demand."""
    return demand_since(lines, as_of, days).select(
        "product_id", "warehouse_id", "order_frequency",
        F.col("total_demand").alias("total_demand_30days"),
        (F.col("total_demand").cast("double") / F.col("order_frequency")).alias("avg_demand_per_order"),
        (F.col("total_demand").cast("double") / F.lit(float(days))).alias("daily_demand_rate"),
    )
