"""Inventory shortages: days of stock left at every known warehouse under recent demand.

Every snapshot row whose warehouse exists is classified, ADEQUATE included.
With available stock ``a`` and daily demand ``r`` (units over the last 30 days
of order-shipment pairs / 30, or 0.1 where there were none):

    days_of_stock = 0 if a = 0, else a / r if r > 0, else 999
    stock_status  = OUT_OF_STOCK if a = 0, CRITICAL if a / r < 7,
                    LOW if a / r < 14, else ADEQUATE

Thresholds use unrounded values; the output rounds r to 3 decimals and days of
stock to 1, half to even on the scaled value.

Plan: demand is aggregated to the snapshot's grain before it is joined, the
warehouse table is broadcast after its size is checked, and the product table
is joined once per snapshot row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import metrics as M
from shelfwise.functions.rounding import round_scaled
from shelfwise.operators.demand import AS_OF, demand_lines, demand_since
from shelfwise.operators.ranking import top_k
from shelfwise.operators.restock import available_inventory
from shelfwise.schemas import STOCK_STATUSES
from shelfwise.sources.tables import DIMENSION_ROWS, small_table

SHORTAGE_COLUMNS = [
    "warehouse_id", "warehouse_name", "location", "product_id", "product_name",
    "product_category", "available_stock", "daily_demand_rate", "demand_last_30days",
    "days_of_stock", "stock_status",
]
SHORT_STATUSES = ("OUT_OF_STOCK", "CRITICAL", "LOW")
RAW_RATE = "raw_demand_rate"


def classify_inventory(snapshot: DataFrame, orders: DataFrame, shipments: DataFrame,
                       warehouses: DataFrame, products: DataFrame,
                       as_of: str | dt.date = AS_OF, days: int = M.VELOCITY_DAYS,
                       no_demand_rate: float = M.NO_SALES_VELOCITY) -> DataFrame:
    """Shortage rows, unsorted, with the unrounded demand rate kept for ordering."""
    demand = demand_since(demand_lines(orders, shipments), as_of, days)
    sites = small_table(warehouses.select("warehouse_id", "warehouse_name", "location"),
                        DIMENSION_ROWS)
    catalog = products.select("product_id", "product_name", "product_category")
    joined = (
        available_inventory(snapshot).select("product_id", "warehouse_id", "available_quantity")
        .join(sites, "warehouse_id", "inner")
        .join(demand, ["product_id", "warehouse_id"], "left")
        .join(catalog, "product_id", "left")
    )
    a = F.col("available_quantity")
    raw = F.col("total_demand").cast("double") / F.lit(float(days))
    rate = F.coalesce(raw, F.lit(no_demand_rate))
    return joined.select(
        "warehouse_id", "warehouse_name", "location", "product_id", "product_name",
        "product_category",
        a.alias("available_stock"),
        round_scaled(rate, 3).alias("daily_demand_rate"),
        F.coalesce(F.col("total_demand"), F.lit(0)).cast("bigint").alias("demand_last_30days"),
        round_scaled(M.days_of_stock(a, rate), 1).alias("days_of_stock"),
        M.stock_status(a, rate).alias("stock_status"),
        raw.alias(RAW_RATE),
    )


def shortage_order():
    return [F.asc("warehouse_id"), M.stock_status_rank(F.col("stock_status")),
            F.desc_nulls_last(RAW_RATE), F.asc("product_id")]


def inventory_shortages(classified: DataFrame) -> DataFrame:
    """Sorted by warehouse, severity, then raw demand (missing last); public columns."""
    return classified.orderBy(*shortage_order()).select(*SHORTAGE_COLUMNS)


def stock_status_pivot(shortages: DataFrame) -> DataFrame:
    """Rows per warehouse name and stock status; all four statuses always present."""
    pivot = shortages.groupBy("warehouse_name").pivot("stock_status", list(STOCK_STATUSES)).agg(
        F.count(F.lit(1)))
    return pivot.na.fill(0, list(STOCK_STATUSES)).select(
        "warehouse_name", *(F.col(s).cast("bigint").alias(s) for s in STOCK_STATUSES))


def urgent_warehouses(shortages: DataFrame, k: int = 3) -> DataFrame:
    """The first k warehouse names, by smallest warehouse id, with an out-of-stock row."""
    names = (
        shortages.filter(F.col("stock_status") == "OUT_OF_STOCK")
        .groupBy("warehouse_name").agg(F.min("warehouse_id").alias("first_id"))
    )
    return top_k(names, [F.asc("first_id"), F.asc("warehouse_name")], k, "rank", ["warehouse_name"])


def filter_shortages(shortages: DataFrame, statuses: tuple[str, ...] = SHORT_STATUSES) -> DataFrame:
    """Shortage rows whose stock status is one of ``statuses``."""
    return shortages.filter(F.col("stock_status").isin(*statuses))


def shortage_listing(shortages: DataFrame) -> DataFrame:
    """Every short product with its available units, by warehouse name and severity."""
    return (
        filter_shortages(shortages)
        .orderBy(F.asc("warehouse_name"), M.stock_status_rank(F.col("stock_status")),
                 F.asc("warehouse_id"), F.asc("product_id"))
        .select("warehouse_id", "warehouse_name", "product_id", "product_name",
                "available_stock", "stock_status")
    )


def warehouses_with_shortage(shortages: DataFrame) -> DataFrame:
    """Distinct warehouse names with at least one product not ADEQUATE."""
    return (shortages.filter(F.col("stock_status") != F.lit("ADEQUATE"))
            .select("warehouse_name").distinct())
