"""Best-selling products over a lookback of fulfilled orders.

Plan: orders are aggregated per product first and joined to the product table
afterwards, so the join sees one row per product however skewed sales are.
Revenue is exact: units times the current unit price in decimal arithmetic,
which equals the sum of quantity x price over the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rounding import round_scaled
from shelfwise.operators.demand import AS_OF, fulfilled_orders
from shelfwise.operators.ranking import top_k

SALES_DAYS = 90
TOP_PRODUCTS = 5
# Sketch size for approximate distinct counts: 2**14 registers keep the
# relative error near 0.8%, and small sets are held exactly in list form.
SKETCH_LG_K = 14

SALES_COLUMNS = [
    "product_id", "product_name", "product_category", "unit_price", "total_units_sold",
    "total_orders", "total_revenue", "avg_order_quantity", "unique_customers",
]


def product_sales(orders: DataFrame, products: DataFrame, as_of: str | dt.date = AS_OF,
                  days: int = SALES_DAYS) -> DataFrame:
    """Units, orders, revenue, mean quantity and customers per known product."""
    recent = fulfilled_orders(
        orders.select("order_id", "customer_id", "product_id", "order_date", "order_status",
                      "quantity"),
        as_of, days)
    per_product = recent.groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.countDistinct("order_id").alias("total_orders"),
        F.avg("quantity").alias("mean_quantity"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    catalog = products.select("product_id", "product_name", "product_category", "unit_price")
    return per_product.join(catalog, "product_id", "inner").select(
        "product_id", "product_name", "product_category", "unit_price", "total_units_sold",
        "total_orders",
        (F.col("total_units_sold").cast("decimal(20,0)") * F.col("unit_price"))
        .cast("double").alias("total_revenue"),
        round_scaled(F.col("mean_quantity"), 2).alias("avg_order_quantity"),
        "unique_customers",
    )


def best_sellers_order():
    return [F.desc("total_units_sold"), F.asc("product_id")]


def top_selling_products(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k products with the most units, ties by product id; ranked 1..k."""
    return top_k(sales, best_sellers_order(), k, "rank", SALES_COLUMNS)


def top_category(top: DataFrame) -> DataFrame:
    """The category most frequent among the top products; ties to the first in code-point order."""
    counts = top.groupBy("product_category").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.min_by("product_category", F.struct(-F.col("n"), F.col("product_category")))
        .alias("top_category"),
        F.max("n").alias("products"),
    )


def approx_product_reach(orders: DataFrame, products: DataFrame, as_of: str | dt.date = AS_OF,
                         days: int = SALES_DAYS, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct orders and customers per known product, with exact units.

    Each task folds its rows into one mergeable sketch per product and column,
    so the shuffle carries sketches instead of every distinct (product, id) pair.
    """
    recent = fulfilled_orders(
        orders.select("order_id", "customer_id", "product_id", "order_date", "order_status",
                      "quantity"),
        as_of, days)
    per_product = recent.groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).cast("double")
        .alias("approx_total_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double")
        .alias("approx_unique_customers"),
    )
    # filter to known products after aggregating: one row per product reaches the join
    return per_product.join(products.select("product_id"), "product_id", "left_semi")
