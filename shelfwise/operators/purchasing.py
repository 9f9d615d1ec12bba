"""Choosing a supplier per product, and turning restock needs into purchase orders.

Offers are compared by what a delivered unit costs: the price over the share of
ordered units that arrive, raised a little for every day of lead time, since
stock has to cover the wait. New suppliers without a record are given cautious
figures rather than left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cost of a day's wait as a share of the price, and the figures assumed for suppliers without a record.
LEAD_DAY_COST = 0.002
NEW_SUPPLIER_FILL_RATE = 0.85
NEW_SUPPLIER_LEAD_DAYS = 30

OFFER_COLUMNS = ["offer_id", "supplier_id", "unit_cost", "min_order_quantity", "lead_time_days", "fill_rate"]


def select_suppliers(products: DataFrame, offers: DataFrame, lead_day_cost: float = LEAD_DAY_COST) -> DataFrame:
    """Every product with its best offer and that offer's ``delivered_unit_cost``; NULLs without any offer.

    Equal costs go to the lower price, then the lower offer id. Offers that never
    deliver (a fill rate of 0) are chosen only if there is no other.
    """
    fill_rate = F.coalesce(F.col("fill_rate").cast("double"), F.lit(NEW_SUPPLIER_FILL_RATE))
    wait = F.coalesce(F.col("lead_time_days"), F.lit(NEW_SUPPLIER_LEAD_DAYS)) * F.lit(lead_day_cost)
    cost = F.try_divide(F.col("unit_cost").cast("double"), fill_rate) * (F.lit(1.0) + wait)
    ranked = offers.select("product_id", F.struct(
        F.coalesce(cost, F.lit(float("inf"))).alias("delivered_unit_cost"), F.col("unit_cost").alias("price"),
        *OFFER_COLUMNS).alias("offer"))
    best = ranked.groupBy("product_id").agg(F.min("offer").alias("offer"))
    return products.select("product_id").join(best, "product_id", "left").select(
        "product_id", *(F.col(f"offer.{c}").alias(c) for c in OFFER_COLUMNS),
        F.col("offer.delivered_unit_cost").alias("delivered_unit_cost"))


def purchase_orders(recommendations: DataFrame, selection: DataFrame) -> DataFrame:
    """One row per product to restock: supplier, offer, needed and ordered units, and the exact cost.

    At least the offer's minimum is ordered. A product without an offer keeps its
    needed units, with NULL for the rest.
    """
    needed = recommendations.groupBy("product_id").agg(F.sum("recommended_restock_quantity").alias("needed_units"))
    units = F.when(F.col("offer_id").isNotNull(), F.greatest("needed_units", "min_order_quantity"))
    return needed.join(selection, "product_id", "left").withColumn("order_units", units).select(
        "product_id", "supplier_id", "offer_id", "needed_units", "order_units",
        (F.col("order_units").cast("decimal(19,0)") * F.col("unit_cost")).cast("decimal(30,2)").alias("order_cost"))
