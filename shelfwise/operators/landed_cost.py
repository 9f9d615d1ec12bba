"""What products earn after purchase and transport.

Sales, offers and transport are each reduced to one row per product before they
meet. A shipment finds its lanes as one short list, as many as a carrier has
routes, and takes the cheapest in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.demand import fulfilled_orders
from shelfwise.sources.tables import DIMENSION_ROWS, small_table

LANE_KEYS = ["carrier_id", "service_level", "warehouse_id", "delivery_region"]
MONEY = "decimal(30,2)"


def shipping_costs(orders: DataFrame, shipments: DataFrame, regions: DataFrame, lanes: DataFrame) -> DataFrame:
    """Transport cost of each product's orders, and the shipments that no lane prices."""
    listed = lanes.groupBy(*LANE_KEYS).agg(F.collect_set(F.struct("cost_per_unit", "minimum_charge")).alias("lanes"))
    units = F.col("quantity").cast("decimal(19,0)")
    cost = F.array_min(F.transform("lanes", lambda lane: F.greatest(lane["minimum_charge"], units * lane["cost_per_unit"])))
    priced = (
        orders.join(shipments.select("order_id", *LANE_KEYS[:3]), "order_id")
        .join(regions, "customer_id", "left")
        .join(small_table(listed, DIMENSION_ROWS), LANE_KEYS, "left")
        .select("product_id", cost.alias("cost"))
    )
    return priced.groupBy("product_id").agg(
        F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("shipping_cost"), F.count_if(F.col("cost").isNull()).alias("unpriced_shipments"))


def product_landed_cost(orders: DataFrame, products: DataFrame, shipments: DataFrame, regions: DataFrame, lanes: DataFrame,
                        offers: DataFrame) -> DataFrame:
    """Units, revenue, costs and margin of every product with a fulfilled order; no margin without an offer to buy it at."""
    sold = fulfilled_orders(orders, days=None).select("order_id", "customer_id", "product_id", "quantity")
    units = F.col("units").cast("decimal(19,0)")
    joined = (
        products.select("product_id", "unit_price")
        .join(sold.groupBy("product_id").agg(F.sum("quantity").alias("units")), "product_id")
        .join(offers.groupBy("product_id").agg(F.min("unit_cost").alias("unit_cost")), "product_id", "left")
        .join(shipping_costs(sold, shipments, regions, lanes), "product_id", "left")
        .withColumns({
            "revenue": (units * F.col("unit_price")).cast(MONEY), "purchase_cost": (units * F.col("unit_cost")).cast(MONEY),
            "shipping_cost": F.coalesce("shipping_cost", F.lit(0).cast(MONEY)), "unpriced_shipments": F.coalesce("unpriced_shipments", F.lit(0))})
    )
    margin = (F.col("revenue") - F.col("purchase_cost") - F.col("shipping_cost")).cast(MONEY)
    return joined.select("product_id", "units", "revenue", "purchase_cost", "shipping_cost", "unpriced_shipments", margin.alias("margin"))
