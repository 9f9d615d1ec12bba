"""The cheapest carrier and route for each shipment at its service level.

All lanes between a warehouse and a region at one service level form one list,
no longer than carriers times routes. A shipment meets its list in one join and
picks from it in place, so the options are never spelled out as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import DIMENSION_ROWS, small_table

LANE_KEYS = ["warehouse_id", "delivery_region", "service_level"]


def _priced(lane: Column, units: Column) -> Column:
    """A lane as (cost, transit_days, carrier_id, route), which sorts the best one first."""
    cost = F.greatest(lane["cost_per_unit"] * units, lane["minimum_charge"]).cast("decimal(38,2)")
    return F.struct(cost.alias("cost"), F.coalesce(lane["transit_days"], F.lit((1 << 63) - 1)).alias("transit_days"),
                    lane["carrier_id"].alias("carrier_id"), lane["route"].alias("route"))


def cheapest_routes(shipments: DataFrame, orders: DataFrame, regions: DataFrame, lanes: DataFrame) -> DataFrame:
    """One row per shipment with its carrier, the best carrier and route, their costs and the saving.

    Ties go to the fastest lane, then by carrier and route. Without a known
    order, region or lane the best route is NULL; ``current_cost`` is the
    cheapest lane of the present carrier, NULL if it has none.
    """
    listed = lanes.where("cost_per_unit IS NOT NULL AND minimum_charge IS NOT NULL").groupBy(*LANE_KEYS).agg(
        F.collect_set(F.struct("carrier_id", "route", "cost_per_unit", "minimum_charge", "transit_days")).alias("lanes"))
    ordered = orders.select("order_id", "customer_id", F.col("quantity").alias("units")).join(regions, "customer_id", "left")
    rows = (
        shipments.select("shipment_id", "order_id", "warehouse_id", "service_level", F.col("carrier_id").alias("current_carrier"))
        .join(ordered.select("order_id", "units", "delivery_region"), "order_id", "left")
        .join(small_table(listed, DIMENSION_ROWS), LANE_KEYS, "left")
        .withColumn("options", F.when(F.col("units").isNotNull(), F.transform("lanes", lambda lane: _priced(lane, F.col("units")))))
    )
    own = F.array_min(F.filter("options", lambda o: o["carrier_id"] == F.col("current_carrier")))["cost"]
    best = rows.withColumn("best", F.array_min("options")).withColumn("current_cost", own)
    return best.select(
        "shipment_id", "service_level", "delivery_region", "current_carrier", "current_cost",
        F.col("best.carrier_id").alias("best_carrier"), F.col("best.route").alias("best_route"),
        F.col("best.cost").alias("best_cost"), (F.col("current_cost") - F.col("best.cost")).cast("decimal(38,2)").alias("saving"))
