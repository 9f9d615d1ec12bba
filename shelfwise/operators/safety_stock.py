"""Safety stock from how much demand and shipment times really vary.

With mean ``m`` and deviation ``s`` of daily demand, and mean ``t`` and deviation
``u`` of the warehouse's shipment days, demand until new stock arrives varies by
``sqrt(t s^2 + m^2 u^2)``; the safety stock covers it at the wanted service level.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.metrics import NO_DELIVERY_DAYS, as_date, delivery_days
from shelfwise.operators.demand import AS_OF
from shelfwise.sources.tables import DIMENSION_ROWS, small_result

DEMAND_DAYS = 90
# Standard normal quantile of a 95% service level.
SERVICE_Z = 1.645


def delay_based_safety_stock(snapshot: DataFrame, daily: DataFrame, shipments: DataFrame, as_of: str | dt.date = AS_OF,
                             days: int = DEMAND_DAYS, z: float = SERVICE_Z) -> DataFrame:
    """Mean daily demand, mean shipment days and safety stock of every snapshot row.

    ``daily`` is daily demand; days without any count as 0, so only sums and sums of squares are needed.
    """
    inside = (F.col("order_date") <= as_date(as_of)) & (F.col("order_date") > F.date_sub(as_date(as_of), days))
    units = F.col("quantity").cast("decimal(19,0)")
    demand = daily.filter(inside).groupBy("product_id", "warehouse_id").agg(
        F.sum(units).alias("total"), F.sum(units * units).alias("squares"))
    took = delivery_days(F.col("actual_delivery"), F.col("ship_date"))
    times = shipments.filter(F.col("actual_delivery").isNotNull()).groupBy("warehouse_id").agg(
        F.avg(took).alias("mean_days"), F.var_pop(took).alias("days_variance"))
    rows = snapshot.select("product_id", "warehouse_id").join(demand, ["product_id", "warehouse_id"], "left").join(
        small_result(times, DIMENSION_ROWS), "warehouse_id", "left")
    total, squares = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("total", "squares"))
    mean = total / F.lit(float(days))
    variance = (F.lit(float(days)) * squares - total * total) / F.lit(float(days * days))
    t = F.coalesce(F.nullif(F.col("mean_days"), F.lit(0.0)), F.lit(NO_DELIVERY_DAYS))
    spread = F.greatest(t, F.lit(0.0)) * variance + mean * mean * F.coalesce("days_variance", F.lit(0.0))
    return rows.select("product_id", "warehouse_id", mean.alias("avg_daily_units"), t.alias("avg_shipment_days"),
                       (F.lit(z) * F.sqrt(spread)).alias("safety_stock"))
