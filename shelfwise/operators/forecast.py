"""Demand forecast per product and shipping warehouse from the weekly history.

Weekly units (fulfilled orders paired with their shipments, as in the sales
velocity) are taken over the ``weeks`` full weeks ending on ``as_of``, weeks
without sales counting as 0. A least-squares line through those weekly totals
gives the level (their mean) and the trend. The forecast weekly rate is the
level plus ``trend_weight`` times the trend carried to the middle of the next
``horizon_days``, floored at 0, and is scaled to the horizon.

The default ``trend_weight`` is 0, the 12-week level: on held-out four-week
windows at two cut-off dates it was closer to what sold (mean absolute error
per product and warehouse 7.6-7.7 units on the sample data) than the trailing 30-day rate
(8.2-8.4) and than the full linear trend (9.9-10.2), which over-extrapolates.

With ``weeks`` fixed, the regression needs only the per-key sums of y and t*y
(the sums over t are constants), so the whole fit is two grouped aggregates
that reduce partially before their shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.metrics import as_date
from shelfwise.operators.demand import AS_OF, fulfilled_orders
from shelfwise.operators.restock import available_inventory, recommend, warehouse_shipment_time

HISTORY_WEEKS = 12
HORIZON_DAYS = 30
# Weight of the fitted trend in the forecast (0 keeps the level, 1 the full line).
TREND_WEIGHT = 0.0


def weekly_demand(orders: DataFrame, shipments: DataFrame, as_of: str | dt.date = AS_OF,
                  weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Units per (product, warehouse, week index); index 0 is the oldest week."""
    recent = fulfilled_orders(
        orders.select("order_id", "product_id", "order_date", "order_status", "quantity"),
        as_of, 7 * weeks - 1).filter(F.col("order_date") <= as_date(as_of))
    pairs = recent.join(shipments.select("order_id", "warehouse_id"), "order_id", "inner")
    age = F.floor(F.datediff(as_date(as_of), F.col("order_date")) / 7)
    return (pairs.withColumn("week", (F.lit(weeks - 1) - age).cast("int"))
            .groupBy("product_id", "warehouse_id", "week")
            .agg(F.sum("quantity").alias("units")))


def demand_forecast(orders: DataFrame, shipments: DataFrame, as_of: str | dt.date = AS_OF,
                    weeks: int = HISTORY_WEEKS, horizon_days: int = HORIZON_DAYS,
                    trend_weight: float = TREND_WEIGHT) -> DataFrame:
    """Level, trend and forecast of shipped units per product and warehouse."""
    n = float(weeks)
    sum_t = n * (n - 1) / 2
    sum_tt = (n - 1) * n * (2 * n - 1) / 6
    weekly = weekly_demand(orders, shipments, as_of, weeks)
    sums = weekly.groupBy("product_id", "warehouse_id").agg(
        F.count(F.lit(1)).alias("weeks_with_sales"),
        F.sum("units").cast("double").alias("sy"),
        F.sum(F.col("units") * F.col("week")).cast("double").alias("sty"),
    )
    slope = (F.lit(n) * F.col("sty") - F.lit(sum_t) * F.col("sy")) / F.lit(n * sum_tt - sum_t ** 2)
    level = F.col("sy") / F.lit(n)
    # middle of the horizon in week units (week t spans days [7t, 7t + 7)), measured
    # from the middle of the history, where the fitted line passes through the level
    ahead = n + horizon_days / 14.0 - 0.5 - (n - 1) / 2.0
    weekly_rate = F.greatest(level + F.lit(trend_weight) * slope * F.lit(ahead), F.lit(0.0))
    return sums.select(
        "product_id", "warehouse_id", "weeks_with_sales",
        level.alias("avg_weekly_units"),
        slope.alias("trend_units_per_week"),
        (weekly_rate / F.lit(7.0)).alias("forecast_daily_rate"),
        (weekly_rate * F.lit(horizon_days / 7.0)).alias("forecast_units"),
    )


def forecast_restock_recommendations(snapshot: DataFrame, orders: DataFrame, shipments: DataFrame,
                                     as_of: str | dt.date = AS_OF, weeks: int = HISTORY_WEEKS,
                                     **policy) -> DataFrame:
    """Restock recommendations driven by the forecast daily rate instead of the trailing velocity.

    The restock policy is unchanged; products without a forecast keep the
    no-sales velocity.
    """
    rate = demand_forecast(orders, shipments, as_of, weeks).select(
        "product_id", "warehouse_id", F.col("forecast_daily_rate").alias("sales_velocity_per_day"))
    return recommend(available_inventory(snapshot), rate, warehouse_shipment_time(shipments), **policy)
