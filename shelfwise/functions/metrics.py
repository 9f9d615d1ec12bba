"""Scalar formulas of the restock and shortage analyses.

All are plain column expressions evaluated inside whole-stage code generation.
The order of floating-point operations follows the published formulas, because
the restock quantity truncates and the restock filter compares unrounded values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the restock policy.
VELOCITY_DAYS = 30          # trailing window of the sales velocity
SAFETY_STOCK_DAYS = 14      # days of sales kept as safety stock
RESTOCK_THRESHOLD_DAYS = 7  # days added to shipment time for the reorder point
REPLENISH_DAYS = 30         # days of sales a restock should cover
NO_SALES_VELOCITY = 0.1     # daily velocity assumed where nothing sold
NO_DELIVERY_DAYS = 5.0      # shipment time assumed where none is known (or it is 0)
# Shortage classes: days of stock below these are CRITICAL, then LOW.
CRITICAL_DAYS = 7
LOW_DAYS = 14
# Days of stock reported when demand is zero.
NO_DEMAND_DAYS = 999


def as_days(value: int | Column) -> Column:
    return value.cast("double") if isinstance(value, Column) else F.lit(float(value))


def as_date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def lookback_cutoff(as_of: str | dt.date, days: int) -> Column:
    """The first day of a ``days``-long lookback ending on ``as_of`` (inclusive bound)."""
    return F.date_sub(as_date(as_of), days)


def delivery_days(actual: Column, shipped: Column) -> Column:
    """Whole days from shipping to delivery; NULL while undelivered."""
    return F.datediff(actual, shipped)


def delay_days(actual: Column, estimated: Column) -> Column:
    """Whole days delivered after the estimate; negative when early."""
    return F.datediff(actual, estimated)


def on_time(actual: Column, estimated: Column) -> Column:
    return actual <= estimated


def days_of_stock(available: Column, rate: Column) -> Column:
    """0 at zero stock; stock over daily demand when demand is positive; else 999."""
    return (
        F.when(available == 0, F.lit(0.0))
        .when(rate > 0, available.cast("double") / rate)
        .otherwise(F.lit(float(NO_DEMAND_DAYS)))
    )


def stock_status(available: Column, rate: Column,
                 critical_days: int = CRITICAL_DAYS, low_days: int = LOW_DAYS) -> Column:
    """OUT_OF_STOCK, CRITICAL, LOW or ADEQUATE on unrounded values.

    Zero demand with stock left divides to NULL and so is ADEQUATE; negative
    stock under positive demand is CRITICAL.
    """
    cover = F.try_divide(available.cast("double"), rate)
    return (
        F.when(available == 0, F.lit("OUT_OF_STOCK"))
        .when(cover < critical_days, F.lit("CRITICAL"))
        .when(cover < low_days, F.lit("LOW"))
        .otherwise(F.lit("ADEQUATE"))
    )


def stock_status_rank(status: Column) -> Column:
    """Sort position of a stock status, most severe first; others after."""
    return (
        F.when(status == "OUT_OF_STOCK", 1).when(status == "CRITICAL", 2)
        .when(status == "LOW", 3).when(status == "ADEQUATE", 4).otherwise(5)
    )


def safety_stock(velocity: Column, safety_days: int | Column = SAFETY_STOCK_DAYS) -> Column:
    return velocity * as_days(safety_days)


def reorder_point(velocity: Column, shipment_days: Column,
                  threshold_days: int | Column = RESTOCK_THRESHOLD_DAYS) -> Column:
    return velocity * (shipment_days + as_days(threshold_days))


def target_stock(velocity: Column, safety: Column, replenish_days: int = REPLENISH_DAYS) -> Column:
    return safety + velocity * F.lit(float(replenish_days))


def restock_quantity(target: Column, available: Column) -> Column:
    """Units to order: the shortfall to target, truncated, at least 1."""
    return F.greatest(F.lit(1), F.floor(target - available.cast("double"))).cast("bigint")


def urgency_score(reorder: Column, available: Column) -> Column:
    """How far below the reorder point stock is, in percent; NULL at a zero reorder point."""
    return F.try_divide(reorder - available.cast("double"), reorder) * F.lit(100.0)
