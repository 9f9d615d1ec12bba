"""Carrier delivery performance and carrier options.

A shipment counts as delivered when ``actual_delivery`` is set, whatever its
status says. Transit days are ``actual_delivery - ship_date``; delay days are
``actual_delivery - estimated_delivery`` (negative when early); on time means
delivered on or before the estimate.

Scale: every aggregate here groups by carrier and service level, a handful of
keys, so partial aggregation reduces each task to a few rows before the
shuffle; no raw shipment row crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import metrics as M
from shelfwise.functions.rounding import round_scaled
from shelfwise.sources.tables import DIMENSION_ROWS, small_table

# Promised transit days when no carrier offers a shipment's service level.
FALLBACK_PROMISED_DAYS = 3


def shipment_delivery_days(shipments: DataFrame) -> DataFrame:
    """Transit days, delay days and on-time flag per shipment (NULL until delivered)."""
    actual = F.col("actual_delivery")
    return shipments.select(
        "shipment_id", "carrier_id", "service_level",
        M.delivery_days(actual, F.col("ship_date")).cast("int").alias("delivery_days"),
        M.delay_days(actual, F.col("estimated_delivery")).cast("int").alias("delay_days"),
        M.on_time(actual, F.col("estimated_delivery")).alias("on_time"),
    )


def carrier_performance(shipments: DataFrame) -> DataFrame:
    """Per carrier and service level over delivered shipments; means and rate to 2 decimals."""
    actual = F.col("actual_delivery")
    days = M.delivery_days(actual, F.col("ship_date"))
    delay = M.delay_days(actual, F.col("estimated_delivery"))
    stats = (
        shipments.filter(actual.isNotNull())
        .groupBy("carrier_id", "service_level")
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            F.avg(days).alias("avg_days"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
            F.avg(delay).alias("avg_delay"),
            F.count_if(M.on_time(actual, F.col("estimated_delivery"))).alias("on_time"),
        )
    )
    return stats.select(
        "carrier_id", "service_level", "total_shipments",
        round_scaled(F.col("avg_days"), 2).alias("avg_delivery_days"),
        F.col("min_days").cast("bigint").alias("min_delivery_days"),
        F.col("max_days").cast("bigint").alias("max_delivery_days"),
        round_scaled(F.col("avg_delay"), 2).alias("avg_delay_days"),
        round_scaled(F.col("on_time").cast("double") * F.lit(100.0) / F.col("total_shipments"), 2)
        .alias("on_time_percentage"),
    )


def sort_carriers(perf: DataFrame) -> DataFrame:
    return perf.orderBy("carrier_id", "service_level")


def mean_of_rounded(c: str) -> Column:
    """Unweighted mean of 2-decimal figures, summed exactly so no partitioning changes it."""
    return F.sum(F.col(c).cast("decimal(20,2)")).cast("double") / F.count(F.col(c))


def carrier_summary(perf: DataFrame) -> DataFrame:
    """One row per carrier from its service levels' rounded figures (levels weigh equally)."""
    return perf.groupBy("carrier_id").agg(
        mean_of_rounded("avg_delivery_days").alias("avg_delivery_days"),
        F.min("min_delivery_days").alias("min_delivery_days"),
        F.max("max_delivery_days").alias("max_delivery_days"),
        mean_of_rounded("on_time_percentage").alias("on_time_percentage"),
        F.sum("total_shipments").alias("total_shipments"),
    )


# Service levels given their own column in the carrier pivot, in column order.
PIVOT_LEVELS = ("Express", "Standard", "Overnight")


def carrier_service_pivot(perf: DataFrame, levels: tuple[str, ...] = PIVOT_LEVELS) -> DataFrame:
    """Delivered shipments per carrier in one column per listed service level, 0 if none.

    The pivot values are fixed, so Spark needs no extra pass to find them; a
    carrier with only other levels still gets a row of zeros.
    """
    pivot = perf.groupBy("carrier_id").pivot("service_level", list(levels)).agg(
        F.sum("total_shipments"))
    return pivot.na.fill(0, list(levels)).select(
        "carrier_id", *(F.col(f"`{lvl}`").cast("bigint").alias(lvl) for lvl in levels))


def best_worst_carrier(summary: DataFrame) -> DataFrame:
    """Carriers with the highest and lowest mean on-time rate; ties to the smallest id."""
    pct, cid = F.col("on_time_percentage"), F.col("carrier_id")
    return summary.agg(
        F.min_by(cid, F.struct(-pct, cid)).alias("best_carrier"),
        F.max(pct).alias("best_on_time_percentage"),
        F.min_by(cid, F.struct(pct, cid)).alias("worst_carrier"),
        F.min(pct).alias("worst_on_time_percentage"),
    )


def carrier_options(shipments: DataFrame, carriers: DataFrame, buffer_days: int = 0) -> DataFrame:
    """Each shipment with every carrier offering its service level and the promised date.

    A level nobody offers gives one row with no carrier and the fallback days.
    The join key has only a few values, so the carrier table is broadcast once
    its size is proven small; shipments then never shuffle on that key.
    """
    offers = small_table(
        carriers.select("carrier_id", "service_level", "avg_delivery_time").dropDuplicates(
            ["carrier_id", "service_level"]),
        DIMENSION_ROWS,
    )
    days = (F.coalesce(F.col("avg_delivery_time"), F.lit(FALLBACK_PROMISED_DAYS))
            + F.lit(buffer_days)).cast("int")
    return (
        shipments.select("shipment_id", "service_level", "ship_date")
        .join(offers, "service_level", "left")
        .select(
            "shipment_id", "service_level",
            F.col("carrier_id").alias("option_carrier_id"),
            days.alias("promised_days"),
            F.date_add(F.col("ship_date"), days).alias("promised_delivery"),
        )
    )
