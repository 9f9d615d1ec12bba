"""The executive summary and dimension listing built from the three base analytics.

The summary is one global aggregate over a tagged union of the narrow inputs
(top products, carrier levels, shortage rows, carrier summaries), so it runs as
a single stage with no join between one-row results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.carriers import carrier_summary

def _part(df: DataFrame, part: str, amount=None, label=None, rate=None) -> DataFrame:
    none = F.lit(None)
    return df.select(
        F.lit(part).alias("part"),
        (amount if amount is not None else none).cast("decimal(38,2)").alias("amount"),
        (label if label is not None else none).cast("string").alias("label"),
        (rate if rate is not None else none).cast("double").alias("rate"),
    )


def executive_summary(top: DataFrame, perf: DataFrame, shortages: DataFrame) -> DataFrame:
    """One row: best-seller revenue, mean delivery days, critical items and best carrier.

    Revenue and the delivery-day mean are summed exactly from 2-decimal figures.
    A part over empty input is NULL; critical_items is 0 when rows exist but
    none is OUT_OF_STOCK or CRITICAL.
    """
    parts = (
        _part(top, "top", amount=F.col("total_revenue"))
        .unionByName(_part(perf, "level", amount=F.col("avg_delivery_days")))
        .unionByName(_part(shortages, "stock", label=F.col("stock_status")))
        .unionByName(_part(carrier_summary(perf), "carrier", label=F.col("carrier_id"),
                           rate=F.col("on_time_percentage")))
    )
    part = F.col("part")
    is_stock = part == "stock"
    best = F.when(part == "carrier", F.struct(-F.col("rate"), F.col("label")))
    return parts.agg(
        F.sum(F.when(part == "top", F.col("amount"))).cast("double").alias("top5_revenue"),
        (F.sum(F.when(part == "level", F.col("amount"))).cast("double")
         / F.count(F.when(part == "level", F.col("amount")))).alias("avg_delivery_days"),
        F.when(F.count_if(is_stock) > 0,
               F.count_if(is_stock & F.col("label").isin("OUT_OF_STOCK", "CRITICAL")))
        .cast("bigint").alias("critical_items"),
        F.min_by(F.when(part == "carrier", F.col("label")), best).alias("best_carrier"),
    )


def distinct_dimension_values(top: DataFrame, shortages: DataFrame, perf: DataFrame) -> DataFrame:
    """Distinct categories, warehouse names and carriers present in the insight results."""
    def values(df: DataFrame, column: str) -> DataFrame:
        return (df.select(F.lit(column).alias("dimension"), F.col(column).alias("value"))
                .filter(F.col("value").isNotNull()))
    return (values(top, "product_category")
            .unionByName(values(shortages, "warehouse_name"))
            .unionByName(values(perf, "carrier_id"))
            .distinct())
