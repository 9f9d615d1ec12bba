"""Daily demand kept as a table and brought up to date day by day.

Every look-back, replay and backtest sums the same order-shipment pairs over
some window of days. This table holds them summed up once per day, product and
warehouse, so those jobs neither join orders with shipments nor read single
orders. Orders and shipments that arrive late, or change, touch the days their
orders were placed on: only those days are counted again.

A refresh writes its days under a number of its own and then names them in the
day table. Readers take each day from its last named refresh, so a refresh that
dies half-way changes nothing, and running it again mends it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.demand import daily_demand
from shelfwise.sources.tables import DIMENSION_ROWS, small_table
from shelfwise.streaming import versioned as V

DEMAND_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("product_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()), T.StructField("pairs", T.LongType()), T.StructField("quantity", T.LongType())])
# A null day stands for a refresh of all days.
DAY_SCHEMA = T.StructType([T.StructField("refreshed", T.DateType())])


def order_days(orders: DataFrame, changed: DataFrame) -> list[dt.date]:
    """The days on which the orders named in ``changed`` (column ``order_id``) were placed."""
    return [r[0] for r in orders.join(changed.select("order_id"), "order_id", "left_semi").select("order_date").distinct().collect()]


class DailyDemandTable:
    """Daily demand in ``folder``; ``rows`` stands in for the demand lines of every operator that takes them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.demand_dir, self.day_dir = f"{folder}/demand", f"{folder}/days"
        V.ensure_table(spark, self.demand_dir, DEMAND_SCHEMA)
        V.ensure_table(spark, self.day_dir, DAY_SCHEMA)

    def refresh(self, orders: DataFrame, shipments: DataFrame, days: Iterable[dt.date] | None = None) -> None:
        """Count the given days again from the whole tables, or all days.

        An order that moved to another day touches both; ``order_days`` finds the days of changed orders.
        """
        latest = V.latest_batch(self.spark, self.day_dir, DAY_SCHEMA)
        number = 0 if latest is None else latest + 1
        named: list[dt.date | None] = [None] if days is None else sorted(set(days))
        if not named:
            return
        some = orders if days is None else orders.where(F.col("order_date").isin(named))
        V.write_batch(daily_demand(some, shipments), self.demand_dir, number)
        V.write_batch(self.spark.createDataFrame([(d,) for d in named], DAY_SCHEMA), self.day_dir, number)

    def rows(self) -> DataFrame:
        """Pairs and units per day, product and warehouse, as of the last refresh of each day."""
        days = V.read_table(self.spark, self.day_dir, DAY_SCHEMA)
        whole = days.where("refreshed IS NULL").agg(F.max(V.BATCH)).first()[0]
        whole = -1 if whole is None else whole
        # One row per calendar day that was counted again since.
        latest = days.where(F.col("refreshed").isNotNull() & (F.col(V.BATCH) > whole)).groupBy("refreshed").agg(F.max(V.BATCH).alias("latest"))
        counted = V.read_table(self.spark, self.demand_dir, DEMAND_SCHEMA).where(F.col(V.BATCH) >= whole)
        joined = counted.join(small_table(latest, DIMENSION_ROWS), F.col("order_date") == F.col("refreshed"), "left")
        return joined.where(F.col(V.BATCH) == F.coalesce("latest", F.lit(whole))).select(*DEMAND_SCHEMA.fieldNames())
