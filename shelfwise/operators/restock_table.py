"""Restock recommendations kept up to date from changes, without reading all orders again.

The table holds three things: demand summed up per day, product and warehouse,
delivery days summed up per warehouse, and the recommendations made from them.
An update takes what changed orders and shipments added to the sums before, adds
what they add now, and recommends again only for the products and warehouses it
touched:

- those of changed orders within the look-back, and of stock rows that changed
- those with demand on days that enter or leave the look-back as the business day moves
- every stocked product of a warehouse whose mean shipment time changed, since it enters their reorder points

Each update writes new folders and names them last, in one row of the version
table. An update that dies half-way changes nothing, and running it again mends
it. Nothing is deleted here; retire old folders with the storage's own rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import metrics as M
from shelfwise.operators.demand import AS_OF, demand_lines
from shelfwise.operators.restock import RECOMMENDATION_COLUMNS, available_inventory, recommend
from shelfwise.sources.tables import small_table
from shelfwise.streaming import versioned as V

KEYS = ("product_id", "warehouse_id")
VERSION_SCHEMA = T.StructType([
    T.StructField("demand", T.ArrayType(T.StringType())), T.StructField("deliveries", T.StringType()),
    T.StructField("recommendations", T.StringType()), T.StructField("as_of", T.DateType()), T.StructField("policy", T.StringType())])
# Changed keys up to this many are broadcast; more are joined by shuffle.
CHANGED_ROWS = 1_000_000
# Demand changes that are read side by side before they are summed into one.
FOLD_AFTER = 20


class Sources(NamedTuple):
    """The tables that recommendations are made from, as they are at one time."""

    snapshot: DataFrame
    orders: DataFrame
    shipments: DataFrame


def demand_sums(orders: DataFrame, shipments: DataFrame, sign: int = 1) -> DataFrame:
    """Units and the number of known quantities per day, product and warehouse, to be added or (``sign`` -1) taken away."""
    lines = demand_lines(orders, shipments).dropna(subset=["order_date", *KEYS])
    return lines.groupBy("order_date", *KEYS).agg(
        (sign * F.count("quantity")).alias("counted"), (sign * F.coalesce(F.sum("quantity"), F.lit(0))).alias("quantity"))


def delivery_sums(shipments: DataFrame, sign: int = 1) -> DataFrame:
    """Delivery days and deliveries per warehouse, to be added or taken away."""
    days = M.delivery_days(F.col("actual_delivery"), F.col("ship_date"))
    return shipments.where(days.isNotNull() & F.col("warehouse_id").isNotNull()).groupBy("warehouse_id").agg(
        (sign * F.count(F.lit(1))).alias("counted"), (sign * F.sum(days)).alias("days"))


def added_up(sums: DataFrame, amount: str) -> DataFrame:
    """Sums of all parts; what cancels out is left out."""
    names = [c for c in sums.columns if c not in ("counted", amount)]
    totals = sums.groupBy(*names).agg(F.sum("counted").alias("counted"), F.sum(amount).alias(amount))
    return totals.where(f"counted != 0 OR {amount} != 0")


def lookup(keys: DataFrame) -> DataFrame:
    """Keys for ``matching``, broadcast if a count proves them few."""
    return small_table(keys.select(*(F.col(c).alias(f"changed_{c}") for c in keys.columns)), CHANGED_ROWS)


def matching(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose keys occur in a ``lookup``, or (``left_anti``) don't; null equals null."""
    return rows.join(keys, [rows[c.removeprefix("changed_")].eqNullSafe(keys[c]) for c in keys.columns], how)


class RestockTable:
    """Recommendations in ``folder`` under one restock policy; ``rebuild`` fills it, ``update`` follows changes."""

    def __init__(self, spark: SparkSession, folder: str, velocity_days: int = M.VELOCITY_DAYS, fold_after: int = FOLD_AFTER, **policy):
        self.spark, self.folder, self.velocity_days, self.fold_after, self.policy = spark, folder, velocity_days, fold_after, policy
        self.policy_text = repr(sorted({"velocity_days": velocity_days, **policy}.items()))
        V.ensure_table(spark, f"{folder}/versions", VERSION_SCHEMA)

    def rebuild(self, now: Sources, as_of: str | dt.date = AS_OF) -> None:
        """Make all recommendations from the whole tables."""
        demand = self._save(demand_sums(now.orders, now.shipments), "demand")
        deliveries = self._save(delivery_sums(now.shipments), "deliveries")
        recommended = self._recommend(now.snapshot, self._read(demand), self._read(deliveries), as_of)
        self._name([demand], deliveries, self._save(recommended, "recommendations"), as_of)

    def update(self, before: Sources, now: Sources, changed_orders: DataFrame, changed_stock: DataFrame,
               as_of: str | dt.date | None = None) -> None:
        """Follow changes since the last update.

        ``changed_orders`` names (``order_id``) the orders that were added,
        changed or removed, themselves or any shipment of theirs; ``changed_stock``
        likewise names (``product_id``, ``warehouse_id``) rows of the snapshot. ``before`` need
        only hold the former rows of changed orders and their shipments. Naming
        what didn't change does no harm.
        """
        last = self._latest()
        if last is None or last["policy"] != self.policy_text:
            raise ValueError("the table holds no recommendations under this policy; rebuild it first")
        as_of = as_of or last["as_of"]
        orders = lookup(self._read(self._save(changed_orders.select("order_id").distinct(), "changed-orders")))
        old, new = ([matching(t, orders) for t in (source.orders, source.shipments)] for source in (before, now))

        former = self._read(*last["demand"])
        change = self._save(added_up(demand_sums(*new).unionByName(demand_sums(*old, sign=-1)), "quantity"), "demand")
        parts = [*last["demand"], change]
        former_deliveries = self._read(last["deliveries"])
        deliveries = self._save(added_up(former_deliveries.unionByName(delivery_sums(new[1])).unionByName(
            delivery_sums(old[1], sign=-1)), "days"), "deliveries")

        first, second = (M.lookback_cutoff(day, self.velocity_days) for day in (last["as_of"], as_of))
        day = F.col("order_date")
        other_times = lookup(self._other_times(former_deliveries, self._read(deliveries)))
        touched = lookup(self._read(self._save(
            self._read(change).where(day >= second).select(*KEYS)
            .union(former.where((day >= F.least(first, second)) & (day < F.greatest(first, second))).select(*KEYS))
            .union(changed_stock.select(*KEYS))
            .union(matching(now.snapshot, other_times).select(*KEYS))
            .distinct(), "touched")))
        again = self._recommend(matching(now.snapshot, touched), matching(self._read(*parts), touched), self._read(deliveries), as_of)
        kept = matching(self._read(last["recommendations"]), touched, "left_anti")
        recommended = self._save(kept.unionByName(again), "recommendations")
        if len(parts) > self.fold_after:
            parts = [self._save(added_up(self._read(*parts), "quantity"), "demand")]
        self._name(parts, deliveries, recommended, as_of)

    def rows(self) -> DataFrame:
        """The recommendations as of the last update, unsorted."""
        last = self._latest()
        if last is None:
            raise ValueError("the table holds no recommendations yet; rebuild it first")
        return self._read(last["recommendations"])

    def _recommend(self, snapshot: DataFrame, demand: DataFrame, deliveries: DataFrame, as_of: str | dt.date) -> DataFrame:
        sold = demand.where(F.col("order_date") >= M.lookback_cutoff(as_of, self.velocity_days)).groupBy(*KEYS).agg(
            F.sum("counted").alias("counted"), F.sum("quantity").alias("quantity")).where("counted > 0")
        velocity = sold.select(*KEYS, (F.col("quantity").cast("double") / F.lit(float(self.velocity_days))).alias("sales_velocity_per_day"))
        return recommend(available_inventory(snapshot), velocity, self._times(deliveries), **self.policy).select(*RECOMMENDATION_COLUMNS)

    @staticmethod
    def _times(deliveries: DataFrame) -> DataFrame:
        return deliveries.select("warehouse_id", (F.col("days").cast("double") / F.col("counted")).alias("avg_shipment_time_days"))

    def _other_times(self, former: DataFrame, latest: DataFrame) -> DataFrame:
        """Warehouses whose mean shipment time is not what it was, or known only before or only now."""
        both = self._times(former).union(self._times(latest))
        return both.groupBy("warehouse_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("avg_shipment_time_days").alias("low"), F.max("avg_shipment_time_days").alias("high")
        ).where("n = 1 OR low != high").select("warehouse_id")

    def _save(self, df: DataFrame, label: str) -> str:
        """Write to a new folder of the table and return its name."""
        name = f"{label}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{name}")
        return name

    def _read(self, *names: str) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/{name}" for name in names))

    def _latest(self):
        versions = V.read_table(self.spark, f"{self.folder}/versions", VERSION_SCHEMA)
        return versions.orderBy(F.desc(V.BATCH)).first()

    def _name(self, demand: list[str], deliveries: str, recommendations: str, as_of: str | dt.date) -> None:
        last = self._latest()
        row = (demand, deliveries, recommendations, dt.date.fromisoformat(str(as_of)), self.policy_text)
        V.write_batch(self.spark.createDataFrame([row], VERSION_SCHEMA), f"{self.folder}/versions", 0 if last is None else last[V.BATCH] + 1)
