"""What past stock counts tell: periods out of stock, counts that sales don't explain, and stock to move.

Counts and sales of a product at a warehouse are laid on one line of time and
read in order, so no count is joined with a range of days. Sales come in as one
row per day, which bounds what a best seller adds to its line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.metrics import NO_SALES_VELOCITY, VELOCITY_DAYS, as_date
from shelfwise.operators.demand import AS_OF

KEYS = ("product_id", "warehouse_id")


def standing_counts(history: DataFrame) -> DataFrame:
    """The counts that hold: of those of one key at the same time, the highest ``count_id``."""
    rest = F.struct("count_id", "stock_quantity", "reserved_quantity")
    return history.groupBy(*KEYS, "counted_at").agg(F.max_by(rest, "count_id").alias("count")).select(*KEYS, "counted_at", "count.*")


def out_of_stock_runs(history: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Unbroken runs of counts without available stock: keys, ``started_at`` and ``ended_at`` (NULL while it lasts)."""
    counts = standing_counts(history.filter(F.to_date("counted_at") <= as_date(as_of)))
    in_time = Window.partitionBy(*KEYS).orderBy("counted_at")
    out = F.col("stock_quantity") - F.col("reserved_quantity") <= 0
    # Only the counts at which a key runs out or comes back; they alternate, so the next one ends a run.
    turns = counts.withColumn("is_out", out).withColumn("was_out", F.lag("is_out", 1, False).over(in_time)).filter("is_out <> was_out")
    return turns.withColumn("ended_at", F.lead("counted_at").over(in_time)).filter("is_out").select(
        *KEYS, F.col("counted_at").alias("started_at"), "ended_at")


def stock_out_periods(history: DataFrame, daily: DataFrame, as_of: str | dt.date = AS_OF, lookback: int = VELOCITY_DAYS) -> DataFrame:
    """Every out-of-stock period with its ``days`` and ``lost_units``: the days at the sales rate when it began.

    ``daily`` is daily demand. A key without sales in the lookback counts with the no-sales velocity.
    """
    runs = out_of_stock_runs(history, as_of)
    events = runs.withColumn("day", F.to_date("started_at")).unionByName(
        daily.select(*KEYS, F.col("order_date").alias("day"), "quantity"), allowMissingColumns=True)
    recent = Window.partitionBy(*KEYS).orderBy(F.unix_date("day")).rangeBetween(-lookback, 0)
    velocity = F.coalesce(F.sum("quantity").over(recent).cast("double") / F.lit(float(lookback)), F.lit(NO_SALES_VELOCITY))
    days = F.datediff(F.coalesce(F.to_date("ended_at"), as_date(as_of)), "day").cast("bigint")
    return events.withColumn("velocity", velocity).filter("started_at IS NOT NULL").select(
        *KEYS, "started_at", "ended_at", days.alias("days"), (days * F.col("velocity")).alias("lost_units"))


def count_reconciliation(history: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each count with the one before it, the units shipped between their days, and what that leaves unexplained."""
    shipped = (
        shipments.select("order_id", "warehouse_id", "ship_date").join(orders.select("order_id", "product_id", "quantity"), "order_id")
        .groupBy(*KEYS, F.col("ship_date").alias("day")).agg(F.sum("quantity").alias("units"))
    )
    events = standing_counts(history).withColumn("day", F.to_date("counted_at")).unionByName(shipped, allowMissingColumns=True)
    # A day's shipments come before its counts, since a count's own day belongs to it.
    in_time = Window.partitionBy(*KEYS).orderBy("day", F.col("counted_at").asc_nulls_first())
    so_far = F.coalesce(F.sum("units").over(in_time.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    counts = events.withColumn("so_far", so_far).filter("count_id IS NOT NULL")
    before = F.lag(F.struct("stock_quantity", "so_far")).over(in_time)
    change = F.col("stock_quantity") - F.col("before.stock_quantity")
    moved = F.col("so_far") - F.col("before.so_far")
    return counts.withColumn("before", before).filter("before IS NOT NULL").select(
        "count_id", *KEYS, "counted_at", F.col("before.stock_quantity").alias("previous_quantity"), "stock_quantity",
        moved.alias("shipped_units"), (change + moved).alias("unexplained_units"))


def transfer_plan(needs: DataFrame) -> DataFrame:
    """Units to move between warehouses, from ``needs``: keys, ``units``, ``gives`` and ``priority``, highest first.

    Needs and surpluses of a product are laid end to end in their order, each on a
    line of its own; where a need and a surplus overlap, that many units move.
    """
    line = Window.partitionBy("product_id", "gives").orderBy(F.desc_nulls_last("priority"), "warehouse_id")
    end = F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, 0))
    laid = needs.withColumn("to", end).withColumn("from", F.col("to") - F.col("units"))
    sides = [laid.filter(F.col("gives") == gives).select(
        "product_id", F.col("warehouse_id").alias(f"{name}_warehouse_id"), F.col("from").alias(f"{name}_start"), F.col("to").alias(f"{name}_end"))
        for name, gives in (("from", True), ("to", False))]
    overlap = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return sides[0].join(sides[1], "product_id").withColumn("units", overlap.cast("bigint")).filter("units > 0").select(
        "product_id", "from_warehouse_id", "to_warehouse_id", "units")
