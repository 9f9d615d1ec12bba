"""Restock recommendations replayed at past weekly dates, and policies compared on them.

For every date D of a replay, the recommendation is recomputed with
``as_of = D``, counting only orders dated on or before D and deliveries made
on or before D. Stock is either the current snapshot throughout, or the stock as
it was last counted by D.

Plan: one pass over the inputs for all dates rather than one plan per date.
Order-shipment pairs are aggregated once per (product, warehouse) with one
conditional sum per replay date (the units of the pairs inside that date's
window), and deliveries once per warehouse with one conditional total and count
per date. Both aggregate partially before their shuffle. The snapshot is joined
once at its own grain and only expanded to the dates after the join, so the
shuffle carries each snapshot row once, not once per date.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import metrics as M
from shelfwise.functions.metrics import lookback_cutoff
from shelfwise.operators.demand import AS_OF, demand_lines
from shelfwise.operators.restock import apply_policy, available_inventory, policy_levels
from shelfwise.sources.tables import DIMENSION_ROWS, small_result

KEYS = ("product_id", "warehouse_id")
# Policies compared by default, and the days ahead in which a stock-out counts.
SAFETY_CHOICES, THRESHOLD_CHOICES, LOOKBACK_CHOICES = (7, 14, 21), (3, 7, 14), (30, 60, 90)
STOCKOUT_HORIZON = 14


def replay_dates(as_of: str | dt.date = AS_OF, weeks: int = 13) -> list[dt.date]:
    """``as_of`` and the ``weeks - 1`` dates every 7 days before it, newest first."""
    end = dt.date.fromisoformat(str(as_of))
    return [end - dt.timedelta(days=7 * i) for i in range(weeks)]


def dated_velocity(lines: DataFrame, dates: list[dt.date], lookbacks: tuple[int, ...]) -> DataFrame:
    """Units per day by product and warehouse: column ``v<days>_<i>`` for each look-back and i-th date.

    ``lines`` are demand lines or daily demand.
    """
    order_date = F.col("order_date")
    earliest = lookback_cutoff(min(dates), max(lookbacks))
    return lines.filter((order_date >= earliest) & (order_date <= F.lit(max(dates)))).groupBy(*KEYS).agg(*(
        (F.sum(F.when((order_date <= F.lit(d)) & (order_date >= F.date_sub(F.lit(d), days)),
                      F.col("quantity"))).cast("double") / F.lit(float(days))).alias(f"v{days}_{i}")
        for days in lookbacks for i, d in enumerate(dates)))


def dated_shipment_time(shipments: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Mean delivery days by warehouse over the deliveries made by each date: ``t_<i>`` for the i-th date."""
    actual = F.col("actual_delivery")
    days = M.delivery_days(actual, F.col("ship_date"))
    delivered = shipments.filter(actual.isNotNull() & (actual <= F.lit(max(dates))))
    return delivered.groupBy("warehouse_id").agg(*(
        (F.sum(F.when(actual <= F.lit(d), days)).cast("double")
         / F.count(F.when(actual <= F.lit(d), F.lit(1)))).alias(f"t_{i}")
        for i, d in enumerate(dates)))


def restock_replay(snapshot: DataFrame, orders: DataFrame, shipments: DataFrame,
                   as_of: str | dt.date = AS_OF, weeks: int = 13,
                   velocity_days: int = M.VELOCITY_DAYS, daily: DataFrame | None = None, **policy) -> DataFrame:
    """Restock recommendations at ``as_of`` and each 7 days before it, ``weeks`` dates in all.

    ``daily`` is daily demand to use in place of joining orders and shipments.
    """
    dates = replay_dates(as_of, weeks)
    lines = demand_lines(orders, shipments) if daily is None else daily
    joined = (
        available_inventory(snapshot).select(*KEYS, "available_quantity")
        .join(dated_velocity(lines, dates, (velocity_days,)), [*KEYS], "left")
        .join(small_result(dated_shipment_time(shipments, dates), DIMENSION_ROWS), "warehouse_id", "left")
    )
    per_date = F.array(*(
        F.struct(F.lit(d).alias("as_of"), F.col(f"v{velocity_days}_{i}").alias("v"), F.col(f"t_{i}").alias("t"))
        for i, d in enumerate(dates)))
    expanded = joined.select(*KEYS, "available_quantity", F.inline(per_date))
    return apply_policy(expanded, ["as_of", *KEYS], F.col("v"), F.col("t"), **policy)


def stock_on_dates(history: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Available stock by each date: (as_of, slot, product_id, warehouse_id, available_quantity).

    A count holds from its day until the day of the key's next one; of counts at
    the same time the highest ``count_id`` is the later. ``slot`` is the date's
    position in ``dates``. A key not counted by a date has no row for it.
    """
    in_time = Window.partitionBy(*KEYS).orderBy("counted_at", "count_id")
    counts = history.filter(F.col("counted_at") < F.lit(max(dates) + dt.timedelta(days=1)).cast("timestamp_ntz")).select(
        *KEYS, (F.col("stock_quantity") - F.col("reserved_quantity")).alias("available_quantity"),
        F.to_date("counted_at").alias("since"), F.to_date(F.lead("counted_at").over(in_time)).alias("until"))
    slots = F.array(*(F.struct(F.lit(d).alias("as_of"), F.lit(i).alias("slot")) for i, d in enumerate(dates)))

    def holds(slot: Column) -> Column:
        day = slot["as_of"]
        return (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))

    return counts.select(*KEYS, "available_quantity", F.inline(F.filter(slots, holds)))


def stock_with_rates(history: DataFrame, lines: DataFrame, shipments: DataFrame,
                     dates: list[dt.date], lookbacks: tuple[int, ...]) -> DataFrame:
    """Counted stock by each date with the velocities ``v<days>`` and shipment time ``t`` known then."""
    def on_date(name: str) -> Column:
        return F.get(F.array(*(F.col(f"{name}_{i}") for i in range(len(dates)))), F.col("slot")).alias(name)

    joined = (
        stock_on_dates(history, dates)
        .join(dated_velocity(lines, dates, lookbacks), [*KEYS], "left")
        .join(small_result(dated_shipment_time(shipments, dates), DIMENSION_ROWS), "warehouse_id", "left")
    )
    return joined.select("as_of", *KEYS, "available_quantity", *(on_date(f"v{days}") for days in lookbacks), on_date("t"))


def history_replay(history: DataFrame, orders: DataFrame, shipments: DataFrame,
                   as_of: str | dt.date = AS_OF, weeks: int = 13,
                   velocity_days: int = M.VELOCITY_DAYS, daily: DataFrame | None = None, **policy) -> DataFrame:
    """Like ``restock_replay``, with the stock as it was last counted by each date."""
    lines = demand_lines(orders, shipments) if daily is None else daily
    rows = stock_with_rates(history, lines, shipments, replay_dates(as_of, weeks), (velocity_days,))
    return apply_policy(rows, ["as_of", *KEYS], F.col(f"v{velocity_days}"), F.col("t"), **policy)


def policy_backtest(history: DataFrame, orders: DataFrame, shipments: DataFrame, dates: list[dt.date],
                    safety_days: tuple[int, ...] = SAFETY_CHOICES,
                    threshold_days: tuple[int, ...] = THRESHOLD_CHOICES,
                    lookback_days: tuple[int, ...] = LOOKBACK_CHOICES,
                    horizon: int = STOCKOUT_HORIZON, daily: DataFrame | None = None) -> DataFrame:
    """One row per policy: recommendations and units over all dates, stock-outs, and those flagged beforehand.

    A product and warehouse runs out after a date if a count within the next
    ``horizon`` days has no available stock. Every row is tried under all
    policies inside its task; only one partial row per policy is shuffled.
    """
    names = ["safety_stock_days", "threshold_days", "lookback_days"]
    choices = list(product(safety_days, threshold_days, lookback_days))
    counted = F.to_date("counted_at")
    before = F.filter(F.array(*map(F.lit, dates)), lambda d: (d < counted) & (counted <= F.date_add(d, horizon)))
    runs_out = (
        history.filter(F.col("stock_quantity") - F.col("reserved_quantity") <= 0)
        .select(*KEYS, F.explode(before).alias("day"))
        .groupBy(*KEYS).agg(F.collect_set("day").alias("out_after"))
    )
    tried = F.array(*(
        F.struct(*(F.lit(v).alias(n) for n, v in zip(names, choice)), F.col(f"v{choice[2]}").alias("velocity"))
        for choice in choices))
    lines = demand_lines(orders, shipments) if daily is None else daily
    rows = stock_with_rates(history, lines, shipments, dates, lookback_days).join(runs_out, [*KEYS], "left").select(
        "available_quantity", "t", F.coalesce(F.array_contains("out_after", F.col("as_of")), F.lit(False)).alias("runs_out"),
        F.inline(tried))
    levels = policy_levels(rows, [*names, "runs_out"], F.col("velocity"), F.col("t"),
                           safety_days=F.col("safety_stock_days"), threshold_days=F.col("threshold_days"))
    low = F.col("a").cast("double") <= F.col("reorder")
    counts = levels.groupBy(*names).agg(
        F.count_if(low).alias("flagged"),
        F.sum(F.when(low, M.restock_quantity(F.col("target"), F.col("a")))).alias("total_units"),
        F.count_if("runs_out").alias("stockouts"),
        F.count_if(low & F.col("runs_out")).alias("caught"),
    )
    policies = history.sparkSession.createDataFrame(choices, ", ".join(f"{n} int" for n in names))
    return policies.join(counts, names, "left").na.fill(0)
