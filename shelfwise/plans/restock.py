"""Restock jobs over a data folder of supply-chain tables.

Each job reads the tables it needs from ``base`` and returns one DataFrame;
parameters default to the business day of reference and the standard policy.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import metrics as M
from shelfwise.operators import demand as D
from shelfwise.operators import restock as R
from shelfwise.operators import stock_counts as C
from shelfwise.operators.forecast import demand_forecast as forecast_demand
from shelfwise.operators.forecast import forecast_restock_recommendations as forecast_restock
from shelfwise.operators.labels import restock_labels
from shelfwise.operators.replay import history_replay, policy_backtest, replay_dates, restock_replay
from shelfwise.operators.safety_stock import delay_based_safety_stock as safety_from_delays
from shelfwise.session import run_dir
from shelfwise.sources.exports import export_csv, export_json_lines, materialize, run_together
from shelfwise.sources.tables import read_table

AS_OF = D.AS_OF


def _inputs(spark: SparkSession, base: str):
    return (read_table(spark, base, "stock_snapshot"), read_table(spark, base, "order_book"),
            read_table(spark, base, "shipments"))


def recommendations(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, **policy) -> DataFrame:
    """The restock recommendations as a lazy plan, unsorted.

    ``policy`` takes velocity_days, safety_days, threshold_days and
    replenish_days.
    """
    return R.restock_recommendations(*_inputs(spark, base), as_of=as_of, **policy)


def restock_recommendations(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                            out_dir: str | None = None, **policy) -> DataFrame:
    """Compute the recommendations once, export them as CSV and JSON Lines, return them.

    The recommendations are written once as Parquet and both exports read that
    table, so the plan runs a single time. The CSV is skipped when there are no
    rows; the JSON Lines export is always written. The result is sorted by
    urgency (rounded score descending, NULL last), then product and warehouse.
    """
    out = out_dir or run_dir(spark, "restock")
    saved = materialize(recommendations(spark, base, as_of, **policy), f"{out}/recommendations")
    ordered = R.sort_by_urgency(saved)
    # sort once for both exports; the cached partitions keep the sorted order
    sorted_once = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_together([lambda: export_csv(sorted_once, f"{out}/restock_recommendations.csv"),
                      lambda: export_json_lines(sorted_once, f"{out}/restock_recommendations.json")])
    finally:
        sorted_once.unpersist()
    return ordered


def restock_core(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, **policy) -> DataFrame:
    """Product, warehouse and quantity of every restock recommendation."""
    return R.restock_core(recommendations(spark, base, as_of, **policy))


def top_restocks(spark: SparkSession, base: str, k: int = 10,
                 as_of: str | dt.date = AS_OF, **policy) -> DataFrame:
    """The ``k`` most urgent restock recommendations, numbered by priority."""
    return R.top_restocks(recommendations(spark, base, as_of, **policy), k)


def restock_by_warehouse(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, **policy) -> DataFrame:
    """Products and units to restock per warehouse."""
    return R.restock_by_warehouse(recommendations(spark, base, as_of, **policy))


def restock_display_labels(spark: SparkSession, base: str, k: int = 10,
                           as_of: str | dt.date = AS_OF) -> DataFrame:
    """Readable labels for the top restock priorities and their warehouses."""
    recs = recommendations(spark, base, as_of)
    return restock_labels(R.top_restocks(recs, k), R.restock_by_warehouse(recs))


def restock_as_of_replay(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                         weeks: int = 13) -> DataFrame:
    """Restock recommendations recomputed at each weekly date of the last ``weeks`` weeks."""
    return restock_replay(*_inputs(spark, base), as_of=as_of, weeks=weeks)


def _history_inputs(spark: SparkSession, base: str):
    return (read_table(spark, base, "stock_history"), *_inputs(spark, base)[1:])


def stock_snapshot_history(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                           weeks: int = 13) -> DataFrame:
    """The weekly replay with the stock as it had been counted by each date."""
    return history_replay(*_history_inputs(spark, base), as_of=as_of, weeks=weeks)


def restock_policy_backtest(spark: SparkSession, base: str, last_date: str | dt.date = "2026-06-16",
                            weeks: int = 11) -> DataFrame:
    """Restock policies compared on past weekly dates: stock-outs flagged beforehand and units ordered.

    The last date lies two weeks before the end of the data, so that every date's stock-outs are known.
    """
    return policy_backtest(*_history_inputs(spark, base), dates=replay_dates(last_date, weeks))


def sales_velocity(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                   days: int = M.VELOCITY_DAYS) -> DataFrame:
    """Units sold per day over ``days`` days per product and shipping warehouse."""
    return D.sales_velocity(read_table(spark, base, "order_book"),
                            read_table(spark, base, "shipments"), as_of, days)


def demand_profile(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Pairs, units, units per pair and daily rate over 30 days per product and warehouse."""
    return D.demand_profile(read_table(spark, base, "order_book"),
                            read_table(spark, base, "shipments"), as_of)


def daily_demand(spark: SparkSession, base: str) -> DataFrame:
    """Order-shipment pairs and units of every day, per product and shipping warehouse."""
    return D.daily_demand(read_table(spark, base, "order_book"), read_table(spark, base, "shipments"))


def warehouse_shipment_time(spark: SparkSession, base: str) -> DataFrame:
    """Mean ship-to-delivery days per warehouse over delivered shipments."""
    return R.warehouse_shipment_time(read_table(spark, base, "shipments"))


def available_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Stock, reserved and available units per snapshot row."""
    return R.available_inventory(read_table(spark, base, "stock_snapshot"))


def fulfilled_orders(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                     days: int | None = M.VELOCITY_DAYS) -> DataFrame:
    """Shipped or delivered orders, optionally within a lookback of ``days``."""
    return D.fulfilled_orders(read_table(spark, base, "order_book"), as_of, days)


def shipped_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each order paired with each of its shipments."""
    return D.shipped_order_lines(read_table(spark, base, "order_book"),
                                 read_table(spark, base, "shipments"))


def demand_forecast(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Trend forecast of units per product and shipping warehouse for the next 30 days."""
    return forecast_demand(read_table(spark, base, "order_book"),
                           read_table(spark, base, "shipments"), as_of)


def forecast_restock_recommendations(spark: SparkSession, base: str,
                                     as_of: str | dt.date = AS_OF) -> DataFrame:
    """Restock recommendations with the weekly-trend forecast as the daily rate."""
    return R.sort_by_urgency(forecast_restock(*_inputs(spark, base), as_of=as_of))


def stock_out_periods(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Every period in which a product was out of stock at a warehouse, its length and the sales it cost."""
    return C.stock_out_periods(read_table(spark, base, "stock_history"), daily_demand(spark, base), as_of)


def stock_count_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each stock count explained by the one before it and the units shipped since."""
    return C.count_reconciliation(*_history_inputs(spark, base))


def delay_based_safety_stock(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Safety stock of every product and warehouse from how much demand and shipment times vary."""
    return safety_from_delays(read_table(spark, base, "stock_snapshot"), daily_demand(spark, base), read_table(spark, base, "shipments"), as_of)


def stock_transfer_plan(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, out_dir: str | None = None, **policy) -> DataFrame:
    """Units to move between warehouses before anything is bought; needs and surpluses are written under out_dir."""
    needs = materialize(R.needs_and_surpluses(*_inputs(spark, base), as_of=as_of, **policy), f"{out_dir or run_dir(spark, 'transfers')}/needs")
    return C.transfer_plan(needs)
