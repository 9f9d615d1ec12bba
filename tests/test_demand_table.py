"""The daily demand table equals a full recount, whatever arrives late, and serves the jobs that sum demand."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import demand as D
from shelfwise.operators.demand_table import DailyDemandTable, order_days
from shelfwise.operators.replay import history_replay, policy_backtest, replay_dates, restock_replay
from shelfwise.sources.tables import read_table
from shelfwise.streaming import versioned
from tests.conftest import same_rows, spark_rows


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return {name: read_table(spark, odd_dir, name) for name in ("order_book", "shipments", "stock_snapshot", "stock_history")}


def test_late_orders_and_shipments_change_only_their_days(spark, tables):
    orders, shipments = tables["order_book"], tables["shipments"]
    late = F.xxhash64("order_id") % 50 == 0
    early_orders = orders.where(~late | F.col("order_id").isNull()).withColumn(
        "order_status", F.when(F.xxhash64("order_id") % 50 == 1, "Canceled").otherwise(F.col("order_status")))
    early_shipments = shipments.where((F.xxhash64("shipment_id") % 40 != 0) | F.col("shipment_id").isNull())
    table = DailyDemandTable(spark, tempfile.mkdtemp(prefix="demand-"))
    assert table.rows().count() == 0
    table.refresh(early_orders, early_shipments)
    assert same_rows(spark_rows(table.rows()), spark_rows(D.daily_demand(early_orders, early_shipments)))

    changed = orders.where((F.xxhash64("order_id") % 50).isin(0, 1)).select("order_id").union(
        shipments.where(F.xxhash64("shipment_id") % 40 == 0).select("order_id"))
    days = order_days(orders, changed)
    table.refresh(orders, shipments, days[::2])
    table.refresh(orders, shipments, days)
    table.refresh(orders, shipments, [])
    assert same_rows(spark_rows(table.rows()), spark_rows(D.daily_demand(orders, shipments)))


def test_a_day_can_lose_all_its_orders_and_a_lost_refresh_changes_nothing(spark, tables):
    orders, shipments = tables["order_book"], tables["shipments"]
    table = DailyDemandTable(spark, tempfile.mkdtemp(prefix="demand-"))
    table.refresh(orders, shipments)
    before = spark_rows(table.rows())
    day = table.rows().agg(F.max("order_date")).first()[0]
    # the rows of a refresh that died before it named its days
    versioned.write_batch(D.daily_demand(orders, shipments).limit(5), table.demand_dir, 1)
    assert same_rows(spark_rows(table.rows()), before)
    table.refresh(orders.where(F.col("order_date") != F.lit(day)), shipments, [day])
    assert same_rows(spark_rows(table.rows()), [r for r in before if r[0] != day])
    table.refresh(orders, shipments)
    assert same_rows(spark_rows(table.rows()), before)


def test_it_serves_look_backs_replays_and_backtests(spark, tables):
    snapshot, history, orders, shipments = (tables[n] for n in ("stock_snapshot", "stock_history", "order_book", "shipments"))
    table = DailyDemandTable(spark, os.path.join(tempfile.mkdtemp(), "demand"))
    table.refresh(orders, shipments)
    daily, dates = table.rows(), replay_dates("2026-06-16", 3)
    for days in (7, 30, 90):
        assert same_rows(spark_rows(D.velocity_of(daily, days=days)), spark_rows(D.sales_velocity(orders, shipments, days=days)))
    assert same_rows(spark_rows(D.profile_of(daily)), spark_rows(D.demand_profile(orders, shipments)))
    for replay, stock in ((restock_replay, snapshot), (history_replay, history)):
        assert same_rows(spark_rows(replay(stock, orders, shipments, weeks=3, daily=daily)), spark_rows(replay(stock, orders, shipments, weeks=3)))
    assert same_rows(spark_rows(policy_backtest(history, orders, shipments, dates, daily=daily)),
                     spark_rows(policy_backtest(history, orders, shipments, dates)))
    plan = D.velocity_of(daily)._jdf.queryExecution().executedPlan().toString()
    assert "order_id" not in plan
