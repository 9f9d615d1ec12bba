"""Jobs over tables stored by order id: same results, and no shuffle below the join of orders and shipments."""

from __future__ import annotations

import re
import tempfile

import pytest

from shelfwise.plans import restock
from shelfwise.sources.bucketed import store_by_order


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    """The odd tables in a database of their own, under a scratch folder."""
    spark.sql(f"CREATE DATABASE by_order LOCATION '{tempfile.mkdtemp(prefix='by-order-')}'")
    yield store_by_order(spark, odd_dir, "by_order", buckets=4)
    spark.sql("DROP DATABASE by_order CASCADE")


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles_below_join(df) -> int:
    """Exchanges in the plan under its first sort-merge join."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [order_id" in plan
    return len(re.findall(r"\bExchange\b", plan[plan.index("SortMergeJoin [order_id"):]))


def test_orders_meet_shipments_without_a_shuffle(spark, odd_dir, stored, no_broadcast):
    for job in (restock.shipped_order_lines, restock.sales_velocity, restock.demand_profile, restock.daily_demand):
        assert shuffles_below_join(job(spark, odd_dir)) == 2
        assert shuffles_below_join(job(spark, stored)) == 0
