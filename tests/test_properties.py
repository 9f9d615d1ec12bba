"""Properties that hold on any input: repartitioning, bounds, sums and agreement of jobs."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.rounding import round_exact, round_scaled
from shelfwise.operators import cleaning as CL
from shelfwise.operators import quality as Q
from shelfwise.operators.demand import demand_profile, sales_velocity
from shelfwise.operators.restock import restock_recommendations
from shelfwise.operators.shortages import classify_inventory, stock_status_pivot
from shelfwise.schemas import SCHEMAS
from tests.conftest import same_rows, spark_rows


def _read(spark, base, name):
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(base, f"{name}.parquet"))


def test_cleaning_survives_repartitioning(spark, odd_dir):
    for feed in ("order_feed", "stock_feed", "shipment_feed"):
        raw = _read(spark, odd_dir, feed)
        shuffled = raw.repartition(13, F.rand(seed=3))
        assert same_rows(spark_rows(Q.clean_feed(feed, raw)), spark_rows(Q.clean_feed(feed, shuffled)))
        assert same_rows(spark_rows(Q.rejects(feed, raw)), spark_rows(Q.rejects(feed, shuffled)))


def test_restock_bounds_and_velocity_agreement(spark, odd_dir):
    snapshot, orders, shipments = (_read(spark, odd_dir, n) for n in
                                   ("stock_snapshot", "order_book", "shipments"))
    recs = restock_recommendations(snapshot, orders, shipments)
    assert recs.filter(F.col("recommended_restock_quantity") < 1).count() == 0
    assert recs.filter(F.col("current_available_stock") > F.col("reorder_point") + 0.05).count() == 0
    velocity = sales_velocity(orders, shipments).select(
        "product_id", "warehouse_id", "sales_velocity_per_day")
    profile = demand_profile(orders, shipments).select(
        "product_id", "warehouse_id", F.col("daily_demand_rate").alias("sales_velocity_per_day"))
    assert same_rows(spark_rows(velocity), spark_rows(profile))


def test_status_pivot_cells_sum_to_rows(spark, odd_dir):
    tables = [_read(spark, odd_dir, n) for n in
              ("stock_snapshot", "order_book", "shipments", "warehouses", "products")]
    shortages = classify_inventory(*tables)
    per_name = {r.warehouse_name: r["count"] for r in shortages.groupBy("warehouse_name").count().collect()}
    for r in stock_status_pivot(shortages).collect():
        assert r.OUT_OF_STOCK + r.CRITICAL + r.LOW + r.ADEQUATE == per_name[r.warehouse_name]


lines = st.lists(
    st.tuples(st.sampled_from(["O1", "O2", "O3", None]), st.sampled_from(["2026-01-01", "TBD", None])),
    min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines, order=st.randoms())
def test_first_line_per_key_matches_python(spark, rows, order):
    numbers = list(range(1, len(rows) + 1))
    order.shuffle(numbers)
    feed = [(n, key, "C1", "P1", date, "Pending", "1") for n, (key, date) in zip(numbers, rows)]
    raw = spark.createDataFrame(feed, SCHEMAS["order_feed"])
    expected: dict = {}
    for line in feed:
        if line[1] not in expected or line[0] < expected[line[1]][0]:
            expected[line[1]] = line
    got = {r.order_id: r.line_no for r in CL.keep_first(raw, ("order_id",)).collect()}
    assert got == {k: v[0] for k, v in expected.items()}
    kept = {r.line_no for r in CL.clean_order_feed(raw).collect()}
    assert kept == {v[0] for v in expected.values() if v[4] == "2026-01-01"}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=200))
def test_roundings_match_python_and_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select(round_exact(F.col("v"), 1), round_exact(F.col("v"), 2),
                     round_scaled(F.col("v"), 2), round_scaled(F.col("v"), 3)).collect()
    for v, (e1, e2, s2, s3) in zip(values, rows):
        assert (e1, e2) == (round(v, 1) + 0.0, round(v, 2) + 0.0)
        assert (s2, s3) == (float(np.round(v, 2)) + 0.0, float(np.round(v, 3)) + 0.0)
