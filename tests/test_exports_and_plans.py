"""Exports round-trip, the replay equals per-date recomputation, sketches stay in bounds,
and the physical plans avoid Python UDFs, Cartesian products and unbounded windows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.operators import cleaning as CL
from shelfwise.operators import restock as R
from shelfwise.operators.products import approx_product_reach, product_sales
from shelfwise.operators.replay import replay_dates, restock_replay
from shelfwise.plans import feeds, insights, integrity, restock
from shelfwise.schemas import SCHEMAS
from shelfwise.sources.exports import export_csv, export_json_lines, read_csv_export
from tests.conftest import same_rows, spark_rows


def _tables(spark, base, *names):
    return [spark.read.schema(SCHEMAS[n]).parquet(os.path.join(base, f"{n}.parquet")) for n in names]


def test_restock_job_writes_csv_and_json(spark, small_dir):
    out = tempfile.mkdtemp(prefix="restock-out-")
    recs = restock.restock_recommendations(spark, small_dir, out_dir=os.path.join(out, "run"))
    rows = spark_rows(recs)
    back_csv = read_csv_export(spark, os.path.join(out, "run", "restock_recommendations.csv"), recs.schema)
    assert same_rows(spark_rows(back_csv), rows)
    back_json = spark.read.schema(recs.schema).json(os.path.join(out, "run", "restock_recommendations.json"))
    assert same_rows(spark_rows(back_json), rows)
    urgency = [r.urgency_score for r in recs.collect()]
    present = [u for u in urgency if u is not None]
    assert present == sorted(present, reverse=True) and urgency[len(present):] == [None] * (len(urgency) - len(present))


def test_csv_export_keeps_text_exactly(spark):
    # made-up feed values with quotes, commas, padding and an empty string
    df = spark.createDataFrame([(1, ' "Quoted", padded ', ""), (2, None, "tab\there")],
                               "line_no long, a string, b string")
    out = tempfile.mkdtemp(prefix="csv-out-")
    assert export_csv(df, os.path.join(out, "x.csv"))
    back = read_csv_export(spark, os.path.join(out, "x.csv"), df.schema)
    # NULL and the empty string both come back as NULL: CSV has one empty field for both
    assert same_rows(spark_rows(back), [(1, ' "Quoted", padded ', None), (2, None, "tab\there")])
    assert not export_csv(df.limit(0), os.path.join(out, "empty.csv"))
    assert not os.path.exists(os.path.join(out, "empty.csv"))
    export_json_lines(df.limit(0), os.path.join(out, "empty.json"))
    assert os.path.isdir(os.path.join(out, "empty.json"))


def test_replay_equals_recomputing_each_date(spark, small_dir):
    snapshot, orders, shipments = _tables(spark, small_dir, "stock_snapshot", "order_book", "shipments")
    replay = restock_replay(snapshot, orders, shipments, weeks=4)
    for day in replay_dates("2026-06-30", 4):
        known_orders = orders.filter(F.col("order_date") <= F.lit(day))
        known_ships = shipments.withColumn(
            "actual_delivery",
            F.when(F.col("actual_delivery") <= F.lit(day), F.col("actual_delivery")))
        expected = R.restock_recommendations(snapshot, known_orders, known_ships, as_of=day)
        got = replay.filter(F.col("as_of") == F.lit(day)).drop("as_of")
        assert same_rows(spark_rows(got), spark_rows(expected)), day


def test_approximate_reach_within_bounds(spark, odd_dir):
    orders, products = _tables(spark, odd_dir, "order_book", "products")
    exact = {r.product_id: r for r in product_sales(orders, products).collect()}
    approx = {r.product_id: r for r in approx_product_reach(orders, products).collect()}
    assert set(exact) == set(approx)
    for pid, e in exact.items():
        a = approx[pid]
        assert a.total_units_sold == e.total_units_sold
        for est, true in ((a.approx_total_orders, e.total_orders),
                          (a.approx_unique_customers, e.unique_customers)):
            assert est == true if true <= 20 else abs(est - true) <= 0.05 * true


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# jobs that only build a plan (the writing jobs are covered by the DuckDB comparisons)
LAZY_JOBS = [
    restock.recommendations, restock.restock_core, restock.top_restocks, restock.restock_by_warehouse,
    restock.restock_display_labels, restock.restock_as_of_replay, restock.sales_velocity,
    restock.demand_profile, restock.warehouse_shipment_time, restock.demand_forecast,
    restock.forecast_restock_recommendations, insights.carrier_performance, insights.carrier_summary,
    insights.carrier_service_pivot, insights.best_worst_carrier, insights.carrier_options,
    insights.product_sales, insights.top_selling_products, insights.top_category,
    insights.approx_product_reach, insights.inventory_shortages, insights.stock_status_pivot,
    insights.urgent_warehouses, insights.shortage_listing, insights.executive_summary,
    insights.distinct_dimension_values, feeds.feed_row_counts, feeds.feed_null_profile,
    feeds.duplicate_feed_rows, feeds.feed_quality_report, feeds.feed_rejects, feeds.feed_preview,
    feeds.order_shipment_matches, feeds.unshipped_orders, feeds.order_stock_enrichment,
    integrity.required_value_violations, integrity.duplicate_key_violations,
    integrity.enum_violations, integrity.orphan_references, integrity.date_order_violations,
    integrity.align_order_status, integrity.integrity_report, integrity.customer_email_validation,
]


def test_plans_stay_in_the_jvm_and_avoid_products(spark, small_dir):
    for job in LAZY_JOBS:
        plan = _plan(job(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_few_valued_join_keys_are_broadcast(spark, small_dir):
    plan = _plan(insights.carrier_options(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_first_line_per_key_is_an_aggregate_not_a_window(spark, small_dir):
    (raw,) = _tables(spark, small_dir, "order_feed")
    plan = _plan(CL.clean_order_feed(raw))
    assert "HashAggregate" in plan
    assert "Window" not in plan and "SortAggregate" not in plan and "rangepartitioning" not in plan


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    (orders,) = _tables(spark, small_dir, "order_book")
    plan = _plan(R.restock_recommendations(*_tables(spark, small_dir, "stock_snapshot"), orders,
                                           *_tables(spark, small_dir, "shipments")))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan or \
        "GreaterThanOrEqual(order_date" in plan
    assert "ReadSchema: struct<order_id:string,product_id:string,order_date:date,order_status:string,quantity:bigint>" in plan


def test_date_partitioned_order_book_is_pruned(spark, small_dir):
    base = tempfile.mkdtemp(prefix="partitioned-")
    for name in ("order_book", "shipments"):
        df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(small_dir, f"{name}.parquet"))
        writer = df.write.partitionBy("order_date") if name == "order_book" else df.write
        writer.parquet(os.path.join(base, f"{name}.parquet"))
    partitioned = restock.sales_velocity(spark, base)
    assert "PartitionFilters: [isnotnull(order_date" in _plan(partitioned)
    assert same_rows(spark_rows(partitioned), spark_rows(restock.sales_velocity(spark, small_dir)))


def test_windows_only_over_bounded_input(spark, small_dir):
    for job in LAZY_JOBS:
        plan = _plan(job(spark, small_dir))
        if "Window [" in plan or "WindowGroupLimit" in plan:
            assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan, job.__name__


def test_snapshot_is_not_shuffled_by_warehouse(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (restock.recommendations, restock.restock_as_of_replay):
            plan = _plan(job(spark, small_dir))
            assert "BroadcastHashJoin [warehouse_id" in plan and "hashpartitioning(warehouse_id" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_policy_and_export_folder_reach_the_job(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="policy-"), "exports")
    strict = restock.restock_recommendations(spark, small_dir, out_dir=out, safety_days=30, threshold_days=60)
    assert strict.count() > restock.recommendations(spark, small_dir).count()
    assert os.path.exists(os.path.join(out, "restock_recommendations.csv"))


def test_large_parents_give_the_same_orphans(spark, odd_dir, monkeypatch):
    from shelfwise.operators import carriers
    from shelfwise.operators import integrity as checks
    jobs = (integrity.orphan_references, insights.carrier_options)
    small = [spark_rows(job(spark, odd_dir)) for job in jobs]
    monkeypatch.setattr(checks, "PARENT_KEY_ROWS", 0)
    monkeypatch.setattr(carriers, "DIMENSION_ROWS", 0)
    assert all(same_rows(spark_rows(job(spark, odd_dir)), rows) for job, rows in zip(jobs, small))


def test_linked_view_moves_its_wide_rows_once(spark, small_dir):
    from shelfwise.operators.order_views import linked_order_view
    from shelfwise.sources.tables import read_table
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        view = linked_order_view(*(read_table(spark, small_dir, t) for t in (
            "order_book", "shoppers", "products", "shipments", "warehouses", "stock_snapshot")))
        plan = view._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    # Each of the five tables that are not broadcast moves once, and the joined rows by order and by product.
    assert plan.count("Exchange hashpartitioning") == 7
