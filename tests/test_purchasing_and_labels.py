"""Supplier choice and purchase orders on hand-computed rows, and report labels against Python's own formatting."""

from __future__ import annotations

from decimal import Decimal

from shelfwise.operators import purchasing
from shelfwise.plans import insights, orders, restock

OFFERS = "offer_id long, product_id string, supplier_id string, unit_cost decimal(10,2), min_order_quantity long, lead_time_days long, fill_rate decimal(5,4)"


def test_best_offer_and_minimum_order(spark):
    # Made-up offers: b is cheap but half of it never arrives; c has two equal offers; d never delivers.
    offers = spark.createDataFrame([
        (1, "a", "S1", Decimal("10.00"), 50, 10, Decimal("1.0")), (2, "a", "S2", Decimal("6.00"), 1, 10, Decimal("0.5")),
        (4, "c", "S4", Decimal("2.00"), 5, None, None), (3, "c", "S3", Decimal("2.00"), 5, None, None),
        (5, "d", "S5", Decimal("1.00"), 1, 1, Decimal("0.0")), (6, "gone", "S6", Decimal("1.00"), 1, 1, Decimal("1.0")),
    ], OFFERS)
    products = spark.createDataFrame([(p,) for p in "abcd"], "product_id string")
    chosen = purchasing.select_suppliers(products, offers)
    assert {r.product_id: r.offer_id for r in chosen.collect()} == {"a": 1, "b": None, "c": 3, "d": 5}
    needs = spark.createDataFrame([("a", 20), ("a", 10), ("b", 7), ("c", 9), ("gone", 4)], "product_id string, recommended_restock_quantity long")
    placed = {r.product_id: tuple(r)[1:] for r in purchasing.purchase_orders(needs, chosen).collect()}
    assert placed == {
        "a": ("S1", 1, 30, 50, Decimal("500.00")), "b": (None, None, 7, None, None),
        "c": ("S3", 3, 9, 9, Decimal("18.00")), "gone": (None, None, 4, None, None)}


def test_orders_are_written_apart_for_each_supplier(spark, odd_dir, tmp_path):
    placed = orders.purchase_orders(spark, odd_dir, out_dir=str(tmp_path)).collect()
    needed = restock.recommendations(spark, odd_dir).agg({"recommended_restock_quantity": "sum"}).first()[0]
    assert sum(r.needed_units for r in placed) == needed
    written = spark.read.option("header", True).csv(f"{tmp_path}/orders_by_supplier").collect()
    assert {(r.product_id, r.supplier) for r in written} == {(r.product_id, r.supplier_id) for r in placed if r.supplier_id}
    assert all(r.supplier == r.supplier_id for r in written)


def test_insight_labels(spark, odd_dir):
    expected = set()
    for r in insights.carrier_performance(spark, odd_dir).collect():
        expected.add(("carrier", r.carrier_id, r.service_level,
                      f"{r.avg_delivery_days:.1f} days avg, {r.on_time_percentage:.1f}% on-time, {r.total_shipments} shipments"))
    for r in insights.carrier_summary(spark, odd_dir).collect():
        expected.add(("carrier total", r.carrier_id, None,
                      f"{r.avg_delivery_days:.1f} days, {r.on_time_percentage:.1f}% on-time, {r.total_shipments} total shipments"))
    for r in insights.top_selling_products(spark, odd_dir).collect():
        expected |= {("product", r.product_id, "units", f"{r.total_units_sold:,}"), ("product", r.product_id, "revenue", f"${r.total_revenue:,.2f}"),
                     ("product", r.product_id, "customers", str(r.unique_customers))}
    for r in insights.shortage_listing(spark, odd_dir).collect():
        expected.add(("shortage", r.warehouse_id, r.product_id, f"{r.stock_status.replace('_', ' ')}: {r.product_name} ({r.available_stock} units)"))
    found = [tuple(r) for r in insights.insight_display_labels(spark, odd_dir).collect()]
    assert set(found) == expected and len(found) == len(expected)
