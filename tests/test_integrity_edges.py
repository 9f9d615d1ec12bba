"""Integrity rules on small made-up rows."""

from __future__ import annotations

from datetime import date

from shelfwise.operators import integrity as K
from shelfwise.plans.integrity import integrity_report
from shelfwise.schemas import SCHEMAS
from shelfwise.sources import tables
from tests.conftest import same_rows, spark_rows

D = date(2026, 6, 1)


def _ship(sid, oid, status, ship=D, estimated=D, actual=None, level="Standard"):
    return (sid, oid, "W1", "C1", level, status, ship, estimated, actual, f"T{sid}")


def test_shipment_status_overrides_order_status(spark):
    orders = spark.createDataFrame([
        ("O1", "C1", "P1", D, "Canceled", 1),   # delivered shipments win, even over Canceled
        ("O2", "C1", "P1", D, "Delivered", 1),  # one shipment still in transit: Shipped
        ("O3", "C1", "P1", D, "Pending", 1),    # no shipment: unchanged
    ], SCHEMAS["order_book"])
    shipments = spark.createDataFrame([
        _ship("S1", "O1", "Delivered"), _ship("S2", "O1", "Delivered"),
        _ship("S3", "O2", "Delivered"), _ship("S4", "O2", "In Transit"),
    ], SCHEMAS["shipments"])
    got = {r.order_id: (r.aligned_status, r.changed) for r in K.align_order_status(orders, shipments).collect()}
    assert got == {"O1": ("Delivered", True), "O2": ("Shipped", True), "O3": ("Pending", False)}


def test_date_rules(spark):
    orders = spark.createDataFrame([("O1", "C1", "P1", date(2026, 6, 2), "Shipped", 1)],
                                   SCHEMAS["order_book"])
    shipments = spark.createDataFrame([
        _ship("S1", "O1", "Delivered", ship=D, estimated=date(2026, 5, 30), actual=date(2026, 5, 31)),
        _ship("S2", "O1", "In Transit", ship=date(2026, 6, 2), estimated=date(2026, 6, 2)),  # same day, no actual
        _ship("S3", "O9", "Delivered", ship=D, estimated=D, actual=D),  # unknown order: order rule not checked
    ], SCHEMAS["shipments"])
    got = sorted(tuple(r) for r in K.date_order_violations(shipments, orders).collect())
    assert got == [("S1", "delivered_before_shipped"), ("S1", "estimated_before_shipped"),
                   ("S1", "shipped_before_ordered")]
    counts = {r.rule: r.violations for r in K.date_order_counts(shipments, orders).collect()}
    assert counts == {"shipped_before_ordered": 1, "estimated_before_shipped": 1,
                      "delivered_before_shipped": 1}


def test_enum_and_keys_are_exact(spark):
    carriers = spark.createDataFrame(
        [("C1", "Economy", 8), ("C1", "Economy", 8), ("C2", "standard", 5), ("C3", "Express", 2)],
        SCHEMAS["carriers"])
    bad = sorted((r.row_ref, r.value) for r in K.enum_violations(
        "carriers", carriers, "service_level", ("Standard", "Express", "Overnight")).collect())
    assert bad == [("C1|Economy", "Economy"), ("C2|standard", "standard")]
    # made-up shoppers: the same address in two cases is two different values
    shoppers = spark.createDataFrame([
        ("U1", "Ann", "ann@mail.example", D), ("U2", "Bo", "ANN@mail.example", D),
        ("U3", "Cy", "cy@mail.example", D), ("U4", "Di", "cy@mail.example", D),
    ], SCHEMAS["shoppers"])
    dups = [(r.value, r.occurrences) for r in K.duplicate_key_violations("shoppers", shoppers, ("email",)).collect()]
    assert dups == [("cy@mail.example", 2)]


def test_reconciliation_labels(spark):
    from shelfwise.operators.reconcile import (
        order_shipment_pairs, reconciliation_summary, status_match_counts, unshipped_orders,
    )
    orders = spark.createDataFrame([
        (1, "O1", "C1", "P1", None, "Delivered", "1"), (2, None, "C1", "P1", None, "Unknown", "1"),
    ], "line_no long, order_id string, customer_id string, product_id string, "
       "order_date timestamp_ntz, order_status string, quantity string")
    shipments = spark.createDataFrame([(5, "S1", "O1", "C1", "Delivered"), (6, "S2", None, "C1", "Unknown")],
                                      "line_no long, shipment_id string, order_id string, carrier string, status string")
    pairs = order_shipment_pairs(orders, shipments)
    # a NULL order id never joins, not even to a shipment with a NULL order id
    assert sorted(tuple(r) for r in reconciliation_summary(pairs).collect()) == [
        ("Match", 1), ("Mismatch", 1), ("No Shipment", 1)]
    assert [r.line_no for r in unshipped_orders(orders, shipments).collect()] == [2]
    only_matches = order_shipment_pairs(orders.filter("line_no = 1"), shipments)
    assert sorted(tuple(r) for r in reconciliation_summary(only_matches).collect()) == [
        ("Match", 1), ("No Shipment", 0)]
    assert [tuple(r) for r in status_match_counts(only_matches).collect()] == [("Match", 1)]


def test_the_report_is_the_same_when_no_parent_is_small(spark, odd_dir, monkeypatch):
    in_one_scan = spark_rows(integrity_report(spark, odd_dir))
    monkeypatch.setattr(K, "PARENT_KEY_ROWS", 0)
    assert same_rows(spark_rows(integrity_report(spark, odd_dir)), in_one_scan)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_keys_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    # made-up shoppers: two of them have the same address
    shoppers = spark.createDataFrame([(f"U{k}", "Ann", f"a{max(k, 1)}@mail.example", D) for k in range(95)], SCHEMAS["shoppers"])
    found = K.duplicate_key_violations("shoppers", shoppers, ("email",))
    assert spark_rows(found) == [("shoppers", "email", "a1@mail.example", 2)]
    assert "hashpartitioning(email" in _plan(found) and ", 10), REPARTITION_BY_NUM" in _plan(found)


def test_keys_of_large_parents_are_shared_by_more_tasks_and_not_sorted(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    products = spark.createDataFrame([(f"P{k}", "Pen", "Office", None) for k in range(95)], SCHEMAS["products"])
    orders = spark.createDataFrame([(f"O{k}", "U1", f"P{k}" if k else None, D, "Pending", 1) for k in range(97)], SCHEMAS["order_book"])
    found = K.orphan_references("order_book", orders, "product_id", "products", products, "product_id", False)
    assert sorted(spark_rows(found)) == [("order_book", "product_id", f"O{k}", f"P{k}") for k in (95, 96)]
    assert _plan(found).count(", 10), REPARTITION_BY_NUM") >= 2 and "SortMergeJoin" not in _plan(found)
