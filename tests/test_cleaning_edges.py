"""Feed cleaning rules on small made-up feed lines, and reports checked by brute force."""

from __future__ import annotations

import os
from datetime import datetime

import pandas as pd

from shelfwise.operators import cleaning as CL
from shelfwise.operators import quality as Q
from shelfwise.plans import feeds, integrity
from shelfwise.schemas import SCHEMAS
from shelfwise.sqltext import read_sql
from tests.conftest import duck_rows


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_feed"])


def test_order_cleaning_order_of_rules(spark):
    raw = _orders(spark, [
        (1, "O1", "C1", "P1", "TBD", "Delivered", "1"),            # first line has a bad date
        (2, "O1", "C1", "P1", "2026-01-01", "Delivered", "1"),     # good copy never comes back
        (3, "O2", "C1", "P1", "2026-01-02 10:00:00", " delivered ", "2"),
        (4, "O2", "C1", "P1", "2026-01-02", "Delivered", "2"),
        (5, None, "C1", "P1", "01/31/2026", "Pending", ""),
        (6, None, "C2", "P2", "2026-01-03", "Pending", "3.0"),
        (7, "O3", "C1", "P1", "2026-06-30T23:59:59", "Shipped", "1"),  # same day: kept
        (8, "O4", "C1", "P1", "2026-07-01", "Shipped", "1"),          # future: dropped
        (9, "O5", "C1", "P1", None, None, None),
    ])
    clean = {r.line_no: r for r in CL.clean_order_feed(raw).collect()}
    assert sorted(clean) == [3, 5, 7]
    assert clean[3].order_status == "Unknown"          # 'delivered' is not an allowed status
    assert clean[5].order_date == datetime(2026, 1, 31) and clean[5].quantity == ""
    rejects = {r.line_no: r.reason for r in Q.rejects("order_feed", raw).collect()}
    assert rejects == {1: "bad_date", 2: "duplicate", 4: "duplicate", 6: "duplicate",
                       8: "future_date", 9: "bad_date"}
    dups = {r.line_no: (r.copies, r.is_first) for r in CL.duplicate_lines(raw, ("order_id",)).collect()}
    assert dups == {1: (2, True), 2: (2, False), 3: (2, True), 4: (2, False),
                    5: (2, True), 6: (2, False)}


def test_stock_cleaning(spark):
    raw = spark.createDataFrame([
        (1, "P1", "W1", "12.7"), (2, "P1", "W1", "50"), (3, "P1 ", "W1", "-5"),
        (4, "P2", "W1", "abc"), (5, "P3", "W1", "30e1"), (6, "P4", "W1", None),
    ], SCHEMAS["stock_feed"])
    clean = {(r.product_id, r.warehouse_id): r.stock_quantity for r in CL.clean_stock_feed(raw).collect()}
    assert clean == {("P1", "W1"): 12, ("P1 ", "W1"): 0, ("P2", "W1"): 0, ("P3", "W1"): 300,
                     ("P4", "W1"): 0}
    assert [r.line_no for r in CL.non_integer_stock_rows(raw).collect()] == [1, 4, 6]
    assert [r.line_no for r in CL.negative_stock_rows(raw).collect()] == [3]


def test_shipment_cleaning(spark):
    raw = spark.createDataFrame([
        (1, "S1", "O1", "  Brightwing ", "In  Transit"), (2, "S1", "O1", "Brightwing", "Delivered"),
        (3, "S2", "O2", "\t", "Delivered "), (4, "S3", None, None, None),
    ], SCHEMAS["shipment_feed"])
    clean = {r.shipment_id: (r.carrier, r.status) for r in CL.clean_shipment_feed(raw).collect()}
    assert clean == {"S1": ("Brightwing", "Unknown"), "S2": ("Unknown", "Delivered"),
                     "S3": ("Unknown", "Unknown")}
    assert [r.line_no for r in CL.blank_carrier_rows(raw).collect()] == [3, 4]


def test_every_raw_line_is_clean_or_rejected(spark, odd_dir):
    for name in ("order_feed", "stock_feed", "shipment_feed"):
        raw = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        clean = {r.line_no for r in Q.clean_feed(name, raw).select("line_no").collect()}
        rejected = {r.line_no for r in Q.rejects(name, raw).select("line_no").collect()}
        every = {r.line_no for r in raw.select("line_no").collect()}
        assert not clean & rejected and clean | rejected == every


def _stripped(text):
    return None if text is None else text.strip()


def test_quality_report_by_brute_force(spark, odd_dir):
    got = {(r.feed, r.check, r.column): r.lines for r in feeds.feed_quality_report(spark, odd_dir).collect()}
    orders = pd.read_parquet(os.path.join(odd_dir, "order_feed.parquet"))
    status = orders["order_status"].map(_stripped)
    assert got[("order_feed", "rows", None)] == len(orders)
    assert got[("order_feed", "invalid_status", None)] == int(
        (~status.isin(["Pending", "Shipped", "Delivered", "Canceled"])).sum())
    assert got[("order_feed", "duplicate_key", None)] == int(
        orders.groupby(orders["order_id"].fillna("\0"))["line_no"].transform("size").gt(1).sum())
    ships = pd.read_parquet(os.path.join(odd_dir, "shipment_feed.parquet"))
    assert got[("shipment_feed", "blank_carrier", None)] == int(
        ships["carrier"].map(lambda s: s is None or s.strip() == "").sum())
    nulls = {(r[0], r[1]): r[2] for r in duck_rows(odd_dir, read_sql("operators/feed_null_profile.sql"))}
    for (feed, column), n in nulls.items():
        assert got[(feed, "null", column)] == n


def test_integrity_report_counts_each_check(spark, odd_dir):
    report = {(r.check, r.table_name, r.rule): r.violations
              for r in integrity.integrity_report(spark, odd_dir).collect()}
    required = duck_rows(odd_dir, read_sql("operators/required_value_violations.sql"))
    for source, column in {(s, c) for s, _, c in required}:
        assert report[("required", source, column)] == sum(
            1 for s, _, c in required if (s, c) == (source, column))
    assert report[("required", "products", "product_id")] == 0
    dates = duck_rows(odd_dir, read_sql("operators/date_order_violations.sql"))
    for rule in ("shipped_before_ordered", "estimated_before_shipped", "delivered_before_shipped"):
        assert report[("date_order", "shipments", rule)] == sum(1 for _, r in dates if r == rule)
    dups = duck_rows(odd_dir, read_sql("operators/duplicate_key_violations.sql"))
    assert report[("duplicate", "shipments", "tracking_number")] == sum(
        1 for t, rule, _, _ in dups if (t, rule) == ("shipments", "tracking_number"))
    assert len(report) == 74
