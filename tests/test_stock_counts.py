"""Stock periods, count reconciliation, transfers and order rules on rows with answers worked out by hand."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from datetime import date, datetime

from pyspark.sql import functions as F

from shelfwise.operators import stock_counts as C
from shelfwise.operators.cleaning import clean_order_feed
from shelfwise.plans import orders, restock
from shelfwise.schemas import SCHEMAS
from shelfwise.sources.tables import read_table
from tests.conftest import spark_rows

day = lambda d, hour=9: datetime(2026, 6, d, hour)


def test_periods_end_at_the_next_count_with_stock(spark):
    counts = [(1, day(1), 5, 0), (2, day(3), 0, 0), (3, day(6), 2, 2), (4, day(10), 4, 0),
              (6, day(12), -1, 0), (5, day(12), 9, 0), (7, day(28), 3, 3)]  # of two counts at once, the higher id stands
    history = spark.createDataFrame([(n, "P", "W", stock, reserved, at) for n, at, stock, reserved in counts], SCHEMAS["stock_history"])
    daily = spark.createDataFrame([(date(2026, 5, 4), "P", "W", 60), (date(2026, 6, 3), "P", "W", 30), (date(2026, 6, 4), "P", "W", 999)],
                                  "order_date date, product_id string, warehouse_id string, quantity long")
    found = sorted(tuple(r)[2:] for r in C.stock_out_periods(history, daily).collect())
    assert found == [(day(3), day(10), 7, 7 * 3.0), (day(12), None, 18, 18 * (1029 / 30.0))]


def plain_plan(needs: list[tuple]) -> dict[tuple, int]:
    """Receivers in turn take from givers in turn."""
    moved: dict[tuple, int] = defaultdict(int)
    order = lambda gives: sorted((r for r in needs if r[3] == gives), key=lambda r: (r[0], -r[4] if r[4] is not None else float("inf"), r[1]))
    left = {(p, w): units for p, w, units, _, _ in order(True)}
    for product, to, need, _, _ in order(False):
        for giver in left:
            units = min(need, left[giver]) if giver[0] == product else 0
            if units:
                moved[product, giver[1], to] += units
                left[giver] -= units
                need -= units
    return dict(moved)


def test_transfers_serve_the_most_urgent_first(spark, small_dir, odd_dir):
    assert C.transfer_plan(spark.createDataFrame(
        [("P", "A", 5, True, 5.0), ("P", "B", 9, True, 9.0), ("P", "C", 10, False, None), ("P", "D", 3, False, 50.0)],
        "product_id string, warehouse_id string, units long, gives boolean, priority double")).count() == 3
    for base in (small_dir, odd_dir):
        out = tempfile.mkdtemp(prefix="transfers-")
        found = {(r.product_id, r.from_warehouse_id, r.to_warehouse_id): r.units for r in restock.stock_transfer_plan(spark, base, out_dir=f"{out}/x").collect()}
        needs = spark_rows(spark.read.parquet(f"{out}/x/needs").select("product_id", "warehouse_id", "units", "gives", "priority"))
        assert found and found == plain_plan(needs)
        receivers = {(p, w): units for p, w, units, gives, _ in needs if not gives}
        assert receivers == {(r[0], r[1]): r[2] for r in spark_rows(restock.restock_core(spark, base))}


def test_rejected_orders_name_every_broken_rule(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="model-"), "run")
    accepted = orders.orders_from_feeds(spark, odd_dir, out_dir=out)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert accepted.count() + rejected.count() == clean_order_feed(read_table(spark, odd_dir, "order_feed")).count()
    assert rejected.filter(F.size("broken_rules") == 0).isEmpty()
    for r in rejected.filter(F.size("broken_rules") > 1).limit(50).collect():
        assert ("quantity not a whole number" in r.broken_rules) == (r.quantity is None)
        assert ("status unknown" in r.broken_rules) == (r.order_status == "Unknown")
        assert ("order_id missing" in r.broken_rules) == (r.order_id is None)
