"""Pending orders against a plain loop, and restock alerts of updates that arrive out of order."""

from __future__ import annotations

import random
from datetime import date, datetime

from shelfwise.operators.allocation import allocate_pending
from shelfwise.schemas import SCHEMAS
from shelfwise.streaming.alert_stream import RestockAlertStream
from tests.conftest import spark_rows

TS = datetime(2026, 6, 1)


def _shipment(order_id):
    return ("S" + order_id, order_id, "W1", "C1", "Standard", "Delayed", date(2026, 6, 1), date(2026, 6, 2), None, "T")


def test_pending_orders_match_a_plain_loop(spark):
    draw = random.Random(5)
    stock = [(f"P{p}", f"W{w}", draw.randint(0, 40), draw.randint(0, 5), TS) for p in range(4) for w in range(5)]
    orders = [(f"O{k:03}", "C", f"P{draw.randint(0, 4)}", date(2026, 6, draw.randint(1, 9)),
               draw.choice(["Pending", "Pending", "Pending", "Shipped"]), draw.randint(-1, 25)) for k in range(300)]
    orders += [("O900", "C", None, date(2026, 6, 1), "Pending", 1), ("O901", "C", "P1", None, "Pending", None)]
    shipped = {f"O{k:03}" for k in range(0, 300, 7)}
    left = {(p, w): s - r for p, w, s, r, _ in stock}
    expected = set()
    for order_id, _, product, day, status, quantity in sorted(orders, key=lambda o: (o[3] or date.min, o[0])):
        if status != "Pending" or order_id in shipped:
            continue
        choices = sorted((-units, w) for (p, w), units in left.items() if p == product)
        chosen = choices[0][1] if choices and quantity is not None and 1 <= quantity <= -choices[0][0] else None
        if chosen:
            left[product, chosen] -= quantity
        expected.add((order_id, product, quantity, chosen))
    got = spark_rows(allocate_pending(
        spark.createDataFrame(orders, SCHEMAS["order_book"]),
        spark.createDataFrame([_shipment(o) for o in sorted(shipped)], SCHEMAS["shipments"]),
        spark.createDataFrame(stock + stock[:3], SCHEMAS["stock_snapshot"])))
    assert len(got) == len(expected) and set(got) == expected
    assert len({w for *_, w in expected}) > 3


def test_late_updates_lead_to_the_same_alerts(spark, tmp_path):
    velocity = spark.createDataFrame([("P1", "W1", 1.0)], "product_id string, warehouse_id string, sales_velocity_per_day double")
    times = spark.createDataFrame([("W1", 3.0)], "warehouse_id string, avg_shipment_time_days double")
    snapshot = spark.createDataFrame([("P1", "W1", 50, 0, TS)], SCHEMAS["stock_snapshot"])

    def update(seq, stock, product="P1"):
        return seq, product, "W1", stock, 0, TS

    # The reorder point of P1 is 10, that of P2, which has no sales and no stock, is 1.
    arrivals = [[update(4, 8), update(2, 9), update(2, 9)], [update(3, 20)], [update(1, 10), update(5, 7), update(2, 9)],
                [update(6, 1, "P2"), update(7, 0, "P2")]]
    after_each = [{2}, {2, 4}, {1, 4}, {1, 4, 6}]
    for rows, expected in zip(arrivals, after_each):
        spark.createDataFrame(rows, SCHEMAS["stock_updates"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))
        stream = RestockAlertStream(spark, str(tmp_path / "state"), snapshot, velocity, times)
        stream.start(str(tmp_path / "source")).awaitTermination()
        assert {r.update_seq for r in stream.alerts().collect()} == expected
    assert (1, "P1", "W1", 10, 10.0) in spark_rows(stream.alerts())
