"""Restock and shortage rules on small hand-computed inputs."""

from __future__ import annotations

from datetime import date, datetime

from shelfwise.operators import restock as R
from shelfwise.operators.demand import sales_velocity
from shelfwise.operators.replay import replay_dates, restock_replay
from shelfwise.operators.shortages import classify_inventory, inventory_shortages
from shelfwise.schemas import SCHEMAS

TS = datetime(2026, 6, 1, 12, 0, 0)


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["order_book"])


def _shipments(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shipments"])


def _snapshot(spark, rows):
    return spark.createDataFrame([(*r, TS) for r in rows], SCHEMAS["stock_snapshot"])


def _ship(sid, oid, wh, ship, actual=None):
    return (sid, oid, wh, "C1", "Standard", "Delivered", ship, ship, actual, f"T{sid}")


def test_policy_defaults_and_split_shipments(spark):
    orders = _orders(spark, [
        # two shipments from W1: the order's 6 units count twice there
        ("O1", "C1", "P1", date(2026, 6, 20), "Delivered", 6),
        # cutoff is inclusive (2026-05-31) and later dates count
        ("O2", "C1", "P1", date(2026, 5, 31), "Shipped", 3),
        ("O3", "C1", "P1", date(2026, 7, 5), "Shipped", 3),
        # outside the window, or not fulfilled
        ("O4", "C1", "P1", date(2026, 5, 30), "Shipped", 100),
        ("O5", "C1", "P1", date(2026, 6, 20), "Pending", 100),
        ("O6", "C1", "P1", date(2026, 6, 20), "shipped", 100),
    ])
    shipments = _shipments(spark, [
        _ship("S1", "O1", "W1", date(2026, 6, 20), date(2026, 6, 24)),
        _ship("S2", "O1", "W1", date(2026, 6, 21), date(2026, 6, 23)),
        _ship("S3", "O2", "W1", date(2026, 6, 1)),
        _ship("S4", "O3", "W1", date(2026, 7, 5)),
        _ship("S5", "O4", "W1", date(2026, 5, 30)),
        _ship("S6", "O5", "W1", date(2026, 6, 20)),
        _ship("S7", "O6", "W1", date(2026, 6, 20)),
        # W2: deliveries on the ship date average exactly 0 days
        _ship("S8", "O9", "W2", date(2026, 1, 1), date(2026, 1, 1)),
    ])
    velocity = {(r.product_id, r.warehouse_id): r.total_sold
                for r in sales_velocity(orders, shipments).collect()}
    assert velocity == {("P1", "W1"): 6 + 6 + 3 + 3}

    times = {r.warehouse_id: r.avg_shipment_time_days
             for r in R.warehouse_shipment_time(shipments).collect()}
    assert times == {"W1": 3.0, "W2": 5.0}

    snapshot = _snapshot(spark, [
        ("P1", "W1", 10, 2),    # v = 0.6, t = 3: reorder 6.0 < 8, not recommended
        ("P1", "W2", 0, 0),     # no sales: v = 0.1, t = 5 -> reorder 1.2
        ("P2", "W3", -4, 0),    # unknown warehouse: t = 5; urgency above 100
        ("P3", "W2", 1, 0),     # 1 <= 1.2: recommended
    ])
    recs = {(r.product_id, r.warehouse_id): r for r in
            R.restock_recommendations(snapshot, orders, shipments).collect()}
    assert set(recs) == {("P1", "W2"), ("P2", "W3"), ("P3", "W2")}
    zero = recs[("P1", "W2")]
    assert (zero.sales_velocity_per_day, zero.avg_shipment_time_days) == (0.1, 5.0)
    assert (zero.reorder_point, zero.safety_stock, zero.target_stock) == (1.2, 1.4, 4.4)
    assert zero.recommended_restock_quantity == 4 and zero.urgency_score == 100.0
    assert recs[("P2", "W3")].recommended_restock_quantity == 8
    assert recs[("P2", "W3")].urgency_score == round((1.2 + 4) / 1.2 * 100, 1)
    assert recs[("P3", "W2")].recommended_restock_quantity == 3


def test_zero_reorder_point_gives_null_urgency_sorted_last(spark):
    orders = _orders(spark, [("O1", "C1", "P1", date(2026, 6, 20), "Delivered", 0)])
    shipments = _shipments(spark, [_ship("S1", "O1", "W1", date(2026, 6, 20))])
    snapshot = _snapshot(spark, [("P1", "W1", 0, 0), ("P2", "W1", 0, 0), ("P0", "W1", 0, 0)])
    recs = R.sort_by_urgency(R.restock_recommendations(snapshot, orders, shipments)).collect()
    assert [(r.product_id, r.urgency_score) for r in recs] == [
        ("P0", 100.0), ("P2", 100.0), ("P1", None)]
    assert all(r.recommended_restock_quantity >= 1 for r in recs)
    top = R.top_restocks(R.restock_recommendations(snapshot, orders, shipments), 2).collect()
    assert [(r.priority, r.product_id) for r in top] == [(1, "P0"), (2, "P2")]


def test_shortage_classes(spark):
    orders = _orders(spark, [("O1", "C1", "P1", date(2026, 6, 20), "Delivered", 30),
                             ("O2", "C1", "P4", date(2026, 6, 20), "Delivered", 0)])
    shipments = _shipments(spark, [_ship("S1", "O1", "W1", date(2026, 6, 20)),
                                   _ship("S2", "O2", "W1", date(2026, 6, 20))])
    warehouses = spark.createDataFrame([("W1", "North", "Here", 10)], SCHEMAS["warehouses"])
    products = spark.createDataFrame([], SCHEMAS["products"])
    snapshot = _snapshot(spark, [
        ("P1", "W1", 0, 0),      # OUT_OF_STOCK
        ("P2", "W1", 0, 1),      # negative, no demand: CRITICAL (-1 / 0.1)
        ("P3", "W1", 1, 0),      # 1 / 0.1 = 10 days: LOW
        ("P4", "W1", 5, 0),      # demand 0 with stock: ADEQUATE, 999 days
        ("P5", "W9", 0, 0),      # unknown warehouse: left out
    ])
    rows = inventory_shortages(classify_inventory(snapshot, orders, shipments, warehouses,
                                                  products)).collect()
    got = [(r.product_id, r.stock_status, r.days_of_stock, r.daily_demand_rate,
            r.demand_last_30days) for r in rows]
    assert got == [
        ("P1", "OUT_OF_STOCK", 0.0, 1.0, 30),
        ("P2", "CRITICAL", -10.0, 0.1, 0),
        ("P3", "LOW", 10.0, 0.1, 0),
        ("P4", "ADEQUATE", 999.0, 0.0, 0),
    ]


def test_replay_counts_only_what_was_known(spark):
    assert replay_dates("2026-06-30", 13)[-1] == date(2026, 4, 7)
    orders = _orders(spark, [
        ("O1", "C1", "P1", date(2026, 6, 25), "Delivered", 9),
        ("O2", "C1", "P1", date(2026, 6, 10), "Delivered", 3),
    ])
    shipments = _shipments(spark, [
        _ship("S1", "O1", "W1", date(2026, 6, 25), date(2026, 6, 29)),
        _ship("S2", "O2", "W1", date(2026, 6, 10), date(2026, 6, 12)),
    ])
    snapshot = _snapshot(spark, [("P1", "W1", 0, 0)])
    rows = {r.as_of: r for r in restock_replay(snapshot, orders, shipments, weeks=3).collect()}
    assert rows[date(2026, 6, 30)].sales_velocity_per_day == 0.4
    assert rows[date(2026, 6, 30)].avg_shipment_time_days == 3.0
    assert rows[date(2026, 6, 23)].sales_velocity_per_day == 0.1
    assert rows[date(2026, 6, 23)].avg_shipment_time_days == 2.0
    assert rows[date(2026, 6, 16)].avg_shipment_time_days == 2.0


def test_carrier_options_fallback_and_buffer(spark):
    from shelfwise.operators.carriers import carrier_options
    carriers = spark.createDataFrame(
        [("C1", "Standard", 5), ("C1", "Standard", 5), ("C2", "Standard", 4), ("C2", "Express", 2)],
        SCHEMAS["carriers"])
    shipments = spark.createDataFrame([
        _ship("S1", "O1", "W1", date(2026, 6, 1)),
        ("S2", "O2", "W1", "C9", "Freight", "In Transit", date(2026, 6, 1), date(2026, 6, 9), None, "T2"),
    ], SCHEMAS["shipments"])
    got = sorted((r.shipment_id, r.option_carrier_id, r.promised_days, r.promised_delivery)
                 for r in carrier_options(shipments, carriers, buffer_days=1).collect())
    assert got == [("S1", "C1", 6, date(2026, 6, 7)), ("S1", "C2", 5, date(2026, 6, 6)),
                   ("S2", None, 4, date(2026, 6, 5))]
