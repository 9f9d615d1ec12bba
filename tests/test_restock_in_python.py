"""The flagship restock recommendations against a plain pandas implementation of the policy."""

from __future__ import annotations

import math
import os
from datetime import date, timedelta

import pandas as pd

from shelfwise.operators.restock import restock_recommendations


def test_restock_matches_pandas(spark, odd_dir):
    orders = pd.read_parquet(os.path.join(odd_dir, "order_book.parquet"))
    shipments = pd.read_parquet(os.path.join(odd_dir, "shipments.parquet"))
    snapshot = pd.read_parquet(os.path.join(odd_dir, "stock_snapshot.parquet"))
    cutoff = date(2026, 6, 30) - timedelta(days=30)
    recent = orders[orders.order_status.isin(["Shipped", "Delivered"])
                    & (pd.to_datetime(orders.order_date).dt.date >= cutoff)]
    pairs = recent.merge(shipments[["order_id", "warehouse_id"]], on="order_id")
    velocity = (pairs.groupby(["product_id", "warehouse_id"])["quantity"].sum() / 30).to_dict()
    delivered = shipments[shipments.actual_delivery.notna()]
    days = (pd.to_datetime(delivered.actual_delivery) - pd.to_datetime(delivered.ship_date)).dt.days
    times = days.groupby(delivered.warehouse_id).mean().to_dict()
    expected = set()
    for row in snapshot.itertuples():
        a = int(row.stock_quantity - row.reserved_quantity)
        v = velocity.get((row.product_id, row.warehouse_id), 0.1)
        t = times.get(row.warehouse_id) or 5.0
        safety = v * 14
        reorder = v * (t + 7)
        target = safety + v * 30
        if a > reorder:
            continue
        urgency = round((reorder - a) / reorder * 100, 1) if reorder else None
        expected.add((row.product_id, row.warehouse_id, max(1, int(target - a)), a, round(v, 2),
                      round(t, 1), round(reorder, 1), round(safety, 1), round(target, 1), urgency))
    tables = [spark.read.parquet(os.path.join(odd_dir, f"{n}.parquet"))
              for n in ("stock_snapshot", "order_book", "shipments")]
    got = {tuple(r) for r in restock_recommendations(*tables).collect()}
    assert got == expected
    assert not any(isinstance(x, float) and math.isnan(x) for row in got for x in row)
