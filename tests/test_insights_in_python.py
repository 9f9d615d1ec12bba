"""Shortage, carrier and product analytics against plain pandas implementations, on the odd tables."""

from __future__ import annotations

import os
from datetime import date, timedelta

import numpy as np
import pandas as pd

from shelfwise.operators.carriers import carrier_performance
from shelfwise.operators.products import product_sales
from shelfwise.operators.shortages import SHORTAGE_COLUMNS, classify_inventory


def _pd(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _spark(spark, base, *names):
    return [spark.read.parquet(os.path.join(base, f"{n}.parquet")) for n in names]


def test_shortages_match_pandas(spark, odd_dir):
    orders, shipments = _pd(odd_dir, "order_book"), _pd(odd_dir, "shipments")
    snapshot, warehouses, products = (_pd(odd_dir, n) for n in ("stock_snapshot", "warehouses", "products"))
    recent = orders[orders.order_status.isin(["Shipped", "Delivered"])
                    & (pd.to_datetime(orders.order_date).dt.date >= date(2026, 5, 31))]
    demand = recent.merge(shipments[["order_id", "warehouse_id"]], on="order_id").groupby(
        ["product_id", "warehouse_id"])["quantity"].sum().to_dict()
    sites = warehouses.set_index("warehouse_id")
    catalog = products.set_index("product_id")
    expected = set()
    for row in snapshot.itertuples():
        if row.warehouse_id not in sites.index:
            continue
        a = int(row.stock_quantity - row.reserved_quantity)
        total = demand.get((row.product_id, row.warehouse_id))
        r = total / 30 if total is not None else 0.1
        days = 0 if a == 0 else (a / r if r > 0 else 999)
        cover = a / r if r else None
        status = ("OUT_OF_STOCK" if a == 0 else "CRITICAL" if cover is not None and cover < 7
                  else "LOW" if cover is not None and cover < 14 else "ADEQUATE")
        known = row.product_id in catalog.index
        expected.add((row.warehouse_id, sites.loc[row.warehouse_id, "warehouse_name"],
                      sites.loc[row.warehouse_id, "location"], row.product_id,
                      catalog.loc[row.product_id, "product_name"] if known else None,
                      catalog.loc[row.product_id, "product_category"] if known else None,
                      a, float(np.round(r, 3)), int(total or 0), float(np.round(days, 1)), status))
    tables = _spark(spark, odd_dir, "stock_snapshot", "order_book", "shipments", "warehouses", "products")
    got = {tuple(r) for r in classify_inventory(*tables).select(*SHORTAGE_COLUMNS).collect()}
    assert got == expected


def test_carrier_performance_matches_pandas(spark, odd_dir):
    ships = _pd(odd_dir, "shipments")
    ships = ships[ships.actual_delivery.notna()].copy()
    ships["d"] = (pd.to_datetime(ships.actual_delivery) - pd.to_datetime(ships.ship_date)).dt.days
    ships["e"] = (pd.to_datetime(ships.actual_delivery) - pd.to_datetime(ships.estimated_delivery)).dt.days
    ships["ok"] = ships.actual_delivery <= ships.estimated_delivery
    expected = set()
    for (carrier, level), g in ships.groupby(["carrier_id", "service_level"]):
        expected.add((carrier, level, len(g), float(np.round(g.d.mean(), 2)), int(g.d.min()),
                      int(g.d.max()), float(np.round(g.e.mean(), 2)),
                      float(np.round(g.ok.sum() * 100.0 / len(g), 2))))
    (shipments,) = _spark(spark, odd_dir, "shipments")
    got = {tuple(r) for r in carrier_performance(shipments).collect()}
    assert got == expected


def test_product_sales_match_pandas(spark, odd_dir):
    orders, products = _pd(odd_dir, "order_book"), _pd(odd_dir, "products")
    cutoff = date(2026, 6, 30) - timedelta(days=90)
    recent = orders[orders.order_status.isin(["Shipped", "Delivered"])
                    & (pd.to_datetime(orders.order_date).dt.date >= cutoff)]
    merged = recent.merge(products, on="product_id")
    expected = set()
    for pid, g in merged.groupby("product_id"):
        price = g.unit_price.iloc[0]
        revenue = sum((q * p for q, p in zip(g.quantity, g.unit_price)), start=type(price)(0))
        expected.add((pid, g.product_name.iloc[0], g.product_category.iloc[0], price,
                      int(g.quantity.sum()), g.order_id.nunique(), float(revenue),
                      float(np.round(g.quantity.mean(), 2)), g.customer_id.nunique()))
    orders_df, products_df = _spark(spark, odd_dir, "order_book", "products")
    got = {tuple(r) for r in product_sales(orders_df, products_df).collect()}
    assert got == expected
