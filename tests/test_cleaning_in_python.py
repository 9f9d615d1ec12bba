"""The three cleaning jobs against a plain-Python implementation of the same rules, on the odd tables."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime

import pandas as pd

from shelfwise.operators import cleaning as CL

ORDER_STATUSES = {"Pending", "Shipped", "Delivered", "Canceled"}
SHIPMENT_STATUSES = {"In Transit", "Delivered", "Delayed"}
AS_OF = datetime(2026, 6, 30).date()
FORMATS = [(re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"), "%Y-%m-%d %H:%M:%S"),
           (re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"), "%Y-%m-%dT%H:%M:%S"),
           (re.compile(r"\d{4}-\d{2}-\d{2}"), "%Y-%m-%d"),
           (re.compile(r"\d{2}/\d{2}/\d{4}"), "%m/%d/%Y")]
NUMBER = re.compile(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?")


def _none(value):
    return None if value is None or (isinstance(value, float) and math.isnan(value)) else value


def parse_date(text):
    text = _none(text)
    if text is None:
        return None
    for pattern, fmt in FORMATS:
        if pattern.fullmatch(text):
            try:
                return datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def strip(text):
    text = _none(text)
    return None if text is None else text.strip()


def first_lines(rows, key):
    first = {}
    for row in rows:
        k = key(row)
        if k not in first or row["line_no"] < first[k]["line_no"]:
            first[k] = row
    return first.values()


def _records(path):
    frame = pd.read_parquet(path)
    return [{k: _none(v) for k, v in r.items()} for r in frame.to_dict("records")]


def test_order_feed(spark, odd_dir):
    path = os.path.join(odd_dir, "order_feed.parquet")
    expected = set()
    for row in first_lines(_records(path), lambda r: r["order_id"]):
        when = parse_date(row["order_date"])
        if when is None or when.date() > AS_OF:
            continue
        status = strip(row["order_status"])
        expected.add((int(row["line_no"]), row["order_id"], row["customer_id"], row["product_id"], when,
                      status if status in ORDER_STATUSES else "Unknown", row["quantity"]))
    got = {tuple(r) for r in CL.clean_order_feed(spark.read.parquet(path)).collect()}
    assert got == expected


def test_stock_feed(spark, odd_dir):
    path = os.path.join(odd_dir, "stock_feed.parquet")
    expected = set()
    for row in first_lines(_records(path), lambda r: (r["product_id"], r["warehouse_id"])):
        text = row["stock_quantity"]
        value = float(text) if text is not None and NUMBER.fullmatch(text) else None
        value = 0.0 if value is None or value < 0 else value
        expected.add((int(row["line_no"]), row["product_id"], row["warehouse_id"], int(value)))
    got = {tuple(r) for r in CL.clean_stock_feed(spark.read.parquet(path)).collect()}
    assert got == expected


def test_shipment_feed(spark, odd_dir):
    path = os.path.join(odd_dir, "shipment_feed.parquet")
    expected = set()
    for row in first_lines(_records(path), lambda r: r["shipment_id"]):
        carrier = strip(row["carrier"])
        status = strip(row["status"])
        expected.add((int(row["line_no"]), row["shipment_id"], row["order_id"],
                      carrier if carrier else "Unknown",
                      status if status in SHIPMENT_STATUSES else "Unknown"))
    got = {tuple(r) for r in CL.clean_shipment_feed(spark.read.parquet(path)).collect()}
    assert got == expected
