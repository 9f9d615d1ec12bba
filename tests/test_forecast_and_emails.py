"""The demand forecast against a numpy fit, and email checks against plain Python."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pandas as pd

from shelfwise.operators.customers import validate_emails
from shelfwise.operators.forecast import demand_forecast
from shelfwise.schemas import SCHEMAS


def test_forecast_equals_least_squares_per_key(spark, small_dir):
    orders = spark.read.schema(SCHEMAS["order_book"]).parquet(os.path.join(small_dir, "order_book.parquet"))
    shipments = spark.read.schema(SCHEMAS["shipments"]).parquet(os.path.join(small_dir, "shipments.parquet"))
    got = {(r.product_id, r.warehouse_id): r for r in demand_forecast(orders, shipments).collect()}
    trend = {(r.product_id, r.warehouse_id): r
             for r in demand_forecast(orders, shipments, trend_weight=1.0).collect()}

    o = orders.toPandas()
    s = shipments.select("order_id", "warehouse_id").toPandas()
    as_of = pd.Timestamp(date(2026, 6, 30))
    o["order_date"] = pd.to_datetime(o["order_date"])
    o = o[o.order_status.isin(["Shipped", "Delivered"]) & (o.order_date <= as_of)
          & (o.order_date > as_of - pd.Timedelta(days=84))]
    pairs = o.merge(s, on="order_id")
    pairs["week"] = 11 - ((as_of - pairs.order_date).dt.days // 7)
    weekly = pairs.groupby(["product_id", "warehouse_id", "week"])["quantity"].sum()
    assert set(got) == {k[:2] for k in weekly.index}
    t = np.arange(12)
    for key, row in got.items():
        y = np.zeros(12)
        for week, units in weekly.loc[key].items():
            y[week] = units
        slope, intercept = np.polyfit(t, y, 1)
        line_rate = max(intercept + slope * (12 + 30 / 14 - 0.5), 0.0)
        assert abs(row.trend_units_per_week - slope) < 1e-9
        assert abs(row.avg_weekly_units - y.mean()) < 1e-12
        assert abs(row.forecast_units - y.mean() * 30 / 7) < 1e-9
        assert abs(trend[key].forecast_units - line_rate * 30 / 7) < 1e-9


# made-up addresses with known answers
VALID = ["ann@mail.example", "a.b+c@sub.mail.example", "हिन्दी@mail.example", "bo@shop.xn--p1ai", "ëve@post.example",
         "a" * 64 + "@mail.example", "o'neil@mail.example", "x@bücher.example"]
INVALID = ["ann..lee@mail.example", "bo@mail", " cy@mail.example ", "a" * 65 + "@mail.example", "no-at.example", ".a@mail.example",
           "a.@mail.example", "a@-mail.example", "a@mail..example", "a@b@mail.example", "a b@mail.example", "a@mail.e", "a@mail.123", ""]


def test_emails_with_known_answers(spark):
    rows = [(f"{k}", "Ann", email, date(2020, 1, 1)) for k, email in enumerate(VALID + INVALID)]
    rows += [("again", "Ann", "ANN@mail.example", date(2020, 1, 1))]
    got = {r.customer_id: r for r in validate_emails(spark.createDataFrame(rows, SCHEMAS["shoppers"])).collect()}
    for k, email in enumerate(VALID + INVALID):
        assert got[str(k)].is_invalid == (email in INVALID), email
    assert {k for k, r in got.items() if r.is_shared} == {"0", "again"}
    assert not got["again"].is_invalid and got["again"].address_holders == 2
