"""A sample insights report's summary lines rebuilt from its detail rows.

The per-level mean days, on-time rates and shipment counts, the top products and
the shortage statuses below are the detail figures of one sample report; its
summary lines must follow from them. The least, greatest and delay columns are
made up for the test, since the report does not show them.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators.carriers import best_worst_carrier, carrier_summary
from shelfwise.operators.insights import executive_summary
from shelfwise.operators.labels import money_text, percent_text, status_text
from shelfwise.operators.products import top_category
from shelfwise.operators.shortages import stock_status_pivot, urgent_warehouses

PERF = [  # carrier, level, shipments, mean days, least, greatest, mean delay, on-time %
    ("CarrierA", "Express", 3, 3.3, 1, 5, 0.0, 100.0),
    ("CarrierA", "Overnight", 1, 3.0, 3, 3, 2.0, 0.0),
    ("CarrierA", "Standard", 10, 3.5, 1, 7, -0.5, 70.0),
    ("CarrierB", "Express", 2, 3.5, 2, 5, 0.5, 50.0),
    ("CarrierB", "Overnight", 1, 1.0, 1, 1, 0.0, 100.0),
    ("CarrierB", "Standard", 6, 3.8, 2, 6, -0.5, 83.33),
    ("CarrierC", "Express", 5, 3.2, 1, 6, 0.0, 80.0),
    ("CarrierC", "Overnight", 5, 2.4, 1, 4, 0.5, 60.0),
    ("CarrierC", "Standard", 4, 3.8, 2, 5, 0.0, 75.0),
]
PERF_SCHEMA = ("carrier_id string, service_level string, total_shipments long, avg_delivery_days double, "
               "min_delivery_days long, max_delivery_days long, avg_delay_days double, "
               "on_time_percentage double")
TOP = [(1, "P019", "Sports", 59, 14504.56), (2, "P025", "Sports", 47, 22095.64),
       (3, "P001", "Electronics", 32, 6559.68), (4, "P011", "Home & Garden", 30, 11801.10),
       (5, "P021", "Clothing", 29, 12398.66)]
SHORT = ([("W01", "LOW")] + [("W02", "OUT_OF_STOCK"), ("W02", "LOW"), ("W05", "OUT_OF_STOCK"),
                             ("W07", "OUT_OF_STOCK"), ("W07", "LOW")]
         + [(f"W{i:02d}", "ADEQUATE") for i in range(1, 11)])


def test_report_summary_follows_from_detail_rows(spark):
    perf = spark.createDataFrame(PERF, PERF_SCHEMA)
    summary = {r.carrier_id: r for r in carrier_summary(perf).collect()}
    assert [round(summary[c].on_time_percentage, 1) for c in ("CarrierA", "CarrierB", "CarrierC")] == [
        56.7, 77.8, 71.7]
    assert [summary[c].total_shipments for c in ("CarrierA", "CarrierB", "CarrierC")] == [14, 9, 14]
    best = best_worst_carrier(carrier_summary(perf)).first()
    assert (best.best_carrier, best.worst_carrier) == ("CarrierB", "CarrierA")

    top = spark.createDataFrame(TOP, "rank int, product_id string, product_category string, "
                                     "total_units_sold long, total_revenue double")
    shortages = spark.createDataFrame(
        [(w, w, s) for w, s in SHORT], "warehouse_id string, warehouse_name string, stock_status string")
    row = executive_summary(top, perf, shortages).select(
        "*", money_text(F.col("top5_revenue")).alias("revenue_text")).first()
    assert row.revenue_text == "$67,359.64"
    assert round(row.avg_delivery_days, 1) == 3.1
    assert row.critical_items == 3 and row.best_carrier == "CarrierB"
    assert top_category(top).first().top_category == "Sports"
    assert [r.warehouse_name for r in urgent_warehouses(shortages).collect()] == ["W02", "W05", "W07"]
    pivot = {r.warehouse_name: (r.OUT_OF_STOCK, r.LOW) for r in stock_status_pivot(shortages).collect()}
    assert pivot["W02"] == (1, 1) and pivot["W03"] == (0, 0)
    labels = spark.createDataFrame([(56.666666,), (77.777,)], "p double").select(
        percent_text(F.col("p")).alias("t")).collect()
    assert [r.t for r in labels] == ["56.7%", "77.8%"]
    words = spark.createDataFrame([("OUT_OF_STOCK",), ("LOW",)], "s string").select(
        status_text(F.col("s")).alias("t")).collect()
    assert [r.t for r in words] == ["OUT OF STOCK", "LOW"]
