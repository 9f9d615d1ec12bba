"""Joins, profiles and integrity rules on rows made up for the test, with answers worked out by hand."""

from __future__ import annotations

from datetime import date

from shelfwise.operators import carriers, cleaning, demand, insights, integrity, quality, reconcile, shortages
from shelfwise.schemas import SCHEMAS
from shelfwise.sources.csv_feed import read_csv_feed
from tests.conftest import spark_rows

DAY = date(2026, 6, 1)
ORDERS = [("O1", "C1", "P1", DAY, "Shipped", 2), ("O2", None, "P9", DAY, "Pending", 1), ("O2", "C9", "P1", DAY, "Pending", 1),
          (None, "C1", None, DAY, "Odd", None)]


def _rows(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _shipment(number, order_id, warehouse="W1"):
    return number, order_id, warehouse, "K1", "Standard", "Delayed", DAY, DAY, None, "T"


def test_orphans_with_small_and_large_parents(spark):
    orders = _rows(spark, "order_book", ORDERS)
    products = _rows(spark, "products", [("P1", "Pen", "Office", None), ("P1", "Pen", "Office", None), (None, "Cup", "Home", None)])
    for small in (True, False, None):
        found = integrity.orphan_references("order_book", orders, "product_id", "products", products, "product_id", small)
        assert spark_rows(found) == [("order_book", "product_id", "O2", "P9")]


def test_required_values(spark):
    found = spark_rows(integrity.required_violations("order_book", _rows(spark, "order_book", ORDERS)))
    assert sorted(found) == [("order_book", "", "order_id"), ("order_book", "", "product_id"), ("order_book", "", "quantity"),
                             ("order_book", "O2", "customer_id")]


def test_null_profile_counts_values_that_do_not_parse(spark):
    stock = _rows(spark, "stock_feed", [(1, "P1", "W1", "5"), (2, None, "W1", "five"), (3, None, None, None), (3, "", "W1", "-1.5")])
    assert set(spark_rows(quality.null_profile("stock_feed", stock))) == {
        ("stock_feed", "line_no", 0), ("stock_feed", "product_id", 2), ("stock_feed", "warehouse_id", 1), ("stock_feed", "stock_quantity", 2)}


def test_each_order_meets_each_of_its_shipments(spark):
    lines = demand.shipped_order_lines(_rows(spark, "order_book", ORDERS), _rows(
        spark, "shipments", [_shipment("S1", "O1"), _shipment("S2", "O1", "W2"), _shipment("S3", "O2"), _shipment("S4", None), _shipment("S5", "O7")]))
    got = sorted((r.shipment_id, r.order_id, r.product_id, r.warehouse_id) for r in lines.collect())
    assert got == [("S1", "O1", "P1", "W1"), ("S2", "O1", "P1", "W2"), ("S3", "O2", "P1", "W1"), ("S3", "O2", "P9", "W1")]


def test_enrichment_repeats_an_order_for_each_stocking_warehouse(spark):
    orders = cleaning.clean_order_feed(_rows(spark, "order_feed", [
        (1, "O1", "C1", "P1", "2026-06-01", "Delivered", "1"), (2, "O2", "C1", None, "2026-06-01", "Pending", "1"),
        (3, "O3", "C1", "P7", "2026-06-01", "Pending", "1"), (4, "O1", "C1", "P7", "2026-06-01", "Pending", "1")]))
    shipments = cleaning.clean_shipment_feed(_rows(spark, "shipment_feed", [(1, "S1", "O1", "K", "Delivered"), (2, "S2", "O1", "K", "Delayed")]))
    stock = cleaning.clean_stock_feed(_rows(spark, "stock_feed", [(1, "P1", "W1", "5"), (2, "P1", "W2", "1e30"), (3, None, "W1", "4")]))
    most = (1 << 63) - 1
    got = spark_rows(reconcile.order_stock_enrichment(reconcile.order_shipment_pairs(orders, shipments), stock))
    assert len(got) == 6 and set(got) == {
        (1, 1, "O1", "P1", "Match", 1, "W1", 5), (1, 1, "O1", "P1", "Match", 2, "W2", most),
        (1, 2, "O1", "P1", "Mismatch", 1, "W1", 5), (1, 2, "O1", "P1", "Mismatch", 2, "W2", most),
        (2, None, "O2", None, "Mismatch", None, None, None), (3, None, "O3", "P7", "Mismatch", None, None, None)}


def test_carrier_pivot_and_order(spark):
    perf = spark.createDataFrame([("K2", "Standard", 4), ("K1", "Standard", 3), ("K1", "Express", 1), ("K3", "Drone", 9)],
                                 "carrier_id string, service_level string, total_shipments long")
    assert sorted(spark_rows(carriers.carrier_service_pivot(perf))) == [("K1", 1, 3, 0), ("K2", 0, 4, 0), ("K3", 0, 0, 0)]
    assert [r[:2] for r in spark_rows(carriers.sort_carriers(perf.repartition(3)))] == [
        ("K1", "Express"), ("K1", "Standard"), ("K2", "Standard"), ("K3", "Drone")]


def test_shortages_are_listed_by_warehouse_name_and_severity(spark):
    rows = [("W1", "Zeta", "P1", "Pen", 1, "CRITICAL"), ("W2", "Alpha", "P2", "Cup", 9, "LOW"), ("W2", "Alpha", "P3", "Cap", 0, "OUT_OF_STOCK"),
            ("W2", "Alpha", "P4", "Bag", 99, "ADEQUATE"), ("W3", "Alpha", "P1", "Pen", 0, "OUT_OF_STOCK")]
    table = spark.createDataFrame(rows, "warehouse_id string, warehouse_name string, product_id string, product_name string,"
                                        " available_stock long, stock_status string").repartition(4)
    assert spark_rows(shortages.shortage_listing(table)) == [rows[2], rows[4], rows[1], rows[0]]


def test_dimension_values_are_distinct_and_known(spark):
    frame = lambda column, values: spark.createDataFrame([(v,) for v in values], f"{column} string")
    got = spark_rows(insights.distinct_dimension_values(
        frame("product_category", ["Home", "Home", None]), frame("warehouse_name", ["Zeta"]), frame("carrier_id", ["K1", None, "K1"])))
    assert sorted(got) == [("carrier_id", "K1"), ("product_category", "Home"), ("warehouse_name", "Zeta")]


def test_quoted_line_breaks_stay_in_one_csv_record(spark, tmp_path):
    (tmp_path / "stock.csv").write_text('product_id,warehouse_id,stock_quantity\n"P\n1",W1,5\nP2,W2,6\n')
    assert sorted(spark_rows(read_csv_feed(spark, str(tmp_path), "stock_feed"))) == [(1, "P\n1", "W1", "5"), (2, "P2", "W2", "6")]
