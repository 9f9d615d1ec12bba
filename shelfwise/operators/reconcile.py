"""Reconciliation of cleaned orders with cleaned shipments.

Every cleaned order is joined to each cleaned shipment with the same order_id,
or kept once without a shipment; NULL order_ids never join. A row matches when
the order status equals the shipment status exactly, so only Delivered or
Unknown on both sides can match, and an order without shipment is a mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_COLUMNS = ["order_line_no", "order_id", "order_status", "shipment_line_no", "shipment_id",
                 "status", "match_status"]


def status_match(order_status: Column, shipment_status: Column) -> Column:
    """'Match' when both statuses are equal, else 'Mismatch' (a missing shipment included)."""
    return F.when(order_status == shipment_status, F.lit("Match")).otherwise(F.lit("Mismatch"))


def left_join_skipping_nulls(left: DataFrame, right: DataFrame, left_key: str,
                             right_key: str) -> DataFrame:
    """Left join on one text key where rows with a NULL key are spread over all tasks.

    A NULL key matches nothing, but in a shuffle join all such rows would land in
    one task. They join on a key of their own, which no id can equal.
    """
    own = F.concat(F.lit("\u0000"), F.xxhash64(*left.columns).cast("string"))
    return left.join(right, F.coalesce(F.col(left_key), own) == F.col(right_key), "left")


def order_shipment_pairs(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Cleaned orders left-joined to cleaned shipments, labelled Match or Mismatch.

    Carries the order's product_id for enrichment; select MATCH_COLUMNS to publish.
    """
    left = orders.select(F.col("line_no").alias("order_line_no"), "order_id", "product_id",
                         "order_status")
    right = shipments.select(F.col("line_no").alias("shipment_line_no"), "shipment_id",
                             F.col("order_id").alias("shipped_order_id"), "status")
    joined = left_join_skipping_nulls(left, right, "order_id", "shipped_order_id")
    match = status_match(F.col("order_status"), F.col("status"))
    return joined.select(*MATCH_COLUMNS[:6], "product_id", match.alias("match_status"))


def order_shipment_matches(pairs: DataFrame) -> DataFrame:
    return pairs.select(*MATCH_COLUMNS)


def unshipped_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Cleaned orders whose order_id no cleaned shipment names (NULL ids included)."""
    return orders.join(shipments.select("order_id"), "order_id", "left_anti").select(
        "line_no", "order_id", "customer_id", "product_id", "order_date", "order_status")


def status_match_counts(pairs: DataFrame) -> DataFrame:
    """Joined rows per match label; a label without rows is absent."""
    return pairs.groupBy("match_status").agg(F.count(F.lit(1)).alias("count"))


def reconciliation_summary(pairs: DataFrame) -> DataFrame:
    """(Category, Count): 'No Shipment' always, then 'Match' and 'Mismatch' when above 0.

    'No Shipment' rows are also counted in 'Mismatch', so the counts overlap.
    """
    counts = pairs.agg(
        F.count_if(F.col("shipment_line_no").isNull()).alias("No Shipment"),
        F.count_if(F.col("match_status") == "Match").alias("Match"),
        F.count_if(F.col("match_status") == "Mismatch").alias("Mismatch"),
    )
    long = counts.unpivot([], ["No Shipment", "Match", "Mismatch"], "Category", "Count")
    return long.filter((F.col("Category") == "No Shipment") | (F.col("Count") > 0)).select(
        "Category", F.col("Count").cast("bigint").alias("Count"))


def order_stock_enrichment(pairs: DataFrame, stock: DataFrame) -> DataFrame:
    """Each joined row with every warehouse's cleaned stock of its product.

    The output repeats an order once per stocking warehouse: never sum order
    quantities over it.
    """
    stock_rows = stock.select(F.col("line_no").alias("stock_line_no"),
                              F.col("product_id").alias("stock_product_id"),
                              "warehouse_id", "stock_quantity")
    joined = left_join_skipping_nulls(pairs, stock_rows, "product_id", "stock_product_id")
    return joined.select("order_line_no", "shipment_line_no", "order_id", "product_id",
                         "match_status", "stock_line_no", "warehouse_id", "stock_quantity")
