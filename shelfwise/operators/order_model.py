"""The typed orders table of the data model, built from cleaned feeds.

An order's status follows its shipments. Orders that break a rule of the model
are set aside with every rule they break, so accepted and rejected orders
together are all cleaned orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.reconcile import left_join_skipping_nulls
from shelfwise.schemas import UNKNOWN

WHOLE_NUMBER = r"\A(-?[0-9]+)(\.0+)?\z"


def modelled_orders(orders: DataFrame, shipments: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned orders in the model's types, with their ``line_no`` and the array ``broken_rules``."""
    shipped = shipments.filter("order_id IS NOT NULL").groupBy(F.col("order_id").alias("shipped_id")).agg(
        F.bool_and(F.col("status") == "Delivered").alias("all_delivered"))
    rows = left_join_skipping_nulls(orders, shipped, "order_id", "shipped_id")
    for table, key in ((shoppers, "customer_id"), (products, "product_id")):
        rows = left_join_skipping_nulls(rows, table.select(F.col(key).alias(f"known_{key}")).distinct(), key, f"known_{key}")
    status = F.when(F.col("all_delivered"), "Delivered").when(F.col("shipped_id").isNotNull(), "Shipped").otherwise(F.col("order_status"))
    units = F.regexp_extract("quantity", WHOLE_NUMBER, 1).try_cast("bigint")
    typed = rows.withColumns({"order_status": status, "order_date": F.to_date("order_date"), "quantity": units})
    rules = {
        "order_id missing": F.col("order_id").isNull(), "customer unknown": F.col("known_customer_id").isNull(),
        "product unknown": F.col("known_product_id").isNull(), "status unknown": F.col("order_status") == UNKNOWN,
        "quantity not a whole number": F.col("quantity").isNull(),
    }
    broken = F.array_compact(F.array(*(F.when(breaks, F.lit(rule)) for rule, breaks in rules.items())))
    return typed.select("line_no", "order_id", "customer_id", "product_id", "order_date", "order_status", "quantity", broken.alias("broken_rules"))
