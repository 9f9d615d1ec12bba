"""Orders seen together with what they refer to: one linked view, and a history per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.restock import available_inventory
from shelfwise.schemas import FULFILLED_STATUSES
from shelfwise.sources.tables import DIMENSION_ROWS, small_table


def linked_order_view(orders: DataFrame, shoppers: DataFrame, products: DataFrame, shipments: DataFrame,
                      warehouses: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each order with each of its shipments, names, and the stock left where it ships from.

    Orders without shipments stay once. Names and stock are NULL where the
    reference is unknown. The status is the one its shipments imply: Delivered if
    all are, else Shipped. The orders get their customers while they are narrow,
    and the wide rows move once, by product: its stock comes as one array with an
    entry per warehouse.
    """
    delivered = F.coalesce(F.col("shipment_status") == "Delivered", F.lit(False))
    implied = F.when(F.bool_and(delivered).over(Window.partitionBy("order_id")), "Delivered").otherwise("Shipped")
    sent = shipments.where("order_id IS NOT NULL").select(
        "order_id", "shipment_id", "warehouse_id", "carrier_id", "shipment_status", "ship_date", "actual_delivery", implied.alias("implied_status"))
    stock = available_inventory(snapshot).groupBy("product_id").agg(
        F.collect_list(F.struct("warehouse_id", F.col("available_quantity").alias("available_stock"))).alias("stocks"))
    here = F.filter("stocks", lambda s: s["warehouse_id"] == F.col("warehouse_id"))
    linked = (
        orders.join(shoppers.select("customer_id", "customer_name"), "customer_id", "left").join(sent, "order_id", "left")
        .join(products.select("product_id", "product_name"), "product_id", "left").join(stock, "product_id", "left")
        .select("*", F.explode_outer(here["available_stock"]).alias("available_stock")).drop("stocks")
        .join(small_table(warehouses.select("warehouse_id", "warehouse_name"), DIMENSION_ROWS), "warehouse_id", "left")
    )
    return linked.select(
        "order_id", "shipment_id", "order_date", F.coalesce("implied_status", "order_status").alias("order_status"), "quantity", "customer_id", "customer_name", "product_id",
        "product_name", "warehouse_id", "warehouse_name", "carrier_id", "shipment_status", "ship_date", "actual_delivery",
        "available_stock")


def customer_order_history(shoppers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every customer's orders in order of date, with units and spending of the fulfilled ones.

    Spending is exact, at the products' current prices; orders of unknown
    products add units only.
    """
    fulfilled = F.col("order_status").isin(*FULFILLED_STATUSES)
    spent = F.col("quantity").cast("decimal(19,0)") * F.col("unit_price")
    per_customer = orders.join(products.select("product_id", "unit_price"), "product_id", "left").groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("order_date", "order_id"))).alias("past"),
        F.sum(F.when(fulfilled, F.col("quantity"))).alias("units"),
        F.sum(F.when(fulfilled, spent)).alias("spending"),
    )
    ids = F.coalesce(F.col("past.order_id"), F.array().cast("array<string>"))
    return shoppers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id", ids.alias("order_ids"), F.size(ids).cast("bigint").alias("total_orders"),
        F.array_min("past")["order_date"].alias("first_order_date"), F.array_max("past")["order_date"].alias("last_order_date"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("spending", F.lit(0)).cast("decimal(30,2)").alias("spending"))
