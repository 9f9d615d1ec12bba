"""Order jobs: the linked view, customer histories, stock for pending orders, supplier choice and purchase orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import order_views as V
from shelfwise.operators import purchasing as B
from shelfwise.operators.allocation import allocate_pending
from shelfwise.operators.cleaning import clean_order_feed, clean_shipment_feed
from shelfwise.operators.landed_cost import product_landed_cost as landed_cost
from shelfwise.operators.order_model import modelled_orders
from shelfwise.operators.routing import cheapest_routes
from shelfwise.plans.restock import AS_OF, recommendations
from shelfwise.session import run_dir
from shelfwise.sources.exports import CSV_OPTIONS, materialize
from shelfwise.sources.tables import read_table


def linked_order_view(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Orders linked to customers, products, shipments, warehouses and stock; written as a table under out_dir."""
    tables = (read_table(spark, base, name) for name in
              ("order_book", "shoppers", "products", "shipments", "warehouses", "stock_snapshot"))
    return materialize(V.linked_order_view(*tables), f"{out_dir or run_dir(spark, 'linked-orders')}/linked_order_view")


def customer_order_history(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's past orders with units, spending and dates."""
    return V.customer_order_history(*(read_table(spark, base, name) for name in ("shoppers", "order_book", "products")))


def pending_order_allocation(spark: SparkSession, base: str) -> DataFrame:
    """Every pending order with the warehouse whose stock can fulfil it, NULL if none can."""
    return allocate_pending(*(read_table(spark, base, name) for name in ("order_book", "shipments", "stock_snapshot")))


def route_cost_optimisation(spark: SparkSession, base: str) -> DataFrame:
    """The cheapest carrier and route for every shipment at its service level, and what it saves."""
    return cheapest_routes(*(read_table(spark, base, name) for name in ("shipments", "order_book", "shopper_regions", "lane_costs")))


def supplier_selection(spark: SparkSession, base: str) -> DataFrame:
    """The supplier and offer to buy each product from, by price, reliability and lead time."""
    return B.select_suppliers(read_table(spark, base, "products"), read_table(spark, base, "supplier_offers"))


def purchase_orders(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                    out_dir: str | None = None, **policy) -> DataFrame:
    """Purchase orders for every product to restock.

    Under out_dir they are written as one table and, for each supplier, as CSV
    files in the folder ``orders_by_supplier/supplier=<id>``. Products without an
    offer are in the table only.
    """
    out = out_dir or run_dir(spark, "purchase-orders")
    orders = materialize(B.purchase_orders(recommendations(spark, base, as_of, **policy), supplier_selection(spark, base)),
                         f"{out}/purchase_orders")
    placed = orders.filter(F.col("supplier_id").isNotNull()).withColumn("supplier", F.col("supplier_id"))
    placed.repartition("supplier").write.options(**CSV_OPTIONS).partitionBy("supplier").csv(f"{out}/orders_by_supplier")
    return orders


def product_landed_cost(spark: SparkSession, base: str) -> DataFrame:
    """What each product earns: revenue less supplier price and transport."""
    return landed_cost(*(read_table(spark, base, name) for name in
                         ("order_book", "products", "shipments", "shopper_regions", "lane_costs", "supplier_offers")))


def orders_from_feeds(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The data model's orders, built from the raw feeds.

    Under out_dir, ``orders`` holds the accepted ones and ``rejected`` the others with the rules they break.
    """
    out = out_dir or run_dir(spark, "orders-from-feeds")
    orders, shipments = clean_order_feed(read_table(spark, base, "order_feed"), as_of), clean_shipment_feed(read_table(spark, base, "shipment_feed"))
    every = materialize(modelled_orders(orders, shipments, read_table(spark, base, "shoppers"), read_table(spark, base, "products")), f"{out}/checked")
    accepted = F.size("broken_rules") == 0
    every.filter(~accepted).write.parquet(f"{out}/rejected")
    return materialize(every.filter(accepted).drop("line_no", "broken_rules"), f"{out}/orders")
