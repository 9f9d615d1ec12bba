"""Which warehouse can fulfil each pending order.

Orders of a product are served one after the other, and each takes from the
warehouse with the most units left, so every decision depends on those before
it. The rows are therefore dealt by product and sorted, each product's stock
first, and a task walks through them as a stream: it holds the units left of one
product at a time, never its orders, so a best seller costs time but no memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.restock import available_inventory


def pending_orders(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders that are Pending and have no shipment, which would override their status."""
    return orders.where(F.col("order_status") == "Pending").join(shipments.select("order_id"), "order_id", "left_anti")


def _serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    product, left = None, []
    for batch in batches:
        products, warehouses, units, order_ids = (
            batch[c].to_pylist() for c in ("product_id", "warehouse_id", "units", "order_id"))
        served = []
        for k, is_order in enumerate(batch["is_order"].to_pylist()):
            if products[k] != product:
                product, left = products[k], []
            if not is_order:
                heapq.heappush(left, (-units[k], warehouses[k]))
                continue
            chosen = None
            if left and units[k] is not None and 1 <= units[k] <= -left[0][0]:
                most, chosen = left[0]
                heapq.heapreplace(left, (most + units[k], chosen))
            served.append((order_ids[k], product, units[k], chosen))
        columns = list(zip(*served)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.string()))],
            ["order_id", "product_id", "quantity", "warehouse_id"])


def allocate_pending(orders: DataFrame, shipments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every pending order with the warehouse that fulfils it whole, or NULL if none can.

    Orders are served by date, then id; ties between warehouses go to the
    smallest id. An order that can't be served uses up nothing, nor does one
    without a quantity of at least 1. Orders without a date come first. Repeated
    stock rows count once, with the larger count if they differ.
    """
    stock = available_inventory(snapshot).where(
        "product_id IS NOT NULL AND warehouse_id IS NOT NULL AND available_quantity > 0").groupBy("product_id", "warehouse_id").agg(
        F.max("available_quantity").alias("units"))
    waiting = pending_orders(orders, shipments).select(
        "product_id", F.lit(True).alias("is_order"), "order_date", "order_id", F.col("quantity").alias("units"))
    rows = stock.withColumn("is_order", F.lit(False)).unionByName(waiting, allowMissingColumns=True)
    ordered = rows.repartition("product_id").sortWithinPartitions("product_id", "is_order", "order_date", "order_id")
    return ordered.mapInArrow(_serve, "order_id string, product_id string, quantity long, warehouse_id string")
