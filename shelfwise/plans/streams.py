"""Streaming jobs run over a data folder until every file present is consumed.

Each job keeps its state (checkpoint and maintained tables) in a new folder
under the shared folder and returns the maintained table once the stream has
processed everything available.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cleaning import AS_OF
from shelfwise.operators.demand import sales_velocity
from shelfwise.operators.restock import warehouse_shipment_time
from shelfwise.session import run_dir
from shelfwise.sources.exports import materialize
from shelfwise.sources.tables import read_table
from shelfwise.streaming.alert_stream import RestockAlertStream
from shelfwise.streaming.carrier_stream import CarrierPerformanceStream
from shelfwise.streaming.feed_cleaning import FeedCleaningStream
from shelfwise.streaming.stock_stream import StockUpsertStream


def _run(query) -> None:
    query.awaitTermination()


def table_pattern(base: str, name: str) -> str:
    """A path pattern that matches a table stored as one file or as a folder of part files."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def order_feed_stream_cleaning(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Clean the order feed as a stream over the files present; the maintained clean table."""
    stream = FeedCleaningStream(spark, "order_feed", run_dir(spark, "order-feed-stream"), as_of)
    _run(stream.start(table_pattern(base, "order_feed")))
    return stream.clean_table()


def shipment_feed_stream_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """Clean the shipment feed as a stream over the files present; the maintained clean table."""
    stream = FeedCleaningStream(spark, "shipment_feed", run_dir(spark, "shipment-feed-stream"))
    _run(stream.start(table_pattern(base, "shipment_feed")))
    return stream.clean_table()


def carrier_performance_stream(spark: SparkSession, base: str) -> DataFrame:
    """Carrier performance kept by a stream over the shipment files present."""
    stream = CarrierPerformanceStream(spark, run_dir(spark, "carrier-stream"))
    _run(stream.start(table_pattern(base, "shipments")))
    return stream.performance().orderBy("carrier_id", "service_level")


def stock_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """The stock snapshot after streaming the update files present into it, written as a table."""
    out = run_dir(spark, "stock-stream")
    stream = StockUpsertStream(spark, out, read_table(spark, base, "stock_snapshot"))
    _run(stream.start(table_pattern(base, "stock_updates")))
    return materialize(stream.current_snapshot(), f"{out}/snapshot")


def restock_alert_stream(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, **policy) -> DataFrame:
    """Alerts for the stock updates present that take a product at a warehouse down to its reorder point."""
    out = run_dir(spark, "alert-stream")
    orders, shipments = read_table(spark, base, "order_book"), read_table(spark, base, "shipments")
    velocity = materialize(sales_velocity(orders, shipments, as_of), f"{out}/velocity")
    times = materialize(warehouse_shipment_time(shipments), f"{out}/shipment-time")
    stream = RestockAlertStream(spark, out, read_table(spark, base, "stock_snapshot"), velocity, times, **policy)
    _run(stream.start(table_pattern(base, "stock_updates")))
    return stream.alerts()
