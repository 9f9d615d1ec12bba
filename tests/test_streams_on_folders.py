"""Streams over tables stored as folders of part files give what the batch jobs give."""

import os
import tempfile

from shelfwise.plans import feeds, insights, integrity, streams
from shelfwise.schemas import SCHEMAS
from tests.conftest import same_rows, spark_rows


def test_streams_read_folders_of_part_files(spark, small_dir):
    base = tempfile.mkdtemp(prefix="folders-")
    for name in ("order_feed", "shipment_feed", "shipments", "stock_updates", "stock_snapshot"):
        table = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(small_dir, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(base, f"{name}.parquet"))
    for stream, batch in ((streams.order_feed_stream_cleaning, feeds.clean_order_feed),
                          (streams.shipment_feed_stream_cleaning, feeds.clean_shipment_feed),
                          (streams.carrier_performance_stream, insights.carrier_performance),
                          (streams.stock_upsert_stream, integrity.stock_upsert)):
        rows = spark_rows(batch(spark, small_dir))
        assert rows and same_rows(spark_rows(stream(spark, base)), rows), stream.__name__
