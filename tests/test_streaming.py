"""Streams fed in several files and restarted part-way give the batch results."""

from __future__ import annotations

import os
import random
import re
import tempfile
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelfwise.operators import cleaning as CL
from shelfwise.operators import quality as Q
from shelfwise.operators.carriers import carrier_performance
from shelfwise.operators.upsert import upsert
from shelfwise.schemas import SCHEMAS
from shelfwise.streaming import versioned
from shelfwise.streaming.carrier_stream import CarrierPerformanceStream
from shelfwise.streaming.feed_cleaning import FeedCleaningStream
from shelfwise.streaming.stock_stream import CHANGE_SCHEMA, VERSION_SCHEMA, StockUpsertStream
from tests.conftest import same_rows, spark_rows


def _split(df, order: str, parts: int):
    """``df`` cut into ``parts`` consecutive ranges of ``order``, for staged arrival."""
    bounds = df.agg(F.min(order), F.max(order)).first()
    low, high = bounds[0], bounds[1]
    step = (high - low) // parts + 1
    return [df.filter((F.col(order) >= low + i * step) & (F.col(order) < low + (i + 1) * step))
            for i in range(parts)]


def _arrive(part, source: str) -> None:
    """Append one part to the stream's source folder as a new file."""
    part.coalesce(1).write.mode("append").parquet(source)


def test_feed_streams_survive_restarts(spark, odd_dir):
    for feed in ("order_feed", "shipment_feed"):
        work = tempfile.mkdtemp(prefix="feed-stream-")
        raw = spark.read.schema(SCHEMAS[feed]).parquet(os.path.join(odd_dir, f"{feed}.parquet"))
        stages = _split(raw, "line_no", 6)
        source = os.path.join(work, "source")
        state = os.path.join(work, "state")
        # three runs of the stream, each over the files that have arrived by then
        for run, arrivals in enumerate(([0, 1], [2, 3, 4], [5])):
            for i in arrivals:
                _arrive(stages[i], source)
            stream = FeedCleaningStream(spark, feed, state)
            stream.start(source, files_per_batch=1).awaitTermination()
            if run == 0:
                partial = stream.clean_table().count()
                assert 0 < partial
        batch = Q.clean_feed(feed, raw)
        assert same_rows(spark_rows(stream.clean_table()), spark_rows(batch))
        expected_rejects = spark_rows(Q.rejects(feed, raw))
        assert same_rows(spark_rows(stream.rejects()), expected_rejects)


def test_carrier_stream_matches_batch_report(spark, small_dir):
    work = tempfile.mkdtemp(prefix="carrier-stream-")
    shipments = spark.read.schema(SCHEMAS["shipments"]).parquet(os.path.join(small_dir, "shipments.parquet"))
    with_id = shipments.withColumn("n", F.xxhash64("shipment_id") % 1000)
    stages = [part.drop("n") for part in _split(with_id, "n", 4)]
    source = os.path.join(work, "source")
    for arrivals in ([0], [1, 2], [3]):
        for i in arrivals:
            _arrive(stages[i], source)
        stream = CarrierPerformanceStream(spark, os.path.join(work, "state"))
        stream.start(source, files_per_batch=1).awaitTermination()
    assert same_rows(spark_rows(stream.performance()), spark_rows(carrier_performance(shipments)))


def test_stock_stream_keeps_highest_sequence(spark):
    ts = datetime(2026, 6, 1)
    snapshot = spark.createDataFrame([("P1", "W1", 5, 0, ts), ("P2", "W1", 7, 1, ts)],
                                     SCHEMAS["stock_snapshot"])
    batches = [
        [(3, "P1", "W1", 30, 0, ts), (3, "P1", "W1", 30, 0, ts), (1, "P3", "W1", 1, 0, ts)],
        # a lower sequence arriving later, with a newer timestamp, must not win
        [(2, "P1", "W1", 20, 0, datetime(2026, 7, 1)), (4, "P3", "W1", 4, 0, datetime(2026, 5, 1))],
    ]
    work = tempfile.mkdtemp(prefix="stock-stream-")
    source = os.path.join(work, "source")
    for rows in batches:
        _arrive(spark.createDataFrame(rows, SCHEMAS["stock_updates"]), source)
    every = spark.createDataFrame([r for rows in batches for r in rows], SCHEMAS["stock_updates"])
    stream = StockUpsertStream(spark, os.path.join(work, "state"), snapshot)
    stream.start(source, files_per_batch=1).awaitTermination()
    got = {(r.product_id, r.warehouse_id): r.stock_quantity for r in stream.current_snapshot().collect()}
    assert got == {("P1", "W1"): 30, ("P2", "W1"): 7, ("P3", "W1"): 4}
    assert same_rows(spark_rows(stream.current_snapshot()), spark_rows(upsert(snapshot, every)))
    # a batch writes the keys it touches, not the snapshot
    written = versioned.read_table(spark, stream.change_dir, CHANGE_SCHEMA).groupBy(versioned.BATCH).count()
    assert sorted(r[1] for r in written.collect()) == [2, 2]


def test_batch_upsert_is_idempotent(spark, small_dir):
    snapshot = spark.read.parquet(os.path.join(small_dir, "stock_snapshot.parquet"))
    updates = spark.read.parquet(os.path.join(small_dir, "stock_updates.parquet"))
    once = upsert(snapshot, updates)
    twice = upsert(once, updates)
    assert same_rows(spark_rows(once), spark_rows(twice))
    assert once.count() == once.select("product_id", "warehouse_id").distinct().count()


def test_cleaning_is_idempotent(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "shipment_feed.parquet"))
    once = CL.clean_shipment_feed(raw)
    again = CL.clean_shipment_feed(once)
    assert same_rows(spark_rows(once), spark_rows(again))


class FailingOnce(FeedCleaningStream):
    """Dies in its second batch, after that batch has written its tables."""

    def process(self, arrivals, batch_id):
        super().process(arrivals, batch_id)
        if batch_id == 1:
            raise RuntimeError("lost after writing")


def test_feed_stream_recovers_from_a_batch_that_died_after_writing(spark, small_dir):
    raw = spark.read.schema(SCHEMAS["order_feed"]).parquet(os.path.join(small_dir, "order_feed.parquet"))
    work = tempfile.mkdtemp(prefix="rerun-")
    source, state = os.path.join(work, "source"), os.path.join(work, "state")
    for part in _split(raw, "line_no", 3):
        _arrive(part, source)
    with pytest.raises(StreamingQueryException):
        FailingOnce(spark, "order_feed", state).start(source, files_per_batch=1).awaitTermination()
    stream = FeedCleaningStream(spark, "order_feed", state)
    stream.start(source, files_per_batch=1).awaitTermination()
    assert same_rows(spark_rows(stream.clean_table()), spark_rows(Q.clean_feed("order_feed", raw)))
    assert same_rows(spark_rows(stream.rejects()), spark_rows(Q.rejects("order_feed", raw)))


def test_feed_stream_batches_touch_only_their_own_keys(spark):
    work = tempfile.mkdtemp(prefix="flat-")
    source = os.path.join(work, "source")
    line = lambda n, order: (n, order, "C1", "P1", "2026-06-01", "Shipped", "1")
    for batch in range(6):
        rows = [line(100 * batch + k, f"O{batch}-{k}") for k in range(50)]
        rows += [line(100 * batch + 50, "hot"), line(100 * batch + 51, None)]
        _arrive(spark.createDataFrame(rows, SCHEMAS["order_feed"]), source)
    stream = FeedCleaningStream(spark, "order_feed", os.path.join(work, "state"))
    query = stream.start(source, files_per_batch=1)
    query.awaitTermination()
    states = [p.stateOperators[0] for p in query.recentProgress if p.numInputRows]
    assert [s.numRowsTotal for s in states] == [52, 102, 152, 202, 252, 302]
    assert [s.numRowsUpdated for s in states] == [52, 50, 50, 50, 50, 50]
    assert stream.clean_table().count() == 302 and stream.rejects().count() == 10


def test_rerun_stock_batches_replace_their_own_output(spark):
    ts = datetime(2026, 6, 1)
    snapshot = spark.createDataFrame([("P1", "W1", 5, 0, ts)], SCHEMAS["stock_snapshot"])
    updates = spark.createDataFrame([(1, "P1", "W1", 9, 0, ts), (2, "P2", "W1", 3, 0, ts)],
                                    SCHEMAS["stock_updates"])
    stock = StockUpsertStream(spark, tempfile.mkdtemp(prefix="rerun-stock-"), snapshot)
    versioned.ensure_table(spark, stock.change_dir, CHANGE_SCHEMA)
    versioned.ensure_table(spark, stock.version_dir, VERSION_SCHEMA)
    stock.process(updates, 0)
    stock.process(updates, 0)
    assert same_rows(spark_rows(stock.current_snapshot()), spark_rows(upsert(snapshot, updates)))


class FailingCompaction(StockUpsertStream):
    """Writes its third snapshot version but dies before the version counts."""

    def compact(self, through):
        if through == 5:
            self.merged(through).select(*CHANGE_SCHEMA.fieldNames()).write.parquet(f"{self.snapshot_dir}/{through}-lost")
            raise RuntimeError("lost in compaction")
        super().compact(through)


def test_stock_stream_compacts_and_survives_a_crash_in_compaction(spark):
    draw = random.Random(4)
    ts = datetime(2026, 6, 1)
    snapshot = spark.createDataFrame([(f"P{k}", "W1", k, 0, ts) for k in range(10)], SCHEMAS["stock_snapshot"])
    sequence = draw.sample(range(400), 160)  # updates arrive out of order, across compactions too
    updates = [(n, f"P{draw.randrange(14)}", "W1", n, 1, ts) for n in sequence]
    work = tempfile.mkdtemp(prefix="compact-")
    source, state = os.path.join(work, "source"), os.path.join(work, "state")
    for k in range(8):
        _arrive(spark.createDataFrame(updates[20 * k:20 * k + 20], SCHEMAS["stock_updates"]), source)
    with pytest.raises(StreamingQueryException):
        FailingCompaction(spark, state, snapshot, compact_every=2).start(source, files_per_batch=1).awaitTermination()
    stream = StockUpsertStream(spark, state, snapshot, compact_every=2)
    assert stream.latest_version()[0] == 3  # the last version that counts
    half = spark.createDataFrame(updates[:120], SCHEMAS["stock_updates"])
    assert same_rows(spark_rows(stream.current_snapshot()), spark_rows(upsert(snapshot, half)))

    stream.start(source, files_per_batch=1).awaitTermination()
    every = spark.createDataFrame(updates, SCHEMAS["stock_updates"])
    assert same_rows(spark_rows(stream.current_snapshot()), spark_rows(upsert(snapshot, every)))
    assert stream.latest_version()[0] == 7
    # everything is folded in, so a read skips the partitions of all batches so far
    plan = stream.current_snapshot()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id#\d+L? > 7", plan)
