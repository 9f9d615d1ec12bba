"""Continuous cleaning of the order and shipment feeds as lines arrive.

The stream reads feed files from a folder; every micro-batch is cleaned with
the same rules as the batch jobs, and the first line per key is kept across
all batches and restarts:

1. The batch is parsed. Spark's state store holds every key seen so far and
   lets through those that are new (NULL keys are one key).
2. Within the batch, the first line of each new key stays; all other lines are
   duplicates. Orders among the first lines with a missing or future date are
   rejected, and no later copy brings them back, since their key is known.
3. Cleaned rows and rejected lines (with their reason) go to their own tables.

The state belongs to the stream's checkpoint: a batch that is run again after a
failure sees the keys as they were before its first attempt and replaces what
that attempt wrote, so a restart neither loses nor repeats a line. Both tables
can be read while the stream runs.

Scale: a batch looks up its own keys in the state and reads nothing that earlier
batches wrote, so its cost follows its own size however long the stream has run.
The state lives on the executors' disks (RocksDB), not in memory, spread over as
many partitions as the first run had shuffle partitions. Only keys and line
numbers are grouped, with a partial aggregate, so a hot key leaves each task as one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import cleaning as CL
from shelfwise.schemas import FEED_KEYS, ORDER_STATUSES, SCHEMAS, SHIPMENT_STATUSES
from shelfwise.sources.exports import run_together
from shelfwise.streaming import versioned as V
from shelfwise.streaming.state import disk_state

REJECT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("reason", T.StringType(), True),
])

# Marks the rows that name a key seen for the first time, beside the lines themselves.
NEW_KEY = "is_new_key"

_PARSE = {"order_feed": CL.parse_order_feed, "shipment_feed": CL.parse_shipment_feed}


def parsed_schema(spark: SparkSession, feed: str) -> T.StructType:
    empty = spark.createDataFrame([], SCHEMAS[feed])
    return _PARSE[feed](empty).schema


def clean_schema(spark: SparkSession, feed: str) -> T.StructType:
    return _repair(feed, spark.createDataFrame([], parsed_schema(spark, feed)), CL.AS_OF).schema


def _repair(feed: str, first: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Status and carrier repairs of first lines; for orders also the date rule."""
    if feed == "order_feed":
        repaired = first.withColumn(
            "order_status", CL.repair_status(F.col("order_status"), ORDER_STATUSES))
        return CL.drop_bad_dates(repaired, as_of)
    return first.select(
        "line_no", "shipment_id", "order_id",
        CL.fill_blank_carrier(F.col("carrier")).alias("carrier"),
        CL.repair_status(F.col("status"), SHIPMENT_STATUSES).alias("status"),
    )


def _date_reason(feed: str, as_of: str | dt.date):
    if feed != "order_feed":
        return F.lit(None).cast("string")
    return (F.when(F.col("order_date").isNull(), F.lit("bad_date"))
            .when(CL.after_day(F.col("order_date"), as_of), F.lit("future_date")))


class FeedCleaningStream:
    """Folders and batch logic of one feed's continuous cleaning."""

    def __init__(self, spark: SparkSession, feed: str, state_dir: str,
                 as_of: str | dt.date = CL.AS_OF):
        if feed not in _PARSE:
            raise ValueError(f"no stream cleaning for {feed}")
        self.spark, self.feed, self.as_of = spark, feed, as_of
        self.keys = FEED_KEYS[feed]
        self.clean_dir = f"{state_dir}/clean"
        self.reject_dir = f"{state_dir}/rejects"
        self.checkpoint = f"{state_dir}/checkpoint"
        self.parsed_schema = parsed_schema(spark, feed)
        self.clean_schema = clean_schema(spark, feed)

    def arrivals(self, lines: DataFrame) -> DataFrame:
        """The parsed lines of a stream, and a row for every key that no earlier line had."""
        parsed = _PARSE[self.feed](lines)
        new_keys = parsed.select(*self.keys).dropDuplicates().withColumn(NEW_KEY, F.lit(True))
        return parsed.withColumn(NEW_KEY, F.lit(False)).unionByName(new_keys, allowMissingColumns=True)

    def flag_first(self, arrivals: DataFrame) -> DataFrame:
        """The lines of one batch with ``is_first``: the lowest line of a key that is new in it.

        Keys with one line that are new need no mark, so only the others are joined back.
        """
        names = {k: f"key_{k}" for k in self.keys}
        marked = (
            arrivals.groupBy(*self.keys)
            .agg(F.count("line_no").alias("copies"), F.min("line_no").alias("first_line"), F.bool_or(NEW_KEY).alias("is_new"))
            .filter("copies > 1 OR NOT is_new").withColumnsRenamed(names)
        )
        lines = arrivals.filter(~F.col(NEW_KEY)).select(*self.parsed_schema.fieldNames())
        joined = lines.join(marked, [lines[k].eqNullSafe(marked[name]) for k, name in names.items()], "left")
        first = F.col("is_new").isNull() | (F.col("is_new") & (F.col("line_no") == F.col("first_line")))
        return joined.select(*lines.columns, first.alias("is_first"))

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        arrivals = arrivals.persist()  # read for the lines and for their keys, but looked up in the state once
        flagged = self.flag_first(arrivals).persist()
        try:
            first = flagged.filter("is_first").drop("is_first")
            reason = F.when(F.col("is_first"), _date_reason(self.feed, self.as_of)).otherwise("duplicate")
            rejected = flagged.select(F.lit(self.feed).alias("feed"), "line_no", reason.alias("reason")).filter("reason IS NOT NULL")
            run_together([
                lambda: V.write_batch(_repair(self.feed, first, self.as_of), self.clean_dir, batch_id),
                lambda: V.write_batch(rejected, self.reject_dir, batch_id),
            ])
        finally:
            flagged.unpersist()
            arrivals.unpersist()

    def start(self, source_dir: str, file_glob: str | None = None,
              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start the stream over the feed files in ``source_dir``."""
        for path, schema in ((self.clean_dir, self.clean_schema),
                             (self.reject_dir, REJECT_SCHEMA)):
            V.ensure_table(self.spark, path, schema)
        reader = self.spark.readStream.schema(SCHEMAS[self.feed])
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (self.arrivals(reader.parquet(source_dir)).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        with disk_state(self.spark):
            return writer.start()

    def clean_table(self) -> DataFrame:
        """The maintained clean table, readable while the stream runs."""
        return V.read_table(self.spark, self.clean_dir, self.clean_schema).drop(V.BATCH)

    def rejects(self) -> DataFrame:
        """Removed lines with their reason: duplicate, bad_date or future_date."""
        return V.read_table(self.spark, self.reject_dir, REJECT_SCHEMA).drop(V.BATCH)
