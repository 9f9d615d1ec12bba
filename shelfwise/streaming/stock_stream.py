"""Stock updates applied continuously to the inventory snapshot.

The stream reads stock update files; each micro-batch keeps its latest update
per key as one partition of a change table, and readers see the latest snapshot
version with the changes since applied. Per key the highest update_seq wins
whole, even when it arrives in an earlier batch than a lower one or carries an
older timestamp. A batch that is run again replaces its own partition, so with
the stream checkpoint no update is lost or applied twice.

Every ``compact_every`` batches the changes are folded into a new snapshot
version, so a read merges a bounded number of batches however long the stream
has run. A version is written to a folder of its own and counts only once the
version table names it: a crash in between leaves the earlier version in use and
an unnamed folder behind. Versions keep each key's update_seq, so an update that
arrives after a later one was folded in still loses to it.

Scale: a batch reads and writes nothing but its own updates. A compaction is one
grouped aggregate over the snapshot and the changes since the last one. Nothing
is deleted here; retire old versions and change partitions with the storage's own rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.upsert import SNAPSHOT_COLUMNS, latest_updates
from shelfwise.schemas import SCHEMAS
from shelfwise.streaming import versioned as V

CHANGE_SCHEMA = SCHEMAS["stock_updates"]
VERSION_SCHEMA = T.StructType([T.StructField("through", T.LongType()), T.StructField("path", T.StringType())])
COMPACT_EVERY = 50
# Sequence of a row that no update has touched: any update replaces it.
UNTOUCHED = -(1 << 63)


class StockUpsertStream:
    """``snapshot`` has one row per key; it is read until the first compaction has replaced it."""

    def __init__(self, spark: SparkSession, state_dir: str, snapshot: DataFrame, compact_every: int = COMPACT_EVERY):
        self.spark, self.compact_every = spark, compact_every
        self.snapshot = snapshot.select(F.lit(UNTOUCHED).alias("update_seq"), *SNAPSHOT_COLUMNS)
        self.change_dir = f"{state_dir}/changes"
        self.version_dir = f"{state_dir}/versions"
        self.snapshot_dir = f"{state_dir}/snapshots"
        self.checkpoint = f"{state_dir}/checkpoint"

    def process(self, updates: DataFrame, batch_id: int) -> None:
        V.write_batch(latest_updates(updates).select(*CHANGE_SCHEMA.fieldNames()), self.change_dir, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def latest_version(self) -> tuple[int, DataFrame]:
        """The last batch that the latest snapshot version holds (-1 for the starting one), and its rows."""
        versions = V.read_table(self.spark, self.version_dir, VERSION_SCHEMA)
        latest = versions.agg(F.max(F.struct("through", V.BATCH, "path"))).first()[0]
        if latest is None:
            return -1, self.snapshot
        return latest["through"], self.spark.read.schema(CHANGE_SCHEMA).parquet(latest["path"])

    def merged(self, through: int | None = None) -> DataFrame:
        """The newest row per key, with its update_seq, after the changes of all batches up to ``through``."""
        done, rows = self.latest_version()
        changes = V.read_table(self.spark, self.change_dir, CHANGE_SCHEMA).where(F.col(V.BATCH) > done)
        if through is not None:
            changes = changes.where(F.col(V.BATCH) <= through)
        return latest_updates(rows.unionByName(changes.drop(V.BATCH)))

    def compact(self, through: int) -> None:
        """Fold the changes of all batches up to ``through`` into a new snapshot version."""
        path = f"{self.snapshot_dir}/{through}-{uuid.uuid4().hex}"
        self.merged(through).select(*CHANGE_SCHEMA.fieldNames()).write.parquet(path)
        V.write_batch(self.spark.createDataFrame([(through, path)], VERSION_SCHEMA), self.version_dir, through)

    def start(self, source_dir: str, file_glob: str | None = None,
              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
        V.ensure_table(self.spark, self.change_dir, CHANGE_SCHEMA)
        V.ensure_table(self.spark, self.version_dir, VERSION_SCHEMA)
        reader = self.spark.readStream.schema(CHANGE_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (reader.parquet(source_dir).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current_snapshot(self) -> DataFrame:
        """The snapshot with every change so far applied, one row per key."""
        return self.merged().select(*SNAPSHOT_COLUMNS)
