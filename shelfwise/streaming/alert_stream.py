"""Restock alerts raised as stock updates stream in.

Every micro-batch stores its updates and the verdicts they bring about: on
themselves, and on the update that follows each of them. The last verdict on an
update holds, so updates that arrive late or out of order, in whatever batches,
lead to the same alerts. A batch reads the earlier updates of the keys it touches
and writes at most two verdicts per update. Both tables are partitioned by batch,
so a batch that is run again replaces its own rows and no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.alerts import available_updates, judge_updates
from shelfwise.operators.upsert import STOCK_KEYS
from shelfwise.schemas import SCHEMAS
from shelfwise.streaming import versioned as V

_KEYED = [T.StructField("update_seq", T.LongType()), *(T.StructField(k, T.StringType()) for k in STOCK_KEYS)]
UPDATE_SCHEMA = T.StructType([*_KEYED, T.StructField("available_quantity", T.LongType())])
VERDICT_SCHEMA = T.StructType([*_KEYED, T.StructField("available_stock", T.LongType()),
                               T.StructField("reorder_point", T.DoubleType()), T.StructField("raised", T.BooleanType())])


class RestockAlertStream:
    """``velocity`` and ``shipment_time`` set the reorder points; they are read by every batch, so pass written tables."""

    def __init__(self, spark: SparkSession, state_dir: str, snapshot: DataFrame, velocity: DataFrame,
                 shipment_time: DataFrame, **policy):
        self.spark, self.policy = spark, policy
        self.inputs = (snapshot, velocity, shipment_time)
        self.update_dir = f"{state_dir}/updates"
        self.verdict_dir = f"{state_dir}/verdicts"
        self.checkpoint = f"{state_dir}/checkpoint"

    def process(self, updates: DataFrame, batch_id: int) -> None:
        V.write_batch(available_updates(updates).distinct(), self.update_dir, batch_id)
        stored = V.read_table(self.spark, self.update_dir, UPDATE_SCHEMA)
        new = stored.where(F.col(V.BATCH) == batch_id)
        earlier = stored.where(F.col(V.BATCH) < batch_id).join(new.select(*STOCK_KEYS).distinct(), list(STOCK_KEYS), "left_semi")
        touched = new.withColumn("is_new", F.lit(True)).unionByName(earlier.withColumn("is_new", F.lit(False)))
        V.write_batch(judge_updates(touched, *self.inputs, **self.policy), self.verdict_dir, batch_id)

    def start(self, source_dir: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start the stream over the update files in ``source_dir``."""
        V.ensure_table(self.spark, self.update_dir, UPDATE_SCHEMA)
        V.ensure_table(self.spark, self.verdict_dir, VERDICT_SCHEMA)
        reader = self.spark.readStream.schema(SCHEMAS["stock_updates"])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (reader.parquet(source_dir).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def alerts(self) -> DataFrame:
        """The alerts raised so far, readable while the stream runs."""
        rest = [c for c in VERDICT_SCHEMA.fieldNames() if c != "update_seq"]
        last = V.read_table(self.spark, self.verdict_dir, VERDICT_SCHEMA).groupBy("update_seq").agg(
            F.max_by(F.struct(*rest), V.BATCH).alias("last"))
        return last.where("last.raised").select("update_seq", *(f"last.{c}" for c in rest if c != "raised"))
