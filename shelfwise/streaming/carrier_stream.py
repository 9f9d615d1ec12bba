"""Carrier delivery performance kept current as shipment records stream in.

Every figure of the carrier report is built from mergeable totals (count, sum,
least and greatest transit days, sum of delay days, on-time count), so the
stream keeps those totals per carrier and service level in Spark's state store
and each micro-batch only folds its new rows in. Late rows with old dates count
like any other: there is no time window and no watermark. The stream
checkpoint records progress, so a restart neither loses nor counts twice a
shipment; each batch writes the full (small) result table as its own
partition, and readers take the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions import metrics as M
from shelfwise.functions.rounding import round_scaled
from shelfwise.schemas import SCHEMAS
from shelfwise.streaming import versioned as V

TOTALS_SCHEMA = T.StructType([
    T.StructField("carrier_id", T.StringType(), True),
    T.StructField("service_level", T.StringType(), True),
    T.StructField("total_shipments", T.LongType(), True),
    T.StructField("sum_days", T.LongType(), True),
    T.StructField("min_days", T.IntegerType(), True),
    T.StructField("max_days", T.IntegerType(), True),
    T.StructField("sum_delay", T.LongType(), True),
    T.StructField("on_time", T.LongType(), True),
])


def delivery_totals(shipments: DataFrame) -> DataFrame:
    """Mergeable totals per carrier and service level over delivered shipments."""
    actual = F.col("actual_delivery")
    days = M.delivery_days(actual, F.col("ship_date"))
    return (
        shipments.filter(actual.isNotNull())
        .groupBy("carrier_id", "service_level")
        .agg(
            F.count(F.lit(1)).alias("total_shipments"),
            F.sum(days).cast("bigint").alias("sum_days"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
            F.sum(M.delay_days(actual, F.col("estimated_delivery"))).cast("bigint").alias("sum_delay"),
            F.count_if(M.on_time(actual, F.col("estimated_delivery"))).alias("on_time"),
        )
    )


def performance_from_totals(totals: DataFrame) -> DataFrame:
    """The carrier performance report from its totals, rounded as the batch report."""
    n = F.col("total_shipments")
    return totals.select(
        "carrier_id", "service_level", "total_shipments",
        round_scaled(F.col("sum_days").cast("double") / n, 2).alias("avg_delivery_days"),
        F.col("min_days").cast("bigint").alias("min_delivery_days"),
        F.col("max_days").cast("bigint").alias("max_delivery_days"),
        round_scaled(F.col("sum_delay").cast("double") / n, 2).alias("avg_delay_days"),
        round_scaled(F.col("on_time").cast("double") * F.lit(100.0) / n, 2).alias("on_time_percentage"),
    )


class CarrierPerformanceStream:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.result_dir = f"{state_dir}/totals"
        self.checkpoint = f"{state_dir}/checkpoint"

    def _write(self, totals: DataFrame, batch_id: int) -> None:
        V.write_batch(totals.select(*TOTALS_SCHEMA.fieldNames()), self.result_dir, batch_id)

    def start(self, source_dir: str, file_glob: str | None = None,
              files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
        V.ensure_table(self.spark, self.result_dir, TOTALS_SCHEMA)
        reader = self.spark.readStream.schema(SCHEMAS["shipments"])
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (delivery_totals(reader.parquet(source_dir)).writeStream
                  .outputMode("complete").foreachBatch(self._write)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def performance(self) -> DataFrame:
        """The current report: the totals of the latest committed batch."""
        latest = V.latest_batch(self.spark, self.result_dir, TOTALS_SCHEMA)
        totals = V.read_table(self.spark, self.result_dir, TOTALS_SCHEMA)
        if latest is None:
            return performance_from_totals(totals.limit(0))
        return performance_from_totals(totals.filter(F.col(V.BATCH) == latest))
