"""Batch-partitioned tables that streaming jobs write from ``foreachBatch``.

Each micro-batch writes its output into its own partition ``batch_id=N`` with
dynamic partition overwrite, so a batch that is re-run after a failure replaces
exactly what its first attempt wrote and nothing else: together with the
stream checkpoint this makes every write exactly-once. Readers see committed
partitions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType(), True)])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty batch-partitioned table at ``path`` unless one exists."""
    empty = spark.createDataFrame([], with_batch(schema))
    empty.write.mode("ignore").partitionBy(BATCH).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All committed batches of a table, with their batch_id."""
    return spark.read.schema(with_batch(schema)).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing an earlier attempt."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def latest_batch(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> int | None:
    """The highest committed batch_id (below ``before`` if given), or None."""
    table = read_table(spark, path, schema)
    if before is not None:
        table = table.filter(F.col(BATCH) < before)
    return table.agg(F.max(BATCH)).first()[0]
