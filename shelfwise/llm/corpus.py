"""Reading corpus tables, writing intermediate tables and drawing bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import run_dir
from shelfwise.sources.tables import table_path


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``labels``, ``pages``, ``benchmark``) with the columns it has."""
    return spark.read.parquet(table_path(base, name))


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps don't recompute it."""
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(ids: DataFrame, column: str, rows: int) -> DataFrame:
    """At most ``rows`` distinct values of ``column``, picked by their hash: the same ones on every run."""
    picked = ids.select(column).where(F.col(column).isNotNull()).distinct()
    return picked.orderBy(F.xxhash64(column, F.lit("sample")), column).limit(rows)
