"""Scans of the supply-chain tables.

Each table is one Parquet dataset ``<base>/<name>.parquet`` read under its fixed
schema, so column pruning and filter pushdown reach the Parquet reader. A base
``catalog:<database>`` names a database of the session's catalog instead of a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import SCHEMAS


CATALOG = "catalog:"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """An entity table or raw feed under its fixed schema."""
    if base.startswith(CATALOG):
        return spark.table(f"{base.removeprefix(CATALOG)}.{name}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def register_views(spark: SparkSession, base: str, names: tuple[str, ...] | None = None) -> list[str]:
    """Register tables of ``base`` as temporary views named after them, for SQL users.

    Missing tables are skipped; returns the names registered.
    """
    registered = []
    for name in names or tuple(SCHEMAS):
        try:
            read_table(spark, base, name).createOrReplaceTempView(name)
        except AnalysisException:
            continue
        registered.append(name)
    return registered


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows, by a count that sends one number per partition."""
    return df.count() <= max_rows


# Rows whose keys one task may hold in memory at once.
ROWS_PER_TASK = 1_000_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks must share the keys of the largest table, so that each holds about ROWS_PER_TASK."""
    return max(1, *(-(-df.count() // ROWS_PER_TASK) for df in tables))


def small_table(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it holds at most ``max_rows`` rows.

    A larger table is returned unchanged and joined by shuffle instead.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def small_result(df: DataFrame, max_rows: int) -> DataFrame:
    """Like ``small_table`` for an aggregate that should be computed once: small results are held as rows."""
    rows = df.limit(max_rows + 1).collect()
    return df if len(rows) > max_rows else F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


# Dimension tables with a handful of rows per business (warehouses, carriers).
DIMENSION_ROWS = 100_000
