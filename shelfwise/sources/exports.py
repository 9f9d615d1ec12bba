"""Sinks: CSV and JSON Lines exports and materialised tables.

Exports are directories of part files written in parallel by the executors;
``coalesce`` is never used to force a single file, so export cost stays
proportional to the data on any cluster size. Rows are written in the order
of the DataFrame, so a sorted DataFrame gives sorted part files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# CSV options that keep values exactly: quotes escaped by doubling, and no
# trimming of leading or trailing white space on either side of a round trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, skip_empty: bool = True) -> bool:
    """Write ``df`` as headed CSV; with ``skip_empty``, write nothing for no rows.

    Text with quotes, commas or padding reads back unchanged; NULL is an empty
    field, so an empty string reads back as NULL. Returns whether anything was
    written.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    return True


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, keeping NULL fields as ``null``."""
    df.write.option("ignoreNullFields", "false").mode("errorifexists").json(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    Later readers share the written result instead of recomputing the plan, and
    the lineage is cut at the write, so a lost executor only re-reads files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV export under a known schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def run_together(actions: list[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions at the same time and return their results in order.

    Each action is submitted from its own thread, so the scheduler can run the
    jobs side by side and keep every executor busy; the first failure is raised.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]
