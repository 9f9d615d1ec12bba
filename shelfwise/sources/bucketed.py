"""Tables stored in the catalog so that orders and shipments join without a shuffle.

Many jobs join the order book with the shipments on ``order_id``, and each one
shuffles both tables for it. Stored once in equally many buckets of that id, they
are joined bucket by bucket: a job reads both sides where they lie. Jobs take
such a database in place of a data folder, as ``catalog:<database>``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelfwise.schemas import SCHEMAS
from shelfwise.sources.tables import CATALOG, read_table, table_path

BUCKETED_BY_ORDER = ("order_book", "shipments")


def store_by_order(spark: SparkSession, base: str, database: str, buckets: int = 200) -> str:
    """Store the order book and shipments of ``base`` in buckets of ``order_id``; returns the new base for jobs.

    The other tables of ``base`` are registered where they lie, and tables it
    lacks are left out. The database must exist and must not hold these tables
    yet. Choose ``buckets`` so that one of them fits a task, about 256 MB of the
    larger table. A bucket is one file, sorted, so a join needs no further sort.
    """
    for name in SCHEMAS:
        try:
            table = read_table(spark, base, name)
        except AnalysisException:
            continue
        if name in BUCKETED_BY_ORDER:
            table.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id").saveAsTable(f"{database}.{name}")
        else:
            spark.catalog.createTable(f"{database}.{name}", path=table_path(base, name), source="parquet", schema=SCHEMAS[name])
    return f"{CATALOG}{database}"
