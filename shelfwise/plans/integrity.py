"""Integrity jobs over the entity tables and raw feeds, and the stock upsert job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import integrity as K
from shelfwise.operators.customers import validate_emails
from shelfwise.operators.upsert import upsert
from shelfwise.schemas import ENTITY_TABLES, FEEDS
from shelfwise.session import run_dir
from shelfwise.sources.exports import materialize
from shelfwise.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def required_value_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows lacking a required value, one row per missing column."""
    return _union([K.required_violations(t, read_table(spark, base, t))
                   for t in (*ENTITY_TABLES, *FEEDS)])


def duplicate_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Values of primary keys and unique columns held by more than one row."""
    t = {name: read_table(spark, base, name) for name in ENTITY_TABLES}
    tasks = K.key_tasks(t)
    return _union([K.duplicate_key_violations(name, t[name], cols, tasks[name]) for name, cols in K.UNIQUE_RULES])


def enum_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose status or service level lies outside the allowed values."""
    return _union([K.enum_violations(t, read_table(spark, base, t), c, allowed)
                   for t, c, allowed in K.ENUM_RULES])


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Rows referring to a customer, product, order, warehouse or carrier that does not exist."""
    t = {name: read_table(spark, base, name) for name in ENTITY_TABLES}
    small = K.small_parents(t)
    return _union([
        K.orphan_references(child, t[child], col, parent, t[parent], parent_col, small[parent])
        for child, col, parent, parent_col in K.REFERENCES
    ])


def date_order_violations(spark: SparkSession, base: str) -> DataFrame:
    """Shipments whose dates contradict each other or their order's date."""
    return K.date_order_violations(read_table(spark, base, "shipments"),
                                   read_table(spark, base, "order_book"))


def align_order_status(spark: SparkSession, base: str) -> DataFrame:
    """Each order's status aligned with its shipments' statuses."""
    return K.align_order_status(read_table(spark, base, "order_book"),
                                read_table(spark, base, "shipments"))


def integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Violations of every integrity rule, one row per check, table and rule.

    Counts come from count-only forms of the checks (no violating row is
    materialised), joined onto the list of every rule so unbroken rules show 0.
    """
    inventory = spark.createDataFrame(K.rule_inventory(), "check string, table_name string, rule string")
    t = {name: read_table(spark, base, name) for name in (*ENTITY_TABLES, *FEEDS)}
    small = K.small_parents(t)
    few = {name: t[name] for name, is_small in small.items() if is_small}
    counts = [K.scan_counts(name, df, few) for name, df in t.items()]
    counts.append(duplicate_key_violations(spark, base).groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations")).select(F.lit("duplicate").alias("check"),
                                                       "table_name", "rule", "violations"))
    counts.append(enum_violations(spark, base).groupBy("table_name", "column").agg(
        F.count(F.lit(1)).alias("violations")).select(
        F.lit("enum").alias("check"), "table_name", F.col("column").alias("rule"), "violations"))
    counts += [K.orphan_counts(child, t[child], col, parent, t[parent], parent_col, False)
               for child, col, parent, parent_col in K.REFERENCES if parent not in few]
    counts.append(K.date_order_counts(t["shipments"], t["order_book"]))
    return K.integrity_counts(counts, inventory)


def stock_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stock update batch to the snapshot and write the result as a new version.

    The merged snapshot goes to a new folder under out_dir; the input snapshot
    is never overwritten.
    """
    out = out_dir or run_dir(spark, "stock-snapshot")
    merged = upsert(read_table(spark, base, "stock_snapshot"), read_table(spark, base, "stock_updates"))
    return materialize(merged, f"{out}/version-1")


def customer_email_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every customer with email checks; is_invalid flags malformed addresses, is_shared those of several customers."""
    return validate_emails(read_table(spark, base, "shoppers"))
