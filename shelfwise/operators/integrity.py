"""Integrity checks of the data model, each returning the violating rows.

Required values, primary and unique keys, allowed values, foreign keys and
date order are rules of the entity tables that the stores holding them do not
enforce; these jobs find every row that breaks one, so a data team can count,
quarantine or fix them.

Scale: each check is one scan of its table. Foreign-key checks broadcast the
parent keys when the parent is provably small and anti-join the child in one
map-side scan. The keys of larger tables are dealt over as many tasks as their
number asks for, so what one task holds in memory does not grow with the tables.
Rows pass by these keys as a stream: a hot product costs time, not memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import cleaning as CL
from shelfwise.schemas import (
    ENTITY_TABLES, FEEDS, ORDER_STATUSES, PRIMARY_KEYS, SCHEMAS, SERVICE_LEVELS, SHIPMENT_STATUSES,
)
from shelfwise.sources.exports import run_together
from shelfwise.sources.tables import has_at_most, tasks_for

# Columns the data model lets be NULL.
OPTIONAL_COLUMNS = {("shipments", "actual_delivery")}

# Primary keys and unique columns, as (table, columns).
UNIQUE_RULES: list[tuple[str, tuple[str, ...]]] = [
    ("products", ("product_id",)),
    ("shoppers", ("customer_id",)),
    ("shoppers", ("email",)),
    ("warehouses", ("warehouse_id",)),
    ("carriers", ("carrier_id", "service_level")),
    ("order_book", ("order_id",)),
    ("stock_snapshot", ("product_id", "warehouse_id")),
    ("shipments", ("shipment_id",)),
    ("shipments", ("tracking_number",)),
]

# Enumerated columns and their allowed values, as (table, column, values).
ENUM_RULES: list[tuple[str, str, tuple[str, ...]]] = [
    ("carriers", "service_level", SERVICE_LEVELS),
    ("shipments", "service_level", SERVICE_LEVELS),
    ("order_book", "order_status", ORDER_STATUSES),
    ("shipments", "shipment_status", SHIPMENT_STATUSES),
]

# Foreign keys, as (child table, child column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("order_book", "customer_id", "shoppers", "customer_id"),
    ("order_book", "product_id", "products", "product_id"),
    ("stock_snapshot", "product_id", "products", "product_id"),
    ("stock_snapshot", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments", "order_id", "order_book", "order_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments", "carrier_id", "carriers", "carrier_id"),
]

DATE_RULES = ("shipped_before_ordered", "estimated_before_shipped", "delivered_before_shipped")

# Tables referenced by their whole composite key; the others by their first column.
_COMPOSITE_REFS = {"carriers", "stock_snapshot"}

# Largest parent table whose keys are broadcast for a foreign-key check.
PARENT_KEY_ROWS = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_ref(table: str) -> Column:
    """Primary key values joined by '|' (line_no for a feed line)."""
    if table in FEEDS:
        return F.col("line_no").cast("string")
    keys = PRIMARY_KEYS[table] if table in _COMPOSITE_REFS else SCHEMAS[table].fieldNames()[:1]
    return F.concat_ws("|", *(F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys))


def required_columns(table: str) -> list[str]:
    return [c for c in SCHEMAS[table].fieldNames() if (table, c) not in OPTIONAL_COLUMNS]


def _feed_values(table: str, raw: DataFrame) -> DataFrame:
    """A feed as the cleaning jobs read it; a blank status or carrier counts as missing."""
    if table == "order_feed":
        parsed = CL.parse_order_feed(raw)
        return parsed.withColumn("order_status", F.nullif(F.col("order_status"), F.lit("")))
    if table == "stock_feed":
        return CL.parse_stock_feed(raw)
    parsed = CL.parse_shipment_feed(raw)
    return parsed.select("line_no", "shipment_id", "order_id",
                         F.nullif(F.col("carrier"), F.lit("")).alias("carrier"),
                         F.nullif(F.col("status"), F.lit("")).alias("status"))


def required_violations(table: str, df: DataFrame) -> DataFrame:
    """One row per row and missing required column: (source, row_ref, column)."""
    values = _feed_values(table, df) if table in FEEDS else df
    missing = F.array_compact(F.array(*(
        F.when(F.col(c).isNull(), F.lit(c)) for c in required_columns(table))))
    return values.select(F.lit(table).alias("source"), row_ref(table).alias("row_ref"),
                         F.explode(missing).alias("column"))


def duplicate_key_violations(table: str, df: DataFrame, columns: tuple[str, ...], tasks: int | None = None) -> DataFrame:
    """Values of a key held by two or more rows: (table_name, rule, value, occurrences).

    Nearly all values differ, so grouping holds about one entry per row. ``tasks``
    may carry an earlier count of the tasks that have to share them.
    """
    present = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in columns))
    keys = df.filter(present).select(*columns)
    tasks = tasks or tasks_for(df)
    if tasks > 1:
        keys = keys.repartition(tasks, *columns)
    return (
        keys.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("rule"),
                F.concat_ws("|", *(F.col(c).cast("string") for c in columns)).alias("value"),
                "occurrences")
    )


def enum_violations(table: str, df: DataFrame, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Rows with a non-NULL value outside the allowed set: (table_name, column, row_ref, value).

    Copies of a row report once.
    """
    bad = F.col(column).isNotNull() & ~F.col(column).isin(*allowed)
    return df.filter(bad).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column"),
        row_ref(table).alias("row_ref"), F.col(column).alias("value")).distinct()


def _orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
             parent_is_small: bool | None = None) -> DataFrame:
    """Child rows (with ``value``) whose non-NULL value has no parent row.

    A parent of at most PARENT_KEY_ROWS rows (checked by counting no more than
    that) has its keys broadcast, and the child is anti-joined in one map-side
    scan without a shuffle. The keys of a larger parent are dealt over tasks
    that hash their part of them and let the child rows pass, without sorting.
    """
    present = child.filter(F.col(column).isNotNull()).withColumn("value", F.col(column))
    keys = parent.select(F.col(parent_column).alias("value"))
    if parent_is_small is None:
        parent_is_small = has_at_most(parent, PARENT_KEY_ROWS)
    if parent_is_small:
        return present.join(F.broadcast(keys.distinct()), "value", "left_anti")
    tasks = tasks_for(child, parent)
    return present.repartition(tasks, "value").join(
        keys.repartition(tasks, "value").hint("shuffle_hash"), "value", "left_anti")


def orphan_references(child_table: str, child: DataFrame, column: str,
                      parent_table: str, parent: DataFrame, parent_column: str,
                      parent_is_small: bool | None = None) -> DataFrame:
    """Child rows whose non-NULL value has no parent: (child_table, column, row_ref, value).

    ``parent_is_small`` may carry an earlier check of the parent's size.
    """
    return _orphans(child, column, parent, parent_column, parent_is_small).select(
        F.lit(child_table).alias("child_table"), F.lit(column).alias("column"),
        row_ref(child_table).alias("row_ref"), "value")


def date_order_violations(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments whose dates contradict each other or the order date: (shipment_id, rule)."""
    ordered = orders.select("order_id", "order_date")
    joined = shipments.select("shipment_id", "order_id", "ship_date", "estimated_delivery",
                              "actual_delivery").join(ordered, "order_id", "left")
    ship = F.col("ship_date")
    broken = F.array_compact(F.array(
        F.when(ship < F.col("order_date"), F.lit(DATE_RULES[0])),
        F.when(F.col("estimated_delivery") < ship, F.lit(DATE_RULES[1])),
        F.when(F.col("actual_delivery") < ship, F.lit(DATE_RULES[2])),
    ))
    return joined.select("shipment_id", F.explode(broken).alias("rule"))


def status_from_shipments(shipments: DataFrame) -> DataFrame:
    """The status that an order's shipments imply: all Delivered gives Delivered, any other Shipped."""
    delivered = F.coalesce(F.col("shipment_status") == "Delivered", F.lit(False))
    return shipments.groupBy("order_id").agg(
        F.when(F.bool_and(delivered), "Delivered").otherwise("Shipped").alias("implied_status"))


def align_order_status(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipment status overrides order status; orders without shipments keep theirs."""
    joined = orders.select("order_id", "order_status").join(status_from_shipments(shipments), "order_id", "left")
    aligned = F.coalesce("implied_status", "order_status")
    return joined.select(
        "order_id", "order_status", aligned.alias("aligned_status"),
        (~aligned.eqNullSafe(F.col("order_status"))).alias("changed"),
    )


def rule_inventory() -> list[tuple[str, str, str]]:
    """Every (check, table_name, rule) the integrity report counts, zeros included."""
    rules = [("required", t, c) for t in (*ENTITY_TABLES, *FEEDS) for c in required_columns(t)]
    rules += [("duplicate", t, ",".join(cols)) for t, cols in UNIQUE_RULES]
    rules += [("enum", t, c) for t, c, _ in ENUM_RULES]
    rules += [("orphan", child, col) for child, col, _, _ in REFERENCES]
    rules += [("date_order", "shipments", r) for r in DATE_RULES]
    return rules


def rule_counts(table: str, rows: DataFrame, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Rows that break each (check, rule, condition): (check, table_name, rule, violations), one aggregate."""
    counts = rows.agg(*(F.count_if(broken).alias(f"c{i}") for i, (_, _, broken) in enumerate(rules)))
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                 F.col(f"c{i}").alias("violations")) for i, (check, rule, _) in enumerate(rules)))))


def scan_counts(table: str, df: DataFrame, small: dict[str, DataFrame]) -> DataFrame:
    """All that one scan of a table can count: missing required values, and values without a row in ``small`` parents.

    The parents' keys are broadcast, so the rows are never shuffled.
    """
    rows = _feed_values(table, df) if table in FEEDS else df
    rules = [("required", c, F.col(c).isNull()) for c in required_columns(table)]
    for child, column, parent, parent_column in REFERENCES:
        if child == table and parent in small:
            known = f"known_{column}"
            keys = small[parent].select(F.col(parent_column).alias(known)).distinct()
            rows = rows.join(F.broadcast(keys), F.col(column) == F.col(known), "left")
            rules.append(("orphan", column, F.col(column).isNotNull() & F.col(known).isNull()))
    return rule_counts(table, rows, rules)


def orphan_counts(child_table: str, child: DataFrame, column: str,
                  parent_table: str, parent: DataFrame, parent_column: str,
                  parent_is_small: bool | None = None) -> DataFrame:
    """Child rows without a parent: (check, table_name, rule, violations)."""
    return _orphans(child.select(column), column, parent, parent_column, parent_is_small).agg(
        F.count(F.lit(1)).alias("violations")).select(
        F.lit("orphan").alias("check"), F.lit(child_table).alias("table_name"),
        F.lit(column).alias("rule"), "violations")


def key_tasks(tables: dict[str, DataFrame]) -> dict[str, int]:
    """For every table with a unique key, how many tasks have to share its keys; the tables are counted together."""
    names = sorted({name for name, _ in UNIQUE_RULES})
    return dict(zip(names, run_together([lambda t=tables[name]: tasks_for(t) for name in names])))


def small_parents(tables: dict[str, DataFrame]) -> dict[str, bool]:
    """For every parent of a foreign key, whether it is small enough to broadcast its keys.

    The parents are checked once each, with the checks submitted together.
    """
    parents = sorted({parent for _, _, parent, _ in REFERENCES})
    checks = run_together([lambda t=tables[name]: has_at_most(t, PARENT_KEY_ROWS) for name in parents])
    return dict(zip(parents, checks))


def date_order_counts(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments breaking each date rule: (check, table_name, rule, violations), one aggregate."""
    joined = shipments.select("order_id", "ship_date", "estimated_delivery", "actual_delivery").join(
        orders.select("order_id", "order_date"), "order_id", "left")
    ship = F.col("ship_date")
    late = (ship < F.col("order_date"), F.col("estimated_delivery") < ship, F.col("actual_delivery") < ship)
    return rule_counts("shipments", joined, [("date_order", rule, broken) for rule, broken in zip(DATE_RULES, late)])


def integrity_counts(counts: list[DataFrame], inventory: DataFrame) -> DataFrame:
    """Violations per (check, table_name, rule), with 0 for rules nobody breaks."""
    # every count branch already yields one row per (check, table_name, rule)
    counted = _union(counts)
    return inventory.join(counted, ["check", "table_name", "rule"], "left").select(
        "check", "table_name", "rule",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
