"""Validation and repair of the three raw feeds: orders, stock counts and shipments.

Every feed value arrives as text. Cleaning parses and strips first, then keeps
the first line (lowest ``line_no``) per key, then repairs values, and for
orders finally drops missing and future dates. Because dedup comes first, an
order whose first line has a bad date is dropped even if a later copy is good.

Scale: "first line per key" is a ``min(struct(line_no, ...))`` aggregate, not a
window. The aggregate runs partially in every task before the shuffle, so a key
that holds a third of the feed leaves each task as a single row. Duplicate
audits aggregate per key the same way and join the small table of repeated
keys back to the lines; adaptive execution broadcasts it or splits skewed
partitions of that join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.metrics import as_date
from shelfwise.functions.parsing import is_blank, parse_number, parse_order_timestamp, strip_text
from shelfwise.schemas import ORDER_STATUSES, SHIPMENT_STATUSES, UNKNOWN

AS_OF = "2026-06-30"
ORDER_KEYS = ("order_id",)
STOCK_KEYS = ("product_id", "warehouse_id")
SHIPMENT_KEYS = ("shipment_id",)
MOST_STOCK = (1 << 63) - 1


# generic line operations

def keep_first(lines: DataFrame, keys: tuple[str, ...], order: str = "line_no") -> DataFrame:
    """The line with the lowest ``order`` value per key; NULL keys form one group.

    Only keys and line numbers are aggregated, and only repeated keys joined back.
    """
    return flag_duplicates(lines, keys, order).filter("is_first").select(*lines.columns)


def flag_duplicates(lines: DataFrame, keys: tuple[str, ...], order: str = "line_no",
                    only_repeated: bool = False) -> DataFrame:
    """Every line with ``copies`` (lines sharing its key) and ``is_first`` (lowest line).

    Keys are compared as sent, NULL equal to NULL. Only repeated keys are
    joined back, so the lookup side is the small set of duplicates; with
    ``only_repeated`` the join is inner and only lines of repeated keys come out.
    """
    key_alias = [f"dup_key_{i}" for i in range(len(keys))]
    repeated = (
        lines.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("dup_copies"), F.min(order).alias("dup_first"))
        .filter(F.col("dup_copies") > 1)
        .select(*(F.col(k).alias(a) for k, a in zip(keys, key_alias)), "dup_copies", "dup_first")
    )
    on = [lines[k].eqNullSafe(repeated[a]) for k, a in zip(keys, key_alias)]
    joined = lines.join(repeated, on, "inner" if only_repeated else "left")
    return joined.select(
        *lines.columns,
        F.coalesce(F.col("dup_copies"), F.lit(1)).cast("bigint").alias("copies"),
        (F.col("dup_first").isNull() | (F.col(order) == F.col("dup_first"))).alias("is_first"),
    )


def duplicate_lines(lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Every line whose key occurs on two or more lines, the first included."""
    return flag_duplicates(lines, keys, only_repeated=True)


def repair_status(status: Column, allowed: tuple[str, ...]) -> Column:
    """Values outside ``allowed`` (NULL and empty included) become Unknown."""
    return F.when(status.isin(*allowed), status).otherwise(F.lit(UNKNOWN))


def invalid_status(status: Column, allowed: tuple[str, ...]) -> Column:
    """True for a status outside ``allowed``, NULL included."""
    return ~F.coalesce(status.isin(*allowed), F.lit(False))


def after_day(ts: Column, as_of: str | dt.date) -> Column:
    """The timestamp falls on a day after ``as_of``; any time on ``as_of`` itself is not."""
    return F.to_date(ts) > as_date(as_of)


# order feed

def parse_order_feed(raw: DataFrame) -> DataFrame:
    """Dates parsed to TIMESTAMP_NTZ, status stripped; ids and quantity as sent."""
    return raw.select(
        "line_no", "order_id", "customer_id", "product_id",
        parse_order_timestamp(F.col("order_date")).alias("order_date"),
        strip_text(F.col("order_status")).alias("order_status"),
        "quantity",
    )


def drop_bad_dates(orders: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Orders with a parsed date on or before ``as_of``; missing and future dates go."""
    return orders.filter(F.col("order_date").isNotNull() & ~after_day(F.col("order_date"), as_of))


def clean_order_feed(raw: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """One row per surviving order: first line, status repaired, valid past date."""
    first = keep_first(parse_order_feed(raw), ORDER_KEYS)
    repaired = first.withColumn("order_status", repair_status(F.col("order_status"), ORDER_STATUSES))
    return drop_bad_dates(repaired, as_of)


def invalid_order_status_rows(raw: DataFrame) -> DataFrame:
    """Lines whose stripped status is not an allowed order status."""
    parsed = parse_order_feed(raw)
    return parsed.filter(invalid_status(F.col("order_status"), ORDER_STATUSES)).select(
        "line_no", "order_id", "order_status")


def future_order_rows(raw: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Lines whose parsed date is on a day after ``as_of``."""
    parsed = parse_order_feed(raw)
    return parsed.filter(after_day(F.col("order_date"), as_of)).select(
        "line_no", "order_id", "order_date")


# stock feed

def parse_stock_feed(raw: DataFrame) -> DataFrame:
    """Stock counts parsed to DOUBLE (NULL when not a plain number); ids as sent."""
    return raw.select("line_no", "product_id", "warehouse_id",
                      parse_number(F.col("stock_quantity")).alias("stock_quantity"))


def clamp_stock(stock: DataFrame) -> DataFrame:
    """Negative stock counts become 0; missing counts stay missing."""
    q = F.col("stock_quantity")
    return stock.withColumn("stock_quantity", F.when(q < 0, F.lit(0.0)).otherwise(q))


def stock_to_integer(stock: DataFrame) -> DataFrame:
    """Missing counts become 0; others are truncated toward zero to BIGINT, at most its greatest value."""
    count = F.coalesce(F.col("stock_quantity"), F.lit(0.0))
    whole = F.when(count >= float(MOST_STOCK), F.lit(MOST_STOCK)).otherwise(count.try_cast("bigint"))
    return stock.withColumn("stock_quantity", F.coalesce(whole, F.lit(0)).cast("bigint"))


def clean_stock_feed(raw: DataFrame) -> DataFrame:
    """One integer, non-negative stock count per (product_id, warehouse_id)."""
    first = keep_first(clamp_stock(parse_stock_feed(raw)), STOCK_KEYS)
    return stock_to_integer(first).select("line_no", "product_id", "warehouse_id", "stock_quantity")


def negative_stock_rows(raw: DataFrame) -> DataFrame:
    """Lines whose parsed stock count is negative."""
    return parse_stock_feed(raw).filter(F.col("stock_quantity") < 0)


def non_integer_stock(q: Column) -> Column:
    """Missing, or with a non-zero fractional part (7.0 and 30e1 are whole)."""
    return q.isNull() | (q != F.floor(q))


def non_integer_stock_rows(raw: DataFrame) -> DataFrame:
    """Lines whose parsed stock count is missing or fractional."""
    return parse_stock_feed(raw).filter(non_integer_stock(F.col("stock_quantity")))


# shipment feed

def parse_shipment_feed(raw: DataFrame) -> DataFrame:
    """Carrier and status stripped; ids as sent."""
    return raw.select("line_no", "shipment_id", "order_id",
                      strip_text(F.col("carrier")).alias("carrier"),
                      strip_text(F.col("status")).alias("status"))


def fill_blank_carrier(carrier: Column) -> Column:
    """A stripped carrier that is NULL or empty becomes Unknown."""
    return F.when(carrier.isNull() | (carrier == ""), F.lit(UNKNOWN)).otherwise(carrier)


def clean_shipment_feed(raw: DataFrame) -> DataFrame:
    """One row per shipment_id: first line, status repaired, blank carrier Unknown."""
    first = keep_first(parse_shipment_feed(raw), SHIPMENT_KEYS)
    return first.select(
        "line_no", "shipment_id", "order_id",
        fill_blank_carrier(F.col("carrier")).alias("carrier"),
        repair_status(F.col("status"), SHIPMENT_STATUSES).alias("status"),
    )


def invalid_shipment_status_rows(raw: DataFrame) -> DataFrame:
    """Lines whose stripped status is not an allowed shipment status."""
    parsed = parse_shipment_feed(raw)
    return parsed.filter(invalid_status(F.col("status"), SHIPMENT_STATUSES)).select(
        "line_no", "shipment_id", "status")


def blank_carrier_rows(raw: DataFrame) -> DataFrame:
    """Lines whose carrier is NULL, empty or white space only; the carrier as stripped."""
    parsed = parse_shipment_feed(raw)
    return parsed.filter(is_blank(F.col("carrier"))).select("line_no", "shipment_id", "carrier")
