"""Feed-level reports: row counts, missing values, defect counts, rejects and previews.

Each report scans a feed once per distinct aggregation it needs: row-level
checks are one global aggregate (one partial row per task), and duplicate keys
one grouped aggregate; the one-row results are reshaped with ``unpivot``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import is_blank
from shelfwise.operators import cleaning as CL
from shelfwise.operators.ranking import top_k
from shelfwise.schemas import FEED_KEYS, ORDER_STATUSES, SHIPMENT_STATUSES

AS_OF = CL.AS_OF


def parsed_feed(name: str, raw: DataFrame) -> DataFrame:
    parse = {"order_feed": CL.parse_order_feed, "stock_feed": CL.parse_stock_feed,
             "shipment_feed": CL.parse_shipment_feed}[name]
    return parse(raw)


def clean_feed(name: str, raw: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    if name == "order_feed":
        return CL.clean_order_feed(raw, as_of)
    if name == "stock_feed":
        return CL.clean_stock_feed(raw)
    return CL.clean_shipment_feed(raw)


def _long(one_row: DataFrame, feed: str, labels: dict[str, tuple[str, str | None]],
          value_name: str) -> DataFrame:
    """Reshape a one-row aggregate into (feed, check, column, value) rows."""
    long = one_row.unpivot([], list(labels), "metric", value_name)
    check_of = F.create_map(*[F.lit(x) for m, (check, _) in labels.items() for x in (m, check)])
    column_of = F.create_map(*[F.lit(x).cast("string") for m, (_, col) in labels.items()
                               for x in (m, col)])
    metric = F.col("metric")
    return long.select(
        F.lit(feed).alias("feed"),
        check_of[metric].alias("check"),
        column_of[metric].alias("column"),
        F.col(value_name).cast("bigint").alias(value_name),
    )


def null_profile(name: str, raw: DataFrame) -> DataFrame:
    """Missing values per column after parsing: (feed, column, nulls), zeros included."""
    parsed = parsed_feed(name, raw)
    counts = parsed.agg(*(F.count_if(F.col(c).isNull()).alias(f"n{i}")
                          for i, c in enumerate(parsed.columns)))
    labels = {f"n{i}": ("null", c) for i, c in enumerate(parsed.columns)}
    return _long(counts, name, labels, "nulls").select("feed", "column", "nulls")


def quality_report(name: str, raw: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Count of each defect in one feed, before any repair: (feed, check, column, lines)."""
    parsed = parsed_feed(name, raw)
    checks: list[tuple[str, tuple[str, str | None], Column]] = [
        ("rows", ("rows", None), F.count(F.lit(1))),
    ]
    checks += [(f"n{i}", ("null", c), F.count_if(F.col(c).isNull()))
               for i, c in enumerate(parsed.columns)]
    if name == "order_feed":
        checks += [
            ("bad_status", ("invalid_status", None),
             F.count_if(CL.invalid_status(F.col("order_status"), ORDER_STATUSES))),
            ("future", ("future_date", None),
             F.count_if(F.coalesce(CL.after_day(F.col("order_date"), as_of), F.lit(False)))),
        ]
    elif name == "stock_feed":
        q = F.col("stock_quantity")
        checks += [
            ("negative", ("negative_stock", None), F.count_if(F.coalesce(q < 0, F.lit(False)))),
            ("fraction", ("non_integer_stock", None), F.count_if(CL.non_integer_stock(q))),
        ]
    else:
        checks += [
            ("bad_status", ("invalid_status", None),
             F.count_if(CL.invalid_status(F.col("status"), SHIPMENT_STATUSES))),
            ("blank", ("blank_carrier", None), F.count_if(is_blank(F.col("carrier")))),
        ]
    row_checks = parsed.agg(*(expr.alias(metric) for metric, _, expr in checks))
    row_long = _long(row_checks, name, {m: label for m, label, _ in checks}, "lines")
    keys = FEED_KEYS[name]
    repeated = (parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1)
                .agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("dups")))
    dup_long = _long(repeated, name, {"dups": ("duplicate_key", None)}, "lines")
    return row_long.unionByName(dup_long)


def rejects(name: str, raw: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Lines that cleaning removes, with the first reason in cleaning order.

    'duplicate' for any line that is not the first of its key; for orders then
    'bad_date' for a missing or unparseable date and 'future_date' for a day
    after ``as_of``.
    """
    flagged = CL.flag_duplicates(parsed_feed(name, raw), FEED_KEYS[name])
    reason = F.when(~F.col("is_first"), F.lit("duplicate"))
    if name == "order_feed":
        reason = (reason.when(F.col("order_date").isNull(), F.lit("bad_date"))
                  .when(CL.after_day(F.col("order_date"), as_of), F.lit("future_date")))
    return (flagged.select(F.lit(name).alias("feed"), "line_no", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def preview(name: str, clean: DataFrame, n: int = 5) -> DataFrame:
    """The first n clean rows in file order: (feed, position, line_no)."""
    top = top_k(clean.select("line_no"), [F.asc("line_no")], n, "position", ["line_no"])
    return top.select(F.lit(name).alias("feed"), "position", "line_no")


def row_count(source: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(source).alias("source"), "rows")
