"""Feed jobs: audits, cleaning, quality reports and order-shipment reconciliation."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning as CL
from shelfwise.operators import quality as Q
from shelfwise.operators import reconcile as RC
from shelfwise.plans.restock import recommendations
from shelfwise.schemas import FEED_KEYS, FEEDS
from shelfwise.session import run_dir
from shelfwise.sources.csv_feed import read_csv_feed
from shelfwise.sources.exports import materialize, run_together
from shelfwise.sources.feed_files import DELIVERED_AS, read_feed_files
from shelfwise.sources.tables import read_table

AS_OF = CL.AS_OF


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# audits

def feed_row_counts(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Lines of each raw feed and the number of restock recommendations."""
    return _union([Q.row_count(name, _feed(spark, base, name)) for name in FEEDS]
                  + [Q.row_count("restock_recommendations", recommendations(spark, base, as_of))])


def feed_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of each raw feed after parsing, zeros included."""
    return _union([Q.null_profile(name, _feed(spark, base, name)) for name in FEEDS])


def duplicate_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every line whose key repeats within its feed, with copies and the first-line flag."""
    return _union([
        CL.duplicate_lines(_feed(spark, base, name), FEED_KEYS[name])
        .select(F.lit(name).alias("feed"), "line_no", "copies", "is_first")
        for name in FEEDS
    ])


def invalid_order_status_rows(spark: SparkSession, base: str) -> DataFrame:
    """Order feed lines whose stripped status is not an allowed order status."""
    return CL.invalid_order_status_rows(_feed(spark, base, "order_feed"))


def invalid_shipment_status_rows(spark: SparkSession, base: str) -> DataFrame:
    """Shipment feed lines whose stripped status is not an allowed shipment status."""
    return CL.invalid_shipment_status_rows(_feed(spark, base, "shipment_feed"))


def future_order_rows(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Order feed lines whose parsed date falls on a day after ``as_of``."""
    return CL.future_order_rows(_feed(spark, base, "order_feed"), as_of)


def negative_stock_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stock feed lines whose parsed count is below zero."""
    return CL.negative_stock_rows(_feed(spark, base, "stock_feed"))


def non_integer_stock_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stock feed lines whose parsed count is missing or fractional."""
    return CL.non_integer_stock_rows(_feed(spark, base, "stock_feed"))


def blank_carrier_rows(spark: SparkSession, base: str) -> DataFrame:
    """Shipment feed lines with a missing or blank carrier."""
    return CL.blank_carrier_rows(_feed(spark, base, "shipment_feed"))


def feed_quality_report(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Count of every data-quality defect in the three raw feeds, before any repair."""
    return _union([Q.quality_report(name, _feed(spark, base, name), as_of) for name in FEEDS])


def feed_rejects(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """The raw lines that cleaning removes, each with the first reason that applies."""
    return _union([Q.rejects(name, _feed(spark, base, name), as_of) for name in FEEDS])


def feed_preview(spark: SparkSession, base: str, n: int = 5, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Positions and line numbers of the first ``n`` cleaned rows of each feed."""
    return _union([Q.preview(name, Q.clean_feed(name, _feed(spark, base, name), as_of), n)
                   for name in FEEDS])


# cleaning jobs: write the audits and the cleaned table, return the cleaned table

def _cleaning_job(spark: SparkSession, name: str, audits: dict[str, DataFrame],
                  clean: DataFrame, out_dir: str | None) -> DataFrame:
    out = out_dir or run_dir(spark, f"clean-{name}")
    writes = [lambda df=df, audit=audit: df.write.mode("errorifexists").parquet(f"{out}/audit/{audit}")
              for audit, df in audits.items()]
    results = run_together([*writes, lambda: materialize(clean, f"{out}/clean")])
    return results[-1]


def _audits(name: str, raw: DataFrame, as_of: str | dt.date = AS_OF) -> dict[str, DataFrame]:
    """The defects that are reported before a feed is repaired, by name of the report."""
    profile = {"null_profile": Q.null_profile(name, raw)}
    if name == "order_feed":
        return profile | {
            "duplicate_orders": CL.duplicate_lines(raw, CL.ORDER_KEYS),
            "invalid_status": CL.invalid_order_status_rows(raw),
            "future_dates": CL.future_order_rows(raw, as_of),
        }
    if name == "stock_feed":
        return profile | {
            "negative_stock": CL.negative_stock_rows(raw),
            "duplicate_keys": CL.duplicate_lines(raw, CL.STOCK_KEYS),
            "non_integer_stock": CL.non_integer_stock_rows(raw),
        }
    return profile | {
        "duplicate_shipments": CL.duplicate_lines(raw, CL.SHIPMENT_KEYS),
        "invalid_status": CL.invalid_shipment_status_rows(raw),
        "blank_carrier": CL.blank_carrier_rows(raw),
    }


def clean_order_feed(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Audit and clean the order feed; the audits and cleaned table are written under out_dir."""
    raw = _feed(spark, base, "order_feed")
    return _cleaning_job(spark, "orders", _audits("order_feed", raw, as_of), CL.clean_order_feed(raw, as_of), out_dir)


def clean_stock_feed(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Audit and clean the stock feed; the audits and cleaned table are written under out_dir."""
    raw = _feed(spark, base, "stock_feed")
    return _cleaning_job(spark, "stock", _audits("stock_feed", raw), CL.clean_stock_feed(raw), out_dir)


def clean_shipment_feed(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Audit and clean the shipment feed; the audits and cleaned table are written under out_dir."""
    raw = _feed(spark, base, "shipment_feed")
    return _cleaning_job(spark, "shipments", _audits("shipment_feed", raw), CL.clean_shipment_feed(raw), out_dir)


DELIVERED_COLUMNS = ["feed", "file_id", "record_no", "order_id", "customer_id", "product_id", "order_date", "order_status",
                     "quantity", "warehouse_id", "stock_quantity", "shipment_id", "carrier", "status"]


def csv_feed_cleaning(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Audit and clean the three feeds as delivered in CSV files; one row per record that stays.

    The parsed records, the audits and the cleaned table of each feed are written
    under out_dir. Columns that a feed doesn't have are NULL in its rows.
    """
    out = out_dir or run_dir(spark, "clean-delivered")
    files = read_table(spark, base, "feed_files")

    def clean(name: str) -> DataFrame:
        raw = materialize(read_feed_files(files, name), f"{out}/{name}/records")
        return _cleaning_job(spark, name, _audits(name, raw, as_of), Q.clean_feed(name, raw, as_of), f"{out}/{name}")

    cleaned = run_together([lambda name=name: clean(name).select(F.lit(DELIVERED_AS[name]).alias("feed"), "line_no.*", "*") for name in FEEDS])
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cleaned)
    return every.select(*DELIVERED_COLUMNS)


# reconciliation

def _pairs(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    orders = CL.clean_order_feed(_feed(spark, base, "order_feed"), as_of)
    shipments = CL.clean_shipment_feed(_feed(spark, base, "shipment_feed"))
    return RC.order_shipment_pairs(orders, shipments)


def order_shipment_reconciliation(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                                  out_dir: str | None = None) -> DataFrame:
    """Counts of unshipped orders, matches and mismatches over the cleaned feeds.

    The joined order-shipment rows are written under out_dir for drill-down,
    and the counts are computed from that written table.
    """
    out = out_dir or run_dir(spark, "reconciliation")
    pairs = materialize(_pairs(spark, base, as_of), f"{out}/order_shipment_rows")
    return RC.reconciliation_summary(pairs)


def order_shipment_matches(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Cleaned orders with each cleaned shipment, labelled Match or Mismatch."""
    return RC.order_shipment_matches(_pairs(spark, base, as_of))


def unshipped_orders(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Cleaned orders that no cleaned shipment names."""
    return RC.unshipped_orders(CL.clean_order_feed(_feed(spark, base, "order_feed"), as_of),
                               CL.clean_shipment_feed(_feed(spark, base, "shipment_feed")))


def status_match_counts(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Joined order-shipment rows per Match or Mismatch label."""
    return RC.status_match_counts(_pairs(spark, base, as_of))


def order_stock_enrichment(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Joined order-shipment rows with every warehouse's cleaned stock of the product."""
    return RC.order_stock_enrichment(_pairs(spark, base, as_of),
                                     CL.clean_stock_feed(_feed(spark, base, "stock_feed")))


def clean_csv_feed(spark: SparkSession, path: str, feed: str, as_of: str | dt.date = AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """Clean a feed delivered as headed CSV files: lines numbered in file order, then cleaned.

    Missing-value tokens in the CSV become NULL before the cleaning rules apply;
    the cleaned table is written once under out_dir and returned.
    """
    raw = read_csv_feed(spark, path, feed)
    out = out_dir or run_dir(spark, f"clean-csv-{feed}")
    return materialize(Q.clean_feed(feed, raw, as_of), f"{out}/clean").orderBy("line_no")
