"""Insight jobs: carrier performance, best sellers, shortages and the executive summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import carriers as C
from shelfwise.operators import insights as I
from shelfwise.operators import products as P
from shelfwise.operators import shortages as S
from shelfwise.operators.demand import AS_OF
from shelfwise.operators.labels import insight_labels
from shelfwise.operators.lateness import LEARN_UNTIL
from shelfwise.operators.lateness import late_delivery_risk as lateness
from shelfwise.session import run_dir
from shelfwise.sources.exports import export_csv, materialize, run_together
from shelfwise.sources.tables import read_table


def _perf(spark: SparkSession, base: str) -> DataFrame:
    return C.carrier_performance(read_table(spark, base, "shipments"))


def _sales(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    return P.product_sales(read_table(spark, base, "order_book"),
                           read_table(spark, base, "products"), as_of)


def _classified(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    tables = [read_table(spark, base, name) for name in
              ("stock_snapshot", "order_book", "shipments", "warehouses", "products")]
    return S.classify_inventory(*tables, as_of=as_of)


# carriers

def carrier_performance(spark: SparkSession, base: str) -> DataFrame:
    """Delivery speed, delay and on-time rate per carrier and service level, sorted."""
    return C.sort_carriers(_perf(spark, base))


def carrier_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per carrier from its service levels' rounded figures."""
    return C.carrier_summary(_perf(spark, base)).orderBy("carrier_id")


def carrier_service_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Delivered shipments per carrier in Express, Standard and Overnight columns."""
    return C.carrier_service_pivot(_perf(spark, base)).orderBy("carrier_id")


def best_worst_carrier(spark: SparkSession, base: str) -> DataFrame:
    """The carriers with the highest and the lowest mean on-time rate."""
    return C.best_worst_carrier(C.carrier_summary(_perf(spark, base)))


def shipment_delivery_days(spark: SparkSession, base: str) -> DataFrame:
    """Transit days, delay days and on-time flag for every shipment."""
    return C.shipment_delivery_days(read_table(spark, base, "shipments"))


def carrier_options(spark: SparkSession, base: str, buffer_days: int = 0) -> DataFrame:
    """Each shipment with the carriers offering its service level and their promised dates."""
    return C.carrier_options(read_table(spark, base, "shipments"),
                             read_table(spark, base, "carriers"), buffer_days)


# products

def product_sales(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Units, orders, revenue and customers per product over 90 days of fulfilled orders."""
    return _sales(spark, base, as_of)


def top_selling_products(spark: SparkSession, base: str, k: int = P.TOP_PRODUCTS,
                         as_of: str | dt.date = AS_OF) -> DataFrame:
    """The ``k`` best-selling products by units, ranked."""
    return P.top_selling_products(_sales(spark, base, as_of), k)


def top_category(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """The category most frequent among the best sellers."""
    return P.top_category(P.top_selling_products(_sales(spark, base, as_of)))


def approx_product_reach(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Sketch-based distinct orders and customers per product, with exact units."""
    return P.approx_product_reach(read_table(spark, base, "order_book"),
                                  read_table(spark, base, "products"), as_of)


# shortages

def inventory_shortages(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Every stocked product at every known warehouse classified by days of stock, sorted."""
    return S.inventory_shortages(_classified(spark, base, as_of))


def stock_status_pivot(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Rows per warehouse name and stock status, all four statuses present."""
    return S.stock_status_pivot(_classified(spark, base, as_of)).orderBy("warehouse_name")


def urgent_warehouses(spark: SparkSession, base: str, k: int = 3,
                      as_of: str | dt.date = AS_OF) -> DataFrame:
    """The first ``k`` warehouse names, in id order, with an out-of-stock product."""
    return S.urgent_warehouses(_classified(spark, base, as_of), k)


def shortage_listing(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Every short product with its available units, by warehouse name and severity."""
    return S.shortage_listing(_classified(spark, base, as_of))


def warehouses_with_shortage(spark: SparkSession, base: str,
                             as_of: str | dt.date = AS_OF) -> DataFrame:
    """Warehouse names with at least one product that is not ADEQUATE."""
    return S.warehouses_with_shortage(_classified(spark, base, as_of)).orderBy("warehouse_name")


# summary

def executive_summary(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """One row: best-seller revenue, mean delivery days, critical items, best carrier."""
    return I.executive_summary(P.top_selling_products(_sales(spark, base, as_of)), _perf(spark, base),
                               _classified(spark, base, as_of))


def distinct_dimension_values(spark: SparkSession, base: str,
                              as_of: str | dt.date = AS_OF) -> DataFrame:
    """Distinct categories, warehouse names and carriers in the insight results."""
    return I.distinct_dimension_values(P.top_selling_products(_sales(spark, base, as_of)),
                                       _classified(spark, base, as_of), _perf(spark, base))


def insight_display_labels(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Readable labels for the carriers, best sellers and shortages of the insights report."""
    perf = _perf(spark, base)
    return insight_labels(perf, C.carrier_summary(perf), P.top_selling_products(_sales(spark, base, as_of)),
                          S.filter_shortages(_classified(spark, base, as_of)))


def supply_chain_insights(spark: SparkSession, base: str, as_of: str | dt.date = AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Compute the three base analytics once, export them as CSV, return the summary.

    Carrier performance, the top products and the inventory shortages are each
    written once as Parquet under ``out_dir``; the CSV exports and the summary
    read those tables, so no base analytic is computed twice.
    """
    out = out_dir or run_dir(spark, "insights")
    perf, top, short = run_together([
        lambda: materialize(_perf(spark, base), f"{out}/carrier_performance"),
        lambda: materialize(P.top_selling_products(_sales(spark, base, as_of)), f"{out}/top_products"),
        lambda: materialize(_classified(spark, base, as_of), f"{out}/inventory_shortages"),
    ])
    run_together([
        lambda: export_csv(C.sort_carriers(perf), f"{out}/carrier_performance.csv", skip_empty=False),
        lambda: export_csv(top.orderBy("rank"), f"{out}/top_products.csv", skip_empty=False),
        lambda: export_csv(S.inventory_shortages(short), f"{out}/inventory_shortages.csv",
                           skip_empty=False),
    ])
    return I.executive_summary(top, perf, short)


def late_delivery_risk(spark: SparkSession, base: str, learn_until: str | dt.date = LEARN_UNTIL) -> DataFrame:
    """How likely each shipment that leaves after ``learn_until`` is to arrive late."""
    return lateness(read_table(spark, base, "shipments"), learn_until)
