"""Human-readable labels for report rows, built JVM-side from the rounded figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """Whole number with comma thousands separators (1234567 -> '1,234,567')."""
    return F.format_number(c, 0)


def decimal_text(c: Column, digits: int) -> Column:
    """A value already rounded to ``digits`` in shortest decimal form, at least one decimal.

    For such values the shortest round-trip form is the fixed-point text with
    trailing zeros removed ('2.00' -> '2.0', '0.10' -> '0.1', '51.25' -> '51.25').
    """
    fixed = F.regexp_replace(F.format_number(c, digits), ",", "")
    trimmed = F.regexp_replace(fixed, "0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def fixed_text(c: Column, digits: int) -> Column:
    """A value with exactly ``digits`` decimals and no separators ('1234.5')."""
    return F.regexp_replace(F.format_number(c, digits), ",", "")


def money_text(c: Column) -> Column:
    """An amount with a dollar sign and grouped thousands ('$67,359.64')."""
    return F.concat(F.lit("$"), F.format_number(c, 2))


def percent_text(c: Column, digits: int = 1) -> Column:
    """A percentage rounded for display ('56.7%')."""
    return F.concat(fixed_text(c, digits), F.lit("%"))


def status_text(c: Column) -> Column:
    """A stock status as words ('OUT_OF_STOCK' -> 'OUT OF STOCK')."""
    return F.regexp_replace(c, "_", " ")


def restock_labels(top: DataFrame, by_warehouse: DataFrame) -> DataFrame:
    """Labels for the top restock priorities, with their warehouse's totals."""
    summary = by_warehouse.select(
        "warehouse_id",
        F.concat(F.col("warehouse_id"), F.lit(": "), F.col("products_to_restock").cast("string"),
                 F.lit(" products, "), thousands(F.col("total_units")),
                 F.lit(" total units")).alias("summary_label"),
    )
    return top.join(summary, "warehouse_id", "left").select(
        "priority", "product_id", "warehouse_id",
        thousands(F.col("recommended_restock_quantity")).alias("quantity_label"),
        F.concat(F.coalesce(decimal_text(F.col("urgency_score"), 1), F.lit("None")),
                 F.lit("%")).alias("urgency_label"),
        F.concat(decimal_text(F.col("sales_velocity_per_day"), 2), F.lit("/day")).alias("velocity_label"),
        "summary_label",
    )


def insight_labels(performance: DataFrame, summary: DataFrame, best_sellers: DataFrame, shortages: DataFrame) -> DataFrame:
    """Labels of the insights report: (section, item, part, label).

    One per carrier and service level, one per carrier, three per best seller
    (units, revenue, customers) and one per product short at a warehouse.
    """
    def rows(source: DataFrame, section: str, item: str, part: Column, *label: Column | str) -> DataFrame:
        words = F.concat(*(F.lit(x) if isinstance(x, str) else x for x in label))
        return source.select(F.lit(section).alias("section"), F.col(item).alias("item"),
                             part.cast("string").alias("part"), words.alias("label"))

    days, on_time = fixed_text(F.col("avg_delivery_days"), 1), percent_text(F.col("on_time_percentage"))
    shipped = F.col("total_shipments").cast("string")
    figures = F.array(*(F.struct(F.lit(part).alias("part"), text.alias("text")) for part, text in (
        ("units", thousands(F.col("total_units_sold"))), ("revenue", money_text(F.col("total_revenue"))),
        ("customers", F.col("unique_customers").cast("string")))))
    return (
        rows(performance, "carrier", "carrier_id", F.col("service_level"), days, " days avg, ", on_time, " on-time, ", shipped, " shipments")
        .union(rows(summary, "carrier total", "carrier_id", F.lit(None), days, " days, ", on_time, " on-time, ", shipped, " total shipments"))
        .union(rows(best_sellers.select("product_id", F.inline(figures)), "product", "product_id", F.col("part"), F.col("text")))
        .union(rows(shortages, "shortage", "warehouse_id", F.col("product_id"), status_text(F.col("stock_status")), ": ",
                    F.coalesce("product_name", F.lit("None")), " (", F.col("available_stock").cast("string"), " units)"))
    )
