"""Recommendations that follow changes equal those made anew from the whole tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.restock import RECOMMENDATION_COLUMNS, restock_recommendations
from shelfwise.operators.restock_table import RestockTable, Sources
from shelfwise.sources.tables import read_table
from tests.conftest import same_rows, spark_rows


@pytest.fixture(scope="module")
def latest(spark, odd_dir):
    return Sources(*(read_table(spark, odd_dir, name) for name in ("stock_snapshot", "order_book", "shipments")))


def anew(tables: Sources, as_of: str, **policy) -> list[tuple]:
    return spark_rows(restock_recommendations(*tables, as_of=as_of, **policy).select(*RECOMMENDATION_COLUMNS))


def part(column: str, of: int):
    """A share of rows by hash of ``column``; null counts as a value."""
    return F.pmod(F.xxhash64(column), F.lit(of))


def earlier(tables: Sources, step: int) -> Sources:
    """The tables before some orders, shipments and stock rows came, changed or went."""
    stock = F.when(part("product_id", 9) == step, F.col("stock_quantity") + 40).otherwise(F.col("stock_quantity"))
    status = F.when(part("order_id", 31) == step, "Pending").otherwise(F.col("order_status"))
    delivered = F.when(part("shipment_id", 300) != step, F.col("actual_delivery"))
    return Sources(
        tables.snapshot.where(part("product_id", 23) != step).withColumn("stock_quantity", stock),
        tables.orders.where(part("order_id", 29) != step).withColumn("order_status", status),
        tables.shipments.where(part("shipment_id", 200) != step).withColumn("actual_delivery", delivered))


def changes(before: Sources, now: Sources):
    """Ids of rows that are in one version only."""
    def differing(a, b, *keys):
        return a.exceptAll(b).select(*keys).union(b.exceptAll(a).select(*keys))
    orders = differing(before.orders, now.orders, "order_id").union(differing(before.shipments, now.shipments, "order_id"))
    return orders, differing(before.snapshot, now.snapshot, "product_id", "warehouse_id")


def test_any_sequence_of_changes_gives_the_full_result(spark, latest):
    table = RestockTable(spark, tempfile.mkdtemp(prefix="restock-"), fold_after=2)
    versions = [earlier(latest, 1), earlier(latest, 2), latest, earlier(latest, 3)]
    days = ["2026-06-28", "2026-06-30", "2026-06-30", "2026-06-20"]
    table.rebuild(versions[0], days[0])
    assert same_rows(spark_rows(table.rows()), anew(versions[0], days[0]))
    for before, now, day in zip(versions, versions[1:], days[1:]):
        table.update(before, now, *changes(before, now), as_of=day)
        assert same_rows(spark_rows(table.rows()), anew(now, day))


def test_only_touched_rows_are_recommended_again(spark, latest):
    folder = tempfile.mkdtemp(prefix="restock-")
    table = RestockTable(spark, folder, safety_days=10)
    table.rebuild(latest)
    product = latest.snapshot.where("product_id IS NOT NULL").agg(F.min("product_id")).first()[0]
    now = latest._replace(snapshot=latest.snapshot.withColumn(
        "stock_quantity", F.when(F.col("product_id") == product, -5).otherwise(F.col("stock_quantity")).cast("long")))
    table.update(latest, now, latest.orders.limit(0), now.snapshot.where(F.col("product_id") == product))
    assert same_rows(spark_rows(table.rows()), anew(now, "2026-06-30", safety_days=10))
    [touched] = [name for name in os.listdir(folder) if name.startswith("touched-")]
    assert {r.product_id for r in spark.read.parquet(f"{folder}/{touched}").collect()} == {product}


def test_an_update_that_dies_changes_nothing(spark, latest, monkeypatch):
    table = RestockTable(spark, tempfile.mkdtemp(prefix="restock-"))
    with pytest.raises(ValueError):
        table.rows()
    before = earlier(latest, 4)
    table.rebuild(before)
    found = spark_rows(table.rows())
    with monkeypatch.context() as broken:
        broken.setattr(table, "_name", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.update(before, latest, *changes(before, latest))
    assert same_rows(spark_rows(table.rows()), found)
    table.update(before, latest, *changes(before, latest))
    assert same_rows(spark_rows(table.rows()), anew(latest, "2026-06-30"))
    with pytest.raises(ValueError):
        RestockTable(spark, table.folder, safety_days=3).update(before, latest, *changes(before, latest))


def test_empty_tables_and_no_changes(spark, latest):
    nothing = Sources(*(t.limit(0) for t in latest))
    table = RestockTable(spark, tempfile.mkdtemp(prefix="restock-"))
    table.rebuild(nothing)
    assert table.rows().count() == 0
    table.update(nothing, nothing, *changes(nothing, nothing))
    table.update(nothing, latest, *changes(nothing, latest))
    assert same_rows(spark_rows(table.rows()), anew(latest, "2026-06-30"))
