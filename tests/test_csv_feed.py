"""CSV feeds read back as text with missing tokens as NULL and lines numbered in file order."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.schemas import SCHEMAS
from shelfwise.sources import csv_feed
from shelfwise.sources.csv_feed import PANDAS_NA_TOKENS, csv_records, read_csv_feed
from shelfwise.sources.exports import CSV_OPTIONS
from tests.conftest import same_rows, spark_rows


def _write_csv(df, path, files):
    (df.repartitionByRange(files, "line_no").sortWithinPartitions("line_no").drop("line_no")
     .write.options(**CSV_OPTIONS).option("nullValue", "").csv(path))


def _expected(df):
    cols = [c for c in df.columns if c != "line_no"]
    return df.select("line_no", *(
        F.when(F.col(c).isin(*PANDAS_NA_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c)
        for c in cols))


def test_csv_feed_round_trip_and_numbering(spark, odd_dir):
    feed = spark.read.schema(SCHEMAS["order_feed"]).parquet(os.path.join(odd_dir, "order_feed.parquet"))
    # lines of the test file are numbered 1..n in their order
    renumbered = feed.withColumn("line_no", F.row_number().over(Window.orderBy("line_no")).cast("long"))
    out = tempfile.mkdtemp(prefix="csv-feed-")
    path = os.path.join(out, "orders.csv")
    _write_csv(renumbered, path, 3)
    got = read_csv_feed(spark, path, "order_feed")
    assert same_rows(spark_rows(got), spark_rows(_expected(renumbered)))


def test_csv_numbering_across_many_splits(spark, small_dir):
    feed = spark.read.schema(SCHEMAS["stock_feed"]).parquet(os.path.join(small_dir, "stock_feed.parquet"))
    out = tempfile.mkdtemp(prefix="csv-splits-")
    path = os.path.join(out, "stock.csv")
    _write_csv(feed, path, 1)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = read_csv_feed(spark, path, "stock_feed")
        assert got.rdd.getNumPartitions() >= 1
        assert same_rows(spark_rows(got), spark_rows(_expected(feed)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def _odd_csv(rows: int, line_end: str, seed: int) -> str:
    """A made-up file with quoted line breaks, doubled quotes, blank lines, short and long records."""
    draw = random.Random(seed)
    field = lambda: "".join(draw.choices(["a", "é", ",", '"', "\n", "\r\n", "x" * 9], [9, 2, 1, 1, 1, 1, 2], k=draw.randrange(7)))
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=line_end)
    writer.writerow(["product_id", "warehouse\nid", "stock_quantity"])
    for k in range(rows):
        writer.writerow([f"P{k}", field(), field()][:draw.choice([2, 3, 3, 3])])
        if draw.random() < 0.1:
            out.write(line_end)
    writer.writerow(["last", "y\n" * 900, "1"])  # runs through several blocks
    return out.getvalue()


@pytest.mark.parametrize("broadcast_blocks", [200_000, 0])
def test_one_quoted_file_is_read_by_many_tasks(spark, monkeypatch, broadcast_blocks):
    monkeypatch.setattr(csv_feed, "BROADCAST_BLOCKS", broadcast_blocks)
    folder = tempfile.mkdtemp(prefix="csv-quoted-")
    files = {"a.csv": _odd_csv(400, "\n", 1), "b.csv": "only,a,header", "c.csv": _odd_csv(300, "\r\n", 2).rstrip("\r\n"), "d.csv": ""}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(text)
    expected = [row + [""] * (3 - len(row)) for text in files.values() for row in list(csv.reader(io.StringIO(text, newline="")))[1:] if row]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_csv_feed(spark, folder, "stock_feed", na_tokens=())
        found = [[value or "" for value in row[1:]] for row in sorted(got.collect(), key=lambda r: r.line_no)]
        numbers = sorted(r.line_no for r in csv_records(spark, folder).collect())
        lines = spark.read.text(os.path.join(folder, "a.csv"))
        assert lines.rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert numbers == list(range(1, len(expected) + 1))
    assert found == expected


def test_tables_register_as_sql_views(spark, small_dir):
    from shelfwise.sources.tables import register_views
    names = register_views(spark, small_dir)
    assert {"order_book", "shipments", "order_feed", "stock_updates"} <= set(names)
    count = spark.sql("SELECT COUNT(*) FROM order_book WHERE order_status = 'Delivered'").first()[0]
    assert count == spark.read.parquet(os.path.join(small_dir, "order_book.parquet")).filter(
        "order_status = 'Delivered'").count()


def test_csv_delivered_feed_cleans_like_parquet(spark, odd_dir):
    from shelfwise.operators import quality as Q
    from shelfwise.plans.feeds import clean_csv_feed
    raw = spark.read.schema(SCHEMAS["shipment_feed"]).parquet(os.path.join(odd_dir, "shipment_feed.parquet"))
    raw = raw.withColumn("line_no", F.row_number().over(Window.orderBy("line_no")).cast("long"))
    out = tempfile.mkdtemp(prefix="csv-clean-")
    _write_csv(raw, os.path.join(out, "ships.csv"), 2)
    got = clean_csv_feed(spark, os.path.join(out, "ships.csv"), "shipment_feed", out_dir=os.path.join(out, "run"))
    assert same_rows(spark_rows(got), spark_rows(Q.clean_feed("shipment_feed", _expected(raw))))
