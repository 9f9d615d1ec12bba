"""Feeds delivered as CSV files, on files made up for the test and against the feeds they were cut from."""

from __future__ import annotations

import csv
import io

from shelfwise.operators import quality as Q
from shelfwise.plans import feeds
from shelfwise.schemas import SCHEMAS
from shelfwise.sources.feed_files import read_feed_files
from tests.conftest import same_rows, spark_rows


def _files(spark, rows):
    return spark.createDataFrame([(k, feed, f"{k}.csv", content) for k, feed, content in rows], SCHEMAS["feed_files"])


def test_records_of_odd_files(spark):
    long = "x" * 200_000
    files = _files(spark, [
        (1, "inventory", '\ufeffwarehouse_id,remark,product_id,stock_quantity\r\n\r\nW1,"a, ""b""\r\nc",P1,5\r\nW2,,NA\r\n'),
        (2, "inventory", f'"product_id","stock_quantity","warehouse_id"\n"{long}","1\n2","n/a"\n\n"P3","",W3,extra'),
        (3, "inventory", ""), (4, "inventory", None), (5, "inventory", "product_id\n"), (6, "orders", "order_id\nO1\n"),
    ])
    got = {(r.line_no.file_id, r.line_no.record_no): tuple(r[1:]) for r in read_feed_files(files, "stock_feed").collect()}
    assert got == {
        (1, 1): ("P1", "W1", "5"), (1, 2): (None, "W2", None),
        (2, 1): (long, None, "1\n2"), (2, 2): ("P3", "W3", None),
    }


def test_cleaned_files_equal_the_cleaned_feed(spark, odd_dir, tmp_path):
    delivered = {"order_feed": "orders", "stock_feed": "inventory", "shipment_feed": "shipments"}
    rows, expected = [], {}
    for name, sent_as in delivered.items():
        raw = spark.read.schema(SCHEMAS[name]).parquet(f"{odd_dir}/{name}.parquet")
        lines = sorted(spark_rows(raw))
        # Two files, and the second sent again: its copies must change nothing.
        half = len(lines) // 2
        parts = [lines[:half], lines[half:], lines[half:]]
        for k, part in enumerate(parts):
            out = io.StringIO()
            writer = csv.writer(out)
            writer.writerow(raw.columns[1:])
            writer.writerows(["" if v is None else v for v in line[1:]] for line in part)
            rows.append((10 * len(expected) + k, sent_as, out.getvalue()))
        text = [c for c in raw.columns if c != "line_no"]
        expected[sent_as] = spark_rows(Q.clean_feed(name, raw.replace("", None, subset=text)).drop("line_no"))
    _files(spark, rows).write.parquet(str(tmp_path / "feed_files.parquet"))
    got = feeds.csv_feed_cleaning(spark, str(tmp_path), out_dir=str(tmp_path / "out")).cache()
    assert got.select("file_id", "record_no").distinct().count() == got.count()
    for name, sent_as in delivered.items():
        columns = Q.clean_feed(name, spark.createDataFrame([], SCHEMAS[name])).drop("line_no").columns
        assert expected[sent_as] and same_rows(spark_rows(got.where(got.feed == sent_as).select(*columns)), expected[sent_as])
        assert spark.read.parquet(str(tmp_path / "out" / name / "audit" / "null_profile")).count() > 0
