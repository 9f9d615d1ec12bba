"""Parsing, stripping, rounding and label expressions against plain Python."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from shelfwise.functions.parsing import is_blank, parse_number, parse_order_timestamp, strip_text
from shelfwise.functions.rounding import round_exact, round_scaled
from shelfwise.operators.labels import decimal_text, thousands


def test_strip_matches_python_strip(spark):
    texts = ["Delivered", "  Delivered", "Delivered ", " Shipped", "\tPending\t",
             " In  Transit ", "\x1cCanceled\x1f", "", "   ", "　Lost ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_text(F.col("t"))).collect()]
    assert got == [None if t is None else t.strip() for t in texts]
    blank = [r[0] for r in df.select(is_blank(F.col("t"))).collect()]
    assert blank == [t is None or t.strip() == "" for t in texts]


def test_order_dates_parse_only_listed_forms(spark):
    cases = {
        "2025-07-01 10:30:39": datetime(2025, 7, 1, 10, 30, 39),
        "2025-07-01T03:34:18": datetime(2025, 7, 1, 3, 34, 18),
        "2025-07-01": datetime(2025, 7, 1),
        "02/28/2026": datetime(2026, 2, 28),
        "2026-02-30": None, "2026-13-05": None, "00/00/0000": None, "TBD": None,
        "not-a-date": None, "": None, " 2025-07-01": None, "2025-7-1": None,
        "2025-07-01 24:00:00": None, "2025-07-01\n": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", parse_order_timestamp(F.col("s")).alias("t")).collect())
    assert got == cases


def test_numbers_parse_plain_decimals_only(spark):
    cases = {"12": 12.0, "-5": -5.0, "12.5": 12.5, "7.0": 7.0, "30e1": 300.0, "0e1": 0.0,
             "+3": 3.0, "1E2": 100.0, "abc": None, "n/a": None, "": None, "1d": None,
             " 12": None, "1e400": None, "NaN": None, "Infinity": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", parse_number(F.col("s")).alias("v")).collect())
    assert got == cases


def test_round_exact_is_python_round(spark):
    rng = random.Random(7)
    values = [k * 0.005 for k in range(-2000, 2000)]
    values += [rng.uniform(-1e4, 1e4) for _ in range(3000)] + [2.675, 0.05, 1.005, 0.125, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for digits in (1, 2):
        got = [r[0] for r in df.select(round_exact(F.col("v"), digits)).collect()]
        assert got == [round(v, digits) + 0.0 for v in values]


def test_round_scaled_is_numpy_round(spark):
    rng = random.Random(11)
    values = [k * 0.0005 for k in range(-3000, 3000)] + [rng.uniform(-1e3, 1e3) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for digits in (1, 2, 3):
        got = [r[0] for r in df.select(round_scaled(F.col("v"), digits)).collect()]
        assert got == [float(np.round(v, digits)) + 0.0 for v in values]


def test_labels_are_shortest_decimal_forms(spark):
    values = [100.0, 51.2, 0.1, 2.0, 0.07, 12.34, 1627.9, 0.0, 1234567.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    one = [r[0] for r in df.select(decimal_text(F.col("v"), 1)).collect()]
    assert one == [repr(round(v, 1)) for v in values]
    two = [r[0] for r in df.select(decimal_text(F.col("v"), 2)).collect()]
    assert two == [repr(round(v, 2)) for v in values]
    ints = spark.createDataFrame([(1234567,), (12,), (0,)], "q long")
    assert [r[0] for r in ints.select(thousands(F.col("q"))).collect()] == ["1,234,567", "12", "0"]
