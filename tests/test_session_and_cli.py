"""The shared working folder and the command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfwise.__main__ import find_job, main
from shelfwise.plans import restock
from shelfwise.session import run_dir, shared_dir
from tests.conftest import same_rows, spark_rows


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    root = shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(root.rstrip("/") + "/job-")


def test_command_line_writes_a_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    main(["top_restocks", small_dir, out])
    written = spark.read.parquet(out)
    assert same_rows(spark_rows(written), spark_rows(restock.top_restocks(spark, small_dir)))


def test_command_line_refuses_helpers():
    assert find_job("restock_recommendations") is restock.restock_recommendations
    with pytest.raises(SystemExit):
        find_job("read_table")


def test_command_line_business_day(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "velocity")
    main(["sales_velocity", small_dir, out, "--as-of", "2026-05-31"])
    assert same_rows(spark_rows(spark.read.parquet(out)),
                     spark_rows(restock.sales_velocity(spark, small_dir, as_of="2026-05-31")))
    with pytest.raises(SystemExit):
        main(["carrier_performance", small_dir, out + "-2", "--as-of", "2026-05-31"])
