"""Late-delivery estimates: worth more than the overall share on later shipments, and blind to what comes after."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfwise.operators.lateness import LEARN_UNTIL, late_delivery_risk
from shelfwise.sources.tables import read_table
from tests.conftest import same_rows, spark_rows


def test_estimates_rank_and_fit_later_deliveries(spark, data_root):
    shipments = read_table(spark, os.path.join(data_root, "sf0.1"), "shipments")
    late = (F.col("actual_delivery") > F.col("estimated_delivery")).cast("double")
    known = shipments.filter("actual_delivery IS NOT NULL").select("shipment_id", late.alias("late"))
    found = late_delivery_risk(shipments).join(known, "shipment_id").toPandas()
    share = shipments.filter((F.col("ship_date") <= LEARN_UNTIL) & (F.col("actual_delivery") <= LEARN_UNTIL)).agg(F.avg(late)).first()[0]
    ranks, is_late = pd.Series(found.late_probability).rank().to_numpy(), found.late.to_numpy() == 1
    ordered = (ranks[is_late].sum() - is_late.sum() * (is_late.sum() + 1) / 2) / (is_late.sum() * (~is_late).sum())
    assert ordered >= 0.65
    assert np.mean((found.late_probability - found.late) ** 2) <= 0.95 * np.mean((share - found.late) ** 2)


def test_later_deliveries_and_unknown_carriers(spark, odd_dir):
    shipments = read_table(spark, odd_dir, "shipments")
    after = F.col("ship_date") > LEARN_UNTIL
    changed = shipments.withColumns({
        "actual_delivery": F.when(after, F.date_add("ship_date", 90)).otherwise(F.col("actual_delivery")),
        "shipment_status": F.when(after, "Delayed").otherwise(F.col("shipment_status"))})
    expected = spark_rows(late_delivery_risk(shipments))
    assert same_rows(spark_rows(late_delivery_risk(changed)), expected)
    assert len(expected) == shipments.filter(after).count() and all(0 <= p <= 1 for _, p in expected)
    new = shipments.withColumn("carrier_id", F.when(after, "new").otherwise(F.col("carrier_id")))
    assert all(0 < r.late_probability < 1 for r in late_delivery_risk(new).collect())
    assert {r.late_probability for r in late_delivery_risk(shipments.filter(after)).collect()} == {0.5}
