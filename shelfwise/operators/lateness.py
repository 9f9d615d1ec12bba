"""How likely a shipment is to arrive late, estimated when it leaves.

What is known then is the carrier, the service level and the days promised. The
estimate is the share of late deliveries among past shipments alike in all
three, drawn towards the share of all with the same promise, and that towards
the overall share, the more the fewer there are. A new carrier or service level
therefore starts from what its promise is usually worth.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.metrics import as_date
from shelfwise.sources.tables import DIMENSION_ROWS, small_result

LEARN_UNTIL = "2026-03-31"
# Past shipments that the wider group's share counts for.
PRIOR_SHIPMENTS = 50.0
ALIKE = ["carrier_id", "service_level", "promised"]


def late_delivery_risk(shipments: DataFrame, learn_until: str | dt.date = LEARN_UNTIL, prior: float = PRIOR_SHIPMENTS) -> DataFrame:
    """``late_probability`` of every shipment that leaves after ``learn_until``.

    Only shipments that had left and arrived by that day are learned from, so
    later deliveries change nothing.
    """
    rows = shipments.withColumn("promised", F.datediff("estimated_delivery", "ship_date"))
    last = as_date(learn_until)
    past = rows.filter((F.col("ship_date") <= last) & (F.col("actual_delivery") <= last))
    # One row for each carrier, service level and promise in use.
    learned = small_result(past.groupBy(*ALIKE).agg(
        F.count("*").alias("shipped"), F.count_if(F.col("actual_delivery") > F.col("estimated_delivery")).alias("late")), DIMENSION_ROWS)
    promises = learned.groupBy("promised").agg(F.sum("shipped").alias("promised_shipped"), F.sum("late").alias("promised_late"))
    shipped, late = learned.agg(F.coalesce(F.sum("shipped"), F.lit(0)), F.coalesce(F.sum("late"), F.lit(0))).first()

    def share(late_ones: str, all_ones: str, wider: Column) -> Column:
        return (F.coalesce(late_ones, F.lit(0)) + F.lit(prior) * wider) / (F.coalesce(all_ones, F.lit(0)) + F.lit(prior))

    overall = F.lit((late + 1) / (shipped + 2))
    probability = share("late", "shipped", share("promised_late", "promised_shipped", overall))
    return (
        rows.filter(F.col("ship_date") > last).join(F.broadcast(promises), "promised", "left").join(learned, ALIKE, "left")
        .select("shipment_id", probability.alias("late_probability"))
    )
