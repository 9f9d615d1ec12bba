"""Top-k selection with positions 1..k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k(df: DataFrame, order: list[Column], k: int, name: str, columns: list[str]) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered 1..k in column ``name``.

    The sort and limit plan as one top-k (each task keeps its best k rows), and
    the numbering window runs over those at most k rows only.
    """
    top = df.orderBy(*order).limit(k)
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(position.alias(name), *columns)
