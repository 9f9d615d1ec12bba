"""Shards of near-equal size from sampled splitters.

Rows are ordered by a hash of their text and then by id, so equal texts lie side
by side. A sample drawn in proportion to size gives the quantile boundaries of
narrow key ranges; the exact size of every range is then counted over all rows,
and ranges that turn out overfull are subdivided, all in one more sample.

Groups of equal texts too large to be laid out in passing are placed first, each
in the emptiest shard; one that fits no shard is split. All other rows fill the
room that is left, range after range.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.corpus import written

RANGES_PER_SHARD = 8
ROWS_PER_RANGE = 500_000
SAMPLE_PER_RANGE = 20
OVERFULL = 2
WHOLE_SHARE = 0.05
LOWEST = -(1 << 63)

Bound = tuple[int, int]


def range_number(bounds: list[Bound]) -> Column:
    """How many of the sorted boundaries lie at or below a row's key."""
    @F.pandas_udf("int")
    def number(hashes: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_right(bounds, key) for key in zip(hashes.tolist(), ids.tolist())], dtype="int32")
    return number(F.col("hash"), F.coalesce("id", F.lit(LOWEST))) if bounds else F.lit(0)


def subdivided(numbered: DataFrame, parts: dict[int, tuple[int, int]]) -> set[Bound]:
    """Boundaries that cut each range named in ``parts`` (to its size and wanted number of parts) into parts of like size.

    A row is drawn with a chance in proportion to its size, about ``SAMPLE_PER_RANGE``
    for every part, whatever the number of rows. A boundary lies before all rows of
    its hash, unless several quantiles hit the same hash.
    """
    rates = [0.0] * (max(parts) + 1)
    for place, (size, count) in parts.items():
        rates[place] = SAMPLE_PER_RANGE * count / max(size, 1)
    draw = (F.pmod(F.xxhash64("hash", "id", F.lit("draw")), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
    rate = F.coalesce(F.get(F.lit(rates), F.col("range")), F.lit(0.0))
    drawn = defaultdict(list)
    for place, key, number in numbered.where(-F.log(draw) < rate * F.col("size")).select("range", "hash", F.coalesce("id", F.lit(LOWEST))).collect():
        drawn[place].append((key, number))
    found: set[Bound] = set()
    for place, sample in drawn.items():
        sample.sort()
        count = parts[place][1]
        picked = [sample[len(sample) * k // count] for k in range(1, count)]
        hits = Counter(key for key, _ in picked)
        found |= {(key, number if hits[key] > 1 else LOWEST) for key, number in picked}
    return found


def even_bounds(rows: DataFrame, ranges: int, total: int) -> list[Bound]:
    """Boundaries under which no range holds over ``OVERFULL`` times its share, as far as keys differ."""
    bounds: list[Bound] = []
    most = OVERFULL * total / ranges
    overfull = {0: (total, ranges)}
    while overfull:
        more = sorted(set(bounds) | subdivided(rows.withColumn("range", range_number(bounds)), overfull))
        if more == bounds:
            break
        bounds = more
        sizes = rows.groupBy(range_number(bounds).alias("range")).agg(F.sum("size").alias("size")).where(F.col("size") > most).collect()
        overfull = {place: (size, 2 * int(size / most) + 2) for place, size in sizes}
    return bounds


def placed_groups(groups: list[tuple[int, int, int]], shards: int, total: int) -> tuple[dict[int, int], list[float]]:
    """Shards of large groups, given as (size, hash, rows), largest first, and the room left for all other rows.

    Groups that fit nowhere are left out, but a single row always gets a place.
    The other rows raise the emptier shards to one level, as water would.
    """
    loads, places = [0] * shards, {}
    for size, key, rows in sorted(groups, reverse=True):
        least = loads.index(min(loads))
        if rows == 1 or loads[least] + size <= total / shards:
            places[key] = least
            loads[least] += size
    rest, level = total - sum(loads), 0.0
    for count, load in enumerate(sorted(loads), 1):
        if load > level and count > 1:
            break
        level = (rest + sum(sorted(loads)[:count])) / count
    return places, [max(0.0, level - load) for load in loads]


def shard_by_size(spark: SparkSession, docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                  text_col: str = "text", whole_share: float = WHOLE_SHARE) -> DataFrame:
    """Shard and slot of every row: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    The size is the text's UTF-8 bytes plus one; a null text has none. Shards
    hold near-equal total sizes; slots count from 0 without gaps in each shard.
    Equal texts share a shard; only a group of them that no shard has room for is
    split. Groups under ``whole_share`` of a shard stay whole where they come to
    lie, so a shard may be off by that much; larger ones, at most ``shards /
    whole_share``, are placed first. Rows with a null id and repeated rows are
    sharded like any other, and other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(spark, docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("hash")), "sizes")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bounds = even_bounds(rows, max(shards * RANGES_PER_SHARD, -(-count // ROWS_PER_RANGE)), total)

    large = rows.groupBy("hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).where(F.col("bytes") > whole_share * total / shards)
    groups = [(r["bytes"], r["hash"], r["rows"]) for r in large.collect()]
    places, room = placed_groups(groups, shards, total)
    named = [F.lit(key) for pair in places.items() for key in pair]
    own_shard = F.try_element_at(F.create_map(*named), "hash") if named else F.lit(None).cast("int")
    numbered = rows.withColumn("range", range_number(bounds)).withColumn("own", own_shard.cast("int"))

    # One row for each range.
    free = F.when(F.col("own").isNull(), F.col("size")).otherwise(0)
    sizes = sorted(numbered.groupBy("range").agg(F.sum(free)).collect())
    before = dict(zip((r[0] for r in sizes), np.cumsum([0, *(r[1] for r in sizes)]).tolist()))
    starts = F.broadcast(spark.createDataFrame(list(before.items()), "range int, before long"))
    in_order = Window.partitionBy("range").orderBy("hash", "id")
    split = [key for _, key, _ in groups if key not in places]
    start = F.sum(free).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - free
    laid = numbered.withColumn("start", start).withColumn(
        "start", F.when(F.col("hash").isin(split), F.col("start")).otherwise(F.min("start").over(Window.partitionBy("range", "hash"))))
    # Where the room of each shard ends, when that of all is laid end to end.
    ends = np.cumsum(room)[:-1].tolist()
    passed = sum(((F.col("before") + F.col("start") >= end).cast("int") for end in ends), F.lit(0))
    sharded = written(spark, laid.join(starts, "range").select(
        "id", "size", "crc", "hash", "range", F.coalesce("own", passed).alias("shard")), "shards")

    per_range = sharded.groupBy("shard", "range").count()
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("shard", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    in_range = Window.partitionBy("range", "shard").orderBy("hash", "id")
    return sharded.withColumn("place", F.row_number().over(in_range)).join(F.broadcast(offsets), ["shard", "range"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
