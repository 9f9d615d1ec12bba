"""SimHash fingerprints and exact near-duplicate groups within a bit distance.

Distinct fingerprints are dealt by hash to a fixed number of blocks, and every
pair of blocks is one task's work, of bounded size whatever the data look like.
Inside a task the fingerprints are ordered by the population counts of their
four quarters and compared tile by tile with exclusive-or and bit counts. A pair
of tiles is skipped when the population counts alone put every pair in it
beyond the radius, so no link is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.corpus import written
from shelfwise.sources.tables import small_table

TILE = 512
BLOCK_ROWS = 250_000
BROADCAST_IDS = 1_000_000
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined, lengths = b" ".join(tokens), np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    spans = list(zip(starts[:len(last)].tolist(), last.tolist()))
    votes = np.zeros(64, np.int64)
    for k in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[k:k + HASHES_AT_ONCE]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<u8")[0])


def simhash(text: Column, words: int = 4) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))
    return of(text)


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Row and column pairs of a link matrix that connect what the whole matrix connects, without cycles."""
    found: list[tuple[int, int]] = []
    rows_left, columns_left = near.any(axis=1), near.any(axis=0)
    for first in np.flatnonzero(rows_left):
        if not rows_left[first]:
            continue
        rows_left[first] = False
        stack = [first]
        while stack:
            row = stack.pop()
            columns = np.flatnonzero(near[row] & columns_left)
            columns_left[columns] = False
            for column in columns:
                found.append((row, column))
                rows = np.flatnonzero(near[:, column] & rows_left)
                rows_left[rows] = False
                found.extend((other, column) for other in rows)
                stack.extend(rows)
    return found


def _by_population(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by population counts of the four 16-bit quarters, and the counts in that order."""
    counts = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    order = np.lexsort(counts.T)
    return order, counts[order]


def tiled_links(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``left`` and ``right`` whose links connect all pairs within ``radius`` differing bits."""
    (left_order, left_counts), (right_order, right_counts) = _by_population(left), _by_population(right)
    left, right = left[left_order], right[right_order]
    tiles = range(0, len(right), TILE)
    low = np.array([right_counts[k:k + TILE].min(axis=0) for k in tiles])
    high = np.array([right_counts[k:k + TILE].max(axis=0) for k in tiles])
    for i in range(0, len(left), TILE):
        rows, counts = left[i:i + TILE, None], left_counts[i:i + TILE]
        apart = np.maximum(0, np.maximum(low - counts.max(axis=0), counts.min(axis=0) - high)).sum(axis=1)
        for j in np.flatnonzero(apart <= radius) * TILE:
            near = np.bitwise_count(rows ^ right[None, j:j + TILE]) <= radius
            if near.any():
                pairs = np.array(spanning_links(near))
                yield left_order[i + pairs[:, 0]], right_order[j + pairs[:, 1]]


def near_links(spark: SparkSession, nodes: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` ids of distinct ``print`` values within ``radius`` bits.

    They connect whatever all such pairs would connect; pairs inside a dense
    group are not spelled out.
    """
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    blocks = max(-(-nodes.count() // BLOCK_ROWS), int(np.ceil(np.sqrt(4 * tasks))))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        one, two = (k.as_py() for k in key)
        own, prints, ids = (table[c].to_numpy() for c in ("block", "print", "node"))
        prints = prints.view(np.uint64)
        a, b = own == one, own == two
        found = [(ids[a][i], ids[b][j]) for i, j in tiled_links(prints[a], prints[b], radius)] if b.any() and a.any() else []
        ends = [np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in (0, 1)]
        different = ends[0] != ends[1]
        return pa.table({"a": ends[0][different], "b": ends[1][different]})

    dealt = (
        nodes.withColumn("block", F.pmod(F.xxhash64("print", F.lit("block")), F.lit(blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    pair = (F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    return dealt.select(*pair, "block", "print", "node").groupBy("one", "two").applyInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 4, radius: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id reachable over links of at most ``radius``
    differing bits. Texts that are null or have no words share the fingerprint
    zero and are linked like any other. Rows with a null id get the component of
    their fingerprint, null if no row with an id belongs to it. Rows repeated under one id
    are each returned. Other columns are not read.
    """
    prints = written(spark, docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), words).alias("print")), "prints")
    nodes = written(spark, prints.groupBy("print").agg(F.min("id").alias("node")), "nodes")
    known = nodes.where("node IS NOT NULL")
    # A repeated id may stand for several fingerprints, so nodes are linked under their fingerprint.
    links = near_links(spark, known.select("print", F.col("print").alias("node")), radius)
    groups = connected_components(spark, links)
    labelled = nodes.join(groups, nodes["print"] == groups["node"], "left").select(
        "print", nodes["node"].alias("smallest"), F.coalesce("component", "print").alias("group"))
    smallest = labelled.groupBy("group").agg(F.min("smallest").alias("component_id"))
    of_print = labelled.join(smallest, "group").select("print", "component_id")
    return prints.join(of_print, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(spark: SparkSession, docs: DataFrame, words: int = 4, radius: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each near-duplicate group is kept.

    The document with the smallest id stays; of rows repeated under that id, one.
    Rows with a null id cannot be told apart and all stay.
    """
    groups = written(spark, near_duplicates(spark, docs.where(F.col(id_col).isNotNull()), words, radius, id_col, text_col), "groups")
    # An id may stand for texts of several groups; it is kept if it is the smallest of one of them.
    ids = written(spark, groups.groupBy(F.col(id_col).alias("id")).agg(
        F.count("*").alias("rows"), F.bool_or(F.col(id_col) == F.col("component_id")).alias("kept")), "group-ids")
    others = small_table(ids.where("NOT kept OR rows > 1"), BROADCAST_IDS)
    single = docs.join(others, docs[id_col] == ids["id"], "left_anti")
    repeated = ids.where("kept AND rows > 1")
    if repeated.isEmpty():
        return single
    rows = docs.join(small_table(repeated, BROADCAST_IDS), docs[id_col] == ids["id"], "left_semi")
    return single.union(rows.dropDuplicates([id_col]))
