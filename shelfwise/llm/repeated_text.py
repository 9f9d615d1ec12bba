"""Removing every long string that occurs more than once in a corpus.

Strings are compared by 64-bit hashes of ``LENGTH`` bytes, counted in groups; no
suffix is sorted. Only the strings that can have an equal one are hashed.

1. Each start of a ``LENGTH``-byte string has an anchor: the place with the
   lowest hash among those that follow. Equal strings have their anchor at the
   same distance. The starts that share one, with all they reach, are a block. A
   block found twice is repeated as a whole. A block whose anchor is followed
   by the same text nowhere else isn't repeated at all.
2. Of the remaining blocks, one of each content is searched, dealt
   to tasks by anchor. Starts are sampled by a difference cover, which has for
   any two starts a common distance at which both are sampled. The sampled
   tuples are named, and those with a name of their own are dropped.
3. Only starts with a sample that shares its name are hashed over ``LENGTH``
   bytes, and those whose hash occurs more than once are repeated.

The blocks of one anchor are compared within a task up to ``CROWD`` of them. More
than that are grouped by Spark, row by row, so no task gathers a large group.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import written

LENGTH = 400
# Anchors are chosen among this many places, and compared by the bytes left behind the last.
REACH = 300
# Every difference modulo 307 is one between two of these numbers.
COVER_MODULUS = 307
COVER = (0, 1, 9, 14, 33, 67, 77, 84, 123, 127, 148, 175, 205, 220, 267, 279, 285, 305)
STARTS_AT_ONCE = 1 << 20
BROADCAST_TEXTS = 200_000
CROWD = 2000
TEXT = ["text_key", "text_check"]


def with_text_key(docs: DataFrame) -> DataFrame:
    """Two hashes of the ``text``, 128 bits in all, which tell texts apart."""
    return docs.withColumns({"text_key": F.xxhash64("text"), "text_check": F.xxhash64(F.lit("check"), "text")})


def blocks(data: bytes, length: int = LENGTH, reach: int = REACH) -> Iterator[tuple[int, int, int]]:
    """(anchor, first start, last start) of each block of starts that share an anchor, in order."""
    starts = len(data) - length + 1
    anchors, firsts = [], []
    for low in range(0, starts, STARTS_AT_ONCE):
        high = min(low + STARTS_AT_ONCE, starts)
        places = high - low + reach - 1
        # Eight bytes from every place on, mixed; the upper half is the hash, the lower the place.
        keys = np.ndarray((places,), "<u8", data, low, (1,)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
        keys *= np.uint64(0xC2B2AE3D27D4EB4F)
        keys = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(places, dtype=np.uint64)
        span = 1
        while 2 * span <= reach:
            keys = np.minimum(keys[:-span], keys[span:])
            span *= 2
        if span < reach:
            keys = np.minimum(keys[:span - reach], keys[reach - span:])
        chosen = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64) + low
        new = np.flatnonzero(np.diff(chosen, prepend=anchors[-1][-1] if anchors else -1))
        if len(new):
            anchors.append(chosen[new])
            firsts.append(new + low)
    if anchors:
        begin = np.concatenate(firsts)
        yield from zip(np.concatenate(anchors).tolist(), begin.tolist(), [*(begin[1:] - 1).tolist(), starts - 1])


def _hash(data: memoryview) -> int:
    return xxhash.xxh64_intdigest(data)


def _mapped(df: DataFrame, of: Callable[[dict], Iterator[tuple]], schema: dict[str, pa.DataType], types: str) -> DataFrame:
    """Rows that ``of`` makes from each row, in batches of bounded size; unsigned hashes are stored as signed."""
    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(schema)
            return pa.RecordBatch.from_arrays([
                pa.array(np.array(c, np.uint64).view(np.int64)) if t == pa.uint64() else pa.array(c, t)
                for c, t in zip(columns, schema.values())], list(schema))
        rows: list[tuple] = []
        for given in batches:
            for row in zip(*(column.to_pylist() for column in given.columns)):
                for made in of(*row):
                    rows.append(made)
                    if len(rows) >= 20_000:
                        yield batch()
                        rows = []
        yield batch()
    return df.mapInArrow(batches_of, types)


def text_blocks(texts: DataFrame) -> DataFrame:
    """Each text's blocks: ``first`` and ``last`` start, hash of the ``anchor``'s text and of the whole ``block``."""
    def of(text: str, key: int, check: int):
        data = text.encode()
        if len(data) >= LENGTH:
            view = memoryview(data)
            for anchor, first, last in blocks(data):
                yield key, check, first, last, _hash(view[anchor:anchor + LENGTH - REACH + 1]), _hash(view[first:last + LENGTH])
    return _mapped(texts.select("text", *TEXT), of, {
        "text_key": pa.int64(), "text_check": pa.int64(), "first": pa.int32(), "last": pa.int32(), "anchor": pa.uint64(), "block": pa.uint64(),
    }, "text_key long, text_check long, first int, last int, anchor long, block long")


def sampled_places(size: int) -> Iterator[int]:
    """Where a difference cover samples the tuples of a string of ``size`` bytes."""
    last = size - (LENGTH - COVER_MODULUS + 1)
    return (base + place for base in range(0, last + 1, COVER_MODULUS) for place in COVER if base + place <= last)


def merging_starts(size: int, shared: list[int]) -> list[int]:
    """Starts with at least one of the ``shared`` sampled places among the places a cover reaches."""
    count = np.zeros(size - LENGTH + COVER_MODULUS + 1, np.int32)
    count[np.array(shared, np.int64) + 1] = 1
    count = np.cumsum(count)
    return np.flatnonzero(count[COVER_MODULUS:] > count[:-COVER_MODULUS]).tolist()


def repeated_in_group(pieces: list[bytes]) -> list[list[int]]:
    """For each of different blocks of one anchor, the starts whose strings are also in another."""
    width = LENGTH - COVER_MODULUS + 1
    views = [memoryview(p) for p in pieces]
    samples = [[(_hash(v[k:k + width]), k) for k in sampled_places(len(v))] for v in views]
    names = Counter(name for sample in samples for name in {name for name, _ in sample})
    starts = [merging_starts(len(v), [k for name, k in sample if names[name] > 1]) for v, sample in zip(views, samples)]
    prefixes = [[_hash(v[k:k + LENGTH]) for k in own] for v, own in zip(views, starts)]
    counts = Counter(itertools.chain.from_iterable(prefixes))
    return [[k for k, prefix in zip(own, hashes) if counts[prefix] > 1] for own, hashes in zip(starts, prefixes)]


def runs_of(numbers: list[int]) -> Iterator[tuple[int, int]]:
    """First and last of each run of consecutive numbers."""
    for _, run in itertools.groupby(enumerate(numbers), lambda pair: pair[1] - pair[0]):
        run = [number for _, number in run]
        yield run[0], run[-1]


def sorted_by_task(pieces: DataFrame) -> DataFrame:
    """Repeated starts of the open blocks, found among the blocks that share their anchor."""
    dealt = pieces.repartition("anchor").sortWithinPartitions("anchor", "block")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        made: list[tuple] = []
        for _, group in itertools.groupby(rows, key=lambda row: row[0]):
            different = list({row[1]: row for row in group}.values())
            for (_, _, is_open, key, check, first, _), starts in zip(different, repeated_in_group([row[-1] for row in different])):
                if is_open:
                    made += [(key, check, first + a, first + b) for a, b in runs_of(starts)]
            if len(made) >= 20_000:
                yield batch_of(made)
                made = []
        yield batch_of(made)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], [*TEXT, "first", "last"])
    return dealt.select("anchor", "block", "open", *TEXT, "first", "data").mapInArrow(found, "text_key long, text_check long, first int, last int")


NAMED = {"name": pa.uint64(), "block": pa.int64(), "place": pa.int32()}
NAMED_TYPES = "name long, block long, place int"


def sampled_names(pool: DataFrame) -> DataFrame:
    """Names of the sampled tuples in every pooled block."""
    def of(block: int, data: bytes):
        view = memoryview(data)
        for place in sampled_places(len(data)):
            yield _hash(view[place:place + LENGTH - COVER_MODULUS + 1]), block, place
    return _mapped(pool.select("block", "data"), of, NAMED, NAMED_TYPES)


def merged_suffixes(pool: DataFrame) -> DataFrame:
    """Prefix names of the suffixes with a sample in ``shared``."""
    def of(block: int, data: bytes, shared: list[int]):
        view = memoryview(data)
        for place in merging_starts(len(data), shared):
            yield _hash(view[place:place + LENGTH]), block, place
    return _mapped(pool.select("block", "data", "shared"), of, NAMED, NAMED_TYPES)


def in_company(named: DataFrame) -> DataFrame:
    """The rows whose ``name`` is also that of another block."""
    shared = named.groupBy("name").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low <> high").select("name")
    return named.join(shared, "name")


def sorted_by_rows(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """The same as ``sorted_by_task`` for anchors with any number of blocks."""
    pool = written(spark, pieces.dropDuplicates(["block"]), "crowded-blocks")
    shared = in_company(sampled_names(pool)).groupBy("block").agg(F.collect_list("place").alias("shared"))
    merged = in_company(merged_suffixes(pool.join(shared, "block")))
    start = F.col("first") + F.col("place")
    return merged.join(pool.where("open").drop("data"), "block").select(*TEXT, start.alias("first"), start.alias("last"))


def repeated_starts(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """For each text, the ``runs`` (first and last) of starts of strings that also start elsewhere."""
    found = written(spark, text_blocks(texts), "blocks")
    contents = written(spark, found.groupBy("anchor", "block").agg(F.count("*").alias("n"), F.min("text_key").alias("holder")), "contents")
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("n").alias("least")).where("contents > 1 AND least = 1")
    judged = contents.join(anchors, "anchor", "left").where("n > 1 OR contents > 1")
    marked = written(spark, found.join(judged, ["anchor", "block"]).drop("least"), "marked-blocks")
    whole = marked.where("n > 1").select(*TEXT, "first", "last")

    places = marked.where("contents > 1 AND text_key = holder").dropDuplicates(["anchor", "block"])
    place = F.struct("first", "last", "anchor", "block", (F.col("n") == 1).alias("open"), (F.col("contents") > CROWD).alias("crowded"))
    by_text = written(spark, places.groupBy(*TEXT).agg(F.collect_list(place).alias("places")), "contested-blocks")
    cut_from = texts.join(F.broadcast(by_text) if by_text.count() <= BROADCAST_TEXTS else by_text, TEXT)
    seen: set[tuple[int, int]] = set()

    def cut(text: str, key: int, check: int, places: list[dict]):
        if (key, check) not in seen:  # a task cuts up one copy of a text
            seen.add((key, check))
            data = text.encode()
            for p in places:
                yield p["anchor"], p["block"], p["open"], p["crowded"], key, check, p["first"], data[p["first"]:p["last"] + LENGTH]
    pieces = _mapped(cut_from.select("text", *TEXT, "places"), cut, {
        "anchor": pa.int64(), "block": pa.int64(), "open": pa.bool_(), "crowded": pa.bool_(), "text_key": pa.int64(), "text_check": pa.int64(),
        "first": pa.int32(), "data": pa.binary(),
    }, "anchor long, block long, open boolean, crowded boolean, text_key long, text_check long, first int, data binary")
    single = sorted_by_task(pieces.where("NOT crowded"))
    if not marked.where(F.col("contents") > CROWD).isEmpty():
        single = single.union(sorted_by_rows(spark, pieces.where("crowded")))
    return whole.union(single).groupBy(*TEXT).agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def covered(starts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal byte runs (end exclusive) under the strings that begin in the given runs of starts."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted(starts):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], last + LENGTH))
        else:
            runs.append((first, last + LENGTH))
    return runs


def remove_repeated(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_bytes``, the ``removed`` byte runs and the bytes ``kept``.

    A byte goes if a ``LENGTH``-byte string over it also starts anywhere else, in
    another row or the same one; all copies go. Strings are judged on the texts as given. A
    null text counts as empty. Null and repeated ids are kept as they are, and
    other columns are not read.
    """
    rows = with_text_key(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    joined = rows.join(repeated_starts(spark, rows.drop("id")), TEXT, "left")
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data, gone = text.encode(), covered([(r["first"], r["last"]) for r in runs or []])
                edges = [0, *(edge for run in gone for edge in run), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"])
    result = joined.select("id", "text", "runs").mapInArrow(
        cut, f"id {kind}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    return result.withColumnRenamed("id", id_col)
