"""Compressing vectors to short codes: for each part of a vector, the nearest entry of a codebook.

Vectors become integers and are cut into equal parts; each part position has a
codebook of its own. Vectors are packed in chunks. Within a chunk the parts of
one position are ordered along a Hilbert curve and cut into flat blocks, each
with its box (lowest and highest components) and its sum. In every round the
distances between box and entries leave a shortlist of entries for the block. A
block with one entry on its list adds its stored sum; the parts of the others
are compared with the listed entries in exact integers. Only sums for each
codebook entry leave the tasks, and no vector is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.corpus import written

CHUNK_ROWS = 8192
BLOCK_ROWS = 32
# Squared distances of whole vectors and sums over 10^10 vectors fit 64 bits below this.
HIGHEST_COMPONENT = 1 << 27

PACKED = ("order", "parts", "low", "high", "sums")


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of non-negative cell numbers below ``2 ** bits``.

    Follows the transpose form of the curve: undo the rotations from the highest bit down, then Gray-code.
    """
    axes = cells.T.astype(np.uint64)
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        below = np.uint64((1 << level) - 1)
        for axis in axes:
            inverted = (axis >> np.uint64(level)) & one == 1
            swapped = np.where(inverted, 0, (axes[0] ^ axis) & below).astype(np.uint64)
            axes[0] ^= np.where(inverted, below, swapped).astype(np.uint64)
            axis ^= swapped
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turned = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> np.uint64(level)) & one == 1, np.uint64((1 << level) - 1), np.uint64(0))
    axes ^= turned
    key = np.zeros(len(cells), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << one) | ((axis >> np.uint64(level)) & one)
    return key


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """An order of the rows in which neighbours lie close together."""
    axes = points[:, :32]
    bits = max(1, min(16, 64 // axes.shape[1]))
    low = axes.min(axis=0)
    width = np.maximum(axes.max(axis=0) - low, 1)
    return np.argsort(hilbert_key((axes - low) * ((1 << bits) - 1) // width, bits), kind="stable")


def packed_parts(vectors: np.ndarray, parts: int) -> dict[str, np.ndarray]:
    """The parts of a chunk of integer vectors in Hilbert order, with the box and sum of every block."""
    by_part = vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)
    order = np.array([hilbert_order(p) for p in by_part])
    ordered = np.take_along_axis(by_part, order[:, :, None], axis=1)
    starts = np.arange(0, len(vectors), BLOCK_ROWS)
    return {
        "order": order.astype("<i4"), "parts": ordered.astype("<i4"),
        "low": np.minimum.reduceat(ordered, starts, axis=1).astype("<i4"),
        "high": np.maximum.reduceat(ordered, starts, axis=1).astype("<i4"),
        "sums": np.add.reduceat(ordered, starts, axis=1).astype("<i8"),
    }


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries may be nearest to a point in it; a tie keeps both."""
    above, below = entries - low[:, None], high[:, None] - entries
    least = (np.maximum(0, np.maximum(-above, -below)) ** 2).sum(axis=2)
    most = (np.maximum(np.abs(above), np.abs(below)) ** 2).sum(axis=2)
    return least <= most.min(axis=1, keepdims=True)


def nearest_listed(blocks: np.ndarray, listed: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of each point; ties go to the lower index.

    ``blocks`` has the axes block, point and component. Blocks with equally long lists are compared together.
    """
    index, distance = np.empty(blocks.shape[:2], np.int64), np.empty(blocks.shape[:2], np.int64)
    lengths = listed.sum(axis=1)
    for length in np.unique(lengths):
        some = np.flatnonzero(lengths == length)
        names = np.nonzero(listed[some])[1].reshape(-1, length)
        apart = np.zeros((len(some), blocks.shape[1], length), np.int64)
        for component in range(blocks.shape[2]):
            apart += (blocks[some, :, None, component] - entries[names, component][:, None]) ** 2
        best = apart.argmin(axis=2)
        index[some] = np.take_along_axis(names, best, axis=1)
        distance[some] = np.take_along_axis(apart, best[:, :, None], axis=2)[:, :, 0]
    return index, distance


def in_blocks(points: np.ndarray) -> np.ndarray:
    """Rows cut into blocks; the last one is filled up with copies of the last row."""
    blocks = -(-len(points) // BLOCK_ROWS)
    return points[np.minimum(np.arange(blocks * BLOCK_ROWS), len(points) - 1)].reshape(blocks, BLOCK_ROWS, -1)


def entry_totals(packed: dict[str, np.ndarray], codebooks: np.ndarray) -> np.ndarray:
    """Sums of the parts nearest to each entry, and in the last column their number."""
    parts, entries, width = codebooks.shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    rows = packed["parts"].shape[1]
    sizes = np.minimum(BLOCK_ROWS, rows - np.arange(0, rows, BLOCK_ROWS))
    for part, total in enumerate(totals):
        listed = shortlists(packed["low"][part].astype(np.int64), packed["high"][part].astype(np.int64), codebooks[part])
        settled = listed.sum(axis=1) == 1
        np.add.at(total, listed[settled].argmax(axis=1), np.column_stack([packed["sums"][part][settled], sizes[settled]]))
        if not settled.all():
            points = in_blocks(packed["parts"][part].astype(np.int64))[~settled]
            index, _ = nearest_listed(points, listed[~settled], codebooks[part])
            real = np.arange(BLOCK_ROWS) < sizes[~settled, None]
            np.add.at(total, index[real], np.column_stack([points[real], np.ones(real.sum(), np.int64)]))
    return totals


def encoded(packed: dict[str, np.ndarray], codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers of every vector, one column for each part, and its squared distance from them."""
    parts, rows = packed["order"].shape
    codes, errors = np.empty((rows, parts), np.uint8), np.zeros(rows, np.int64)
    for part in range(parts):
        listed = shortlists(packed["low"][part].astype(np.int64), packed["high"][part].astype(np.int64), codebooks[part])
        index, distance = nearest_listed(in_blocks(packed["parts"][part].astype(np.int64)), listed, codebooks[part])
        order = packed["order"][part]
        codes[order, part] = index.reshape(-1)[:rows]
        errors[order] += distance.reshape(-1)[:rows]
    return codes, errors


def unpacked(row: dict, parts: int, rows: int) -> dict[str, np.ndarray]:
    """The arrays of one written chunk."""
    arrays = {name: np.frombuffer(row[name], "<i8" if name == "sums" else "<i4") for name in PACKED}
    blocks = -(-rows // BLOCK_ROWS)
    return {name: a.reshape(parts, rows) if name == "order" else a.reshape(parts, rows if name == "parts" else blocks, -1)
            for name, a in arrays.items()}


def chunks_of(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.Array, dict[str, np.ndarray]]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].as_buffer() for name in PACKED}
            kept = batch.column("kept")[k].values
            yield kept, unpacked(row, parts, len(kept))


@dataclass
class VectorCodes:
    """Codes of all vectors, and the codebooks: an array with the axes part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def usable(vector: Column, parts: int) -> Column:
    """Whether a vector has only finite components, in a number that ``parts`` divides."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & ~bad


def compress_vectors(spark: SparkSession, vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                     also: tuple[str, ...] = ()) -> VectorCodes:
    """Codes of all usable vectors: the id, the columns ``also``, ``code`` (hex, two digits a part) and ``error``.

    Components are multiplied by ``scale`` and rounded down. Codebooks start as
    the vectors with the smallest ids; ``rounds`` times every part goes to its
    nearest entry, and each entry becomes the mean of its parts, rounded down.
    ``error`` is the squared distance between a vector and its entries.

    Vectors that are null, empty, hold a null or non-finite component, or have
    another length than the one with the smallest id are left out. Null ids come
    last, repeated ids are coded row by row, and an empty table gives no rows
    and empty codebooks. A component of ``2 ** 27`` or more after scaling is an error.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    vector = F.col("vector")
    names = dict.fromkeys((id_col, *also))
    rows = vectors.select(F.struct(*(F.col(c) for c in names)).alias("kept"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(usable(vector, parts))
    smallest = F.col("kept").getField(id_col).asc_nulls_last()
    first = rows.orderBy(smallest, "vector").limit(1).collect()
    if not first:
        none = spark.createDataFrame([], T.StructType([vectors.schema[c] for c in names]))
        return VectorCodes(none.withColumns({"code": F.lit("").cast("string"), "error": F.lit(0).cast("long")}), np.zeros((parts, 0, 0), np.int64))
    rows = rows.where(F.size("vector") == len(first[0]["vector"]))
    seeds = rows.orderBy(smallest, "vector").limit(entries).collect()

    def integers(values: np.ndarray) -> np.ndarray:
        scaled = np.floor(values * scale)
        if np.abs(scaled).max(initial=0) >= HIGHEST_COMPONENT:
            raise ValueError(f"a vector component times {scale} reaches {HIGHEST_COMPONENT}")
        return scaled.astype(np.int64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, CHUNK_ROWS):
                chunk = batch.slice(k, CHUNK_ROWS)
                kept, values = chunk.column("kept"), chunk.column("vector").flatten().to_numpy(zero_copy_only=False)
                packed = packed_parts(integers(values.reshape(chunk.num_rows, -1)), parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept), *(pa.array([packed[n].tobytes()]) for n in PACKED)],
                    ["kept", *PACKED])

    layout = T.StructType([T.StructField("kept", T.ArrayType(rows.schema["kept"].dataType)), *(T.StructField(n, T.BinaryType()) for n in PACKED)])
    chunks = written(spark, rows.mapInArrow(pack, layout), "vector-blocks")
    codebooks = integers(np.array([r["vector"] for r in seeds])).reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = refined(chunks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept, packed in chunks_of(batches, parts):
            codes, errors = encoded(packed, codebooks)
            yield pa.RecordBatch.from_arrays([kept, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], ["kept", "code", "error"])

    codes = chunks.mapInArrow(encode, T.StructType([rows.schema["kept"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    return VectorCodes(codes.select(*(F.col("kept").getField(c).alias(c) for c in names), "code", "error"), codebooks)


def refined(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round; an entry that no part is nearest to stays as it is."""
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((entry_totals(packed, codebooks) for _, packed in chunks_of(batches, parts)), np.zeros((parts, entries, width + 1), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))], ["place", "total"])

    # One number for each component of the codebooks, whatever the number of vectors.
    sums = chunks.mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for place, value in sums:
        total[place] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)


def restored_vector(code: Column, codebooks: np.ndarray, scale: int = 256) -> Column:
    """The vector that a code stands for: the middle of each entry's integer cells; null for a null code."""
    books = (codebooks + 0.5) / scale
    values = F.lit(books.reshape(-1, books.shape[2]).tolist())
    entry = lambda k: F.conv(F.substring(code, 2 * k + 1, 2), 16, 10).cast("int") + k * books.shape[1]
    return F.when(code.isNotNull(), F.flatten(F.array(*(F.get(values, entry(k)) for k in range(books.shape[0])))))
