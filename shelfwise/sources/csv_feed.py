"""Raw feeds delivered as headed CSV files of any size.

Every column is read as text. Tokens that spreadsheet and pandas-based
producers write for a missing value become NULL. Each line gets ``line_no``, its
1-based position in the files taken in path order, which the cleaning jobs use
as "file order" (first line wins).

A quoted field may hold line breaks, so a block read from the middle of a file
cannot tell by itself whether its first line starts a record. The number of
quotes before it can: an odd number means that a field is open. Files are
therefore read in blocks, side by side, in two passes:

1. Every block counts its quotes, and its records under both assumptions. One
   row per block gives each block its opening state and its first line number.
2. Every block puts its records together. A record that runs on into the next
   block leaves its pieces, which are few, to be joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.schemas import SCHEMAS
from shelfwise.sources.exports import CSV_OPTIONS
from shelfwise.sources.tables import has_at_most

# Text read as missing by default: the NA tokens of pandas.read_csv.
PANDAS_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
BLOCK = ["split_file", "split_start"]
# Blocks whose opening states are broadcast; beyond that, lines are shuffled to theirs.
BROADCAST_BLOCKS = 200_000


def block_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The lines of each block in turn, cut where a batch ends."""
    for batch in batches:
        if not batch.num_rows:
            continue
        files = batch.column("split_file").dictionary_encode().indices.to_numpy()
        starts = batch.column("split_start").to_numpy()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield (batch.column("split_file")[int(a)].as_py(), int(starts[a])), batch.slice(a, b - a)


def open_before(lines: pa.Array, opened: int) -> tuple[np.ndarray, int]:
    """Whether a quoted field is open (1) before each line, and after the last one."""
    quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))
    state = (np.concatenate([[0], quotes]) + opened) % 2
    return state[:-1], int(state[-1])


def is_blank(lines: pa.Array) -> np.ndarray:
    return pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: whether its quotes are odd in number, and the records that start in it if it opens closed or open."""
    totals: dict[tuple[str, int], list[int]] = {}
    for block, lines in block_runs(batches):
        total = totals.setdefault(block, [0, 0, 0])
        state, after = open_before(lines.column("value"), total[0])
        filled = ~is_blank(lines.column("value"))
        totals[block] = [after, total[1] + int((filled & (state == 0)).sum()), total[2] + int((filled & (state == 1)).sum())]
    rows = [(*block, *total) for block, total in totals.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), *[pa.int64()] * 4))],
        [*BLOCK, "odd", "if_closed", "if_open"])


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records with their ``line_no``, and the pieces of those that cross the end of a block.

    A piece is marked ``begins`` where its record starts; the others carry no number. Headers are line 0.
    """
    names = [*BLOCK, "line_no", "whole", "begins", "record"]

    current, opened, number, header = None, 0, 0, None
    pending: list[str] = []  # lines of the record that is open
    inherited = False  # whether that record began in an earlier block

    def rows(records: pa.Array, whole: bool, begins: bool) -> pa.RecordBatch:
        n = len(records)
        numbers = np.arange(number, number + n)
        lines = pa.array(np.where(numbers == header, 0, numbers)) if whole or begins else pa.nulls(n, pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([current[0]] * n, pa.string()), pa.array([current[1]] * n, pa.int64()), lines,
             pa.array([whole] * n, pa.bool_()), pa.array([begins] * n, pa.bool_()), records], names)

    def cut_off() -> Iterator[pa.RecordBatch]:
        if pending:
            yield rows(pa.array(["\n".join(pending)]), False, not inherited)

    for block, batch in block_runs(batches):
        if block != current:
            yield from cut_off()
            current, pending = block, []
            opened, number = batch.column("opened")[0].as_py(), batch.column("first_line")[0].as_py()
            inherited, header = bool(opened), number if block[1] == 0 else None
        lines = batch.column("value")
        state, opened = open_before(lines, opened)
        starts = np.flatnonzero(state == 0)
        first = int(starts[0]) if len(starts) else len(lines)
        if first:
            pending += lines.slice(0, first).to_pylist()
        if not len(starts):
            continue
        if pending:
            yield rows(pa.array(["\n".join(pending)]), not inherited, False)
            number += not inherited
        inherited, pending = False, []
        ends = np.append(starts[1:], len(lines))
        if opened:
            pending = lines.slice(int(starts[-1])).to_pylist()
            starts, ends = starts[:-1], ends[:-1]
        if (ends - starts == 1).all():
            records = lines.take(pa.array(starts))
        else:
            text = lines.to_pylist()
            records = pa.array(["\n".join(text[a:b]) for a, b in zip(starts, ends)], pa.string())
        records = records.filter(pa.array(~is_blank(records)))
        yield rows(records, True, False)
        number += len(records)
    yield from cut_off()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text, without headers and blank lines: ``line_no`` and ``record``."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("split_file"), F.col("_metadata.file_block_start").alias("split_start"))
    blocks = lines.mapInArrow(count_blocks, "split_file string, split_start long, odd long, if_closed long, if_open long")
    in_file = Window.partitionBy("split_file").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    opened = blocks.withColumn("opened", F.coalesce(F.sum("odd").over(in_file) % 2, F.lit(0)))
    records = F.when(F.col("opened") == 0, F.col("if_closed")).otherwise(F.col("if_open"))
    # The first record of a file is its header: it takes the number before the first line's.
    header = F.when(F.col("split_start") == 0, F.least(records, F.lit(1))).otherwise(0)
    # One row per block, so this running sum over all blocks is small.
    before = Window.orderBy("split_file", "split_start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = opened.withColumn("lines", records - header).select(
        *BLOCK, "opened", (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1 - header).alias("first_line"))
    if has_at_most(numbered, BROADCAST_BLOCKS):
        ready = lines.join(F.broadcast(numbered), BLOCK)
    else:
        placed = lines.withColumn("place", F.monotonically_increasing_id())
        ready = placed.join(numbered, BLOCK).repartition(*BLOCK).sortWithinPartitions(*BLOCK, "place")
    found = ready.select("value", *BLOCK, "opened", "first_line").mapInArrow(
        read_records, "split_file string, split_start long, line_no long, whole boolean, begins boolean, record string")
    # At most two pieces per block: the end of an earlier record and the beginning of one that runs on.
    so_far = Window.partitionBy("split_file").orderBy("split_start", "begins")
    pieces = found.where("NOT whole").withColumn("number", F.sum(F.col("begins").cast("int")).over(so_far))
    joined = pieces.groupBy("split_file", "number").agg(
        F.max("line_no").alias("line_no"), F.sort_array(F.collect_list(F.struct("split_start", "record"))).alias("pieces"))
    whole = joined.select("line_no", F.array_join(F.transform("pieces", lambda p: p["record"]), "\n").alias("record"))
    return found.where("whole").select("line_no", "record").unionByName(whole).where("line_no > 0")


def read_csv_feed(spark: SparkSession, path: str, feed: str,
                  na_tokens: tuple[str, ...] = PANDAS_NA_TOKENS) -> DataFrame:
    """A CSV feed as text columns plus ``line_no``, in the feed's schema.

    Fields with commas, quotes or line breaks stand in quotes, and quotes in
    them are doubled; quotes have no other use. Lines end in LF or CRLF. Fields
    missing at a record's end are NULL, and further ones are ignored.
    """
    columns = [c for c in SCHEMAS[feed].fieldNames() if c != "line_no"]
    options = CSV_OPTIONS | {"multiLine": "true", "nullValue": "\u0000", "emptyValue": ""}
    text = F.regexp_replace("record", "\r$", "")
    fields = F.from_csv(text, ", ".join(f"{c} string" for c in columns), options)
    rows = csv_records(spark, path).select("line_no", fields.alias("fields"))
    missing = set(na_tokens)
    return rows.select(
        "line_no",
        *(F.when(F.col(f"fields.{c}").isin(*missing), F.lit(None)).otherwise(F.col(f"fields.{c}")).alias(c)
          if missing else F.col(f"fields.{c}").alias(c) for c in columns),
    )
