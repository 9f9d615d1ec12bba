"""Raw feeds delivered as whole CSV files, one file per row of a table.

A file may start with a byte-order mark, name its columns in any order, carry
extra ones, and quote fields that hold commas, line breaks or doubled quotes.
Files are parsed side by side, and records leave a task in batches of bounded
size. ``line_no`` is the pair (``file_id``, ``record_no``): it sorts the records
of all files as they were sent, so the cleaning rules apply as to a single feed.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import SCHEMAS
from shelfwise.sources.csv_feed import PANDAS_NA_TOKENS

# What a delivered file calls its feed.
DELIVERED_AS = {"order_feed": "orders", "stock_feed": "inventory", "shipment_feed": "shipments"}
RECORDS_AT_ONCE = 20_000
LONGEST_FIELD = (1 << 31) - 1


def csv_records(content: str, columns: list[str], missing: frozenset[str]) -> Iterator[list[str | None]]:
    """The named columns of each record, blank lines left out; fields that are absent or a missing-value token are None."""
    csv.field_size_limit(LONGEST_FIELD)
    rows = (row for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
            if row and (len(row) > 1 or not row[0] or row[0].strip()))
    header = next(rows, [])
    places = [header.index(c) if c in header else len(header) for c in columns]
    for row in rows:
        fields = row[:len(header)]
        yield [fields[k] if k < len(fields) and fields[k] not in missing else None for k in places]


def read_feed_files(files: DataFrame, feed: str, na_tokens: tuple[str, ...] = PANDAS_NA_TOKENS) -> DataFrame:
    """All records of one feed as text columns, with ``line_no`` as a struct of ``file_id`` and ``record_no``.

    ``files`` has ``file_id``, ``feed`` and ``content``. Records are counted from
    1 in each file, without the header and blank lines. A null or empty file has none.
    """
    columns = [c for c in SCHEMAS[feed].fieldNames() if c != "line_no"]
    missing = frozenset(na_tokens)
    types = [pa.int64(), pa.int64(), *(pa.string() for _ in columns)]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                records = enumerate(csv_records(content.as_py() or "", columns, missing), start=1)
                while part := [(file_id, number, *fields) for number, fields in islice(records, RECORDS_AT_ONCE)]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, kind) for values, kind in zip(zip(*part), types)], ["file_id", "record_no", *columns])

    wanted = files.where(F.col("feed") == DELIVERED_AS[feed]).select("file_id", "content")
    schema = ", ".join(["file_id long", "record_no long", *(f"{c} string" for c in columns)])
    return wanted.mapInArrow(parse, schema).select(F.struct("file_id", "record_no").alias("line_no"), *columns)
