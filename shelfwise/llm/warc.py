"""WARC archives of crawled pages, and their merged capture index.

Pages are written as gzipped WARC files by Spark's text writer, so they can lie
in any store Spark reaches. A payload seen before becomes a revisit record that
refers to the first page with it. Reading parses the records again, measures and digests
the payloads, and gathers index entries in locally sorted runs. The runs are
dealt to key ranges, and each range merges its runs with a loser tree by URL key
and capture time: the ranges in order are one globally ordered capture history.
Every entry names its file and place there, so that its payload can be read back.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import written
from shelfwise.llm.url_rules import host_key, url_host, url_path
from shelfwise.session import run_dir

END = "\r\n"
VERSION = "WARC/1.1"
RUN_ROWS = 50_000
BROADCAST_ROWS = 500_000
ENTRY = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, offset long"
# Rows unpacked from each run at a time while runs are merged.
ROWS_AT_ONCE = 1024
PAYLOAD_BYTES_AT_ONCE = 1 << 24
LOWEST_ID = -(1 << 63)


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of binary data."""
    hexadecimal = F.sha1(data)
    # Ten hexadecimal digits are eight of base 32.
    parts = (F.lpad(F.conv(F.substring(hexadecimal, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", time_col: str | None = None) -> None:
    """One WARC record for every page, in gzipped files under ``folder``.

    Of pages with equal payloads the one with the smallest id is a response and
    the others revisit it; rows repeated under that id are responses too, and so
    are equal payloads without any id. A null payload is empty. Pages without a capture time
    are dated at the start of 1970.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
        F.coalesce(F.col(time_col) if time_col else F.lit(None), F.lit("1970-01-01").cast("timestamp")).alias("time"),
    ).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    shared = written(spark, rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    joined = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False)) | (F.col("id").isNull() & F.col("first").isNotNull())
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length("html"), F.lit(END + END))
    name = lambda number: F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))
    safe_url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    record = F.concat(
        F.lit(f"{VERSION}{END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: "), name(F.col("id")), F.lit(f"{END}WARC-Target-URI: "), safe_url,
        F.lit(f"{END}WARC-Date: "), F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{END}WARC-Refers-To: "), name(F.col("first")))).otherwise(""),
        F.lit(f"{END}Content-Type: application/http;msgtype=response{END}Content-Length: "),
        F.octet_length(http) + F.when(revisit, 0).otherwise(F.octet_length("html")), F.lit(END + END),
        http, F.when(revisit, "").otherwise(F.col("html")))
    joined.select(record.alias("value")).write.option("lineSep", END + END).option("compression", "gzip").text(folder)


def records(lines: Iterable[tuple[str, str | None]]) -> Iterator[tuple[str, int, dict[str, str], bytes]]:
    """File, place in the file, header fields and block of each WARC record.

    The lines are those of whole files without their line feeds; the first line
    of a record comes with its file's name. Places count unpacked bytes.
    """
    fields: dict[str, str] = {}
    file, start, place = None, 0, 0
    block, size, wanted = [], 0, None
    for line, name in lines:
        data = line.encode() + b"\n"
        if wanted is None:
            if not fields and line.startswith(VERSION):
                file, start = name, place if name == file else 0
                place = start
            elif line == "\r":
                wanted = int(fields["content-length"]) + 4
            elif ":" in line:
                key, value = line.split(":", 1)
                fields[key.lower()] = value.strip()
            place += len(data)
            continue
        block.append(data)
        size += len(data)
        if size >= wanted:
            yield file, start, fields, b"".join(block)[:wanted - 4]
            place += size
            fields, block, size, wanted = {}, [], 0, None


def page_number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def capture(fields: dict[str, str], block: bytes) -> tuple:
    """A record's index entry without its URL key. A response's payload is measured, a revisit's is as it was recorded."""
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    if kind == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size = int(http.rsplit(b"Content-Length:", 1)[1])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
    return (fields["warc-date"], page_number(fields["warc-record-id"]), size, digest, kind,
            page_number(fields.get("warc-refers-to")), fields["warc-target-uri"])


def archive_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of archives; those that may open a record with the name of their file."""
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.select("value", F.when(F.col("value").startswith(VERSION), F.col("_metadata.file_name")).alias("file"))


def records_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, dict[str, str], bytes]]:
    """The records in a task's ``archive_lines``. Compressed files aren't split, so it sees whole files in order."""
    return records(pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, with its ``url``, ``file`` and ``offset`` there."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for file, offset, fields, block in records_of(batches):
            found.append((*capture(fields, block), file, offset))
            if len(found) >= RUN_ROWS:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = ["captured_at", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "file", "offset"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    return archive_lines(spark, folder).mapInArrow(
        parse, "captured_at string, page_id long, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long, url string, file string, offset long")


def read_payloads(spark: SparkSession, folder: str, captures: DataFrame) -> DataFrame:
    """``file``, ``offset`` and ``payload`` of the captures that rows of the index name; no other file is read.

    A revisit has no payload of its own: look up the page that it refers to.
    """
    wanted = captures.select("file", "offset").distinct()
    files = [r.file for r in wanted.select("file").distinct().collect()]
    schema = "file string, offset long, payload binary"
    if not files:
        return spark.createDataFrame([], schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for file, offset, fields, block in records_of(batches):
            payload = block.partition(b"\r\n\r\n")[2] if fields["warc-type"] == "response" else None
            found.append({"file": file, "offset": offset, "payload": payload})
            size += len(block)
            if size >= PAYLOAD_BYTES_AT_ONCE:
                yield pa.RecordBatch.from_pylist(found, types)
                found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, types)

    types = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("payload", pa.binary())])
    lines = archive_lines(spark, [f"{folder}/{name}" for name in files])
    return lines.mapInArrow(parse, schema).join(wanted, ["file", "offset"], "left_semi")


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost there, so a step replays one path.

    Of each run only the next row is held.
    """
    rest = [iter(run) for run in runs]
    heads = [next(run, None) for run in rest]
    count = len(rest)

    def before(a: int, b: int) -> bool:
        """Whether run ``a`` has the next row; a run that has ended comes last."""
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        return heads[a] <= heads[b]

    losers = [-1] * count
    winner = -1
    for leaf in range(count - 1, -1, -1):
        winner, node = leaf, (leaf + count) // 2
        while node and losers[node] >= 0:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
        if node:
            losers[node] = winner
    while count and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(rest[winner], None)
        node = (winner + count) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def sorted_stretches(table: pa.Table, order: list[str]) -> list[Iterator[tuple]]:
    """The longest stretches of rows that are in order already, each as a stream of sort values and row number."""
    columns = [table.column(c) for c in order]
    falls, level = pa.scalar(False), pa.scalar(True)
    for column in columns:
        earlier, later = column.slice(0, max(0, len(column) - 1)), column.slice(1)
        falls = pc.or_(falls, pc.and_(level, pc.less(later, earlier)))
        level = pc.and_(level, pc.equal(later, earlier))
    starts = [0, *(np.flatnonzero(falls.to_numpy()) + 1).tolist(), len(table)]

    def stream(start: int, stop: int) -> Iterator[tuple]:
        for k in range(start, stop, ROWS_AT_ONCE):
            size = min(ROWS_AT_ONCE, stop - k)
            yield from zip(*(c.slice(k, size).to_pylist() for c in columns), range(k, k + size))
    return [stream(a, b) for a, b in zip(starts, starts[1:])]


def capture_index(spark: SparkSession, captures: DataFrame) -> DataFrame:
    """The captures in global order of URL key, time and page id.

    The URL key is the host written backwards followed by the path. Partitions
    follow each other in order.
    """
    order = ["url_key", "captured_at", "page_id"]
    keyed = captures.withColumn("url_key", F.concat(host_key(url_host(F.col("url"))), url_path(F.col("url")))).drop("url")
    names = [f.split()[0] for f in ENTRY.split(", ")]
    runs = written(spark, keyed.select(*names).sortWithinPartitions(*order), "capture-runs")

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The shuffle brings a run's rows in order, but the runs one after the other.
        table = pa.Table.from_batches(batches, schema).combine_chunks()
        # Captures without an id come first.
        ranked = table.select(order[:2]).append_column("page", pc.fill_null(table.column("page_id"), LOWEST_ID))
        places = merge_runs(sorted_stretches(ranked, ranked.column_names))
        while rows := [row[-1] for row in islice(places, RUN_ROWS)]:
            yield from table.take(pa.array(rows, pa.int64())).combine_chunks().to_batches()

    schema = pa.schema([(n, pa.int64() if f.endswith("long") else pa.string()) for n, f in zip(names, ENTRY.split(", "))])
    return runs.repartitionByRange(*order).mapInArrow(merged, ENTRY)


def archive_pages(spark: SparkSession, pages: DataFrame, **columns: str) -> DataFrame:
    """Write the pages to new archives in the shared folder, read them back and return their capture index."""
    folder = run_dir(spark, "warc")
    write_archives(spark, pages, folder, **columns)
    return capture_index(spark, read_captures(spark, folder))
