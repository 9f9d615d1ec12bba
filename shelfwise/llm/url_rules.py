"""Allow and block rules for URLs, joined by a sorted sweep.

A host written backwards, ``org.example.www.``, turns "this host and all its
subdomains" into an interval of sorted keys. URLs and rules are dealt to key
ranges at sampled splitters, a rule to every range its interval touches, and
sorted together. One pass over a range keeps the stack of rules whose intervals
are open: intervals nest, so those of other hosts are popped and what remains
applies to the current host. The longest of them whose path fits decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_PER_RANGE = 20
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def sweep(rows: Iterable[tuple], open_: list[tuple]) -> Iterator[tuple[str, str] | None]:
    """For each sorted (key, rule, verdict, path) row that is no rule, the rule and verdict that decide, or None.

    Rows with a rule come before the URLs of the same key. ``open_`` is the stack
    of rules whose intervals hold the current key; it is kept between calls.
    """
    for key, rule, verdict, path in rows:
        while open_ and not key.startswith(open_[-1][0]):
            open_.pop()
        if rule is not None:
            open_.append((key, rule, verdict, path))
            continue
        fitting = [r for r in open_ if path.startswith(r[3])]
        yield max(fitting, key=lambda r: (len(r[1]), len(r[0]), r[2] == "block"))[1:3] if fitting else None


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
               url_col: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Host, path, deciding ``rule`` and ``verdict`` of every row.

    ``rules`` are (verdict, host, path) triples. A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest rule wins,
    of equal ones the block. Without a fitting rule, ``rule`` is null and the
    verdict is ``default``. A null URL or one without ``://`` has an empty host and path. Null ids
    and repeated rows are kept; other columns are not read.
    """
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    listed = spark.createDataFrame([(h + p, v, h, p) for v, h, p in rules], "rule string, verdict string, host string, path string")
    listed = listed.withColumn("key", host_key(F.col("host")))

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted((r.key for r in urls.select("key", F.xxhash64("id", "path").alias("draw")).orderBy("draw").limit(SAMPLE_PER_RANGE * ranges).collect()),
                    key=lambda k: k.encode())
    # A key with many URLs is a splitter several times over; its URLs are dealt to all the ranges between.
    splitters = [sample[len(sample) * k // ranges] for k in range(1, ranges)] if sample else []
    bounds = F.array(*(F.lit(s) for s in splitters)) if splitters else F.array().cast("array<string>")
    below = lambda key: F.size(F.filter(bounds, lambda b: b < key))
    upto = lambda key: F.size(F.filter(bounds, lambda b: b <= key))
    first, last = below(F.col("key")), upto(F.col("key"))
    spread = F.pmod(F.xxhash64("id", "path", F.lit("range")), (last - first + 1).cast("long")).cast("int")
    dealt = urls.select((first + spread).alias("range"), "key", F.lit(1).alias("order"), F.lit(None).cast("string").alias("rule"),
                        F.lit(None).cast("string").alias("verdict"), "path", "id", "host")
    # The last key of a rule's interval is its own with the highest character behind it.
    touched = F.explode(F.sequence(first, upto(F.concat("key", F.lit("\U0010ffff")))))
    copies = listed.select(touched.alias("range"), "key", F.lit(0).alias("order"), "rule", "verdict", "path",
                           F.lit(None).cast(urls.schema["id"].dataType).alias("id"), "host")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rules: list[tuple] = []
        place = None
        for batch in batches:
            found = []
            columns = (batch.column(c).to_pylist() for c in ("range", "key", "rule", "verdict", "path"))
            for number, part in itertools.groupby(zip(*columns), key=lambda row: row[0]):
                if number != place:
                    open_rules.clear()
                    place = number
                found += sweep((row[1:] for row in part), open_rules)
            urls_only = batch.filter(pc.is_null(batch.column("rule")))
            yield pa.RecordBatch.from_arrays(
                [*(urls_only.column(c) for c in ("id", "host", "path")),
                 pa.array([f and f[0] for f in found], pa.string()), pa.array([f[1] if f else default for f in found], pa.string())],
                ["id", "host", "path", "rule", "verdict"])

    result = f"id {urls.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    swept = dealt.union(copies).repartition(ranges, "range").sortWithinPartitions("range", "key", "order", "rule")
    return swept.mapInArrow(judged, result).withColumnRenamed("id", id_col)
