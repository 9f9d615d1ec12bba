"""Ranked lexical search: the best-scoring documents for every item of a query table.

A document's score for an item is the inner product of the item's term weights
and the document's impacts, which grow with a term's frequency and shrink with
the document's length. Documents become sparse impact vectors over the items'
terms, lie in buckets of like vector length, and each bucket is searched in
turn. The product of the lengths bounds every score in a bucket (Cauchy and
Schwarz), so a bucket that cannot reach an item's tenth-best score so far is
skipped. Inside a bucket the highest impact of each term bounds what is still
to come: only documents with one of the item's strongest terms can be among the
best, and those that stay above the bound are scored again, exactly, in integers.

The longest vectors are searched first; what they reach is where all tasks start.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.corpus import written

BUCKET_DOCS = 512
CHUNK_DOCS = 8192
FIRST_BUCKETS = 64
TERMS_AT_ONCE = 1_000_000
# Bounds taken from rounded lengths are raised by this, far above their error.
SLACK = 1 + 1e-9

LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or c in LETTERS else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other than ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each item's id and distinct terms; items without terms are left out."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(set(terms_of(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(terms, pa.list_(pa.binary()))], ["id", "terms"])

    plain = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = T.StructType([plain.schema["id"], T.StructField("terms", T.ArrayType(T.BinaryType()))])
    return plain.mapInArrow(distinct, kind).where(F.size("terms") > 0)


def term_counts(spark: SparkSession, docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Each document's id, number of terms ``n``, and the vocabulary's terms in it with their frequencies."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                known = Counter(map(number, found))
                known.pop(None, None)
                lengths.append(len(found))
                terms.append(np.fromiter(known.keys(), np.int32, len(known)))
                counts.append(np.fromiter(known.values(), np.int32, len(known)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["id", "n", "terms", "counts"])

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return plain.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


def impact_buckets(counts: DataFrame, documents: int, terms: int) -> DataFrame:
    """Impact vectors in buckets of like length: ids, entries of each document, terms and impacts, longest length."""
    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, CHUNK_DOCS):
                yield from buckets_of(batch.slice(k, CHUNK_DOCS), documents, terms)

    return counts.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(
        bucket, "longest double, ids array<long>, lengths array<double>, sizes array<int>, terms array<int>, impacts array<int>")


def buckets_of(batch: pa.RecordBatch, documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    ids, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
    names, frequency = batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
    sizes = batch.column("terms").value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    long_text = 10 + (90 * n * documents) // terms
    impacts = (1_000_000_000 * frequency) // (1000 * frequency + 8 * np.repeat(long_text, sizes))
    lengths = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, starts))
    order = np.argsort(-lengths, kind="stable")
    for k in range(0, len(order), BUCKET_DOCS):
        some = order[k:k + BUCKET_DOCS]
        entries = spread(starts[some], sizes[some])
        row = [lengths[some].max(), ids[some], lengths[some], sizes[some], names[entries], impacts[entries].astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["longest", "ids", "lengths", "sizes", "terms", "impacts"])


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of runs given by their starts and sizes, one run after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Item:
    """An item's terms and weights, and the best documents found for it so far."""

    number: int
    terms: np.ndarray
    weights: np.ndarray
    least: int = 1

    def __post_init__(self) -> None:
        self.length = float(np.sqrt((self.weights.astype(float) ** 2).sum()))
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
        """Keep the ``k`` best of the old and new documents, equal scores by id, and raise the score to reach."""
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:k]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == k:
            self.least = max(self.least, int(self.scores[-1]))


class Bucket:
    """The documents of one bucket, by document and by term."""

    def __init__(self, row: dict) -> None:
        self.longest, self.ids, self.lengths, self.sizes = row["longest"], row["ids"], row["lengths"], row["sizes"]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.names, self.place, rows_of = np.unique(row["terms"], return_inverse=True, return_counts=True)
        self.impacts = row["impacts"].astype(np.int64)
        by_term = np.argsort(self.place, kind="stable")
        self.docs, self.by_term = np.repeat(np.arange(len(self.ids)), self.sizes)[by_term], self.impacts[by_term]
        self.ends = np.cumsum(rows_of)
        self.begins = self.ends - rows_of
        self.peaks = np.maximum.reduceat(self.by_term, self.begins)

    def search(self, item: Item, k: int) -> None:
        """Offer the item every document of the bucket that may be among its best."""
        if self.longest * item.length * SLACK < item.least:
            return
        at = np.minimum(np.searchsorted(self.names, item.terms), len(self.names) - 1)
        here = self.names[at] == item.terms
        at, weights = at[here], item.weights[here]
        most = weights * self.peaks[at]
        strongest = np.argsort(-most, kind="stable")
        at, weights, most = at[strongest], weights[strongest], most[strongest]
        if most.sum() < item.least:
            return
        # What the terms after each one can add at most; from where that is too little, no document is new.
        after = most.sum() - np.cumsum(most)
        needed = int(np.argmax(after < item.least)) + 1
        score = np.zeros(len(self.ids), np.int64)
        for place, weight in zip(at[:needed].tolist(), weights[:needed].tolist()):
            part = slice(self.begins[place], self.ends[place])
            score[self.docs[part]] += weight * self.by_term[part]
        rest_length = math.sqrt(float((weights[needed:].astype(float) ** 2).sum()))
        bound = score + np.minimum(float(after[needed - 1]), rest_length * self.lengths) * SLACK
        left = np.flatnonzero((score > 0) & (bound >= item.least))
        if not len(left):
            return
        weight_at = np.zeros(len(self.names), np.int64)
        weight_at[at] = weights
        sizes = self.sizes[left]
        entries = spread(self.starts[left], sizes)
        exact = np.add.reduceat(weight_at[self.place[entries]] * self.impacts[entries], np.cumsum(sizes) - sizes)
        good = exact >= item.least
        item.offer(exact[good], self.ids[left][good], k)


def best_documents(spark: SparkSession, buckets: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], least: dict[int, int], k: int) -> DataFrame:
    """The ``k`` best documents of every item that score at least ``least``: ``item``, ``rank``, ``doc_id``, ``score``."""
    shared = spark.sparkContext.broadcast((items, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        wanted = [Item(n, terms, weights, start.get(n, 1)) for n, (terms, weights) in enumerate(known)]
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch.column(c)[r].values.to_numpy() for c in ("ids", "lengths", "sizes", "terms", "impacts")}
                bucket = Bucket(row | {"longest": batch.column("longest")[r].as_py()})
                for item in wanted:
                    bucket.search(item, k)
        numbers = np.repeat(np.arange(len(wanted)), [len(i.ids) for i in wanted])
        ids, scores = (np.concatenate([np.empty(0, np.int64), *(getattr(i, c) for i in wanted)]) for c in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    found = buckets.mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "doc_id", "score")


def search_block(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    """Answer a bounded number of items over all documents."""
    rows = items.collect()
    vocabulary = {term: n for n, term in enumerate(sorted({bytes(t) for r in rows for t in r["terms"]}))}
    counts = written(spark, term_counts(spark, docs, vocabulary, id_col, text_col), "term-counts")
    documents, terms = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = lambda term: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(term, 0) + 1)))
    weighted = []
    for row in rows:
        names = np.array(sorted(vocabulary[bytes(t)] for t in row["terms"]), np.int64)
        weighted.append((names, np.array([weight(t) for t in names.tolist()], np.int64)))
    buckets = written(spark, impact_buckets(counts, documents, terms or 1), "impact-buckets")
    first = buckets.select("longest").orderBy(F.desc("longest")).limit(FIRST_BUCKETS).agg(F.min("longest")).first()[0] or 0.0
    # The best of the longest vectors: at most k rows for each item.
    early = written(spark, best_documents(spark, buckets.where(F.col("longest") >= first), weighted, {}, k), "first-matches")
    least = dict(early.where(F.col("rank") == k).select("item", "score").collect())
    late = best_documents(spark, buckets.where(F.col("longest") < first), weighted, least, k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = early.union(late).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(n, r["id"]) for n, r in enumerate(rows)], T.StructType([T.StructField("item", T.LongType()), items.schema["id"]]))
    return best.join(F.broadcast(names), "item").select(F.col("id").alias("item_id"), "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                     text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                     terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Scores are integers above 0; equal ones are ranked by ascending id. Items
    are answered in blocks of about ``terms_at_once`` terms, each over all
    documents, so any number of items can be given. Null and empty texts hold no
    terms: such items get no rows. Documents with a null id count in the term
    statistics but are not returned; repeated rows are documents and items of
    their own. Other columns are not read.
    """
    listed = written(spark, item_terms(items, item_id_col, item_text_col), "item-terms")
    total = listed.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = max(1, -(-total // terms_at_once))
    of_block = lambda b: listed.where(F.pmod(F.xxhash64("id", "terms"), F.lit(blocks)) == b)
    return reduce(DataFrame.union, (search_block(spark, docs, of_block(b), k, id_col, text_col) for b in range(blocks)))
