"""Benchmark passages in a corpus, also with other numbers, names and units.

Texts are brought to a template: numbers, capitalised names and units of
measure give way to typed placeholders, a name of several words to one. Windows
of the template are joined with the benchmark's by hash. What stands in the
placeholders must then agree: along one copy of an item, the same original value
has to be replaced by the same new value everywhere. A document is contaminated
by an item when consistent windows cover enough of the item's template.

A capital at the start of a sentence may or may not make a name, so there is a
template for either reading. Windows of placeholders with hardly a plain word
would match anything, so they are left out of these; a third reading takes every
word as it is and finds copies of number series, lists of names and titles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import written
from shelfwise.sources.tables import small_table

# Units of measure and currencies that count as such behind a number.
UNITS = frozenset("""mm cm m km in ft yd mi mg g kg t lb lbs oz ml l gal s sec min h hr hrs ms hz khz mhz ghz w kw mw
    v a k c f pa bar j kj cal kcal % € $ £ dollars euros pounds cents meters metres kilometers kilometres miles feet inches grams
    kilograms liters litres seconds minutes hours days weeks months years degrees percent""".split())
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*[%$€£]?")
EDGES = ".,;:!?\"'()[]{}<>«»„“”¿¡*_~"
PLAIN, NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = range(4)
SLOT_CODES = np.array([0, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
# Bits beside the kind of a word: a sentence ends with it, a name cannot go on behind it.
ENDS, CLOSES = 4, 8
TITLES = frozenset("mr mrs ms dr prof".split())
# Readings of a text: word for word; a capital that starts a sentence makes no name; or it does.
FORMS = WORD_FOR_WORD, MID_SENTENCE_NAMES, ALL_NAMES = range(3)
WORDS_KEPT = 300_000
# Texts are worked on together until they have this many words.
WORDS_TOGETHER = 50_000
# Bits of a hash by which most windows are seen not to be wanted.
FILTER_BITS = 22
LEAST_PLAIN = 2
BROADCAST_WINDOWS = 2_000_000
BROADCAST_IDS = 1_000_000


class WordKinds(dict):
    """Hash of each word without case and edge punctuation; its last four bits are the kind with ``ENDS`` and ``CLOSES``."""

    def __missing__(self, word: str) -> int:
        bare = word.strip(EDGES)
        small = bare.lower()
        if NUMBER.fullmatch(bare):
            kind = NUMBER_SLOT
        elif small in UNITS:
            kind = UNIT_SLOT
        else:
            kind = NAME_SLOT if bare[:1].isupper() and not bare[1:].isupper() else PLAIN
        if small not in TITLES:
            kind |= ENDS * (word[-1:] in ".!?:") | CLOSES * (word[-1:] in EDGES)
        if len(self) >= WORDS_KEPT:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(small.encode("utf-8", "replace"), 0) >> 4 << 4 | kind
        return found


def template(codes: np.ndarray, marks: np.ndarray, opens: np.ndarray, form: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, code and kind of every part of some texts in a row: a name is one part, any other word its own.

    ``opens`` marks the first word of each text. A unit without a number before
    it is a plain word. Word for word, all are plain.
    """
    if form == WORD_FOR_WORD:
        return np.arange(len(codes)), codes, np.full(len(codes), PLAIN, np.int8)
    kind = marks & 3
    if form == MID_SENTENCE_NAMES:
        begins = opens.copy()
        begins[1:] |= marks[:-1] & ENDS > 0
        kind[(kind == NAME_SLOT) & begins] = PLAIN
    behind_number = ~opens
    behind_number[1:] &= kind[:-1] == NUMBER_SLOT
    kind[(kind == UNIT_SLOT) & ~behind_number] = PLAIN
    name = kind == NAME_SLOT
    goes_on = ~opens
    goes_on[1:] &= name[1:] & name[:-1] & (marks[:-1] & CLOSES == 0)
    starts = np.flatnonzero(~goes_on)
    kind = kind[starts]
    return starts, np.where(kind == PLAIN, codes[starts], SLOT_CODES[kind]), kind


def windows(codes: np.ndarray, kinds: np.ndarray, parts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, lengths and hashes of the windows with enough plain words, for texts in a row with so many ``parts``.

    No window reaches into the next text; a text shorter than ``width`` is one window.
    """
    lengths = np.repeat(np.minimum(parts, width), parts)
    places = np.flatnonzero(np.arange(len(codes)) + lengths <= np.repeat(np.cumsum(parts), parts))
    plain = np.concatenate([[0], np.cumsum(kinds == PLAIN)])
    lengths = lengths[places]
    enough = plain[places + lengths] - plain[places] >= np.minimum(LEAST_PLAIN, lengths)
    places, lengths = places[enough], lengths[enough]
    hashes = np.zeros(len(places), np.uint64)
    for k in range(width):
        longer = (hashes ^ codes[np.minimum(places + k, len(codes) - 1)]) * np.uint64(0x9FB21C651E98DF25)
        longer ^= longer >> np.uint64(29)
        hashes = np.where(k < lengths, longer, hashes)
    return places, lengths, hashes


class WantedHashes:
    """Tells which hashes are in a sorted array; a table of their last bits rules out most of the others."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes, self.mask = hashes, np.uint64((1 << FILTER_BITS) - 1)
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[hashes & self.mask] = True

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        places = np.flatnonzero(self.maybe[hashes & self.mask])
        found = hashes[places]
        return places[self.hashes[np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)] == found]


def texts_together(texts: list[str | None]) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Numbers and word counts of the texts that have words, and these words, for some texts at a time."""
    numbers, counts, words = [], [], []
    for number, text in enumerate(texts):
        found = (text or "").split()
        if found:
            numbers.append(number)
            counts.append(len(found))
            words += found
        if len(words) >= WORDS_TOGETHER:
            yield numbers, counts, words
            numbers, counts, words = [], [], []
    if words:
        yield numbers, counts, words


def template_windows(docs: DataFrame, id_col: str, text_col: str, width: int, wanted: np.ndarray | None = None) -> DataFrame:
    """Rows ``id``, ``form``, ``place``, ``hash``, ``slots`` (values by offset), ``whole`` (windows of the text) and ``parts``.

    With ``wanted``, a sorted array of hashes, only those windows are returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, sought = WordKinds(), None if shared.value is None else WantedHashes(shared.value)
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [], [], [])
            for numbers, counts, words in texts_together(batch.column("text").to_pylist()):
                known = np.fromiter(map(kinds.__getitem__, words), np.uint64, len(words))
                word_codes, marks = known & ~np.uint64(15), (known & np.uint64(15)).astype(np.int8)
                first_words = np.cumsum([0, *counts[:-1]])
                opens = np.zeros(len(words), bool)
                opens[first_words] = True
                for form in FORMS:
                    starts, codes, kind = template(word_codes, marks, opens, form)
                    first_parts = np.searchsorted(starts, first_words)
                    parts = np.diff(first_parts, append=len(starts))
                    places, lengths, hashes = windows(codes, kind, parts, width)
                    text_of = np.repeat(np.arange(len(parts)), parts)
                    whole = np.bincount(text_of[places], minlength=len(parts))
                    if sought is not None:
                        hit = sought.places_in(hashes)
                        places, lengths, hashes = places[hit], lengths[hit], hashes[hit]
                    bounds = np.append(starts, len(words))
                    for place, length in zip(places.tolist(), lengths.tolist()):
                        out[4].append([" ".join(w.strip(EDGES).lower() for w in words[bounds[k]:bounds[k + 1]]) if kind[k] != PLAIN else None
                                       for k in range(place, place + length)])
                    texts = text_of[places]
                    for column, values in zip((*out[:4], *out[5:]), (
                            np.array(numbers)[texts], np.full(len(places), form), places - first_parts[texts], hashes.view(np.int64),
                            whole[texts], parts[texts])):
                        column += values.tolist()
            ids = batch.column("id").take(pa.array(out[0], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(out[1:], (
                pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string()), pa.int32(), pa.int32())))],
                ["id", "form", "place", "hash", "slots", "whole", "parts"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(of, f"id {kind}, form int, place int, hash long, slots array<string>, whole int, parts int")


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = 5, least_covered: float = 0.8,
                 id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: both ids, ``covered`` and ``changed_slots``.

    ``covered`` is the share of the item's template windows found in the
    document with consistent slots, ``changed_slots`` how many of its values the
    document has replaced. Null and empty texts, on either side, and rows with a
    null id are in no pair; repeated rows make no further pairs.
    """
    items = template_windows(benchmark.where(F.col(item_col).isNotNull()), item_col, text_col, width).select(
        F.col("id").alias("item"), "form", F.col("place").alias("item_place"), "hash", F.col("slots").alias("item_slots"), "whole", "parts").distinct()
    distinct = items.select("hash").distinct()
    # Few windows are sent to the scan of the corpus; more than the bound are joined by a shuffle.
    few = distinct.count() <= BROADCAST_WINDOWS
    wanted = np.sort(np.array([r[0] for r in distinct.collect()], np.int64).view(np.uint64)) if few else None
    found = template_windows(docs.where(F.col(id_col).isNotNull()), id_col, text_col, width, wanted).drop("whole", "parts")
    matched = written(spark, found.join(F.broadcast(items) if few else items, ["hash", "form"]).withColumn(
        "copy", F.col("place") - F.col("item_place")), "template-matches")
    # Per copy of an item and original value, the values that stand in its place. A name at either end
    # of the item may run on into the text around it, so there only the inner part has to agree.
    copy = ["id", "item", "form", "copy"]
    at = F.col("item_place") + F.col("offset")
    first, last = at == 0, at == F.col("parts") - 1
    slots = (
        matched.select(*copy, "item_place", "parts", F.posexplode(F.arrays_zip("item_slots", "slots")).alias("offset", "s"))
        .where("s.item_slots IS NOT NULL")
        .select(*copy, F.col("s.item_slots").alias("value"), F.col("s.slots").alias("now"), first.alias("first"), last.alias("last"))
        .groupBy(*copy, "value")
        .agg(F.expr("min(now) FILTER (WHERE NOT first AND NOT last)").alias("low"), F.expr("max(now) FILTER (WHERE NOT first AND NOT last)").alias("high"),
             F.expr("max(now) FILTER (WHERE first)").alias("head"), F.expr("max(now) FILTER (WHERE last)").alias("tail"))
        .withColumn("inner", F.coalesce("low", "head", "tail"))
        .groupBy(*copy)
        .agg(F.bool_and(F.coalesce(F.col("low") == F.col("high"), F.lit(True)) & F.coalesce(F.endswith("head", "inner"), F.lit(True))
                        & F.coalesce(F.startswith("tail", "inner"), F.lit(True))).alias("consistent"),
             F.count_if(F.col("inner") != F.col("value")).alias("changed"))
    )
    copies = matched.groupBy(*copy, "whole").agg(F.collect_set("item_place").alias("places"))
    agreed = copies.join(slots, copy, "left").where(F.coalesce("consistent", F.lit(True)))
    pairs = agreed.groupBy("id", "item", "form", "whole").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n"), F.max(F.coalesce("changed", F.lit(0))).alias("changed_slots"))
    leaks = pairs.withColumn("covered", F.col("n") / F.col("whole")).where(F.col("covered") >= least_covered)
    # The reading that covers more tells what was replaced; of equal ones, the one with fewer names.
    return leaks.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(
        F.max("covered").alias("covered"), F.max_by("changed_slots", F.struct("covered", -F.col("form"))).alias("changed_slots"))


def without_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item; rows with a null id cannot be named and stay."""
    leaks = contaminated(spark, docs, benchmark, id_col=id_col, **options).select(F.col(id_col).alias("_leak_id")).distinct()
    leaks = small_table(written(spark, leaks, "leaks"), BROADCAST_IDS)
    return docs.join(leaks, docs[id_col] == leaks["_leak_id"], "left_anti")
