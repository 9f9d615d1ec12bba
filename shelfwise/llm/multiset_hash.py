"""Homomorphic multiset hash of a document's paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each place modulo a power of two. The order of
paragraphs therefore doesn't matter, and one can be put in or taken out by
adding or subtracting its vector. The first places sum hashes of whole
paragraphs and tell documents apart; the others count the paragraph's pairs of
neighbouring words by hash, so that near-equal documents have near-equal
vectors. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_PLACES = 4
EXACT_MODULUS = 1 << 32
PAIR_PLACES = 64
PAIR_MODULUS = 1 << 16


def exact_places(text: Column) -> Column:
    """Sums of the paragraphs' hashes under different seeds, modulo ``EXACT_MODULUS``."""
    paragraphs = F.split(text, "\n", -1)

    def summed(seed: int) -> Column:
        return F.aggregate(paragraphs, F.lit(0).cast("long"), lambda total, p: F.pmod(
            total + F.pmod(F.xxhash64(p, F.lit(seed)), F.lit(EXACT_MODULUS)), F.lit(EXACT_MODULUS)))
    return F.array(*(summed(seed) for seed in range(EXACT_PLACES)))


def marked_words(text: Column) -> Column:
    """Hashes of all words; a paragraph's ends count as words, so no pair of neighbours spans two paragraphs."""
    marked = F.concat(F.lit("\n "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" \n"))
    return F.transform(F.split(marked, " ", -1), lambda w: F.hash(w))


def add_fingerprints(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys`` with the ``exact`` and ``pairs`` vectors of each row's text; rows without a text are left out.

    Each row is worked out by itself, so rows are neither grouped nor moved, and a
    task holds the words of one text at a time.
    """
    words = texts.where(F.col(text_col).isNotNull()).select(
        *keys, exact_places(F.col(text_col)).alias("exact"), marked_words(F.col(text_col)).alias("words"))
    place = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.pmod(F.hash(a, b), F.lit(PAIR_PLACES)))
    # With every place put in once more, each one's run in the sorted array has a start.
    places = words.select(*keys, "exact", F.sort_array(F.concat(place, F.sequence(F.lit(0), F.lit(PAIR_PLACES)))).alias("places"))
    starts = [F.array_position("places", F.lit(k)) for k in range(PAIR_PLACES + 1)]
    counts = F.array(*(F.pmod(end - start - 1, F.lit(PAIR_MODULUS)).cast("int") for start, end in zip(starts, starts[1:])))
    return places.select(*keys, "exact", counts.alias("pairs"))


def _with_paragraph(exact: Column, pairs: Column, paragraph: Column, sign: int) -> tuple[Column, Column]:
    ends = F.concat(F.lit("\n "), paragraph, F.lit(" \n"))
    words = F.transform(F.split(ends, " ", -1), lambda w: F.hash(w))
    places = F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1),
                        lambda a, b: F.pmod(F.hash(a, b), F.lit(PAIR_PLACES)))
    counts = F.transform(F.sequence(F.lit(0), F.lit(PAIR_PLACES - 1)), lambda k: F.size(F.filter(places, lambda p: p == k)))
    moved = lambda vector, change, modulus: F.when(paragraph.isNull(), vector).otherwise(
        F.zip_with(vector, change, lambda a, b: F.pmod(a + sign * b, F.lit(modulus))))
    return moved(exact, exact_places(paragraph), EXACT_MODULUS), moved(pairs, counts, PAIR_MODULUS)


def insert_paragraph(exact: Column, pairs: Column, paragraph: Column) -> tuple[Column, Column]:
    """The vectors of a text that gained a paragraph, wherever it stands, without reading the text.

    ``paragraph`` holds no line break; a null one changes nothing.
    """
    return _with_paragraph(exact, pairs, paragraph, 1)


def delete_paragraph(exact: Column, pairs: Column, paragraph: Column) -> tuple[Column, Column]:
    """The vectors of a text that lost a paragraph it had; the counterpart of ``insert_paragraph``."""
    return _with_paragraph(exact, pairs, paragraph, -1)


def fingerprint_text(exact: Column, pairs: Column) -> Column:
    """Both vectors in hexadecimal, the places of each parted by dots."""
    return F.lower(F.concat_ws("-", *(F.array_join(F.transform(v, lambda x: F.hex(x)), ".") for v in (exact, pairs))))


def likeness(one: Column, two: Column) -> Column:
    """How alike two fingerprints (structs of ``exact`` and ``pairs``) are: 1 if equal, near 0 for unrelated texts.

    The correlation of the pair counts, so what all texts have in common doesn't count.
    """
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def product(a: Column, b: Column) -> Column:
        return PAIR_PLACES * total(F.zip_with(a, b, lambda x, y: x.cast("double") * y)) - total(a) * total(b)
    a, b = one["pairs"], two["pairs"]
    spread = F.sqrt(product(a, a) * product(b, b))
    return F.when(one == two, 1.0).when(spread > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(a, b) / spread))).otherwise(0.0)
