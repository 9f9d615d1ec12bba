"""Toxicity classifier with counterfactual regularisation.

A logistic model over the distinct words of a text and their beginnings, which
carry the stem in inflected languages. It is trained online with a sparsity
penalty, so that the many harmless words weigh exactly nothing and a text's
length doesn't move its score. Each training text also has a counterfactual
twin, in which its identity terms are swapped for others of the same list; a
text without any gets a mention put in instead. The difference between the two
scores is penalised, so merely naming a group never makes a text toxic.

The texts to learn from are a bounded sample; scoring covers every row.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.corpus import bounded_sample

# Words that name groups of people; terms on one line can stand for one another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros"),
)
EDGES = ".,;:!?\"'()[]{}<>«»„“”¿¡*_~-"
STEMS = (4, 5, 6)
WORDS_KEPT = 300_000


def word_features(word: str) -> list[int]:
    """Hashes of a word without case and edge punctuation, and of its first letters."""
    word = word.lower().strip(EDGES)
    if not word:
        return []
    return [zlib.crc32(f"{word}$".encode("utf-8", "replace"))] + [
        zlib.crc32(word[:n].encode("utf-8", "replace")) for n in STEMS if len(word) >= n]


def text_features(words: set[str]) -> np.ndarray:
    return np.unique(np.array([f for w in words for f in word_features(w)], np.int64))


def counterfactual(words: set[str], turn: int, terms: tuple[tuple[str, ...], ...]) -> set[str]:
    """The words with each identity term swapped for the next on its list, or with one put in if there is none."""
    following = {t: line[(k + 1 + turn % max(1, len(line) - 1)) % len(line)] for line in terms for k, t in enumerate(line)}
    bare = {w: w.lower().strip(EDGES) for w in words}
    if not any(b in following for b in bare.values()):
        line = terms[turn % len(terms)]
        return words | {line[turn // len(terms) % len(line)]}
    return {following.get(b, w) for w, b in bare.items()}


@dataclass
class ToxicityModel:
    """Sparse weights by feature hash; ``intercept`` is the log-odds of a text without any of them."""

    intercept: float
    weights: dict[int, float] = field(default_factory=dict)

    def score(self, text: str | None, known: dict[str, float]) -> float:
        """Chance that a text is toxic. ``known`` keeps the weights of words seen before."""
        total = self.intercept
        for word in set((text or "").split()):
            weight = known.get(word)
            if weight is None:
                if len(known) >= WORDS_KEPT:
                    known.clear()
                weight = known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
            total += weight
        return 1 / (1 + math.exp(-min(max(total, -40.0), 40.0)))


def telling_features(texts: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Features whose share of toxic texts is no chance find, by a likelihood-ratio test of every feature."""
    features, counts = np.unique(np.concatenate([a for a, _, _ in texts]), return_counts=True)
    toxic = np.concatenate([a for a, _, label in texts if label])
    expected = len(toxic) / max(1, counts.sum())
    found, hits = np.unique(toxic, return_counts=True)
    share = np.zeros(len(features))
    share[np.searchsorted(features, found)] = hits
    share /= counts
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(share * np.log(share / expected)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - expected)))
    return features[2 * counts * ratio > 2 * np.log(len(features) + 1)]


def fit(texts: list[tuple[np.ndarray, np.ndarray, int]], toxic_share: float, rounds: int = 10, rate: float = 1.0,
        sparsity: float = 0.5, fairness: float = 1.0) -> ToxicityModel:
    """Train on (features, features of the counterfactual twin, label) triples.

    Only telling features get a weight. ``fairness`` weighs the squared
    difference between the twins' scores. The intercept is moved from the
    sample's share of toxic texts to ``toxic_share``. Without both labels in the
    sample every text scores ``toxic_share``.
    """
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    prior = math.log(share / (1 - share))
    labels = np.array([label for _, _, label in texts])
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(prior)
    vocabulary = telling_features(texts)

    def places(features: np.ndarray) -> np.ndarray:
        at = np.searchsorted(vocabulary, features)
        at[at == len(vocabulary)] = 0
        return at[vocabulary[at] == features] if len(vocabulary) else at[:0]

    rows = [(places(a), places(np.setdiff1d(a, b)), places(np.setdiff1d(b, a)), y) for a, b, y in texts]
    pull, seen = np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
    bias, bias_seen = 0.0, 1.0

    def weights(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= sparsity, 0, -(z - np.sign(z) * sparsity) * rate / (1 + np.sqrt(seen[at])))

    def step(at: np.ndarray, slope: float) -> None:
        now, total = weights(at), seen[at] + slope * slope
        pull[at] += slope - (np.sqrt(total) - np.sqrt(seen[at])) / rate * now
        seen[at] = total

    order = np.random.default_rng(7)
    for _ in range(rounds):
        for k in order.permutation(len(rows)):
            own, lost, gained, label = rows[k]
            slope = 1 / (1 + math.exp(-min(max(bias + weights(own).sum(), -40.0), 40.0))) - label
            step(own, slope)
            bias_seen += slope * slope
            bias -= rate * slope / math.sqrt(bias_seen)
            gap = fairness * (weights(gained).sum() - weights(lost).sum())
            if gap:
                step(gained, gap)
                step(lost, -gap)
    final = weights(np.arange(len(vocabulary)))
    sampled = labels.mean()
    found = {int(f): float(w) for f, w in zip(vocabulary, final) if w}
    return ToxicityModel(bias + prior - math.log(sampled / (1 - sampled)), found)


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = 4000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit the classifier on at most ``rows_per_label`` texts of each label.

    Rows with a null id or label are not learnt from. The share of toxic texts
    is counted over all labels given. Without texts of both labels there is
    nothing to tell them apart by, and every text scores next to 0.
    """
    given = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    share = given.agg(F.avg("label")).first()[0]
    if share is None:
        return fit([], 0.0)
    picked = [bounded_sample(given.where(F.col("label") == y), "id", rows_per_label).withColumn("label", F.lit(y)) for y in (0, 1)]

    def featurise(batches):
        for batch in batches:
            rows = []
            for text, label, number in zip(*(batch.column(k).to_pylist() for k in range(3))):
                words = set((text or "").split())
                rows.append((text_features(words).tobytes(), text_features(counterfactual(words, number, terms)).tobytes(), label))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ((), (), ()), (pa.binary(), pa.binary(), pa.int32()))], ["own", "twin", "label"])

    # At most 2 * rows_per_label ids, so sending them to every executor is safe.
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(picked[0].union(picked[1])), "id")
    number = F.pmod(F.xxhash64("id"), F.lit(1 << 20)).cast("int")
    sample = chosen.select("text", "label", number.alias("number")).mapInArrow(featurise, "own binary, twin binary, label int")
    # Copies of a text would make all its words look telling.
    rows = sorted({(bytes(r.own), bytes(r.twin), r.label) for r in sample.toLocalIterator()})
    texts = [(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), y) for a, b, y in rows]
    return fit(texts, share if len({label for _, _, label in texts}) == 2 else 0.0)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of every whole text; a null or empty one scores as a text without telling words."""
    shared = _shared(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, float] = {}
        return pd.Series([shared.value.score(t, known) for t in texts], dtype="float64")
    return score(text)


def _shared(model: ToxicityModel):
    from pyspark import SparkContext
    return SparkContext.getOrCreate().broadcast(model)
