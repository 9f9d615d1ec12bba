"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import lexical_search
from shelfwise.llm.lexical_search import ranked_documents, terms_of

DOCS = "doc_id long, text string, item_id int, score string"
ITEMS = "item_id int, text string, terms int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    number, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, counts in counted:
            spread = 10 + 90 * sum(counts.values()) * number // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * spread))
                for t in set(terms(text)) if counts[t]), doc))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:k]
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    draw = np.random.default_rng(9)
    words = [f"w{k}" for k in range(120)] + ["Ärger", "naïve", "X9"]
    chance = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(draw.choice(words, n, p=chance / chance.sum()))
    docs = [(i, text(int(draw.integers(1, 60)))) for i in range(700)] + [(i, "w5 w9 w9 X9") for i in range(700, 1000)]
    odd = [(1000, None), (1001, ""), (1002, " .,;"), (1003, text(20_000)), (None, "w5 w9 X9"), (3, "w5 w9 w9 X9")]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, "?!"), (32, "unknown"), (33, "x9, W9; ärger"), (34, "w5 w9")]
    return docs + odd, items


@pytest.mark.parametrize("terms_at_once", [1_000_000, 60])
def test_ranks_equal_scoring_everything(spark, corpus, monkeypatch, terms_at_once):
    monkeypatch.setattr(lexical_search, "FIRST_BUCKETS", 2)
    docs, items = corpus
    table = spark.createDataFrame([(i, t, 0, "") for i, t in docs], DOCS).repartition(6)
    found = ranked_documents(spark, table, spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS), terms_at_once=terms_at_once)
    assert sorted(tuple(r) for r in found.collect()) == plain_ranks(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one_doc, one_item = spark.createDataFrame([(1, "a b", 0, "")], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    for pair in ((docs, items), (docs, one_item), (one_doc, items)):
        assert ranked_documents(spark, *pair).collect() == []
    assert [tuple(r)[:3] for r in ranked_documents(spark, one_doc, one_item).collect()] == [(1, 1, 1)]


def test_terms_fold_only_ascii_letters():
    for text in ("ÄB\x7fc_d-9", "A b\tC", "\x00", "ﬀ İ"):
        assert [t.decode() for t in terms_of(text)] == terms(text)
