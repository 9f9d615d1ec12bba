"""Vector codes against plain loops, and the pieces that make them fast."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from shelfwise.llm.vector_codes import compress_vectors, hilbert_key, nearest_listed, restored_vector, shortlists

SCHEMA = "vec_id long, embedding array<float>, code string, kept int"


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    """The same codes by comparing every part with every entry."""
    cut = {i: [[math.floor(256 * x) for x in v[k:k + len(v) // parts]] for k in range(0, len(v), len(v) // parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min((apart(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, v in cut.items()}
    for _ in range(rounds):
        nearest = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                if mine := [cut[i][p] for i in cut if nearest[i][p][1] == k]:
                    books[p][k] = [sum(column) // len(mine) for column in zip(*mine)]
    return {i: ("".join(f"{k:02x}" for _, k in n), sum(d for d, _ in n)) for i, n in assign().items()}, books


def test_codes_equal_plain_loops_with_ties_and_copies(spark):
    draw = np.random.default_rng(3)
    vectors = {i: (draw.integers(-3, 4, 8) / 4).tolist() for i in range(300)} | {i: [0.25] * 8 for i in range(300, 450)}
    odd = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [float("inf")] * 8), (905, [0.5] * 4)]
    rows = [(i, v, "own", i) for i, v in [*vectors.items(), *odd]]
    made = compress_vectors(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=16)
    expected, books = plain_codes(vectors, 4, 16, 2)
    assert {r.vec_id: (r.code, r.error) for r in made.rows.collect()} == expected
    assert made.codebooks.tolist() == books


def test_no_vectors_give_no_codes(spark):
    made = compress_vectors(spark, spark.createDataFrame([(1, None, "own", 1)], SCHEMA), also=("kept",))
    assert made.rows.columns == ["vec_id", "kept", "code", "error"] and made.rows.collect() == []


def test_null_and_repeated_ids_are_coded_row_by_row(spark):
    rows = [(None, [9.0, 9.0], "", 1), (1, [0.0, 1.0], "", 2), (1, [0.0, 1.0], "", 3)]
    made = compress_vectors(spark, spark.createDataFrame(rows, SCHEMA), parts=2, entries=2, rounds=0, also=("kept",))
    assert sorted((r.kept, r.code, r.error) for r in made.rows.collect()) == [(1, "0000", 2304 ** 2 + 2048 ** 2), (2, "0000", 0), (3, "0000", 0)]


def test_too_large_a_component_is_an_error(spark):
    with pytest.raises(PythonException, match="component"):
        compress_vectors(spark, spark.createDataFrame([(1, [1e30, 0.0], "", 1)], SCHEMA), parts=2)


def test_restored_vectors_lie_within_the_error_of_the_code(spark):
    vectors = {i: [i / 8, -i / 8, 0.5, i / 4] for i in range(20)}
    rows = spark.createDataFrame([(i, v, "", 0) for i, v in vectors.items()], SCHEMA)
    made = compress_vectors(spark, rows, parts=2, entries=20, rounds=1)
    back = made.rows.select("vec_id", "error", restored_vector(made.rows["code"], made.codebooks).alias("back")).collect()
    for r in back:
        assert r.error == 0 and np.abs(np.array(r.back) - vectors[r.vec_id]).max() <= 0.5 / 256


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_single_steps(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
    keys = hilbert_key(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shortlists_hold_the_nearest_entry_of_every_point():
    draw = np.random.default_rng(5)
    blocks = draw.integers(-20, 20, (40, 1, 3)) + draw.integers(-2, 3, (40, 8, 3))
    entries = draw.integers(-20, 20, (16, 3))
    listed = shortlists(blocks.min(axis=1), blocks.max(axis=1), entries)
    index, distance = nearest_listed(blocks, listed, entries)
    every = ((blocks[:, :, None] - entries) ** 2).sum(axis=3)
    assert (index == every.argmin(axis=2)).all() and (distance == every.min(axis=2)).all()
    assert listed.sum() < listed.size
