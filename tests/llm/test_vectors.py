"""Operators on embeddings against plain brute-force versions, on made-up vectors with odd rows among them."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epimart.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string, _label string"


def made_up(n: int, width: int = 32, seed: int = 5) -> list[tuple]:
    """Random vectors, every tenth a copy of one of them, and rows that can't be used."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.13, (n, width)).astype(np.float32)
    vectors[::10] = vectors[0]
    labels = [None if i % 17 == 3 else int(i * i % 5) for i in range(n)]
    rows = [(i, v.tolist(), label, "x", "y", "z") for i, (v, label) in enumerate(zip(vectors, labels))]
    bad = [None, [None, *vectors[1].tolist()[1:]], [math.nan] * width, [math.inf] * width]
    return rows + [(n + i, v, 1, "x", "y", "z") for i, v in enumerate(bad)]


def write(spark, rows, folder) -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def whole(rows: list[tuple]) -> dict[int, list[int]]:
    """Usable vectors as whole numbers, by id."""
    return {r[0]: [math.floor(256 * x) for x in r[1]] for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])}


def plain_codes(vectors: dict[int, list[int]], parts: int = 16, entries: int = 64, rounds: int = 2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids])
    codes, errors, books = [], 0, []
    for part in np.split(matrix, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((part[:, None] - book[None]) ** 2).sum(2)
            nearest = distance.argmin(1)
            if turn < rounds:
                for e in set(nearest):
                    book[e] = part[nearest == e].sum(0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + distance.min(1)
        books.append(book)
    return {i: ("".join(f"{c[k]:02x}" for c in codes), int(errors[k])) for k, i in enumerate(ids)}, books


def test_codes_equal_an_exhaustive_search(spark, tmp_path):
    rows = made_up(700)
    got = vector_codes.coded_embeddings(spark, write(spark, rows, tmp_path)).collect()
    expected, books = plain_codes(whole(rows))
    assert {r.vec_id: (r.code, r.error) for r in got} == expected and len(got) == len(expected)
    label = {r[0]: r[2] for r in rows}
    sums: dict = {}
    for i, (_, error) in expected.items():
        sums[label[i]] = sums.get(label[i], 0) + error
    assert all(r.label_error == sums[label[r.vec_id]] for r in got)
    text = ",".join(str(x) for book in books for x in book.ravel())
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(text.encode()).hexdigest()}


def test_forgetting_cells_changes_no_code(monkeypatch):
    monkeypatch.setattr(vector_codes, "REMEMBERED_CELLS", 50)
    rng = np.random.default_rng(1)
    entries, parts = rng.integers(-90, 90, (64, 4)), rng.integers(-200, 200, (3000, 4))
    grid = vector_codes.Grid(entries)
    distance = ((parts[:, None] - entries[None]) ** 2).sum(2)
    for begin in range(0, 3000, 40):
        entry, least = grid.nearest(parts[begin : begin + 40])
        assert (entry == distance[begin : begin + 40].argmin(1)).all() and (least == distance[begin : begin + 40].min(1)).all()


@pytest.mark.parametrize("rows", [
    [],
    [(1, None, 1, "x", "y", "z")],
    [(1, [0.5, 0.25], 1, "x", "y", "z"), (2, [0.5], None, "x", "y", "z"), (2, [0.5], None, "x", "y", "z")],
    [(1, [], 1, "x", "y", "z")],
    [(1, [3e38] * 4, 1, "x", "y", "z"), (2, [-3e38] * 4, 1, "x", "y", "z")],
], ids=["empty table", "no vector", "unequal lengths and repeated ids", "vector without components", "huge components"])
def test_codes_of_odd_tables(spark, tmp_path, rows):
    got = vector_codes.coded_embeddings(spark, write(spark, rows, tmp_path)).collect()
    assert sorted(r.vec_id for r in got) == [r[0] for r in rows if r[1] is not None]
    assert all(r.error == 0 for r in got)  # every vector is an entry of the codebooks


def negatives(spark, rows):
    """Hard negatives of every fiftieth row."""
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumnsRenamed({"vec_id": "id", "embedding": "vector"})
    return hard_negatives.hard_negatives(frame, F.col("id") % 50 == 0)


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    """Hard negatives by scoring every anchor against every row."""
    vectors, label = whole(rows), {}
    for r in rows:
        if r[0] in vectors and r[2] is not None:
            label[r[0]] = r[2]
    out = []
    for a in (i for i in label if i % 50 == 0):
        scores = [(-sum(x * y for x, y in zip(vectors[a], vectors[i])), i) for i in label if i != a]
        scores = [(-s, i) for s, i in sorted(scores)]
        for p_score, p in [x for x in scores if label[x[1]] == label[a]][:5]:
            fits = [x for x in scores if label[x[1]] != label[a] and 50 * p_score <= 100 * x[0] <= 95 * p_score]
            out += [(a, p, k + 1, n, p_score, score) for k, (score, n) in enumerate(fits[:3])]
    return sorted(out)


@pytest.mark.parametrize("leaf, cells, sample", [(512, (4096, 1 << 18), 4096), (8, (60, 60), 100)], ids=["one cell", "many cells"])
def test_negatives_equal_an_exhaustive_search(spark, monkeypatch, leaf, cells, sample):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cells)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", sample)
    rows = made_up(700, width=6)
    got = negatives(spark, rows)
    expected = plain_negatives(rows)
    assert len(expected) > 50 and sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("scale", [1, 300_000], ids=["decimals", "whole numbers"])
def test_a_search_below_the_top_equals_an_exhaustive_one(monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    raw = rng.integers(-90, 90, (900, 5)) * scale
    raw[::9] = raw[1]
    space = hard_negatives.Space(5, float(np.sqrt((raw**2).sum(1).max())) + 1)
    vectors, ids, labels = space.numbers(raw), np.arange(900), np.arange(900) % 3
    assert vectors.dtype == (np.float64 if scale == 1 else np.int64)
    top = np.arange(0, 900, 50)
    low, high = 4000 * scale**2, 9000 * scale**2
    whole_rows = raw[top]
    windows = pa.record_batch({"id": top, "label": labels[top], "lows": [[low, 0]] * len(top), "highs": [[high, low]] * len(top)})
    cell = np.zeros(len(top), np.int64)
    search = hard_negatives.Search(space, False, 3, hard_negatives._sent(windows, whole_rows, np.arange(len(top)), cell, windows))
    search.visit(hard_negatives.Node(space, vectors, ids), ids, labels, vectors, np.arange(len(top)))
    scores = raw[top] @ raw.T
    for a, i in enumerate(top):
        for w, (lo, hi) in enumerate([(low, high), (0, low)]):
            best = sorted((-s, j) for j, s in enumerate(scores[a]) if labels[j] != labels[i] and lo <= s <= hi)[:3]
            assert [(-s, j) for s, j in best] == [(s, j) for s, j in zip(search.scores[a, w], search.found[a, w]) if s > hard_negatives.NOTHING]


@pytest.mark.parametrize("rows", [
    [],
    [(0, None, 1, "x", "y", "z"), (50, [0.5], None, "x", "y", "z")],
    [(0, [], 1, "x", "y", "z"), (50, [], 1, "x", "y", "z")],
    [(0, [3e38] * 4, 1, "x", "y", "z"), (1, [-3e38] * 4, 2, "x", "y", "z")],
], ids=["empty table", "no label or vector", "vectors without components", "no positives"])
def test_odd_tables_have_no_negatives(spark, rows):
    assert negatives(spark, rows).collect() == []


def test_repeated_ids_are_rows_of_their_own(spark):
    rows = [(50, [1.0, 0.0], 1), (50, [1.0, 0.0], 1), (2, [1.0, 0.5], 1), (3, [0.75, 0.0], 2), (3, [0.75, 0.0], 2), (4, [0.5], 2)]
    frame = spark.createDataFrame(rows, "id long, vector array<double>, label int")
    got = sorted((r.positive_id, r.rank, r.negative_id) for r in hard_negatives.hard_negatives(frame, F.col("id") == 50).collect())
    assert got == [(2, 1, 3), (2, 2, 3), (2, 3, 4)]
