"""Whitening and vector codes against brute force over small tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from policylens.llm import joins, vector_codes, whitening

SCHEMA = "vec_id long, v array<float>, x string, copies string, label int"
ODD = [None, [None] * 32, [0.5] * 31 + [float("nan")], [float("-inf")] + [0.0] * 31, [1e30] * 32]


def vector_rows(spark, vectors):
    """The given vectors and odd ones, with columns named like those that the operators use inside."""
    rows = [(i, v, "x", "y", None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1000 + i, v, None, None, 1) for i, v in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(7)
    many = [[round(rng.gauss(0, 1 + i % 4), 2) for i in range(32)] for _ in range(150)]
    return [*many, *[many[0]] * 90, many[1][:20], [0.0] * 32]


def padded(vectors, scale):
    return np.floor(scale * np.array([np.float32(v + [0.0] * (32 - len(v))) for v in vectors], float)).astype(np.int64)


@pytest.mark.parametrize("weighted", [False, True])
def test_whitened_vectors_match_brute_force(spark, vectors, weighted):
    found = whitening.whiten(vector_rows(spark, vectors), "vec_id", "v", weighted=weighted).collect()
    x = padded(vectors, 64)
    fit = x if weighted else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = np.abs((x - sums / n) @ axes[:, :16] / np.sqrt(values[:16]))
    far = ((n * x - sums) ** 2).sum(axis=1)
    assert len(found) == 16 * len(vectors)
    for row in found:
        assert (row.n, row.deviation) == (n, far[row.vec_id]) and row.identity_error < 1e-9
        assert abs(abs(row.whitened) - white[row.vec_id, row.component - 1]) < 1e-8
        assert abs(row.explained - values[row.component - 1] / values.sum()) < 1e-12


def test_few_vectors_have_few_components(spark):
    rows = vector_rows(spark, [[0.0, 1.0], [2.0, 3.0], [2.0, 3.0], [4.0, 5.0]])
    found = whitening.whiten(rows, "vec_id", "v").collect()
    assert {(r.vec_id, r.component) for r in found} == {(i, 1) for i in range(4)}
    assert whitening.whiten(vector_rows(spark, [[1.0]] * 3), "vec_id", "v").collect() == []
    assert whitening.whiten(rows.limit(0), "vec_id", "v").collect() == []


def test_deviations_beyond_64_bits_are_null():
    rows = np.array([[0], [2**30]])
    assert whitening._deviations(rows, np.array([2**30]), 2) == [2**60, 2**60]
    assert whitening._deviations(rows, np.array([2**33]), 2) == [None, None]


def brute_codes(x, first):
    width = x.shape[1] // 16
    books = [x[first, p * width : (p + 1) * width].copy() for p in range(16)]

    def nearest(p):
        parts = x[:, p * width : (p + 1) * width]
        distances = ((parts[:, None] - books[p][None]) ** 2).sum(axis=2)
        return parts, distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(2):
        for p in range(16):
            parts, codes, _ = nearest(p)
            for entry in set(codes):
                books[p][entry] = parts[codes == entry].sum(axis=0) // (codes == entry).sum()
    found = [nearest(p) for p in range(16)]
    codes = ["".join(f"{code:02x}" for code in row) for row in np.stack([codes for _, codes, _ in found], axis=1)]
    numbers = ",".join(str(value) for book in books for value in book.ravel())
    return codes, sum(error for _, _, error in found), hashlib.sha256(numbers.encode()).hexdigest()


@pytest.mark.parametrize("count", [None, 9])
def test_codes_match_brute_force(spark, vectors, count):
    own = vectors[:count]
    found = sorted(vector_codes.compress(vector_rows(spark, own), "vec_id", "v", "label").collect())
    x = padded(own, 256)
    codes, errors, digest = brute_codes(x, slice(0, 64))
    by_label = {}
    for i, error in enumerate(errors):
        label = None if i % 5 == 0 else i % 3
        by_label[label] = by_label.get(label, 0) + int(error)
    expected = [
        (i, codes[i], errors[i], by_label[None if i % 5 == 0 else i % 3], digest) for i in range(len(own))
    ]
    assert [tuple(row) for row in found] == expected


def test_no_vectors_have_no_codes(spark):
    rows = vector_rows(spark, [])
    assert vector_codes.compress(rows, "vec_id", "v", "label").collect() == []
    assert vector_codes.compress(rows.limit(0), "vec_id", "v", "label").collect() == []


def test_candidates_hold_every_entry_within_the_radius():
    rng = np.random.default_rng(3)
    entries, parts = rng.integers(-9, 9, (40, 3)), rng.integers(-12, 12, (200, 3))
    masks = vector_codes.Codebook(entries).within(parts, np.full(200, 4))
    inside = (np.abs(parts[:, None] - entries[None]) <= 4).all(axis=2)
    assert [[bool(int(mask) >> entry & 1) for entry in range(40)] for mask in masks] == inside.tolist()


def test_rows_of_a_heavy_key_are_dealt_out(spark):
    rows = spark.range(4000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    facts = rows.groupBy("key").count().selectExpr("key", "count AS copies", "2 * key AS twice")
    found = joins.join_facts(rows, facts.cache(), ["key"], ["id"])
    assert sorted(map(tuple, found.select("id", "twice").collect())) == [
        (i, -2 if i % 3 == 0 else 2 * i) for i in range(4000)
    ]
