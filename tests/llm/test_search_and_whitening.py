"""Lexical search and whitening against versions that look at everything in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from registrar.llm import lexical_search, whitening

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
TO_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(TO_LOWER))


def ranked_one_by_one(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(h) for _, h in held), sum(sum(h.values()) for _, h in held)
    df = Counter(t for _, h in held for t in h)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = set()
    for item, words in asked.items():
        scores = []
        for doc_id, h in held:
            m = 10 + 90 * sum(h.values()) * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * h[w] // (1000 * h[w] + 8 * m))
                for w in words
                if w in h
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        found |= {(item, r, d, -s) for r, (s, _, d) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)}
    return found


@pytest.mark.parametrize("block", [1 << 14, 16])
def test_search_equals_ranking_every_document(spark, monkeypatch, block):
    """Made-up documents with ties, repeated rows, very long and empty texts."""
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["été", "日本", "X1", "Über"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 60)))) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(30)] + [rows[7], (None, rows[3][1]), (900, None), (901, " .,\x7f")]
    rows += [(902, " ".join(rng.choices(words, k=200_000))), (903, "w250-W251_w252; w253\x85w254")]
    items = [(i, " ".join(rng.sample(words, k=n))) for i, n in enumerate([1, 3, 40, 90, 200])]
    items += [(50, None), (51, "?"), (52, "unknown"), (53, rows[3][1]), (54, "w1"), (54, "W299 w1"), (None, "w1"), (55, rows[403][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text AS score", "1 AS rank").repartition(3)
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), k=10).collect()
    expected = ranked_one_by_one(rows, [item for item in items if item[0] is not None], 10)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r.item_id for r in found} == {0, 1, 2, 3, 4, 53, 54, 55}


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(docs.union(docs), items.limit(0)).count() == 0


def test_whitening_equals_exact_covariance(spark):
    """Made-up vectors of two lengths, repeated rows, and all kinds of unusable ones."""
    rng = np.random.default_rng(2)
    mixed = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).tolist()
    rows = [(i, v, "x") for i, v in enumerate([*mixed, mixed[0], *rng.normal(size=(40, 3)).tolist()])]
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [-1e300] * 6]
    rows += [(1000 + i, v, "x") for i, v in enumerate(bad)] + [(2000, [5.0], "x"), (None, mixed[5], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3)
    found = whitening.whiten(table, "vec_id", "embedding", components=4).collect()
    assert len(found) == len(rows) - len(bad)
    for size, expected_axes in ((6, 4), (3, 3), (1, 0)):
        held = [(i, [math.floor(1024 * c) + 100_000 for c in v]) for i, v, _ in rows if i is None or i < 1000 or i == 2000
                if v and len(v) == size]
        n, totals = len(held), [sum(column) for column in zip(*(x for _, x in held))]
        exact = [
            [float(sum((n * x[i] - totals[i]) * (n * x[j] - totals[j]) for _, x in held) / Fraction(n**3)) for j in range(size)]
            for i in range(size)
        ]
        values, vectors = np.linalg.eigh(np.array(exact))
        by_id = {i: x for i, x in held}
        rows_found = [r for r in found if r.vec_id in by_id and r.n == n]
        assert len(rows_found) == n
        whitened = np.array([r.whitened for r in rows_found])
        assert whitened.shape == (n, expected_axes)
        for r in rows_found:
            x = by_id[r.vec_id]
            assert r.deviation == sum((n * c - t) ** 2 for c, t in zip(x, totals))
            for axis in range(expected_axes):
                along = (np.array(x) - np.array(totals) / n) @ vectors[:, -1 - axis] / math.sqrt(values[-1 - axis])
                assert abs(abs(r.whitened[axis]) - abs(along)) < 1e-8
        if expected_axes:
            assert np.abs(np.cov(whitened.T, bias=True) - np.eye(expected_axes)).max() < 1e-9
            assert np.allclose(rows_found[0].explained, values[::-1][:expected_axes] / values.sum())
            assert max(r.identity_error for r in rows_found) < 1e-9


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema), "vec_id", "embedding").count() == 0
    equal = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(5)], schema)
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(equal, "vec_id", "embedding").collect()] == [(5, 0, [])] * 5


def test_sums_are_exact_for_large_entries():
    rng = np.random.default_rng(1)
    values = rng.integers(-(1 << 30), 1 << 30, (50, 3))
    found = whitening.squared_sums(values)
    for i in range(3):
        for j in range(i, 3):
            exact = sum((int(r[i]) + (int(r[j]) if j > i else 0)) ** 2 for r in values)
            assert found[i, i][j - i] == exact
