"""Vector search, vector codes and whitening against plain numpy over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from crmhouse.llm.nearest_vectors import nearest_vectors
from crmhouse.llm.vector_codes import NearestEntry, encode_vectors, learn_codebooks
from crmhouse.llm.whitening import eigen_components, whiten

NAN, INF = float("nan"), float("inf")
ODD = [(900, None), (901, []), (902, [1.0] * 7 + [None]), (903, [NAN] * 8), (904, [INF] + [0.0] * 7), (905, [1.0, 2.0])]


def _frame(spark, vectors, first=0, odd=()):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors, first)] + list(odd)
    # ``codes`` and ``n`` stand for columns of the caller that share names with the results.
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, codes string, n int")


def _vectors(count, width=8, seed=5):
    return np.random.default_rng(seed).normal(size=(count, width)).astype(np.float32)


def test_nearest_vectors_equal_brute_force_with_ties_and_odd_rows(spark):
    vectors = np.vstack([_vectors(300), np.tile(_vectors(1, seed=9), (40, 1))])
    table = _frame(spark, vectors, odd=[*ODD, (906, [0.0] * 8)])
    found = {}
    for r in nearest_vectors(table.filter("vec_id % 20 = 0 or vec_id >= 900"), table).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    exact = vectors.astype(float)
    lengths, ids = np.linalg.norm(exact, axis=1), np.arange(len(exact))
    assert sorted(found) == list(range(0, 340, 20))
    for query, best in found.items():
        cosine = exact @ exact[query] / (lengths * lengths[query])
        others = sorted((-round(c, 12), i) for i, c in zip(ids, cosine, strict=True) if i != query)[:5]
        assert [best[r][0] for r in range(1, 6)] == [i for _, i in others]
        assert np.allclose([best[r][1] for r in range(1, 6)], [-c for c, _ in others])


def test_nearest_vectors_of_tiny_tables(spark):
    pair = _frame(spark, [[1, 0], [1, 1]])
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest_vectors(pair.filter("vec_id = 0"), pair).collect()] == [(0, 1, 1)]
    assert nearest_vectors(pair.limit(1), pair.limit(1)).count() == 0
    assert nearest_vectors(pair.limit(0), pair.limit(0)).collect() == []


def test_the_nearest_entry_is_the_first_of_the_nearest():
    draw = np.random.default_rng(2)
    books = draw.integers(-4, 5, (3, 16, 2))  # a coarse grid, so equal distances and equal entries are common
    points = draw.integers(-5, 6, (500, 3, 2))
    distances = ((points[:, :, None] - books) ** 2).sum(-1)
    entry, distance = NearestEntry(books)(points)
    assert (entry == distances.argmin(2)).all() and (distance == distances.min(2)).all()


@pytest.mark.parametrize("count", [200, 5])
def test_codebooks_equal_plain_k_means(spark, count):
    vectors = _vectors(count)
    table = _frame(spark, vectors, odd=ODD)
    books = learn_codebooks(table, parts=2, entries=16, rounds=3)
    parts = np.floor(vectors.astype(float) * 4096).astype(int).reshape(count, 2, 4)
    want = parts[:16].transpose(1, 0, 2).copy()
    for turn in range(4):
        distances = ((parts[:, :, None] - want) ** 2).sum(-1)
        if turn == 3:
            break
        entry = distances.argmin(2)
        for part, e in np.ndindex(2, want.shape[1]):
            if (entry[:, part] == e).any():
                chosen = parts[entry[:, part] == e, part]
                want[part, e] = chosen.sum(0) // len(chosen)
    assert (books.entries == want).all()
    coded = {r.vec_id: (list(r.codes), r.error) for r in encode_vectors(table.drop("codes"), books).collect()}
    assert coded == {i: (list(d.argmin(1)), d.min(1).sum()) for i, d in enumerate(distances)}


def test_codes_of_an_empty_table(spark):
    empty = _frame(spark, [[1] * 8]).limit(0)
    books = learn_codebooks(empty)
    assert books.entries.size == 0 and encode_vectors(empty, books).collect() == []


@pytest.mark.parametrize("values", [[3, 2, 1], [5, 5, 5, 1, 1], [1e6, 1, 1e-3, 0, 0], [2], [-1, 0, 1, 4]])
def test_components_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    a = turn * np.array(values, float) @ turn.T
    found, vectors = eigen_components(a)
    scale = max(abs(v) for v in values)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * scale)


def test_whitening_weighs_each_distinct_vector_once(spark):
    vectors = np.vstack([_vectors(120), np.tile(_vectors(1, seed=3), (60, 1))])
    rows = whiten(_frame(spark, vectors, odd=ODD), most=3).collect()
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    values, turn = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = np.abs((x - total / n) @ turn[:, ::-1][:, :3] / np.sqrt(values[::-1][:3]))
    assert len(rows) == 3 * len(vectors) and {r.n for r in rows} == {n}
    for r in rows:
        assert abs(abs(r.whitened) - white[r.vec_id, r.component - 1]) < 1e-9
        assert r.deviation == ((n * x[r.vec_id] - total) ** 2).sum()
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_whitening_without_variance_gives_no_rows(spark):
    assert whiten(_frame(spark, [[1, 2]] * 4)).count() == 0
    assert whiten(_frame(spark, [[1, 2]]).limit(0)).count() == 0
    assert {r.component for r in whiten(_frame(spark, [[1, 5], [2, 5], [4, 5]])).collect()} == {1}
