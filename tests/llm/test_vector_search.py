"""Vector search against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from chainlens.llm import vector_search

RNG = np.random.default_rng(11)
SCHEMA = "vec_id long, embedding array<double>, rank string"


def nearest(ids: np.ndarray, vectors: np.ndarray, own: int, k: int) -> list[tuple[float, int]]:
    at = np.flatnonzero(ids == own)[0]
    distances = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
    return sorted((d, i) for d, i in zip(distances, ids.tolist()) if i != own)[:k]


def found(result) -> dict[int, list[tuple[float, int]]]:
    out: dict[int, list] = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 150)
    centres = RNG.normal(size=(12, 16))
    vectors = centres[RNG.integers(0, 12, 3_000)] + RNG.normal(size=(3_000, 16)) / 4
    vectors[::3] = vectors[0]  # a third of all rows are equal
    ids = RNG.permutation(3_000)
    rows = spark.createDataFrame([(int(i), v.tolist(), None) for i, v in zip(ids, vectors)], SCHEMA).repartition(4)
    result = found(vector_search.search(rows, rows.where("vec_id % 50 = 0")))
    assert len(result) == 60
    expected = {i: nearest(ids, vectors, i, 10) for i in result}
    hits = sum(len({v for _, v in expected[i]} & {v for _, v in result[i]}) for i in result)
    assert hits >= 0.9 * 600
    for i, neighbours in result.items():
        assert len(neighbours) == 10
        if set(neighbours) == set(expected[i]):
            assert neighbours == expected[i]
    copies = [i for i in result if i in set(ids[::3])]
    assert copies and all(result[i] == expected[i] for i in copies)


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.0, 1.0]), (2, [0.0, 2.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0]), (9, []), (10, [0.0, 1.0]), (10, [0.0, 1.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert found(vector_search.search(vectors, vectors.dropDuplicates(["vec_id"]))) == {
        1: [(0.0, 10), (1.0, 2)], 2: [(1.0, 1), (1.0, 10)], 10: [(0.0, 1), (1.0, 2)]}
    assert vector_search.search(vectors.limit(0), vectors).count() == 0
    assert vector_search.search(vectors, vectors.limit(0)).count() == 0


@pytest.mark.parametrize("lists", [1, 40])
def test_graph_finds_the_nearest_centroids(lists):
    centroids = vector_search.balanced_centroids(RNG.normal(size=(2_000, 8)), lists)
    assert len(centroids) == lists
    vectors = RNG.normal(size=(200, 8))
    order, distances = vector_search.CentroidGraph(centroids).nearest(vectors, 5)
    exact = np.sqrt(vector_search.squares(vectors, centroids))
    assert np.allclose(distances, np.take_along_axis(exact, order, 1))
    best = np.argsort(exact, axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / len(a) for a, b in zip(order.tolist(), best.tolist())]) > 0.95
