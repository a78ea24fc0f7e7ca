"""Neighbour search among vectors of unequal lengths, in small tables, and for queries far from everything."""

from __future__ import annotations

import numpy as np
import pytest

from trendspark.llm.neighbours import nearest


def search(spark, vectors: np.ndarray, every: int, k: int = 20):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(8)
    found = {}
    for r in nearest(frame, f"vec_id % {every} = 0", k=k).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return {query: sorted(results) for query, results in found.items()}


def recall(vectors: np.ndarray, found: dict, k: int = 20) -> float:
    hits = 0
    for query, results in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:k].tolist()) & {v for _, v, _ in results})
    return hits / (k * len(found))


@pytest.mark.parametrize("lengths", ["equal", "one long", "spread"])
def test_recall_above_fifty_thousand_vectors(spark, lengths):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(500, 32))
    vectors = centres[rng.integers(500, size=52_000)] + 0.5 * rng.normal(size=(52_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if lengths == "one long":
        vectors[7] *= 100
    if lengths == "spread":
        vectors *= rng.lognormal(0, 0.7, size=(52_000, 1))
    found = search(spark, vectors, 500)
    assert len(found) == 104 and all(len(results) == 20 for results in found.values())
    assert recall(vectors, found) >= 0.9


@pytest.mark.parametrize("n", [1, 2, 21, 300])
def test_small_tables_are_searched_whole(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 8))
    vectors[n // 2] = -vectors[0] if n > 1 else vectors[0]
    found = search(spark, vectors, 1)
    assert recall(vectors, found, min(20, n - 1)) == 1 if n > 1 else found == {}


def test_queries_far_from_all_others_still_get_results(spark):
    # All vectors point one way but for the queries, which point the other way.
    vectors = np.random.default_rng(2).normal(size=(6_000, 16)) * 0.01 + 1
    vectors[::3000] *= -1
    found = search(spark, vectors, 3000)
    assert all(len(results) == 20 for results in found.values()) and recall(vectors, found) == 1


def test_what_is_found_does_not_depend_on_the_number_of_vectors(spark):
    vectors = np.random.default_rng(5).normal(size=(5_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    alone, among_more = search(spark, vectors[:2_500], 50), search(spark, vectors, 50)
    for query, results in alone.items():
        # Others may take places, but of the first half the same ones are found, in the same order.
        again = [v for _, v, _ in among_more[query] if v < 2_500]
        assert again == [v for _, v, _ in results][: len(again)]


@pytest.mark.parametrize("n", [200, 2_000])
def test_recall_in_small_tables(spark, n):
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(n, 64)) + rng.normal(size=(n // 20, 64))[rng.integers(n // 20, size=n)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    assert recall(vectors, search(spark, vectors, 5)) >= 0.9
