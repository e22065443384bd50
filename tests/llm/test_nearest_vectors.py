"""Neighbours found by hashing against a brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ticketlens.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, rank string"


def every_tenth():
    return F.col("vec_id") % 10 == 0


def brute_force(ids, vectors, queries, k):
    found = {}
    for query in queries:
        distance = np.sqrt(np.square(vectors - vectors[ids == query][0]).sum(axis=1))
        others = ids != query
        order = np.lexsort((ids[others], distance[others]))[:k]
        found[query] = list(zip(ids[others][order], distance[others][order]))
    return found


def found_by_query(result):
    found = {}
    for row in sorted(result.collect()):
        assert row["rank"] == len(found.setdefault(row["query_id"], [])) + 1
        found[row["query_id"]].append((row["vec_id"], row["score"]))
    return found


def test_most_true_neighbours_of_a_whole_table_are_found(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet").orderBy("vec_id").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    true = brute_force(ids, vectors, ids[ids % 100 == 0], 10)
    found = found_by_query(nv.neighbours_of_embeddings(spark, data_dir("sf0.1")))
    assert found.keys() == true.keys() and all(len(x) == 10 for x in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits >= 0.9 * 10 * len(true)


@pytest.mark.parametrize("two_digits_from", [5_000_000, 1])
def test_clusters_of_any_length_are_searched(spark, monkeypatch, two_digits_from):
    """Made-up clusters with norms from 0.1 to 50, where the near vectors are not only the alike ones."""
    monkeypatch.setattr(nv, "TWO_DIGITS_FROM", two_digits_from)
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 6)) * np.geomspace(0.1, 50, 12)[:, None]
    vectors = (centres[np.arange(600) % 12] + random.normal(size=(600, 6)) * 0.05).astype("float32")
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    found = found_by_query(nv.nearest_vectors(spark.createDataFrame(rows, SCHEMA), every_tenth(), k=5))
    true = brute_force(np.arange(600), vectors.astype(float), np.arange(0, 600, 10), 5)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true)
    assert hits >= 0.9 * 5 * len(true)
    exact = {q: dict(brute_force(np.arange(600), vectors.astype(float), [q], 599)[q]) for q in (0, 300)}
    assert all(score == pytest.approx(exact[q][i], abs=1e-12) for q in exact for i, score in found[q])


def test_odd_rows_ties_and_few_candidates(spark):
    """Made-up rows: copies of a vector, no direction, no number, a short one, a repeated id."""
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (7, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 1.0]), (5, [-1.0, 0.0]), (6, [2.0]),
            (9, [5.0, 5.0]), (9, [1.0, 1.0]), (10, None), (11, [0.0, 0.0]), (12, [nan, 1.0]), (13, [None, 1.0]),
            (14, [inf, 1.0]), (None, [1.0, 0.0]), (20, []), (30, [nan, 0.0])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = found_by_query(nv.nearest_vectors(rows, every_tenth()))
    assert found == {0: [(3, 0.0), (7, 0.0), (6, 1.0), (9, 1.0), (4, pytest.approx(2**0.5)), (5, 2.0)]}
    assert nv.nearest_vectors(rows.limit(0), every_tenth()).collect() == []
    assert nv.nearest_vectors(rows, F.lit(False)).collect() == []
    assert nv.nearest_vectors(rows.where("vec_id = 0"), every_tenth()).collect() == []


def test_a_crowded_cell_is_split(spark, monkeypatch):
    """Made-up table in which most vectors are equal, with groups of at most 50 rows and 7 queries."""
    from ticketlens.llm import vectors

    monkeypatch.setattr(vectors, "ROWS", 50)
    monkeypatch.setattr(vectors, "QUERIES", 7)
    rows = spark.createDataFrame([(i, [1.0, 2.0, float(i % 400 == 0)], "x") for i in range(800)], SCHEMA)
    found = found_by_query(nv.nearest_vectors(rows, every_tenth(), k=3))
    assert len(found) == 80
    assert found[0] == [(400, 0.0), (1, 1.0), (2, 1.0)]
    assert found[10] == [(1, 0.0), (2, 0.0), (3, 0.0)]


def test_rotations_keep_lengths_and_angles():
    random = np.random.default_rng(3)
    vectors = random.normal(size=(20, 48))
    for turn in range(4):
        turned = nv.rotate(vectors, turn)
        assert np.allclose(turned @ turned.T, vectors @ vectors.T)
        assert not np.allclose(turned[:, :48], vectors)
