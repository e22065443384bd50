"""Hard negatives against a brute-force selection."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, slot string"


def brute_force(rows, anchors, n_positives, n_negatives):
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    found = set()
    for anchor in anchors:
        scores = sorted((-int(whole[anchor] @ whole[i]), i) for i in whole if i != anchor)
        positives = [(i, -s) for s, i in scores if labels[i] == labels[anchor]][:n_positives]
        for positive, limit in positives:
            window = [(i, -s) for s, i in scores
                      if labels[i] != labels[anchor] and 80 * limit <= -100 * s <= 100 * limit][:n_negatives]
            found |= {(anchor, positive, rank, i, limit, s) for rank, (i, s) in enumerate(window, start=1)}
    return found


@pytest.mark.parametrize("steps", [2, 40])
def test_matches_brute_force_with_ties_and_negative_scores(spark, steps):
    """Made-up vectors on a coarse grid, so that scores often tie, are zero or below."""
    random = np.random.default_rng(steps)
    vectors = random.integers(-steps, steps + 1, size=(300, 4)) / steps
    rows = [(i, int(random.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == brute_force(rows, range(0, 300, 10), 4, 3)


def test_groups_are_split_without_a_change(spark, monkeypatch):
    from ticketlens.llm import vectors

    monkeypatch.setattr(vectors, "ROWS", 20)
    monkeypatch.setattr(vectors, "QUERIES", 3)
    random = np.random.default_rng(9)
    rows = [(i, int(i % 5 == 0), random.random(3).tolist()) for i in range(200)]
    got = hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, range(0, 200, 10), 5, 5)


def test_odd_rows(spark):
    """Made-up rows: missing labels, vectors and components, a repeated id, very large numbers."""
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.9, 0.0]), (3, None, [0.9, 0.0]), (4, 2, None),
            (5, 2, [float("nan"), 0.0]), (6, 2, [None, 0.9]), (7, 2, [0.9]), (8, 2, [0.9, 0.0]), (8, 2, [0.9, 0.0]),
            (None, 2, [0.9, 0.0]), (10, 7, [1.0, 1.0]), (20, None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r)[:4] for r in got.collect()) == [
        (0, 1, 1, 10), (0, 1, 2, 2), (0, 1, 3, 7), (0, 1, 4, 8), (0, 1, 5, 8)]
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    large = spark.createDataFrame([(0, 1, [1e6], "x"), (1, 1, [1e6], "x"), (2, 2, [1e6 - 1], "x")], SCHEMA)
    assert hard_negatives(large, F.col("vec_id") == 0).first()["negative_score"] == 256_000_000 * 255_999_744
