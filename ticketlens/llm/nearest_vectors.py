"""Approximate nearest neighbours by cross-polytope hashing.

Fast Hadamard transforms with random signs rotate every vector in a few independent ways, one
for each table. A vector's cell in a table is the signed axis its rotated direction lies nearest
to. A query looks into the cells of the axes nearest to itself, best first; all vectors found in
them are compared by their exact distance.

How many cells a query must look into depends on the vectors, so it is measured: for a bounded
sample of queries the true neighbours among all rows are found, and the search takes the number
of cells that would have held RECALL of them. A query that still finds too few neighbours looks
into every cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored, table
from ticketlens.llm.vectors import finite, matrix, meet

#: Tables, and the share of true neighbours that the sample must find in them.
TABLES = 2
RECALL = 0.96
#: Queries whose true neighbours are found to measure recall.
SAMPLE = 256
#: From this many vectors on, a cell is named by the nearest axes of two rotations, not one.
TWO_DIGITS_FROM = 5_000_000

#: Queries compared at once, to bound the matrix of distances.
_AT_ONCE = 128


@lru_cache
def _signs(size: int, turn: int) -> np.ndarray:
    return np.random.default_rng(turn).choice([-1.0, 1.0], (3, size))


def rotate(vectors: np.ndarray, turn: int) -> np.ndarray:
    """Rotate rows at random: three times random signs, then a Hadamard transform.

    Rows are lengthened to a power of two with zeros. Equal ``turn`` means equal rotation.
    """
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors
    for signs in _signs(size, turn):
        x = x * signs
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def _axes(vectors: np.ndarray, turn: int) -> np.ndarray:
    """How far each row reaches along every signed axis of one rotation."""
    turned = rotate(vectors, turn)
    return np.hstack([turned, -turned])


def cells(vectors: np.ndarray, digits: int) -> np.ndarray:
    """The cell of every row in every table; no two tables share a cell."""
    found = []
    for number in range(TABLES):
        cell = np.full(len(vectors), number)
        for digit in range(digits):
            reach = _axes(vectors, number * digits + digit)
            cell = cell * reach.shape[1] + reach.argmax(axis=1)
        found.append(cell)
    return np.stack(found, axis=1)


def _reach(vectors: np.ndarray, number: int, digits: int) -> np.ndarray:
    """How well each row fits every cell of a table."""
    fits = np.zeros((len(vectors), 1))
    for digit in range(digits):
        fits = (fits[:, :, None] + _axes(vectors, number * digits + digit)[:, None, :]).reshape(len(vectors), -1)
    return fits


def _top(distance: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest distances, ties by smaller id."""
    return np.lexsort((ids, distance))[:k]


def _compare(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
             k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every query its place, and places and exact distances of its ``k`` nearest rows."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    for start in range(0, len(queries), _AT_ONCE):
        block = queries[start : start + _AT_ONCE]
        own = np.einsum("ij,ij->i", block, block)
        rough = squares[None, :] - 2 * block @ vectors.T + own[:, None]
        for place, row in enumerate(rough, start):
            row[ids == query_ids[place]] = np.inf
            if len(row) > k:
                # all rows that rounding could bring among the k nearest
                limit = np.partition(row, k - 1)[k - 1] + 1e-9 * (own[place - start] + squares.max())
                near = np.flatnonzero(row <= limit)
            else:
                near = np.arange(len(row))
            near = near[ids[near] != query_ids[place]]
            exact = np.sqrt(np.square(vectors[near] - queries[place]).sum(axis=1))
            best = _top(exact, ids[near], k)
            yield place, near[best], exact[best]


def _search(size: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_ids = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        found: list[list[np.ndarray]] = [[], [], []]
        if len(ids):
            for place, near, distance in _compare(
                    matrix(rows["vector"], size), ids, matrix(queries["vector"], size), query_ids, k):
                for column, part in zip(found, (np.full(len(near), query_ids[place]), ids[near], distance)):
                    column.append(part)
        columns = [np.concatenate(c) if c else np.empty(0) for c in found]
        return pa.table({"query_id": columns[0].astype(np.int64), "vec_id": columns[1].astype(np.int64), "score": columns[2]})

    return search


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """Rank what the cells gave for each query; a row found in several of them counts once."""
    first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))


def _probes_needed(vectors: DataFrame, queries: DataFrame, size: int, digits: int, k: int) -> int:
    """Cells per table that hold RECALL of the true neighbours of a sample of queries."""
    sample = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLE).toArrow()
    wanted, wanted_ids = matrix(sample["vector"], size), sample["query_id"].to_numpy()

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty(0, np.int64), np.empty((0, TABLES), np.int64))] * len(wanted)
        for batch in batches:
            rows, ids = matrix(batch.column("vector"), size), batch.column("vec_id").to_numpy()
            if not len(ids):
                continue
            of_rows = cells(rows, digits)
            for place, near, distance in _compare(rows, ids, wanted, wanted_ids, k):
                merged = [np.concatenate(x) for x in zip(best[place], (distance, ids[near], of_rows[near]))]
                kept = _top(merged[0], merged[1], k)
                best[place] = tuple(x[kept] for x in merged)
        for place, (distance, ids, of_rows) in enumerate(best):
            yield pa.RecordBatch.from_pydict(
                {"place": np.full(len(ids), place), "vec_id": ids, "score": distance, "cells": of_rows.tolist()},
                pa.schema({"place": pa.int64(), "vec_id": pa.int64(), "score": pa.float64(), "cells": pa.list_(pa.int64())}))

    nearest = Window.partitionBy("place").orderBy("score", "vec_id")
    true = (vectors.mapInArrow(exact, "place long, vec_id long, score double, cells array<long>")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).toArrow())
    if not len(true):
        return 1
    places, of_rows = true["place"].to_numpy(), matrix(true["cells"], TABLES).astype(np.int64)
    needed = np.full(len(places), np.iinfo(np.int64).max)
    for number in range(TABLES):
        fits = _reach(wanted, number, digits)
        held = np.take_along_axis(fits[places], of_rows[:, number : number + 1] % fits.shape[1], axis=1)
        needed = np.minimum(needed, (fits[places] > held).sum(axis=1) + 1)
    return int(np.quantile(needed, RECALL, method="higher"))


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """Find for each query the ``k`` other rows at the smallest Euclidean distance.

    ``rows`` needs an integer ``vec_id`` and an array of numbers; other columns are ignored.
    ``is_query`` marks the queries among the rows. Returns ``query_id, rank`` (from 1)``, vec_id,
    score`` (the distance), nearest first and ties by smaller ``vec_id``; all other rows when
    there are fewer than ``k``. About RECALL of the true neighbours are found.

    Vectors that are null, all zeros or hold anything but finite numbers take no part, nor do
    rows with a null id. Shorter vectors are taken to end in zeros. Rows that repeat an id are one
    vector with several places, of which the nearest counts. An empty table gives an empty result.
    """
    kind = "float" if dict(rows.dtypes)[vector] == "array<float>" else "double"
    marked = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast(f"array<{kind}>").alias("vector"),
                         F.coalesce(is_query, F.lit(False)).alias("is_query"))
    marked = marked.where(F.col("vec_id").isNotNull() & finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    vectors = marked.select("vec_id", "vector")
    queries = marked.where("is_query").select(F.col("vec_id").alias("query_id"), "vector")
    count, size = marked.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    digits = 2 if count >= TWO_DIGITS_FROM else 1
    probes = _probes_needed(vectors, queries, size, digits, k)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_rows = cells(matrix(batch.column("vector"), size), digits)
            for number in range(TABLES):
                yield pa.RecordBatch.from_arrays([pa.array(of_rows[:, number]), *batch.columns], ["cell", "vec_id", "vector"])

    def probing(tables: int, most: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(at, _AT_ONCE) for b in batches for at in range(0, b.num_rows, _AT_ONCE)):
                for number in range(tables):
                    fits = _reach(matrix(batch.column("vector"), size), number, digits)
                    taken = min(most or fits.shape[1], fits.shape[1])
                    best = np.argpartition(-fits, taken - 1, axis=1)[:, :taken] + number * fits.shape[1]
                    again = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), taken)))
                    yield pa.RecordBatch.from_arrays([pa.array(best.ravel()), *again.columns], ["cell", "query_id", "vector"])

        return probed

    def search(asked: DataFrame, tables: int, most: int | None) -> DataFrame:
        return meet(vectors.mapInArrow(filed, f"cell long, vec_id long, vector array<{kind}>"),
                    asked.mapInArrow(probing(tables, most), f"cell long, query_id long, vector array<{kind}>"),
                    "cell", _search(size, k), "query_id long, vec_id long, score double")

    found = stored(_nearest(search(queries, TABLES, probes), k), "nearest_vectors")
    complete = found.where(F.col("rank") == k).select("query_id")
    short = stored(queries.join(complete, "query_id", "left_anti"), "nearest_vectors")
    if not short.isEmpty():
        found = found.join(complete, "query_id", "left_semi").unionByName(_nearest(search(short, 1, None), k))
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth row of ``embeddings``, among all its rows."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
