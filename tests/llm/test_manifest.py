"""The manifest against a recursive hash tree built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ticketlens.llm.manifest import leaf_hash, manifest, proof_hash

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string"


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def root_of(nodes):
    """Root of a tree and, for every leaf, what stands left and right of its path."""
    paths = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at - at % 3
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
        nodes = [hashed(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [at // 3 for at in places]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((own, *root_of([leaf_of(r) for r in own])))
    root, above = root_of([subroot for _, subroot, _ in trees])
    return {(r[0], leaf_of(r), subroot, root, tuple(path + further))
            for (own, subroot, paths), further in zip(trees, above) for r, path in zip(own, paths)}


def made_up(sizes):
    """Made-up documents: so many for each source, with odd values among them."""
    rows = []
    for number, (source, size) in enumerate(sizes.items()):
        for i in range(size):
            rows.append((1000 * (i % 7) + i + 10_000 * number, source, None if i % 5 == 0 else "en", i,
                         (None, "", "é\n漢字\n", "a" * i)[i % 4]))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_matches_a_plain_tree_at_any_size_of_superblocks(spark, levels):
    rows = made_up({None: 1, "": 3, "a": 90, "B": 27, "é": 10, "zz": 4, "z": 2, "漢": 9})
    got = manifest(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), levels=levels).collect()
    assert len(got) == len(rows)
    assert {(*r[:4], tuple(zip(r["before"], r["after"]))) for r in got} == expected(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_a_changed_copy_fails_alone(spark):
    rows = made_up({"a": 20, "b": 5})
    copy = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    presented = leaf_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), copy)
    got = manifest(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), presented).collect()
    changed = {r[0] for r in rows if r[0] % 2 == 0 and "\n" in (r[4] or "")}
    assert changed and {r["doc_id"] for r in got if not r["verified"]} == changed


def test_repeated_rows_lone_rows_and_empty_tables(spark):
    rows = made_up({"a": 4}) * 2 + [(None, None, None, None, None)] * 2
    got = manifest(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows) and all(r["verified"] for r in got)
    lone = spark.createDataFrame([(1, "a", "en", 1, "x", "x")], SCHEMA)
    row = manifest(lone).withColumn("proof", proof_hash(F.col("before"), F.col("after"))).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == leaf_of((1, "a", "en", 1, "x"))
    assert row["before"] == [] and row["proof"] == hashed()
    assert manifest(lone.limit(0)).collect() == []
