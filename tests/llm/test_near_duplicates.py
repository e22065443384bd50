import itertools
import random
import re

import pytest

from ticketlens.llm import near_duplicates as nd
from ticketlens.llm.components import connected_components
from ticketlens.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, kept int, component_id string"


def brute_force(rows):
    """Every pair compared on its full shingle sets, then merged."""
    sets = {}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        width = min(5, len(words))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    """Made-up texts: a crowded family of edited copies, small families, a shared passage, odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = []
    base = rng.choices(vocabulary, k=120)
    texts += [edited(base, rng, rng.randrange(7)) for _ in range(90)]
    for size in (30, 200, 700):
        family = rng.choices(vocabulary, k=size)
        texts += [edited(family, rng, rng.randrange(1 + size // 25)) for _ in range(8)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts += [" ".join(rng.choices(vocabulary, k=90)) + " " + passage for _ in range(45)]
    texts += ["", None, " \n\t ", "one", "One", "one two three", "one  two\nthree", "ÄÖ é", "äÖ é",
              "the same text " * 40, "the same text " * 41, texts[0], texts[0], "a b c d e f", "a b c d e"]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


def result(spark, rows):
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(3)
    out = near_duplicates(df)
    assert out.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    return out.collect()


def test_same_groups_as_comparing_every_pair(spark):
    rows = corpus()
    assert {r[0]: tuple(r[1:]) for r in result(spark, rows)} == brute_force(rows)


def test_blocks_find_the_same_links_whatever_their_size(spark, monkeypatch):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, edited(base, rng, rng.randrange(5))) for i in range(50)]
    sets = [nd._shingle_set(nd.np.frombuffer(t.encode(), nd.np.uint8)) for _, t in rows]
    matrix = nd._linked(sets[:20], sets[20:])
    for i, j in itertools.product(range(20), range(30)):
        common = len(set(sets[i]) & set(sets[20 + j]))
        assert matrix[i, j] == (100 * common >= 75 * (len(sets[i]) + len(sets[20 + j]) - common))
    monkeypatch.setattr(nd, "BLOCK_DOCS", 9)
    assert {r[0]: tuple(r[1:]) for r in result(spark, rows)} == brute_force(rows)


def test_work_on_copies_of_a_template_grows_with_their_number(spark, monkeypatch):
    """Made-up copies of one text with a few edited words; blocks hold 100 of them."""
    monkeypatch.setattr(nd, "BLOCK_DOCS", 100)
    compared = {}
    for count in (400, 4000):
        rng = random.Random(count)
        base = [f"w{i}" for i in range(200)]
        rows = [(i, edited(base, rng, rng.randrange(4))) for i in range(count)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        sets = docs.mapInArrow(nd._full_sets, "doc_id long, shingles array<long>").cache()
        pairs = spark.sparkContext.accumulator(0)

        def counted(found, pairs=pairs):
            def inner(left, right, linked):
                pairs.add(linked.size)
                return found(left, right, linked)
            return inner

        with monkeypatch.context() as patch:
            patch.setattr(nd, "_each", counted(nd._each))
            patch.setattr(nd, "_tied", counted(nd._tied))
            links = nd._group_links(docs.select(nd.F.lit(0).cast("long").alias("group"), "doc_id"), sets)
            found = connected_components(links)
            assert found.count() == count - 1 and found.agg({"component": "max"}).first()[0] == 0
        compared[count] = pairs.value
    assert compared[4000] < 15 * compared[400]


def test_one_of_each_is_kept_with_all_its_columns(spark):
    text = "six words are in this text"
    rows = [(4, "x", text), (None, "x", text), (2, "y", text), (2, "z", text), (9, "x", None), (8, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id int, dropped_id string, text string")
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=str) == sorted(
        [r for r in rows if r[0] != 4], key=str)
    assert nd.keep_one_of_each(docs.limit(0)).collect() == []


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = "six words are in this text"
    rows = result(spark, [(None, text), (4, text), (4, text), (9, text)])
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(None, 2, None, True), (4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False)], key=str)
    assert result(spark, []) == []


@pytest.mark.parametrize("links", [
    [], [(5, 5)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 40)],
    [(9, 4), (4, 9), (12, 9), (7, 8), (None, 3)]])
def test_components_reach_the_smallest_id(spark, links):
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    parent = {}
    for a, b in links * len(links):
        if a is not None and a != b:
            low = min(parent.get(a, a), parent.get(b, b))
            parent[a] = parent[b] = low
    assert found == {k: v for k, v in parent.items() if k != v}
