import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from ticketlens.llm import quality_rules
from ticketlens.llm.quality_rules import binomial_tail, judge_quality, keep_good

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, lang string, kept string, n_words int"
LABELS = "doc_id long, quality int, toxic int, lang string"


def counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside), failed)


def test_counts_equal_a_plain_reading_of_the_text(spark):
    rng = random.Random(8)
    texts = [None, "", " \x0b\n ", "a b", "a a a a", "x y z x y z", " é b 😀 c", "line\nline\r\nline\n\n \n# |<>", "w " * 9000]
    texts += ["".join(rng.choices(["a", "b", "cé", "#", " ", " ", "\n", "\t", "&x"], k=rng.randrange(600))) for _ in range(150)]
    rows = [(i if i else None, t, "en", "k", 1) for i, t in enumerate(texts)] + [(4, "a a a a", None, "k", 1)]
    out = judge_quality(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS)).collect()
    want = [(r[0], *counts(r[1])) for r in rows]
    assert sorted((tuple(r) for r in out), key=str) == sorted(((*w, not w[-1]) for w in want), key=str)


@pytest.mark.parametrize(("found", "trials"), [(0, 700), (3, 700), (6, 700), (0, 0), (9, 700), (120, 20_000)])
def test_exact_binomial_tail(spark, found, trials):
    row = spark.range(1).select(binomial_tail(F.lit(found), F.lit(trials), 0.01).alias("p")).first()
    if found > trials * 0.01:
        assert row.p == 1
    else:
        exact = sum(comb(trials, i) * 99 ** (trials - i) for i in range(found + 1)) / 100**trials
        assert row.p == pytest.approx(exact, rel=1e-9)


def test_cutoffs_need_proof_and_spare_good_documents(spark):
    rng = random.Random(2)

    def text(mark):
        return " ".join(f"w{rng.randrange(10**6)}{mark}" for _ in range(60))

    rows, labels = [], []
    for i in range(1500):
        bad = i % 10 == 0
        rows.append((i, text("#" if bad else ""), "en", "k", 0))
        labels.append((i, 0 if bad else 1, 0, "x"))
    rows += [(2000 + i, text("#"), "de", "k", 0) for i in range(5)]  # too few labels for any cutoff
    labels += [(2000, 0, 0, None), (2001, None, 0, None), (2001, 0, 0, None), (None, 1, 0, None)]
    rows += [(3000, text("#"), "en", "k", 0), (3001, text(""), "en", "k", 0), (3002, text(""), None, "k", 0)]
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert {i for i, k in kept.items() if not k} == {*range(0, 1500, 10), 3000}
    good = keep_good(docs, labels)
    assert good.schema == docs.schema
    assert {r.doc_id for r in good.collect()} == {i for i, k in kept.items() if k}
    assert judge_quality(docs.limit(0), labels).collect() == []


def test_small_languages_prove_cutoffs_together(spark):
    rows = [(i, " ".join(f"w{i}x{j}{'' if i % 10 else '#'}" for j in range(60)), f"l{i % 3}", "k", 0) for i in range(1200)]
    labels = [(i, int(i % 10 > 0), 0, None) for i in range(1200)]
    out = judge_quality(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {r.doc_id for r in out if not r.kept} == set(range(0, 1200, 10))


@pytest.mark.parametrize("short_are_bad", [False, True])
def test_short_documents_go_only_when_a_cutoff_is_proven(spark, short_are_bad):
    """Made-up texts of 60 words, and every tenth one of ten words."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60 if i % 10 else 10)), "en", "k", 0) for i in range(1500)]
    labels = [(i, int(i % 10 > 0 or not short_are_bad), 0, None) for i in range(1500)]
    rows += [(9000, "too short", "en", "k", 0), (9001, " \n", "fr", "k", 0), (9002, None, "fr", "k", 0), (9003, "two words", None, "k", 0)]
    kept = {r.doc_id for r in keep_good(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()}
    short = {*range(0, 1500, 10), 9000}
    assert kept == ({*range(1500), 9000} - (short if short_are_bad else set())) | {9003}


def test_many_labels_shuffle_no_texts(spark, monkeypatch):
    plans = []

    def recorded(df, name, stored=quality_rules.stored):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(quality_rules, "stored", recorded)
    docs = spark.createDataFrame([(1, "a b", "en", "k", 0)], DOCS)
    labels = spark.range(1_000_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    plans.append(keep_good(docs, labels)._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 2
    for plan in plans:
        assert "SortMergeJoin" not in plan


def test_every_label_counts(spark, monkeypatch):
    seen = []

    def recorded(labelled, *rules, choose=quality_rules.choose_cutoffs):
        seen.append(labelled.count())
        return choose(labelled, *rules)

    monkeypatch.setattr(quality_rules, "choose_cutoffs", recorded)
    docs = spark.range(210_000).select(F.col("id").alias("doc_id"), F.lit("a b " * 2).alias("text"), F.lit("en").alias("lang"))
    keep_good(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert seen == [210_000]


def test_plan_runs_no_python(spark):
    docs, labels = spark.createDataFrame([(1, "a", "en", "k", 0)], DOCS), spark.createDataFrame([], LABELS)
    plan = keep_good(docs, labels)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
