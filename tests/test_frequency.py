"""Top-k, dense-rank top-n per group and restriction to top keys, ties included."""

from pyspark.sql import functions as F

from ticketlens.operators.frequency import (
    cumulative_share,
    frequencies,
    restrict_to_top_keys,
    top_k,
    top_n_per_group,
)


def _ties(spark):
    rows = [("g", "a")] * 5 + [("g", "b")] * 5 + [("g", "c")] * 4 + [("g", "d")] * 3 + [("g", "e")] * 2
    rows += [("h", None)] * 3 + [("h", "a")] * 3 + [(None, "z")]
    return spark.createDataFrame(rows, "grp string, item string")


def test_dense_rank_keeps_ties(spark):
    got = top_n_per_group(_ties(spark).where("grp = 'g'"), "grp", "item", n=3).orderBy("rnk", "item").collect()
    assert [(r["item"], r["n"], r["rnk"]) for r in got] == [("a", 5, 1), ("b", 5, 1), ("c", 4, 2), ("d", 3, 3)]


def test_null_items_and_groups_are_groups(spark):
    got = {(r["grp"], r["item"]): r["rnk"] for r in top_n_per_group(_ties(spark), "grp", "item").collect()}
    assert got[("h", None)] == 1 and got[("h", "a")] == 1 and got[(None, "z")] == 1


def test_top_k_breaks_ties_by_key(spark):
    got = top_k(_ties(spark).where("grp = 'g'"), "item", 3).collect()
    assert [(r["item"], r["n"]) for r in got] == [("a", 5), ("b", 5), ("c", 4)]


def test_top_k_puts_null_last_on_ties(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",), ("x",), ("y",)], "k string")
    assert [r["k"] for r in top_k(df, "k", 2).collect()] == ["x", None]


def test_restrict_to_top_keys_ignores_null_and_keeps_columns(spark):
    df = spark.createDataFrame([(None, 1)] * 9 + [(1, 2)] * 3 + [(2, 3)] * 2 + [(3, 4)], "code int, v int")
    kept = restrict_to_top_keys(df, "code", 2)
    assert kept.columns == ["code", "v"]
    assert sorted(r["code"] for r in kept.collect()) == [1, 1, 1, 2, 2]


def test_cumulative_share(spark):
    df = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3 + [(3,)] * 2, "k int")
    got = cumulative_share(frequencies(df, "k"), "k").orderBy("position").collect()
    assert [(r["k"], r["position"], r["cum_n"]) for r in got] == [(1, 1, 5), (2, 2, 8), (3, 3, 10)]
    assert abs(got[-1]["cum_share"] - 1.0) < 1e-12


def test_counts_do_not_depend_on_partitioning(spark):
    df = _ties(spark)
    a = sorted(frequencies(df, ["grp", "item"]).collect(), key=str)
    b = sorted(frequencies(df.repartition(7), ["grp", "item"]).collect(), key=str)
    assert a == b
    assert frequencies(df, "grp").agg(F.sum("n")).first()[0] == df.count()


def test_counts_restricted_to_top_keys_match_a_brute_force(spark):
    from collections import Counter

    from ticketlens.operators.frequency import restrict_counts_to_top_keys

    # Made-up pairs: keys 1 and 2 tie on their totals, key 3 is one short, key 4 is small.
    rows = [(1, "x")] * 4 + [(1, "y")] * 2 + [(2, "x")] * 6 + [(3, "z")] * 5 + [(4, "x")]
    df = spark.createDataFrame(rows, "key int, item string")
    pairs = frequencies(df, ["key", "item"])
    for k in (1, 2, 3, 10):
        got = sorted(tuple(r) for r in restrict_counts_to_top_keys(pairs, "key", k).collect())
        totals = Counter(key for key, _ in rows)
        top = [key for key, _ in sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:k]]
        expected = sorted((key, item, n) for (key, item), n in Counter(rows).items() if key in top)
        assert got == expected, k


def test_repaired_counts_match_row_level_repair(spark):
    from ticketlens.operators.clean import impute_sentinel, repaired_counts

    # Made-up states: a tie for the most frequent real state, NULLs and the placeholder.
    rows = [("NJ",)] * 3 + [("NY",)] * 3 + [("CT",)] + [("99",)] * 4 + [(None,)] * 2
    df = spark.createDataFrame(rows, "state string")
    by_rows = sorted((tuple(r) for r in frequencies(impute_sentinel(df, "state", "99"), "state").collect()), key=str)
    by_counts = sorted((tuple(r) for r in repaired_counts(frequencies(df, "state"), "state", "99").collect()),
                       key=str)
    assert by_counts == by_rows and ("NJ", 7) in by_counts
    only_placeholder = spark.createDataFrame([("99",), (None,)], "state string")
    assert sorted(repaired_counts(frequencies(only_placeholder, "state"), "state", "99").collect(),
                  key=str) == sorted(frequencies(only_placeholder, "state").collect(), key=str)
