import random
import zlib

import numpy as np

from ticketlens.llm import language_id
from ticketlens.llm.language_id import ByteNetwork, identify_languages, keep_known_languages

SCHEMA = "doc_id long, text string, lang string, score string"
#: Made-up syllables of three invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ä"], "cc": ["ción", "que", "os", "ll"]}


def corpus(count):
    rng = random.Random(6)
    rows = []
    for i in range(count):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(rng.randrange(5, 400))]
        rows.append((i, " ".join(words), lang if i % 9 else None, "s"))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = corpus(500)
    odd = [(9001, None, "aa", "s"), (9002, "", "aa", "s"), (9003, "12 $% 😀", "bb", "s"), (None, "kato miru kato", "aa", "s"),
           (9004, "kato " * 50_000, None, "s"), (9004, "kato " * 50_000, None, "s")]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    out = identify_languages(docs).collect()
    assert len(out) == len(rows) + len(odd)
    truth = {i: next(k for k, v in SYLLABLES.items() if any(t.startswith(s) for s in v)) for i, t, _, _ in rows}
    held = [r for r in out if r.held_out and r.doc_id in truth]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.98
    found = {r.doc_id: (r.lang_pred, r.score) for r in out}
    assert found[9001] == found[9002] == found[9003] == ("und", 0.0)
    assert found[9004][0] == found[None][0] == "aa" and 0.9 < found[9004][1] <= 1
    kept = keep_known_languages(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} >= {9004, None} and not {9001, 9002, 9003} & {r.doc_id for r in kept.collect()}


def test_keeps_mixed_texts_and_drops_unlearned_languages(spark):
    # made-up syllables of five invented languages, the last of which has no labelled text
    syllables = SYLLABLES | {"dd": ["wyn", "llo", "gwe", "ydd"], "zz": ["vaf", "xop", "jub", "qez"]}
    rng = random.Random(7)

    def text(lang, size):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))) for _ in range(size))

    learned = ["aa", "bb", "cc", "dd"]
    rows = [(i, text(learned[i % 4], 100), learned[i % 4], "s") for i in range(400)]
    rows += [(1000 + i, "\n".join(text(lang, 100) for lang in learned), None, "s") for i in range(20)]
    rows += [(2000 + i, text("zz", 100), None, "s") for i in range(20)]
    for count in (4, 2):
        docs = spark.createDataFrame([r for r in rows if r[2] is None or r[2] in learned[:count]], SCHEMA)
        kept = {r.doc_id for r in keep_known_languages(docs).collect()}
        assert not kept & set(range(2000, 2020))
        assert kept >= {r[0] for r in rows if r[2] in learned[:count]}
        assert count < 4 or kept >= set(range(1000, 1020))


def test_every_language_keeps_a_part_of_a_full_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_DOCS", 30)
    rows = [(i, f"text {i}", f"l{i % 15:02}", "s") for i in range(600)]
    network = language_id.train_network(spark.createDataFrame(rows, SCHEMA))
    assert network.languages == [*(f"l{i:02}" for i in range(15)), "und"]


def test_every_window_teaches_the_network(spark):
    rows = [(i, text[:2000], lang, "s") for i, text, lang, _ in corpus(60) if lang and len(text) >= 2000]
    trained = [language_id.train_network(spark.createDataFrame(docs, SCHEMA).coalesce(2)).weights for docs in (
        rows, rows, [(i, text[:200] + "kato miru " * 30 + text[500:], lang, s) for i, text, lang, s in rows])]
    assert all((trained[0][k] == trained[1][k]).all() for k in trained[0])
    # first weights come from the windows at 0, 624, 1248 and 1872, which are still the same
    assert any((trained[0][k] != trained[2][k]).any() for k in trained[0])


def test_tasks_with_one_language_each(spark):
    rows = sorted((r for r in corpus(400) if r[2]), key=lambda r: r[2])
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 6), SCHEMA)
    out = {r.doc_id: r.lang_pred for r in identify_languages(docs).collect()}
    assert np.mean([out[i] == lang for i, _, lang, _ in rows]) > 0.98
    assert keep_known_languages(docs).count() == len(rows)


def test_nothing_to_learn_from(spark):
    assert identify_languages(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = identify_languages(spark.createDataFrame([(1, "abc", None, "s")], SCHEMA)).collect()
    assert [tuple(r)[2:] for r in rows] == [("und", 0.0)]


def test_gradients_and_lookup_tables():
    rng = np.random.default_rng(1)
    network = ByteNetwork(["a", "b", "c"])
    network.weights = {k: v.astype(np.float64) + rng.normal(0, 0.1, v.shape) for k, v in network.weights.items()}
    rows = rng.integers(97, 123, (5, language_id.WINDOW)).astype(np.uint8)
    target = np.eye(3)[[0, 1, 2, 0, 1]]

    def loss():
        found = language_id._probabilities(rows, network.tables(), network.weights["out"])
        return -np.log((found * target).sum(axis=1)).mean()

    grads = network._gradients(rows, target)
    for name in ("out", "filters3"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        before, small = loss(), 1e-3
        network.weights[name][at] += small
        assert np.isclose((loss() - before) / small, grads[name][at], rtol=0.1, atol=1e-3)
        network.weights[name][at] -= small
