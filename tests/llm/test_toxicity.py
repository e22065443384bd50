import random
import zlib

import numpy as np

from ticketlens.llm.toxicity import label_model, score_toxicity, stems, word_heads

DOCS, LABELS = "doc_id long, text string, score double", "doc_id long, toxic int, quality int, text string"


def as_words(keys):
    return {int(k).to_bytes(8, "big").rstrip(b"\0").decode() for k in keys}


def test_stems_of_words():
    heads = word_heads(np.frombuffer(b"Idiots, an IDIOT!\nworthlessness", np.uint8))
    assert as_words(heads) == {"idiots ", "an ", "idiot ", "worthles"}
    assert {"idio", "idiot", "idiot ", "idiots ", "wort", "an "} <= as_words(stems(heads))
    assert len(word_heads(np.empty(0, np.uint8))) == 0


def test_held_out_documents_and_odd_rows(spark):
    """Made-up texts; toxic ones hold words that begin with an invented stem."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(1200):
        toxic = i % 8 == 0
        words = ["".join(rng.choices(["ka", "to", "mi", "ru", "se"], k=rng.randrange(2, 5))) for _ in range(60)]
        if toxic:
            for _ in range(3):
                words[rng.randrange(60)] = "zorg" + rng.choice(["a", "ik", "umi"])
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic), 1, None))
    odd = [(5000, None, 0.5), (5001, "", 0.5), (None, "zorga zorgik zorga", 0.5), (5002, "kato " * 90_000 + "zorgik zorga", 0.5)]
    labels += [(5000, None, 1, None), (None, 1, 1, None), (7, 0, 1, None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    out = {r.doc_id: r for r in score_toxicity(docs, spark.createDataFrame(labels, LABELS)).collect()}
    assert len(out) == len(rows) + len(odd)
    held = [r for i, r in out.items() if r.held_out and i is not None and i < 1200]
    assert {r.doc_id for r in held} == {i for i in range(1200) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert all(r.predicted == (r.doc_id % 8 == 0) for r in held)
    assert [out[i].predicted for i in (5000, 5001, None, 5002)] == [0, 0, 1, 1]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out.values())


def test_lexicon_decides_without_labels(spark):
    docs = spark.createDataFrame([(1, "You idiot, you worthless clown", 0.0), (2, "a fine day", 0.0)], DOCS)
    out = score_toxicity(docs, spark.createDataFrame([], LABELS)).collect()
    assert {r.doc_id: r.predicted for r in out} == {1: 1, 2: 0}
    assert score_toxicity(docs.limit(0), spark.createDataFrame([], LABELS)).collect() == []


def test_label_model_corrects_wrong_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(3000) < 0.3
    votes = np.stack([rng.random(3000) < np.where(truth, 0.7, 0.02) for _ in range(8)], axis=1).astype(float)
    votes = np.concatenate([votes, votes[:, :1], votes[:, :1]], axis=1)  # two voters repeat the first
    labels = truth ^ (rng.random(3000) < 0.05)
    posterior = label_model(votes, labels.astype(int))
    assert np.mean((posterior > 0.5) == truth) > 0.995 > np.mean(labels == truth)


def test_unlabelled_documents_teach_what_few_labels_cannot(spark):
    """Made-up texts; toxic ones hold some of thirty invented insults, and few texts have a label."""
    rng = random.Random(12)
    insults = ["zo" + a + b for a in "bdfgkl" for b in ("rg", "xt", "mp", "nd", "sk")]
    rows, truth = [], {}
    for i in range(4000):
        words = ["".join(rng.choices(["ka", "to", "mi", "ru", "se"], k=rng.randrange(2, 5))) for _ in range(40)]
        truth[i] = int(i % 6 == 0)
        if truth[i]:
            words[:3] = rng.sample(insults, 3)
            rng.shuffle(words)
        rows.append((i, " ".join(words), 0.5))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, truth[i], 1, None) for i in range(200)], LABELS)

    def right(unlabelled):
        held = score_toxicity(docs, labels, unlabelled).where("held_out and doc_id >= 200").collect()
        return sum(r.predicted == truth[r.doc_id] for r in held) / len(held)

    alone, together = right(0), right(3000)
    assert together > 0.99 and together > alone + 0.01


def test_label_model_judges_unlabelled_documents():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    votes = np.stack([rng.random(4000) < np.where(truth, 0.6, 0.02) for _ in range(8)], axis=1).astype(float)
    labels = np.where(np.arange(4000) < 300, truth, -1)
    posterior = label_model(votes, labels)
    assert np.mean((posterior > 0.5) == truth) > 0.98
