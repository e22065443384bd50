import random
from hashlib import sha256

import pytest

from ticketlens.llm import fingerprints as fp
from ticketlens.llm.fingerprints import containment, fingerprint_texts, from_string, kept_hashes, merged, to_string

SCHEMA = "doc_id long, text string, part string, again int"


def brute_force(rows):
    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    out = []
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        a, b, c = map(kept_hashes, (text, edited, after))
        out.append((doc_id, len(text), sha256(edited.encode()).hexdigest(), to_string(a), to_string(b),
                    containment(a, b), containment(a, c)))
    return out


@pytest.mark.parametrize("count", [0, 1, 2, 150])
def test_neighbours_are_the_same_as_in_one_sorted_list(spark, count):
    rng = random.Random(count)
    texts = [None, "", "äöü 日本", "same", "same"] + ["".join(rng.choices("abcdé \n", k=rng.randrange(900))) for _ in range(150)]
    ids = [None, None, -5, 7, 7] + rng.sample(range(10**12), 150)
    rows = list(zip(ids, texts, strict=True))[-count:] if count < 3 else list(zip(ids, texts, strict=True))
    rows = rows if count else []
    rng.shuffle(rows)
    out = fingerprint_texts(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()
    assert sorted(map(tuple, out), key=str) == sorted(brute_force(rows), key=str)


def test_containment_between_unequal_texts_and_union(monkeypatch):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(30_000)]
    long, short, other = " ".join(words[:25_000]), " ".join(words[3000:4000]), " ".join(words[25_000:])
    hashes = {name: kept_hashes(t) for name, t in (("long", long), ("short", short), ("other", other))}
    assert containment(hashes["short"], hashes["long"]) > 0.97
    assert containment(hashes["other"], hashes["long"]) < 0.02
    both = merged([to_string(hashes["short"]), to_string(hashes["other"])])
    assert set(from_string(both)) == set(hashes["short"]) | set(hashes["other"])
    monkeypatch.setattr(fp, "BLOCK", 1000)  # long texts go through in blocks
    assert (kept_hashes(long) == hashes["long"]).all()


def test_short_texts_have_fingerprints_of_their_own():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghij ", k=size)) for size in range(1, 400) for _ in range(2)]
    hashes = {text: kept_hashes(text) for text in texts}
    assert len({to_string(h) for h in hashes.values()}) == len(hashes)
    for text, other in zip(texts[60::2], texts[61::2], strict=True):
        assert containment(hashes[text], hashes[other]) < 0.1
        assert containment(hashes[text], kept_hashes(text[: -len(text) // 6] + other[: len(text) // 6])) > 0.3
    for a, b in zip(texts, texts[5:], strict=False):
        both = merged([to_string(hashes[a]), to_string(hashes[b])])
        union = sorted(set(hashes[a]) | set(hashes[b]))
        assert from_string(both).tolist() == [h for i, h in enumerate(union) if i < fp.FEWEST or h < 2**48 // fp.KEPT_ONE_IN]
