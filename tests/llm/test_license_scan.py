import random

from ticketlens.llm.license_scan import NOTICES, align, scan_licenses

SCHEMA = "doc_id long, text string, license string"


def test_finds_exact_and_changed_notices_with_their_spans(spark):
    rng = random.Random(3)

    def noise(n):
        return " ".join(rng.choices(["the", "license", "under", "wört", "of", "version", "日本", "copy"], k=n))

    rows, want = [], set()
    for i, (name, notice) in enumerate(NOTICES.items()):
        words = notice.split()
        if len(words) > 20:  # one word changed, one missing, one added
            words[5], words[12:13] = "changed", []
            words.insert(17, "added")
        before = noise(40) + "\n*** "
        text = before + " ".join(words).upper() + " ### " + noise(30)
        rows.append((i, text, "x"))
        want.add((i, name, len(before)))
    rows += [(100, None, "x"), (101, "", "x"), (102, noise(5000), "x"), (None, "Released under the MIT License.", "x"),
             (103, ("Released under the MIT License. " + noise(30) + " ") * 50, "x")]
    out = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    found = {(r.doc_id, r.license, r.span_start): r for r in out}
    assert want <= set(found)
    texts = {r[0]: r[1] for r in rows}
    for r in out:
        assert 0.8 <= r.coverage <= 1
        part = texts[r.doc_id][r.span_start:r.span_end].lower()
        assert part.split()[0] == NOTICES[r.license].lower().split()[0] and not part.endswith((" ", "."))
    assert sum(r.doc_id == 103 for r in out) == 50 and sum(r.doc_id is None for r in out) == 1
    assert not {100, 101, 102} & {r.doc_id for r in out}
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []


def test_alignment_equals_direct_matching():
    notice = list(range(30))
    assert align(notice, [99] * 20 + notice + [98] * 9, 20) == (30, 20, 49)
    assert align(notice, notice[:10] + [77, 77] + notice[10:], 0) == (30, 0, 31)
    assert align(notice, notice[:10] + notice[13:], 0) == (27, 0, 26)
    assert align(notice, [1000] * 30, 0)[0] == 0


def test_adjacent_copies_and_the_best_of_similar_notices(spark):
    short, header = "Released under the MIT License.", NOTICES["GPL-2.0 header"]
    rows = [(1, "\n".join([short] * 50), "x"), (2, f"/* {header} */", "x"), (3, " ".join([header] * 7), "x"),
            (4, NOTICES["BSD-3-Clause text"], "x"), (5, NOTICES["LGPL-2.1 header"] + " " + NOTICES["AGPL-3.0 header"], "x")]
    found = {}
    for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id", "span_start").collect():
        found.setdefault(r.doc_id, []).append((r.license, r.span_start))
    assert found[1] == [("MIT", i * (len(short) + 1)) for i in range(50)]
    assert found[2] == [("GPL-2.0 header", 3)] and [name for name, _ in found[3]] == ["GPL-2.0 header"] * 7
    assert ("BSD-3-Clause text", 0) in found[4] and [name for name, _ in found[5]] == ["LGPL-2.1 header", "AGPL-3.0 header"]


def full_alignment(notice, words):
    """Score and matches of the best local alignment without a band."""
    table, best = {}, (0, 0)
    for i, a in enumerate(notice):
        for j, b in enumerate(words):
            score, matches = table.get((i - 1, j - 1), (0, 0))
            here = (score + 2, matches + 1) if a == b else (score - 1, matches)
            for other in (table.get((i - 1, j), (0, 0)), table.get((i, j - 1), (0, 0))):
                here = max(here, (other[0] - 1, other[1]))
            table[i, j] = here if here[0] > 0 else (0, 0)
            best = max(best, table[i, j])
    return best


def test_banded_alignment_equals_a_full_one():
    rng = random.Random(6)
    for _ in range(60):
        notice = [rng.randrange(12) for _ in range(25)]
        changed = list(notice)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(changed))
            changed[at : at + rng.randrange(2)] = [rng.randrange(12)] * rng.randrange(2)
        text = [100] * 12 + changed + [101] * 12
        assert align(notice, text, 12)[0] == full_alignment(notice, text)[1]
