import os
import random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from ticketlens.llm import tokens
from ticketlens.llm.packing import WINDOW, Packer, pack

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def reference_ids():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def padding(fills):
    return sum(WINDOW - n for n in fills if n & (n - 1))


def check(pieces, docs):
    """Every id in one piece, no gaps in any sequence, digests right; returns the fill of each sequence."""
    by_doc, by_sequence = {}, {}
    for doc_id, start, length, crc, doc_tokens, sequence, offset in pieces:
        assert length > 0 and doc_tokens == len(docs[doc_id])
        assert crc == crc32(np.array(docs[doc_id][start:start + length], "<u4").tobytes())
        by_doc.setdefault(doc_id, []).append((start, length))
        by_sequence.setdefault(sequence, []).append((offset, length))
    for parts, most in [*((p, len(docs[i])) for i, p in by_doc.items()), *((p, WINDOW) for p in by_sequence.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at <= most
    assert {i: sum(n for _, n in p) for i, p in by_doc.items()} == {i: len(d) for i, d in docs.items()}
    return [sum(n for _, n in p) for p in by_sequence.values()]


def test_packer_leaves_no_padding():
    rng = random.Random(2)
    for count in (0, 1, 5, 900):
        docs = {i: np.array(rng.choices(range(50_000), k=int(rng.lognormvariate(5.5, 1.3)) + 1), "<u4") for i in range(count)}
        packer = Packer()
        for i, ids in docs.items():
            packer.add(i, ids)
        packer.finish()
        assert padding(check(packer.pieces, docs)) == 0


def test_least_squares_choice_keeps_levels_spread():
    packer = Packer()
    for i in range(3):
        packer.add(i, np.zeros(400, "<u4"))
    packer.add(9, np.zeros(5000, "<u4"))
    placed = {p[0]: (p[5], p[6]) for p in packer.pieces if p[0] < 9}
    assert placed[1] == (placed[0][0], 400)  # a second window at level 400 would square to more


def test_whole_texts_with_nulls_repeats_and_long_documents(spark, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK", 3000)
    rng, ids = random.Random(4), reference_ids()
    texts = [None, "", " ", "same", "same", "<|endoftext|>", "it's  é.  b\n\n x" * 9, "日本語" * 3000, "word, " * 4000]
    texts += [" ".join(rng.choices(["The", "thé", "of.", "12ab", "$x$", "\t"], k=rng.randrange(900))) for _ in range(40)]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    fills = check([tuple(r) for r in pack(df.repartition(2), RANKS).collect()], {i: ids(t) for i, t in enumerate(texts)})
    assert padding(fills) == 0
    assert pack(df.limit(0), RANKS).collect() == []
    assert [r.doc_id for r in pack(spark.createDataFrame([(None, "a")], "doc_id long, text string"), RANKS).collect()] == [None]
