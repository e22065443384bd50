import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

from ticketlens.llm import byte_pairs
from ticketlens.llm.byte_pairs import TreeEncoder, encode_texts
from ticketlens.llm.tokens import load_encoding

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

ODD = ["", " ", "a", "it's we'll 'S", "\t\t x  y   \n\n z", "日本語テキスト" * 30, "é" * 90 + "!?" * 70, "<|endoftext|>",
       "a" * 300, "ab" * 200 + "1234567890" * 40, " " * 200 + "x", "don't" * 60, "'''''sss" * 40, "    x" * 30,
       "é" * 100, "x\x1c \x85 y" * 30]


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(Path(RANKS).read_bytes())


@pytest.mark.parametrize("leaf", [4, 16, 64])
def test_tree_equals_direct_encoding(encoding, monkeypatch, leaf):
    monkeypatch.setattr(byte_pairs, "LEAF", leaf)
    monkeypatch.setattr(byte_pairs, "SEAM", 2)
    tree, rng = TreeEncoder(encoding), random.Random(leaf)
    alphabet = "abcdeth  \n'.,!12éß日 st"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    for text in texts:
        ids = tree.encode(text)
        assert ids == encoding.encode_ordinary(text), text
        assert tree.decode(ids) == text.encode()


def test_one_very_long_word_is_reduced_in_parts(encoding):
    rng = random.Random(3)
    for text in ("a" * 30_000, "".join(rng.choices("etaoinsh", k=30_000))):
        assert TreeEncoder(encoding).encode(text) == encoding.encode_ordinary(text)


def test_rows_nulls_and_empty_tables(spark, encoding):
    texts = [*ODD, None, "the same", "the same", "long text. " * 3000]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, ids string"
    out = {r.doc_id: r for r in encode_texts(spark.createDataFrame(rows, schema), RANKS).collect()}
    assert len(out) == len(rows)
    for doc_id, text, _ in rows:
        ids = encoding.encode_ordinary(text or "")
        assert list(out[doc_id].ids) == ids and out[doc_id].n_tokens == len(ids)
        assert out[doc_id].ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert out[doc_id].decoded_sha256 == sha256((text or "").encode()).hexdigest()
    assert encode_texts(spark.createDataFrame([], schema), RANKS, keep_ids=False).collect() == []
