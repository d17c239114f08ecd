from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken

from lotlens.llm import byte_bpe
from lotlens.llm.byte_bpe import decode_tokens, document_tokens, encode_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_random_texts(spark, rank_path, plain):
    """Made-up strings of letters, signs, white space and endings such as 's."""
    rng = random.Random(5)
    bits = ["'", "'s", "'ll", "'re", "'ve", "l", "e", "s", " ", "  ", "\n", "\t", " ", "　", "é", "ß", "漢字", "𝄞", "x1", "٣", "?!", "Word", " word", "́", "\x1c"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += [None, "", "'", "it's", "'s", "ab'", "a" * 3000, "".join(rng.choices("abcdeé", k=5000)), "x y " * 20_000, "<|endoftext|>", "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = decode_tokens(encode_texts(docs, rank_path), rank_path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert bytes(r["tokens"]) == packed(plain.encode_ordinary(text)), text[:80]
        assert bytes(r["decoded"]) == text.encode()


def test_empty_table(spark, rank_path):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), rank_path).count() == 0


def test_documents(spark, sf001, plain):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_tokens(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = plain.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == hashlib.sha256(packed(ids)).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_each_query_gets_a_bounded_part(rank_path, plain, monkeypatch):
    """Made-up words, in far more bytes than one DuckDB query may get."""
    monkeypatch.setattr(byte_bpe, "CONTRACTED_BYTES", 500)
    monkeypatch.setattr(byte_bpe, "DECODED_TOKENS", 300)
    given = []
    load = byte_bpe.Coder.load
    monkeypatch.setattr(byte_bpe.Coder, "load", lambda self, name, **columns: (given.append((name, len(next(iter(columns.values()))))), load(self, name, **columns))[1])
    texts = [" ".join(f"w{k * 7919 % 10007}x" for k in range(i, i + 90)) for i in range(0, 900, 90)] + ["", "é"]
    raw = [t.encode() for t in texts]
    with open(rank_path, "rb") as file, byte_bpe.Coder(file.read()) as coder:
        tokens = coder.encode(b"".join(raw), np.cumsum([0, *map(len, raw)]))
        assert coder.decode(tokens) == raw and coder.decode([]) == []
        assert tokens == [packed(plain.encode_ordinary(t)) for t in texts]
    lots = [n for name, n in given if name == "start"]
    assert len(lots) > 5 and max(lots) <= 600


def test_character_kinds_take_little_memory():
    """Every worker builds the table, so its parts must not add up."""
    tracemalloc.start()
    kinds = byte_bpe.character_kinds.__wrapped__()
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * kinds.nbytes
    assert [kinds[ord(c)] for c in " 　é漢𝄞٣?\U0010ffff"] == [0, 0, 1, 1, 3, 2, 3, 3]
