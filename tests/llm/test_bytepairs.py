"""Byte-level BPE against the library that defines it, with chunks small enough to stitch."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from deskware.llm import bytepairs


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks(rank_file) -> dict[bytes, int]:
    with open(rank_file, "rb") as file:
        return bytepairs.read_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=bytepairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts(count: int, longest: int) -> list[str]:
    rng = random.Random(7)
    parts = ["a", "E", "the", "ing", " ", "  ", "\n", "\t", "\r\n", "'", "'re", "'s", "é", "中文", "😀", "<|endoftext|>", "0", "42",
             "***", "\x00", "\x1c", "\x85", " ", " ", "-", "ﬁ", "ل", "अ", "é"]
    return ["".join(rng.choices(parts, k=rng.randint(1, longest))) for _ in range(count)]


def test_ids_equal_the_library(ranks, library):
    encoder = bytepairs.BytePairEncoder(ranks)
    every_character = "".join(f" a{chr(c)}{chr(c)} " for c in range(0x3000) if not 0xD800 <= c < 0xE000)
    for text in ["", " ", "a" * 20000, "=" * 9999, every_character, *_texts(2000, 60)]:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_long_texts_are_stitched(spark, rank_file, library):
    # A run without any boundary is longer than the overlap; the text stays whole after it.
    made = [None, "", "short", "word " * 40, "x" * 700 + " and then some more words" * 20, " " * 500 + "end", *_texts(60, 200)]
    docs = spark.createDataFrame([(i // 2, t, "mine", i) for i, t in enumerate(made)],
                                 "doc_id long, text string, ids string, place int")
    got = bytepairs.encoded(docs, rank_file, chunk=64, overlap=16)
    assert got.columns == ["doc_id", "text", "place", "ids", "decoded"]
    rows = {r.place: r for r in got.collect()}
    assert len(rows) == len(made)
    for place, text in enumerate(made):
        assert np.frombuffer(rows[place].ids, "<u4").tolist() == library.encode_ordinary(text or ""), place
        assert bytes(rows[place].decoded) == (text or "").encode()
    assert bytepairs.encoded(docs.limit(0), rank_file).count() == 0


def test_chunks_are_stitched_where_both_agree(spark, rank_file):
    text = "one two three four five six seven eight nine ten eleven twelve"
    chunks = spark.createDataFrame([(5, k, k == 2, text[k * 20:k * 20 + 30]) for k in range(3)],
                                   "_row long, part long, last boolean, _text string")
    with open(rank_file, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(("test", file.read(), bytepairs.PATTERN))
    starts = bytepairs.stitches(chunks, vocabulary, 20, 10).first().starts
    assert starts == [0, 23, 44] and all(text[s] == " " for s in starts[1:])
