"""Token alignment against the libraries and a loop over all token pairs."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from deskware.llm import alignment


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def _spans(sizes: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def _expected(texts: list[str | None], files) -> list[dict]:
    """Tokens, groups and links by definition."""
    a_side, b_side = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    rows = []
    for text in texts:
        ids_a, ids_b, spans_a, spans_b = [], [], [], []
        if text:
            ids_b = b_side.encode(text)
            sizes = [1 if b_side.is_byte(i) else len(b_side.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
            restored = b"".join(bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                                else b_side.id_to_piece(i).replace("▁", " ").encode() for i in ids_b)
            if restored == f" {text}".encode():
                encoding = a_side.encode(f" {text}", add_special_tokens=False)
                # Every character of a byte-level token stands for one byte.
                ids_a, spans_a, spans_b = encoding.ids, _spans([len(t) for t in encoding.tokens]), _spans(sizes)
            else:
                ids_b = []
        shared = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = [[[str(i) for i, (_, e) in zip(ids, spans) if low < e <= high] for ids, spans in ((ids_a, spans_a), (ids_b, spans_b))]
                  for low, high in zip([0, *shared], shared)]
        links = Counter((i, j) for i, (s, e) in zip(ids_a, spans_a) for j, (t, f) in zip(ids_b, spans_b) if s < f and t < e)
        rows.append({"n_a": len(ids_a), "n_b": len(ids_b), "n_groups": len(groups), "links": links,
                     "groups": ";".join("|".join(",".join(side) for side in g) for g in groups)})
    return rows


def _texts() -> list[str | None]:
    rng = random.Random(4)
    parts = ["a", "The", "ing", " ", "  ", "\n", "é", "中文", "😀", "<|endoftext|>", "</s>", "<0x0A>", "0", "***", "\x00", "'re", "un", "likely"]
    return [None, "", " ", "▁ not restored", "=" * 300, "It is so.", "It is so.",
            *("".join(rng.choices(parts, k=rng.randint(1, 50))) for _ in range(60))]


@pytest.mark.parametrize("broadcast_pairs", [0, 10 ** 6])
def test_alignment_follows_the_definition(spark, files, broadcast_pairs):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    rows = alignment.aligned(docs, *files)
    got = {r.doc_id: r for r in rows.collect()}
    expected = _expected(texts, files)
    for i, want in enumerate(expected):
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].groups) == (want["n_a"], want["n_b"], want["n_groups"], want["groups"])
        assert {(x.a, x.b): x.n for x in got[i].links} == want["links"] and got[i].n_links == sum(want["links"].values())

    counts = sum((w["links"] for w in expected), Counter())
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for r in alignment.scored(rows, broadcast_pairs).collect():
        own = expected[r.doc_id]["links"]
        assert r.n_best == sum(n for (a, b), n in own.items() if counts[a, b] == highest[b])
        assert r.count_sum == sum(n * counts[pair] for pair, n in own.items())
    assert alignment.scored(alignment.aligned(docs.limit(0), *files)).count() == 0


def test_products_link_tokens_of_a_group():
    # Bytes: side A ends at 2, 3, 7, 9, side B at 3, 5, 9.
    a, b = np.array([2, 3, 7, 9]), np.array([3, 5, 9])
    assert list(zip(*map(np.ndarray.tolist, alignment.overlaps(a, b)))) == [(0, 0, 2), (1, 0, 1), (2, 1, 2), (2, 2, 2), (3, 2, 2)]
    assert list(zip(*map(np.ndarray.tolist, alignment.group_links(a, b)))) == [
        (0, 0, 1), (1, 0, 1), (2, 1, 1), (2, 2, 1), (3, 1, 1), (3, 2, 1)]


def test_a_text_longer_than_a_block_is_whole(files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 10)
    assert list(alignment._blocks(["a" * 25, None, "b" * 4, "c" * 6, "d"])) == [slice(0, 1), slice(1, 4), slice(4, 5)]


def test_shared_ends_are_marked_not_hashed(monkeypatch):
    """Finding them by hashing all ends took a quarter of the time."""
    monkeypatch.setattr(np, "intersect1d", None)
    groups = alignment.group_incidence(np.array([2, 5, 6, 9]), np.array([1, 5, 9]))
    assert [(g.columns.tolist(), g.width) for g in groups] == [([0, 0, 1, 1], 2), ([0, 0, 1], 2)]
    empty = np.empty(0, dtype=np.int64)
    assert [g.width for g in alignment.group_incidence(empty, empty)] == [0, 0]
