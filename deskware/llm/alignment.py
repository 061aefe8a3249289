"""Alignment of two tokenizers' tokens of the same texts, through the bytes that they share.

Each tokenization is an incidence matrix: a row for each token, with the
places of its bytes.  The product of one matrix with the transpose of the
other links every two tokens whose bytes overlap.  Where tokens of both sides
end at the same byte a group ends, and the product of the tokens' group
incidence matrices links all tokens of a group.  The matrices are held as
compressed sparse rows, and products are formed row by row: a row of the
result adds up those rows of the right matrix that the left row names.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskware.llm.tables import prepare_workers, stored

# How the byte-level tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text aligned at once, which bounds a task's memory; a longer text is aligned alone.
BLOCK = 1 << 20
# Pairs of ids up to which their counts are sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def row_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Rows(starts, self.row_of_entries()[order], len(self.starts) - 1)


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of the product, in order of rows."""
    first, sizes = right.starts[left.columns], np.diff(right.starts)[left.columns]
    before = np.cumsum(sizes) - sizes
    entries = np.repeat(first - before, sizes) + np.arange(int(sizes.sum()))
    keys = np.repeat(left.row_of_entries(), sizes) * right.width + right.columns[entries]
    keys.sort(kind="stable")
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[new] // max(1, right.width), keys[new] % max(1, right.width), np.diff(new, append=len(keys))


def byte_incidence(ends: np.ndarray) -> Rows:
    """Tokens by bytes, from the byte at which each token ends."""
    size = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate([[0], ends]).astype(np.int64), np.arange(size), size)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens that share bytes: numbers of both tokens, and how many bytes they share."""
    return product(byte_incidence(a_ends), byte_incidence(b_ends).transposed())


def group_incidence(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[Rows, Rows]:
    """Tokens by groups for both sides; a group ends where tokens of both sides do.

    Ends ascend, so marking them byte by byte finds the shared ones without sorting or hashing.
    """
    sides = a_ends, b_ends
    ending = np.zeros(max(int(e[-1]) + 1 if len(e) else 0 for e in sides), dtype=np.int8)
    for ends in sides:
        ending[ends] += 1
    shared = [ending[e] == 2 for e in sides]
    return tuple(Rows(np.arange(len(s) + 1), np.cumsum(s) - s, int(s.sum())) for s in shared)


def group_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between tokens of one group.  A group without inner boundaries has as many as the product of its sides."""
    a, b = group_incidence(a_ends, b_ends)
    return product(a, b.transposed())


LINKS = {"bytes": overlaps, "groups": group_links}


def byte_level_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary in JSON, whose ids must follow the order of its merges.

    Such files write each byte as a printable character: itself where it is
    one, else the next character from number 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = json.loads(content)
    special = {t["content"] for t in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in tokenizer["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary don't follow the order of its merges")
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


class Aligner:
    """Two tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        ranks = byte_level_ranks(byte_level)
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.bytes = a_bytes, b_bytes
        self.sizes = tuple(np.array([len(t) for t in side]) for side in self.bytes)
        # Ids as text, followed by what separates them: within a side, and at its end.
        self.texts = tuple(tuple(np.array([f"{i}{mark}" for i in range(len(side))], dtype=object) for mark in marks)
                           for side, marks in zip(self.bytes, (",|", ",;")))

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides; none where the texts are empty or either side's bytes are not a space and the text."""
        none = np.empty(0, dtype=np.int64)
        out = []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts])):
            whole = f" {text}" if text else ""
            content = whole.encode()
            a = self.a.encode_to_numpy(whole, disallowed_special=()).astype(np.int64) if text else none
            # Side A's tokens are bytes of the text in their order, so their number tells whether any is missing.
            same = self.sizes[0][a].sum() == len(content) and b"".join(map(self.bytes[1].__getitem__, b)) == content
            out.append((a, np.array(b, dtype=np.int64)) if same else (none, none))
        return out

    def rows(self, texts: list[str | None], links: str) -> dict[str, pa.Array]:
        """Results for some texts, aligned at once as one long text: groups end where texts do."""
        tokens = self.tokens(texts)
        ids = [np.concatenate([t[side] for t in tokens]) for side in (0, 1)]
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids)]
        # Number of tokens before each text, and after the last.
        before = [np.cumsum([0, *(len(t[side]) for t in tokens)]) for side in (0, 1)]
        groups = group_incidence(*ends)
        group_of = [g.columns for g in groups]
        first_group = np.concatenate([group_of[0], [groups[0].width]])[before[0]]

        a, b, _ = LINKS[links](*ends)
        text_of = np.repeat(np.arange(len(texts)), np.diff(before[0]))[a]
        pairs, times = np.unique((text_of * len(self.bytes[0]) + ids[0][a]) * len(self.bytes[1]) + ids[1][b], return_counts=True)
        pairs, b_ids = np.divmod(pairs, len(self.bytes[1]))
        pair_text, a_ids = np.divmod(pairs, len(self.bytes[0]))
        fields = [pa.array(x.astype(t)) for x, t in ((a_ids, np.int32), (b_ids, np.int32), (times, np.int64))]
        starts = pa.array(np.searchsorted(pair_text, np.arange(len(texts) + 1)).astype(np.int32))

        # In the text form a group's tokens of side A stand before those of side B.
        upto = [np.cumsum(np.bincount(g, minlength=groups[0].width)) for g in group_of]
        places = (np.arange(len(ids[0])) + np.concatenate([[0], upto[1]])[group_of[0]],
                  np.arange(len(ids[1])) + upto[0][group_of[1]])
        written = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
        for place, i, group, (inner, last) in zip(places, ids, group_of, self.texts):
            written[place] = np.where(np.diff(group, append=-1) != 0, last[i], inner[i])
        cuts = before[0] + before[1]
        return {"n_a": pa.array(np.diff(before[0])), "n_b": pa.array(np.diff(before[1])), "n_groups": pa.array(np.diff(first_group)),
                "n_links": pa.array(np.bincount(text_of, minlength=len(texts))),
                "groups": pa.array(["".join(written[s:e].tolist())[:-1] for s, e in zip(cuts, cuts[1:])]),
                "links": pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(fields, ["a", "b", "n"]))}


RESULT = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
          "links array<struct<a: int, b: int, n: bigint>>")


@lru_cache(2)
def _aligner(digest: str, byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def aligned(docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text", keep: list[str] | None = None,
            links: str = "bytes") -> DataFrame:
    """The tokens of each whole text on side A (byte-level BPE) and side B (SentencePiece), and how they align.

    Both sides encode the text with a space before it; strings of special
    tokens are plain text.  Columns besides those of ``keep`` (all by default;
    of equal names the result's wins): ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``, counts; ``groups``, the ids of each group as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, each linked pair of ids with its
    number of links in the text.  ``links="groups"`` links all tokens of a
    group instead of those that share bytes.  A text that is NULL, empty or
    not restored exactly by both sides has no tokens.
    """
    prepare_workers(docs.sparkSession)
    files = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            files.append(file.read())
    vocabularies = docs.sparkSession.sparkContext.broadcast((hashlib.sha256(b"".join(files)).hexdigest(), *files))
    schema = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (docs.columns if keep is None else keep)
              if c not in {r.split(" ")[0] for r in RESULT.split(", ")}]
    own = [c.split("`")[1] for c in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*vocabularies.value)
        for batch in batches:
            texts = batch.column("_text").to_pylist()
            for block in _blocks(texts):
                result = aligner.rows(texts[block], links)
                carried = batch.slice(block.start, block.stop - block.start)
                yield pa.RecordBatch.from_pydict({c: carried.column(c) for c in own} | result)

    return docs.select(*(F.col(f"`{c}`") for c in own), F.col(text).alias("_text")).mapInArrow(run, ", ".join([*schema, RESULT]))


def scored(rows: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned`` rows with ``n_best`` and ``count_sum`` in place of ``links``.

    The count of an id pair is its number of links in all texts.  ``n_best``
    counts a text's links whose pair has the highest count of its B id, ties
    included; ``count_sum`` adds up the counts over the text's links.
    """
    kept = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(kept.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")), "pair-counts")
    # One row for each id of side B at most.
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = counts.join(F.broadcast(highest), "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    if counts.count() <= broadcast_pairs:
        pairs = F.broadcast(pairs)
    sums = kept.select("_row", F.inline("links")).join(pairs, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return kept.drop("links", "n_best", "count_sum").join(sums, "_row", "left").fillna(0, ["n_best", "count_sum"]).drop("_row")
