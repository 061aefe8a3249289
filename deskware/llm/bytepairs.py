"""Byte-level BPE encoding of texts of any length in overlapping chunks, and decoding.

A split pattern cuts a text into pieces, and each piece is encoded by merging
its bytes in order of rank.  Where a piece ends depends only on the text from
its start on, so two readings of one text that share a boundary agree on all
boundaries after it.  Long texts use that: they are cut into chunks that
overlap, every chunk is split at the same time in its own task, and
neighbouring chunks are stitched at the first boundary that both found in
their overlap.  The stretches between the stitches are then encoded in
parallel too.  Short texts are a single chunk and stay in their task.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from deskware.llm.tables import prepare_workers, stored

# How the texts behind these vocabularies were split: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters by which the pattern looks beyond the end of a piece, at most.
LOOKAHEAD = 4
# Characters of a chunk and of its overlap with the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
# Pieces up to this many characters are remembered, and so many of them.
SHORT, REMEMBERED = 24, 1 << 18
# Rows encoded before they are passed on, which bounds what a task holds.
SLICE_ROWS = 500


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file (base64, space, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class BytePairEncoder:
    """Encodes text by merge ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self.short = lru_cache(REMEMBERED)(self._packed)

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one piece: the neighbours of lowest rank merge first, leftmost on ties."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ranks, size = self.ranks, len(piece)
        # Each part is known by its start; ``after`` has where it ends, ``before`` where the one before it starts.
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(size - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = after[start]
            # A pair is out of date when one of its parts has merged with another since.
            if not middle or middle >= size or after[middle] != end:
                continue
            after[start], after[middle] = end, 0
            if end < size:
                before[end] = start
                joint = ranks.get(piece[start:after[end]])
                if joint is not None:
                    heapq.heappush(pairs, (joint, start, after[end]))
            left = before[start]
            if left >= 0:
                joint = ranks.get(piece[left:end])
                if joint is not None:
                    heapq.heappush(pairs, (joint, left, end))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def _packed(self, piece: str) -> bytes:
        ids = self.merged(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        return b"".join([self.short(p) if len(p) <= SHORT else self._packed(p) for p in self.pattern.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def boundaries(self, chunk: str, last: bool) -> list[int]:
        """Where pieces end; without those at the chunk's end, which the text after it could change."""
        limit = len(chunk) if last else len(chunk) - LOOKAHEAD
        return [end for end in (m.end() for m in self.pattern.finditer(chunk)) if end <= limit]

    def forget(self) -> None:
        """Free what was remembered; workers live on and serve other jobs."""
        self.short.cache_clear()


@lru_cache(2)
def _encoder(digest: str, content: bytes, pattern: str) -> BytePairEncoder:
    return BytePairEncoder(read_ranks(content), pattern)


def _with_ids(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``texts`` with ``ids`` and ``decoded`` in place of the column ``_text``."""
    own = [c for c in texts.columns if c != "_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                ids = [encoder.encode(t or "") for t in rows.column("_text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in own), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                    names=[*own, "ids", "decoded"])
        encoder.forget()

    schema = StructType([*(texts.schema[c] for c in own), StructField("ids", BinaryType()),
                         StructField("decoded", BinaryType())])
    return texts.mapInArrow(run, schema)


def stitches(chunks: DataFrame, vocabulary: Broadcast, chunk: int, overlap: int) -> DataFrame:
    """Per text (``_row``) the places where its chunks are stitched, ``starts``, from 0 on.

    ``chunks`` has _row, part (numbered from 0), last and _text.  Each chunk is
    split alone, and its boundaries inside the overlaps are compared with its
    neighbour's.  When two chunks share none, as within one huge piece, the
    text stays whole from there on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*vocabulary.value)
        for batch in batches:
            for row, part, last, text in zip(*(batch.column(c).to_pylist() for c in ("_row", "part", "last", "_text"))):
                ends = np.array([0, *encoder.boundaries(text, last)], dtype=np.int64)
                found = ends[ends <= overlap], ends[ends >= chunk]
                yield pa.RecordBatch.from_pydict({
                    "_row": pa.array([row], pa.int64()), "part": pa.array([part], pa.int64()),
                    **{name: pa.array([(e + part * chunk).tolist()], pa.list_(pa.int64()))
                       for name, e in zip(("head", "tail"), found)}})

    split = chunks.mapInArrow(run, "_row long, part long, head array<long>, tail array<long>")
    order = Window.partitionBy("_row").orderBy("part")
    shared = F.array_min(F.array_intersect(F.lag("tail").over(order), F.col("head")))
    cuts = split.select("_row", "part", F.when(F.col("part") == 0, F.lit(0)).otherwise(shared).alias("cut"))
    sure = F.min(F.col("cut").isNotNull()).over(order)
    return cuts.select("_row", F.when(sure, F.col("cut")).alias("cut")).groupBy("_row").agg(
        F.sort_array(F.collect_list("cut")).alias("starts"))


def _long_texts(texts: DataFrame, vocabulary: Broadcast, chunk: int, overlap: int) -> DataFrame:
    """As ``_with_ids``, each text spread over many tasks."""
    own = [c for c in texts.columns if c != "_text"]
    # Written once, so that a text keeps its number when a task runs again.
    whole = stored(texts.withColumn("_row", F.monotonically_increasing_id()), "long-texts")
    size = F.length("_text")
    parts = F.greatest(F.lit(1), F.ceil((size - overlap) / chunk)).cast("long")
    chunks = whole.select("_row", "_text", parts.alias("parts"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")).select(
        "_row", "part", (F.col("part") == F.col("parts") - 1).alias("last"),
        F.col("_text").substr((F.col("part") * chunk + 1).cast("int"), F.lit(chunk + overlap)).alias("_text"))
    starts = stitches(chunks.repartition("_row", "part"), vocabulary, chunk, overlap)

    ends = F.concat(F.slice("starts", 2, F.greatest(F.size("starts") - 1, F.lit(0))), F.array(size.cast("long")))
    stretches = whole.join(starts, "_row").select("_row", "_text", F.explode(F.arrays_zip("starts", ends.alias("ends"))).alias("at")).select(
        "_row", F.col("at.starts").alias("start"),
        F.col("_text").substr((F.col("at.starts") + 1).cast("int"), (F.col("at.ends") - F.col("at.starts")).cast("int")).alias("_text"))
    pieces = _with_ids(stretches.repartition("_row", "start"), vocabulary).groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("start", "ids", "decoded"))).alias("p"))

    def joined(name: str):
        return F.unhex(F.array_join(F.transform("p", lambda x: F.hex(x[name])), "")).alias(name)

    return whole.select("_row", *(F.col(f"`{c}`") for c in own)).join(
        pieces.select("_row", joined("ids"), joined("decoded")), "_row").drop("_row")


def encoded(docs: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None,
            pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``ids`` (packed 32-bit integers) and ``decoded``, the bytes they decode to.

    Whole texts are encoded, special tokens' strings as plain text; a NULL
    text counts as empty and has no ids.  ``keep`` names the columns to carry
    along, all by default; columns named ``ids`` and ``decoded`` give way to
    the results.  Texts of more than ``chunk`` plus ``overlap`` characters are
    split in chunks.  The rank file is read once by the caller and sent to the
    workers.
    """
    prepare_workers(docs.sparkSession)
    with open(rank_file, "rb") as file:
        content = file.read()
    vocabulary = docs.sparkSession.sparkContext.broadcast((hashlib.sha256(content).hexdigest(), content, pattern))
    own = [c for c in (docs.columns if keep is None else keep) if c not in ("ids", "decoded")]
    texts = docs.select(*(F.col(f"`{c}`") for c in own), F.col(text).alias("_text"))
    long = F.coalesce(F.length("_text") > chunk + overlap, F.lit(False))
    return _with_ids(texts.where(~long), vocabulary).unionByName(
        _long_texts(texts.where(long), vocabulary, chunk, overlap))
