"""SentencePiece encoding by backtracking, and decoding.

A merge-type vocabulary is defined by repeated merging: of all neighbouring
pieces, join the pair whose union scores best, leftmost first.  A sequence of
pieces is the result of that exactly when every two neighbours, merged anew
from their characters, come out as those two pieces.  So the encoder takes
the longest piece at each place, checks it against the piece before it, tries
shorter ones when they don't fit, and steps back when none does.  Places from
which no continuation was found are marked and never entered again, which keeps the work in proportion to the text, however long a run
without spaces is.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from deskware.llm.tables import prepare_workers

SPACE = "▁"
# A stretch of text no piece reaches across: spaces, then everything up to the next space.
STRETCH = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Encoded stretches and checked pairs remembered by each worker, and the longest stretch worth it.
REMEMBERED, SHORT = 1 << 18, 24
# Rows encoded before they are passed on, which bounds what a task holds.
SLICE_ROWS = 500


class PieceEncoder:
    """Encodes text with a merge-type SentencePiece model; ``model`` is the content of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        ids = range(lib.get_piece_size())
        special = [i for i in ids if lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)]
        skipped = set(special)
        self.ids = {lib.id_to_piece(i): i for i in ids if i not in skipped}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if self.bytes[0] == lib.unk_id():
            raise ValueError("the model has no byte pieces, which this encoder needs for unknown characters")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that reach across a space")
        if max(map(len, self.ids), default=0) > 63:
            raise ValueError("the model has pieces of more than 63 characters")
        # Pieces that merging never produces can't be part of an encoding.  The others have the two parts of their last merge.
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in self.ids:
            if len(piece) > 1 and (last := self._last_merge(piece)):
                self.halves[piece] = last
        # By the first three characters, or two if there are no more or no piece goes on so, the lengths of pieces, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.halves:
            lengths.setdefault(piece[:3], {1}).add(len(piece))
        for start, found in lengths.items():
            if len(start) == 3 and start[:2] in self.halves:
                found.add(2)
        self.lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}
        # The few pieces whose merges don't follow each other in the order of their scores.
        self.disordered: set[str] = set()
        for piece in sorted(self.halves, key=len):
            parts = self.halves[piece]
            if not self.disordered.isdisjoint(parts) or self.scores[piece] >= min(map(self._worth, parts)):
                self.disordered.add(piece)
        self.fits = lru_cache(REMEMBERED // 4)(self._fits)
        self.stretch = lru_cache(REMEMBERED)(self._stretch)

    def _worth(self, piece: str) -> float:
        """The score at which a piece is merged; a single character is there from the start."""
        return self.scores[piece] if len(piece) > 1 else np.inf

    def _merges(self, text: str) -> Iterator[list[str]]:
        """The parts of a short text before each merge and after the last: the best pair first, until none is left."""
        parts = list(text)
        while True:
            yield parts
            pairs = [left + right for left, right in zip(parts, parts[1:])]
            found = [(self.scores[pair], -i) for i, pair in enumerate(pairs) if pair in self.scores]
            if not found:
                return
            best = -max(found)[1]
            parts = [*parts[:best], pairs[best], *parts[best + 2:]]

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the definition."""
        *_, parts = self._merges(text)
        return parts

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        *_, before, after = [[], *self._merges(piece)]
        return (before[0], before[1]) if after == [piece] else None

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` anew gives these two pieces.

        Their merges are undone from the last one on.  The parts that then
        meet in the middle would have been joined if that scored better than
        the merge just undone, or as well and further left.
        """
        scores, halves = self.scores, self.halves
        if left in self.disordered or right in self.disordered:
            return self.merged(left + right) == [left, right]
        undone, tie = -np.inf, False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > undone or tie and joined == undone):
                return False
            of_left = scores[left] if left in halves else np.inf
            of_right = scores[right] if right in halves else np.inf
            if of_left == of_right == np.inf:
                return True
            if of_left < of_right:
                undone, tie, left = of_left, False, halves[left][1]
            else:
                undone, tie, right = of_right, True, halves[right][0]

    def split(self, text: str) -> list[str]:
        """Pieces of a text of any length."""
        size, lengths, known, fits = len(text), self.lengths, self.halves, self.fits
        dead = bytearray(size + 1)
        pieces: list[str] = []
        at, below, last = 0, size + 1, None
        while at < size:
            # A single character is always a piece.
            for length in lengths.get(text[at:at + 3]) or lengths.get(text[at:at + 2]) or (1,):
                end = at + length
                if length < below and end <= size and not dead[end]:
                    piece = text[at:end]
                    if (length == 1 or piece in known) and (last is None or fits(last, piece)):
                        pieces.append(piece)
                        at, below, last = end, size + 1, piece
                        break
            else:
                dead[at] = 1
                below = len(pieces.pop())
                at -= below
                last = pieces[-1] if pieces else None
        return pieces

    def _stretch(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text between the begin and end ids, as little-endian unsigned 32-bit integers."""
        prepared = self.library.normalize(text)
        first, last = (struct.pack("<I", i) for i in (self.library.bos_id(), self.library.eos_id()))
        parts = (self.stretch(s) if len(s) <= SHORT else self._stretch(s) for s in STRETCH.findall(prepared))
        return b"".join([first, *parts, last])

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, dtype="<u4").tolist())

    def forget(self) -> None:
        """Free what was remembered; workers live on and serve other jobs."""
        self.fits.cache_clear()
        self.stretch.cache_clear()


@lru_cache(2)
def _encoder(digest: str, model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encoded(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None,
            decode: bool = True) -> DataFrame:
    """``docs`` with ``ids`` (packed 32-bit integers) and ``decoded``, the text they decode to.

    Whole texts are encoded; a NULL text counts as empty and has only the
    begin and end ids.  ``keep`` names the columns to carry along, all by
    default; ``decode=False`` leaves ``decoded`` NULL.  The model file is read
    once by the caller and sent to the workers.
    """
    prepare_workers(docs.sparkSession)
    with open(model_file, "rb") as file:
        content = file.read()
    model = docs.sparkSession.sparkContext.broadcast((hashlib.sha256(content).hexdigest(), content))
    own = [c for c in (docs.columns if keep is None else keep) if c not in ("ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                ids = [encoder.encode(t or "") for t in rows.column("_text").to_pylist()]
                texts = [encoder.decode(i) for i in ids] if decode else [None] * len(ids)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in own), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                    names=[*own, "ids", "decoded"])
        encoder.forget()

    schema = StructType([*(docs.schema[c] for c in own), StructField("ids", BinaryType()),
                         StructField("decoded", StringType())])
    return docs.select(*(F.col(f"`{c}`") for c in own), F.col(text).alias("_text")).mapInArrow(run, schema)
