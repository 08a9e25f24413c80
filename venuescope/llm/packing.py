"""Packing of tokenized documents into training sequences of several lengths.

Documents are routed to context-size tiers by length; one longer than the
longest window first fills windows of its own.  Each tier packs its own
windows, longest documents first.  The gap that a document leaves is filled
with the longest pieces of its own and the shorter tiers that fit, and closed
by cutting a piece.  So windows are full at a power of two and need no
padding.  What is left at the end of a task goes into ever shorter windows.

A task packs what it reads, in bounded blocks, and nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm.tokens import WordEncoder, default_tokenizer
from venuescope.llm.words import blocks

#: Window lengths, longest first; each is half of the one before.
TIERS = (2048, 1024, 512, 256)
END_OF_TEXT = 1
#: Tokens of a step group: so many windows of one length are trained together.
GROUP_TOKENS = 1 << 17

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, window long, step_group long, ids binary"

#: A piece: length, serial number, document id, start, tokens of the document, ids.
Piece = tuple[int, int, int | None, int, int, np.ndarray]


def packed_sequences(docs: DataFrame, tokenizer: str | None = None, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's.  ``ids`` are the piece's token ids as little-endian unsigned
    32-bit numbers.  ``window`` is the sequence's length, and ``step_group``
    numbers groups of equally long sequences with about equally many tokens.
    A document is its text's ids and ``END_OF_TEXT``; a null text has only that.
    ``tokenizer`` is the path of a tokenizer file on the driver.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(lambda batches: _pack(batches, shared.value, tiers), _SCHEMA)


def piece_digests(docs: DataFrame) -> DataFrame:
    """The pieces of ``packed_sequences`` with a checksum in place of their ids."""
    pieces = packed_sequences(docs)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group")


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_json: str, tiers: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    encoder, packer = WordEncoder(tokenizer_json), Packer(tiers, TaskContext.get().partitionId())
    for batch in batches:
        for at, to, text in blocks(batch["text"]):
            ids, edges = encoder.encode(text)
            for doc_id, a, b in zip(batch["doc_id"].slice(at, to - at).to_pylist(), edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                packer.add(doc_id, np.append(ids[a:b], np.uint32(END_OF_TEXT)))
            packer.pack()
            yield packer.batch()
    packer.pack(last=True)
    yield packer.batch()


class Packer:
    """Packs the documents of one task."""

    def __init__(self, tiers: tuple[int, ...], task: int):
        self.tiers, self.task = tiers, task
        self.pool: list[Piece] = []  # by length
        self.held = self.pieces = self.sequences = 0
        self.groups: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest, at = self.tiers[0], 0
        while len(ids) - at >= longest:
            self._close([self._piece(doc_id, at, len(ids), ids[at : at + longest])])
            at += longest
        if at < len(ids):
            self._put(self._piece(doc_id, at, len(ids), ids[at:]))

    def pack(self, last: bool = False) -> None:
        """Fill windows while the pieces at hand fill one; the last call packs
        the rest into shorter windows, down to one token."""
        while self.pool and (last or self.held >= self.tiers[0]):
            longest = self.pool[-1][0]
            window = min(t for t in self.tiers if t >= longest)
            if self.held < window:
                window = 1 << (self.held.bit_length() - 1)
            self._fill(window)

    def _fill(self, window: int) -> None:
        sequence, gap = [], window
        while gap:
            fits = bisect_right(self.pool, gap, key=lambda piece: piece[0]) - 1
            piece = self.pool.pop(max(fits, 0))
            self.held -= piece[0]
            if piece[0] > gap:
                length, _, doc_id, start, total, ids = piece
                self._put(self._piece(doc_id, start + gap, total, ids[gap:]))
                piece = self._piece(doc_id, start, total, ids[:gap])
            sequence.append(piece)
            gap -= piece[0]
        self._close(sequence)

    def _piece(self, doc_id: int | None, start: int, total: int, ids: np.ndarray) -> Piece:
        self.pieces += 1
        return len(ids), self.pieces, doc_id, start, total, ids

    def _put(self, piece: Piece) -> None:
        insort(self.pool, piece, key=lambda piece: piece[:2])
        self.held += piece[0]

    def _close(self, sequence: list[Piece]) -> None:
        window = sum(piece[0] for piece in sequence)
        group, tokens = self.groups.get(window, (len(self.groups), 0))
        if tokens >= GROUP_TOKENS:  # the next group of this length
            group, tokens = group + (1 << 12), 0
        self.groups[window] = (group, tokens + window)
        offset, base = 0, self.task << 32
        for length, _, doc_id, start, total, ids in sequence:
            self.rows.append((doc_id, start, length, total, base + self.sequences, offset, window, base + group, ids.tobytes()))
            offset += length
        self.sequences += 1

    def batch(self) -> pa.RecordBatch:
        """The rows since the last call."""
        names = [field.split()[0] for field in _SCHEMA.split(", ")]
        columns = list(zip(*self.rows, strict=True)) or [()] * len(names)
        self.rows = []
        return pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for c, n in zip(columns, names, strict=True)], names)
