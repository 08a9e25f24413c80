"""Words and word windows of whole Arrow text columns, hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Every function works on a block of documents at
once; no step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multipliers of the polynomial hashes over the bytes of a word and over
#: the words of a window.
BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = 0xD6E8FEB86659FD93

#: Bytes of text that are hashed at once; a longer document is taken alone.
BLOCK_BYTES = 4 << 20


@dataclass
class Words:
    """The words of a block of documents, in order."""

    data: np.ndarray  # the bytes of the block
    offsets: np.ndarray  # where each document begins, and the end of the last
    starts: np.ndarray  # byte range of each word
    ends: np.ndarray
    counts: np.ndarray  # words of each document

    def documents(self) -> np.ndarray:
        """The index of each word's document within the block."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def first_words(self) -> np.ndarray:
        """The index of each document's first word, and the number of words."""
        return np.concatenate([[0], np.cumsum(self.counts)]).astype(np.int64)

    def codes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_codes(self.data.astype(np.uint64) + np.uint64(0x51ED27), self.starts, self.ends, BYTE_STEP)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    codes = codes ^ (codes >> np.uint64(33))
    codes *= np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(33)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    codes ^= codes >> np.uint64(33)
    return codes


def _powers(step: int, n: int) -> np.ndarray:
    powers = np.full(n, step, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def span_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, from one running sum.

    The sum weighs the value at position i with step**i modulo 2**64; a span's
    difference times the inverse power of its start does not depend on where
    the span stands.
    """
    n = len(values)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(step, n), out=running[1:])
    inverse = _powers(pow(step, -1, 1 << 64), n + 1)
    return mix((running[ends] - running[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def split_words(text: pa.Array, lower: bool = False) -> Words:
    """The words of each text of a string array; a null has none.  ``lower``
    turns A-Z into a-z."""
    text = text.fill_null("")
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    buffer = text.buffers()[2]
    data = np.frombuffer(buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = (data != 32) & ((data < 9) | (data > 13))
    # A boundary stands before each byte; documents part words like white space.
    parted = np.zeros(len(data) + 1, bool)
    parted[offsets] = True
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, inside
    starts = np.flatnonzero(after & (~before | parted))
    ends = np.flatnonzero(before & (~after | parted))
    return Words(data, offsets, starts, ends, np.diff(np.searchsorted(starts, offsets)))


def blocks(texts: pa.ChunkedArray | pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
    """Cut a text column into runs of about ``BLOCK_BYTES``: first row, row
    after the last, and the texts."""
    row = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(chunk):
            continue
        ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, side="right")) - 1)
            yield row + at, row + to, chunk.slice(at, to - at)
            at = to
        row += len(chunk)


def windows(codes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words of one
    document."""
    ends = np.repeat(np.cumsum(counts), counts)
    first = np.flatnonzero(np.arange(len(codes)) + size <= ends)
    return first, span_codes(codes, first, first + size, WORD_STEP)


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by single spaces, as texts."""
    data = words.data.copy()
    chosen = np.flatnonzero(kept)
    document = words.documents()[chosen]
    # A kept word that another kept word of the document follows takes the
    # white space after it along, as one space.
    followed = np.zeros(len(chosen), bool)
    followed[:-1] = document[1:] == document[:-1]
    data[words.ends[chosen[followed]]] = 32
    edges = np.zeros(len(data) + 2, np.int8)
    edges[words.starts[chosen]] += 1
    edges[words.ends[chosen] + followed] -= 1
    mask = np.cumsum(edges[: len(data)], dtype=np.int8).astype(bool)
    lengths = np.concatenate([[0], np.cumsum(mask)])
    offsets = lengths[words.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(words.counts), pa.py_buffer(offsets), pa.py_buffer(data[mask]))
