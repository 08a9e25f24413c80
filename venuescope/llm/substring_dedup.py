"""Removal of passages that repeat across documents.

A window is ``window`` consecutive words of one document.  Each word that is
covered by a window whose word sequence also starts in a document with a
smaller id is removed; windows are judged on the input, so the result does not
depend on the order of removal.

Half as long, *blocks* anchor the search.  Every document is cut into blocks
that don't overlap, and each window covers at least one of them whole.

1. Blocks are indexed by hash and probed with every rolling run of as many
   words.  Runs that hit a block of another place are anchors.
2. Anchors are extended: of every window around an anchor the smallest
   document id is found, and the windows with a smaller owner merge into
   maximal repeats.

Both look-ups go through packed hash buckets (``exchange``).  A passage that
any number of documents share costs one entry per chunk, and no pair of
documents is ever formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuescope.llm.exchange import CHUNK, bucket_slices, part_count, unpack, with_chunk
from venuescope.llm.words import Words, blocks, join_words, mix, split_words, windows

WINDOW_WORDS = 50
NO_ID = np.iinfo(np.int64).max

_PROBES = pa.schema([("bucket", pa.int32()), (CHUNK, pa.int32()), ("runs", pa.binary()), ("marks", pa.binary())])
_FOUND = pa.schema([(CHUNK, pa.int32()), ("runs", pa.binary())])
_WINDOWS = pa.schema([("bucket", pa.int32()), (CHUNK, pa.int32()), ("windows", pa.binary()), ("owners", pa.binary()), ("shared", pa.binary())])
_OWNERS = pa.schema([(CHUNK, pa.int32()), ("windows", pa.binary()), ("owners", pa.binary())])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the words that are left as its text, joined by single
    spaces, and the counts ``n_words`` (before) and ``n_removed``.

    Other columns stay as they are; earlier columns of these two names are
    replaced.  A null text stays null and has no words.  A null id counts as
    larger than any other, and rows of one id never remove each other's words.
    """
    parts = part_count(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    block = (window + 1) // 2
    names = (id_column, text_column)
    chunked = with_chunk(docs, id_column, parts)

    probes = chunked.groupBy(CHUNK).applyInArrow(lambda key, rows: _probe(key, rows, names, block, parts), _spark(_PROBES))
    anchors = probes.groupBy("bucket").applyInArrow(_shared_runs, _spark(_FOUND))
    around = chunked.groupBy(CHUNK).cogroup(anchors.groupBy(CHUNK)).applyInArrow(
        lambda key, rows, found: _windows_around(key, rows, found, names, block, window, parts), _spark(_WINDOWS)
    )
    owners = around.groupBy("bucket").applyInArrow(_first_owners, _spark(_OWNERS))
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema]).add("n_words", "long").add("n_removed", "long")
    return chunked.groupBy(CHUNK).cogroup(owners.groupBy(CHUNK)).applyInArrow(
        lambda rows, found: _without_repeats(rows, found, names, window), schema
    )


def passage_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its words, of those removed, and the SHA-256
    of the text that is left (for a null text, of an empty one)."""
    left = remove_repeated_passages(docs.select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def _spark(schema: pa.Schema) -> str:
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def _ids(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].cast(pa.int64()).fill_null(NO_ID).to_numpy()


def _runs(words: Words, codes: np.ndarray, block: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each run of ``block`` words and its key: the bucket in the
    upper half, 32 bits of the hash in the lower."""
    first, run = windows(codes, words.counts, block)
    return first, ((run >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | (run & np.uint64(0xFFFFFFFF))


def _probe(key: tuple, rows: pa.Table, names: tuple[str, str], block: int, parts: int) -> pa.Table:
    """The distinct runs of a chunk for each bucket.  Their marks: 1 for a run
    that is a block, 2 for one that occurs more than once."""
    keys, aligned = [], []
    for _, _, text in blocks(rows[names[1]]):
        words = split_words(text)
        first, run = _runs(words, words.codes(), block, parts)
        keys.append(run)
        aligned.append((first - np.repeat(words.first_words()[:-1], words.counts)[first]) % block == 0)
    keys = np.concatenate(keys or [np.empty(0, np.uint64)])
    # The lowest bit is given up for the mark, so that one sort serves both.
    keys = (keys & ~np.uint64(1)) | np.concatenate(aligned or [np.empty(0, bool)]).astype(np.uint64)
    keys.sort()
    run = keys >> np.uint64(1)
    begins = np.flatnonzero(np.diff(run, prepend=~run[:1]))
    ends = np.append(begins[1:], len(run)).astype(np.int64) if len(run) else begins
    marks = ((keys[ends - 1] & np.uint64(1)).astype(np.uint8)) | ((ends - begins > 1).astype(np.uint8) << 1)
    run = run[begins]
    out = [(b, key[0].as_py(), run[s].astype(np.uint32).tobytes(), _pack(marks[s])) for b, s in bucket_slices(run >> np.uint64(31), parts)]
    return _table(out, _PROBES)


def _pack(marks: np.ndarray) -> bytes:
    return np.packbits(np.stack([marks & 1, marks >> 1], 1).ravel()).tobytes()


def _unpack(packed: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=2 * n).astype(bool)
    return bits[::2], bits[1::2]


def _shared_runs(key: tuple, rows: pa.Table) -> pa.Table:
    """Of the runs that each chunk sent, those that hit a block and occur in
    more than one place."""
    sent = [np.frombuffer(x, np.uint32) for x in rows["runs"].to_pylist()]
    marks = [_unpack(x, len(runs)) for x, runs in zip(rows["marks"].to_pylist(), sent, strict=True)]
    index = np.unique(np.concatenate([runs[aligned] for runs, (aligned, _) in zip(sent, marks, strict=True)]))
    if not len(index):
        return _table([], _FOUND)
    places, hits = np.zeros(len(index), np.int64), []
    for runs, (_, several) in zip(sent, marks, strict=True):
        at = np.searchsorted(runs, index)  # both are sorted and distinct
        hit = np.flatnonzero(runs[np.minimum(at, len(runs) - 1)] == index)
        places[hit] += 1 + several[at[hit]]
        hits.append(hit)
    base = np.uint64(key[0].as_py()) << np.uint64(31)
    out = []
    for chunk, hit in zip(rows[CHUNK].to_pylist(), hits, strict=True):
        if len(found := index[hit[places[hit] > 1]]):
            out.append((chunk, (found.astype(np.uint64) | base).tobytes()))
    return _table(out, _FOUND)


def _windows_around(key: tuple, rows: pa.Table, found: pa.Table, names: tuple[str, str], block: int, window: int, parts: int) -> pa.Table:
    """The distinct windows of a chunk that hold an anchor, with the smallest
    document id of each and whether several documents have it."""
    anchors = np.sort(unpack(found["runs"], np.uint64))
    if not len(anchors):
        return _table([], _WINDOWS)
    ids, lists = _ids(rows, names[0]), []
    for row, _, text in blocks(rows[names[1]]):
        words = split_words(text)
        codes = words.codes()
        first, run = _runs(words, codes, block, parts)
        hit = np.zeros(len(codes) + 1, np.int64)
        run >>= np.uint64(1)
        hit[first + 1] = anchors[np.minimum(np.searchsorted(anchors, run), len(anchors) - 1)] == run
        hit = np.cumsum(hit)
        start, code = windows(codes, words.counts, window)
        held = hit[start + window - block + 1] > hit[start]
        start, code = start[held], code[held]
        # The bucket comes from another hash than the code, which adds to its bits.
        bucket = np.zeros(len(codes), np.uint64)
        bucket[first] = mix(run) % np.uint64(parts)
        lists.append((bucket[start].astype(np.int32), code, ids[row + words.documents()[start]]))
    bucket, code, owner = (np.concatenate(x) for x in zip(*lists, strict=True))
    order = np.lexsort((owner, code, bucket))
    bucket, code, owner = bucket[order], code[order], owner[order]
    begins = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (bucket[1:] != bucket[:-1]))[: len(code)])
    last = np.append(begins[1:], len(code))[: len(begins)] - 1
    shared = owner[last] != owner[begins]
    bucket, code, owner = bucket[begins], code[begins], owner[begins]
    out = [(b, key[0].as_py(), code[s].tobytes(), owner[s].tobytes(), shared[s].tobytes()) for b, s in bucket_slices(bucket, parts)]
    return _table(out, _WINDOWS)


def _first_owners(rows: pa.Table) -> pa.Table:
    """The smallest document id of each window, for the chunks in which a
    document with a larger id has it."""
    sent = [np.frombuffer(x, np.uint64) for x in rows["windows"].to_pylist()]
    owners = [np.frombuffer(x, np.int64) for x in rows["owners"].to_pylist()]
    shared = [np.frombuffer(x, bool) for x in rows["shared"].to_pylist()]
    index, place = np.unique(np.concatenate(sent), return_inverse=True)
    least = np.full(len(index), NO_ID)
    np.minimum.at(least, place, np.concatenate(owners))
    out, at = [], 0
    for chunk, codes, own, several in zip(rows[CHUNK].to_pylist(), sent, owners, shared, strict=True):
        first = least[place[at : at + len(codes)]]
        at += len(codes)
        if (useful := several | (first < own)).any():
            out.append((chunk, codes[useful].tobytes(), first[useful].tobytes()))
    return _table(out, _OWNERS)


def _without_repeats(rows: pa.Table, found: pa.Table, names: tuple[str, str], window: int) -> pa.Table:
    """The chunk's documents without the words that windows of smaller owners cover."""
    known, owners = unpack(found["windows"], np.uint64), unpack(found["owners"], np.int64)
    order = np.argsort(known)
    known, owners = known[order], owners[order]
    ids = _ids(rows, names[0])
    texts, n_words, n_removed = [], [], []
    for row, to, text in blocks(rows[names[1]]):
        words = split_words(text)
        removed = np.zeros(len(words.starts), bool)
        if len(known):
            start, code = windows(words.codes(), words.counts, window)
            at = np.minimum(np.searchsorted(known, code), len(known) - 1)
            repeat = start[(known[at] == code) & (owners[at] < ids[row + words.documents()[start]])]
            edges = np.zeros(len(words.starts) + 1, np.int64)
            edges[repeat] += 1
            edges[repeat + window] -= 1
            removed = np.cumsum(edges[:-1]) > 0
        texts.append(join_words(words, ~removed))
        n_words.append(words.counts)
        n_removed.append(np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first_words()]))
    at = rows.column_names.index(names[1])
    left = pa.chunked_array(texts, pa.string()).combine_chunks() if texts else pa.array([], pa.string())
    left = pc.if_else(rows[names[1]].is_null().combine_chunks(), pa.scalar(None, pa.string()), left)
    rows = rows.set_column(at, names[1], left).drop_columns([CHUNK])
    for name, counts in (("n_words", n_words), ("n_removed", n_removed)):
        rows = rows.append_column(name, pa.array(np.concatenate(counts or [np.empty(0, np.int64)]), pa.int64()))
    return rows


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True) if rows else [[]] * len(schema), schema, strict=True)], schema=schema)
