"""Look-ups between the documents of a corpus and packed hash buckets.

Joining every word window of a corpus as a row of its own would shuffle far
more than the texts.  Instead documents are dealt into *chunks* by a hash of
their id; a chunk sends one packed row of hashes to each hash *bucket*, a
bucket compares what all chunks sent, and its packed answers return to the
chunks.  Both are grouped by Spark's shuffle.  There are as many chunks and
buckets as ``spark.sql.shuffle.partitions``, which is to be set so that a
chunk's texts (tens of megabytes) fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = "_chunk_"


def part_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_chunk(docs: DataFrame, id_column: str, parts: int) -> DataFrame:
    """``docs`` with the chunk number of each row as the column ``CHUNK``."""
    return docs.withColumn(CHUNK, chunk_of(F.col(id_column), parts))


def chunk_of(doc_id: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(parts)).cast("int")


def bucket_slices(buckets: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The range of each bucket that occurs in sorted bucket numbers."""
    edges = np.searchsorted(buckets, np.arange(parts + 1))
    for bucket in np.flatnonzero(np.diff(edges)):
        yield int(bucket), slice(int(edges[bucket]), int(edges[bucket + 1]))


def unpack(column, kind) -> np.ndarray:
    """All packed values of a binary column, one after the other."""
    return np.concatenate([np.frombuffer(x, kind) for x in column.to_pylist()] or [np.empty(0, kind)])


def pack_planes(values: np.ndarray) -> bytes:
    """Integers with all their lowest bytes first, then the next ones: small
    values leave runs of zeros, which Spark's compression takes out."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack_planes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()
