"""Near-duplicate groups of documents by MinHash.

A document's set holds its distinct shingles: runs of ``shingle`` words, A-Z
lower-cased.  Two documents are linked if their sets' Jaccard similarity
reaches ``percent`` hundredths; a group is what links connect.

1. Each document's set is sketched by the minima of ``bands * rows`` universal
   hash functions.  Documents with equal sets are represented by one of them.
2. Representatives that agree on all minima of a band share a bucket.  With
   the default bands a pair of similarity 0.8 misses all buckets with
   probability 3e-6.  Buckets with equal members are compared once, and one
   with more than ``bucket_size`` members is dealt into parts of about that
   size, in each band anew.
3. In a bucket or part a search walks along the links: each document found is
   compared with those not found yet, first by sketch, then by full set.  It
   reports the links it walked, fewer than the documents, not all pairs.
4. Connected components join the links of all buckets.
5. Documents of one large bucket that are still in different components are
   compared in pairs of parts.  A group of copies is one component by then, so
   this costs it nothing; whatever its size, all links count.

A task reads its buckets one after the other and holds one, two parts at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.operators.components import connected_components
from venuescope.llm.words import WORD_STEP, blocks, mix, span_codes, split_words, windows
from venuescope.sources.sinks import write_table

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 24, 4
BUCKET_SIZE = 1000

#: Agreement of sketches, in standard errors below the wanted similarity,
#: under which a pair isn't compared by full sets.
SKETCH_MARGIN = 5.5


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id that links reach) and ``kept``, true for
    the row that stands for its group.

    A text with fewer words than a shingle has them all as its one shingle.  A
    null text, or one without words, has an empty set and is linked with
    nothing.  Rows with a null id are linked with nothing and kept; rows that
    repeat an id share its group.
    """
    docs = docs.select("doc_id", "text")
    sketches = write_table(
        docs.mapInArrow(lambda batches: _sketch(batches, shingle, bands, rows), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches"
    )
    linkable = sketches.where("doc_id is not null and n_shingles > 0")
    # Joined by sort and merge: these tables grow with the corpus, but are packed so
    # tightly that their size says little about whether the driver can hold them.
    classes = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    members = linkable.select("doc_id", "set_a", "set_b").distinct().join(classes.hint("merge"), ["set_a", "set_b"]).select("doc_id", "first_id")
    firsts = linkable.join(classes.select(F.col("first_id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")

    def links(members: DataFrame) -> DataFrame:
        texts = members.hint("merge").join(docs, "doc_id").select("bucket", "doc_id", "component", "text")
        return texts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda batches: _links(batches, shingle, percent, bands * rows), "a long, b long")

    buckets = write_table(_buckets(firsts.select("doc_id", "bands"), bucket_size), "buckets")
    near = links(buckets.select("bucket", F.explode("members").alias("doc_id")).withColumn("component", F.col("doc_id")))
    found = connected_components(near.union(members.where("doc_id <> first_id").toDF("a", "b")))
    large = buckets.where("band is not null")
    if not large.isEmpty():
        apart = write_table(_still_apart(large, found, bucket_size), "buckets_apart")
        if not apart.isEmpty():
            found = connected_components(links(apart).union(found.select("node", "component")))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _buckets(sketches: DataFrame, bucket_size: int) -> DataFrame:
    """``bucket`` and ``members``: the distinct sets of at least two documents
    that share a band.  Large ones come in parts, with their ``band``."""
    keyed = sketches.select("doc_id", F.explode("bands").alias("band"))
    crowded = keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    parted = keyed.join(crowded, "band").withColumn("parts", F.ceil(F.col("n") / bucket_size)).withColumn("part", F.pmod(F.xxhash64("doc_id", "band"), "parts"))
    members = parted.groupBy("band", "parts", "part").agg(F.sort_array(F.collect_set("doc_id")).alias("members")).where("parts > 1 or size(members) > 1")
    return members.select("members", F.when(F.col("parts") > 1, F.col("band")).alias("band")).distinct().withColumn("bucket", F.xxhash64("members", "band"))


def _still_apart(large: DataFrame, found: DataFrame, bucket_size: int) -> DataFrame:
    """``bucket``, ``doc_id`` and ``component``: pairs of parts that together
    hold each two documents of a large bucket that no links join yet.

    A component of more than ``bucket_size`` members has parts of its own, which
    needn't be compared with each other; the rest of the bucket shares parts.
    """
    members = large.select("band", F.explode("members").alias("doc_id")).join(found.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left")
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n")).withColumn("own", F.col("n") > bucket_size)
    sizes = sizes.withColumn("owner", F.when(F.col("own"), F.col("component")).otherwise(0))
    pools = sizes.groupBy("band", "own", "owner").agg(F.ceil(F.sum("n") / bucket_size).alias("parts"))
    places = pools.select("band", F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part"), "own", "owner").select("band", F.struct("own", "owner", "part").alias("place"))
    pairs = places.join(places.withColumnRenamed("place", "other"), "band").where("place < other and not (place.own and other.own and place.owner = other.owner)")
    pairs = pairs.select("band", F.xxhash64("band", "place", "other").alias("bucket"), F.explode(F.array("place", "other")).alias("place"))
    placed = members.join(sizes.drop("n"), ["band", "component"]).join(pools, ["band", "own", "owner"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts") + 1)
    return placed.select("band", "doc_id", "component", F.struct("own", "owner", "part").alias("place")).join(pairs, ["band", "place"]).select("bucket", "doc_id", "component")


def _shingles(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and
    where each text's begin."""
    words = split_words(text, lower=True)
    codes, edges = words.codes(), words.first_words()
    first, shingle = windows(codes, words.counts, size)
    document = words.documents()[first]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if len(short):
        whole = span_codes(codes, edges[short], edges[short + 1], WORD_STEP)
        shingle, document = np.concatenate([shingle, whole]), np.concatenate([document, short])
    order = np.lexsort((shingle, document))
    shingle, document = shingle[order], document[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (document[1:] != document[:-1])
    return shingle[new], np.searchsorted(document[new], np.arange(len(text) + 1))


def _minima(codes: np.ndarray, n: int) -> np.ndarray:
    """The minima of ``n`` universal hash functions over one set."""
    draw = np.random.default_rng(7)
    factor = draw.integers(0, 1 << 31, (n, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shift = draw.integers(0, 1 << 32, (n, 1)).astype(np.uint32)
    least = np.full(n, 0xFFFFFFFF, np.uint32)
    short = (codes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (factor * short[at : at + 2048] + shift).min(1), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, text in blocks(batch["text"]):
            codes, edges = _shingles(text, shingle)
            sizes = np.diff(edges)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)]) for x in (codes, mix(codes ^ np.uint64(0xA5A5A5A5)))]
            set_a, set_b = ((x[edges[1:]] - x[edges[:-1]]).view(np.int64) for x in sums)
            least = np.zeros((len(text), bands * rows), np.uint32)
            for i in np.flatnonzero(sizes):
                least[i] = _minima(codes[edges[i] : edges[i + 1]], bands * rows)
            keys = np.stack([span_codes(least[:, b * rows : (b + 1) * rows].astype(np.uint64).ravel(), np.arange(len(text)) * rows, np.arange(1, len(text) + 1) * rows, WORD_STEP) + np.uint64(b) for b in range(bands)], 1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1) * bands, pa.int32()), pa.array(mix(keys.ravel()).view(np.int64)))
            yield pa.record_batch([batch["doc_id"].slice(at, to - at).cast(pa.int64()), pa.array(sizes), pa.array(set_a), pa.array(set_b), lists], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _bucket_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one bucket after the other, of batches sorted by bucket."""
    held, last = [], None
    for batch in batches:
        bucket = batch["bucket"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else [0]
        for at, to in zip(edges[:-1], edges[1:], strict=True):
            if held and bucket[at] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, to - at))
            last = bucket[at]
    if held:
        yield pa.Table.from_batches(held)


def _links(batches: Iterator[pa.RecordBatch], shingle: int, percent: int, hashes: int) -> Iterator[pa.RecordBatch]:
    """The links that a search through each bucket walks."""
    for group in _bucket_tables(batches):
        sets = []
        for _, _, text in blocks(group["text"]):
            codes, ends = _shingles(text, shingle)
            sets += [codes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        ids = group["doc_id"].to_numpy()
        if found := [(ids[a], ids[b]) for a, b in walk_links(sets, percent, hashes, group["component"].to_numpy())]:
            a, b = zip(*found, strict=True)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def walk_links(sets: list[np.ndarray], percent: int, hashes: int, component: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between sets whose similarity reaches ``percent`` hundredths, as
    many as join all that such links connect.  Sets of one ``component`` are
    joined already."""
    if len(sets) > 8:  # below that, sketches cost more than they save
        sketch = np.stack([_minima(x, hashes) for x in sets])
        wanted = percent / 100 - SKETCH_MARGIN * np.sqrt(percent / 100 * (1 - percent / 100) / hashes)
    sizes = np.array([len(x) for x in sets])
    left, frontier = np.arange(len(sets)), []
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
        here = frontier.pop()
        if (joined := component[left] == component[here]).any():
            frontier.extend(left[joined])
            left = left[~joined]
            if not len(left):
                break
        likely = 100 * np.minimum(sizes[left], sizes[here]) >= percent * np.maximum(sizes[left], sizes[here])
        if len(sets) > 8:
            likely[likely] = (sketch[left[likely]] == sketch[here]).mean(1) >= wanted
        near = []
        if likely.any():
            some = left[likely]
            both = np.concatenate([sets[i] for i in some])
            at = np.minimum(np.searchsorted(sets[here], both), sizes[here] - 1)
            common = np.add.reduceat((sets[here][at] == both).astype(np.int64), np.concatenate([[0], np.cumsum(sizes[some])[:-1]]))
            near = some[100 * common >= percent * (sizes[here] + sizes[some] - common)]
            for other in near:
                yield int(here), int(other)
            frontier.extend(near)
            left = left[~np.isin(left, near)]
