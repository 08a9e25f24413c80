"""Mixing sources to target weights by hash thresholds.

Each source gets a budget of words.  Its documents are taken whole, in order
of a hash of their id: all documents as often as the budget holds the source,
then those under a threshold once more.  The threshold is found in histograms
of words by source and hash bucket: each finer histogram covers only the
bucket that the budget's end falls into.  Nothing is sorted, a rerun takes the
same documents, and a larger budget takes a superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.llm.quality_rules import word_list
from venuescope.sources.sinks import write_table

#: Weights of the sources in order of their names, repeated from the start.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a part of all words, and the most copies of a document.
TOTAL_SHARE, MOST_COPIES = 1.5, 2

#: Bits of the hash that each histogram resolves, and how many there are.
LEVEL_BITS, LEVELS = 10, 4


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_COPIES) -> list[float]:
    """The budget of each source, in order.

    Sources share ``total_share`` of all words by weight.  None gets more than
    ``most`` times its size; the excess is shared again among the others.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    out, rest, open_ = [0.0] * len(sizes), total_share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = rest / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] >= most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else unit * weight[i]
            rest -= out[i]
        open_ -= full or open_
    return out


def _hash(doc_id: Column) -> Column:
    """A hash of ``LEVELS * LEVEL_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(11)), 64 - LEVELS * LEVEL_BITS)


def with_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_COPIES) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``copies``, how often the mix takes each row, and a table
    of the rows' sizes: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies``.  An earlier column ``copies`` is replaced.

    Sources are ordered by name, null last.  Rows that repeat an id in one
    source are taken or left together.  The number of words of each source
    passes through Spark's driver, one row per source.
    """
    words = word_list(F.col("text"))
    sized = docs.select("doc_id", "source", F.when(F.element_at(words, 1) == "", 0).otherwise(F.size(words)).cast("long").alias("size"))
    sizes = write_table(sized.withColumn("hash", _hash(F.col("doc_id"))), "source_sizes")
    totals = sorted(((r[0], r[1]) for r in sizes.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    plan = []
    for (source, size), target in zip(totals, targets([size for _, size in totals], weights, total_share, most), strict=True):
        whole = int(target // size) if size else 0
        plan.append((source, size, float(target), whole, target - whole * size))
    budgets = docs.sparkSession.createDataFrame(plan, "source string, source_size long, target double, whole int, need double")
    cuts = write_table(_thresholds(sizes, budgets), "source_cuts")
    cuts = cuts.select(*[F.col(c).alias(f"_{c}_") for c in ("source", "source_size", "target", "whole", "cut")])
    copies = (F.col("_whole_") + (_hash(F.col("doc_id")) < F.col("_cut_")).cast("int")).alias("copies")
    same_source = F.col("source").eqNullSafe(F.col("_source_"))
    kept = docs.drop("copies")
    taken = kept.join(cuts, same_source).select(*[F.col(f"`{c}`") for c in kept.columns], copies)
    return taken, sizes.join(cuts, same_source).select("doc_id", "source", "size", F.col("_source_size_").alias("source_size"), F.col("_target_").alias("target"), copies)


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``budgets`` with ``cut``: documents whose hash is smaller come nearest
    to the words that each source still needs."""
    found = budgets.withColumn("cut", F.lit(0).cast("long"))
    by_source = Window.partitionBy("_source_").orderBy("bucket")
    for level in range(LEVELS):
        shift = (LEVELS - 1 - level) * LEVEL_BITS
        # ``cut`` holds the hash prefix found so far; the last histogram ends it.
        inside = sizes.select("source", "size", "hash").join(
            found.select(F.col("source").alias("_source_"), "cut", "need"),
            F.col("source").eqNullSafe(F.col("_source_")) & (F.shiftright("hash", shift + LEVEL_BITS) == F.col("cut")),
        )
        histogram = inside.groupBy("_source_", "need", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        summed = histogram.withColumn("before", F.sum("words").over(by_source) - F.col("words"))
        # The bucket in which the budget ends: the last one that begins within it.
        ends = summed.where("before <= need").groupBy("_source_").agg(F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("end"))
        found = found.join(ends, F.col("source").eqNullSafe(F.col("_source_")), "left")
        nearer = F.expr("end.before + end.words - need < need - end.before")
        step = nearer.cast("long") if level == LEVELS - 1 else F.lit(0)
        found = found.select(
            "source", "source_size", "target", "whole",
            F.expr("need - coalesce(end.before, 0)").alias("need"),
            (F.coalesce(F.col("end.bucket"), F.shiftleft("cut", LEVEL_BITS)) + F.coalesce(step, F.lit(0))).alias("cut"),
        )
    return found


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its size in words, its source's size and budget, and
    the words that the mix takes of it, repeats counted."""
    _, sizes = with_copies(docs.select("doc_id", "text", "source"))
    return sizes.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each row as often as it is taken."""
    taken, _ = with_copies(docs)
    return taken.withColumn("copies", F.explode(F.expr("array_repeat(0, copies)"))).drop("copies")
