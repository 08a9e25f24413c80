"""Venue-mix profiles of areas, kept in long form.

A profile is the share of an area's venue pairs in each category.  It is
computed by counting ``(area, category)`` pairs and dividing by the area's
total, never by building the dense one-hot matrix: the dense form exists only
as an explicit output (``one_hot`` and ``profiles_wide``).

The category vocabulary (distinct non-null categories, sorted by code point)
is the one value brought to the driver.  Rankings need only its first entries.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.text import contains_text


def vocabulary(pairs: DataFrame, category: str = "venue_category", first: int | None = None) -> list[str]:
    """Distinct non-null categories in code-point order, or the ``first`` so many."""
    distinct = pairs.select(category).filter(F.col(category).isNotNull()).distinct()
    if first is not None:
        distinct = distinct.orderBy(category).limit(first)
    return sorted(r[0] for r in distinct.collect())


def _literal_list(values: list[str]) -> Column:
    """One constant array, however many values it holds."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def check_column_names(values: list[str]) -> None:
    """Reject values that would collide as column names (Spark resolves
    names case-insensitively by default)."""
    seen: dict[str, str] = {}
    for v in values:
        key = v.lower()
        if key in seen and seen[key] != v:
            raise ValueError(f"categories {seen[key]!r} and {v!r} collide as column names")
        seen[key] = v


def category_counts(pairs: DataFrame, category: str = "venue_category") -> DataFrame:
    """Pairs per category, null forming its own row; most common first, then
    category ascending with null last."""
    counted = pairs.groupBy(category).count()
    return counted.orderBy(F.desc("count"), F.col(category).asc_nulls_last())


def distinct_category_count(pairs: DataFrame, category: str = "venue_category") -> DataFrame:
    """n_categories (null counts as one value when present) and n_non_null."""
    return pairs.agg(
        F.count_distinct(F.struct(F.col(category))).alias("n_categories"),
        F.count_distinct(F.col(category)).alias("n_non_null"),
    )


def column_counts(pairs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: n_rows and the non-null count of each column as n_<column>."""
    return pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(c)).alias(f"n_{c}") for c in columns]
    )


def category_frequency(pairs: DataFrame, key: str = "neighbourhood", category: str = "venue_category") -> DataFrame:
    """Long profile: key, category, n_pairs and frequency = n_pairs / all
    pairs of the key (null categories count in the divisor but get no row).

    Two aggregations around one shuffle each; no dense matrix.
    """
    per_pair = pairs.groupBy(key, category).agg(F.count(F.lit(1)).alias("n_pairs"))
    total = F.sum("n_pairs").over(Window.partitionBy(key))
    return (
        per_pair.withColumn("frequency", F.col("n_pairs") / total)
        .filter(F.col(category).isNotNull())
        .select(key, category, "n_pairs", "frequency")
    )


def pattern_share(pairs: DataFrame, key: str, text: str, category: str = "venue_category",
                  regex: bool = False) -> DataFrame:
    """Per key: n_pairs, n_matching (category contains ``text``) and share."""
    hit = contains_text(category, text, regex)
    counted = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(hit).alias("n_matching")
    )
    return counted.withColumn("share", F.col("n_matching") / F.col("n_pairs"))


def pattern_counts(pairs: DataFrame, key: str, text: str, category: str = "venue_category",
                   regex: bool = False) -> DataFrame:
    """Per key with at least one match: count of pairs whose category
    contains ``text`` (case-sensitive); ordered by falling count, then key."""
    matched = pairs.filter(contains_text(category, text, regex))
    return matched.groupBy(key).count().orderBy(F.desc("count"), F.col(key))


def top_pattern_categories(pairs: DataFrame, text: str, k: int = 10, category: str = "venue_category",
                           regex: bool = False) -> DataFrame:
    """The ``k`` most frequent categories containing ``text``, ties by
    category ascending: venue_category, count."""
    matched = pairs.filter(contains_text(category, text, regex))
    return matched.groupBy(category).count().orderBy(F.desc("count"), F.col(category)).limit(k)


def top_n_per_group(
    profiles: DataFrame,
    vocab: list[str],
    n: int = 10,
    key: str = "neighbourhood",
    category: str = "venue_category",
    include_zero: bool = True,
    names: DataFrame | None = None,
) -> DataFrame:
    """Each key's ``n`` highest-frequency categories: key, rank, category,
    frequency.

    Ties go to the smaller category.  With ``include_zero`` a key with fewer
    than ``n`` categories is padded with vocabulary categories it lacks, at
    frequency 0; only the first ``n`` vocabulary entries can ever be needed for
    that, so each key gets at most ``n`` padding candidates.  ``names`` (rows
    of the key, repeats allowed) adds keys that no profile row has because all
    their pairs lack a category; they get padding only.
    """
    candidates = profiles.select(key, category, "frequency")
    if include_zero and vocab:
        pad = _literal_list(vocab[:n])
        padding = (
            (profiles if names is None else names).select(key).distinct()
            .select(key, F.explode(pad).alias(category))
            .withColumn("frequency", F.lit(0.0))
        )
        own = candidates.select(F.col(key).alias("_key"), F.col(category).alias("_category"))
        held = F.col(key).eqNullSafe(F.col("_key")) & (F.col(category) == F.col("_category"))
        padding = padding.join(own, held, "left_anti")
        candidates = candidates.unionByName(padding)
    order = Window.partitionBy(key).orderBy(F.desc("frequency"), F.col(category))
    ranked = candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select(key, F.col("rank").cast("int").alias("rank"), category, "frequency")


def top_n_wide(ranked: DataFrame, n: int = 10, key: str = "neighbourhood", category: str = "venue_category",
               prefix: str = "top_") -> DataFrame:
    """One row per key with columns top_1 .. top_n (null where a rank is
    missing).  Conditional aggregation, one shuffle on the key."""
    picks = [F.max(F.when(F.col("rank") == r, F.col(category))).alias(f"{prefix}{r}") for r in range(1, n + 1)]
    return ranked.groupBy(key).agg(*picks)


def one_hot(pairs: DataFrame, vocab: list[str], key: str = "neighbourhood", category: str = "venue_category") -> DataFrame:
    """One 0/1 column per vocabulary category, named by the category, after the
    key; a null category gives all zeros.  Row for row with ``pairs``."""
    check_column_names(vocab)
    flags = [F.col(category).eqNullSafe(F.lit(v)).cast("int").alias(v) for v in vocab]
    return pairs.select(F.col(key), *flags)


def profiles_wide(profiles: DataFrame, vocab: list[str], key: str = "neighbourhood",
                  category: str = "venue_category") -> DataFrame:
    """One row per key and one frequency column per vocabulary category,
    0 where the key lacks it."""
    check_column_names(vocab)
    wide = profiles.groupBy(key).pivot(category, vocab).agg(F.first("frequency"))
    return wide.select(key, *[F.coalesce(F.col(f"`{v}`"), F.lit(0.0)).alias(v) for v in vocab])


def feature_vectors(profiles: DataFrame, vocab: list[str], key: str = "neighbourhood",
                    category: str = "venue_category", names: DataFrame | None = None) -> DataFrame:
    """key, features: an array of len(vocab) doubles holding the key's
    frequency of each vocabulary entry in order, 0 where it lacks one.  Keys
    that only ``names`` has (see ``top_n_per_group``) get zeros."""
    entries = profiles.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(category), F.col("frequency")))).alias("m")
    )
    if names is not None:
        all_names = names.select(F.col(key).alias("_name")).distinct()
        found = all_names.join(entries, F.col("_name").eqNullSafe(F.col(key)), "left")
        entries = found.select(F.col("_name").alias(key), "m")
    features = F.transform(_literal_list(vocab), lambda c: F.coalesce(F.col("m")[c], F.lit(0.0)).cast("double"))
    return entries.select(key, features.alias("features"))
