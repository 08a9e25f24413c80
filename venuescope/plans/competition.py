"""Competition measures and the site recommendation.

All measures are grouped counts over the area-venue pairs with partial
aggregation; only the final recommendation is a (bounded) top-n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.text import COMPETITOR, RESTAURANT
from venuescope.operators.profiles import pattern_counts

# Number of sites recommended.
SITES = 2


def restaurant_density(pairs: DataFrame, key: str = "neighbourhood") -> DataFrame:
    """Restaurant pairs per name, largest first: neighbourhood, count."""
    return pattern_counts(pairs, key, RESTAURANT)


def competitor_density(pairs: DataFrame, key: str = "neighbourhood") -> DataFrame:
    """Competitor pairs per name, largest first: neighbourhood, count."""
    return pattern_counts(pairs, key, COMPETITOR)


def competitor_areas(segments: DataFrame, competitors: DataFrame, key: str = "neighbourhood") -> DataFrame:
    """Segmented area rows of names with competitors, with their count,
    most competitors first, then by name."""
    joined = segments.join(competitors.select(key, "count"), key, "inner")
    return joined.select(*segments.columns, "count").orderBy(F.desc("count"), key)


def _labels_per_name(segments: DataFrame, key: str) -> DataFrame:
    return segments.filter(F.col("cluster_label").isNotNull()).select(key, "cluster_label").distinct()


def competitors_by_cluster(segments: DataFrame, competitors: DataFrame, key: str = "neighbourhood") -> DataFrame:
    """Per cluster: areas (distinct names) and competitors (sum of the names'
    competitor counts, 0 when absent)."""
    names = _labels_per_name(segments, key)
    counted = names.join(competitors.select(key, F.col("count").alias("c")), key, "left")
    return counted.groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("areas"), F.sum(F.coalesce("c", F.lit(0))).cast("long").alias("competitors")
    )


def competitor_cluster(segments: DataFrame, competitors: DataFrame, key: str = "neighbourhood") -> DataFrame:
    """The label of the cluster with the most competitors, the lowest on a tie."""
    by_cluster = competitors_by_cluster(segments, competitors, key)
    return by_cluster.orderBy(F.desc("competitors"), F.col("cluster_label")).limit(1).select("cluster_label")


def site_recommendation(segments: DataFrame, competitors: DataFrame, restaurants: DataFrame,
                        n: int = SITES, key: str = "neighbourhood",
                        candidates: DataFrame | None = None) -> DataFrame:
    """The ``n`` names of the cluster with the most competitors (lowest
    label on a tie) with the fewest competitors, then fewest restaurants,
    then by name: rank, neighbourhood, competitors, restaurants.

    ``candidates`` (a frame with the key column) narrows the names that may
    be recommended; the cluster is still chosen over all names."""
    top = competitor_cluster(segments, competitors, key)
    names = _labels_per_name(segments, key).join(top, "cluster_label", "left_semi").select(key)
    if candidates is not None:
        names = names.join(candidates.select(key), key, "left_semi")
    scored = (
        names.join(competitors.select(key, F.col("count").alias("competitors")), key, "left")
        .join(restaurants.select(key, F.col("count").alias("restaurants")), key, "left")
        .select(
            key,
            F.coalesce("competitors", F.lit(0)).cast("long").alias("competitors"),
            F.coalesce("restaurants", F.lit(0)).cast("long").alias("restaurants"),
        )
    )
    order = [F.col("competitors"), F.col("restaurants"), F.col(key)]
    best = scored.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", key, "competitors", "restaurants")


def west_candidates(areas: DataFrame, key: str = "neighbourhood", accuracy: int = 100_000) -> DataFrame:
    """Names whose located areas lie, on average, west of the median
    longitude of the located areas (distinct postcode points): key.

    The median is one bounded-memory quantile sketch; only that number
    reaches the driver.  No located area gives no candidates.
    """
    located = areas.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = located.select("postcode", "latitude", "longitude").distinct()
    median = points.agg(F.percentile_approx("longitude", 0.5, accuracy).alias("m")).first()["m"]
    per_name = located.groupBy(key).agg(F.avg("longitude").alias("_lon"))
    if median is None:
        return per_name.select(key).limit(0)
    return per_name.filter(F.col("_lon") < F.lit(float(median))).select(key)
