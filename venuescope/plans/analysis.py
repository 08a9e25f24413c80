"""Further measures over the area-venue pairs: search coverage, borough
summaries, taxonomy groups, agreement between the stored responses and the
distance search, and approximate statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions.text import COMPETITOR, RESTAURANT, contains_text
from venuescope.operators.spatial import nearest_per_point, radius_candidates

AREA_POINT = ("postcode", "borough", "latitude", "longitude")


def areas_at_limit(areas: DataFrame, venues: DataFrame, radius_m: float, limit: int) -> DataFrame:
    """Distinct located areas with more than ``limit`` venues within the
    radius: postcode, borough, latitude, longitude, n_within and cutoff_m
    (distance of the ``limit``-th nearest)."""
    located = areas.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    keys = located.select(*AREA_POINT).distinct()
    points = keys.select("latitude", "longitude").distinct()
    usable = venues.filter(F.col("venue_latitude").isNotNull() & F.col("venue_longitude").isNotNull())
    searched = usable.select("venue_id", "venue_latitude", "venue_longitude")
    counts = radius_candidates(points, searched, radius_m).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n_within"))
    over = counts.filter(F.col("n_within") > limit)
    cutoff = (
        nearest_per_point(radius_candidates(over.select("latitude", "longitude"), searched, radius_m), limit, "rank")
        .filter(F.col("rank") == limit)
        .select("latitude", "longitude", F.col("distance_m").alias("cutoff_m"))
    )
    result = keys.join(over, ["latitude", "longitude"], "inner").join(cutoff, ["latitude", "longitude"], "inner")
    return result.select(*AREA_POINT, "n_within", "cutoff_m")


def venues_in_several_areas(pairs: DataFrame) -> DataFrame:
    """Venues paired with two or more distinct (postcode, borough) areas."""
    counted = pairs.groupBy("venue_id").agg(F.count_distinct(F.struct("postcode", "borough")).alias("n_areas"))
    return counted.filter(F.col("n_areas") >= 2)


def area_distance_stats(pairs: DataFrame) -> DataFrame:
    """Per distinct area point: n_venues, min_m, avg_m, max_m of distance.

    Repeated area rows repeat every pair of their area the same number of
    times, so min, max and mean are unchanged by them and the venue count is
    a distinct count; one aggregation suffices.
    """
    return pairs.groupBy(*AREA_POINT).agg(
        F.count_distinct("venue_id").alias("n_venues"),
        F.min("distance_m").alias("min_m"),
        F.avg("distance_m").alias("avg_m"),
        F.max("distance_m").alias("max_m"),
    )


def borough_summary(all_areas: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per borough of all areas: n_areas, n_located (distinct postcodes),
    n_pairs, n_restaurants, n_competitors (0 when none)."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    areas = all_areas.groupBy("borough").agg(
        F.count_distinct("postcode").alias("n_areas"),
        F.count_distinct(F.when(located, F.col("postcode"))).alias("n_located"),
    )
    venue_counts = pairs.groupBy(F.col("borough").alias("_b")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(contains_text("venue_category", RESTAURANT)).alias("n_restaurants"),
        F.count_if(contains_text("venue_category", COMPETITOR)).alias("n_competitors"),
    )
    joined = areas.join(venue_counts, areas["borough"].eqNullSafe(venue_counts["_b"]), "left")
    return joined.select(
        "borough", "n_areas", "n_located",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_pairs", "n_restaurants", "n_competitors")],
    )


def category_groups(categories: DataFrame) -> DataFrame:
    """category name -> top-level group name (its parent's name, or its own
    when it has no parent)."""
    child = categories.select("name", "parent_id").alias("c")
    parent = categories.select(F.col("category_id").alias("pid"), F.col("name").alias("parent_name"))
    joined = child.join(parent, F.col("c.parent_id") == F.col("pid"), "left")
    group = F.when(F.col("parent_id").isNull(), F.col("name")).otherwise(F.col("parent_name"))
    return joined.groupBy(F.col("name").alias("venue_category")).agg(F.min(group).alias("category_group"))


def category_group_profiles(pairs: DataFrame, categories: DataFrame, key: str = "neighbourhood") -> DataFrame:
    """Per name and taxonomy group: n_pairs and share of all the name's
    pairs."""
    grouped = pairs.join(category_groups(categories), "venue_category", "left")
    per_group = grouped.groupBy(key, "category_group").agg(F.count(F.lit(1)).alias("n_pairs"))
    totals = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_total"))
    shares = per_group.filter(F.col("category_group").isNotNull()).join(totals, key, "inner")
    return shares.select(key, "category_group", "n_pairs", (F.col("n_pairs") / F.col("_total")).alias("share"))


def restaurant_pattern_check(pairs: DataFrame, categories: DataFrame) -> DataFrame:
    """Per non-null category: whether the 'Restaurant' substring rule agrees
    with the taxonomy (group 'Food' and a name ending in 'Restaurant')."""
    counted = pairs.filter(F.col("venue_category").isNotNull()).groupBy("venue_category").agg(
        F.count(F.lit(1)).alias("n_pairs")
    )
    joined = counted.join(category_groups(categories), "venue_category", "left")
    matches = contains_text("venue_category", RESTAURANT)
    taxonomy = F.coalesce(
        (F.col("category_group") == F.lit("Food")) & F.col("venue_category").endswith(RESTAURANT), F.lit(False)
    )
    return joined.select(
        "venue_category", matches.alias("matches_pattern"), "category_group", "n_pairs",
        (matches == taxonomy).alias("agrees"),
    )


def approx_distinct_categories_by_borough(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null categories per borough."""
    return pairs.groupBy("borough").agg(
        F.approx_count_distinct("venue_category", rsd).cast("long").alias("n_categories_est")
    )


def approx_distance_quantiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per borough: exact n_pairs, approximate p50 and p90 of distance."""
    q = F.percentile_approx("distance_m", [0.5, 0.9], accuracy)
    per = pairs.groupBy("borough").agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("q"))
    return per.select("borough", "n_pairs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_categories(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common non-null categories with their pair counts.

    Categories are few (bounded by the taxonomy), so the counts come from one
    partial-then-final hash aggregation and are exact, which is within any
    error bound at the cost of an approximate sketch.
    """
    counted = pairs.filter(F.col("venue_category").isNotNull()).groupBy("venue_category").agg(
        F.count(F.lit(1)).alias("count_est")
    )
    return counted.orderBy(F.desc("count_est"), F.col("venue_category")).limit(k)


def response_source_agreement(response_pairs: DataFrame, search_pairs: DataFrame, current: DataFrame) -> DataFrame:
    """Per postcode in both sources: n_response (distinct refs returned),
    n_search (distinct venues found), n_common and their Jaccard index."""
    resp_refs = response_pairs.filter(F.col("venue_ref").isNotNull()).select("postcode", "venue_ref").distinct()
    search_ids = search_pairs.select("postcode", "venue_id").distinct()
    search_refs = search_ids.join(current.select("venue_id", "venue_ref"), "venue_id", "left")
    n_resp = response_pairs.groupBy("postcode").agg(F.count_distinct("venue_ref").alias("n_response"))
    n_search = search_ids.groupBy("postcode").agg(F.count(F.lit(1)).alias("n_search"))
    common = search_refs.join(resp_refs, ["postcode", "venue_ref"], "left_semi")
    n_common = common.groupBy("postcode").agg(F.count_distinct("venue_id").alias("n_common"))
    joined = n_resp.join(n_search, "postcode", "inner").join(n_common, "postcode", "left")
    c = F.coalesce(F.col("n_common"), F.lit(0)).cast("long")
    return joined.select(
        "postcode", "n_response", "n_search", c.alias("n_common"),
        (c / (F.col("n_response") + F.col("n_search") - c)).alias("jaccard"),
    )


def response_venues_not_current(response_pairs: DataFrame, current: DataFrame, venues: DataFrame) -> DataFrame:
    """Response venue refs missing from the current catalog: 'closed' when the
    catalog has any version of the ref, else 'unknown'; n_rows counts the
    ref's response rows."""
    refs = response_pairs.filter(F.col("venue_ref").isNotNull()).groupBy("venue_ref").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    missing = refs.join(current.select("venue_ref"), "venue_ref", "left_anti")
    known = venues.select(F.col("venue_ref").alias("_known")).distinct()
    flagged = missing.join(known, missing["venue_ref"] == known["_known"], "left")
    status = F.when(F.col("_known").isNotNull(), F.lit("closed")).otherwise(F.lit("unknown"))
    return flagged.select("venue_ref", status.alias("status"), "n_rows")
