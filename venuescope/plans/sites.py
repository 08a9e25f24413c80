"""Comparisons that prepare the choice of a site: residents and spending,
likeness to the competitors' areas, overlapping catchments, what the general
search misses, and how the venues around each area change over the months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuescope.functions.text import COMPETITOR, RESTAURANT, contains_text
from venuescope.operators.profiles import category_frequency
from venuescope.operators.spatial import radius_candidates
from venuescope.sources.catalog import version_rows
from venuescope.sources.responses import chosen_responses, first_group_items

AREA_POINT = ("postcode", "borough", "latitude", "longitude")


def latest_surveys(surveys: DataFrame) -> DataFrame:
    """Each postcode's latest survey; an older one never fills its nulls."""
    values = F.struct("survey_year", "population", "households", "household_spending", "restaurant_spending")
    return surveys.groupBy("postcode").agg(F.max(values).alias("s")).select("postcode", "s.*")


def _mean_by_households(value: str) -> Column:
    known = F.when(F.col(value).isNotNull(), F.col("households"))
    return F.try_divide(F.sum(F.col(value) * F.col("households")), F.sum(known)).alias(value)


def resident_totals(places: DataFrame, surveys: DataFrame, key: str) -> DataFrame:
    """Per ``key``, over the distinct postcodes that ``places`` gives it:
    population and households as sums of the known values, and the two
    spendings as means weighted by households; null where nothing is known."""
    surveyed = places.select(key, "postcode").distinct().join(latest_surveys(surveys), "postcode", "left")
    return surveyed.groupBy(key).agg(
        F.sum("population").alias("population"), F.sum("households").alias("households"),
        _mean_by_households("household_spending"), _mean_by_households("restaurant_spending"),
    )


def _food_counts(pairs: DataFrame) -> DataFrame:
    """Restaurant and competitor pairs per name."""
    return pairs.groupBy("neighbourhood").agg(
        F.count_if(contains_text("venue_category", RESTAURANT)).alias("restaurants"),
        F.count_if(contains_text("venue_category", COMPETITOR)).alias("competitors"),
    )


def site_demographics(areas: DataFrame, pairs: DataFrame, surveys: DataFrame) -> DataFrame:
    """Residents, spending, restaurants and competitors of every area name;
    names without a survey or without venues stay."""
    joined = resident_totals(areas, surveys, "neighbourhood").join(_food_counts(pairs), "neighbourhood", "left")
    return joined.fillna(0, ["restaurants", "competitors"])


def cluster_demographics(segments: DataFrame, pairs: DataFrame, surveys: DataFrame) -> DataFrame:
    """Names, restaurants, residents and spending of every cluster.  A
    postcode whose rows carry two labels counts in both."""
    labelled = segments.filter(F.col("cluster_label").isNotNull())
    names = labelled.select("cluster_label", "neighbourhood").distinct()
    counted = names.join(_food_counts(pairs), "neighbourhood", "left").groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("names"), F.coalesce(F.sum("restaurants"), F.lit(0)).alias("restaurants")
    )
    return counted.join(resident_totals(labelled, surveys, "cluster_label"), "cluster_label")


def areas_like_competitors(pairs: DataFrame) -> DataFrame:
    """Distance of each name's category shares from the mean shares of the
    names that have competitors; null when no name has any.

    ``pairs`` is read several times.  Shares stay in long form: a category
    that a name lacks adds its squared mean share, so the distance is the sum
    of all squared means, corrected for the categories that the name has.
    """
    names = _food_counts(pairs).select("neighbourhood", "competitors")
    shares = category_frequency(pairs)
    there = names.filter(F.col("competitors") > 0)
    n_there = there.count()
    if not n_there:
        return names.withColumn("distance", F.lit(None).cast("double"))
    target = shares.join(there, "neighbourhood", "left_semi").groupBy("venue_category").agg(
        (F.sum("frequency") / n_there).alias("mean_share")
    )
    whole = target.agg(F.sum(F.pow("mean_share", F.lit(2)))).first()[0]
    mean = F.coalesce("mean_share", F.lit(0.0))
    correction = shares.join(target, "venue_category", "left").groupBy("neighbourhood").agg(
        F.sum(F.pow(F.col("frequency") - mean, 2) - F.pow(mean, 2)).alias("correction")
    )
    squared = F.lit(whole) + F.coalesce("correction", F.lit(0.0))
    return names.join(correction, "neighbourhood", "left").select(
        "neighbourhood", "competitors", F.sqrt(F.greatest(squared, F.lit(0.0))).alias("distance")
    )


def competitor_catchment_overlap(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of competitors at most two radii apart, with their distance and
    the number of areas whose search found both."""
    found = pairs.filter(contains_text("venue_category", COMPETITOR))
    venues = found.select("venue_id", "venue_latitude", "venue_longitude").distinct()
    first = venues.toDF("venue_id_a", "latitude", "longitude")
    near = radius_candidates(first.select("latitude", "longitude").distinct(), venues, 2 * radius_m)
    overlaps = near.join(first, ["latitude", "longitude"]).filter(F.col("venue_id_a") < F.col("venue_id"))

    # An area's list is no longer than the search's limit.
    per_area = found.groupBy(*AREA_POINT).agg(F.collect_set("venue_id").alias("ids"))
    both = (
        per_area.select("ids", F.explode("ids").alias("venue_id_a"))
        .select("venue_id_a", F.explode("ids").alias("venue_id_b"))
        .filter(F.col("venue_id_a") < F.col("venue_id_b"))
        .groupBy("venue_id_a", "venue_id_b").agg(F.count(F.lit(1)).alias("n_shared_areas"))
    )
    return (
        overlaps.select("venue_id_a", F.col("venue_id").alias("venue_id_b"), "distance_m")
        .join(both, ["venue_id_a", "venue_id_b"], "left").fillna(0, ["n_shared_areas"])
    )


def competitors_missed_by_search(general: DataFrame, by_category: DataFrame, categories: DataFrame) -> DataFrame:
    """Per postcode with a usable response of both kinds: competitors that the
    general search returned, venues that the search for the competitors'
    category returned, those of them that the general one lacks, and whether
    the general one had reached its limit."""
    def ids(items: Column) -> Column:
        return F.array_distinct(F.array_compact(F.transform(items, lambda item: item["venue"]["id"])))

    def is_competitor(item: Column) -> Column:
        return contains_text(F.get(item["venue"]["categories"], 0)["name"], COMPETITOR)

    items = F.coalesce(first_group_items(F.col("doc")), F.array())
    wanted = categories.filter(F.col("name") == COMPETITOR).select("category_id")
    restricted = chosen_responses(by_category.join(wanted, "category_id", "left_semi"))
    found = chosen_responses(general).select("postcode", "limit_n", items.alias("items"))
    both = found.join(restricted.select("postcode", ids(items).alias("restricted")), "postcode")
    return both.select(
        "postcode",
        F.size(ids(F.filter("items", is_competitor))).cast("long").alias("n_general"),
        F.size("restricted").cast("long").alias("n_restricted"),
        F.size(F.array_except("restricted", ids(F.col("items")))).cast("long").alias("n_missed"),
        (F.size("items") >= F.col("limit_n")).alias("at_limit"),
    )


def venue_category_trend(areas: DataFrame, venues: DataFrame, radius_m: float) -> DataFrame:
    """Venues of each category within the radius of each area, for every month
    in which some venue changed.

    A venue's last version in a month holds until the month of its next one.
    Its point is searched once per version; a count then changes by +1 and -1
    at the two ends, and running sums give the months between.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("updated_at") / F.lit(86_400_000_000)).cast("int"))
    versions = version_rows(venues).withColumn("month", F.trunc(day, "MM").cast("date"))
    months = versions.select("month").distinct()
    payload = F.struct("updated_at", "is_closed", "latitude", "longitude", "venue_category")
    held = versions.groupBy("venue_id", "month").agg(F.max(payload).alias("v")).select(
        "venue_id", "month", "v.*",
        F.lead("month").over(Window.partitionBy("venue_id").orderBy("month")).alias("until"),
    )
    open_venues = held.filter(~F.col("is_closed") & F.col("venue_category").isNotNull()
                              & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    searched = open_venues.select("venue_category", "month", "until", F.col("latitude").alias("venue_latitude"),
                                  F.col("longitude").alias("venue_longitude"))

    located = areas.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    places = located.select(*AREA_POINT).distinct()
    near = radius_candidates(places.select("latitude", "longitude").distinct(), searched, radius_m)
    ends = F.array(F.struct(F.col("month").alias("month"), F.lit(1).alias("change")),
                   F.struct(F.col("until").alias("month"), F.lit(-1).alias("change")))
    group = ("latitude", "longitude", "venue_category")
    changes = near.select(*group, F.inline(ends)).filter(F.col("month").isNotNull())
    changes = changes.groupBy(*group, "month").agg(F.sum("change").alias("change"))

    in_time = Window.partitionBy(*group).orderBy("month")
    last = months.agg(F.max("month")).first()[0]
    until = F.coalesce(F.add_months(F.lead("month").over(in_time), -1), F.lit(last).cast("date"))
    counts = changes.select(*group, "month", until.alias("to"), F.sum("change").over(in_time).alias("n_venues"))
    monthly = counts.filter(F.col("n_venues") > 0).select(
        *group, F.explode(F.sequence("month", "to", F.expr("INTERVAL 1 MONTH"))).alias("month"), "n_venues"
    )
    return (
        monthly.join(months, "month", "left_semi").join(places, ["latitude", "longitude"])
        .select(*AREA_POINT, "month", "venue_category", "n_venues")
    )
