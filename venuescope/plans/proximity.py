"""What lies near what, without the limits of the venue search: the nearest
competitor of each area, the spacing of a chain, hotspots of competitors,
neighbouring areas with many restaurants, and the age of stored searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions.text import COMPETITOR, RESTAURANT, contains_text
from venuescope.operators.density import density_clusters
from venuescope.operators.nearest import nearest_others, nearest_targets
from venuescope.operators.spatial import radius_candidates
from venuescope.sources.catalog import trusted_venues
from venuescope.sources.responses import chosen_responses, lag_hours
from venuescope.sources.sinks import write_table

AREA_POINT = ("postcode", "borough", "latitude", "longitude")


def area_points(directory: DataFrame) -> DataFrame:
    """The directory's distinct areas with a point on the globe."""
    on_globe = F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    return directory.filter(on_globe).select(*AREA_POINT).distinct()


def competitors(current: DataFrame, category: str = COMPETITOR) -> DataFrame:
    """Current venues with a trusted point whose category contains ``category``."""
    return trusted_venues(current).filter(contains_text("venue_category", category))


def nearest_competitor_distance(directory: DataFrame, current: DataFrame) -> DataFrame:
    """Each area with the nearest competitor, however distant; nulls when there
    is none at all."""
    areas = area_points(directory)
    targets = competitors(current).select(F.col("venue_id").alias("target_id"), "latitude", "longitude")
    found = nearest_targets(areas, targets)
    return areas.join(found, ["latitude", "longitude"], "left").select(
        *AREA_POINT, F.col("target_id").alias("venue_id"), "distance_m"
    )


def chain_outlet_spacing(current: DataFrame, pattern: str) -> DataFrame:
    """The outlets of a chain, current venues whose name matches the regular
    expression ``pattern``, with the distance to its nearest other outlet."""
    outlets = trusted_venues(current).filter(contains_text("venue", pattern, regex=True))
    outlets = write_table(outlets.select("venue_id", "venue", "latitude", "longitude"), "chain_outlets")
    spacing = nearest_others(outlets.select(F.col("venue_id").alias("target_id"), "latitude", "longitude"))
    return outlets.join(spacing, F.col("venue_id") == F.col("target_id")).select("venue_id", "venue", "nearest_m")


def competitor_hotspots(current: DataFrame, radius_m: float = 500.0, crowd: int = 5) -> DataFrame:
    """Density clusters of competitors: ``venue_id``, ``latitude``, ``longitude``,
    ``is_core`` and ``hotspot``.

    A core has at least ``crowd`` competitors within ``radius_m``, itself included.
    Cores within the radius of each other share a hotspot, which is named by the
    smallest ``venue_id`` of its cores.  Others join the hotspot of their nearest
    core within the radius, or have none.  Competitors at one point are compared
    once.
    """
    venues = write_table(competitors(current).select("venue_id", "latitude", "longitude"), "competitors")
    places = venues.groupBy("latitude", "longitude").agg(F.min("venue_id").alias("point"), F.count(F.lit(1)).alias("held"))
    found = places.join(density_clusters(places, radius_m, crowd), "point")
    return venues.join(found, ["latitude", "longitude"]).select(
        "venue_id", "latitude", "longitude", "is_core", F.col("cluster").alias("hotspot")
    )


def restaurant_autocorrelation(directory: DataFrame, pairs: DataFrame, reach_m: float = 1000.0) -> DataFrame:
    """Whether areas with many restaurants lie next to each other, by Moran's I
    with weights that sum to one for each area.

    ``pairs`` are the search's area-venue pairs.  Areas at one point are
    neighbours, and are compared with the other points once.
    """
    at_point = pairs.filter(contains_text("venue_category", RESTAURANT)).groupBy("latitude", "longitude").agg(
        F.count_distinct("venue_id").alias("restaurants")
    )
    areas = area_points(directory).join(at_point, ["latitude", "longitude"], "left").fillna(0, ["restaurants"])
    areas = write_table(areas.select(*AREA_POINT, "restaurants"), "area_restaurants")
    places = areas.groupBy(F.col("latitude").alias("venue_latitude"), F.col("longitude").alias("venue_longitude")).agg(
        F.count(F.lit(1)).alias("held"), F.sum("restaurants").alias("there")
    )
    near = radius_candidates(areas.select("latitude", "longitude").distinct(), places, reach_m)
    sums = near.groupBy("latitude", "longitude").agg(F.sum("held").alias("held"), F.sum("there").alias("there"))
    neighbours = F.col("held") - 1  # without the area itself
    mean = F.try_divide(F.col("there") - F.col("restaurants"), neighbours)
    found = areas.join(sums, ["latitude", "longitude"]).select(
        *AREA_POINT, "restaurants", neighbours.alias("n_neighbours"), mean.alias("neighbour_mean")
    )
    found = write_table(found, "restaurant_neighbours")

    restaurants = F.col("restaurants").cast("decimal(38,0)")
    n, total, squares = areas.agg(F.count(F.lit(1)), F.sum(restaurants), F.sum(restaurants * restaurants)).first()
    if not n or n * squares == total * total:  # no areas, or all alike
        local = city = F.lit(None).cast("double")
    else:
        centre, variance = float(total) / n, float(n * squares - total * total) / n**2
        local = (F.col("restaurants") - centre) * (F.col("neighbour_mean") - centre) / variance
        city = F.lit(found.agg(F.avg(local)).first()[0]).cast("double")
    return found.select("*", local.alias("local_i"), city.alias("city_i"))


def search_freshness(responses: DataFrame, venues: DataFrame) -> DataFrame:
    """The age of each postcode's chosen response against the newest catalog
    version within its search radius: positive where the catalog changed since."""
    chosen = chosen_responses(responses).select("postcode", "response_id", "requested_at", "latitude", "longitude", "radius_m")
    chosen = write_table(chosen, "chosen_responses")
    widest = chosen.agg(F.max("radius_m")).first()[0] or 0
    located = venues.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    newest = located.groupBy(F.col("latitude").alias("venue_latitude"), F.col("longitude").alias("venue_longitude")).agg(
        F.max("updated_at").alias("updated_at")
    )
    points = chosen.select("latitude", "longitude").dropna().distinct()
    near = radius_candidates(points, newest, widest).select("latitude", "longitude", "distance_m", "updated_at")
    # A radius has few values, so a point keeps the newest version of each.
    within = near.join(chosen.select("latitude", "longitude", "radius_m").distinct(), ["latitude", "longitude"])
    within = within.filter(F.col("distance_m") <= F.col("radius_m")).groupBy("latitude", "longitude", "radius_m").agg(
        F.max("updated_at").alias("newest_version_at")
    )
    return chosen.join(within, ["latitude", "longitude", "radius_m"], "left").select(
        "postcode", "response_id", "requested_at", "newest_version_at",
        lag_hours(F.col("newest_version_at"), F.col("requested_at")).alias("age_hours"),
    )
