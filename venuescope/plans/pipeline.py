"""The shared derivation chain: raw tables to areas, current venues and
area-venue pairs.

Each function takes the input ``Tables`` of one data folder and returns a
lazy DataFrame; jobs compose them, and Catalyst prunes whatever a job does not
use.  The one exception is the area side of the venue search: the search
reads the areas twice (the distinct points to search, then the rows that
receive the pairs), so the directory is written once as a table first rather
than parsing every stored page twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.operators.spatial import radius_join
from venuescope.plans import areas as area_plans
from venuescope.sources.catalog import venue_catalog_current
from venuescope.sources.html_tables import postal_page_rows
from venuescope.sources.responses import venues_from_responses
from venuescope.sources.sinks import write_table
from venuescope.sources.tables import Tables

# Search parameters of the venue lookup.
RADIUS_M = 500.0
VENUE_LIMIT = 100

PAIR_COLUMNS = (
    "postcode", "borough", "neighbourhood", "latitude", "longitude",
    "venue_id", "venue", "venue_latitude", "venue_longitude", "venue_category", "distance_m",
)


def page_rows(t: Tables) -> DataFrame:
    return postal_page_rows(t.postal_pages)


def all_areas(t: Tables) -> DataFrame:
    return area_plans.all_areas(page_rows(t), t.postcode_points)


def directory(t: Tables) -> DataFrame:
    return area_plans.narrow_to_city(all_areas(t))


def written_directory(t: Tables) -> DataFrame:
    """The directory written as the areas table and read back."""
    return write_table(directory(t), "areas")


def written_all_areas(t: Tables) -> DataFrame:
    """All areas written as a table and read back."""
    return write_table(all_areas(t), "all_areas")


def current_venues(t: Tables) -> DataFrame:
    return venue_catalog_current(t.venues)


# Catalog columns the venue search uses.
SEARCH_COLUMNS = ("venue_id", "venue", "latitude", "longitude", "venue_category")


def search_catalog(t: Tables) -> DataFrame:
    """The current catalog cut to the columns the search uses, so the
    merge reads and shuffles nothing else."""
    return venue_catalog_current(t.venues, SEARCH_COLUMNS)


def searchable_venues(current: DataFrame) -> DataFrame:
    """Current venues with a point, named for the search."""
    return current.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "venue_id",
        "venue",
        F.col("latitude").alias("venue_latitude"),
        F.col("longitude").alias("venue_longitude"),
        "venue_category",
    )


def search_pairs(areas: DataFrame, current: DataFrame, radius_m: float = RADIUS_M,
                 limit: int | None = VENUE_LIMIT) -> DataFrame:
    """Area rows paired with their nearest venues within the radius."""
    pairs = radius_join(areas, searchable_venues(current), radius_m, limit)
    return pairs.select(*PAIR_COLUMNS)


def area_venues(t: Tables, radius_m: float = RADIUS_M, limit: int | None = VENUE_LIMIT) -> DataFrame:
    return search_pairs(written_directory(t), search_catalog(t), radius_m, limit)


def response_venues(t: Tables) -> DataFrame:
    return venues_from_responses(t.venue_responses)
