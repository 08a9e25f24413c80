"""The venue catalog: from a change feed of versions to one current row per
open venue.

Batch loads and streams merge versions into the same written table.  It keeps
the newest version of every venue, closed ones included, so an older open
version that arrives later cannot revive a closed venue.

The merge is one aggregation keyed by ``venue_id``: the newest version wins
(``max`` over a struct that leads with ``updated_at``, so ties between
distinct rows resolve the same way on every run), and a venue whose newest
version is closed is dropped.  Partial aggregation runs before the shuffle,
so exact repeats and older versions in the same input split never cross the
network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuescope.functions.text import first_category_name
from venuescope.sources.merged_tables import PART, finish_stopped_merge, hashed_part, merge_rows, parts_of, path_exists, read_merged

CURRENT_COLUMNS = (
    "venue_id",
    "venue_ref",
    "venue",
    "latitude",
    "longitude",
    "venue_category",
    "postal_code",
    "updated_at",
)

NEWEST_SCHEMA = T.StructType(
    [
        T.StructField("venue_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("is_closed", T.BooleanType()),
        T.StructField("venue_ref", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("venue_category", T.StringType()),
        T.StructField("postal_code", T.StringType()),
    ]
)

# Parts of the written catalog.
CATALOG_PARTS = 32


def version_rows(venues: DataFrame) -> DataFrame:
    """Versions projected to the columns the catalog keeps, plus is_closed."""
    return venues.select(
        "venue_id",
        "updated_at",
        "is_closed",
        "venue_ref",
        F.col("name").alias("venue"),
        "latitude",
        "longitude",
        first_category_name("categories").alias("venue_category"),
        "postal_code",
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version per venue_id, closed ones included (tombstones).

    ``versions`` has the columns of ``version_rows``.  The result has the same
    columns.  Applying it to its own output changes nothing.
    """
    payload = [c for c in versions.columns if c not in ("venue_id",)]
    newest = versions.groupBy("venue_id").agg(F.max(F.struct(*payload)).alias("v"))
    return newest.select("venue_id", *[F.col(f"v.{c}").alias(c) for c in payload])


def current_from_newest(newest: DataFrame) -> DataFrame:
    """Open venues only, in the current-catalog column order."""
    return newest.filter(~F.col("is_closed")).select(*CURRENT_COLUMNS)


def venue_catalog_current(venues: DataFrame, columns=CURRENT_COLUMNS) -> DataFrame:
    """One current row per open venue.

    Columns: venue_id, venue_ref, venue, latitude, longitude, venue_category
    (first category's name), postal_code, updated_at, or the subset named by
    ``columns``.  Only the named columns are read and shuffled: versions
    that agree on (venue_id, updated_at) are copies, so the newest version is
    the same whichever other columns ride along.
    """
    if tuple(columns) == CURRENT_COLUMNS:
        return current_from_newest(newest_versions(version_rows(venues)))
    keep = ["venue_id", "updated_at", "is_closed"] + [c for c in columns if c not in ("venue_id", "updated_at")]
    newest = newest_versions(version_rows(venues).select(*keep))
    return newest.filter(~F.col("is_closed")).select(*columns)


def _point_problem() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("no_point"))
        .when((lat == 0.0) & (lon == 0.0), F.lit("zero_point"))
        .when(~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)), F.lit("out_of_range"))
    )


def venue_catalog_quarantine(current: DataFrame) -> DataFrame:
    """Current venues whose point is unusable for distance work, with the
    reason 'no_point', 'zero_point' or 'out_of_range'."""
    return current.select("venue_id", _point_problem().alias("reason")).filter(F.col("reason").isNotNull())


def trusted_venues(current: DataFrame) -> DataFrame:
    """Current venues without those that ``venue_catalog_quarantine`` lists."""
    return current.filter(_point_problem().isNull())


def stored_versions(spark: SparkSession, table: str, parts: list[int] | None = None) -> DataFrame:
    """The newest version of every venue in the written catalog."""
    return read_merged(spark, table, NEWEST_SCHEMA, parts)


def changed_versions(venues: DataFrame, table: str, parts: int = CATALOG_PARTS) -> tuple[DataFrame, list[int]]:
    """The newest versions among the rows ``venues`` that the written catalog
    does not hold yet, with their part, and the list of these parts.

    The rows ``venues`` are read once.  The result is persisted; the caller
    unpersists it.
    """
    spark = venues.sparkSession
    incoming = newest_versions(version_rows(venues)).select("*", hashed_part(parts, "venue_id").alias(PART)).persist()
    incoming_parts = parts_of(incoming)
    if not path_exists(spark, table):
        return incoming, incoming_parts
    version = F.struct(*[c for c in incoming.columns if c not in ("venue_id", PART)])
    held = stored_versions(spark, table, incoming_parts).select("venue_id", version.alias("held"))
    newer = incoming.join(held, "venue_id", "left").filter(F.col("held").isNull() | (version > F.col("held")))
    changed = newer.select(*incoming.columns).persist()
    changed_parts = parts_of(changed)
    incoming.unpersist()
    return changed, changed_parts


def merge_versions(venues: DataFrame, table: str, parts: int = CATALOG_PARTS) -> None:
    """Merge version rows into the written catalog, in any order and as often
    as they come."""
    finish_stopped_merge(venues.sparkSession, table)
    changed, changed_parts = changed_versions(venues, table, parts)
    merge_rows(changed, table, ["venue_id"], None, changed_parts)
    changed.unpersist()


def written_catalog(spark: SparkSession, table: str) -> DataFrame:
    """One row per open venue of the written catalog."""
    return current_from_newest(stored_versions(spark, table))
