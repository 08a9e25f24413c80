"""Stored venue-search responses: validation, choice and flattening.

Each body is checked with Spark's JSON functions (no Python): it must be a
JSON object, with nothing after it, whose ``response.groups`` is an array.  Per
postcode the usable response with the latest ``requested_at`` (then greatest
``response_id``) wins.  One scan decodes the fields that the analysis reads and
one aggregation keeps the winners, so bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The part of a response body that is read.
CATEGORY = T.StructType([T.StructField("name", T.StringType())])
LOCATION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])
VENUE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("categories", T.ArrayType(CATEGORY)),
    ]
)
ITEM = T.StructType([T.StructField("venue", VENUE)])
GROUP = T.StructType([T.StructField("items", T.ArrayType(ITEM))])
BODY = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType(
                [
                    T.StructField("totalResults", T.LongType()),
                    T.StructField("groups", T.ArrayType(GROUP)),
                ]
            ),
        )
    ]
)

RESPONSE_VENUE_COLUMNS = (
    "postcode", "neighbourhood", "latitude", "longitude", "item_pos",
    "venue_ref", "venue", "venue_latitude", "venue_longitude", "venue_category",
)


def response_problem(http_status: Column, body: Column) -> Column:
    """Why a response cannot be used, or null: 'http_status' (not 200, null
    included), 'bad_json' (null body or not a JSON object), 'no_groups'
    (``response.groups`` missing or not an array)."""
    is_object = F.json_object_keys(body).isNotNull()
    # As the only element of an array, a body can't be followed by more text.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    # A declared array stays null if the document has a string in its place.
    groups_array = F.from_json(body, "response struct<groups: array<string>>")["response"]["groups"].isNotNull()
    return (
        F.when(F.coalesce(http_status != 200, F.lit(True)), F.lit("http_status"))
        .when(body.isNull() | ~F.coalesce(is_object & alone, F.lit(False)), F.lit("bad_json"))
        .when(~F.coalesce(groups_array, F.lit(False)), F.lit("no_groups"))
    )


def with_problem(responses: DataFrame) -> DataFrame:
    """Responses with their ``problem``, as they are if they have it already."""
    if "problem" in responses.columns:
        return responses
    return responses.withColumn("problem", response_problem(F.col("http_status"), F.col("body")))


def chosen_responses(responses: DataFrame, keep_unusable: bool = False) -> DataFrame:
    """Each postcode's latest usable response, its body decoded into ``doc``.

    With ``keep_unusable`` the unusable responses stay too, each with its
    ``problem`` and no ``doc``, so one pass over the bodies serves both.
    """
    kept = ("response_id", "requested_at", "neighbourhood", "latitude", "longitude", "radius_m", "limit_n")
    checked, usable = with_problem(responses), F.col("problem").isNull()
    doc = F.from_json("body", BODY)
    keys = ["postcode"]
    if keep_unusable:
        checked = checked.withColumn("unusable_id", F.when(~usable, F.col("response_id")))
        doc = F.when(usable, doc)
        keys = ["postcode", "problem", "unusable_id"]
    else:
        checked = checked.filter(usable)
    decoded = checked.select(*keys, "requested_at", F.struct(*kept, doc.alias("doc")).alias("row"))
    latest = F.max_by("row", F.struct("requested_at", "row.response_id")).alias("row")
    return decoded.groupBy(*keys).agg(latest).select(*keys, "row.*").drop("unusable_id")


def first_group_items(doc: Column) -> Column:
    """Items of the first response group (null when there is no group)."""
    return F.get(doc["response"]["groups"], 0)["items"]


def venues_from_responses(responses: DataFrame) -> DataFrame:
    """One row per area and returned venue of each postcode's chosen
    response, with the item's 0-based position."""
    items = F.posexplode(first_group_items(F.col("doc"))).alias("item_pos", "item")
    return item_rows(chosen_responses(responses).select("*", items))


def item_rows(items: DataFrame, *more: str) -> DataFrame:
    """Responses with one ``item`` a row, named as area-venue rows; columns
    named in ``more`` follow."""
    venue = F.col("item.venue")
    return items.select(
        "postcode",
        "neighbourhood",
        "latitude",
        "longitude",
        F.col("item_pos").cast("int").alias("item_pos"),
        venue["id"].alias("venue_ref"),
        venue["name"].alias("venue"),
        venue["location"]["lat"].alias("venue_latitude"),
        venue["location"]["lng"].alias("venue_longitude"),
        F.get(venue["categories"], 0)["name"].alias("venue_category"),
        *more,
    )


def response_decode_quarantine(responses: DataFrame) -> DataFrame:
    """Unusable responses with the reason: response_id, postcode, reason."""
    flagged = with_problem(responses).filter(F.col("problem").isNotNull())
    return flagged.select("response_id", "postcode", F.col("problem").alias("reason"))


def responses_at_limit(responses: DataFrame) -> DataFrame:
    """Chosen responses whose first group holds at least ``limit_n`` items:
    postcode, response_id, n_items, limit_n, total_results."""
    chosen = chosen_responses(responses)
    n_items = F.coalesce(F.size(first_group_items(F.col("doc"))), F.lit(0))
    measured = chosen.select(
        "postcode", "response_id", F.greatest(n_items, F.lit(0)).cast("int").alias("n_items"),
        "limit_n", F.col("doc.response.totalResults").alias("total_results"),
    )
    return measured.filter(F.col("n_items") >= F.col("limit_n"))


def lag_hours(received: Column, requested: Column) -> Column:
    """Hours from request to arrival, as a double."""
    return (F.unix_micros(received) - F.unix_micros(requested)) / F.lit(3_600_000_000.0)


def late_responses(responses: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Responses received more than ``max_lag_hours`` after the request."""
    late = is_late(F.col("received_at"), F.col("requested_at"), max_lag_hours)
    return responses.filter(late).select(
        "response_id", "postcode", "requested_at",
        lag_hours(F.col("received_at"), F.col("requested_at")).alias("lag_hours"),
    )


def is_late(received: Column, requested: Column, max_lag_hours: float = 24.0) -> Column:
    """True when arrival is more than ``max_lag_hours`` after the request
    (compared in whole microseconds)."""
    limit_us = int(round(max_lag_hours * 3_600_000_000))
    return (F.unix_micros(received) - F.unix_micros(requested)) > F.lit(limit_us)
