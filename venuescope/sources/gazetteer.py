"""Address lookup in a gazetteer table.

The gazetteer is reduced once to one entry per key (address trimmed and
lower-cased): the smallest priority, then smallest latitude, then smallest
longitude.  That is a single aggregation of a fixed-width struct with
partial aggregation, and lookups are then plain left equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.functions.text import address_key


def gazetteer_index(entries: DataFrame) -> DataFrame:
    """key, latitude, longitude, priority: the winning entry per address key;
    entries without a point are ignored."""
    located = entries.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = located.groupBy(address_key("address").alias("key")).agg(
        F.min(F.struct("priority", "latitude", "longitude")).alias("best")
    )
    return best.select("key", "best.latitude", "best.longitude", "best.priority")


def geocode(frame: DataFrame, address_col: str, index: DataFrame) -> DataFrame:
    """``frame`` with ``gz_latitude`` and ``gz_longitude`` looked up by the
    key of ``address_col``; no match gives nulls."""
    idx = index.select(
        F.col("key").alias("_gz_key"),
        F.col("latitude").alias("gz_latitude"),
        F.col("longitude").alias("gz_longitude"),
    )
    keyed = frame.withColumn("_gz_lookup", address_key(address_col))
    return keyed.join(idx, keyed["_gz_lookup"] == idx["_gz_key"], "left").drop("_gz_lookup", "_gz_key")


def _without(text: Column, at: Column) -> Column:
    """``text`` without the character at ``at``, from 0; whole past its end."""
    return F.concat(F.left(text, at), F.substring(text, at + 2, F.length(text)))


def _shortened(rows: DataFrame, text: str, at: str) -> DataFrame:
    """Each row once for the whole ``text`` and once without each character, with
    the hash of what is left."""
    places = F.explode(F.sequence(F.lit(0), F.length(text))).alias(at)
    return rows.select("*", places).select("*", F.xxhash64(_without(F.col(text), F.col(at))).alias("left_over"))


def fuzzy_geocode(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """The gazetteer's entry for each distinct ``request``, a trimmed and lower-cased
    address that may have a typing error.

    Returns ``request``, ``matched_key``, ``latitude``, ``longitude`` and ``edits``,
    0 for the key itself, or 1 for a key with one character more, less or replaced,
    or two neighbours swapped.  Of several the one of the smallest priority counts,
    then the first by code point.  Requests without a match have no row.

    Two texts at one edit are alike once each has lost at most one character, so
    the join is on hashes of shortened texts and compares no other pairs.
    """
    asked = _shortened(requests.select("request").distinct(), "request", "i")
    keys = _shortened(gazetteer_index(entries), "key", "j")
    i, j, request, key = (F.col(c) for c in ("i", "j", "request", "key"))
    whole = (i == F.length(request)) | (j == F.length(key))
    swapped = (F.abs(i - j) == 1) & (F.substring(request, i + 1, F.lit(1)) == F.substring(key, j + 1, F.lit(1)))
    near = asked.join(keys, "left_over").filter((whole | (i == j) | swapped) & (_without(request, i) == _without(key, j)))
    edits = (request != key).cast("int").alias("edits")
    best = F.min(F.struct(edits, "priority", "key", "latitude", "longitude")).alias("best")
    return near.groupBy("request").agg(best).select(
        "request", F.col("best.key").alias("matched_key"), "best.latitude", "best.longitude", "best.edits"
    )


def geocode_lookup(areas: DataFrame, entries: DataFrame) -> DataFrame:
    """postcode, borough and the gazetteer point of each area row's
    postcode (nulls when unmatched); repeated area rows repeat."""
    found = geocode(areas.select("postcode", "borough"), "postcode", gazetteer_index(entries))
    return found.select(
        "postcode", "borough",
        F.col("gz_latitude").alias("latitude"), F.col("gz_longitude").alias("longitude"),
    )


def fill_missing_points(areas: DataFrame, entries: DataFrame) -> DataFrame:
    """Areas with their own point kept ('points'), others filled from the
    gazetteer ('gazetteer') or left null (null source)."""
    found = geocode(areas, "postcode", gazetteer_index(entries))
    own = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    hit = F.col("gz_latitude").isNotNull()
    return found.select(
        "postcode", "borough", "neighbourhood",
        F.when(own, F.col("latitude")).otherwise(F.col("gz_latitude")).alias("latitude"),
        F.when(own, F.col("longitude")).otherwise(F.col("gz_longitude")).alias("longitude"),
        F.when(own, F.lit("points")).when(hit, F.lit("gazetteer")).alias("point_source"),
    )


def locate_address(spark: SparkSession, entries: DataFrame, address: str) -> DataFrame:
    """One row: the address as given and its gazetteer point (nulls when the
    gazetteer has no entry for it).

    The entries are filtered to the address's key before anything else, and
    the winning entry is a global aggregate, which always yields one row; no
    join is needed for a single address."""
    key = address_key(F.lit(address))
    located = entries.filter(
        (address_key("address") == key) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    best = located.agg(F.min(F.struct("priority", "latitude", "longitude")).alias("best"))
    return best.select(
        F.lit(address).alias("address"),
        F.col("best.latitude").alias("latitude"),
        F.col("best.longitude").alias("longitude"),
    )
