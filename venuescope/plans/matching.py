"""Matching venues of stored searches to the catalog by name and place, as for a
source that shares no ids with it.

Two venues can be the same if they lie within ``reach_m`` and one name holds all
words of the other, as after "Blue Fox" became "Blue Fox (new location)".  The
longest word of the shorter name then occurs in the other name too, so candidates
are joined on grid cell and word, and no others are compared.  The closest pairs
are matched first, and no venue is matched twice: that keeps a closed outlet of a
chain from taking the place of the outlet next door.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuescope.functions.geo import haversine_m
from venuescope.operators.spatial import CellGrid
from venuescope.sources.catalog import trusted_venues
from venuescope.sources.sinks import write_table


def name_words(name: Column) -> Column:
    """The distinct words of a name in lower case; a name without letters and
    digits is one word."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    return F.when(F.size(words) > 0, words).otherwise(F.array(F.trim(name)))


def _longest(words: Column) -> Column:
    return F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]


def _named_places(venues: DataFrame, key: str, prefix: str) -> DataFrame:
    """One venue for each name and point, the one of the smallest ``key``."""
    named = trusted_venues(venues).filter(F.trim("venue") != "")
    places = named.groupBy("venue", "latitude", "longitude").agg(F.min(key).alias(key))
    return places.select(key, *[F.col(c).alias(f"{prefix}_{c}") for c in ("venue", "latitude", "longitude")])


def _candidates(asked: DataFrame, known: DataFrame, reach_m: float) -> DataFrame:
    """``venue_ref``, ``venue_id`` and ``gap`` of all pairs that can be the same
    venue.  The smallest gap is the likeliest: by whole metres, then equal names.

    A venue goes to the join once for each cell and word, so its rows are short: cell
    and word are one number, and the words are taken from the name again for the
    pairs within reach."""
    grid = CellGrid(reach_m, cell_m=2 * reach_m)
    band, cell = grid.venue_cell(F.col("known_latitude"), F.col("known_longitude"))
    known_at = F.array(F.struct(band.alias("band"), cell.cast("long").alias("cell")))
    asked_at = grid.covering_cells(F.col("asked_latitude"), F.col("asked_longitude"))
    asked_words, known_words = name_words(F.col("asked_venue")), name_words(F.col("known_venue"))

    def dealt(frame: DataFrame, cells: Column, words: Column) -> DataFrame:
        placed = frame.select("*", F.explode(cells).alias("at"), words.alias("words")).select("*", F.explode("words").alias("word"))
        return placed.select(*frame.columns, F.xxhash64("at.band", "at.cell", "word").alias("place"))

    grown = dealt(asked, asked_at, F.array(_longest(asked_words))).join(dealt(known, known_at, known_words), "place")
    shortened = dealt(asked, asked_at, asked_words).join(dealt(known, known_at, F.array(_longest(known_words))), "place")
    distance = haversine_m("asked_latitude", "asked_longitude", "known_latitude", "known_longitude")
    held = F.size(F.array_except(asked_words, known_words)) == 0
    holds = F.size(F.array_except(known_words, asked_words)) == 0
    near = distance <= reach_m
    pairs = grown.filter(near & held).unionByName(shortened.filter(near & holds & ~held)).withColumn("distance_m", distance)
    gap = F.struct(F.round("distance_m").alias("metres"), (F.col("asked_venue") != F.col("known_venue")).alias("renamed"), "distance_m")
    return pairs.select("venue_ref", "venue_id", gap.alias("gap"))


def closest_matches(pairs: DataFrame) -> DataFrame:
    """``venue_ref`` and ``venue_id`` of pairs chosen from the smallest ``gap`` on,
    each venue once.

    A pair that is the best of both its venues is chosen, and the others of these
    venues go.  That repeats until no pair is left; the smallest of all is always
    chosen, so it ends.
    """
    left = write_table(pairs, "match_candidates")
    chosen = left.select("venue_ref", "venue_id").limit(0)
    while not left.isEmpty():
        rank = F.min(F.struct("gap", "venue_ref", "venue_id")).alias("best")
        best = left.groupBy("venue_ref").agg(rank).select("best.*")
        mutual = best.join(left.groupBy("venue_id").agg(rank).select("best.venue_ref", "best.venue_id"), ["venue_ref", "venue_id"], "left_semi")
        mutual = write_table(mutual.select("venue_ref", "venue_id"), "matched_venues")
        chosen = chosen.union(mutual)
        left = left.join(mutual.select("venue_ref"), "venue_ref", "left_anti").join(mutual.select("venue_id"), "venue_id", "left_anti")
        left = write_table(left, "match_candidates")
    return chosen


def match_response_venues(found: DataFrame, current: DataFrame, reach_m: float = 100.0) -> DataFrame:
    """Each ``venue_ref`` of the response venues ``found`` with the ``venue_id`` of
    the current catalog venue that is the same place, or null.

    The catalog's own ``venue_ref`` isn't read.  Venues without a name or a trusted
    point stay without a match, and so do all but one of those that share both.
    """
    described = found.filter(F.col("venue_ref").isNotNull()).groupBy("venue_ref").agg(
        F.max(F.struct("venue", F.col("venue_latitude").alias("latitude"), F.col("venue_longitude").alias("longitude"))).alias("v")
    )
    described = write_table(described.select("venue_ref", "v.*"), "response_venues")
    pairs = _candidates(_named_places(described, "venue_ref", "asked"), _named_places(current, "venue_id", "known"), reach_m)
    return described.select("venue_ref").join(closest_matches(pairs), "venue_ref", "left").select("venue_ref", "venue_id")
