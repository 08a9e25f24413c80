"""Sites by the people around them: the residents that several sites reach
together, and the restaurant spending that a new outlet could draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.functions.text import RESTAURANT
from venuescope.operators.spatial import radius_candidates
from venuescope.plans.proximity import AREA_POINT, area_points, competitors
from venuescope.plans.sites import latest_surveys
from venuescope.sources.sinks import write_table

# A new outlet's customers live at most this far away.
REACH_M = 1000.0
# First sites from which a set is built up; the best set counts.
STARTS = 64


def customer_postcodes(all_areas: DataFrame, clean_points: DataFrame, surveys: DataFrame) -> DataFrame:
    """Every located postcode of ``all_areas`` with its latest survey."""
    postcodes = all_areas.select(F.col("postcode").alias("postal_code")).distinct()
    located = clean_points.join(postcodes, "postal_code", "left_semi").select(
        F.col("postal_code").alias("postcode"), F.col("latitude").alias("venue_latitude"), F.col("longitude").alias("venue_longitude")
    )
    return located.join(latest_surveys(surveys), "postcode", "left")


def site_revenue_potential(directory: DataFrame, customers: DataFrame, current: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """The yearly restaurant spending that a new outlet could draw in each area.
    Each postcode shares its spending equally among the restaurants in reach, the
    new one included."""
    spending = F.coalesce(F.col("households") * F.col("restaurant_spending"), F.lit(0.0))
    homes = customers.select("postcode", "venue_latitude", "venue_longitude", spending.alias("budget"))
    restaurants = competitors(current, RESTAURANT).groupBy(
        F.col("latitude").alias("venue_latitude"), F.col("longitude").alias("venue_longitude")
    ).agg(F.count(F.lit(1)).alias("held"))
    points = homes.select(F.col("venue_latitude").alias("latitude"), F.col("venue_longitude").alias("longitude")).distinct()
    around = radius_candidates(points, restaurants, reach_m).groupBy(
        F.col("latitude").alias("venue_latitude"), F.col("longitude").alias("venue_longitude")
    ).agg(F.sum("held").alias("restaurants"))
    share = F.col("budget") / (F.coalesce("restaurants", F.lit(0)) + 1)
    homes = homes.join(around, ["venue_latitude", "venue_longitude"], "left").select(
        "postcode", "venue_latitude", "venue_longitude", share.alias("share")
    )
    areas = area_points(directory)
    reached = radius_candidates(areas.select("latitude", "longitude").distinct(), homes, reach_m).groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n_postcodes"), F.sum("share").alias("potential")
    )
    found = areas.join(reached, ["latitude", "longitude"], "left").fillna(0, ["n_postcodes", "potential"])
    return found.select(*AREA_POINT, "n_postcodes", "potential")


def joint_site_selection(candidates: DataFrame, customers: DataFrame, n: int = 2, reach_m: float = REACH_M,
                         starts: int = STARTS) -> DataFrame:
    """``n`` areas of ``candidates`` that reach many residents together: ``rank``,
    the area, ``residents`` that it reaches alone and ``residents_added``, which no
    site of a smaller rank reaches.  All areas if there are no more than ``n``.

    The best first site alone may stand between two better ones.  So a set is built
    up greedily from each of the ``starts`` areas with the most residents, all at the
    same time, and the one that reaches the most is taken.  Only the starts and the
    chosen set reach the driver.
    """
    areas = area_points(candidates).withColumn("site", F.to_json(F.struct(*AREA_POINT)))
    homes = customers.select(
        F.col("postcode").alias("home"), "venue_latitude", "venue_longitude", F.coalesce("population", F.lit(0)).alias("people")
    )
    near = radius_candidates(areas.select("latitude", "longitude").distinct(), homes, reach_m)
    reach = areas.join(near, ["latitude", "longitude"]).select("site", "home", "people")
    reach = write_table(reach, "site_reach")
    alone = areas.join(reach.groupBy("site").agg(F.sum("people").alias("residents")), "site", "left").fillna(0, ["residents"])
    alone = write_table(alone, "site_residents")

    first = [r.site for r in alone.orderBy(F.desc("residents"), "site").limit(starts).select("site").collect()]
    if not first:
        return alone.select(F.lit(1).alias("rank"), *AREA_POINT, "residents", F.col("residents").alias("residents_added"))
    begun = F.explode(F.array(*[F.lit(site) for site in first])).alias("start")
    options = alone.select(begun, "site", "residents")
    chosen = alone.filter(F.col("site").isin(first)).select(
        F.col("site").alias("start"), "site", F.lit(1).alias("rank"), F.col("residents").alias("residents_added")
    )
    for rank in range(2, n + 1):
        covered = chosen.join(reach, "site").select("start", "home").distinct()
        known = covered.join(reach, "home").groupBy("start", "site").agg(F.sum("people").alias("known"))
        added = (F.col("residents") - F.coalesce("known", F.lit(0))).alias("added")
        left = options.join(chosen, ["start", "site"], "left_anti").join(known, ["start", "site"], "left")
        best = left.groupBy("start").agg(F.min(F.struct((-added).alias("less"), "site")).alias("b"))
        more = best.select("start", "b.site", F.lit(rank).alias("rank"), (-F.col("b.less")).alias("residents_added"))
        chosen = write_table(chosen.unionByName(more), "site_sets")
    total = chosen.groupBy("start").agg(F.sum("residents_added").alias("total"))
    winner = total.orderBy(F.desc("total"), "start").limit(1).select("start")
    return chosen.join(winner, "start", "left_semi").join(alone, "site").select("rank", *AREA_POINT, "residents", "residents_added")
