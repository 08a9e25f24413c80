"""Runnable jobs: each is a function of ``(spark, data_dir)`` that reads the
input tables under ``data_dir`` and returns a DataFrame.

Jobs whose result feeds several later steps write it once as a table (see
``sources.sinks``) and continue from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.functions.text import ordinal_label
from venuescope.operators import profiles as prof
from venuescope.operators.clustering import centre_weights, kmeans_segments
from venuescope.operators.spatial import radius_join
from venuescope.plans import analysis, competition, customers, matching, pipeline, proximity, quality, report, segments, sites, stability
from venuescope.plans import areas as area_plans
from venuescope.sources import catalog, gazetteer, html_tables, layers, points, responses
from venuescope.sources.sinks import write_table
from venuescope.sources.tables import Tables
from venuescope.session import new_run_dir

# Address used to centre the maps.
CITY_ADDRESS = "Larkport, XL"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _written_pairs(t: Tables) -> DataFrame:
    return write_table(pipeline.area_venues(t), "area_venues")


# ---------------------------------------------------------------- sources

def postal_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the first table of each url's latest usable page fetch.
    Fetches without a table are written aside with status and reason."""
    status = write_table(html_tables.fetch_status(_t(spark, root).postal_pages), "postal_fetches")
    write_table(html_tables.fetches_without_table(status), "postal_fetches_without_table")
    return html_tables.postal_rows_of(status)


def census_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Residents by age group from the latest usable fetch of each census
    page.  Fetches without a table are written aside with status and reason."""
    status = write_table(html_tables.fetch_status(_t(spark, root).census_pages), "census_fetches")
    write_table(html_tables.fetches_without_table(status), "census_fetches_without_table")
    return html_tables.census_page_rows(status)


def postal_page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Page fetches that contribute no rows, with the reason."""
    status = html_tables.fetch_status(_t(spark, root).postal_pages)
    return html_tables.unused_fetches(write_table(status, "postal_fetches"))  # read twice, parsed once


def postcode_points_clean(spark: SparkSession, root: str) -> DataFrame:
    """One trusted point per normalised postcode.  Invalid rows and rows of
    conflicting codes are written aside with their reason."""
    rows = _t(spark, root).postcode_points
    write_table(points.postcode_points_quarantine(rows), "postcode_points_left_out")
    return points.postcode_points_clean(rows)


def postcode_point_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Postcodes whose valid coordinate rows disagree."""
    return points.postcode_point_conflicts(_t(spark, root).postcode_points)


def venue_catalog_current(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One current row per open venue.  The versions are merged into the
    current-venues table at ``table``, by default a new one."""
    table = table or new_run_dir(spark, "tables/venues_current")
    catalog.merge_versions(_t(spark, root).venues, table)
    return catalog.written_catalog(spark, table)


def venue_catalog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current venues whose point is unusable for distance work."""
    return catalog.venue_catalog_quarantine(pipeline.current_venues(_t(spark, root)))


def venues_from_responses(spark: SparkSession, root: str) -> DataFrame:
    """Stored responses flattened to one row per area and returned venue,
    written as the response area-venue table.  Unusable responses are written
    aside with their reason."""
    write_table(responses.response_decode_quarantine(_t(spark, root).venue_responses), "responses_left_out")
    return write_table(pipeline.response_venues(_t(spark, root)), "response_area_venues")


def response_decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable stored responses, with the reason."""
    return responses.response_decode_quarantine(_t(spark, root).venue_responses)


def responses_at_limit(spark: SparkSession, root: str) -> DataFrame:
    """Chosen responses whose item list reached the request limit."""
    return responses.responses_at_limit(_t(spark, root).venue_responses)


def late_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses that arrived more than a day after the request."""
    return responses.late_responses(_t(spark, root).venue_responses)


def geocode_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer point of each directory row's postcode."""
    t = _t(spark, root)
    return gazetteer.geocode_lookup(pipeline.directory(t), t.geocode_entries)


def areas_missing_points_geocoded(spark: SparkSession, root: str) -> DataFrame:
    """Directory rows with missing points filled from the gazetteer."""
    t = _t(spark, root)
    return gazetteer.fill_missing_points(pipeline.directory(t), t.geocode_entries)


def map_centre(spark: SparkSession, root: str) -> DataFrame:
    """The gazetteer point of the city's own address."""
    return gazetteer.locate_address(spark, _t(spark, root).geocode_entries, CITY_ADDRESS)


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each input table."""
    return quality.table_shapes(spark, root)


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and distinct first-column values per input table."""
    return quality.duplicate_row_report(spark, root)


# ---------------------------------------------------------------- areas

def all_areas(spark: SparkSession, root: str) -> DataFrame:
    """Located rows per postcode and borough, every borough; written."""
    return pipeline.written_all_areas(_t(spark, root))


def area_directory(spark: SparkSession, root: str) -> DataFrame:
    """The located area directory of the city's boroughs; written."""
    return pipeline.written_directory(_t(spark, root))


def head_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five directory rows in a stable order."""
    return area_plans.head_preview(pipeline.directory(_t(spark, root)), 5)


def shared_area_names(spark: SparkSession, root: str) -> DataFrame:
    """Names held by several postcodes."""
    return area_plans.shared_area_names(pipeline.directory(_t(spark, root)))


def areas_without_points(spark: SparkSession, root: str) -> DataFrame:
    """Directory areas without coordinates."""
    return area_plans.areas_without_points(pipeline.directory(_t(spark, root)))


# ---------------------------------------------------------------- search

def radius_venue_search(spark: SparkSession, root: str) -> DataFrame:
    """Each located area with its nearest 100 venues within 500 m; written
    as the area-venue table."""
    return _written_pairs(_t(spark, root))


def first_area_search(spark: SparkSession, root: str, position: int = 0) -> DataFrame:
    """The search around the first located directory area, or the one at
    another ``position``."""
    t = _t(spark, root)
    first = area_plans.located_area_at(pipeline.written_directory(t), position)
    pairs = radius_join(first, pipeline.searchable_venues(pipeline.search_catalog(t)),
                        pipeline.RADIUS_M, pipeline.VENUE_LIMIT)
    return pairs.select("venue_id", "venue", "venue_category", "venue_latitude", "venue_longitude", "distance_m")


def areas_at_limit(spark: SparkSession, root: str) -> DataFrame:
    """Areas whose search was cut off by the venue limit."""
    t = _t(spark, root)
    venues = pipeline.searchable_venues(pipeline.search_catalog(t))
    return analysis.areas_at_limit(pipeline.written_directory(t), venues, pipeline.RADIUS_M, pipeline.VENUE_LIMIT)


def venues_in_several_areas(spark: SparkSession, root: str) -> DataFrame:
    """Venues inside the circles of several areas."""
    return analysis.venues_in_several_areas(pipeline.area_venues(_t(spark, root)))


def area_venues_union(spark: SparkSession, root: str) -> DataFrame:
    """Search pairs and response pairs in one table, tagged by source."""
    t = _t(spark, root)
    cols = ["postcode", "neighbourhood", "latitude", "longitude", "venue",
            "venue_latitude", "venue_longitude", "venue_category"]
    search = pipeline.area_venues(t).select(F.lit("search").alias("source"), *cols)
    resp = pipeline.response_venues(t).select(F.lit("response").alias("source"), *cols)
    return search.unionByName(resp)


# ---------------------------------------------------------------- profiles

def area_venue_column_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and non-null venue values per name."""
    pairs = pipeline.area_venues(_t(spark, root))
    return prof.column_counts(pairs, "neighbourhood", ["venue", "venue_latitude", "venue_longitude", "venue_category"])


def distinct_category_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct venue categories among the pairs."""
    return prof.distinct_category_count(pipeline.area_venues(_t(spark, root)))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per category, most common first."""
    return prof.category_counts(pipeline.area_venues(_t(spark, root)))


def area_category_indicators(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per category for every pair."""
    pairs = _written_pairs(_t(spark, root))
    return prof.one_hot(pairs, prof.vocabulary(pairs))


def area_category_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each name's share of venues per category (long form)."""
    return prof.category_frequency(pipeline.area_venues(_t(spark, root)))


def area_category_profiles_wide(spark: SparkSession, root: str) -> DataFrame:
    """Profiles as one row per name and one column per category."""
    pairs = _written_pairs(_t(spark, root))
    return prof.profiles_wide(prof.category_frequency(pairs), prof.vocabulary(pairs))


def area_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each name's ten most common categories, padded from the vocabulary."""
    pairs = _written_pairs(_t(spark, root))
    return prof.top_n_per_group(
        prof.category_frequency(pairs), prof.vocabulary(pairs, first=segments.TOP_N), segments.TOP_N, names=pairs
    )


def area_top_categories_wide(spark: SparkSession, root: str) -> DataFrame:
    """The ranking as one row per name with ten columns."""
    return prof.top_n_wide(area_top_categories(spark, root), segments.TOP_N)


def rank_ordinal_labels(spark: SparkSession, root: str) -> DataFrame:
    """English ordinal label of each rank of the ranking."""
    ranks = area_top_categories(spark, root).select("rank").distinct()
    return ranks.select("rank", ordinal_label("rank").alias("label"))


def area_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-order category shares per name."""
    pairs = _written_pairs(_t(spark, root))
    return prof.feature_vectors(prof.category_frequency(pairs), prof.vocabulary(pairs), names=pairs)


def restaurant_share_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Each name's share of restaurant pairs."""
    shares = prof.pattern_share(pipeline.area_venues(_t(spark, root)), "neighbourhood", "Restaurant")
    return shares.select("neighbourhood", "n_pairs", F.col("n_matching").alias("n_restaurants"), "share")


def category_group_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each name's shares per top-level taxonomy group."""
    t = _t(spark, root)
    return analysis.category_group_profiles(pipeline.area_venues(t), t.venue_categories)


def restaurant_pattern_check(spark: SparkSession, root: str) -> DataFrame:
    """The 'Restaurant' substring rule against the taxonomy."""
    t = _t(spark, root)
    return analysis.restaurant_pattern_check(pipeline.area_venues(t), t.venue_categories)


def area_distance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Venues kept and their distances per area."""
    return analysis.area_distance_stats(pipeline.area_venues(_t(spark, root)))


def borough_summary(spark: SparkSession, root: str) -> DataFrame:
    """Areas, located areas, pairs, restaurants and competitors per borough."""
    t = _t(spark, root)
    everything = pipeline.written_all_areas(t)
    pairs = pipeline.search_pairs(area_plans.narrow_to_city(everything), pipeline.search_catalog(t))
    return analysis.borough_summary(everything, pairs)


def approx_distinct_categories_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct categories per borough."""
    return analysis.approx_distinct_categories_by_borough(pipeline.area_venues(_t(spark, root)))


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile distance per borough."""
    return analysis.approx_distance_quantiles(pipeline.area_venues(_t(spark, root)))


def approx_top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten most common categories with bounded counts."""
    return analysis.approx_top_categories(pipeline.area_venues(_t(spark, root)))


# ---------------------------------------------------------------- competition

def top_restaurant_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent restaurant categories among the pairs."""
    return prof.top_pattern_categories(pipeline.area_venues(_t(spark, root)), "Restaurant", 10)


def restaurant_density(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant pairs per name."""
    return competition.restaurant_density(pipeline.area_venues(_t(spark, root)))


def competitor_density(spark: SparkSession, root: str) -> DataFrame:
    """Competitor pairs per name."""
    return competition.competitor_density(pipeline.area_venues(_t(spark, root)))


def response_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per postcode, overlap of response venues and search venues."""
    t = _t(spark, root)
    current = pipeline.current_venues(t)
    search = pipeline.search_pairs(pipeline.written_directory(t), current)
    return analysis.response_source_agreement(pipeline.response_venues(t), search, current)


def response_venues_not_current(spark: SparkSession, root: str) -> DataFrame:
    """Response venues that are closed or unknown in the catalog."""
    t = _t(spark, root)
    return analysis.response_venues_not_current(pipeline.response_venues(t), pipeline.current_venues(t), t.venues)


# ---------------------------------------------------------------- segments

class _Segmented:
    """Directory, pairs and segmentation of one run, computed once."""

    def __init__(self, spark: SparkSession, root: str, source: str = "search"):
        t = _t(spark, root)
        self.t = t
        self.directory = pipeline.written_directory(t)
        if source == "search":
            self.pairs = write_table(
                pipeline.search_pairs(self.directory, pipeline.search_catalog(t)), "area_venues"
            )
        else:
            self.pairs = write_table(pipeline.response_venues(t), "response_area_venues")
        self.model = segments.fit_segments(self.pairs)
        self.segments = write_table(segments.attach_segments(self.directory, self.model), "segments")

    def competitors(self) -> DataFrame:
        return competition.competitor_density(self.pairs)

    def restaurants(self) -> DataFrame:
        return competition.restaurant_density(self.pairs)


def kmeans_area_labels(spark: SparkSession, root: str) -> DataFrame:
    """K-means label and centre distance per area name."""
    t = _t(spark, root)
    pairs = _written_pairs(t)
    features = prof.feature_vectors(prof.category_frequency(pairs), prof.vocabulary(pairs), names=pairs)
    return kmeans_segments(features, segments.CLUSTERS).labels


def cluster_stability(spark: SparkSession, root: str) -> DataFrame:
    """How many names change their group when the clustering is repeated."""
    return stability.cluster_stability(write_table(area_feature_vectors(spark, root), "features"), segments.CLUSTERS)


def segment_count_choice(spark: SparkSession, root: str) -> DataFrame:
    """Cost and silhouette of segmentations with two to ten groups."""
    return stability.segment_count_choice(write_table(area_feature_vectors(spark, root), "features"))


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster's heaviest categories in its centre."""
    t = _t(spark, root)
    pairs = _written_pairs(t)
    model = segments.fit_segments(pairs)
    return centre_weights(model.segmentation, model.vocab)


def area_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every directory row with its cluster label and ten ranked categories."""
    return _Segmented(spark, root).segments


def response_area_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments computed from the stored responses instead of the search."""
    return _Segmented(spark, root, source="response").segments


def cluster_members(spark: SparkSession, root: str) -> DataFrame:
    """The areas of the largest cluster (label 0)."""
    return segments.cluster_members(_Segmented(spark, root).segments, 0)


def competitor_areas(spark: SparkSession, root: str) -> DataFrame:
    """Segmented areas with competitors, with their counts."""
    s = _Segmented(spark, root)
    return competition.competitor_areas(s.segments, s.competitors())


def competitors_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    """Areas and competitors per cluster."""
    s = _Segmented(spark, root)
    return competition.competitors_by_cluster(s.segments, s.competitors())


def site_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """The two recommended areas."""
    s = _Segmented(spark, root)
    return competition.site_recommendation(s.segments, s.competitors(), s.restaurants())


def west_site_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """The two recommended areas among names west of the city's median
    longitude: the same rule as ``site_recommendation`` with a candidate
    filter for new sites in the west of the city."""
    s = _Segmented(spark, root)
    return competition.site_recommendation(
        s.segments, s.competitors(), s.restaurants(), candidates=competition.west_candidates(s.directory)
    )


def candidate_sites_in_region(
    spark: SparkSession, root: str, box: tuple[float, float, float, float] = (42.01, 42.20, -80.99, -80.80),
    boroughs: tuple[str, ...] = ("Downtown Larkport", "Central Larkport"),
) -> DataFrame:
    """The recommended areas of two regions: a ``box`` (least and greatest
    latitude, then longitude, bounds included) and a list of ``boroughs``.
    The cluster is chosen over the whole city, and counts cover all of it."""
    s = _Segmented(spark, root)
    inside = {
        "box": F.col("latitude").between(*box[:2]) & F.col("longitude").between(*box[2:]),
        "boroughs": F.col("borough").isin(*boroughs),
    }
    found = [
        competition.site_recommendation(
            s.segments, s.competitors(), s.restaurants(), candidates=s.directory.filter(rule).select("neighbourhood")
        ).select(F.lit(region).alias("region"), "rank", "neighbourhood", "competitors", "restaurants")
        for region, rule in inside.items()
    ]
    return found[0].unionByName(found[1])


# ---------------------------------------------------------------- sites

def site_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Residents, spending, restaurants and competitors of every area name."""
    t = _t(spark, root)
    areas = pipeline.written_directory(t)
    return sites.site_demographics(areas, pipeline.search_pairs(areas, pipeline.search_catalog(t)), t.area_demographics)


def cluster_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Residents, spending and restaurants of every cluster."""
    s = _Segmented(spark, root)
    return sites.cluster_demographics(s.segments, s.pairs, s.t.area_demographics)


def areas_like_competitors(spark: SparkSession, root: str) -> DataFrame:
    """How much each name's venue mix differs from that of the names with
    competitors."""
    return sites.areas_like_competitors(_written_pairs(_t(spark, root)))


def competitor_catchment_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Competitors whose catchments overlap, with the areas they share."""
    return sites.competitor_catchment_overlap(_written_pairs(_t(spark, root)), pipeline.RADIUS_M)


def competitors_missed_by_search(spark: SparkSession, root: str) -> DataFrame:
    """Competitors that only the search for their category returned."""
    t = _t(spark, root)
    return sites.competitors_missed_by_search(t.venue_responses, t.category_responses, t.venue_categories)


def venue_category_trend(spark: SparkSession, root: str) -> DataFrame:
    """Venues of each category around each area, month by month."""
    t = _t(spark, root)
    return sites.venue_category_trend(pipeline.written_directory(t), t.venues, pipeline.RADIUS_M)


def _customers(t: Tables, everything: DataFrame) -> DataFrame:
    clean = points.postcode_points_clean(t.postcode_points)
    return write_table(customers.customer_postcodes(everything, clean, t.area_demographics), "customers")


def joint_site_selection(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Sites like the competitors' areas that together reach the most residents."""
    s = _Segmented(spark, root)
    cluster = competition.competitor_cluster(s.segments, s.competitors())
    candidates = s.segments.join(cluster, "cluster_label", "left_semi")
    return customers.joint_site_selection(candidates, _customers(s.t, pipeline.all_areas(s.t)), n)


def site_revenue_potential(spark: SparkSession, root: str) -> DataFrame:
    """The restaurant spending that a new outlet could draw in each area."""
    t = _t(spark, root)
    everything = pipeline.written_all_areas(t)
    directory = area_plans.narrow_to_city(everything)
    return customers.site_revenue_potential(directory, _customers(t, everything), pipeline.search_catalog(t))


# ---------------------------------------------------------------- proximity

# The chain whose outlets are looked at: this name, alone or before a space.
CHAIN = "^Harbour Lane Coffee( |$)"


def nearest_competitor_distance(spark: SparkSession, root: str) -> DataFrame:
    """How far each area is from the nearest competitor, however distant."""
    t = _t(spark, root)
    return proximity.nearest_competitor_distance(pipeline.written_directory(t), pipeline.search_catalog(t))


def chain_outlet_spacing(spark: SparkSession, root: str, pattern: str = CHAIN) -> DataFrame:
    """How close each outlet of a chain lies to the chain's next one."""
    return proximity.chain_outlet_spacing(pipeline.search_catalog(_t(spark, root)), pattern)


def competitor_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Places where competitors crowd together, whatever the area borders."""
    return proximity.competitor_hotspots(pipeline.search_catalog(_t(spark, root)))


def restaurant_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Whether areas with many restaurants lie next to each other, and where."""
    t = _t(spark, root)
    areas = pipeline.written_directory(t)
    return proximity.restaurant_autocorrelation(areas, pipeline.search_pairs(areas, pipeline.search_catalog(t)))


def search_freshness(spark: SparkSession, root: str) -> DataFrame:
    """The age of each area's stored search against the catalog around it."""
    t = _t(spark, root)
    return proximity.search_freshness(t.venue_responses, t.venues)


def venue_entity_match(spark: SparkSession, root: str) -> DataFrame:
    """The catalog venue of each venue of the stored searches, by name and place."""
    t = _t(spark, root)
    return matching.match_response_venues(pipeline.response_venues(t), pipeline.current_venues(t))


# ---------------------------------------------------------------- layers

def _export(layer: DataFrame, name: str) -> DataFrame:
    """Write the layer as a table and as GeoJSON text below the work folder
    and return the written table, so the layer is computed once."""
    written = write_table(layer, name)
    layers.write_layer(written, new_run_dir(written.sparkSession, f"layers/{name}"))
    return written


def area_point_layer(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON marker per located directory area, written as a layer."""
    layer = layers.area_point_layer(pipeline.directory(_t(spark, root)))
    return _export(layer, "area_point_layer")


def cluster_point_layer(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON cluster-coloured marker per located segmented area."""
    layer = layers.cluster_point_layer(_Segmented(spark, root).segments, segments.CLUSTERS)
    return _export(layer, "cluster_point_layer")


def competitor_overlay_layer(spark: SparkSession, root: str) -> DataFrame:
    """Cluster layer plus competitor markers."""
    s = _Segmented(spark, root)
    cluster_layer = layers.cluster_point_layer(s.segments, segments.CLUSTERS)
    return _export(layers.competitor_overlay_layer(cluster_layer, s.pairs), "competitor_overlay_layer")


# ---------------------------------------------------------------- whole run

def site_selection_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole analysis (areas, catalog, pairs, segments, competition
    tables, map layers and recommended sites), write every output below one
    run folder and return the manifest of written outputs."""
    return report.site_selection_report(_t(spark, root)).manifest()
