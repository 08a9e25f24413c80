"""Sources: HTML tables, coordinates, responses, catalog and gazetteer on
small rows built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import same_rows
from venuescope.sources.catalog import venue_catalog_current, venue_catalog_quarantine
from venuescope.sources.gazetteer import fill_missing_points, geocode_lookup
from venuescope.sources.html_tables import parse_first_table, postal_page_quarantine, postal_page_rows
from venuescope.sources.points import postcode_point_conflicts, postcode_points_clean, postcode_points_quarantine
from venuescope.sources.responses import (
    response_decode_quarantine,
    responses_at_limit,
    venues_from_responses,
)
from venuescope.sources.tables import POSTAL_PAGES, VENUE_RESPONSES, VENUES

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 4, day, hour, tzinfo=UTC)


HEADER = "<tr><th>Postcode</th><th>Borough</th><th>Neighbourhood</th></tr>"


def page(*rows: str, extra: str = "") -> str:
    return f"<html><body><p>x</p><table>{HEADER}{''.join(rows)}</table>{extra}</body></html>"


def test_parser_cells_entities_links_and_implied_tags():
    html = (
        "<!-- <table><tr><td>comment</td></tr></table> -->"
        "<table><tr><th>Postcode<th>Borough<th>Neighbourhood"
        "<tr><td> A1B 2C3\n<td><a href='/b'>East &amp; West</a> <td>Caf&#233;&nbsp;"
        "<tr><td>X<td>Y<td><table><tr><td>inner</td></tr></table>Z</td></tr>"
        "</table><table><tr><td>decoy</td></tr></table>"
    )
    found, rows = parse_first_table(html)
    assert found
    assert rows[0] == ["Postcode", "Borough", "Neighbourhood"]
    assert rows[1] == ["A1B 2C3", "East & West", "Café"]
    assert rows[2] == ["X", "Y", "innerZ"]
    assert len(rows) == 3


def test_parser_without_table():
    assert parse_first_table("<html><p>no table</p><br></html>") == (False, [])
    assert parse_first_table(None) == (False, [])


def test_page_rows_choose_latest_usable_fetch(spark):
    # Made-up pages: a refetch, a later failed fetch, a table-free page.
    url = "https://example.test/codes?page=1"
    rows = [
        (1, url, ts(1), 200, page("<tr><td>A1A 1A1</td><td>East Larkport</td><td>Old</td></tr>",
                                  "<tr><td>A1A 1A2</td><td>East Larkport</td><td>Gone</td></tr>")),
        (2, url, ts(2), 200, page("<tr><td>A1A 1A1</td><td>East Larkport</td><td>New</td></tr>")),
        (3, url, ts(3), 503, None),
        (4, "https://example.test/about", ts(1), 200, "<html><p>About</p></html>"),
        (5, "https://example.test/empty", ts(1), 200, ""),
    ]
    pages = spark.createDataFrame(rows, POSTAL_PAGES)
    got = [tuple(r) for r in postal_page_rows(pages).select("page_id", "row_pos", "postcode", "neighbourhood").collect()]
    assert got == [(2, 1, "A1A 1A1", "New")]
    reasons = {r.page_id: r.reason for r in postal_page_quarantine(pages).collect()}
    assert reasons == {1: "superseded", 3: "http_status", 4: "no_table", 5: "no_html"}


def test_points_validation_and_conflicts(spark):
    rows = [
        ("a1b 2c3 ", 42.0, -80.0),
        ("A1B 2C3", 42.0, -80.0),
        ("B2C 3D4", 42.1, -80.1),
        ("B2C 3D4", 42.2, -80.1),
        ("C3D 4E5", None, -80.0),
        ("D4E 5F6", 0.0, 0.0),
        ("E5F 6G7", 95.0, 0.0),
        ("E5F6G7", 42.0, -80.0),
    ]
    pts = spark.createDataFrame(rows, "postal_code string, latitude double, longitude double")
    clean = {r.postal_code: (r.latitude, r.longitude, r.n_rows) for r in postcode_points_clean(pts).collect()}
    assert clean == {"A1B 2C3": (42.0, -80.0, 2)}
    conflicts = [tuple(r) for r in postcode_point_conflicts(pts).collect()]
    assert conflicts == [("B2C 3D4", 2, 2, 42.1, 42.2)]
    reasons = sorted((r.normalised_code, r.reason) for r in postcode_points_quarantine(pts).collect())
    assert reasons == [
        ("B2C 3D4", "conflict"), ("B2C 3D4", "conflict"), ("C3D 4E5", "no_point"),
        ("D4E 5F6", "zero_point"), ("E5F 6G7", "out_of_range"), ("E5F6G7", "bad_code"),
    ]


def _response(rid, postcode, day, status, body):
    return (rid, postcode, "Name", 42.0, -80.0, 500, 2, ts(day), ts(day, 1), status, body)


ITEM = '{"venue":{"id":"%s","name":"V%s","location":{"lat":42.0,"lng":-80.0},"categories":%s}}'


def _body(items, groups_extra=""):
    return '{"response":{"totalResults":9,"groups":[{"items":[%s]}%s]}}' % (",".join(items), groups_extra)


def test_responses_decode_choose_and_quarantine(spark):
    # Made-up response bodies, including malformed ones.
    rows = [
        _response(1, "A", 1, 200, _body([ITEM % ("a1", 1, '[{"name":"Pub"}]')])),
        _response(2, "A", 2, 200, _body([ITEM % ("a2", 2, "[]"), ITEM % ("a3", 3, '[{"name":"Spa"}]')],
                                        ',{"items":[' + ITEM % ("fake", 0, "[]") + "]}")),
        _response(3, "A", 3, 429, '{"meta":{"code":429},"response":{}}'),
        _response(4, "B", 1, 200, "{bad"),
        _response(5, "C", 1, 200, '{"response":{}}'),
        _response(6, "D", 1, 200, '{"response":{"groups":[]}}'),
        _response(7, "E", 1, 200, None),
        _response(8, "F", 1, 200, '{"response":{"groups":"x"}}'),
    ]
    responses = spark.createDataFrame(rows, VENUE_RESPONSES)
    got = [(r.postcode, r.item_pos, r.venue_ref, r.venue_category) for r in venues_from_responses(responses).collect()]
    assert sorted(got) == [("A", 0, "a2", None), ("A", 1, "a3", "Spa")]
    reasons = {r.response_id: r.reason for r in response_decode_quarantine(responses).collect()}
    assert reasons == {3: "http_status", 4: "bad_json", 5: "no_groups", 7: "bad_json", 8: "no_groups"}
    capped = [(r.postcode, r.n_items, r.limit_n, r.total_results) for r in responses_at_limit(responses).collect()]
    assert capped == [("A", 2, 2, 9)]


def _venue(vid, day, closed=False, lat=42.0, name="v", cats=(("Pub",),)):
    categories = [(1, c[0], True) for c in cats]
    return (vid, f"ref{vid}", name, lat, -80.0, categories, None, "A1A 1A1", "Larkport", None, None, closed,
            dt.datetime(2025, 1, day, tzinfo=UTC))


def test_catalog_merge(spark):
    rows = [
        _venue(1, 1, name="old"), _venue(1, 3, name="new"), _venue(1, 3, name="new"),
        _venue(2, 2), _venue(2, 5, closed=True), _venue(2, 4, name="revived?"),
        _venue(3, 1, lat=None, cats=()),
        _venue(4, 1, lat=0.0),
    ]
    venues = spark.createDataFrame(rows, VENUES)
    current = {r.venue_id: r for r in venue_catalog_current(venues).collect()}
    assert sorted(current) == [1, 3, 4]
    assert current[1].venue == "new" and current[3].venue_category is None
    again = venue_catalog_current(venues.unionByName(venues))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in current.values())
    reasons = {r.venue_id: r.reason for r in venue_catalog_quarantine(venue_catalog_current(venues)).collect()}
    assert reasons == {3: "no_point"}


def test_catalog_zero_point_reason(spark):
    venues = spark.createDataFrame([_venue(4, 1, lat=0.0)], VENUES).withColumn("longitude", F.lit(0.0))
    reasons = {r.venue_id: r.reason for r in venue_catalog_quarantine(venue_catalog_current(venues)).collect()}
    assert reasons == {4: "zero_point"}


@pytest.fixture()
def gazetteer_rows(spark):
    # Made-up gazetteer entries: case and padding vary, lower priority wins.
    rows = [
        (" a1b 2c3 ", 42.0, -80.0, 2, "survey"),
        ("A1B 2C3", 42.5, -80.5, 1, "import"),
        ("A1B 2C3", 42.4, -80.5, 1, "manual"),
        ("a1b2c3", 40.0, -70.0, 0, "partner"),
        ("junk", None, None, 0, "import"),
    ]
    return spark.createDataFrame(rows, "address string, latitude double, longitude double, priority bigint, source string")


def test_geocode_lookup_and_fill(spark, gazetteer_rows):
    areas = spark.createDataFrame(
        [("A1B 2C3", "East", "n1", None, None), ("A1B 2C3", "East", "n1", None, None),
         ("Z9Z 9Z9", "East", "n2", None, None), ("B1B 1B1", "East", "n3", 41.0, -79.0)],
        "postcode string, borough string, neighbourhood string, latitude double, longitude double",
    )
    looked = sorted((r.postcode, r.latitude, r.longitude) for r in geocode_lookup(areas, gazetteer_rows).collect())
    assert looked == [("A1B 2C3", 42.4, -80.5), ("A1B 2C3", 42.4, -80.5), ("B1B 1B1", None, None), ("Z9Z 9Z9", None, None)]
    filled = sorted((r.postcode, r.latitude, r.point_source) for r in fill_missing_points(areas, gazetteer_rows).collect())
    assert filled == [("A1B 2C3", 42.4, "gazetteer"), ("A1B 2C3", 42.4, "gazetteer"),
                      ("B1B 1B1", 41.0, "points"), ("Z9Z 9Z9", None, None)]


def test_coordinates_csv_round_trip(spark, odd_dir, tmp_path):
    from venuescope.sources.tables import read_coordinates_csv, read_table

    points = read_table(spark, odd_dir, "postcode_points")
    target = str(tmp_path / "points_csv")
    headed = points.toDF("Postal Code", "Latitude", "Longitude")
    headed.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(target)
    back = read_coordinates_csv(spark, target)
    assert back.schema == points.schema
    ok, report = same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in points.collect()])
    assert ok, report


def test_bodies_that_only_look_usable_lose_to_an_older_good_one(spark):
    # Bodies made up for the test: text after the object, and a string for the groups.
    good = '{"response":{"groups":[{"items":[{"venue":{"id":"v","name":"n"}}]}]}}'
    bodies = [good, good + " x", '{"response":{"groups":"[1]"}}', good + "," + good]
    rows = [(i, "P", "N", 1.0, 2.0, 500, 100, dt.datetime(2026, 5, 1 + i), 200, b) for i, b in enumerate(bodies)]
    schema = "response_id long, postcode string, neighbourhood string, latitude double, longitude double, radius_m int, limit_n int, requested_at timestamp, http_status int, body string"
    responses = spark.createDataFrame(rows, schema)
    reasons = {r.response_id: r.reason for r in response_decode_quarantine(responses).collect()}
    assert reasons == {1: "bad_json", 2: "no_groups", 3: "bad_json"}
    found = venues_from_responses(responses)
    assert [r.venue_ref for r in found.collect()] == ["v"]


def test_spans_cover_rows_and_columns():
    # A table made up for the test.
    html = (
        "<table><tr><th>B<th>P<th>A<th>R</tr><tr><td rowspan=2>b1<td rowspan='9'>p1<td colspan=2>both</tr>"
        "<tr><td>a2<td>r2</tr><tr><td rowspan=0 colspan=x>b2<td>a3</tr><tr></tr></table>"
    )
    assert parse_first_table(html) == (
        True, [["B", "P", "A", "R"], ["b1", "p1", "both", "both"], ["b1", "p1", "a2", "r2"], ["b2", "p1", "a3"], [None, "p1"]]
    )
