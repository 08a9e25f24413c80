"""Reference SQL for the jobs, in DuckDB's dialect.

Each constant states what the job of the same (lower-case) name returns,
written independently of the Spark code: the page rows come from regular
expressions instead of an HTML parser, the radius search is a brute-force
comparison of every area point with every venue, and rankings use window
functions.  The input tables are expected as views under their table names.
The test suite runs each job and its SQL over the same tables and compares
the rows.
"""

from __future__ import annotations

# ------------------------------------------------------------------ building blocks

_CELL_TEXT = r"""
  trim(
    replace(replace(replace(replace(replace(replace(
      list_reduce(regexp_extract_all(c, '&#(\d+);', 1),
                  lambda acc, n: replace(acc, '&#' || n || ';', chr(CAST(n AS INTEGER))), c),
      '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
    ' ' || chr(9) || chr(10) || chr(13) || chr(160))
"""

PAGE_ROWS_CTE = rf"""
fetches AS (
  SELECT page_id, url, fetched_at, http_status, html,
         regexp_matches(coalesce(html, ''), '(?i)<table[\s>/]') AS has_table
  FROM postal_pages
),
chosen_pages AS (
  SELECT page_id, url, fetched_at, regexp_extract(html, '(?is)<table\b.*?</table>') AS tbl
  FROM fetches
  WHERE http_status = 200 AND html IS NOT NULL AND html <> '' AND has_table
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
page_trs AS (
  SELECT page_id, url, fetched_at, unnest(trs) AS tr, unnest(range(0, len(trs))) AS row_idx
  FROM (SELECT *, regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs FROM chosen_pages)
),
page_cells AS (
  SELECT page_id, url, fetched_at, row_idx,
         list_transform(
           list_transform(regexp_extract_all(tr, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1),
                          lambda x: regexp_replace(x, '<[^>]*>', '', 'g')),
           lambda c: {_CELL_TEXT}) AS cells
  FROM page_trs
),
postal_rows AS (
  SELECT url, page_id, fetched_at, CAST(row_idx AS INTEGER) AS row_pos,
         cells[1] AS postcode, cells[2] AS borough, cells[3] AS neighbourhood
  FROM page_cells WHERE row_idx >= 1
)"""

AREAS_CTE = PAGE_ROWS_CTE + r""",
combined AS (
  SELECT postcode, borough, string_agg(neighbourhood, ',' ORDER BY url, row_pos) AS names
  FROM postal_rows
  WHERE borough IS DISTINCT FROM 'Not assigned'
  GROUP BY postcode, borough
),
all_areas AS (
  SELECT c.postcode, c.borough,
         CASE WHEN c.names = 'Not assigned' THEN c.borough ELSE c.names END AS neighbourhood,
         p.latitude, p.longitude
  FROM combined c LEFT JOIN postcode_points p ON p.postal_code = c.postcode
),
area_directory AS (
  SELECT * FROM all_areas WHERE contains(borough, 'Larkport')
)"""

CURRENT_CTE = r"""
newest_versions AS (
  SELECT * FROM venues
  QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY updated_at DESC) = 1
),
current_venues AS (
  SELECT venue_id, venue_ref, name AS venue, latitude, longitude,
         categories[1].name AS venue_category, postal_code, updated_at
  FROM newest_versions WHERE NOT is_closed
)"""

_HAVERSINE = """
  2 * 6371008.8 * asin(sqrt(least(1.0,
    power(sin(radians(v.venue_latitude - p.latitude) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(v.venue_latitude))
      * power(sin(radians(v.venue_longitude - p.longitude) / 2), 2))))
"""

SEARCH_CTE = AREAS_CTE + "," + CURRENT_CTE + rf""",
search_areas AS (
  SELECT * FROM area_directory WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
search_venues AS (
  SELECT venue_id, venue, latitude AS venue_latitude, longitude AS venue_longitude, venue_category
  FROM current_venues WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
area_points AS (SELECT DISTINCT latitude, longitude FROM search_areas),
point_pairs AS (
  SELECT p.latitude, p.longitude, v.*, {_HAVERSINE} AS distance_m
  FROM area_points p CROSS JOIN search_venues v
),
within AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude
                               ORDER BY round(distance_m, 3), venue_id) AS rk
  FROM point_pairs WHERE distance_m <= 500
),
area_venues AS (
  SELECT a.postcode, a.borough, a.neighbourhood, a.latitude, a.longitude,
         w.venue_id, w.venue, w.venue_latitude, w.venue_longitude, w.venue_category, w.distance_m
  FROM search_areas a JOIN within w ON a.latitude = w.latitude AND a.longitude = w.longitude
  WHERE w.rk <= 100
)"""

RESPONSES_CTE = r"""
resp_checked AS (
  SELECT *, CASE
      WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
      WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
      WHEN json_type(body, '$.response.groups') IS DISTINCT FROM 'ARRAY' THEN 'no_groups'
    END AS problem
  FROM venue_responses
),
chosen_responses AS (
  SELECT *, json_extract(body, '$.response.groups[0].items') AS items
  FROM resp_checked WHERE problem IS NULL
  QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY requested_at DESC, response_id DESC) = 1
),
response_items AS (
  SELECT postcode, neighbourhood, latitude, longitude,
         unnest(CAST(items AS JSON[])) AS item, unnest(range(0, len(CAST(items AS JSON[])))) AS pos
  FROM chosen_responses WHERE items IS NOT NULL
),
response_venues AS (
  SELECT postcode, neighbourhood, latitude, longitude, CAST(pos AS INTEGER) AS item_pos,
         json_extract_string(item, '$.venue.id') AS venue_ref,
         json_extract_string(item, '$.venue.name') AS venue,
         CAST(json_extract(item, '$.venue.location.lat') AS DOUBLE) AS venue_latitude,
         CAST(json_extract(item, '$.venue.location.lng') AS DOUBLE) AS venue_longitude,
         json_extract_string(item, '$.venue.categories[0].name') AS venue_category
  FROM response_items
)"""

GAZETTEER_CTE = r"""
gazetteer AS (
  SELECT lower(trim(address, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS key, latitude, longitude
  FROM geocode_entries WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(address, ' ' || chr(9) || chr(10) || chr(13) || chr(160)))
                             ORDER BY priority, latitude, longitude) = 1
)"""

TAXONOMY_CTE = r"""
category_groups AS (
  SELECT c.name AS venue_category,
         min(CASE WHEN c.parent_id IS NULL THEN c.name ELSE p.name END) AS category_group
  FROM venue_categories c LEFT JOIN venue_categories p ON c.parent_id = p.category_id
  GROUP BY c.name
)"""

_VALID_POINTS = r"""
checked_points AS (
  SELECT upper(trim(postal_code, ' ' || chr(9) || chr(10) || chr(13) || chr(160))) AS code, latitude, longitude
  FROM postcode_points
),
valid_points AS (
  SELECT * FROM checked_points
  WHERE regexp_full_match(code, '[A-Z][0-9][A-Z] [0-9][A-Z][0-9]')
    AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)
),
per_code AS (
  SELECT code, count(DISTINCT (latitude, longitude)) AS n_points, count(*) AS n_rows,
         min(latitude) AS min_latitude, max(latitude) AS max_latitude, min(longitude) AS lon
  FROM valid_points GROUP BY code
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}\n"


# ------------------------------------------------------------------ sources

POSTAL_PAGE_ROWS = _with(PAGE_ROWS_CTE, "SELECT * FROM postal_rows")

POSTAL_PAGE_QUARANTINE = _with(PAGE_ROWS_CTE, """
SELECT f.page_id, f.url,
  CASE WHEN f.http_status IS NULL OR f.http_status <> 200 THEN 'http_status'
       WHEN f.html IS NULL OR f.html = '' THEN 'no_html'
       WHEN NOT f.has_table THEN 'no_table'
       ELSE 'superseded' END AS reason
FROM fetches f WHERE f.page_id NOT IN (SELECT page_id FROM chosen_pages)
""")

POSTCODE_POINTS_CLEAN = _with(_VALID_POINTS, """
SELECT code AS postal_code, min_latitude AS latitude, lon AS longitude, n_rows
FROM per_code WHERE n_points = 1
""")

POSTCODE_POINT_CONFLICTS = _with(_VALID_POINTS, """
SELECT code AS postal_code, n_points, n_rows, min_latitude, max_latitude
FROM per_code WHERE n_points >= 2
""")

VENUE_CATALOG_CURRENT = _with(CURRENT_CTE, "SELECT * FROM current_venues")

VENUE_CATALOG_QUARANTINE = _with(CURRENT_CTE, """
SELECT venue_id, CASE
    WHEN latitude IS NULL OR longitude IS NULL THEN 'no_point'
    WHEN latitude = 0 AND longitude = 0 THEN 'zero_point'
    ELSE 'out_of_range' END AS reason
FROM current_venues
WHERE latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)
   OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
""")

VENUES_FROM_RESPONSES = _with(RESPONSES_CTE, "SELECT * FROM response_venues")

RESPONSE_DECODE_QUARANTINE = _with(RESPONSES_CTE, """
SELECT response_id, postcode, problem AS reason FROM resp_checked WHERE problem IS NOT NULL
""")

RESPONSES_AT_LIMIT = _with(RESPONSES_CTE, """
SELECT postcode, response_id, CAST(coalesce(json_array_length(items), 0) AS INTEGER) AS n_items, limit_n,
       CAST(json_extract(body, '$.response.totalResults') AS BIGINT) AS total_results
FROM chosen_responses
WHERE coalesce(json_array_length(items), 0) >= limit_n
""")

LATE_RESPONSES = """
SELECT response_id, postcode, requested_at,
       (epoch_us(received_at) - epoch_us(requested_at)) / 3600000000.0 AS lag_hours
FROM venue_responses
WHERE epoch_us(received_at) - epoch_us(requested_at) > 86400000000
"""

GEOCODE_LOOKUP = _with(AREAS_CTE + "," + GAZETTEER_CTE, """
SELECT a.postcode, a.borough, g.latitude, g.longitude
FROM area_directory a
LEFT JOIN gazetteer g ON g.key = lower(trim(a.postcode, ' ' || chr(9) || chr(10) || chr(13) || chr(160)))
""")

AREAS_MISSING_POINTS_GEOCODED = _with(AREAS_CTE + "," + GAZETTEER_CTE, """
SELECT a.postcode, a.borough, a.neighbourhood,
  CASE WHEN a.latitude IS NOT NULL AND a.longitude IS NOT NULL THEN a.latitude ELSE g.latitude END AS latitude,
  CASE WHEN a.latitude IS NOT NULL AND a.longitude IS NOT NULL THEN a.longitude ELSE g.longitude END AS longitude,
  CASE WHEN a.latitude IS NOT NULL AND a.longitude IS NOT NULL THEN 'points'
       WHEN g.latitude IS NOT NULL THEN 'gazetteer' END AS point_source
FROM area_directory a
LEFT JOIN gazetteer g ON g.key = lower(trim(a.postcode, ' ' || chr(9) || chr(10) || chr(13) || chr(160)))
""")

MAP_CENTRE = _with(GAZETTEER_CTE, """
SELECT 'Larkport, XL' AS address, g.latitude, g.longitude
FROM (SELECT 1) t LEFT JOIN gazetteer g ON g.key = 'larkport, xl'
""")

DUPLICATE_ROW_REPORT = """
SELECT 'postal_pages' AS table_name, (SELECT count(*) FROM postal_pages) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM postal_pages)) AS n_distinct_rows,
       (SELECT count(DISTINCT page_id) FROM postal_pages) AS n_distinct_first
UNION ALL SELECT 'postcode_points', (SELECT count(*) FROM postcode_points),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM postcode_points)),
       (SELECT count(DISTINCT postal_code) FROM postcode_points)
UNION ALL SELECT 'geocode_entries', (SELECT count(*) FROM geocode_entries),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM geocode_entries)),
       (SELECT count(DISTINCT address) FROM geocode_entries)
UNION ALL SELECT 'venue_responses', (SELECT count(*) FROM venue_responses),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM venue_responses)),
       (SELECT count(DISTINCT response_id) FROM venue_responses)
UNION ALL SELECT 'venues', (SELECT count(*) FROM venues),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM venues)),
       (SELECT count(DISTINCT venue_id) FROM venues)
UNION ALL SELECT 'venue_categories', (SELECT count(*) FROM venue_categories),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM venue_categories)),
       (SELECT count(DISTINCT category_id) FROM venue_categories)
"""

# ------------------------------------------------------------------ areas

ALL_AREAS = _with(AREAS_CTE, "SELECT * FROM all_areas")

AREA_DIRECTORY = _with(AREAS_CTE, "SELECT * FROM area_directory")

HEAD_PREVIEW = _with(AREAS_CTE, """
SELECT * FROM area_directory
ORDER BY postcode NULLS LAST, borough NULLS LAST, neighbourhood NULLS LAST,
         latitude NULLS LAST, longitude NULLS LAST
LIMIT 5
""")

SHARED_AREA_NAMES = _with(AREAS_CTE, """
SELECT neighbourhood, count(DISTINCT postcode) AS n_postcodes
FROM area_directory GROUP BY neighbourhood HAVING count(DISTINCT postcode) >= 2
""")

AREAS_WITHOUT_POINTS = _with(AREAS_CTE, """
SELECT DISTINCT postcode, borough, neighbourhood FROM area_directory
WHERE latitude IS NULL OR longitude IS NULL
""")

# ------------------------------------------------------------------ search

RADIUS_VENUE_SEARCH = _with(SEARCH_CTE, "SELECT * FROM area_venues")

FIRST_AREA_SEARCH = _with(SEARCH_CTE, """
SELECT w.venue_id, w.venue, w.venue_category, w.venue_latitude, w.venue_longitude, w.distance_m
FROM (SELECT latitude, longitude FROM search_areas
      ORDER BY postcode, borough, latitude, longitude LIMIT 1) f
JOIN within w ON w.latitude = f.latitude AND w.longitude = f.longitude
WHERE w.rk <= 100
""")

AREAS_AT_LIMIT = _with(SEARCH_CTE, """
SELECT a.postcode, a.borough, a.latitude, a.longitude, c.n_within, c.cutoff_m
FROM (SELECT DISTINCT postcode, borough, latitude, longitude FROM search_areas) a
JOIN (SELECT latitude, longitude, count(*) AS n_within,
             max(CASE WHEN rk = 100 THEN distance_m END) AS cutoff_m
      FROM within GROUP BY latitude, longitude HAVING count(*) > 100) c
  ON a.latitude = c.latitude AND a.longitude = c.longitude
""")

VENUES_IN_SEVERAL_AREAS = _with(SEARCH_CTE, """
SELECT venue_id, count(DISTINCT (postcode, borough)) AS n_areas
FROM area_venues GROUP BY venue_id HAVING count(DISTINCT (postcode, borough)) >= 2
""")

AREA_VENUES_UNION = _with(SEARCH_CTE + "," + RESPONSES_CTE, """
SELECT 'search' AS source, postcode, neighbourhood, latitude, longitude, venue,
       venue_latitude, venue_longitude, venue_category FROM area_venues
UNION ALL
SELECT 'response', postcode, neighbourhood, latitude, longitude, venue,
       venue_latitude, venue_longitude, venue_category FROM response_venues
""")

# ------------------------------------------------------------------ profiles

AREA_VENUE_COLUMN_COUNTS = _with(SEARCH_CTE, """
SELECT neighbourhood, count(*) AS n_rows, count(venue) AS n_venue, count(venue_latitude) AS n_venue_latitude,
       count(venue_longitude) AS n_venue_longitude, count(venue_category) AS n_venue_category
FROM area_venues GROUP BY neighbourhood
""")

DISTINCT_CATEGORY_COUNT = _with(SEARCH_CTE, """
SELECT count(DISTINCT venue_category) + max(CASE WHEN venue_category IS NULL THEN 1 ELSE 0 END) AS n_categories,
       count(DISTINCT venue_category) AS n_non_null
FROM area_venues
""")

CATEGORY_COUNTS = _with(SEARCH_CTE, """
SELECT venue_category, count(*) AS count FROM area_venues GROUP BY venue_category
""")

_PROFILES = """,
profiles AS (
  SELECT neighbourhood, venue_category, n_pairs, n_pairs / total AS frequency
  FROM (SELECT neighbourhood, venue_category, count(*) AS n_pairs,
               sum(count(*)) OVER (PARTITION BY neighbourhood) AS total
        FROM area_venues GROUP BY neighbourhood, venue_category)
  WHERE venue_category IS NOT NULL
),
vocab AS (SELECT DISTINCT venue_category FROM area_venues WHERE venue_category IS NOT NULL),
names AS (SELECT DISTINCT neighbourhood FROM area_venues),
ranked AS (
  SELECT n.neighbourhood, v.venue_category, coalesce(p.frequency, 0.0) AS frequency,
         CAST(row_number() OVER (PARTITION BY n.neighbourhood
              ORDER BY coalesce(p.frequency, 0.0) DESC, v.venue_category) AS INTEGER) AS rank
  FROM names n CROSS JOIN vocab v
  LEFT JOIN profiles p ON p.neighbourhood IS NOT DISTINCT FROM n.neighbourhood
                      AND p.venue_category = v.venue_category
)"""

AREA_CATEGORY_PROFILES = _with(SEARCH_CTE + _PROFILES, "SELECT * FROM profiles")

AREA_TOP_CATEGORIES = _with(SEARCH_CTE + _PROFILES, """
SELECT neighbourhood, rank, venue_category, frequency FROM ranked WHERE rank <= 10
""")

AREA_TOP_CATEGORIES_WIDE = _with(SEARCH_CTE + _PROFILES, "SELECT neighbourhood, " + ", ".join(
    f"max(CASE WHEN rank = {r} THEN venue_category END) AS top_{r}" for r in range(1, 11)
) + " FROM ranked WHERE rank <= 10 GROUP BY neighbourhood")

RANK_ORDINAL_LABELS = _with(SEARCH_CTE + _PROFILES, """
SELECT rank, CAST(rank AS VARCHAR) || CASE
    WHEN rank % 100 BETWEEN 11 AND 13 THEN 'th'
    WHEN rank % 10 = 1 THEN 'st' WHEN rank % 10 = 2 THEN 'nd' WHEN rank % 10 = 3 THEN 'rd'
    ELSE 'th' END || ' Most Common Venue' AS label
FROM (SELECT DISTINCT rank FROM ranked WHERE rank <= 10)
""")

RESTAURANT_SHARE_BY_AREA = _with(SEARCH_CTE, """
SELECT neighbourhood, count(*) AS n_pairs,
       count(*) FILTER (WHERE contains(venue_category, 'Restaurant')) AS n_restaurants,
       count(*) FILTER (WHERE contains(venue_category, 'Restaurant')) / count(*) AS share
FROM area_venues GROUP BY neighbourhood
""")

CATEGORY_GROUP_PROFILES = _with(SEARCH_CTE + "," + TAXONOMY_CTE, """
SELECT a.neighbourhood, g.category_group, count(*) AS n_pairs, count(*) / max(t.total) AS share
FROM area_venues a
JOIN category_groups g ON g.venue_category = a.venue_category
JOIN (SELECT neighbourhood, count(*) AS total FROM area_venues GROUP BY neighbourhood) t
  ON t.neighbourhood IS NOT DISTINCT FROM a.neighbourhood
WHERE g.category_group IS NOT NULL
GROUP BY a.neighbourhood, g.category_group
""")

RESTAURANT_PATTERN_CHECK = _with(SEARCH_CTE + "," + TAXONOMY_CTE, """
SELECT c.venue_category, contains(c.venue_category, 'Restaurant') AS matches_pattern, g.category_group, c.n_pairs,
       contains(c.venue_category, 'Restaurant')
         = coalesce(g.category_group = 'Food' AND ends_with(c.venue_category, 'Restaurant'), false) AS agrees
FROM (SELECT venue_category, count(*) AS n_pairs FROM area_venues
      WHERE venue_category IS NOT NULL GROUP BY venue_category) c
LEFT JOIN category_groups g ON g.venue_category = c.venue_category
""")

AREA_DISTANCE_STATS = _with(SEARCH_CTE, """
SELECT postcode, borough, latitude, longitude, count(*) AS n_venues,
       min(distance_m) AS min_m, avg(distance_m) AS avg_m, max(distance_m) AS max_m
FROM (SELECT DISTINCT postcode, borough, latitude, longitude, venue_id, distance_m FROM area_venues)
GROUP BY postcode, borough, latitude, longitude
""")

BOROUGH_SUMMARY = _with(SEARCH_CTE, """
SELECT a.borough, a.n_areas, a.n_located,
       coalesce(p.n_pairs, 0) AS n_pairs, coalesce(p.n_restaurants, 0) AS n_restaurants,
       coalesce(p.n_competitors, 0) AS n_competitors
FROM (SELECT borough, count(DISTINCT postcode) AS n_areas,
             count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN postcode END) AS n_located
      FROM all_areas GROUP BY borough) a
LEFT JOIN (SELECT borough, count(*) AS n_pairs,
                  count(*) FILTER (WHERE contains(venue_category, 'Restaurant')) AS n_restaurants,
                  count(*) FILTER (WHERE contains(venue_category, 'Thai Restaurant')) AS n_competitors
           FROM area_venues GROUP BY borough) p
  ON p.borough IS NOT DISTINCT FROM a.borough
""")

# ------------------------------------------------------------------ competition

TOP_RESTAURANT_CATEGORIES = _with(SEARCH_CTE, """
SELECT venue_category, count(*) AS count FROM area_venues
WHERE contains(venue_category, 'Restaurant')
GROUP BY venue_category ORDER BY count DESC, venue_category LIMIT 10
""")

RESTAURANT_DENSITY = _with(SEARCH_CTE, """
SELECT neighbourhood, count(*) AS count FROM area_venues
WHERE contains(venue_category, 'Restaurant') GROUP BY neighbourhood
""")

COMPETITOR_DENSITY = _with(SEARCH_CTE, """
SELECT neighbourhood, count(*) AS count FROM area_venues
WHERE contains(venue_category, 'Thai Restaurant') GROUP BY neighbourhood
""")

RESPONSE_SOURCE_AGREEMENT = _with(SEARCH_CTE + "," + RESPONSES_CTE, """
SELECT r.postcode, r.n_response, s.n_search, coalesce(c.n_common, 0) AS n_common,
       coalesce(c.n_common, 0) / (r.n_response + s.n_search - coalesce(c.n_common, 0)) AS jaccard
FROM (SELECT postcode, count(DISTINCT venue_ref) AS n_response FROM response_venues GROUP BY postcode) r
JOIN (SELECT postcode, count(DISTINCT venue_id) AS n_search FROM area_venues GROUP BY postcode) s
  ON s.postcode = r.postcode
LEFT JOIN (SELECT a.postcode, count(DISTINCT a.venue_id) AS n_common
           FROM (SELECT DISTINCT postcode, venue_id FROM area_venues) a
           JOIN current_venues cv ON cv.venue_id = a.venue_id
           WHERE EXISTS (SELECT 1 FROM response_venues rv
                         WHERE rv.postcode = a.postcode AND rv.venue_ref = cv.venue_ref)
           GROUP BY a.postcode) c ON c.postcode = r.postcode
""")

RESPONSE_VENUES_NOT_CURRENT = _with(CURRENT_CTE + "," + RESPONSES_CTE, """
SELECT venue_ref,
       CASE WHEN venue_ref IN (SELECT venue_ref FROM venues) THEN 'closed' ELSE 'unknown' END AS status,
       count(*) AS n_rows
FROM response_venues
WHERE venue_ref IS NOT NULL AND venue_ref NOT IN (SELECT venue_ref FROM current_venues)
GROUP BY venue_ref
""")


REFERENCE_SQL: dict[str, str] = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and not name.endswith("_CTE") and not name.startswith("_") and isinstance(value, str)
}

# ------------------------------------------------------------------ streams
# The maintained tables equal their batch counterparts once the whole input
# has streamed in.

HOURLY_RESPONSE_VOLUME = _with(RESPONSES_CTE, """
SELECT date_trunc('hour', requested_at) AS window_start, count(*) AS responses,
       count(*) FILTER (WHERE problem IS NULL) AS usable
FROM resp_checked
WHERE NOT (epoch_us(received_at) - epoch_us(requested_at) > 86400000000)
GROUP BY 1
""")

RESPONSE_STREAM_COMPETITOR_COUNTS = _with(RESPONSES_CTE, """
SELECT neighbourhood, count(*) AS count FROM response_venues
WHERE contains(venue_category, 'Thai Restaurant') GROUP BY neighbourhood
""")

VENUE_CATALOG_STREAM_UPSERT = VENUE_CATALOG_CURRENT
RESPONSE_STREAM_AREA_VENUES = VENUES_FROM_RESPONSES
AREA_VENUES_INCREMENTAL_REFRESH = RADIUS_VENUE_SEARCH

REFERENCE_SQL.update(
    {
        "hourly_response_volume": HOURLY_RESPONSE_VOLUME,
        "response_stream_competitor_counts": RESPONSE_STREAM_COMPETITOR_COUNTS,
        "venue_catalog_stream_upsert": VENUE_CATALOG_STREAM_UPSERT,
        "response_stream_area_venues": RESPONSE_STREAM_AREA_VENUES,
        "area_venues_incremental_refresh": AREA_VENUES_INCREMENTAL_REFRESH,
    }
)


# ------------------------------------------------------------------ sites

SITE_DEMOGRAPHICS = _with(SEARCH_CTE, """
, surveys AS (
  SELECT DISTINCT * FROM area_demographics
  QUALIFY rank() OVER (PARTITION BY postcode ORDER BY survey_year DESC) = 1
)
SELECT a.neighbourhood, CAST(sum(population) AS BIGINT), CAST(sum(households) AS BIGINT),
       sum(household_spending * households)
         / nullif(sum(households) FILTER (WHERE household_spending IS NOT NULL), 0),
       sum(restaurant_spending * households)
         / nullif(sum(households) FILTER (WHERE restaurant_spending IS NOT NULL), 0),
       (SELECT count(*) FROM area_venues v
        WHERE v.neighbourhood = a.neighbourhood AND contains(venue_category, 'Restaurant')),
       (SELECT count(*) FROM area_venues v
        WHERE v.neighbourhood = a.neighbourhood AND contains(venue_category, 'Thai Restaurant'))
FROM (SELECT DISTINCT neighbourhood, postcode FROM area_directory) a LEFT JOIN surveys s ON s.postcode = a.postcode
GROUP BY a.neighbourhood
""")

AREAS_LIKE_COMPETITORS = _with(SEARCH_CTE, """
, names AS (
  SELECT neighbourhood, count(*) AS n, count(*) FILTER (WHERE contains(venue_category, 'Thai Restaurant')) AS competitors
  FROM area_venues GROUP BY neighbourhood
),
shares AS (
  SELECT n.neighbourhood, n.competitors, c.venue_category, count(v.venue_id) / any_value(n.n) AS share
  FROM names n
  CROSS JOIN (SELECT DISTINCT venue_category FROM area_venues WHERE venue_category IS NOT NULL) c
  LEFT JOIN area_venues v ON v.neighbourhood = n.neighbourhood AND v.venue_category = c.venue_category
  GROUP BY ALL
),
target AS (SELECT venue_category, avg(share) AS share FROM shares WHERE competitors > 0 GROUP BY venue_category)
SELECT s.neighbourhood, any_value(s.competitors), sqrt(sum(power(s.share - t.share, 2)))
FROM shares s LEFT JOIN target t ON t.venue_category = s.venue_category GROUP BY s.neighbourhood
""")

COMPETITOR_CATCHMENT_OVERLAP = _with(SEARCH_CTE, f"""
, found AS (SELECT * FROM area_venues WHERE contains(venue_category, 'Thai Restaurant')),
p AS (SELECT DISTINCT venue_id, venue_latitude AS latitude, venue_longitude AS longitude FROM found),
v AS (SELECT DISTINCT venue_id, venue_latitude, venue_longitude FROM found)
SELECT p.venue_id, v.venue_id, {_HAVERSINE} AS distance_m,
       (SELECT count(*) FROM (
          SELECT postcode, borough, latitude, longitude FROM found f WHERE f.venue_id = p.venue_id
          INTERSECT SELECT postcode, borough, latitude, longitude FROM found f WHERE f.venue_id = v.venue_id))
FROM p JOIN v ON p.venue_id < v.venue_id WHERE {_HAVERSINE} <= 1000
""")

VENUE_CATEGORY_TREND = _with(SEARCH_CTE, f"""
, months AS (SELECT DISTINCT CAST(date_trunc('month', updated_at) AS DATE) AS month FROM venues),
as_of AS (
  SELECT m.month, v.venue_id, v.is_closed, v.categories[1].name AS venue_category,
         v.latitude AS venue_latitude, v.longitude AS venue_longitude
  FROM months m JOIN venues v ON v.updated_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.month, v.venue_id ORDER BY v.updated_at DESC) = 1
)
SELECT p.postcode, p.borough, p.latitude, p.longitude, v.month, v.venue_category, count(*)
FROM (SELECT DISTINCT postcode, borough, latitude, longitude FROM search_areas) p
JOIN as_of v ON abs(v.venue_latitude - p.latitude) < 0.01 AND {_HAVERSINE} <= 500
WHERE NOT v.is_closed AND v.venue_category IS NOT NULL
GROUP BY ALL
""")

REFERENCE_SQL.update(
    {
        "site_demographics": SITE_DEMOGRAPHICS,
        "areas_like_competitors": AREAS_LIKE_COMPETITORS,
        "competitor_catchment_overlap": COMPETITOR_CATCHMENT_OVERLAP,
        "venue_category_trend": VENUE_CATEGORY_TREND,
    }
)
