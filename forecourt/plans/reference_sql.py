"""Reference SQL for the jobs, written independently of their DataFrame code.

Each constant states, in plain SQL over the input tables (registered as
views under their table names), what one job returns.  The tests run these
with DuckDB and compare.  Shared fragments come first.
"""

from __future__ import annotations

_SNAPSHOT_COLS = (
    "site_id, brand, address, postcode, latitude, longitude, B7, E5, SDV, E10, Dateofoccurance"
)

# Consolidated history: distinct rows over the eleven columns.
CONSOLIDATED = f"SELECT DISTINCT {_SNAPSHOT_COLS} FROM price_snapshots"

# Usable rows with geography: NULL postcode, or a directory match with a district.
ENRICHED = f"""
SELECT c.*, d.admin_district AS City, d.country, d.region
FROM ({CONSOLIDATED}) c LEFT JOIN postcode_directory d ON d.postcode = c.postcode
WHERE c.postcode IS NULL OR d.admin_district IS NOT NULL
"""

# Non-NULL postcodes of the history that do not resolve.
REJECTED_KEYS = """
SELECT DISTINCT s.postcode FROM price_snapshots s
LEFT JOIN postcode_directory d ON d.postcode = s.postcode
WHERE s.postcode IS NOT NULL AND d.admin_district IS NULL
"""


def _grades(source: str, ids: str) -> str:
    """One row per input row and grade, keeping plausible prices only."""
    parts = [
        f"SELECT {ids}, '{g}' AS grade, {g} AS price FROM ({source}) src" for g in ("B7", "E5", "SDV", "E10")
    ]
    union = " UNION ALL ".join(parts)
    return f"SELECT * FROM ({union}) u WHERE price IS NOT NULL AND NOT isnan(price) AND price BETWEEN 50 AND 300"


CONSOLIDATE_ALL_PRICES = CONSOLIDATED

CONSOLIDATE_ONE_DAY = f"{CONSOLIDATED} WHERE Dateofoccurance = DATE '2024-06-15'"

CONSOLIDATED_ROW_COUNT = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT postcode) + max(CASE WHEN postcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_postcodes,
       CAST(count(DISTINCT Dateofoccurance) AS BIGINT) AS n_days
FROM ({CONSOLIDATED}) c
"""

MAX_LOAD_DATE_PER_FEED = """
SELECT f.feed, max(s.Dateofoccurance) AS max_date, CAST(count(s.feed) AS BIGINT) AS n_rows
FROM retailer_feeds f LEFT JOIN price_snapshots s ON s.feed = f.feed
GROUP BY f.feed
"""

DISTINCT_POSTCODES = "SELECT DISTINCT postcode AS Postcode FROM price_snapshots"

POSTCODE_LOOKUP_JOIN = """
SELECT k.Postcode, d.admin_district AS City, d.country, d.region
FROM (SELECT DISTINCT postcode AS Postcode FROM price_snapshots) k
LEFT JOIN postcode_directory d ON d.postcode = k.Postcode
"""

RESOLVED_POSTCODES = f"SELECT * FROM ({POSTCODE_LOOKUP_JOIN}) j WHERE City IS NOT NULL"

REJECTED_POSTCODES = f"SELECT * FROM ({POSTCODE_LOOKUP_JOIN}) j WHERE City IS NULL"

ENRICH_POSTCODES_FULL = f"""
SELECT CASE WHEN City IS NOT NULL THEN 'resolved' ELSE 'rejected' END AS outcome,
       Postcode, City, country, region,
       CASE WHEN City IS NULL THEN DATE '2024-12-18' END AS dateofevent
FROM ({POSTCODE_LOOKUP_JOIN}) j
"""

PURGE_REJECTED_PRICES = f"""
SELECT * FROM ({CONSOLIDATED}) c
WHERE c.postcode IS NULL OR c.postcode NOT IN ({REJECTED_KEYS})
"""

REJECTED_PRICE_ROWS = f"""
SELECT * FROM ({CONSOLIDATED}) c WHERE c.postcode IN ({REJECTED_KEYS})
"""

ENRICHED_DAILY_PRICES = ENRICHED

NEW_POSTCODES_FOR_DAY = """
SELECT c.postcode AS Postcode
FROM (SELECT DISTINCT postcode FROM price_snapshots WHERE Dateofoccurance = DATE '2024-07-01') c
WHERE c.postcode NOT IN (
  SELECT DISTINCT s.postcode FROM price_snapshots s
  JOIN postcode_directory d ON d.postcode = s.postcode
  WHERE s.Dateofoccurance < DATE '2024-07-01' AND d.admin_district IS NOT NULL)
"""

ENRICH_POSTCODES_INCREMENTAL = f"""
SELECT CASE WHEN d.admin_district IS NOT NULL THEN 'resolved' ELSE 'rejected' END AS outcome,
       n.Postcode, d.admin_district AS City, d.country, d.region, DATE '2024-07-01' AS dateofevent
FROM ({NEW_POSTCODES_FOR_DAY}) n LEFT JOIN postcode_directory d ON d.postcode = n.Postcode
"""

POSTCODE_LOOKUP_JOIN_NORMALIZED = r"""
WITH k AS (SELECT DISTINCT postcode AS Postcode FROM price_snapshots),
d AS (SELECT upper(regexp_replace(postcode, '[\t\n\x0B\f\r\p{Z}\x{85}\x{1C}-\x{1F}]', '', 'g')) AS nk,
             admin_district, country, region FROM postcode_directory)
SELECT k.Postcode, d.admin_district AS City, d.country, d.region
FROM k LEFT JOIN d
  ON d.nk = upper(regexp_replace(k.Postcode, '[\t\n\x0B\f\r\p{Z}\x{85}\x{1C}-\x{1F}]', '', 'g'))
 AND d.nk <> ''
"""

DAILY_AVG_PRICE_BY_REGION = f"""
SELECT Dateofoccurance, region, grade, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, CAST(count(*) AS BIGINT) AS n_prices
FROM ({_grades(ENRICHED, "Dateofoccurance, region")}) g
WHERE region IS NOT NULL
GROUP BY Dateofoccurance, region, grade
"""

_BRAND_KEYED = rf"""
SELECT Dateofoccurance, upper(regexp_replace(brand,
  '^[\t\n\x0B\f\r\p{{Z}}\x{{85}}\x{{1C}}-\x{{1F}}]+|[\t\n\x0B\f\r\p{{Z}}\x{{85}}\x{{1C}}-\x{{1F}}]+$', '', 'g')) AS brand,
  B7, E5, SDV, E10
FROM ({CONSOLIDATED}) c
"""

DAILY_AVG_PRICE_BY_BRAND = f"""
SELECT Dateofoccurance, brand, grade, avg(price) AS avg_price, CAST(count(*) AS BIGINT) AS n_prices
FROM ({_grades(_BRAND_KEYED, "Dateofoccurance, brand")}) g
WHERE brand IS NOT NULL AND brand <> ''
GROUP BY Dateofoccurance, brand, grade
"""

CHEAPEST_STATION_PER_CITY_DAY = f"""
WITH g AS (
  SELECT * FROM ({_grades(ENRICHED, "Dateofoccurance, City, site_id")}) x
  WHERE City IS NOT NULL AND site_id IS NOT NULL),
m AS (SELECT *, min(price) OVER (PARTITION BY Dateofoccurance, City, grade) AS mp FROM g)
SELECT Dateofoccurance, City, grade, min(price) AS min_price,
       min(CASE WHEN price = mp THEN site_id END) AS site_id,
       CAST(count(DISTINCT site_id) AS BIGINT) AS n_stations
FROM m GROUP BY Dateofoccurance, City, grade
"""

ROLLING_7DAY_AVG_BY_REGION = f"""
WITH g AS (SELECT * FROM ({_grades(ENRICHED, "Dateofoccurance, region")}) x WHERE region IS NOT NULL),
days AS (SELECT DISTINCT region, grade, Dateofoccurance FROM g)
SELECT d.region, d.grade, d.Dateofoccurance, avg(g.price) AS avg_7d, CAST(count(*) AS BIGINT) AS n_prices
FROM days d JOIN g ON g.region = d.region AND g.grade = d.grade
 AND g.Dateofoccurance BETWEEN d.Dateofoccurance - INTERVAL 6 DAY AND d.Dateofoccurance
GROUP BY d.region, d.grade, d.Dateofoccurance
"""

REGIONAL_PRICE_GAP = f"""
WITH g AS (SELECT * FROM ({_grades(ENRICHED, "Dateofoccurance, region")}) x WHERE region IS NOT NULL),
r AS (SELECT Dateofoccurance, region, grade, avg(price) AS region_avg FROM g GROUP BY ALL),
n AS (SELECT Dateofoccurance, grade, avg(price) AS national_avg FROM g GROUP BY ALL)
SELECT r.Dateofoccurance, r.region, r.grade, r.region_avg, n.national_avg,
       r.region_avg - n.national_avg AS gap
FROM r JOIN n USING (Dateofoccurance, grade)
"""

STATION_COUNT_BY_REGION_DAY = f"""
SELECT Dateofoccurance, country, region, CAST(count(DISTINCT site_id) AS BIGINT) AS n_stations,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ({ENRICHED}) e WHERE City IS NOT NULL
GROUP BY Dateofoccurance, country, region
"""

# Daily price per station, grade and day: smallest plausible value.
_STATION_DAILY = f"""
SELECT feed, site_id, grade, Dateofoccurance, min(price) AS price
FROM ({_grades("SELECT * FROM price_snapshots WHERE site_id IS NOT NULL",
               "feed, site_id, Dateofoccurance")}) g
GROUP BY feed, site_id, grade, Dateofoccurance
"""

_STATION_DAILY_LAGGED = f"""
SELECT *, lag(Dateofoccurance) OVER w AS prev_date, lag(price) OVER w AS prev_price
FROM ({_STATION_DAILY}) d
WINDOW w AS (PARTITION BY feed, site_id, grade ORDER BY Dateofoccurance)
"""

STATION_PRICE_CHANGES = f"""
SELECT feed, site_id, grade, Dateofoccurance, prev_date, prev_price, price, price - prev_price AS change
FROM ({_STATION_DAILY_LAGGED}) l WHERE prev_price IS NOT NULL AND price <> prev_price
"""

FEED_PRICE_UPDATE_FREQUENCY = f"""
SELECT feed, grade, CAST(count(DISTINCT site_id) AS BIGINT) AS n_stations,
       CAST(count(*) AS BIGINT) AS n_station_days,
       CAST(sum(CASE WHEN prev_price IS NOT NULL AND price <> prev_price THEN 1 ELSE 0 END) AS BIGINT) AS n_changes,
       sum(CASE WHEN prev_price IS NOT NULL AND price <> prev_price THEN 1 ELSE 0 END) / count(*) AS change_rate
FROM ({_STATION_DAILY_LAGGED}) l GROUP BY feed, grade
"""

STALE_PRICE_STATIONS = f"""
WITH d AS (SELECT * FROM ({_STATION_DAILY}) x WHERE grade = 'B7'),
l AS (SELECT feed, site_id, max(Dateofoccurance) AS last_date FROM d GROUP BY ALL),
lp AS (SELECT d.feed, d.site_id, l.last_date, d.price AS last_price FROM d JOIN l
       ON d.feed = l.feed AND d.site_id = l.site_id AND d.Dateofoccurance = l.last_date),
b AS (SELECT d.feed, d.site_id, max(CASE WHEN d.price <> lp.last_price THEN d.Dateofoccurance END) AS brk
      FROM d JOIN lp ON d.feed = lp.feed AND d.site_id = lp.site_id GROUP BY ALL)
SELECT lp.feed, lp.site_id, lp.last_date, lp.last_price AS price, CAST(count(*) AS INTEGER) AS days_unchanged
FROM d JOIN lp ON d.feed = lp.feed AND d.site_id = lp.site_id
       JOIN b ON d.feed = b.feed AND d.site_id = b.site_id
WHERE b.brk IS NULL OR d.Dateofoccurance > b.brk
GROUP BY lp.feed, lp.site_id, lp.last_date, lp.last_price
HAVING count(*) >= 14
"""

STATION_CURRENT_PRICES = """
WITH s AS (SELECT * FROM price_snapshots WHERE site_id IS NOT NULL),
l AS (SELECT feed, site_id, max(Dateofoccurance) AS last_date FROM s GROUP BY ALL),
r AS (SELECT s.*, l.last_date FROM s JOIN l ON s.feed = l.feed AND s.site_id = l.site_id
      WHERE s.Dateofoccurance = l.last_date),
a AS (SELECT feed, site_id, brand, address, postcode,
             row_number() OVER (PARTITION BY feed, site_id
               ORDER BY brand NULLS FIRST, address NULLS FIRST, postcode NULLS FIRST) AS rn FROM r),
p AS (SELECT feed, site_id, last_date,
        min(CASE WHEN B7 BETWEEN 50 AND 300 AND NOT isnan(B7) THEN B7 END) AS B7,
        min(CASE WHEN E5 BETWEEN 50 AND 300 AND NOT isnan(E5) THEN E5 END) AS E5,
        min(CASE WHEN SDV BETWEEN 50 AND 300 AND NOT isnan(SDV) THEN SDV END) AS SDV,
        min(CASE WHEN E10 BETWEEN 50 AND 300 AND NOT isnan(E10) THEN E10 END) AS E10
      FROM r GROUP BY ALL)
SELECT p.feed, p.site_id, p.last_date, a.brand, a.address, a.postcode, p.B7, p.E5, p.SDV, p.E10
FROM p JOIN a ON a.feed = p.feed AND a.site_id = p.site_id AND a.rn = 1
"""

STATION_HISTORY_SCD2 = """
WITH t AS (SELECT DISTINCT feed, site_id, Dateofoccurance AS d, brand, address, postcode
           FROM price_snapshots WHERE site_id IS NOT NULL),
o AS (SELECT *, lag(brand) OVER w AS pb, lag(address) OVER w AS pa, lag(postcode) OVER w AS pp,
             row_number() OVER w AS rn
      FROM t WINDOW w AS (PARTITION BY feed, site_id
        ORDER BY d, brand NULLS FIRST, address NULLS FIRST, postcode NULLS FIRST)),
c AS (SELECT *, sum(CASE WHEN rn = 1 OR pb IS DISTINCT FROM brand OR pa IS DISTINCT FROM address
                          OR pp IS DISTINCT FROM postcode THEN 1 ELSE 0 END)
                OVER (PARTITION BY feed, site_id ORDER BY rn) AS grp FROM o),
v AS (SELECT feed, site_id, grp, brand, address, postcode, min(d) AS valid_from, max(d) AS valid_to
      FROM c GROUP BY feed, site_id, grp, brand, address, postcode)
SELECT feed, site_id, brand, address, postcode, valid_from, valid_to,
       valid_to = max(valid_to) OVER (PARTITION BY feed, site_id) AS is_current
FROM v
"""

SNAPSHOT_DUPLICATE_REPORT = """
WITH g AS (SELECT feed, site_id, brand, address, postcode, latitude, longitude, B7, E5, SDV, E10,
                  Dateofoccurance, count(*) AS c
           FROM price_snapshots GROUP BY ALL)
SELECT feed, Dateofoccurance, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(c) - count(*) AS BIGINT) AS n_extra_copies, min(c) >= 2 AS loaded_twice
FROM g GROUP BY feed, Dateofoccurance
"""

CONFLICTING_STATION_PRICES = """
WITH v AS (SELECT feed, site_id, Dateofoccurance, B7, E5, SDV, E10, count(*) AS c
           FROM price_snapshots WHERE site_id IS NOT NULL GROUP BY ALL)
SELECT feed, site_id, Dateofoccurance, CAST(sum(c) AS BIGINT) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_versions, min(B7) AS b7_min, max(B7) AS b7_max
FROM v GROUP BY feed, site_id, Dateofoccurance HAVING count(*) > 1
"""

FEED_DAY_COVERAGE = """
WITH d AS (SELECT DISTINCT feed, Dateofoccurance AS day FROM price_snapshots),
b AS (SELECT feed, min(day) AS lo, max(day) AS hi FROM d GROUP BY feed),
cal AS (SELECT b.feed, CAST(g.day AS DATE) AS day
        FROM b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS day) g),
m AS (SELECT cal.feed, cal.day FROM cal LEFT JOIN d ON d.feed = cal.feed AND d.day = cal.day
      WHERE d.day IS NULL),
r AS (SELECT feed, day, date_diff('day', DATE '1970-01-01', day)
             - row_number() OVER (PARTITION BY feed ORDER BY day) AS run FROM m)
SELECT feed, day, CAST(count(*) OVER (PARTITION BY feed, run) AS INTEGER) AS gap_days FROM r
"""

PRICE_OUTLIERS = """
WITH u AS (
  SELECT feed, site_id, Dateofoccurance, 'B7' AS grade, B7 AS price FROM price_snapshots
  UNION ALL SELECT feed, site_id, Dateofoccurance, 'E5', E5 FROM price_snapshots
  UNION ALL SELECT feed, site_id, Dateofoccurance, 'SDV', SDV FROM price_snapshots
  UNION ALL SELECT feed, site_id, Dateofoccurance, 'E10', E10 FROM price_snapshots)
SELECT feed, site_id, Dateofoccurance, grade, price,
       CASE WHEN price = 0 THEN 'zero' WHEN price > 0 AND price < 5 THEN 'pounds'
            WHEN isnan(price) OR price > 300 THEN 'high' ELSE 'low' END AS kind
FROM u WHERE price IS NOT NULL AND (isnan(price) OR price < 50 OR price > 300)
"""

COORDINATE_CHECKS = """
WITH i AS (
  SELECT feed, site_id,
    CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing'
         WHEN latitude = 0 AND longitude = 0 THEN 'zero'
         WHEN latitude < 49.8 OR latitude > 60.9 OR longitude < -8.7 OR longitude > 1.8 THEN 'outside'
    END AS issue
  FROM price_snapshots)
SELECT feed, issue, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT site_id) AS BIGINT) AS n_sites
FROM i WHERE issue IS NOT NULL GROUP BY feed, issue
"""

POSTCODE_FORMAT_CHECK = r"""
WITH k AS (
  SELECT feed, postcode,
         upper(regexp_replace(postcode, '[\t\n\x0B\f\r\p{Z}\x{85}\x{1C}-\x{1F}]', '', 'g')) AS nk
  FROM price_snapshots),
s AS (
  SELECT feed, postcode,
    CASE WHEN postcode IS NULL THEN 'null'
         WHEN regexp_full_match(postcode, '[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}') THEN 'canonical'
         WHEN length(nk) > 3 AND regexp_full_match(
              substr(nk, 1, length(nk) - 3) || ' ' || substr(nk, length(nk) - 2),
              '[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}') THEN 'fixable'
         ELSE 'invalid' END AS status
  FROM k)
SELECT feed, status, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT postcode) + max(CASE WHEN postcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_values
FROM s GROUP BY feed, status
"""

BRAND_CASE_VARIANTS = r"""
WITH b AS (
  SELECT feed, brand, upper(regexp_replace(brand,
    '^[\t\n\x0B\f\r\p{Z}\x{85}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS brand_key
  FROM price_snapshots WHERE brand IS NOT NULL)
SELECT brand_key, list_sort(list(DISTINCT brand)) AS variants, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT feed) AS BIGINT) AS n_feeds
FROM b GROUP BY brand_key HAVING count(DISTINCT brand) > 1
"""

GRADE_AVAILABILITY = """
SELECT feed, Dateofoccurance, CAST(count(*) AS BIGINT) AS n_rows,
       count(B7) / count(*) AS share_b7, count(E5) / count(*) AS share_e5,
       count(SDV) / count(*) AS share_sdv, count(E10) / count(*) AS share_e10
FROM price_snapshots GROUP BY feed, Dateofoccurance
"""

SHARED_POSTCODE_REPORT = """
SELECT postcode, CAST(count(DISTINCT (feed, site_id)) AS BIGINT) AS n_sites,
       CAST(count(DISTINCT feed) AS BIGINT) AS n_feeds, CAST(count(*) AS BIGINT) AS n_rows,
       count(*) / (SELECT count(*) FROM price_snapshots) AS share
FROM price_snapshots WHERE postcode IS NOT NULL AND site_id IS NOT NULL
GROUP BY postcode HAVING count(DISTINCT (feed, site_id)) > 20
"""

POSTCODE_PURGE_IMPACT = f"""
WITH c AS ({CONSOLIDATED}),
r AS (SELECT c.Dateofoccurance, c.postcode,
             c.postcode IS NOT NULL AND d.admin_district IS NULL AS removed
      FROM c LEFT JOIN postcode_directory d ON d.postcode = c.postcode)
SELECT Dateofoccurance, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN removed THEN 1 ELSE 0 END) AS BIGINT) AS n_removed,
       CAST(sum(CASE WHEN removed THEN 0 ELSE 1 END) AS BIGINT) AS n_kept,
       CAST(sum(CASE WHEN postcode IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_postcode
FROM r GROUP BY Dateofoccurance
"""

# Successful lookup responses: fields of a JSON object body whose result is an object.
_LOOKUP_FIELDS = """
SELECT lookup_id, postcode, requested_at, status,
  CASE WHEN ok THEN json_extract_string(body, '$.result.admin_district') END AS City,
  CASE WHEN ok THEN json_extract_string(body, '$.result.country') END AS country,
  CASE WHEN ok THEN json_extract_string(body, '$.result.region') END AS region,
  CASE WHEN ok THEN json_extract_string(body, '$.result.postcode') END AS canonical
FROM (SELECT *, status = 200 AND coalesce(json_valid(body), false)
                AND json_type(body) = 'OBJECT' AND json_type(body, '$.result') = 'OBJECT' AS ok
      FROM postcode_lookups) l
"""

LOOKUP_EXTRACT = f"SELECT lookup_id, postcode, status, City, country, region, canonical FROM ({_LOOKUP_FIELDS}) f"

_LOOKUP_DECIDED = f"""
WITH f AS ({_LOOKUP_FIELDS}),
dec AS (SELECT *, row_number() OVER (PARTITION BY postcode ORDER BY requested_at DESC, lookup_id DESC) AS rn
        FROM f WHERE NOT (status = 429 OR status >= 500)),
agg AS (SELECT postcode, count(*) AS n_requests, max(requested_at) AS last_requested_at FROM f GROUP BY postcode)
SELECT a.postcode,
       CASE WHEN d.lookup_id IS NULL THEN 'pending'
            WHEN d.status = 200 AND d.City IS NOT NULL THEN 'resolved' ELSE 'rejected' END AS outcome,
       d.City, d.country, d.region, d.canonical, a.n_requests, a.last_requested_at
FROM agg a LEFT JOIN (SELECT * FROM dec WHERE rn = 1) d ON d.postcode = a.postcode
"""

LOOKUP_OUTCOMES = f"""
SELECT postcode, outcome,
       CASE WHEN outcome = 'resolved' THEN City END AS City,
       CASE WHEN outcome = 'resolved' THEN country END AS country,
       CASE WHEN outcome = 'resolved' THEN region END AS region,
       CAST(n_requests AS BIGINT) AS n_requests, last_requested_at
FROM ({_LOOKUP_DECIDED}) x
"""

GAZETTEER_FROM_LOOKUPS = f"""
SELECT postcode AS Postcode, City, country, region, canonical
FROM ({_LOOKUP_DECIDED}) x WHERE outcome = 'resolved'
"""

LOOKUP_REQUESTS_NEEDED = """
WITH p AS (SELECT postcode, count(*) AS n FROM price_snapshots WHERE postcode IS NOT NULL GROUP BY postcode),
l AS (SELECT postcode, max(CASE WHEN NOT (status = 429 OR status >= 500) THEN 1 ELSE 0 END) AS decisive
      FROM postcode_lookups GROUP BY postcode)
SELECT p.postcode AS Postcode, CASE WHEN l.postcode IS NULL THEN 'never' ELSE 'transient' END AS reason,
       CAST(p.n AS BIGINT) AS n_price_rows
FROM p LEFT JOIN l ON l.postcode = p.postcode
WHERE l.postcode IS NULL OR l.decisive = 0
"""

LOOKUP_VS_DIRECTORY = f"""
WITH f AS (SELECT * FROM ({_LOOKUP_FIELDS}) x WHERE status = 200 AND canonical IS NOT NULL)
SELECT f.lookup_id, f.canonical,
       CASE WHEN d.postcode IS NULL THEN 'missing' ELSE 'differs' END AS issue
FROM f LEFT JOIN postcode_directory d ON d.postcode = f.canonical
WHERE d.postcode IS NULL OR f.City IS DISTINCT FROM d.admin_district
   OR f.region IS DISTINCT FROM d.region OR f.country IS DISTINCT FROM d.country
"""

POSTCODE_MATCH_GAP = r"""
WITH p AS (SELECT postcode, count(*) AS n, count(DISTINCT (feed, site_id)) FILTER (WHERE site_id IS NOT NULL) AS s
           FROM price_snapshots WHERE postcode IS NOT NULL GROUP BY postcode),
u AS (SELECT p.*, upper(regexp_replace(p.postcode, '[\t\n\x0B\f\r\p{Z}\x{85}\x{1C}-\x{1F}]', '', 'g')) AS nk
      FROM p WHERE p.postcode NOT IN (SELECT postcode FROM postcode_directory)),
d AS (SELECT upper(regexp_replace(postcode, '[\t\n\x0B\f\r\p{Z}\x{85}\x{1C}-\x{1F}]', '', 'g')) AS nk,
             min(postcode) AS canonical, count(*) AS m
      FROM postcode_directory GROUP BY 1)
SELECT u.postcode AS Postcode, d.canonical, CAST(u.n AS BIGINT) AS n_price_rows, CAST(u.s AS BIGINT) AS n_sites
FROM u JOIN d ON d.nk = u.nk AND d.m = 1 AND d.nk <> ''
"""

# ---------------------------------------------------------------------------
# Feed documents (DuckDB JSON functions)
# ---------------------------------------------------------------------------

# A JSON leaf as a double: a JSON number, or a string holding a decimal number
# (surrounding white space allowed); anything else is NULL.
def _json_number(doc: str, path: str) -> str:
    text = f"json_extract_string({doc}, '{path}')"
    return (
        f"(CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST({text} AS DOUBLE) "
        f"WHEN json_type({doc}, '{path}') = 'VARCHAR' AND regexp_full_match({text}, "
        r"'\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') "
        rf"THEN CAST(regexp_replace({text}, '^\s+|\s+$', '', 'g') AS DOUBLE) END)"
    )


# Every fetch with its outcome: valid JSON, an object, the stations array and its length.
_FETCH_OUTCOMES = """
SELECT *,
  CASE WHEN status <> 200 THEN 'status'
       WHEN NOT valid THEN 'not_json'
       WHEN NOT is_object OR coalesce(n_stations, 0) = 0 THEN 'no_stations' END AS reason
FROM (
  SELECT *, CASE WHEN is_object THEN
                   CASE WHEN json_type(body, '$.stations') = 'ARRAY'
                        THEN CAST(json_array_length(body, '$.stations') AS BIGINT) END END AS n_stations
  FROM (
    SELECT *, CASE WHEN valid THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
    FROM (SELECT *, status = 200 AND coalesce(json_valid(body), false) AS valid FROM feed_fetches) a
  ) b
) c
"""

FEED_DOCUMENT_QUARANTINE = f"""
SELECT fetch_id, feed, source_url, run_date, status, reason FROM ({_FETCH_OUTCOMES}) o
WHERE reason IS NOT NULL
"""

FEED_PARSE = f"""
SELECT fetch_id, feed, run_date, is_object AS parsed,
       CASE WHEN is_object THEN json_extract_string(body, '$.last_updated') END AS last_updated,
       CAST(n_stations AS INTEGER) AS n_stations
FROM ({_FETCH_OUTCOMES}) o WHERE status = 200
"""

# One row per station element of status-200 object documents with a stations array.
_ELEMENTS = f"""
SELECT fetch_id, feed, source_url, run_date, fetched_at, reason, pos,
       json_extract(body, '$.stations[' || pos || ']') AS e
FROM (SELECT *, unnest(range(n_stations)) AS pos FROM ({_FETCH_OUTCOMES}) o
      WHERE status = 200 AND is_object AND n_stations IS NOT NULL) x
"""

_FLAT = f"""
SELECT fetch_id, feed, source_url, run_date, fetched_at, reason, CAST(pos AS INTEGER) AS pos,
       json_type(e) = 'NULL' AS is_null,
       json_extract_string(e, '$.site_id') AS site_id,
       json_extract_string(e, '$.brand') AS brand,
       json_extract_string(e, '$.address') AS address,
       json_extract_string(e, '$.postcode') AS postcode,
       {_json_number('e', '$.location.latitude')} AS latitude,
       {_json_number('e', '$.location.longitude')} AS longitude,
       {_json_number('e', '$.prices.B7')} AS B7,
       {_json_number('e', '$.prices.E10')} AS E10,
       {_json_number('e', '$.prices.E5')} AS E5,
       {_json_number('e', '$.prices.SDV')} AS SDV
FROM ({_ELEMENTS}) x
"""

FLATTEN_STATIONS = f"""
SELECT fetch_id, pos, site_id, brand, address, postcode, latitude, longitude, B7, E10, E5, SDV
FROM ({_FLAT}) f
"""

BRAND_ALLOW_FILTER = f"""
SELECT f.fetch_id, f.pos, f.feed, f.site_id, f.brand
FROM ({_FLAT}) f JOIN retailer_feeds r ON r.feed = f.feed
WHERE r.brand_allow IS NOT NULL AND f.brand IS NOT NULL AND list_contains(r.brand_allow, f.brand)
"""

CAST_COORDINATES = f"""
SELECT f.fetch_id, f.pos, f.site_id, f.latitude, f.longitude
FROM ({_FLAT}) f JOIN retailer_feeds r ON r.feed = f.feed
WHERE r.coords_as_text AND NOT f.is_null
"""

# Station rows of the earliest accepted fetch per document and run date, allow-lists applied.
_USED_ROWS = f"""
SELECT f.* FROM (
  SELECT *, min(fetched_at) OVER (PARTITION BY source_url, run_date) AS first_at,
         min(fetch_id) FILTER (WHERE TRUE) OVER (PARTITION BY source_url, run_date, fetched_at) AS first_id
  FROM ({_FLAT}) x WHERE reason IS NULL) f
JOIN retailer_feeds r ON r.feed = f.feed
WHERE f.fetched_at = f.first_at AND f.fetch_id = f.first_id
  AND (r.brand_allow IS NULL OR (f.brand IS NOT NULL AND list_contains(r.brand_allow, f.brand)))
"""

_INGEST_COLS = (
    "feed, site_id, brand, address, postcode, latitude, longitude, B7, E5, SDV, E10, "
    "run_date AS Dateofoccurance"
)

INGEST_ALL_FETCHES = f"""
SELECT {_INGEST_COLS} FROM ({_USED_ROWS}) u
WHERE NOT EXISTS (SELECT 1 FROM price_snapshots s WHERE s.feed = u.feed AND s.Dateofoccurance = u.run_date)
"""

INGEST_FEED_DAY = f"{INGEST_ALL_FETCHES} AND u.run_date = DATE '2024-12-20'"

DEDUP_STATIONS = f"""
SELECT feed, run_date AS Dateofoccurance, site_id, address, postcode, B7, E5, SDV, E10
FROM (SELECT *, row_number() OVER (PARTITION BY feed, run_date, address, postcode
                                   ORDER BY source_url, pos) AS rn
      FROM ({_USED_ROWS}) u) d
WHERE rn = 1
"""

FEED_FETCH_LATENCY = f"""
WITH o AS ({_FETCH_OUTCOMES}),
d AS (SELECT feed, run_date, source_url, min(fetched_at) FILTER (WHERE reason IS NULL) AS first_ok
      FROM o GROUP BY ALL),
a AS (SELECT feed, run_date, count(*) AS attempts,
             count(*) FILTER (WHERE reason IS NULL) AS accepted,
             min(fetched_at) FILTER (WHERE reason IS NULL) AS first_accepted_at
      FROM o GROUP BY ALL),
l AS (SELECT feed, run_date, count(first_ok) AS documents, max(first_ok) AS last_used_at FROM d GROUP BY ALL)
SELECT a.feed, a.run_date, CAST(a.attempts AS BIGINT) AS attempts, CAST(a.accepted AS BIGINT) AS accepted,
       CAST(l.documents AS BIGINT) AS documents, a.first_accepted_at, l.last_used_at,
       CASE WHEN l.last_used_at IS NOT NULL
            THEN CAST(timezone('UTC', l.last_used_at) AS DATE) > a.run_date END AS late
FROM a JOIN l ON l.feed = a.feed AND l.run_date = a.run_date
"""

DAILY_RUN = f"""
WITH day AS (
  SELECT {_SNAPSHOT_COLS} FROM price_snapshots WHERE Dateofoccurance = DATE '2024-12-20'
  UNION ALL
  SELECT site_id, brand, address, postcode, latitude, longitude, B7, E5, SDV, E10, Dateofoccurance
  FROM ({INGEST_FEED_DAY}) i),
c AS (SELECT DISTINCT * FROM day)
SELECT c.* FROM c LEFT JOIN postcode_directory d ON d.postcode = c.postcode
WHERE c.postcode IS NULL OR d.admin_district IS NOT NULL
"""

STATION_OPENINGS_CLOSINGS = """
WITH d AS (SELECT DISTINCT feed, site_id, Dateofoccurance AS day FROM price_snapshots WHERE site_id IS NOT NULL),
s AS (SELECT feed, site_id, min(day) AS first_day, max(day) AS last_day FROM d GROUP BY ALL),
f AS (SELECT feed, min(first_day) AS feed_first, max(last_day) AS feed_last FROM s GROUP BY feed)
SELECT r.feed, r.day, CAST(count(*) AS BIGINT) AS n_stations,
       CAST((SELECT count(*) FROM s JOIN f USING (feed)
             WHERE s.feed = r.feed AND s.first_day = r.day AND s.first_day > f.feed_first) AS BIGINT) AS n_opened,
       CAST((SELECT count(*) FROM s JOIN f USING (feed)
             WHERE s.feed = r.feed AND s.last_day = r.day AND s.last_day < f.feed_last) AS BIGINT) AS n_closed
FROM d r GROUP BY r.feed, r.day
"""

CHEAPEST_BRAND_BY_REGION_DAY = rf"""
WITH e AS (
  SELECT Dateofoccurance, region, upper(regexp_replace(brand,
    '^[\t\n\x0B\f\r\p{{Z}}\x{{85}}\x{{1C}}-\x{{1F}}]+|[\t\n\x0B\f\r\p{{Z}}\x{{85}}\x{{1C}}-\x{{1F}}]+$', '', 'g')) AS brand,
    B7, E5, SDV, E10
  FROM ({ENRICHED}) x WHERE region IS NOT NULL),
g AS (SELECT * FROM ({_grades("SELECT * FROM e WHERE brand IS NOT NULL AND brand <> ''",
                              "Dateofoccurance, region, brand")}) y),
b AS (SELECT Dateofoccurance, region, grade, brand, avg(price) AS avg_price FROM g GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY Dateofoccurance, region, grade ORDER BY round(avg_price, 9), brand) AS rn,
             count(*) OVER (PARTITION BY Dateofoccurance, region, grade) AS n_brands FROM b)
SELECT Dateofoccurance, region, grade, brand, avg_price, CAST(n_brands AS BIGINT) AS n_brands FROM r WHERE rn = 1
"""

DAILY_RUN_RANGE = f"""
WITH day AS (
  SELECT {_SNAPSHOT_COLS} FROM price_snapshots
  WHERE Dateofoccurance IN (SELECT run_date FROM feed_fetches)
  UNION ALL
  SELECT site_id, brand, address, postcode, latitude, longitude, B7, E5, SDV, E10, Dateofoccurance
  FROM ({INGEST_ALL_FETCHES}) i),
c AS (SELECT DISTINCT * FROM day)
SELECT c.* FROM c LEFT JOIN postcode_directory d ON d.postcode = c.postcode
WHERE c.postcode IS NULL OR d.admin_district IS NOT NULL
"""

PRICE_INDEX_BY_GRADE = f"""
WITH d AS ({_STATION_DAILY_LAGGED}),
g AS (SELECT grade, Dateofoccurance,
             avg(CASE WHEN prev_price IS NOT NULL THEN ln(price / prev_price) END) AS lr,
             count(prev_price) AS n_relatives, count(*) AS n_stations
      FROM d GROUP BY grade, Dateofoccurance)
SELECT grade, Dateofoccurance,
       100 * exp(sum(coalesce(lr, 0)) OVER (PARTITION BY grade ORDER BY Dateofoccurance
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price_index,
       CAST(n_relatives AS BIGINT) AS n_relatives, CAST(n_stations AS BIGINT) AS n_stations
FROM g
"""

LOOKUP_URL = """
SELECT DISTINCT postcode AS Postcode, 'https://postcodes.invalid/postcodes/' || url_encode(postcode) AS url
FROM price_snapshots WHERE postcode IS NOT NULL
"""

# Per (postcode, day): a candidate when NOT IN the dimension built from earlier days.
ENRICH_INCREMENTAL_REPLAY = """
WITH pairs AS (SELECT DISTINCT postcode, Dateofoccurance AS d FROM price_snapshots),
geo AS (SELECT p.postcode, p.d, g.admin_district AS City, g.country, g.region
        FROM pairs p LEFT JOIN postcode_directory g ON g.postcode = p.postcode),
joined AS (SELECT postcode, min(d) AS d0 FROM geo WHERE City IS NOT NULL GROUP BY postcode),
cand AS (
  SELECT geo.* FROM geo
  WHERE CASE WHEN NOT EXISTS (SELECT 1 FROM joined j WHERE j.d0 < geo.d) THEN TRUE
             ELSE geo.postcode NOT IN (SELECT j.postcode FROM joined j WHERE j.d0 < geo.d) END)
SELECT CASE WHEN City IS NOT NULL THEN 'resolved' ELSE 'rejected' END AS outcome,
       postcode AS Postcode, City, country, region, d AS dateofevent
FROM cand
"""

# The fetch used for each document and run date: the earliest accepted one.
_USED_DOCUMENTS = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_url, run_date ORDER BY fetched_at, fetch_id) AS rn
               FROM ({_FETCH_OUTCOMES}) o WHERE reason IS NULL) u
WHERE rn = 1
"""

DOCUMENT_LOAD_RECORD = f"""
SELECT u.fetch_id, u.feed, u.source_url, u.run_date, u.n_stations,
       CASE WHEN s.feed IS NULL THEN 'loaded' ELSE 'skipped' END AS outcome,
       CAST(CASE WHEN s.feed IS NULL THEN coalesce(k.n, 0) ELSE 0 END AS BIGINT) AS n_stored
FROM ({_USED_DOCUMENTS}) u
LEFT JOIN (SELECT DISTINCT feed, Dateofoccurance FROM price_snapshots) s
  ON s.feed = u.feed AND s.Dateofoccurance = u.run_date
LEFT JOIN (SELECT fetch_id, count(*) AS n FROM ({_USED_ROWS}) r GROUP BY fetch_id) k ON k.fetch_id = u.fetch_id
"""

_STORED_ROWS = f"SELECT feed, {_SNAPSHOT_COLS} FROM price_snapshots UNION ALL {INGEST_ALL_FETCHES}"

LPG_COLUMN_BACKFILL = f"""
WITH u AS (SELECT feed, run_date, json_extract(body, '$.stations[' || pos || ']') AS e
           FROM (SELECT *, unnest(range(n_stations)) AS pos FROM ({_USED_DOCUMENTS}) d) x),
v AS (SELECT feed, run_date, json_extract_string(e, '$.site_id') AS site_id,
             min({_json_number('e', '$.prices.LPG')}) AS LPG FROM u GROUP BY ALL)
SELECT s.*, v.LPG FROM ({_STORED_ROWS}) s
LEFT JOIN v ON v.feed = s.feed AND v.run_date = s.Dateofoccurance AND v.site_id = s.site_id
"""

BUILD_WAREHOUSE = f"""
WITH s AS ({_STORED_ROWS}),
k AS (SELECT s.postcode, d.admin_district AS city FROM (SELECT DISTINCT postcode FROM s) s
      LEFT JOIN postcode_directory d ON d.postcode = s.postcode),
p AS (SELECT DISTINCT s.* EXCLUDE (feed) FROM s
      WHERE postcode IS NULL OR postcode IN (SELECT postcode FROM k WHERE city IS NOT NULL))
SELECT lower(f.snapshot_table) AS table_name, count(s.feed) AS n_rows, 11 AS n_columns, max(s.Dateofoccurance) AS last_date
FROM retailer_feeds f LEFT JOIN s ON s.feed = f.feed GROUP BY ALL
UNION ALL SELECT 'priceofallbrand', count(*), 11, max(Dateofoccurance) FROM p
UNION ALL SELECT 'postcodedetails', count(*), 5, NULL FROM k WHERE city IS NOT NULL
UNION ALL SELECT 'nullvalues', count(*), 5, CASE WHEN count(*) > 0 THEN DATE '2024-12-31' END FROM k WHERE city IS NULL
"""

MISSING_FEED_DOCUMENTS = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY source_url, run_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
           FROM ({_FETCH_OUTCOMES}) x),
a AS (SELECT source_url, run_date, count(*) AS n, bool_or(reason IS NULL) AS ok,
             max(status) FILTER (WHERE rn = 1) AS last_status FROM o GROUP BY ALL)
SELECT e.source_url, e.feed, d.run_date, CAST(coalesce(a.n, 0) AS BIGINT) AS n_attempts, a.last_status
FROM feed_endpoints e CROSS JOIN (SELECT DISTINCT run_date FROM feed_fetches) d
LEFT JOIN a ON a.source_url = e.source_url AND a.run_date = d.run_date
WHERE NOT coalesce(a.ok, FALSE)
"""

FEED_DOCUMENT_SIZE_REPORT = f"""
SELECT feed, run_date, count(*) AS n_documents, CAST(sum(strlen(body)) AS BIGINT) AS total_bytes,
       CAST(max(strlen(body)) AS BIGINT) AS max_bytes, CAST(sum(n_stations) AS BIGINT) AS n_stations,
       CAST(max(n_stations) AS BIGINT) AS max_stations
FROM ({_USED_DOCUMENTS}) u GROUP BY feed, run_date
"""

INTRADAY_PRICE_REVISIONS = f"""
WITH v AS (SELECT *, row_number() OVER w AS up, count(*) OVER (PARTITION BY source_url, run_date) AS n
           FROM ({_FETCH_OUTCOMES}) o WHERE reason IS NULL
           WINDOW w AS (PARTITION BY source_url, run_date ORDER BY fetched_at, fetch_id)),
f AS (SELECT x.*, v.up = 1 AS is_first FROM ({_FLAT}) x JOIN v ON v.fetch_id = x.fetch_id
      WHERE v.n > 1 AND v.up IN (1, v.n) AND x.site_id IS NOT NULL),
g AS (SELECT source_url, run_date, feed, fetched_at, site_id, is_first, min(B7) AS B7, min(E5) AS E5, min(SDV) AS SDV, min(E10) AS E10
      FROM f GROUP BY ALL),
u AS (SELECT *, unnest(['B7', 'E5', 'SDV', 'E10']) AS grade, unnest([B7, E5, SDV, E10]) AS price FROM g)
SELECT b.source_url, b.run_date, b.site_id, b.grade, b.feed, a.price AS old_price, b.price AS new_price, b.fetched_at AS revised_at
FROM u a JOIN u b USING (source_url, run_date, site_id, grade)
WHERE a.is_first AND NOT b.is_first AND a.price IS DISTINCT FROM b.price
"""

STATION_DAILY_PRICE_SERIES = """
WITH g AS (SELECT feed, site_id, Dateofoccurance AS day, unnest(['B7', 'E5', 'SDV', 'E10']) AS grade, unnest([B7, E5, SDV, E10]) AS p
           FROM price_snapshots WHERE site_id IS NOT NULL),
r AS (SELECT * EXCLUDE (p), CASE WHEN p > 0 AND p < 5 THEN p * 100 ELSE p END AS price FROM g),
d AS (SELECT feed, site_id, grade, day, min(price) AS price FROM r
      WHERE price BETWEEN 50 AND 300 AND NOT isnan(price) GROUP BY ALL),
e AS (SELECT feed, site_id, grade, min(day) AS first_day, max(day) AS last_day FROM d GROUP BY ALL),
c AS (SELECT feed, site_id, grade, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT c.feed, c.site_id, c.grade, c.day, d.price, d.day = c.day AS observed, CAST(c.day - d.day AS INTEGER) AS days_old
FROM c ASOF JOIN d ON d.feed = c.feed AND d.site_id = c.site_id AND d.grade = c.grade AND c.day >= d.day
"""

CHEAPEST_NEARBY_STATION = f"""
WITH p AS (SELECT feed, site_id, latitude AS lat, longitude AS lon,
                  row_number() OVER (PARTITION BY feed, site_id ORDER BY Dateofoccurance DESC, latitude, longitude) AS rn
           FROM price_snapshots WHERE site_id IS NOT NULL AND latitude BETWEEN 49.8 AND 60.9 AND longitude BETWEEN -8.7 AND 1.8),
s AS (SELECT c.*, p.lat, p.lon FROM ({STATION_CURRENT_PRICES}) c JOIN p ON p.feed = c.feed AND p.site_id = c.site_id AND p.rn = 1
      WHERE c.last_date >= (SELECT max(Dateofoccurance) FROM price_snapshots) - 6),
g AS (SELECT feed, site_id, lat, lon, unnest(['B7', 'E5', 'SDV', 'E10']) AS grade, unnest([B7, E5, SDV, E10]) AS price FROM s),
n AS (SELECT a.feed, a.site_id, a.grade, b.price, b.feed AS rival_feed, b.site_id AS rival_site_id,
             row_number() OVER (PARTITION BY a.feed, a.site_id, a.grade ORDER BY b.price, b.feed, b.site_id) AS rn,
             count(*) OVER (PARTITION BY a.feed, a.site_id, a.grade) AS n
      FROM g a JOIN g b ON a.grade = b.grade AND a.feed <> b.feed AND b.price IS NOT NULL
       AND 2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
             + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) <= 5)
SELECT g.feed, g.site_id, g.grade, g.price, CAST(coalesce(n.n, 0) AS BIGINT) AS n_rivals, n.price AS min_price,
       n.rival_feed, n.rival_site_id, g.price - n.price AS gap
FROM g LEFT JOIN n ON n.feed = g.feed AND n.site_id = g.site_id AND n.grade = g.grade AND n.rn = 1
WHERE g.price IS NOT NULL
"""

ENRICHED_PRICES_FROM_LOOKUPS = f"""
SELECT c.*, o.City, o.country, o.region, CASE WHEN c.postcode IS NOT NULL THEN coalesce(o.outcome, 'pending') END AS outcome
FROM ({CONSOLIDATED}) c LEFT JOIN ({LOOKUP_OUTCOMES}) o ON o.postcode = c.postcode
WHERE coalesce(o.outcome, '') <> 'rejected'
"""
