"""DuckDB SQL stating the results of the jobs, over the stored tables as views.

Each statement reads the raw tables (``city_lines``, ``region_lines``, ``sample_points``,
``word_requests``) and re-derives what it needs, so it checks the Spark jobs end to end.
Keys are the query names of the catalog.
"""

from __future__ import annotations

#: City records: data lines of each file's latest delivery, seven comma-separated fields, strict parsing.
CITIES = r"""
cities AS (
  SELECT file_path, line_no,
         nullif(p[1], '') AS country, nullif(p[2], '') AS city,
         nullif(p[3], '') AS accent_city, nullif(p[4], '') AS region,
         CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS population,
         CASE WHEN regexp_full_match(p[6], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
               AND isfinite(TRY_CAST(trim(p[6], E' \t\n\r\f') AS DOUBLE))
              THEN TRY_CAST(trim(p[6], E' \t\n\r\f') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(p[7], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
               AND isfinite(TRY_CAST(trim(p[7], E' \t\n\r\f') AS DOUBLE))
              THEN TRY_CAST(trim(p[7], E' \t\n\r\f') AS DOUBLE) END AS longitude,
         p[6] AS latitude_text, p[7] AS longitude_text, text
  FROM (SELECT file_path, line_no, text, string_split(text, ',') AS p
        FROM (SELECT file_path, line_no,
                     regexp_replace(any_value(line), '\r$', '') AS text
              FROM city_lines JOIN (SELECT file_path, max(landed_at) AS landed_at
                                    FROM city_lines GROUP BY file_path) USING (file_path, landed_at)
              WHERE line_no > 1 GROUP BY file_path, line_no)))"""

#: Region lookup records, one per line.
REGIONS = r"""
regions AS (
  SELECT file_path, line_no, nullif(p[1], '') AS country, nullif(p[2], '') AS region,
         nullif(p[3], '') AS region_name
  FROM (SELECT file_path, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS p
        FROM region_lines))"""

#: Lookup keyed as the sorted join keys it: upper-cased country, region as written.
LOOKUP = r"""
lookup AS (
  SELECT upper(coalesce(country, '')) AS country_key, coalesce(region, '') AS region_key,
         min(region_name) AS region_name, count(*) AS lines,
         count(DISTINCT region_name) AS distinct_names
  FROM regions GROUP BY ALL)"""

CITY_KEYS = r"""
city_keys AS (
  SELECT *, upper(coalesce(country, '')) AS country_key, coalesce(region, '') AS region_key
  FROM cities)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def _class10(x: str) -> str:
    return f"CAST(pow(10, length(CAST({x} AS VARCHAR))) AS BIGINT)"


_FRACTIONAL = """
CAST(trunc(pow(1.5, e + 1)) AS BIGINT)"""

ORACLE_SQL: dict[str, str] = {
    "parse_city_records": _with(CITIES) + """
SELECT file_path, line_no, country, city, accent_city, region, population, latitude, longitude
FROM cities""",
    "parse_region_records": _with(REGIONS) + "SELECT * FROM regions",
    "city_quality_counters": _with(CITIES) + """
SELECT count(city) AS nb_cities, count(*) FILTER (WHERE population >= 1) AS nb_pop,
       CAST(coalesce(sum(population) FILTER (WHERE population >= 1), 0) AS BIGINT) AS total_pop
FROM cities""",
    "clean_cities": _with(CITIES) + """
SELECT file_path, line_no, city, latitude, longitude, population FROM cities
WHERE population >= 1 AND longitude IS NOT NULL""",
    "sorted_clean_cities": _with(CITIES) + """
SELECT row_number() OVER (ORDER BY coalesce(city, '') || ',' || latitude_text || ',' || longitude_text,
                                   population, file_path, line_no) AS pos,
       city, latitude, longitude, population
FROM cities WHERE population >= 1 AND longitude IS NOT NULL""",
    "count_named_populated_cities": _with(CITIES) + """
SELECT count(*) AS n FROM cities
WHERE city IS NOT NULL AND population IS NOT NULL AND population <> -1""",
    "valid_city_flags": _with(CITIES) + """
SELECT file_path, line_no,
       coalesce(population >= 1 AND longitude IS NOT NULL, false) AS clean,
       coalesce(population >= 1, false) AS histogram,
       coalesce(city IS NOT NULL AND population IS NOT NULL AND population <> -1, false) AS stats,
       coalesce(population >= 0, false) AS decade,
       coalesce(city IS NOT NULL AND population >= 1 AND longitude IS NOT NULL, false) AS ranking
FROM cities""",
    "normalize_join_keys": _with(CITIES, REGIONS) + """
SELECT 'city' AS side, file_path, line_no, upper(coalesce(country, '')) AS country_key,
       upper(coalesce(region, '')) AS region_key FROM cities
UNION ALL
SELECT 'region', file_path, line_no, upper(coalesce(country, '')), upper(coalesce(region, ''))
FROM regions""",
    "duplicate_city_lines": _with(CITIES) + """
SELECT text AS line, count(*) AS occurrences, count(DISTINCT file_path) AS files
FROM cities GROUP BY text HAVING count(*) >= 2""",
    "line_counts_per_file": r"""
WITH d AS (SELECT DISTINCT file_path, landed_at, line_no, line, written_at FROM city_lines),
per AS (SELECT file_path, landed_at, count(DISTINCT line_no) AS lines,
               count(DISTINCT line_no) FILTER (WHERE regexp_full_match(regexp_replace(line, '\r$', ''), ' *')) AS blank_lines,
               max(written_at) AS written_at
        FROM d GROUP BY file_path, landed_at)
SELECT file_path, count(*) AS deliveries, arg_max(lines, landed_at) AS lines,
       arg_max(lines, landed_at) - 1 AS data_lines, arg_max(blank_lines, landed_at) AS blank_lines,
       arg_max(written_at, landed_at) AS written_at, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM per GROUP BY file_path""",
    "validate_city_lines": _with(CITIES) + r"""
SELECT file_path, line_no,
  CASE WHEN regexp_full_match(text, '[ ,]*') THEN 'blank'
       WHEN len(string_split(text, ',')) - 1 < 6 THEN 'short'
       WHEN len(string_split(text, ',')) - 1 > 6 THEN 'long'
       WHEN p[5] <> '' AND NOT regexp_full_match(p[5], '-?[0-9]+') THEN 'bad_population'
       WHEN p[6] = '' OR p[7] = '' OR latitude IS NULL OR longitude IS NULL
            OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'bad_coordinate'
       WHEN p[2] = '' THEN 'no_city'
       ELSE 'ok' END AS reason,
  text AS line
FROM (SELECT *, string_split(text, ',') AS p FROM cities)""",
    "top_k_cities": _with(CITIES) + """
SELECT CAST(row_number() OVER (ORDER BY population DESC, city DESC) AS INTEGER) AS rank, city, population
FROM (SELECT DISTINCT population, city FROM cities
      WHERE city IS NOT NULL AND population >= 1 AND longitude IS NOT NULL)
ORDER BY population DESC, city DESC LIMIT 100""",
    "top_k_per_country": _with(CITIES) + """
SELECT country, rank, city, population FROM (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY population DESC, city DESC) AS INTEGER) AS rank,
         city, population
  FROM (SELECT DISTINCT upper(country) AS country, population, city FROM cities
        WHERE country IS NOT NULL AND city IS NOT NULL AND population >= 1 AND longitude IS NOT NULL))
WHERE rank <= 10""",
    "region_lookup_join": _with(CITIES, REGIONS) + """
SELECT c.file_path, c.line_no, l.region_name, c.city
FROM cities c JOIN (SELECT coalesce(country, '') AS ck, coalesce(region, '') AS rk,
                           min(region_name) AS region_name FROM regions GROUP BY ALL) l
  ON upper(coalesce(c.country, '')) = l.ck AND coalesce(c.region, '') = l.rk""",
    "region_lookup_left_join": _with(CITIES, REGIONS) + """
SELECT c.file_path, c.line_no, l.region_name, c.city
FROM cities c LEFT JOIN (SELECT coalesce(country, '') AS ck, coalesce(region, '') AS rk,
                                min(region_name) AS region_name FROM regions GROUP BY ALL) l
  ON upper(coalesce(c.country, '')) = l.ck AND coalesce(c.region, '') = l.rk""",
    "sorted_region_join": _with(CITIES, REGIONS, LOOKUP, CITY_KEYS) + """
SELECT c.file_path, c.line_no, l.region_name, c.city
FROM city_keys c JOIN lookup l USING (country_key, region_key)""",
    "enrich_cities_with_regions": _with(CITIES, REGIONS) + """
SELECT c.ck AS country_key, c.rk AS region_key, c.file_path, c.line_no, c.city, c.accent_city,
       c.population, c.latitude, c.longitude, r.file_path AS region_file,
       r.line_no AS region_line_no, r.region_name
FROM (SELECT *, upper(coalesce(country, '')) AS ck, upper(coalesce(region, '')) AS rk FROM cities) c
JOIN (SELECT *, upper(coalesce(country, '')) AS ck, upper(coalesce(region, '')) AS rk FROM regions) r
  ON c.ck = r.ck AND c.rk = r.rk
WHERE c.ck <> '' OR c.rk <> ''""",
    "unmatched_city_keys": _with(CITIES, REGIONS, LOOKUP, CITY_KEYS) + """
SELECT country_key AS country, region_key AS region, count(*) AS lines
FROM city_keys c WHERE NOT EXISTS (SELECT 1 FROM lookup l
  WHERE l.country_key = c.country_key AND l.region_key = c.region_key)
GROUP BY ALL""",
    "unused_region_keys": _with(CITIES, REGIONS, LOOKUP, CITY_KEYS) + """
SELECT country_key AS country, region_key AS region, region_name, lines
FROM lookup l WHERE NOT EXISTS (SELECT 1 FROM city_keys c
  WHERE l.country_key = c.country_key AND l.region_key = c.region_key)""",
    "duplicate_region_keys": _with(REGIONS, LOOKUP) + """
SELECT country_key AS country, region_key AS region, lines, distinct_names,
       region_name AS chosen_name
FROM lookup WHERE lines >= 2""",
    "regional_population_report": _with(CITIES, REGIONS, LOOKUP, CITY_KEYS) + """
SELECT country_key AS country, region_key AS region, any_value(l.region_name) AS region_name,
       count(*) AS cities, count(*) FILTER (WHERE population >= 1) AS populated,
       CAST(coalesce(sum(population) FILTER (WHERE population >= 1), 0) AS BIGINT) AS total_population,
       max(population) FILTER (WHERE population >= 1) AS max_population
FROM city_keys c JOIN lookup l USING (country_key, region_key) GROUP BY ALL""",
    "region_top_city": _with(CITIES, REGIONS, LOOKUP, CITY_KEYS) + """
SELECT country_key AS country, region_key AS region, any_value(l.region_name) AS region_name,
       arg_max(city, (population, city)) AS city, max(population) AS population
FROM city_keys c JOIN lookup l USING (country_key, region_key)
WHERE city IS NOT NULL AND population >= 1 GROUP BY ALL""",
    "population_summary_stats": _with(CITIES) + """
SELECT max(population) AS max_pop, min(population) AS min_pop,
       CAST(sum(population) AS BIGINT) AS sum_pop, count(population) AS count_pop,
       avg(population) AS mean_pop, var_pop(population) AS var_pop
FROM cities WHERE city IS NOT NULL AND population IS NOT NULL AND population <> -1""",
    "population_class_counts": _with(CITIES) + f"""
SELECT {_class10('population')} AS class, count(*) AS count
FROM cities WHERE population >= 1 GROUP BY ALL""",
    "population_class_stats": _with(CITIES) + f"""
SELECT {_class10('population')} AS class, count(*) AS count,
       CAST(floor(sum(population) / count(*)) AS BIGINT) AS avg, max(population) AS max,
       min(population) AS min
FROM cities WHERE population >= 1 GROUP BY ALL""",
    "population_class_counts_fractional_step": _with(CITIES) + f"""
SELECT {_FRACTIONAL} AS class, count(*) AS count FROM (
  SELECT CASE WHEN pow(1.5, e0) > x THEN e0 - 1 ELSE e0 END AS e FROM (
    SELECT x, CASE WHEN pow(1.5, g + 1) <= x THEN g + 1 ELSE g END AS e0 FROM (
      SELECT CAST(population AS DOUBLE) AS x, floor(ln(population) / ln(1.5)) AS g
      FROM cities WHERE population >= 1)))
GROUP BY ALL""",
    "subdecade_histogram": _with(CITIES) + """
SELECT bin, CASE WHEN bin IS NULL THEN 0 ELSE CAST(trunc(pow(10, bin / 10.0)) AS BIGINT) END AS label,
       count(*) AS count, min(population) AS min, max(population) AS max, avg(population) AS avg
FROM (SELECT population, CASE WHEN population >= 1
             THEN CAST(floor(log10(population) * 10) AS INTEGER) END AS bin
      FROM cities WHERE population >= 0 AND longitude IS NOT NULL)
GROUP BY bin""",
    "decade_histogram": _with(CITIES) + """
SELECT decade, CASE WHEN decade IS NULL THEN 0.0 ELSE pow(10, decade) END AS label,
       count(*) AS count, min(population) AS min, max(population) AS max,
       CAST(sum(population) AS BIGINT) AS sum, avg(population) AS mean, var_pop(population) AS var
FROM (SELECT population, CASE WHEN population >= 1
             THEN CAST(length(CAST(population AS VARCHAR)) - 1 AS INTEGER) END AS decade
      FROM cities WHERE population >= 0)
GROUP BY decade""",
    "country_population_summary": _with(CITIES) + """
SELECT upper(country) AS country, count(*) AS lines,
       count(*) FILTER (WHERE population >= 1) AS populated,
       CAST(coalesce(sum(population) FILTER (WHERE population >= 1), 0) AS BIGINT) AS total_population,
       max(population) FILTER (WHERE population >= 1) AS max_population,
       count(DISTINCT city) AS distinct_cities
FROM cities WHERE country IS NOT NULL GROUP BY ALL""",
    "country_class_histogram": _with(CITIES) + f"""
SELECT upper(country) AS country, {_class10('population')} AS class, count(*) AS count
FROM cities WHERE country IS NOT NULL AND population >= 1 GROUP BY ALL""",
    "disc_counts": """
SELECT count(*) FILTER (WHERE x * x + y * y < 1) AS inside,
       count(*) FILTER (WHERE NOT (x * x + y * y < 1)) AS outside
FROM sample_points""",
    "pi_estimate": """
SELECT count(*) AS total, count(*) FILTER (WHERE x * x + y * y <= 1) AS inside,
       CASE WHEN count(*) > 0 THEN 4.0 * count(*) FILTER (WHERE x * x + y * y <= 1) / count(*) END AS pi
FROM sample_points""",
    "disc_counts_per_split": """
SELECT split, count(*) AS points, count(*) FILTER (WHERE x * x + y * y < 1) AS inside,
       count(*) FILTER (WHERE x * x + y * y = 1) AS on_edge,
       4.0 * count(*) FILTER (WHERE x * x + y * y <= 1) / count(*) AS pi
FROM sample_points GROUP BY split""",
    "seed_pivots": _with(CITIES) + """
SELECT CAST(row_number() OVER (ORDER BY x) - 1 AS INTEGER) AS cluster, x AS pivot FROM (
  SELECT CAST(population AS DOUBLE) AS x FROM cities WHERE population IS NOT NULL
  GROUP BY x ORDER BY min((file_path, line_no)) LIMIT 5)""",
}

#: Seeds and one assignment round, shared by the clustering statements.
_SEEDED = _with(CITIES) + """,
seeds AS (SELECT list(x ORDER BY x) AS p FROM (
  SELECT CAST(population AS DOUBLE) AS x FROM cities WHERE population IS NOT NULL
  GROUP BY x ORDER BY min((file_path, line_no)) LIMIT 5)),
assigned AS (
  SELECT file_path, line_no, population, CAST(population AS DOUBLE) AS x,
         CAST(list_min(list_transform(range(1, 6), lambda i: {'d': abs(population - p[i]), 'c': i - 1})).c AS INTEGER) AS cluster
  FROM cities, seeds WHERE population IS NOT NULL)
"""

ORACLE_SQL["assign_nearest_pivot"] = _SEEDED + "SELECT file_path, line_no, population, cluster FROM assigned"
ORACLE_SQL["update_pivots"] = _SEEDED + """
SELECT cluster, count(*) AS size, any_value(m) AS mean, arg_min(x, (abs(x - m), x)) AS pivot
FROM (SELECT *, avg(x) OVER (PARTITION BY cluster) AS m FROM assigned) GROUP BY cluster"""

# Streaming jobs converge to the batch results.
ORACLE_SQL["stream_quality_counters"] = ORACLE_SQL["city_quality_counters"]
ORACLE_SQL["stream_population_class_stats"] = ORACLE_SQL["population_class_stats"]
ORACLE_SQL["stream_top_k_cities"] = ORACLE_SQL["top_k_cities"]
ORACLE_SQL["stream_clean_cities"] = ORACLE_SQL["clean_cities"]
ORACLE_SQL["stream_region_enrichment"] = ORACLE_SQL["enrich_cities_with_regions"]
ORACLE_SQL["stream_ingest_city_files"] = ORACLE_SQL["parse_city_records"]
ORACLE_SQL["stream_disc_counts"] = ORACLE_SQL["pi_estimate"]
ORACLE_SQL["write_delimited_output"] = ORACLE_SQL["sorted_clean_cities"]


def _fit_sql(value: str, where: str, tol: float) -> str:
    """Recursive medoid clustering (k = 5) over ``value``: one row per round until no pivot
    moves more than ``tol`` or 100 rounds; ``final`` holds the last pivots."""
    return "WITH RECURSIVE " + CITIES + f""",
v AS MATERIALIZED (SELECT file_path, line_no, {value} AS x FROM cities WHERE {where}),
it(n, p, done) AS (
  SELECT 0, list(x ORDER BY x), false
  FROM (SELECT x FROM v GROUP BY x ORDER BY min((file_path, line_no)) LIMIT 5)
  UNION ALL
  SELECT n + 1, np, list_max(list_transform(range(1, 6), lambda i: abs(np[i] - p[i]))) <= {tol}
  FROM (SELECT n, p, list(y ORDER BY y) AS np
        FROM (SELECT n, p, arg_min(x, (abs(x - m), x)) AS y
              FROM (SELECT *, avg(x) OVER (PARTITION BY c) AS m
                    FROM (SELECT n, p, x,
                                 list_min(list_transform(range(1, 6), lambda i: {{'d': abs(x - p[i]), 'c': i}})).c AS c
                          FROM it, v WHERE NOT done AND n < 100))
              GROUP BY n, p, c)
        GROUP BY n, p)),
final AS (SELECT n, p, done FROM it ORDER BY n DESC LIMIT 1),
labelled AS (
  SELECT v.file_path, v.line_no, v.x,
         CAST(list_min(list_transform(range(1, 6), lambda i: {{'d': abs(v.x - p[i]), 'c': i - 1}})).c AS INTEGER) AS cluster
  FROM v, final)
"""


_POP_FIT = _fit_sql("CAST(population AS DOUBLE)", "population IS NOT NULL", 0.0)
_SUM_FIT = _fit_sql("CAST(population AS DOUBLE) + latitude + longitude",
                    "population IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL", 0.1)

_FIT_ROWS = """
SELECT CAST(i - 1 AS INTEGER) AS cluster, p[i] AS pivot,
       (SELECT count(*) FROM labelled l WHERE l.cluster = i - 1) AS size,
       CAST(n AS INTEGER) AS rounds, done AS converged
FROM final, range(1, 6) t(i)"""

ORACLE_SQL["kmeans_1d_fit"] = _POP_FIT + _FIT_ROWS
ORACLE_SQL["kmeans_sum_fit"] = _SUM_FIT + _FIT_ROWS
ORACLE_SQL["kmeans_1d_labels"] = _POP_FIT + """
SELECT l.file_path, l.line_no, c.population, l.cluster
FROM labelled l JOIN cities c USING (file_path, line_no)"""
ORACLE_SQL["kmeans_sum_labels"] = _SUM_FIT + """
SELECT c.file_path, c.line_no, l.x, l.cluster
FROM cities c LEFT JOIN labelled l USING (file_path, line_no)"""
ORACLE_SQL["cluster_profiles"] = _POP_FIT + """
SELECT l.cluster, any_value(final.p[l.cluster + 1]) AS pivot, count(*) AS size,
       min(c.population) AS min_pop, max(c.population) AS max_pop, avg(c.population) AS mean_pop
FROM labelled l JOIN cities c USING (file_path, line_no), final
GROUP BY l.cluster"""
ORACLE_SQL["kmeans_resume_from_pivots"] = ORACLE_SQL["kmeans_1d_fit"]

ORACLE_SQL["convert_city_text_to_table"] = _with(CITIES) + """
SELECT file_path, line_no, country, city, accent_city, region, population, latitude, longitude,
       coalesce(lower(country), '__null__') AS country_part
FROM cities"""

ORACLE_SQL["build_place_table"] = _with(CITIES, REGIONS).rstrip() + """,
named AS (SELECT upper(coalesce(country, '')) AS c, upper(coalesce(region, '')) AS r, city, accent_city, latitude,
                 longitude, CASE WHEN population >= 1 THEN population END AS population, file_path, line_no
          FROM cities WHERE city IS NOT NULL),
firsts AS (SELECT *, count(*) OVER place AS records, row_number() OVER (
             PARTITION BY c, r, city ORDER BY population DESC NULLS LAST, file_path, line_no) AS n
           FROM named WINDOW place AS (PARTITION BY c, r, city)),
names AS (SELECT upper(coalesce(country, '')) AS c, upper(coalesce(region, '')) AS r, min(region_name) AS region_name
          FROM regions GROUP BY ALL)
SELECT f.c AS country, f.r AS region, city, CASE WHEN f.c || f.r <> '' THEN region_name END AS region_name,
       records, population, accent_city, latitude, longitude
FROM firsts f LEFT JOIN names n ON f.c = n.c AND f.r = n.r WHERE f.n = 1"""
ORACLE_SQL["audit_redeliveries"] = r"""
WITH l AS (SELECT DISTINCT file_path, landed_at, line_no, regexp_replace(line, '\r$', '') AS line FROM city_lines),
d AS (SELECT file_path, landed_at, lag(landed_at) OVER (PARTITION BY file_path ORDER BY landed_at) AS previous_landed_at
      FROM (SELECT DISTINCT file_path, landed_at FROM l)),
new_lines AS (SELECT d.*, line_no, line FROM d JOIN l USING (file_path, landed_at) WHERE previous_landed_at IS NOT NULL),
old_lines AS (SELECT d.*, line_no, line FROM d JOIN l ON l.file_path = d.file_path AND l.landed_at = d.previous_landed_at)
SELECT file_path, landed_at, previous_landed_at,
       count(*) FILTER (WHERE o.line = n.line) AS same, count(*) FILTER (WHERE o.line <> n.line) AS changed,
       count(*) FILTER (WHERE o.line IS NULL) AS added, count(*) FILTER (WHERE n.line IS NULL) AS removed
FROM new_lines n FULL JOIN old_lines o USING (file_path, landed_at, previous_landed_at, line_no) GROUP BY ALL"""
_NUMBER = r"""CASE WHEN regexp_full_match({0}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
      AND isfinite(TRY_CAST(trim({0}, E' \t\n\r\f') AS DOUBLE)) THEN TRY_CAST(trim({0}, E' \t\n\r\f') AS DOUBLE) END"""
ORACLE_SQL["repair_quarantined_lines"] = f"""
WITH bad AS (SELECT *, string_split(line, ',') AS p FROM ({ORACLE_SQL["validate_city_lines"]}) WHERE reason <> 'ok'),
readings AS (
  SELECT file_path, line_no, p[1:2] || [array_to_string(p[3:len(p) - 4], ',')] || p[len(p) - 3:] AS f
  FROM bad WHERE len(p) >= 7
  UNION ALL
  SELECT file_path, line_no, p[1:7] FROM bad
  WHERE len(p) > 7 AND len(list_filter(p[8:], lambda x: ({_NUMBER.format("x")}) IS NOT NULL)) = 0),
typed AS (
  SELECT file_path, line_no, trim(f[1], ' ') AS country, trim(f[2], ' ') AS city, trim(f[3], ' ') AS accent_city,
         trim(f[4], ' ') AS region, trim(f[5], ' ') AS people,
         CASE WHEN regexp_full_match(people, '-?[0-9]+') THEN TRY_CAST(people AS BIGINT) END AS population,
         {_NUMBER.format("f[6]")} AS latitude, {_NUMBER.format("f[7]")} AS longitude
  FROM readings),
good AS (
  SELECT * FROM typed
  WHERE regexp_full_match(country, '[A-Za-z]{{2}}') AND city <> '' AND regexp_full_match(region, '([A-Za-z0-9]{{2}})?')
    AND (people = '' OR population IS NOT NULL) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT b.file_path, b.line_no, reason, g.file_path IS NOT NULL AS repaired, country, city,
       nullif(accent_city, '') AS accent_city, nullif(region, '') AS region, population, latitude, longitude
FROM bad b LEFT JOIN good g ON b.file_path = g.file_path AND b.line_no = g.line_no"""
ORACLE_SQL["fill_missing_regions"] = _with(CITIES, REGIONS).rstrip() + """,
names AS (SELECT upper(coalesce(country, '')) AS c, upper(coalesce(region, '')) AS r, min(region_name) AS region_name
          FROM regions GROUP BY ALL),
named AS (SELECT file_path, line_no, upper(coalesce(country, '')) AS country, upper(coalesce(region, '')) AS region,
                 CASE WHEN n.c || n.r <> '' THEN region_name END AS region_name,
                 CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 THEN radians(latitude) END AS lat,
                 radians(longitude) AS lon
          FROM cities LEFT JOIN names n ON upper(coalesce(country, '')) = n.c AND upper(coalesce(region, '')) = n.r),
places AS (SELECT DISTINCT country, region, region_name, lat, lon FROM named WHERE region_name IS NOT NULL AND lat IS NOT NULL),
points AS (SELECT DISTINCT country, lat, lon FROM named WHERE region_name IS NULL AND lat IS NOT NULL),
pairs AS (SELECT q.*, p.region, p.region_name,
                 12742 * asin(sqrt(least(1, pow(sin((p.lat - q.lat) / 2), 2)
                                            + cos(p.lat) * cos(q.lat) * pow(sin((p.lon - q.lon) / 2), 2)))) AS km
          FROM points q JOIN places p USING (country)),
nearest AS (SELECT country, lat, lon, min({'r': region, 'n': region_name}) AS best, any_value(least_km) AS distance_km
            FROM (SELECT *, min(km) OVER (PARTITION BY country, lat, lon) AS least_km FROM pairs)
            WHERE km <= least_km + 0.001 GROUP BY ALL)
SELECT file_path, line_no, country, best.r AS region, best.n AS region_name, distance_km
FROM named LEFT JOIN nearest USING (country, lat, lon) WHERE named.region_name IS NULL"""
