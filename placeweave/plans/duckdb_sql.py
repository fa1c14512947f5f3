"""DuckDB SQL that states, independently of Spark, what the jobs return.

Each constant is one statement over the raw tables registered as views under
their own names. Tests run it beside the Spark job and compare the rows.
Building blocks (name key, lenient casts, the formatted and reconciled
sources) are shared fragments so every statement spells them the same way.
"""

from __future__ import annotations


def name_key_sql(expr: str) -> str:
    """Name key in DuckDB: accents stripped, separator runs to one space, lower, trim."""
    return f"trim(lower(regexp_replace(strip_accents({expr}), '[-''’ \\t\\n\\v\\f\\r]+', ' ', 'g')))"


def _trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g')"


def lenient_int_sql(expr: str) -> str:
    t = _trim_ws(expr)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def lenient_double_sql(expr: str) -> str:
    t = _trim_ws(expr)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


LISTING_COLUMNS_SQL = (
    "propertyCode, source_file, fetched_at, thumbnail, externalReference, "
    "CAST(numPhotos AS INTEGER) AS numPhotos, floor, price, propertyType, operation, size, exterior, "
    "CAST(rooms AS INTEGER) AS rooms, CAST(bathrooms AS INTEGER) AS bathrooms, address, province, "
    "municipality, district, country, neighborhood, latitude, longitude, showAddress, url, distance, "
    "hasVideo, status, newDevelopment, hasLift, priceByArea, detailedType, suggestedTexts, hasPlan, "
    "has3DTour, has360, hasStaging, topNewDevelopment, parkingSpace"
)
LISTING_OUT_COLUMNS_SQL = (
    "propertyCode, source_file, fetched_at, thumbnail, externalReference, numPhotos, floor, price, "
    "propertyType, operation, size, exterior, rooms, bathrooms, address, province, municipality, "
    "district, country, neighborhood, latitude, longitude, showAddress, url, distance, hasVideo, "
    "status, newDevelopment, hasLift, priceByArea, detailedType, suggestedTexts, hasPlan, has3DTour, "
    "has360, hasStaging, topNewDevelopment, parkingSpace"
)

FORMATTED_LISTINGS_CTE = f"""
fl AS (
  SELECT {LISTING_COLUMNS_SQL},
         {name_key_sql('district')} AS district_n, {name_key_sql('neighborhood')} AS neighborhood_n
  FROM listing_snapshot
  WHERE municipality = 'Rocafosca' AND district IS NOT NULL AND neighborhood IS NOT NULL
)"""

FORMATTED_INCOME_CTE = f"""
fi AS (
  SELECT district_name AS district, {lenient_int_sql('data_year')} AS year,
         neighborhood_name AS neighborhood, tract_code AS tract,
         {lenient_double_sql('income_index')} AS average_family_income,
         {lenient_int_sql('residents')} AS population,
         {name_key_sql('district_name')} AS district_n, {name_key_sql('neighborhood_name')} AS neighborhood_n
  FROM income_row
  WHERE district_name IS NOT NULL AND neighborhood_name IS NOT NULL
)"""

RECORDS_CTE = """
rec AS (
  SELECT request_url, fetched_at, unnest(result.records) AS r
  FROM unemployment_page WHERE success
)"""

FORMATTED_UNEMPLOYMENT_CTE = f"""{RECORDS_CTE},
latest AS (
  SELECT r.* FROM rec
  QUALIFY row_number() OVER (PARTITION BY r._id ORDER BY fetched_at DESC, request_url DESC) = 1
),
fu AS (
  SELECT Nom_Districte AS district, Nom_Barri AS neighborhood, Seccio_Censal AS tract,
         {lenient_int_sql('"Any"')} AS year, {lenient_int_sql('Mes')} AS month,
         {lenient_int_sql('Nombre')} AS count, Demanda_ocupacio AS demand_type, Sexe AS sex,
         {name_key_sql('Nom_Districte')} AS district_n, {name_key_sql('Nom_Barri')} AS neighborhood_n
  FROM latest
  WHERE Nom_Districte <> 'No consta' AND Nom_Barri <> 'No consta'
)"""


def _reconciled(alias: str, source: str, lookup: str) -> str:
    return f"""
{alias} AS (
  SELECT s.*, l.district_n_reconciled, l.neighborhood_n_reconciled, l.district_id, l.neighborhood_id
  FROM {source} s LEFT JOIN {lookup} l
    ON s.district_n = l.district_n AND s.neighborhood_n = l.neighborhood_n
)"""


RECONCILED_CTES = f"""WITH {FORMATTED_LISTINGS_CTE}, {FORMATTED_INCOME_CTE}, {FORMATTED_UNEMPLOYMENT_CTE},
{_reconciled('rl', 'fl', 'portal_lookup')},
{_reconciled('ie', 'fi', 'official_lookup')},
{_reconciled('ur', 'fu', 'official_lookup')},
totals AS (
  SELECT district_id, neighborhood_id, district_n, neighborhood_n, district_n_reconciled,
         neighborhood_n_reconciled, CAST(sum(count) AS BIGINT) AS annual_unemployment
  FROM ur GROUP BY ALL
),
lu AS (
  SELECT rl.district_id, rl.neighborhood_id, rl.district_n, rl.neighborhood_n,
         {', '.join('rl.' + c.strip() for c in LISTING_OUT_COLUMNS_SQL.split(','))},
         rl.district_n_reconciled, rl.neighborhood_n_reconciled, t.annual_unemployment
  FROM rl LEFT JOIN totals t ON rl.district_id = t.district_id AND rl.neighborhood_id = t.neighborhood_id
),
place_income AS (
  SELECT district_id, neighborhood_id, year,
         sum(CASE WHEN average_family_income IS NOT NULL AND population IS NOT NULL
                  THEN average_family_income * population END)
           / nullif(sum(CASE WHEN average_family_income IS NOT NULL AND population IS NOT NULL
                             THEN population END), 0) AS income,
         CAST(sum(population) AS BIGINT) AS population,
         count(DISTINCT tract) AS tracts, count(*) AS lines
  FROM ie WHERE district_id IS NOT NULL AND neighborhood_id IS NOT NULL
  GROUP BY ALL
)"""

FORMAT_LISTINGS_SQL = f"WITH {FORMATTED_LISTINGS_CTE} SELECT * FROM fl"
FORMAT_INCOME_SQL = f"WITH {FORMATTED_INCOME_CTE} SELECT * FROM fi"
FORMAT_UNEMPLOYMENT_SQL = f"WITH {FORMATTED_UNEMPLOYMENT_CTE} SELECT * FROM fu"
LISTINGS_WITH_UNEMPLOYMENT_SQL = f"{RECONCILED_CTES} SELECT * FROM lu"
INCOME_EXTENDED_SQL = f"""{RECONCILED_CTES}
SELECT district_n, neighborhood_n, district, year, neighborhood, tract, average_family_income,
       population, district_n_reconciled, neighborhood_n_reconciled, district_id, neighborhood_id
FROM ie"""
UNEMPLOYMENT_RECONCILED_SQL = f"{RECONCILED_CTES} SELECT * FROM ur"
UNEMPLOYMENT_TOTALS_SQL = f"{RECONCILED_CTES} SELECT * FROM totals"
INCOME_BY_NEIGHBOURHOOD_YEAR_SQL = f"{RECONCILED_CTES} SELECT * FROM place_income"
LANDING_TO_FORMATTED_SQL = f"""{RECONCILED_CTES}
SELECT 'listings' AS source, (SELECT count(*) FROM listing_snapshot) AS rows_read,
       (SELECT count(*) FROM fl) AS rows_kept,
       (SELECT count(*) FROM fl JOIN portal_lookup l USING (district_n, neighborhood_n)) AS rows_matched
UNION ALL
SELECT 'income', (SELECT count(*) FROM income_row), (SELECT count(*) FROM fi),
       (SELECT count(*) FROM fi JOIN official_lookup l USING (district_n, neighborhood_n))
UNION ALL
SELECT 'unemployment', (SELECT count(*) FROM rec), (SELECT count(*) FROM fu),
       (SELECT count(*) FROM fu JOIN official_lookup l USING (district_n, neighborhood_n))"""
FORMATTED_TO_EXPLOITATION_SQL = f"""{RECONCILED_CTES}
SELECT 'listings_unemployment' AS name, (SELECT count(*) FROM lu) AS rows
UNION ALL SELECT 'income_extended', (SELECT count(*) FROM ie)"""

INCOME_YOY_CHANGE_SQL = f"""{RECONCILED_CTES}
SELECT a.district_id, a.neighborhood_id, a.year, a.income, b.income AS previous_income,
       CASE WHEN b.income <> 0 THEN 100.0 * (a.income - b.income) / b.income END AS change_pct
FROM place_income a LEFT JOIN place_income b
  ON a.district_id = b.district_id AND a.neighborhood_id = b.neighborhood_id AND b.year = a.year - 1"""

INCOME_RANK_BY_YEAR_SQL = f"""{RECONCILED_CTES}
SELECT year, district_id, neighborhood_id, income,
       CAST(rank() OVER (PARTITION BY year ORDER BY income DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY year) AS INTEGER) AS places
FROM place_income WHERE income IS NOT NULL"""

UNEMPLOYMENT_MONTHLY_BY_NEIGHBOURHOOD_SQL = f"""{RECONCILED_CTES}
SELECT district_id, neighborhood_id, year, month, demand_type,
       CAST(sum(count) AS BIGINT) AS job_seekers, count(*) AS records,
       count(*) FILTER (WHERE count IS NULL) AS suppressed
FROM ur WHERE district_id IS NOT NULL AND neighborhood_id IS NOT NULL GROUP BY ALL"""

_REGISTERED = "ur WHERE district_id IS NOT NULL AND neighborhood_id IS NOT NULL AND demand_type = 'Atur Registrat'"

UNEMPLOYMENT_SEX_SHARE_SQL = f"""{RECONCILED_CTES},
s AS (
  SELECT district_id, neighborhood_id, year,
         CAST(coalesce(sum(CASE WHEN sex = 'Dones' THEN count END), 0) AS BIGINT) AS women,
         CAST(coalesce(sum(CASE WHEN sex = 'Homes' THEN count END), 0) AS BIGINT) AS men
  FROM {_REGISTERED} GROUP BY ALL)
SELECT *, CASE WHEN women + men <> 0 THEN women / (women + men) END AS women_share FROM s"""

UNEMPLOYMENT_PER_CAPITA_SQL = f"""{RECONCILED_CTES},
u AS (
  SELECT district_id, neighborhood_id, year, sum(count) / count(DISTINCT month) AS avg_monthly_unemployed
  FROM {_REGISTERED} GROUP BY ALL)
SELECT u.district_id, u.neighborhood_id, u.year, u.avg_monthly_unemployed, p.population,
       1000.0 * u.avg_monthly_unemployed / p.population AS per_1000
FROM u JOIN place_income p USING (district_id, neighborhood_id, year) WHERE p.population > 0"""

UNEMPLOYMENT_TREND_YOY_SQL = f"""{RECONCILED_CTES},
u AS (SELECT district_id, neighborhood_id, year, CAST(sum(count) AS BIGINT) AS unemployed FROM {_REGISTERED} GROUP BY ALL)
SELECT a.district_id, a.neighborhood_id, a.year, a.unemployed, b.unemployed AS previous,
       CASE WHEN b.unemployed <> 0 THEN 100.0 * (a.unemployed - b.unemployed) / b.unemployed END AS change_pct
FROM u a LEFT JOIN u b ON a.district_id = b.district_id AND a.neighborhood_id = b.neighborhood_id AND b.year = a.year - 1"""

_LATEST_INCOME = """
latest_income AS (
  SELECT district_id, neighborhood_id, year AS income_year, income AS average_family_income, population
  FROM place_income WHERE income IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY district_id, neighborhood_id ORDER BY year DESC) = 1
)"""

UNEMPLOYMENT_WITH_INCOME_SQL = f"""{RECONCILED_CTES}, {_LATEST_INCOME}
SELECT t.*, l.income_year, l.average_family_income, l.population
FROM totals t LEFT JOIN latest_income l ON t.district_id = l.district_id AND t.neighborhood_id = l.neighborhood_id"""

LISTINGS_WITH_INDICATORS_SQL = f"""{RECONCILED_CTES}, {_LATEST_INCOME}
SELECT lu.*, l.income_year, l.average_family_income, l.population
FROM lu LEFT JOIN latest_income l ON lu.district_id = l.district_id AND lu.neighborhood_id = l.neighborhood_id"""

_RL_IDS = "rl WHERE district_id IS NOT NULL AND neighborhood_id IS NOT NULL"

PRICE_VS_UNEMPLOYMENT_SQL = f"""{RECONCILED_CTES},
p AS (SELECT district_id, neighborhood_id, avg(CASE WHEN priceByArea > 0 THEN priceByArea END) AS avg_price_per_m2
      FROM {_RL_IDS} GROUP BY ALL),
t AS (SELECT district_id, neighborhood_id, CAST(sum(annual_unemployment) AS BIGINT) AS annual_unemployment FROM totals GROUP BY ALL),
j AS (SELECT p.*, t.annual_unemployment FROM p LEFT JOIN t USING (district_id, neighborhood_id)),
c AS (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(avg_price_per_m2) > 0 AND stddev_pop(annual_unemployment) > 0
                  THEN corr(avg_price_per_m2, annual_unemployment) END AS correlation
      FROM j WHERE avg_price_per_m2 IS NOT NULL AND annual_unemployment IS NOT NULL)
SELECT j.*, c.correlation FROM j, c"""

LISTINGS_PER_CAPITA_SQL = f"""{RECONCILED_CTES},
l AS (SELECT district_id, neighborhood_id, count(DISTINCT propertyCode) AS listings FROM {_RL_IDS} GROUP BY ALL),
p AS (SELECT district_id, neighborhood_id, year AS population_year, population FROM place_income WHERE population > 0
      QUALIFY row_number() OVER (PARTITION BY district_id, neighborhood_id ORDER BY year DESC) = 1)
SELECT l.district_id, l.neighborhood_id, l.listings, p.population_year, p.population,
       1000.0 * l.listings / p.population AS per_1000
FROM l LEFT JOIN p USING (district_id, neighborhood_id)"""

AFFORDABILITY_BY_NEIGHBOURHOOD_SQL = f"""{RECONCILED_CTES}, {_LATEST_INCOME},
m AS (SELECT district_id, neighborhood_id, median(CASE WHEN priceByArea > 0 THEN priceByArea END) AS median_price_per_m2
      FROM {_RL_IDS} GROUP BY ALL)
SELECT m.district_id, m.neighborhood_id, m.median_price_per_m2, l.income_year, l.average_family_income AS income,
       CASE WHEN l.average_family_income <> 0 THEN m.median_price_per_m2 / l.average_family_income END AS ratio
FROM m LEFT JOIN latest_income l USING (district_id, neighborhood_id)"""

NEIGHBOURHOOD_PRICE_SUMMARY_SQL = f"""{RECONCILED_CTES}
SELECT district_id, neighborhood_id, count(DISTINCT propertyCode) AS listings, count(*) AS observations,
       median(CASE WHEN priceByArea > 0 THEN priceByArea END) AS median_price_per_m2,
       avg(CASE WHEN price > 0 THEN price END) AS avg_price,
       min(CASE WHEN price > 0 THEN price END) AS min_price,
       max(CASE WHEN price > 0 THEN price END) AS max_price
FROM {_RL_IDS} GROUP BY ALL"""

DISTRICT_PRICE_ROLLUP_SQL = f"""{RECONCILED_CTES}
SELECT CASE grouping(district_id, neighborhood_id) WHEN 0 THEN 'neighbourhood' WHEN 1 THEN 'district' ELSE 'all' END AS level,
       district_id, neighborhood_id, count(*) AS observations,
       avg(CASE WHEN priceByArea > 0 THEN priceByArea END) AS avg_price_per_m2
FROM {_RL_IDS} GROUP BY ROLLUP (district_id, neighborhood_id)"""

TOP_NEIGHBOURHOODS_BY_LISTINGS_SQL = f"""{RECONCILED_CTES}
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT propertyCode) DESC, neighborhood_id) AS INTEGER) AS rank,
       neighborhood_id, min(neighborhood_n_reconciled) AS label, count(DISTINCT propertyCode) AS listings
FROM rl WHERE neighborhood_id IS NOT NULL GROUP BY neighborhood_id
ORDER BY listings DESC, neighborhood_id LIMIT 10"""

ROOMS_BY_DISTRICT_PIVOT_SQL = f"""{RECONCILED_CTES}
SELECT district_id,
       count(DISTINCT CASE WHEN rooms = 0 THEN propertyCode END) AS rooms_0,
       count(DISTINCT CASE WHEN rooms = 1 THEN propertyCode END) AS rooms_1,
       count(DISTINCT CASE WHEN rooms = 2 THEN propertyCode END) AS rooms_2,
       count(DISTINCT CASE WHEN rooms = 3 THEN propertyCode END) AS rooms_3,
       count(DISTINCT CASE WHEN rooms >= 4 THEN propertyCode END) AS rooms_4_plus
FROM rl WHERE district_id IS NOT NULL GROUP BY district_id"""

LISTING_FEATURE_MIX_SQL = f"""{RECONCILED_CTES}
SELECT neighborhood_id, count(*) AS observations,
       CASE WHEN count(hasLift) > 0 THEN count(*) FILTER (WHERE hasLift) / count(hasLift) END AS lift_share,
       CASE WHEN count(exterior) > 0 THEN count(*) FILTER (WHERE exterior) / count(exterior) END AS exterior_share,
       count(*) FILTER (WHERE parkingSpace IS NOT NULL AND parkingSpace.hasParkingSpace) / count(*) AS parking_share
FROM rl WHERE neighborhood_id IS NOT NULL GROUP BY neighborhood_id"""

PARKING_PRICE_STATS_SQL = f"""{RECONCILED_CTES}
SELECT district_id, count(DISTINCT propertyCode) AS listings_with_parking,
       count(*) FILTER (WHERE parkingSpace.isParkingSpaceIncludedInPrice) / count(*) AS included_share,
       avg(parkingSpace.parkingSpacePrice) AS avg_parking_price
FROM rl WHERE district_id IS NOT NULL AND parkingSpace IS NOT NULL AND parkingSpace.hasParkingSpace
GROUP BY district_id"""

COORDINATE_OUTLIERS_SQL = f"""{RECONCILED_CTES},
r AS (SELECT * FROM rl WHERE neighborhood_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT neighborhood_id, median(latitude) AS c_lat, median(longitude) AS c_lon FROM r GROUP BY neighborhood_id),
d AS (SELECT r.propertyCode, r.source_file, r.neighborhood_id, r.latitude, r.longitude,
             2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(c.c_lat - r.latitude) / 2), 2)
               + cos(radians(r.latitude)) * cos(radians(c.c_lat)) * pow(sin(radians(c.c_lon - r.longitude) / 2), 2)))) AS distance_km
      FROM r JOIN c USING (neighborhood_id))
SELECT * FROM d WHERE distance_km > 3"""

PRICE_OUTLIERS_BY_NEIGHBOURHOOD_SQL = f"""{RECONCILED_CTES},
r AS (SELECT propertyCode, source_file, neighborhood_id, priceByArea FROM rl WHERE neighborhood_id IS NOT NULL AND priceByArea > 0),
q AS (SELECT neighborhood_id, quantile_cont(priceByArea, 0.25) AS q1, quantile_cont(priceByArea, 0.75) AS q3 FROM r GROUP BY neighborhood_id)
SELECT r.*, q.q1, q.q3 FROM r JOIN q USING (neighborhood_id)
WHERE r.priceByArea < q.q1 - 1.5 * (q.q3 - q.q1) OR r.priceByArea > q.q3 + 1.5 * (q.q3 - q.q1)"""

_RECORDS_ONLY = "(SELECT unnest(result.records, recursive := true) FROM unemployment_page WHERE success)"

COMPARE_SPELLINGS_SQL = f"""
WITH names AS (
  SELECT DISTINCT 'listings' AS source, neighborhood FROM listing_snapshot
  UNION SELECT DISTINCT 'income', neighborhood_name FROM income_row
  UNION SELECT DISTINCT 'unemployment', Nom_Barri FROM {_RECORDS_ONLY}
  UNION SELECT DISTINCT 'official', neighborhood FROM official_lookup
  UNION SELECT DISTINCT 'portal', neighborhood FROM portal_lookup
), ranked AS (
  SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY neighborhood NULLS FIRST) AS INTEGER) AS rank, neighborhood
  FROM names
)
SELECT * FROM ranked WHERE rank <= 100"""

SNAPSHOT_FILE_STATS_SQL = """
SELECT source_file, CAST(strptime(substr(source_file, 1, 10), '%Y_%m_%d') AS DATE) AS snapshot_date,
       count(*) AS rows, count(DISTINCT propertyCode) AS distinct_codes,
       count(*) FILTER (WHERE municipality = 'Rocafosca') AS hub_rows,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM listing_snapshot GROUP BY source_file"""

SNAPSHOT_FIELD_COVERAGE_SQL = """
WITH f AS (
  SELECT source_file, count(*) AS rows, count(externalReference) AS p0, count(floor) AS p1, count(hasLift) AS p2,
         count(parkingSpace) AS p3, count(parkingSpace.parkingSpacePrice) AS p4, count(detailedType.subTypology) AS p5
  FROM listing_snapshot GROUP BY source_file)
SELECT source_file, 'externalReference' AS field, rows, p0 AS present FROM f
UNION ALL SELECT source_file, 'floor', rows, p1 FROM f
UNION ALL SELECT source_file, 'hasLift', rows, p2 FROM f
UNION ALL SELECT source_file, 'parkingSpace', rows, p3 FROM f
UNION ALL SELECT source_file, 'parkingSpace.parkingSpacePrice', rows, p4 FROM f
UNION ALL SELECT source_file, 'detailedType.subTypology', rows, p5 FROM f"""

DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", a.n AS rows, b.n AS distinct_rows, a.n - b.n AS repeated_rows
FROM (SELECT count(*) AS n FROM {t}) a, (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t})) b"""
    for t in ("listing_snapshot", "income_row", "unemployment_page", "official_lookup", "portal_lookup")
)

LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (
  SELECT source_file,
         CAST(floor((epoch_us(fetched_at) - epoch_us(CAST(strptime(substr(source_file, 1, 10), '%Y_%m_%d') AS DATE)::TIMESTAMP)) / 86400000000.0) AS INTEGER) AS lateness_days
  FROM listing_snapshot)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE lateness_days >= 1) AS late_rows, max(lateness_days) AS max_lateness_days
FROM l GROUP BY source_file"""

PAGE_FETCH_AUDIT_SQL = """
WITH u AS (
  SELECT request_url, count(*) AS responses, count(*) FILTER (WHERE NOT success) AS failed, count(DISTINCT fetched_at) AS fetches
  FROM unemployment_page GROUP BY request_url),
r AS (SELECT request_url, unnest(result.records, recursive := true) FROM unemployment_page WHERE success),
v AS (SELECT request_url, _id, count(DISTINCT Nombre) + max(CASE WHEN Nombre IS NULL THEN 1 ELSE 0 END) AS n FROM r GROUP BY ALL),
c AS (SELECT request_url, count(*) FILTER (WHERE n >= 2) AS revised_records FROM v GROUP BY request_url)
SELECT u.*, coalesce(c.revised_records, 0) AS revised_records FROM u LEFT JOIN c USING (request_url)"""


def _fails(expr: str, kind: str) -> str:
    parsed = lenient_int_sql(expr) if kind == "int" else lenient_double_sql(expr)
    return f"count(*) FILTER (WHERE {expr} IS NOT NULL AND {parsed} IS NULL)"


LENIENT_CAST_REPORT_SQL = f"""
SELECT 'income' AS source, 'data_year' AS "column", 'int' AS target_type, count(data_year) AS non_null_values, {_fails('data_year', 'int')} AS failed_values FROM income_row
UNION ALL SELECT 'income', 'residents', 'int', count(residents), {_fails('residents', 'int')} FROM income_row
UNION ALL SELECT 'income', 'income_index', 'double', count(income_index), {_fails('income_index', 'double')} FROM income_row
UNION ALL SELECT 'unemployment', 'Any', 'int', count("Any"), {_fails('"Any"', 'int')} FROM {_RECORDS_ONLY}
UNION ALL SELECT 'unemployment', 'Mes', 'int', count(Mes), {_fails('Mes', 'int')} FROM {_RECORDS_ONLY}
UNION ALL SELECT 'unemployment', 'Nombre', 'int', count(Nombre), {_fails('Nombre', 'int')} FROM {_RECORDS_ONLY}"""

LISTING_VALIDATION_QUARANTINE_SQL = """
SELECT propertyCode, source_file, fetched_at, municipality, district, neighborhood,
       CASE WHEN municipality IS NULL OR municipality <> 'Rocafosca' THEN 'other_municipality' ELSE 'incomplete_key' END AS reason
FROM listing_snapshot
WHERE municipality IS NULL OR municipality <> 'Rocafosca' OR district IS NULL OR neighborhood IS NULL"""

INCOME_VALIDATION_REPORT_SQL = f"""
WITH k AS (SELECT DISTINCT district_n, neighborhood_n FROM official_lookup),
l AS (
  SELECT i.*, {name_key_sql('district_name')} AS dn, {name_key_sql('neighborhood_name')} AS nn FROM income_row i),
f AS (
  SELECT l.source_file, l.data_year, l.district_name, l.neighborhood_name, l.tract_code,
         (dn IS NULL OR nn IS NULL) AS no_key,
         (dn IS NOT NULL AND nn IS NOT NULL AND k.district_n IS NULL) AS unmatched,
         {lenient_int_sql('data_year')} IS NULL AS bad_year,
         {lenient_double_sql('income_index')} IS NULL AS bad_income,
         {lenient_int_sql('residents')} IS NULL AS bad_population
  FROM l LEFT JOIN k ON l.dn = k.district_n AND l.nn = k.neighborhood_n)
SELECT * FROM f WHERE no_key OR unmatched OR bad_year OR bad_income OR bad_population"""

NORMALIZE_PLACE_NAMES_SQL = f"""
WITH r AS (
  SELECT district AS raw_name FROM listing_snapshot UNION SELECT neighborhood FROM listing_snapshot
  UNION SELECT district_name FROM income_row UNION SELECT neighborhood_name FROM income_row
  UNION SELECT Nom_Districte FROM {_RECORDS_ONLY} UNION SELECT Nom_Barri FROM {_RECORDS_ONLY})
SELECT raw_name, strip_accents(raw_name) AS accent_free, {name_key_sql('raw_name')} AS name_key
FROM r WHERE raw_name IS NOT NULL"""


def _unmatched(source: str, data: str, lookup: str) -> str:
    return f"""
SELECT '{source}' AS source, 'district' AS level, 'data_only' AS side, district_n, NULL AS neighborhood_n, count(*) AS rows
FROM {data} WHERE district_n NOT IN (SELECT district_n FROM {lookup}) GROUP BY district_n
UNION ALL
SELECT '{source}', 'district', 'lookup_only', district_n, NULL, 0
FROM (SELECT DISTINCT district_n FROM {lookup}) WHERE district_n NOT IN (SELECT district_n FROM {data})
UNION ALL
SELECT '{source}', 'neighborhood', 'data_only', d.district_n, d.neighborhood_n, count(*)
FROM {data} d ANTI JOIN {lookup} l USING (district_n, neighborhood_n) GROUP BY ALL
UNION ALL
SELECT '{source}', 'neighborhood', 'lookup_only', l.district_n, l.neighborhood_n, 0
FROM (SELECT DISTINCT district_n, neighborhood_n FROM {lookup}) l ANTI JOIN {data} d USING (district_n, neighborhood_n)"""


UNMATCHED_NAME_KEYS_SQL = f"""{RECONCILED_CTES}
{_unmatched('listings', 'fl', 'portal_lookup')}
UNION ALL {_unmatched('income', 'fi', 'official_lookup')}
UNION ALL {_unmatched('unemployment', 'fu', 'official_lookup')}"""

LOOKUP_KEY_UNIQUENESS_CHECK_SQL = """
SELECT 'official' AS lookup, district_n, neighborhood_n, count(*) AS lines,
       count(DISTINCT (district_id, neighborhood_id)) AS distinct_ids
FROM official_lookup GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'portal', district_n, neighborhood_n, count(*), count(DISTINCT (district_id, neighborhood_id))
FROM portal_lookup GROUP BY ALL HAVING count(*) >= 2"""

CROSSWALK_ID_CONSISTENCY_SQL = """
WITH o AS (SELECT neighborhood_id, count(*) AS official_lines, list_sort(list_distinct(list(neighborhood_n_reconciled))) AS ol
           FROM official_lookup GROUP BY neighborhood_id),
p AS (SELECT neighborhood_id, count(*) AS portal_lines, count(DISTINCT neighborhood_n) AS portal_keys,
             list_sort(list_distinct(list(neighborhood_n_reconciled))) AS pl
      FROM portal_lookup GROUP BY neighborhood_id)
SELECT coalesce(o.neighborhood_id, p.neighborhood_id) AS neighborhood_id,
       coalesce(official_lines, 0) AS official_lines, coalesce(portal_lines, 0) AS portal_lines,
       coalesce(portal_keys, 0) AS portal_keys,
       CASE WHEN ol IS NOT NULL AND pl IS NOT NULL THEN ol = pl END AS same_label
FROM o FULL JOIN p ON o.neighborhood_id = p.neighborhood_id"""

LOOKUP_KEY_RECOMPUTE_CHECK_SQL = f"""
SELECT 'official' AS lookup, district, neighborhood, district_n, neighborhood_n,
       coalesce(district_n = {name_key_sql('district')}, false) AS district_ok,
       coalesce(neighborhood_n = {name_key_sql('neighborhood')}, false) AS neighborhood_ok
FROM official_lookup
UNION ALL
SELECT 'portal', district, neighborhood, district_n, neighborhood_n,
       coalesce(district_n = {name_key_sql('district')}, false),
       coalesce(neighborhood_n = {name_key_sql('neighborhood')}, false)
FROM portal_lookup"""

RAW_NAME_VARIANTS_SQL = f"""{RECONCILED_CTES}
SELECT 'listings' AS source, neighborhood_id, neighborhood, count(*) AS rows FROM rl GROUP BY ALL
UNION ALL SELECT 'income', neighborhood_id, neighborhood, count(*) FROM ie GROUP BY ALL
UNION ALL SELECT 'unemployment', neighborhood_id, neighborhood, count(*) FROM ur GROUP BY ALL"""

_DAILY = f"""WITH {FORMATTED_LISTINGS_CTE},
obs AS (SELECT *, CAST(strptime(substr(source_file, 1, 10), '%Y_%m_%d') AS DATE) AS snapshot_date FROM fl),
daily AS (
  SELECT propertyCode, snapshot_date, price FROM obs
  QUALIFY row_number() OVER (PARTITION BY propertyCode, snapshot_date ORDER BY fetched_at DESC, price ASC) = 1
)"""

LISTING_LATEST_STATE_SQL = f"""{_DAILY},
per AS (SELECT propertyCode, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
               CAST(count(DISTINCT snapshot_date) AS INTEGER) AS snapshots FROM obs GROUP BY propertyCode),
best AS (SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY propertyCode ORDER BY snapshot_date DESC, fetched_at DESC, price ASC) = 1)
SELECT per.propertyCode, first_seen, last_seen, snapshots, price, fetched_at, size, rooms, district_n, neighborhood_n
FROM per JOIN best USING (propertyCode)"""

LISTING_PRICE_HISTORY_SQL = f"""{_DAILY},
c AS (SELECT *, CASE WHEN lag(price) OVER w IS NULL OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS changed
      FROM daily WINDOW w AS (PARTITION BY propertyCode ORDER BY snapshot_date)),
v AS (SELECT *, sum(changed) OVER (PARTITION BY propertyCode ORDER BY snapshot_date) AS version FROM c),
s AS (SELECT propertyCode, CAST(version AS INTEGER) AS version, min(snapshot_date) AS valid_from, any_value(price) AS price
      FROM v GROUP BY ALL)
SELECT propertyCode, version, valid_from, lead(valid_from) OVER (PARTITION BY propertyCode ORDER BY version) AS valid_to, price FROM s"""

LISTING_TIME_ON_MARKET_SQL = f"""{_DAILY},
per AS (SELECT propertyCode, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
               CAST(count(DISTINCT snapshot_date) AS INTEGER) AS snapshots FROM obs GROUP BY propertyCode)
SELECT *, CAST(last_seen - first_seen AS INTEGER) AS days_listed,
       last_seen = (SELECT max(snapshot_date) FROM obs) AS still_listed FROM per"""

SNAPSHOT_DIFF_SQL = f"""{_DAILY},
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
      FROM (SELECT DISTINCT snapshot_date FROM daily))
SELECT d.snapshot_date, d.previous_date,
  (SELECT count(*) FROM daily c WHERE c.snapshot_date = d.snapshot_date) AS listings,
  (SELECT count(*) FROM daily c WHERE c.snapshot_date = d.snapshot_date AND NOT EXISTS
     (SELECT 1 FROM daily p WHERE p.snapshot_date = d.previous_date AND p.propertyCode = c.propertyCode)) AS new_listings,
  (SELECT count(*) FROM daily p WHERE p.snapshot_date = d.previous_date AND NOT EXISTS
     (SELECT 1 FROM daily c WHERE c.snapshot_date = d.snapshot_date AND p.propertyCode = c.propertyCode)) AS gone_listings,
  (SELECT count(*) FROM daily c JOIN daily p ON p.propertyCode = c.propertyCode
     WHERE c.snapshot_date = d.snapshot_date AND p.snapshot_date = d.previous_date AND c.price <> p.price) AS price_changed,
  (SELECT count(*) FROM daily c JOIN daily p ON p.propertyCode = c.propertyCode
     WHERE c.snapshot_date = d.snapshot_date AND p.snapshot_date = d.previous_date AND c.price = p.price) AS price_unchanged
FROM d"""

PRICE_DROP_EVENTS_SQL = f"""{_DAILY},
p AS (SELECT *, lag(price) OVER (PARTITION BY propertyCode ORDER BY snapshot_date) AS previous_price FROM daily)
SELECT propertyCode, snapshot_date, previous_price, price, 100.0 * (previous_price - price) / previous_price AS drop_pct
FROM p WHERE previous_price > 0 AND price < previous_price"""

UNEMPLOYMENT_RECORD_UPSERT_SQL = f"""WITH {RECORDS_CTE}
SELECT r._id, request_url, fetched_at, r.Nom_Districte AS district, r.Nom_Barri AS neighborhood, r.Seccio_Censal AS tract,
       {lenient_int_sql('r."Any"')} AS year, {lenient_int_sql('r.Mes')} AS month, {lenient_int_sql('r.Nombre')} AS count,
       r.Demanda_ocupacio AS demand_type, r.Sexe AS sex
FROM rec QUALIFY row_number() OVER (PARTITION BY r._id ORDER BY fetched_at DESC, request_url DESC) = 1"""

STREAM_LISTING_DEDUP_SQL = """
SELECT * FROM listing_snapshot
WHERE fetched_at <= CAST(strptime(substr(source_file, 1, 10), '%Y_%m_%d') AS DATE)::TIMESTAMPTZ + INTERVAL 60 DAY
QUALIFY row_number() OVER (PARTITION BY propertyCode, source_file ORDER BY fetched_at) = 1"""

STREAM_DAILY_PRICE_BY_NEIGHBOURHOOD_SQL = f"""{RECONCILED_CTES}
SELECT CAST(strptime(substr(source_file, 1, 10), '%Y_%m_%d') AS DATE) AS snapshot_date, neighborhood_id,
       count(*) AS observations, avg(CASE WHEN priceByArea > 0 THEN priceByArea END) AS avg_price_per_m2
FROM rl
WHERE neighborhood_id IS NOT NULL
  AND fetched_at <= CAST(strptime(substr(source_file, 1, 10), '%Y_%m_%d') AS DATE)::TIMESTAMPTZ + INTERVAL 7 DAY
GROUP BY ALL"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


MISSING_NEIGHBOURHOOD_FILL_SQL = f"""
WITH hub AS (
  SELECT *, {name_key_sql('district')} AS district_n, {name_key_sql('neighborhood')} AS neighborhood_n
  FROM listing_snapshot WHERE municipality = 'Rocafosca'),
r AS (
  SELECT hub.*, l.neighborhood_id FROM hub LEFT JOIN portal_lookup l
    ON hub.district_n = l.district_n AND hub.neighborhood_n = l.neighborhood_n
  WHERE hub.latitude IS NOT NULL AND hub.longitude IS NOT NULL),
refs AS (SELECT DISTINCT latitude AS rlat, longitude AS rlon, neighborhood_id AS rid FROM r WHERE neighborhood_id IS NOT NULL),
t AS (SELECT * FROM r WHERE neighborhood_id IS NULL),
pts AS (SELECT DISTINCT latitude, longitude FROM t),
best AS (
  SELECT latitude, longitude, rid AS filled_id, {_haversine_sql('latitude', 'longitude', 'rlat', 'rlon')} AS distance_km
  FROM pts, refs
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_km, rid) = 1)
SELECT t.propertyCode, t.source_file, t.fetched_at, t.neighborhood, best.filled_id, best.distance_km
FROM t JOIN best USING (latitude, longitude)"""

INCOME_PROJECTION_SQL = f"""{RECONCILED_CTES},
pi AS (SELECT * FROM place_income WHERE income IS NOT NULL),
tr AS (
  SELECT district_id, neighborhood_id, CASE WHEN count(*) >= 2 THEN regr_slope(income, year) ELSE 0 END AS annual_change, count(*) AS observed_years,
         max(year) AS base_year, arg_max(income, year) AS base_income
  FROM pi GROUP BY ALL),
yrs AS (SELECT unnest(range((SELECT max(year) FROM fi) + 1, (SELECT max(year) FROM fi) + 4)) AS year)
SELECT district_id, neighborhood_id, CAST(yrs.year AS INTEGER) AS year,
       base_income + annual_change * (yrs.year - base_year) AS projected_income,
       base_year, base_income, annual_change, observed_years
FROM tr, yrs"""

LISTING_FUNNEL_BY_SNAPSHOT_SQL = f"""
WITH k AS (SELECT DISTINCT district_n, neighborhood_n FROM portal_lookup),
r AS (
  SELECT l.source_file, l.municipality = 'Rocafosca' AS hub,
         l.municipality = 'Rocafosca' AND l.district IS NOT NULL AND l.neighborhood IS NOT NULL AS kept,
         k.district_n IS NOT NULL AS known
  FROM listing_snapshot l LEFT JOIN k
    ON {name_key_sql('l.district')} = k.district_n AND {name_key_sql('l.neighborhood')} = k.neighborhood_n),
a AS (
  SELECT source_file, count(*) AS rows_read, count(*) FILTER (WHERE hub) AS hub_rows,
         count(*) FILTER (WHERE kept) AS kept_rows, count(*) FILTER (WHERE kept AND known) AS reconciled_rows
  FROM r GROUP BY source_file)
SELECT source_file, CAST(strptime(substr(source_file, 1, 10), '%Y_%m_%d') AS DATE) AS snapshot_date,
       rows_read, hub_rows, kept_rows, reconciled_rows,
       CASE WHEN kept_rows > 0 THEN reconciled_rows / kept_rows END AS reconciled_share
FROM a"""


def _coverage(source: str, data: str, lookup: str) -> str:
    return f"""
SELECT '{source}' AS source, district_n, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(rows * m) AS BIGINT) AS matched_rows, count(*) AS keys, CAST(sum(m) AS BIGINT) AS matched_keys
FROM (
  SELECT d.district_n, d.neighborhood_n, count(*) AS rows,
         max(CASE WHEN EXISTS (SELECT 1 FROM {lookup} l WHERE l.district_n = d.district_n AND l.neighborhood_n = d.neighborhood_n)
                  THEN 1 ELSE 0 END) AS m
  FROM {data} d GROUP BY ALL)
GROUP BY district_n"""


CROSSWALK_COVERAGE_BY_SOURCE_SQL = f"""{RECONCILED_CTES}
{_coverage('listings', 'fl', 'portal_lookup')}
UNION ALL {_coverage('income', 'fi', 'official_lookup')}
UNION ALL {_coverage('unemployment', 'fu', 'official_lookup')}"""

LISTING_RELISTING_EVENTS_SQL = f"""{_DAILY},
n AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS ordinal FROM (SELECT DISTINCT snapshot_date FROM obs)),
s AS (
  SELECT d.propertyCode, d.snapshot_date, n.ordinal,
         lag(d.snapshot_date) OVER (PARTITION BY d.propertyCode ORDER BY d.snapshot_date) AS last_seen_before,
         lag(n.ordinal) OVER (PARTITION BY d.propertyCode ORDER BY d.snapshot_date) AS previous_ordinal
  FROM daily d JOIN n USING (snapshot_date))
SELECT propertyCode, last_seen_before, snapshot_date AS returned_on,
       CAST(ordinal - previous_ordinal - 1 AS INTEGER) AS missed_snapshots,
       CAST(snapshot_date - last_seen_before AS INTEGER) AS gap_days
FROM s WHERE ordinal - previous_ordinal > 1"""

INCOME_TRACT_OUTLIERS_SQL = f"""{RECONCILED_CTES},
l AS (SELECT * FROM ie WHERE district_id IS NOT NULL AND neighborhood_id IS NOT NULL
        AND average_family_income IS NOT NULL AND population > 0),
m AS (
  SELECT district_id, neighborhood_id, year,
         sum(population * average_family_income) / sum(population) AS place_income,
         sqrt(greatest(0.0, sum(CAST(population AS DOUBLE) * average_family_income * average_family_income) / sum(population)
              - pow(sum(population * average_family_income) / sum(population), 2))) AS place_sd
  FROM l GROUP BY ALL HAVING count(*) >= 2),
z AS (
  SELECT l.district_id, l.neighborhood_id, l.year, l.tract, l.average_family_income, l.population, m.place_income, m.place_sd,
         (l.average_family_income - m.place_income) / m.place_sd AS z
  FROM l JOIN m USING (district_id, neighborhood_id, year) WHERE m.place_sd > 0)
SELECT * FROM z WHERE abs(z) > 2.0"""

_SNAPSHOT_DATE = "CAST(strptime(left(source_file, 10), '%Y_%m_%d') AS DATE)"

LISTINGS_WITH_INDICATORS_AS_OF_SQL = f"""{RECONCILED_CTES},
asked AS (SELECT *, {_SNAPSHOT_DATE} AS snapshot_date FROM rl),
monthly AS (SELECT district_id, neighborhood_id, make_date(year, month, 1) AS unemployment_month, CAST(sum(count) AS BIGINT) AS unemployed
            FROM {_REGISTERED} AND count IS NOT NULL GROUP BY ALL),
yearly AS (SELECT district_id, neighborhood_id, year AS income_year, income, population FROM place_income WHERE income IS NOT NULL)
SELECT propertyCode, source_file, fetched_at, snapshot_date, a.district_id, a.neighborhood_id, price, priceByArea, size, rooms,
       unemployment_month, unemployed, income_year, income, population
FROM asked a
ASOF LEFT JOIN monthly m ON a.district_id = m.district_id AND a.neighborhood_id = m.neighborhood_id AND date_trunc('month', snapshot_date) > unemployment_month
ASOF LEFT JOIN yearly y ON a.district_id = y.district_id AND a.neighborhood_id = y.neighborhood_id AND year(snapshot_date) > income_year"""

LISTING_SURVIVAL_BY_DISTRICT_SQL = f"""{RECONCILED_CTES},
seen AS (SELECT propertyCode, district_id, {_SNAPSHOT_DATE} AS d FROM rl),
code AS (SELECT propertyCode, CAST(max(d) - min(d) AS INTEGER) AS days, max(d) = (SELECT max(d) FROM seen) AS still FROM seen GROUP BY 1),
listed AS (SELECT DISTINCT district_id, propertyCode, days, still FROM seen JOIN code USING (propertyCode) WHERE district_id IS NOT NULL),
steps AS (SELECT district_id, days, count(*) AS withdrawn FROM listed WHERE NOT still GROUP BY 1, 2),
risk AS (SELECT s.*, (SELECT count(*) FROM listed l WHERE l.district_id = s.district_id AND l.days >= s.days) AS at_risk FROM steps s)
SELECT district_id, days, at_risk, withdrawn,
       product(1 - withdrawn / at_risk) OVER (PARTITION BY district_id ORDER BY days) AS share_remaining FROM risk"""

CROSSWALK_SUGGESTIONS_SQL = f"""WITH missing AS (SELECT * FROM ({UNMATCHED_NAME_KEYS_SQL}) WHERE level = 'neighborhood' AND side = 'data_only'),
known AS (SELECT district_n AS area, neighborhood_n AS name, district_id, neighborhood_id FROM official_lookup
          UNION SELECT district_n, neighborhood_n, district_id, neighborhood_id FROM portal_lookup)
SELECT source, district_n, neighborhood_n, rows, name AS suggested_name, district_id AS suggested_district_id,
       neighborhood_id AS suggested_neighborhood_id, distance
FROM (SELECT *, CAST(levenshtein(neighborhood_n, name) AS INTEGER) AS distance FROM missing CROSS JOIN known)
QUALIFY row_number() OVER (PARTITION BY source, district_n, neighborhood_n
                           ORDER BY distance, area <> district_n, name, district_id, neighborhood_id) = 1"""

INCREMENTAL_PUBLICATION_SQL = f"""{RECONCILED_CTES},
arrivals AS (SELECT date_trunc('month', fetched_at) AS m, district_id || '|' || neighborhood_id AS place, count(*) AS n FROM rl GROUP BY ALL),
months AS (SELECT DISTINCT CAST(date_trunc('month', fetched_at) AS DATE) AS m FROM (SELECT fetched_at FROM listing_snapshot UNION ALL SELECT fetched_at FROM unemployment_page)),
versions AS (
  SELECT months.m, r.* FROM months JOIN rec ON date_trunc('month', fetched_at) <= months.m
  QUALIFY row_number() OVER (PARTITION BY months.m, r._id ORDER BY fetched_at DESC, request_url DESC) = 1
),
per_place AS (
  SELECT m, district_id || '|' || neighborhood_id AS place, sum({lenient_int_sql('Nombre')}) AS total, count(*) AS n
  FROM versions JOIN official_lookup o ON o.district_n = {name_key_sql('Nom_Districte')} AND o.neighborhood_n = {name_key_sql('Nom_Barri')}
  WHERE Nom_Districte <> 'No consta' AND Nom_Barri <> 'No consta' GROUP BY ALL
),
places AS (SELECT DISTINCT place FROM arrivals WHERE place IS NOT NULL),
totals_by_month AS (
  SELECT m, place, total, lag(total) OVER (PARTITION BY place ORDER BY m) AS earlier FROM months CROSS JOIN places LEFT JOIN per_place USING (m, place)
),
corrections AS (
  SELECT t.m, sum(a.n) AS corrected FROM totals_by_month t JOIN arrivals a ON a.place = t.place AND a.m < t.m
  WHERE total IS DISTINCT FROM earlier GROUP BY 1
)
SELECT m AS batch, CAST(coalesce((SELECT sum(n) FROM arrivals a WHERE a.m = months.m), 0) AS BIGINT) AS added,
       CAST(coalesce(corrected, 0) AS BIGINT) AS corrected, CAST(coalesce((SELECT sum(n) FROM arrivals a WHERE a.m <= months.m), 0) AS BIGINT) AS total
FROM months LEFT JOIN corrections USING (m)"""

NEIGHBOURHOOD_YEAR_PANEL_SQL = f"""{RECONCILED_CTES},
seen AS (SELECT district_id, neighborhood_id, CAST(year({_SNAPSHOT_DATE}) AS INTEGER) AS year, propertyCode, priceByArea FROM {_RL_IDS}),
keys AS (SELECT district_id, neighborhood_id, year FROM seen UNION SELECT district_id, neighborhood_id, year FROM ur
         UNION SELECT district_id, neighborhood_id, year FROM place_income),
u AS (SELECT district_id, neighborhood_id, year, sum(count) / count(DISTINCT month) AS unemployed FROM {_REGISTERED} GROUP BY ALL),
l AS (SELECT district_id, neighborhood_id, year, count(DISTINCT propertyCode) AS listings,
             median(priceByArea) FILTER (WHERE priceByArea > 0) AS median_price_per_m2 FROM seen GROUP BY ALL),
p AS ({INCOME_PROJECTION_SQL})
SELECT district_id, neighborhood_id, year, unemployed, coalesce(income, projected_income) AS income,
       CASE WHEN coalesce(income, projected_income) IS NOT NULL THEN income IS NULL END AS income_projected,
       population, coalesce(listings, 0) AS listings, median_price_per_m2
FROM keys LEFT JOIN u USING (district_id, neighborhood_id, year) LEFT JOIN l USING (district_id, neighborhood_id, year)
LEFT JOIN place_income USING (district_id, neighborhood_id, year) LEFT JOIN p USING (district_id, neighborhood_id, year)
WHERE district_id IS NOT NULL AND neighborhood_id IS NOT NULL AND year IS NOT NULL"""

STREAM_WITHDRAWAL_ALERTS_SQL = f"""WITH {FORMATTED_LISTINGS_CTE},
seen AS (SELECT propertyCode, {_SNAPSHOT_DATE} AS d, min(price) AS price FROM fl
         WHERE fetched_at <= CAST({_SNAPSHOT_DATE} AS TIMESTAMP) + INTERVAL 7 DAYS GROUP BY ALL),
due AS (SELECT a.d, min(b.d) AS alerted_on FROM (SELECT DISTINCT d FROM seen) a JOIN (SELECT DISTINCT d FROM seen) b ON b.d >= a.d + 30 GROUP BY 1)
SELECT propertyCode, d AS last_seen, alerted_on, price AS last_price FROM seen s JOIN due USING (d)
WHERE NOT EXISTS (SELECT 1 FROM seen o WHERE o.propertyCode = s.propertyCode AND o.d > s.d AND o.d <= alerted_on)"""

COMPARABLE_LISTINGS_SQL = f"""WITH {FORMATTED_LISTINGS_CTE},
offers AS (
  SELECT propertyCode, {_SNAPSHOT_DATE} AS snapshot_date, propertyType, rooms, latitude, longitude, priceByArea FROM fl
  WHERE rooms IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND priceByArea > 0
  QUALIFY row_number() OVER (PARTITION BY propertyCode, snapshot_date
                             ORDER BY fetched_at DESC, priceByArea, propertyType, rooms, latitude, longitude) = 1),
pairs AS (
  SELECT a.propertyCode, a.snapshot_date, b.priceByArea AS price,
         1000 * {_haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS metres
  FROM offers a JOIN offers b USING (snapshot_date, propertyType, rooms) WHERE a.propertyCode <> b.propertyCode
  QUALIFY row_number() OVER (PARTITION BY a.propertyCode, a.snapshot_date ORDER BY metres, b.propertyCode) <= 5),
found AS (SELECT propertyCode, snapshot_date, count(*) AS n, max(metres) AS farthest_m, median(price) AS middle FROM pairs GROUP BY ALL)
SELECT propertyCode, snapshot_date, priceByArea, CAST(coalesce(n, 0) AS INTEGER) AS comparables, farthest_m,
       middle AS comparable_price_per_m2, 100 * (priceByArea - middle) / middle AS difference_pct
FROM offers LEFT JOIN found USING (propertyCode, snapshot_date)"""

LISTING_HOTSPOTS_SQL = f"""WITH RECURSIVE {FORMATTED_LISTINGS_CTE},
codes AS (SELECT DISTINCT CAST(floor(latitude * 500) AS INTEGER) AS a, CAST(floor(longitude * 500) AS INTEGER) AS b, propertyCode FROM fl
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
cells AS (SELECT a, b, count(*) AS n FROM codes GROUP BY ALL),
dense AS (SELECT a, b FROM cells WHERE n * (SELECT count(*) FROM cells) >= 2 * (SELECT sum(n) FROM cells)),
reach AS (SELECT a, b, a AS ra, b AS rb FROM dense
          UNION SELECT r.a, r.b, d.a, d.b FROM reach r JOIN dense d ON abs(d.a - r.ra) <= 1 AND abs(d.b - r.rb) <= 1),
spots AS (SELECT a, b, min((ra, rb)) AS low FROM reach GROUP BY ALL)
SELECT any_value(low[1]) AS lat_cell, any_value(low[2]) AS lon_cell, count(DISTINCT (a, b)) AS cells, count(DISTINCT propertyCode) AS listings
FROM spots JOIN codes USING (a, b) GROUP BY low"""
