"""Reference SQL that states what each job returns, for testing the Spark jobs.

Each constant is DuckDB SQL over the input tables registered as views under
their own names (``tax_report``, ``cpi_monthly``, ``address_points``,
``geocodes``, ``transit_stations``).  The SQL is deliberately naive (plain
joins, all-pairs distances) since it only serves as an independent statement
of the expected rows on small test data.  Jobs whose result SQL cannot state
(fitted models, approximate sketches, Student-t tail probabilities) have none;
the study run's SQL states the row count of each of its outputs.
"""

from __future__ import annotations

from parcelscope.sources.tables import SCHEMAS

EXCLUDED = "('Industrial', 'Historial Area', 'Other', 'Limited Agriculture')"

# Monthly rows with valid YYYY-MM-DD date text.
CPI_MONTHS = """
cpi_months AS (
  SELECT try_cast(date AS DATE) AS d, total_cpi
  FROM cpi_monthly
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
)"""

# Yearly rates of 2020..<last> against 2019.
def _rates(last: int) -> str:
    return f"""
cpi_levels AS (
  SELECT CAST(year(d) AS INT) AS year, avg(total_cpi) AS level
  FROM cpi_months WHERE year(d) BETWEEN 2019 AND {last}
  GROUP BY 1 HAVING avg(total_cpi) IS NOT NULL
),
cpi_base AS (SELECT max(level) FILTER (WHERE year = 2019) AS base FROM cpi_levels),
rates AS (
  SELECT year, CASE WHEN base IS NULL OR base = 0 THEN NULL ELSE (level - base) / base * 100 END
         AS inflation_rate
  FROM cpi_levels, cpi_base WHERE year BETWEEN 2020 AND {last}
)"""


KEPT = f"""
kept AS (
  SELECT t.*, r.inflation_rate,
         t.current_land_value + t.current_improvement_value AS total,
         t.previous_land_value + t.previous_improvement_value AS previous_total
  FROM tax_report t JOIN rates r ON t.report_year = r.year
  WHERE t.zoning_classification IS NOT NULL AND t.zoning_classification NOT IN {EXCLUDED}
)"""

PANEL_ALL = """
h2022 AS (SELECT pid, total AS price, inflation_rate AS rate FROM kept WHERE report_year = 2022),
h2021 AS (SELECT pid, total AS price, inflation_rate AS rate FROM kept WHERE report_year = 2021),
h2020 AS (SELECT pid, total AS price, inflation_rate AS rate, previous_total AS base
          FROM kept WHERE report_year = 2020),
panel_all AS (
  SELECT a.pid, h2020.base AS price_2019, h2020.price AS price_2020, h2021.price AS price_2021,
         h2022.price AS price_2022, a.total AS price_2023,
         h2020.rate AS rate_2020, h2021.rate AS rate_2021, h2022.rate AS rate_2022,
         a.inflation_rate AS rate_2023,
         h2020.base * (1 + h2020.rate / 100) AS carried_2020,
         h2020.base * (1 + h2021.rate / 100) AS carried_2021,
         h2020.base * (1 + h2022.rate / 100) AS carried_2022,
         h2020.base * (1 + a.inflation_rate / 100) AS carried_2023,
         a.year_built, substr(a.property_postal_code, 1, 3) AS fsa, a.to_civic_number,
         a.street_name, a.property_postal_code
  FROM (SELECT * FROM kept WHERE report_year = 2023) a
  LEFT JOIN h2022 ON a.pid = h2022.pid
  LEFT JOIN h2021 ON a.pid = h2021.pid
  LEFT JOIN h2020 ON a.pid = h2020.pid
),
panel AS (SELECT * FROM panel_all WHERE fsa IS NOT NULL)"""

PANEL_CTES = "WITH " + ",".join([CPI_MONTHS, _rates(2023), KEPT, PANEL_ALL])

CARRIED_LONG = """
carried_long AS (
  SELECT * FROM (
    SELECT pid, 2019 AS year, CAST(price_2019 AS DOUBLE) AS carried_price FROM panel_all
    UNION ALL SELECT pid, 2020, carried_2020 FROM panel_all
    UNION ALL SELECT pid, 2021, carried_2021 FROM panel_all
    UNION ALL SELECT pid, 2022, carried_2022 FROM panel_all
    UNION ALL SELECT pid, 2023, carried_2023 FROM panel_all
  ) WHERE carried_price IS NOT NULL
)"""

PANEL_COLUMNS = """pid, price_2019, price_2020, price_2021, price_2022, price_2023,
  rate_2020, rate_2021, rate_2022, rate_2023, carried_2020, carried_2021, carried_2022,
  carried_2023, year_built, fsa, to_civic_number, street_name, property_postal_code"""

EXPORT = """
export AS (
  SELECT pid, CAST(coalesce(to_civic_number, 0) AS INT) AS civic_number, street_name,
         property_postal_code
  FROM panel
)"""

# Register streets rewritten into the tax report's form, and numeric points.
REGISTER = """
register AS (
  SELECT site_id, civic_number,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(std_street,
           'PLACE$', 'PL'), 'SQUARE$', 'SQ'), 'AV$', 'AVE'), '(?s)^([WE]) (.*)$', '\\2 \\1')
           AS street_name,
         try_cast(CASE WHEN strpos(geo_point_2d, ', ') > 0
                       THEN substr(geo_point_2d, 1, strpos(geo_point_2d, ', ') - 1)
                       ELSE geo_point_2d END AS DOUBLE) AS lat,
         try_cast(CASE WHEN strpos(geo_point_2d, ', ') > 0
                       THEN substr(geo_point_2d, strpos(geo_point_2d, ', ') + 2) END AS DOUBLE) AS lon
  FROM address_points WHERE std_street IS NOT NULL
)"""

GAZETTEER = """
gaz AS (
  SELECT level, query, min({'lat': lat, 'lon': lon}) AS p FROM geocodes GROUP BY level, query
)"""

FALLBACK = """
fallback AS (
  SELECT e.pid, e.civic_number, e.street_name,
         coalesce(ga.p, gp.p, gf.p).lat AS lat, coalesce(ga.p, gp.p, gf.p).lon AS lon,
         CASE WHEN ga.p IS NOT NULL THEN 'address' WHEN gp.p IS NOT NULL THEN 'postal'
              WHEN gf.p IS NOT NULL THEN 'fsa' ELSE 'none' END AS match_level
  FROM to_geocode e
  LEFT JOIN gaz ga ON ga.level = 'address'
       AND ga.query = CAST(e.civic_number AS VARCHAR) || ' ' || e.street_name
  LEFT JOIN gaz gp ON gp.level = 'postal' AND e.property_postal_code <> ''
       AND gp.query = e.property_postal_code
  LEFT JOIN gaz gf ON gf.level = 'fsa' AND e.property_postal_code <> ''
       AND gf.query = substr(e.property_postal_code, 1, 3)
)"""

MATCHED = """
matched AS (
  SELECT e.pid, e.civic_number, e.street_name, r.site_id, r.lat, r.lon
  FROM export e JOIN register r
    ON e.civic_number = r.civic_number AND e.street_name = r.street_name
),
to_geocode AS (
  SELECT e.* FROM export e
  WHERE (e.pid IS NOT NULL AND e.pid NOT IN (SELECT pid FROM matched WHERE pid IS NOT NULL))
     OR (e.pid IS NULL AND NOT EXISTS (SELECT 1 FROM register r
         WHERE r.civic_number = e.civic_number AND r.street_name = e.street_name))
)"""

LOCATED = """
located AS (
  SELECT pid, civic_number, street_name, lat, lon, 'register' AS match_level FROM matched
  UNION ALL SELECT * FROM fallback
)"""

STATIONS = """
stations AS (
  SELECT station_id, min({'lat': lat, 'lon': lon}).lat AS lat, min({'lat': lat, 'lon': lon}).lon AS lon
  FROM transit_stations WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY station_id
)"""

NEAREST = """
near AS (
  SELECT l.pid, l.lat, l.lon,
         (SELECT min(sqrt((l.lat - s.lat) * (l.lat - s.lat) + (l.lon - s.lon) * (l.lon - s.lon)))
          FROM stations s) AS distance,
         CASE WHEN l.lat IS NOT NULL AND l.lon IS NOT NULL THEN
           (SELECT arg_min(s.station_id, (sqrt((l.lat - s.lat) * (l.lat - s.lat)
                   + (l.lon - s.lon) * (l.lon - s.lon)), s.station_id)) FROM stations s)
         END AS station_id
  FROM located l
),
pairs AS (
  SELECT n.pid, n.station_id, n.distance, c.carried_2023
  FROM near n JOIN panel_all c ON n.pid = c.pid
)"""

GEO_CTES = PANEL_CTES + "," + ",".join([EXPORT, REGISTER, GAZETTEER, MATCHED, FALLBACK, LOCATED])
STATION_CTES = GEO_CTES + "," + ",".join([STATIONS, NEAREST])

TAX_COLUMNS = """pid, legal_type, folio, land_coordinate, zoning_district, zoning_classification,
  lot, plan, block, district_lot, from_civic_number, to_civic_number, street_name,
  property_postal_code, narrative_legal_line1, narrative_legal_line2, narrative_legal_line3,
  narrative_legal_line4, narrative_legal_line5, current_land_value, current_improvement_value,
  tax_assessment_year, previous_land_value, previous_improvement_value, year_built,
  big_improvement_year, tax_levy, neighbourhood_code, report_year"""

CPI_INFLATION_RATES_SQL = "WITH " + CPI_MONTHS + "," + _rates(2023) + " SELECT year, inflation_rate FROM rates"

VALUATION_PANEL_SQL = PANEL_CTES + f" SELECT {PANEL_COLUMNS} FROM panel"

EXPORT_PANEL_CSV_SQL = VALUATION_PANEL_SQL

CARRIED_PRICE_LONG_SQL = PANEL_CTES + "," + CARRIED_LONG + " SELECT pid, year, carried_price FROM carried_long"

CARRIED_PRICE_2023_SQL = PANEL_CTES + " SELECT pid, carried_2023 FROM panel_all"

PID_ADDRESS_EXPORT_SQL = PANEL_CTES + "," + EXPORT + " SELECT * FROM export"

AVG_PRICE_BY_YEAR_BUILT_SQL = PANEL_CTES + """
SELECT year_built, avg(price_2020) AS avg_price_2020 FROM panel
WHERE year_built < 2020 GROUP BY year_built"""

AREA_PRICE_REPORT_SQL = PANEL_CTES + """
SELECT fsa, avg(price_2023) AS avg_price_2023, count(*) AS n FROM panel
GROUP BY fsa HAVING count(*) > 3"""

LOCATE_PROPERTIES_SQL = GEO_CTES + " SELECT * FROM located"

STREAM_LOCATE_PROPERTIES_SQL = LOCATE_PROPERTIES_SQL

STATION_DISTANCE_CORRELATION_SQL = STATION_CTES + """,
ok AS (SELECT * FROM pairs WHERE distance IS NOT NULL AND carried_2023 IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(distance) > 0 AND var_pop(carried_2023) > 0
            THEN regr_sxy(carried_2023, distance)
                 / sqrt(regr_sxx(carried_2023, distance) * regr_syy(carried_2023, distance)) END AS r
FROM ok"""

INGEST_TAX_REPORT_SQL = f"SELECT {TAX_COLUMNS} FROM tax_report"
LOAD_REPORT_YEAR_SQL = INGEST_TAX_REPORT_SQL
STREAM_INGEST_TAX_REPORT_SQL = INGEST_TAX_REPORT_SQL

INGEST_CPI_MONTHLY_SQL = "WITH " + CPI_MONTHS + " SELECT d AS date, total_cpi FROM cpi_months"

INGEST_ADDRESS_REGISTER_SQL = "WITH " + REGISTER + " SELECT * FROM register"

INGEST_TRANSIT_STATIONS_SQL = "WITH " + STATIONS + " SELECT * FROM stations"

TAX_REPORT_QUALITY_SQL = f"""
WITH per_pid AS (
  SELECT report_year, pid, count(*) AS n FROM tax_report GROUP BY report_year, pid
),
distinct_rows AS (
  SELECT report_year, count(*) AS d FROM (SELECT DISTINCT {TAX_COLUMNS} FROM tax_report)
  GROUP BY report_year
),
flags AS (
  SELECT report_year, count(*) AS n_rows,
         count(*) FILTER (WHERE pid IS NULL) AS null_pid,
         count(*) FILTER (WHERE zoning_classification IS NULL
                          OR zoning_classification IN {EXCLUDED}) AS excluded_zoning,
         count(*) FILTER (WHERE current_land_value IS NULL
                          OR current_improvement_value IS NULL) AS null_total,
         count(*) FILTER (WHERE property_postal_code IS NULL OR NOT regexp_full_match(
             property_postal_code, '[A-Z][0-9][A-Z] [0-9][A-Z][0-9]')) AS bad_postal
  FROM tax_report GROUP BY report_year
)
SELECT f.report_year, f.n_rows, f.null_pid, f.n_rows - d.d AS exact_repeats,
       (SELECT count(*) FROM per_pid p WHERE p.report_year IS NOT DISTINCT FROM f.report_year
          AND p.pid IS NOT NULL AND p.n > 1) AS repeated_pids,
       f.excluded_zoning, f.null_total, f.bad_postal
FROM flags f JOIN distinct_rows d ON f.report_year IS NOT DISTINCT FROM d.report_year"""

DUPLICATE_ASSESSMENT_KEYS_SQL = f"""
WITH keyed AS (SELECT * FROM tax_report WHERE pid IS NOT NULL AND report_year IS NOT NULL),
n AS (SELECT pid, report_year, count(*) AS n FROM keyed GROUP BY 1, 2 HAVING count(*) > 1),
v AS (SELECT pid, report_year, count(*) AS versions
      FROM (SELECT DISTINCT {TAX_COLUMNS} FROM keyed) GROUP BY 1, 2)
SELECT n.pid, n.report_year, n.n, v.versions FROM n JOIN v USING (pid, report_year)"""

STREAM_DUPLICATE_KEYS_SQL = DUPLICATE_ASSESSMENT_KEYS_SQL

CPI_MONTH_GAPS_SQL = "WITH " + CPI_MONTHS + """,
months AS (
  SELECT CAST(2019 + i // 12 AS INT) AS year, CAST(i % 12 + 1 AS INT) AS month FROM range(60) t(i)
),
counted AS (
  SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS n_rows,
         count(DISTINCT total_cpi) AS n_values
  FROM cpi_months GROUP BY 1, 2
)
SELECT m.year, m.month, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_values, 0) AS n_values
FROM months m LEFT JOIN counted c USING (year, month)
WHERE coalesce(c.n_rows, 0) <> 1 OR coalesce(c.n_values, 0) <> 1"""

ZONING_CLASS_COUNTS_SQL = f"""
SELECT zoning_classification, count(*) AS n_rows,
       zoning_classification IS NULL OR zoning_classification IN {EXCLUDED} AS excluded
FROM tax_report GROUP BY zoning_classification"""

MODEL_FEATURES_SQL = PANEL_CTES + """
SELECT pid, price_2019 AS lag_4, price_2020 AS lag_3, price_2021 AS lag_2, price_2022 AS lag_1,
       year_built, fsa, price_2023 AS label
FROM panel
WHERE price_2019 IS NOT NULL AND price_2020 IS NOT NULL AND price_2021 IS NOT NULL
  AND price_2022 IS NOT NULL AND price_2023 IS NOT NULL AND fsa IS NOT NULL
  AND year_built IS NOT NULL"""

TRAIN_VALID_SPLIT_SQL = PANEL_CTES + """
SELECT pid, ('0x' || substr(md5('50:' || pid), 1, 8))::BIGINT < 0.75 * 4294967296 AS is_train
FROM panel
WHERE price_2019 IS NOT NULL AND price_2020 IS NOT NULL AND price_2021 IS NOT NULL
  AND price_2022 IS NOT NULL AND price_2023 IS NOT NULL AND fsa IS NOT NULL
  AND year_built IS NOT NULL"""

TREND_FITTED_VALUES_SQL = PANEL_CTES + "," + CARRIED_LONG + """,
fit AS (
  SELECT CASE WHEN count(*) >= 3 AND var_pop(year) > 0 THEN regr_slope(carried_price, year) END AS slope,
         CASE WHEN count(*) >= 3 AND var_pop(year) > 0 THEN regr_intercept(carried_price, year) END
           AS intercept
  FROM carried_long
)
SELECT pid, year, carried_price, year * slope + intercept AS fitted FROM carried_long, fit"""

TREND_CHART_SAMPLE_SQL = PANEL_CTES + "," + CARRIED_LONG + """
SELECT pid, year, carried_price FROM carried_long
ORDER BY ('0x' || substr(md5('1:' || coalesce(pid, '') || ':' || CAST(year AS VARCHAR)), 1, 8))::BIGINT,
         pid NULLS FIRST, year, carried_price
LIMIT 70000"""

EXCLUDE_ZONING_SQL = f"""
SELECT {TAX_COLUMNS} FROM tax_report
WHERE zoning_classification IS NOT NULL AND zoning_classification NOT IN {EXCLUDED}"""

PROPERTY_YEAR_TOTALS_SQL = "WITH " + ",".join([CPI_MONTHS, _rates(2023), KEPT]) + """
SELECT pid, report_year, total, previous_total, inflation_rate FROM kept"""

NORMALIZE_STREET_SQL = """
SELECT site_id, std_street,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(std_street,
         'PLACE$', 'PL'), 'SQUARE$', 'SQ'), 'AV$', 'AVE'), '(?s)^([WE]) (.*)$', '\\2 \\1')
         AS street_name
FROM address_points WHERE std_street IS NOT NULL"""

SPLIT_GEO_POINT_SQL = """
SELECT site_id,
       try_cast(CASE WHEN strpos(geo_point_2d, ', ') > 0
                     THEN substr(geo_point_2d, 1, strpos(geo_point_2d, ', ') - 1)
                     ELSE geo_point_2d END AS DOUBLE) AS lat,
       try_cast(CASE WHEN strpos(geo_point_2d, ', ') > 0
                     THEN substr(geo_point_2d, strpos(geo_point_2d, ', ') + 2) END AS DOUBLE) AS lon
FROM address_points"""

MATCH_ADDRESSES_SQL = GEO_CTES + " SELECT * FROM matched"

UNMATCHED_PROPERTIES_SQL = GEO_CTES + " SELECT * FROM to_geocode"

GEOCODE_FALLBACK_SQL = PANEL_CTES + "," + ",".join([
    EXPORT, GAZETTEER, "to_geocode AS (SELECT * FROM export)", FALLBACK]) + " SELECT * FROM fallback"

NEAREST_STATION_DISTANCE_SQL = STATION_CTES + " SELECT pid, lat, lon, distance FROM near"

NEAREST_STATION_ASSIGNMENT_SQL = STATION_CTES + """
SELECT pid, station_id, distance FROM near WHERE lat IS NOT NULL AND lon IS NOT NULL"""

STATION_CATCHMENT_SUMMARY_SQL = STATION_CTES + """
SELECT station_id, count(*) AS n, avg(distance) AS mean_distance,
       avg(carried_2023) AS mean_carried_2023
FROM pairs WHERE station_id IS NOT NULL GROUP BY station_id"""

AREA_DISTANCE_CORRELATION_SQL = STATION_CTES + """,
areas AS (SELECT pid, min(fsa) AS fsa FROM panel GROUP BY pid),
ok AS (
  SELECT a.fsa, p.distance, p.carried_2023 FROM pairs p JOIN areas a ON p.pid = a.pid
  WHERE p.distance IS NOT NULL AND p.carried_2023 IS NOT NULL
)
SELECT fsa, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(distance) > 0 AND var_pop(carried_2023) > 0
            THEN regr_sxy(carried_2023, distance)
                 / sqrt(regr_sxx(carried_2023, distance) * regr_syy(carried_2023, distance)) END AS r
FROM ok GROUP BY fsa"""

GEOCODE_MATCH_LEVELS_SQL = GEO_CTES + """
SELECT match_level, count(*) AS n_rows, count(DISTINCT pid) AS pids FROM located GROUP BY match_level"""

ANNUAL_CPI_MEAN_SQL = "WITH " + CPI_MONTHS + """
SELECT CAST(year(d) AS INT) AS year, count(*) AS months, avg(total_cpi) AS level
FROM cpi_months GROUP BY 1"""

REBASE_INDEX_SQL = "WITH " + CPI_MONTHS + """,
levels AS (SELECT CAST(year(d) AS INT) AS year, avg(total_cpi) AS level FROM cpi_months GROUP BY 1),
base AS (SELECT max(level) FILTER (WHERE year = 2019) AS base FROM levels)
SELECT year, CASE WHEN base IS NULL OR base = 0 THEN NULL ELSE (level - base) / base * 100 END
       AS pct_change
FROM levels, base WHERE year <> 2019"""

REGISTER_REPEATED_ADDRESSES_SQL = "WITH " + REGISTER + """,
counts AS (
  SELECT civic_number, street_name, count(*) AS n_sites FROM register
  GROUP BY 1, 2 HAVING count(*) > 1
),
spread AS (
  SELECT a.civic_number, a.street_name,
         max(sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon))) AS spread
  FROM register a JOIN register b
    ON a.civic_number = b.civic_number AND a.street_name = b.street_name AND a.site_id < b.site_id
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL
  GROUP BY 1, 2
)
SELECT c.civic_number, c.street_name, c.n_sites, s.spread
FROM counts c LEFT JOIN spread s USING (civic_number, street_name)"""

GEOCODE_AMBIGUOUS_QUERIES_SQL = """
WITH g AS (SELECT row_number() OVER () AS id, * FROM geocodes),
counts AS (SELECT level, query, count(*) AS n_answers FROM g GROUP BY 1, 2 HAVING count(*) > 1),
spread AS (
  SELECT a.level, a.query,
         max(sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon))) AS spread
  FROM g a JOIN g b ON a.level = b.level AND a.query = b.query AND a.id < b.id
  GROUP BY 1, 2
)
SELECT c.level, c.query, c.n_answers, s.spread FROM counts c LEFT JOIN spread s USING (level, query)"""

PRICE_SUMMARY_BY_YEAR_SQL = f"""
WITH t AS (
  SELECT report_year, current_land_value + current_improvement_value AS total FROM tax_report
  WHERE zoning_classification IS NOT NULL AND zoning_classification NOT IN {EXCLUDED}
    AND current_land_value + current_improvement_value IS NOT NULL
)
SELECT report_year, count(*) AS n, avg(total) AS mean, median(total) AS median,
       stddev_pop(total) AS std, min(total) AS min, max(total) AS max
FROM t GROUP BY report_year"""

PANEL_ANCHOR_2024_SQL = "WITH " + ",".join([CPI_MONTHS, _rates(2024), KEPT]) + """,
h2023 AS (SELECT pid, total AS price, inflation_rate AS rate FROM kept WHERE report_year = 2023),
h2022 AS (SELECT pid, total AS price, inflation_rate AS rate FROM kept WHERE report_year = 2022),
h2021 AS (SELECT pid, total AS price, inflation_rate AS rate FROM kept WHERE report_year = 2021),
h2020 AS (SELECT pid, total AS price, inflation_rate AS rate, previous_total AS base
          FROM kept WHERE report_year = 2020)
SELECT a.pid, h2020.base AS price_2019, h2020.price AS price_2020, h2021.price AS price_2021,
       h2022.price AS price_2022, h2023.price AS price_2023, a.total AS price_2024,
       h2020.rate AS rate_2020, h2021.rate AS rate_2021, h2022.rate AS rate_2022,
       h2023.rate AS rate_2023, a.inflation_rate AS rate_2024,
       h2020.base * (1 + h2020.rate / 100) AS carried_2020,
       h2020.base * (1 + h2021.rate / 100) AS carried_2021,
       h2020.base * (1 + h2022.rate / 100) AS carried_2022,
       h2020.base * (1 + h2023.rate / 100) AS carried_2023,
       h2020.base * (1 + a.inflation_rate / 100) AS carried_2024,
       a.year_built, substr(a.property_postal_code, 1, 3) AS fsa, a.to_civic_number,
       a.street_name, a.property_postal_code
FROM (SELECT * FROM kept WHERE report_year = 2024) a
LEFT JOIN h2023 ON a.pid = h2023.pid
LEFT JOIN h2022 ON a.pid = h2022.pid
LEFT JOIN h2021 ON a.pid = h2021.pid
LEFT JOIN h2020 ON a.pid = h2020.pid
WHERE substr(a.property_postal_code, 1, 3) IS NOT NULL"""

STREAM_AREA_AVERAGES_SQL = f"""
SELECT report_year, substr(property_postal_code, 1, 3) AS fsa, count(*) AS n,
       avg(current_land_value + current_improvement_value) AS avg_total
FROM tax_report
WHERE zoning_classification IS NOT NULL AND zoning_classification NOT IN {EXCLUDED}
  AND property_postal_code IS NOT NULL
GROUP BY 1, 2"""

AREA_PRICE_REPORT_BY_YEAR_SQL = STREAM_AREA_AVERAGES_SQL.replace(
    "count(*) AS n,\n       avg(current_land_value + current_improvement_value) AS avg_total",
    "avg(current_land_value + current_improvement_value) AS avg_total, count(*) AS n") + \
    "\nHAVING count(*) > 3"

REAL_VS_CARRIED_GROWTH_SQL = PANEL_CTES + """,
g AS (
  SELECT fsa, count(*) AS n, sum(CAST(price_2019 AS DOUBLE)) AS b,
         sum(CAST(price_2023 AS DOUBLE)) AS a, sum(carried_2023) AS c
  FROM panel WHERE price_2019 > 0 AND price_2023 IS NOT NULL AND carried_2023 IS NOT NULL
  GROUP BY fsa
)
SELECT fsa, n, a / b - 1 AS actual_growth, c / b - 1 AS carried_growth,
       (a / b - 1) - (c / b - 1) AS excess
FROM g"""

PANEL_GAP_COUNTS_SQL = PANEL_CTES + """
SELECT (CASE WHEN price_2019 IS NULL THEN '-' ELSE 'Y' END)
    || (CASE WHEN price_2020 IS NULL THEN '-' ELSE 'Y' END)
    || (CASE WHEN price_2021 IS NULL THEN '-' ELSE 'Y' END)
    || (CASE WHEN price_2022 IS NULL THEN '-' ELSE 'Y' END)
    || (CASE WHEN price_2023 IS NULL THEN '-' ELSE 'Y' END) AS pattern,
       count(*) AS n_rows
FROM panel_all GROUP BY 1"""

YEARLY_VALUE_CHANGE_SQL = f"""
WITH t AS (
  SELECT pid, report_year, max(current_land_value + current_improvement_value) AS total
  FROM tax_report
  WHERE zoning_classification IS NOT NULL AND zoning_classification NOT IN {EXCLUDED}
    AND pid IS NOT NULL AND report_year IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.pid, a.report_year, a.total, b.total AS prev_total, a.total - b.total AS change,
       CASE WHEN b.total = 0 THEN NULL ELSE (a.total - b.total) / b.total * 100 END AS pct_change
FROM t a LEFT JOIN t b ON a.pid = b.pid AND b.report_year = a.report_year - 1"""

CARRIED_VS_ACTUAL_2023_SQL = PANEL_CTES + """
SELECT pid, fsa, price_2023, carried_2023, price_2023 - carried_2023 AS gap,
       CASE WHEN carried_2023 = 0 THEN NULL ELSE price_2023 / carried_2023 END AS ratio
FROM panel"""


NEIGHBOURHOOD_VALUE_REPORT_SQL = f"""
SELECT report_year, neighbourhood_code, count(*) AS n,
       avg(current_land_value + current_improvement_value) AS avg_total,
       median(current_land_value + current_improvement_value) AS median_total
FROM tax_report
WHERE zoning_classification IS NOT NULL AND zoning_classification NOT IN {EXCLUDED}
  AND current_land_value + current_improvement_value IS NOT NULL
GROUP BY 1, 2"""

LAND_SHARE_BY_AREA_SQL = f"""
WITH s AS (
  SELECT report_year, substr(property_postal_code, 1, 3) AS fsa, count(*) AS n,
         sum(CAST(current_land_value AS DOUBLE)) AS land,
         sum(CAST(current_land_value + current_improvement_value AS DOUBLE)) AS total
  FROM tax_report
  WHERE zoning_classification IS NOT NULL AND zoning_classification NOT IN {EXCLUDED}
    AND property_postal_code IS NOT NULL AND current_land_value IS NOT NULL
    AND current_improvement_value IS NOT NULL
  GROUP BY 1, 2
)
SELECT report_year, fsa, n, CASE WHEN total = 0 THEN NULL ELSE land / total END AS land_share FROM s"""



def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


# Row count of every output of the whole study run: the SQL-stated outputs are
# counted from their own SQL, model outputs from the model rows, and the
# one-row statistics are one row each (two for the actual/predicted summary).
VALUATION_STUDY_RUN_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS output, CAST({_count(sql)} AS BIGINT) AS row_count" for name, sql in (
        ("cpi_inflation_rates", CPI_INFLATION_RATES_SQL),
        ("valuation_panel", VALUATION_PANEL_SQL),
        ("carried_price_long", CARRIED_PRICE_LONG_SQL),
        ("carried_price_2023", CARRIED_PRICE_2023_SQL),
        ("pid_address_export", PID_ADDRESS_EXPORT_SQL),
        ("avg_price_by_year_built", AVG_PRICE_BY_YEAR_BUILT_SQL),
        ("area_price_report", AREA_PRICE_REPORT_SQL),
        ("forest_predict_2023", MODEL_FEATURES_SQL),
        ("forest_forecast_2024", MODEL_FEATURES_SQL),
        ("holdout_predictions", f"SELECT * FROM ({TRAIN_VALID_SPLIT_SQL}) WHERE NOT is_train"),
        ("locate_properties", LOCATE_PROPERTIES_SQL),
    )]
    + [f"SELECT '{name}' AS output, CAST({n} AS BIGINT) AS row_count" for name, n in (
        ("forest_validation_r2", 1),
        ("carried_price_trend", 1),
        ("station_distance_correlation", 1),
        ("prediction_summary", 2),
    )]
)


PRICE_INDEX_BY_MONTH_REBASED_SQL = "WITH " + CPI_MONTHS + """,
months AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, avg(total_cpi) AS level
           FROM cpi_months GROUP BY 1),
base AS (SELECT max(level) AS base FROM months WHERE month = DATE '2019-01-01')
SELECT month, level, (level - base) / nullif(base, 0) * 100 AS pct_change FROM months, base"""

IMPROVEMENT_YEAR_EFFECT_SQL = f"""
WITH change AS ({YEARLY_VALUE_CHANGE_SQL}),
flagged AS (
  SELECT c.*, c.report_year - 1 AS b, EXISTS (
    SELECT 1 FROM tax_report t WHERE t.pid = c.pid AND t.big_improvement_year = c.report_year - 1
      AND t.zoning_classification NOT IN {EXCLUDED}) AS renovated
  FROM change c WHERE change IS NOT NULL
)
SELECT b AS improvement_year, count(*) FILTER (WHERE renovated) AS n,
       avg(change) FILTER (WHERE renovated) AS mean_change,
       avg(pct_change) FILTER (WHERE renovated) AS mean_pct_change,
       count(*) FILTER (WHERE NOT renovated) AS n_other,
       avg(change) FILTER (WHERE NOT renovated) AS mean_change_other,
       avg(pct_change) FILTER (WHERE NOT renovated) AS mean_pct_change_other,
       avg(change) FILTER (WHERE renovated) - avg(change) FILTER (WHERE NOT renovated) AS effect
FROM flagged GROUP BY b HAVING bool_or(renovated)"""

AREA_REPEAT_VALUE_INDEX_SQL = "WITH " + CPI_MONTHS + f""",
levels AS (SELECT year(d) AS year, avg(total_cpi) AS level FROM cpi_months GROUP BY 1),
change AS ({YEARLY_VALUE_CHANGE_SQL}),
areas AS (
  SELECT pid, report_year, min(substr(property_postal_code, 1, 3)) AS fsa FROM tax_report
  WHERE zoning_classification NOT IN {EXCLUDED} AND property_postal_code IS NOT NULL GROUP BY 1, 2
),
steps AS (
  SELECT fsa, report_year, count(*) AS n, median(total / prev_total) AS step
  FROM change JOIN areas USING (pid, report_year)
  WHERE report_year >= 2020 AND total IS NOT NULL AND prev_total > 0 GROUP BY 1, 2
),
chained AS (
  SELECT s.*, (SELECT CASE WHEN count(*) = s.report_year - 2019 THEN 100 * product(e.step) END
               FROM steps e WHERE e.fsa = s.fsa AND e.report_year <= s.report_year) AS value_index
  FROM steps s
)
SELECT fsa, report_year, n, step, value_index,
       value_index * (SELECT level FROM levels WHERE year = 2019)
         / nullif((SELECT level FROM levels WHERE year = report_year), 0) AS real_index
FROM chained"""

QUARANTINE_SUSPECT_VALUES_SQL = """
WITH totals AS (
  SELECT pid, report_year, current_land_value + current_improvement_value AS total FROM tax_report
  WHERE pid IS NOT NULL AND current_land_value + current_improvement_value IS NOT NULL
),
usual AS (SELECT pid, median(total) AS median_total FROM totals GROUP BY pid HAVING count(*) >= 3)
SELECT pid, report_year, total, median_total, total / nullif(median_total, 0) AS ratio
FROM totals JOIN usual USING (pid) WHERE total > 5 * median_total OR 5 * total < median_total"""

STRATA_BUILDING_HISTORY_SQL = """
WITH units AS (
  SELECT pid, report_year, to_civic_number AS number,
         trim(replace(upper(street_name), chr(160), ' '), ' ') AS street,
         current_land_value + current_improvement_value AS total
  FROM tax_report WHERE legal_type = 'STRATA' AND pid IS NOT NULL
),
homes AS (SELECT pid, min({'n': number, 's': street}) AS home FROM units
          WHERE number IS NOT NULL AND street IS NOT NULL GROUP BY pid),
present AS (SELECT pid, home, report_year AS y, max(total) AS total
            FROM units JOIN homes USING (pid) GROUP BY ALL),
counted AS (
  SELECT home, y, count(*) AS units, sum(total) AS total,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM present q WHERE q.pid = p.pid AND q.y = p.y - 1)) AS came
  FROM present p GROUP BY home, y
)
SELECT c.home.n AS civic_number, c.home.s AS street, c.y AS report_year, c.units, c.total,
       CASE WHEN known THEN came END AS came, CASE WHEN known THEN gone END AS gone,
       CASE WHEN known THEN came > 0 AND gone > 0 END AS replanned
FROM (SELECT c.*, c.y - 1 IN (SELECT report_year FROM tax_report) AS known,
             (SELECT count(*) FROM present q WHERE q.home = c.home AND q.y = c.y - 1 AND NOT EXISTS (
                SELECT 1 FROM present r WHERE r.pid = q.pid AND r.y = c.y)) AS gone
      FROM counted c) c"""

# Positions of house numbers in the tax report's street form.
STREET_SITES = REGISTER.replace("register AS", "clean_register AS").replace(
    "(std_street,", "(trim(replace(upper(std_street), chr(160), ' '), ' '),") + """,
street_sites AS (
  SELECT civic_number AS number, street_name AS street, min({'lat': lat, 'lon': lon}) AS p
  FROM clean_register WHERE lat IS NOT NULL AND lon IS NOT NULL AND civic_number IS NOT NULL
  GROUP BY 1, 2
)"""

INTERPOLATE_ADDRESSES_SQL = GEO_CTES + "," + STREET_SITES + """,
asked AS (
  SELECT row_number() OVER () AS i, pid, civic_number, street_name,
         trim(replace(upper(street_name), chr(160), ' '), ' ') AS street
  FROM located WHERE match_level IN ('postal', 'fsa', 'none')
),
sides AS (
  SELECT a.*, max({'n': s.number, 'p': s.p}) FILTER (WHERE s.number <= a.civic_number) AS low,
         min({'n': s.number, 'p': s.p}) FILTER (WHERE s.number >= a.civic_number) AS high
  FROM asked a LEFT JOIN street_sites s ON a.street = s.street AND a.civic_number <> 0 GROUP BY ALL
)
SELECT pid, civic_number, street_name, low.n AS low_number, high.n AS high_number,
       low.p.lat + (high.p.lat - low.p.lat) * share AS lat,
       low.p.lon + (high.p.lon - low.p.lon) * share AS lon
FROM (SELECT *, coalesce((civic_number - low.n) / nullif(high.n - low.n, 0), 0) AS share FROM sides)"""

APPRAISE_BY_COMPARABLES_SQL = GEO_CTES + """,
priced AS (SELECT pid, max(price_2023) AS price, min(year_built) AS built FROM panel
           WHERE price_2023 IS NOT NULL AND year_built IS NOT NULL GROUP BY pid),
placed AS (SELECT pid, min({'lat': lat, 'lon': lon}) AS p FROM located
           WHERE match_level IN ('register', 'address') AND lat IS NOT NULL AND lon IS NOT NULL
           GROUP BY pid),
props AS (SELECT * FROM priced JOIN placed USING (pid)),
near_by AS (
  SELECT a.pid, b.price, sqrt((a.p.lat - b.p.lat) * (a.p.lat - b.p.lat)
                              + (a.p.lon - b.p.lon) * (a.p.lon - b.p.lon)) AS d
  FROM props a JOIN props b ON a.pid <> b.pid AND abs(a.built - b.built) <= 10
  QUALIFY row_number() OVER (PARTITION BY a.pid ORDER BY d, b.pid) <= 5
)
SELECT a.pid, a.price, count(n.pid) AS n_comparables, max(d) AS max_distance,
       median(n.price) AS expected, a.price / nullif(median(n.price), 0) AS ratio
FROM props a LEFT JOIN near_by n ON a.pid = n.pid GROUP BY a.pid, a.price"""


def _profile(table: str, columns: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
        f"count({name}) AS n_filled, "
        + (f"CAST(coalesce(sum(length({name})), 0) AS BIGINT) AS chars, CAST(NULL AS DOUBLE) AS total"
           if kind == "string" else
           f"CAST(NULL AS BIGINT) AS chars, CAST(coalesce(sum({name}), 0) AS DOUBLE) AS total")
        + f" FROM {table}" for name, kind in columns)


LOAD_TEXT_DELIVERIES_SQL = "\nUNION ALL\n".join(
    _profile(table, [(f.name, f.dataType.simpleString()) for f in schema.fields])
    for table, schema in SCHEMAS.items())


SETTLED_ASSESSMENTS_SQL = """
WITH own AS (
  SELECT DISTINCT pid, report_year, current_land_value + current_improvement_value AS total
  FROM tax_report WHERE pid IS NOT NULL AND report_year IS NOT NULL
), word AS (
  SELECT DISTINCT pid, report_year - 1 AS report_year, previous_land_value + previous_improvement_value AS total
  FROM tax_report WHERE previous_land_value + previous_improvement_value IS NOT NULL
), years AS (
  SELECT pid, report_year, count(total) AS versions, max(total) AS open,
    (SELECT max(w.total) FROM word w WHERE w.pid = o.pid AND w.report_year = o.report_year) AS restated,
    (SELECT max(w.total) FROM word w JOIN own v USING (pid, report_year, total)
     WHERE w.pid = o.pid AND w.report_year = o.report_year) AS confirmed
  FROM own o GROUP BY pid, report_year
)
SELECT pid, report_year, versions, coalesce(confirmed, restated, open) AS total,
  CASE WHEN confirmed IS NOT NULL THEN 'confirmed' WHEN restated IS NOT NULL THEN 'restated' ELSE 'open' END AS status
FROM years"""

PROPERTY_ATTRIBUTE_HISTORY_SQL = """
WITH long AS (
  UNPIVOT (
    SELECT pid, report_year, """ + ", ".join(
        [f"""nullif({"replace(" if name == "property_postal_code" else ""}trim(replace(upper({name}), chr(160), ' '))
        {", ' ', '')" if name == "property_postal_code" else ""}, '') AS {name}"""
         for name in ("legal_type", "zoning_district", "zoning_classification", "street_name",
                      "property_postal_code", "neighbourhood_code")]
        + [f"CAST(nullif({name}, 0) AS VARCHAR) AS {name}"
           for name in ("to_civic_number", "year_built", "big_improvement_year")]) + """
    FROM tax_report WHERE pid IS NOT NULL
  ) ON COLUMNS(* EXCLUDE (pid, report_year)) INTO NAME attribute VALUE value
), yearly AS (
  SELECT pid, attribute, report_year, min(value) AS value FROM long GROUP BY ALL
), changes AS (
  SELECT *, lag(value) OVER w AS before,
    CASE WHEN value IS DISTINCT FROM lag(value) OVER w THEN 1 ELSE 0 END AS new
  FROM yearly WINDOW w AS (PARTITION BY pid, attribute ORDER BY report_year)
), runs AS (
  SELECT *, sum(new) OVER (PARTITION BY pid, attribute ORDER BY report_year) AS run FROM changes
)
SELECT pid, attribute, min(report_year) AS first_year, max(report_year) AS last_year, min(value) AS value,
  max(CASE WHEN new = 1 THEN before END) AS previous_value
FROM runs GROUP BY pid, attribute, run"""

VALUE_AND_TAX_SUMMARY_SQL = """
WITH once AS (
  SELECT report_year AS y, substr(property_postal_code, 1, 3) AS f, zoning_classification AS z,
    current_land_value + current_improvement_value AS total, tax_levy
  FROM (SELECT DISTINCT * FROM tax_report)
), levels AS (
  """ + " UNION ALL ".join(f"""
  SELECT '{level}' AS level, y, {f} AS f, {z} AS z, count(*) AS n, CAST(sum(total) AS BIGINT) AS v,
    CAST(sum(tax_levy) AS BIGINT) AS l, sum(tax_levy) FILTER (total IS NOT NULL) * 1000.0
      / nullif(sum(total) FILTER (tax_levy IS NOT NULL), 0) AS rate
  FROM once GROUP BY y{groups}""" for level, f, z, groups in (
      ("year", "NULL", "NULL", ""), ("area", "f", "NULL", ", f"), ("class", "NULL", "z", ", z"),
      ("area_class", "f", "z", ", f, z"))) + """
)
SELECT a.level, a.y AS report_year, a.f AS fsa, a.z AS zoning_classification, a.n, a.v AS total_value,
  a.l AS total_levy, a.rate AS tax_rate, a.v / nullif(b.v, 0) AS value_share, a.l / nullif(b.l, 0) AS levy_share
FROM levels a JOIN levels b ON b.level = 'year' AND a.y IS NOT DISTINCT FROM b.y"""


def oracle_queries() -> dict[str, str]:
    """Reference SQL per job name, for the jobs whose result SQL can state."""
    return {
        "cpi_inflation_rates": CPI_INFLATION_RATES_SQL,
        "valuation_panel": VALUATION_PANEL_SQL,
        "carried_price_long": CARRIED_PRICE_LONG_SQL,
        "carried_price_2023": CARRIED_PRICE_2023_SQL,
        "pid_address_export": PID_ADDRESS_EXPORT_SQL,
        "avg_price_by_year_built": AVG_PRICE_BY_YEAR_BUILT_SQL,
        "area_price_report": AREA_PRICE_REPORT_SQL,
        "locate_properties": LOCATE_PROPERTIES_SQL,
        "station_distance_correlation": STATION_DISTANCE_CORRELATION_SQL,
        "ingest_tax_report": INGEST_TAX_REPORT_SQL,
        "ingest_cpi_monthly": INGEST_CPI_MONTHLY_SQL,
        "ingest_address_register": INGEST_ADDRESS_REGISTER_SQL,
        "ingest_transit_stations": INGEST_TRANSIT_STATIONS_SQL,
        "tax_report_quality": TAX_REPORT_QUALITY_SQL,
        "duplicate_assessment_keys": DUPLICATE_ASSESSMENT_KEYS_SQL,
        "cpi_month_gaps": CPI_MONTH_GAPS_SQL,
        "zoning_class_counts": ZONING_CLASS_COUNTS_SQL,
        "export_panel_csv": EXPORT_PANEL_CSV_SQL,
        "load_report_year": LOAD_REPORT_YEAR_SQL,
        "model_features": MODEL_FEATURES_SQL,
        "train_valid_split": TRAIN_VALID_SPLIT_SQL,
        "trend_fitted_values": TREND_FITTED_VALUES_SQL,
        "trend_chart_sample": TREND_CHART_SAMPLE_SQL,
        "exclude_zoning": EXCLUDE_ZONING_SQL,
        "property_year_totals": PROPERTY_YEAR_TOTALS_SQL,
        "normalize_street": NORMALIZE_STREET_SQL,
        "split_geo_point": SPLIT_GEO_POINT_SQL,
        "match_addresses": MATCH_ADDRESSES_SQL,
        "unmatched_properties": UNMATCHED_PROPERTIES_SQL,
        "geocode_fallback": GEOCODE_FALLBACK_SQL,
        "nearest_station_distance": NEAREST_STATION_DISTANCE_SQL,
        "annual_cpi_mean": ANNUAL_CPI_MEAN_SQL,
        "rebase_index": REBASE_INDEX_SQL,
        "register_repeated_addresses": REGISTER_REPEATED_ADDRESSES_SQL,
        "geocode_ambiguous_queries": GEOCODE_AMBIGUOUS_QUERIES_SQL,
        "price_summary_by_year": PRICE_SUMMARY_BY_YEAR_SQL,
        "panel_anchor_2024": PANEL_ANCHOR_2024_SQL,
        "area_distance_correlation": AREA_DISTANCE_CORRELATION_SQL,
        "stream_ingest_tax_report": STREAM_INGEST_TAX_REPORT_SQL,
        "stream_area_averages": STREAM_AREA_AVERAGES_SQL,
        "stream_locate_properties": STREAM_LOCATE_PROPERTIES_SQL,
        "stream_duplicate_keys": STREAM_DUPLICATE_KEYS_SQL,
        "area_price_report_by_year": AREA_PRICE_REPORT_BY_YEAR_SQL,
        "real_vs_carried_growth": REAL_VS_CARRIED_GROWTH_SQL,
        "nearest_station_assignment": NEAREST_STATION_ASSIGNMENT_SQL,
        "station_catchment_summary": STATION_CATCHMENT_SUMMARY_SQL,
        "geocode_match_levels": GEOCODE_MATCH_LEVELS_SQL,
        "panel_gap_counts": PANEL_GAP_COUNTS_SQL,
        "yearly_value_change": YEARLY_VALUE_CHANGE_SQL,
        "carried_vs_actual_2023": CARRIED_VS_ACTUAL_2023_SQL,
        "valuation_study_run": VALUATION_STUDY_RUN_SQL,
        "neighbourhood_value_report": NEIGHBOURHOOD_VALUE_REPORT_SQL,
        "land_share_by_area": LAND_SHARE_BY_AREA_SQL,
        "price_index_by_month_rebased": PRICE_INDEX_BY_MONTH_REBASED_SQL,
        "improvement_year_effect": IMPROVEMENT_YEAR_EFFECT_SQL,
        "area_repeat_value_index": AREA_REPEAT_VALUE_INDEX_SQL,
        "quarantine_suspect_values": QUARANTINE_SUSPECT_VALUES_SQL,
        "strata_building_history": STRATA_BUILDING_HISTORY_SQL,
        "interpolate_addresses": INTERPOLATE_ADDRESSES_SQL,
        "appraise_by_comparables": APPRAISE_BY_COMPARABLES_SQL,
        "load_text_deliveries": LOAD_TEXT_DELIVERIES_SQL,
        "settled_assessments": SETTLED_ASSESSMENTS_SQL,
        "property_attribute_history": PROPERTY_ATTRIBUTE_HISTORY_SQL,
        "value_and_tax_summary": VALUE_AND_TAX_SUMMARY_SQL,
    }
