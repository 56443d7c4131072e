"""Reference SQL for the jobs, in DuckDB's dialect, over the input tables as views.

Each constant is a self-contained statement over ``weekly_scans`` (and the
``known_*`` tables where a job reads them) that states what the matching job
returns, computed independently of Spark: the cleaning rules are restated as
CTEs and the answer is aggregated straight from them. The tests run these
statements in DuckDB and compare the rows with the Spark jobs.

Surrogate ids are stated as this library assigns them on a fresh warehouse:
dense ranks in natural-key order, from 1 (or after the largest known id).
"""

from __future__ import annotations

from starcube.functions.missing import MISSING_TOKENS
from starcube.sources.scans import VOLUME_COLUMNS

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _present(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


_VOLUMES_RAW = ",\n    ".join(f"CAST({_present(c)} AS DOUBLE) AS {c}" for c in VOLUME_COLUMNS)
_VOLUMES_TRUNC = ",\n    ".join(f"CAST(trunc({c}) AS BIGINT) AS {c}" for c in VOLUME_COLUMNS)
_RAW_COLUMNS = (
    "row_no, week_date, average_price, " + ", ".join(VOLUME_COLUMNS) + ", type, year, region, city, source_file, delivered_at"
)
_STAGED_COLUMNS = (
    "date, average_price, " + ", ".join(VOLUME_COLUMNS) + ", year, region, city, source_file, delivered_at, type_encoded"
)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _RAW_COLUMNS.split(", "))

# raw: typed export; complete: after the year exclusion and the incomplete-row drop;
# staged: the cleaned rows (plus the price text, for the fixed-point price).
STAGED_CTES = f"""
raw AS (
  SELECT
    CAST({_present('row_no')} AS BIGINT) AS row_no,
    {_present('week_date')} AS week_date,
    CAST({_present('average_price')} AS DOUBLE) AS average_price,
    {_VOLUMES_RAW},
    {_present('type')} AS type,
    CAST({_present('year')} AS INTEGER) AS year,
    {_present('region')} AS region,
    {_present('city')} AS city,
    {_present('source_file')} AS source_file,
    delivered_at,
    {_present('average_price')} AS price_text
  FROM weekly_scans
),
excluded AS (SELECT * FROM raw WHERE year IS DISTINCT FROM 2015),
complete AS (SELECT * FROM excluded WHERE {_COMPLETE}),
staged AS (
  SELECT
    CAST(week_date AS DATE) AS date,
    average_price,
    {_VOLUMES_TRUNC},
    year, region, city, source_file, delivered_at,
    CAST(dense_rank() OVER (ORDER BY type) - 1 AS INTEGER) AS type_encoded,
    price_text
  FROM complete
),
cube AS (
  SELECT
    region, city, date,
    CAST(year(date) AS INTEGER) AS year,
    CAST(quarter(date) AS INTEGER) AS quarter,
    CAST(month(date) AS INTEGER) AS month,
    CAST(type_encoded AS VARCHAR) AS type,
    CAST(price_text AS DECIMAL(10,2)) AS average_price,
    CAST(total_volume AS DECIMAL(10,2)) AS total_volume
  FROM staged
)"""


def _with(body: str) -> str:
    return f"WITH {STAGED_CTES}\n{body}"


_VOL = "CAST(SUM(total_volume) AS DECIMAL(20,2)) AS total_volume"

# Half-up mean of positive cent amounts, exact: (2*S*10^4 + n) // (2n) millionths.
_MEAN_PRICE = (
    "CAST(CAST((2 * SUM(CAST(average_price * 100 AS HUGEINT)) * 10000 + COUNT(average_price))"
    " // (2 * COUNT(average_price)) AS DECIMAL(18,0)) * CAST('0.000001' AS DECIMAL(7,6)) AS DECIMAL(14,6))"
)

READ_RAW_SQL = _with(f"SELECT {_RAW_COLUMNS} FROM raw")
EXCLUDE_YEAR_SQL = _with(f"SELECT {_RAW_COLUMNS} FROM excluded")
DROP_INCOMPLETE_SQL = _with(f"SELECT {_RAW_COLUMNS} FROM complete")
PARSE_WEEK_DATE_SQL = _with(
    "SELECT DISTINCT week_date, CAST(week_date AS DATE) AS date FROM raw WHERE week_date IS NOT NULL"
)
TRUNCATE_VOLUMES_SQL = _with(f"SELECT week_date, region, {_VOLUMES_TRUNC} FROM raw")
LABEL_ENCODE_TYPE_SQL = _with(
    "SELECT type, CAST(row_number() OVER (ORDER BY type) - 1 AS INTEGER) AS type_encoded"
    " FROM (SELECT DISTINCT type FROM complete)"
)
CLEAN_SCANS_SQL = _with(f"SELECT {_STAGED_COLUMNS} FROM staged")
DISTINCT_TYPE_CODES_SQL = _with("SELECT DISTINCT type_encoded FROM staged")
PREVIEW_ROWS_SQL = _with(
    f"SELECT {_STAGED_COLUMNS} FROM staged ORDER BY delivered_at, source_file, date, average_price, "
    + ", ".join(VOLUME_COLUMNS)
    + ", year, region, city, type_encoded LIMIT 5"
)
COERCE_MEASURES_SQL = _with(
    "SELECT date, region, CAST(price_text AS DECIMAL(10,2)) AS average_price,"
    " CAST(total_volume AS DECIMAL(10,2)) AS total_volume FROM staged"
)

DIMENSION_MEMBER_COUNTS_SQL = _with(
    """
SELECT 'date' AS dimension, CAST(COUNT(*) AS BIGINT) AS members FROM (SELECT DISTINCT date FROM staged)
UNION ALL SELECT 'product', COUNT(*) FROM (SELECT DISTINCT plu_4046, plu_4225, plu_4770 FROM staged)
UNION ALL SELECT 'type', COUNT(*) FROM (SELECT DISTINCT type_encoded FROM staged)
UNION ALL SELECT 'region', COUNT(*) FROM (SELECT DISTINCT region FROM staged)
UNION ALL SELECT 'bags', COUNT(*) FROM (SELECT DISTINCT small_bags, large_bags, xlarge_bags FROM staged)
UNION ALL SELECT 'city', COUNT(*) FROM (SELECT DISTINCT city FROM staged)"""
)


def _ranked(id_col: str, keys: str, source: str, names: str | None = None) -> str:
    names = names or keys
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {keys}) AS BIGINT) AS {id_col}, {names}"
        f" FROM (SELECT DISTINCT {keys} FROM {source})"
    )


BUILD_DATE_DIM_SQL = _with(_ranked("date_id", "date", "staged"))
BUILD_PRODUCT_DIM_SQL = _with(
    _ranked(
        "product_id",
        "plu_4046, plu_4225, plu_4770",
        "staged",
        "plu_4046 AS plu_code_4046, plu_4225 AS plu_code_4225, plu_4770 AS plu_code_4770",
    )
)
BUILD_TYPE_DIM_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY type) AS BIGINT) AS type_id, type"
    " FROM (SELECT DISTINCT CAST(type_encoded AS VARCHAR) AS type FROM staged)"
)
BUILD_REGION_DIM_SQL = _with(_ranked("region_id", "region", "staged"))
BUILD_BAGS_DIM_SQL = _with(_ranked("bags_id", "small_bags, large_bags, xlarge_bags", "staged"))
BUILD_CITY_DIM_SQL = _with(_ranked("city_id", "city", "staged", "city AS city_name"))

NEW_REGION_MEMBERS_SQL = _with(
    "SELECT DISTINCT s.region FROM staged s"
    " WHERE NOT EXISTS (SELECT 1 FROM known_regions k WHERE k.region = s.region)"
)
NEW_PRODUCT_MEMBERS_SQL = _with(
    """
SELECT DISTINCT l.plu_4046 AS plu_code_4046, l.plu_4225 AS plu_code_4225, l.plu_4770 AS plu_code_4770
FROM staged l
WHERE l.delivered_at >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
  AND NOT EXISTS (
    SELECT 1 FROM staged e
    WHERE e.delivered_at < TIMESTAMPTZ '2018-01-01 00:00:00+00'
      AND e.plu_4046 = l.plu_4046 AND e.plu_4225 = l.plu_4225 AND e.plu_4770 = l.plu_4770)"""
)
LOOKUP_REGION_ID_SQL = _with(
    "SELECT s.region, CAST(k.region_id AS BIGINT) AS region_id"
    " FROM (SELECT DISTINCT region FROM staged) s LEFT JOIN known_regions k ON k.region = s.region"
)
LOOKUP_DATE_ID_SQL = _with(
    "SELECT s.date, CAST(k.date_id AS BIGINT) AS date_id"
    " FROM (SELECT DISTINCT date FROM staged) s LEFT JOIN known_dates k ON k.date = s.date"
)
RESOLVE_AGAINST_KNOWN_SQL = _with(
    """
SELECT s.date, s.region, s.type_encoded, s.total_volume,
       CAST(d.date_id AS BIGINT) AS date_id, CAST(r.region_id AS BIGINT) AS region_id,
       CAST(t.type_id AS BIGINT) AS type_id,
       CASE WHEN d.date_id IS NOT NULL AND r.region_id IS NOT NULL AND t.type_id IS NOT NULL
            THEN 'kept' ELSE 'rejected' END AS status
FROM staged s
LEFT JOIN known_dates d ON d.date = s.date
LEFT JOIN known_regions r ON r.region = s.region
LEFT JOIN known_types t ON t.type = CAST(s.type_encoded AS VARCHAR)"""
)

# Known members keep their ids; absent ones are ranked after the largest known id.
_NEW_REGIONS = """
new_regions AS (
  SELECT (SELECT MAX(region_id) FROM known_regions) + row_number() OVER (ORDER BY region) AS region_id, region
  FROM (SELECT DISTINCT region FROM staged) s
  WHERE NOT EXISTS (SELECT 1 FROM known_regions k WHERE k.region = s.region)
),
all_regions AS (
  SELECT CAST(region_id AS BIGINT) AS region_id, region FROM known_regions
  UNION ALL SELECT CAST(region_id AS BIGINT), region FROM new_regions
)"""
_NEW_DATES = """
new_dates AS (
  SELECT (SELECT MAX(date_id) FROM known_dates) + row_number() OVER (ORDER BY date) AS date_id, date
  FROM (SELECT DISTINCT date FROM staged) s
  WHERE NOT EXISTS (SELECT 1 FROM known_dates k WHERE k.date = s.date)
),
all_dates AS (
  SELECT CAST(date_id AS BIGINT) AS date_id, date FROM known_dates
  UNION ALL SELECT CAST(date_id AS BIGINT), date FROM new_dates
)"""
_NEW_TYPES = """
new_types AS (
  SELECT (SELECT MAX(type_id) FROM known_types) + row_number() OVER (ORDER BY type) AS type_id, type
  FROM (SELECT DISTINCT CAST(type_encoded AS VARCHAR) AS type FROM staged) s
  WHERE NOT EXISTS (SELECT 1 FROM known_types k WHERE k.type = s.type)
),
all_types AS (
  SELECT CAST(type_id AS BIGINT) AS type_id, type FROM known_types
  UNION ALL SELECT CAST(type_id AS BIGINT), type FROM new_types
)"""

INCREMENTAL_REGION_LOAD_SQL = f"WITH {STAGED_CTES},{_NEW_REGIONS}\nSELECT region_id, region FROM all_regions"
INCREMENTAL_DATE_LOAD_SQL = f"WITH {STAGED_CTES},{_NEW_DATES}\nSELECT date_id, date FROM all_dates"
INCREMENTAL_LOAD_SQL = f"""WITH {STAGED_CTES},{_NEW_REGIONS},{_NEW_DATES},{_NEW_TYPES}
SELECT s.region, r.region_id, s.date, d.date_id, t.type, t.type_id,
       CAST(s.price_text AS DECIMAL(10,2)) AS average_price,
       CAST(s.total_volume AS DECIMAL(10,2)) AS total_volume
FROM staged s
JOIN all_regions r ON r.region = s.region
JOIN all_dates d ON d.date = s.date
JOIN all_types t ON t.type = CAST(s.type_encoded AS VARCHAR)"""

LOAD_WAREHOUSE_SQL = _with(
    "SELECT date, region, city, type, average_price, total_volume, year FROM cube"
)
LOAD_IN_TWO_BATCHES_SQL = _with(
    """
SELECT CAST(week_date_d AS DATE) AS date, region, city, type, average_price, total_volume, batch FROM (
  SELECT s.date AS week_date_d, s.region, s.city, CAST(s.type_encoded AS VARCHAR) AS type,
         CAST(s.price_text AS DECIMAL(10,2)) AS average_price,
         CAST(s.total_volume AS DECIMAL(10,2)) AS total_volume,
         CAST(CASE WHEN s.delivered_at < TIMESTAMPTZ '2018-01-01 00:00:00+00' THEN 1 ELSE 2 END AS INTEGER) AS batch
  FROM staged s)"""
)
BUILD_CUBE_SQL = _with(
    "SELECT region, city, date, year, quarter, month, type, average_price, total_volume FROM cube"
)
CHECK_CONSTRAINTS_SQL = _with(
    """
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  VALUES ('dim_date', 'pk_unique', 0), ('dim_date', 'nk_unique', 0), ('dim_date', 'not_null', 0),
         ('dim_product', 'pk_unique', 0), ('dim_product', 'nk_unique', 0), ('dim_product', 'not_null', 0),
         ('dim_type', 'pk_unique', 0), ('dim_type', 'nk_unique', 0), ('dim_type', 'not_null', 0),
         ('dim_type', 'length_20', 0),
         ('dim_region', 'pk_unique', 0), ('dim_region', 'nk_unique', 0), ('dim_region', 'not_null', 0),
         ('dim_bags', 'pk_unique', 0), ('dim_bags', 'nk_unique', 0), ('dim_bags', 'not_null', 0),
         ('dim_city', 'pk_unique', 0), ('dim_city', 'nk_unique', 0), ('dim_city', 'not_null', 0),
         ('fact_sales', 'pk_unique', 0), ('fact_sales', 'fk_date', 0), ('fact_sales', 'fk_product', 0),
         ('fact_sales', 'fk_type', 0), ('fact_sales', 'fk_region', 0), ('fact_sales', 'fk_bags', 0),
         ('fact_sales', 'fk_city', 0)
) AS zero(table_name, rule, violations)
UNION ALL
SELECT 'dim_region', 'length_50', COUNT(*) FROM (SELECT DISTINCT region FROM staged) WHERE length(region) > 50"""
)
LOAD_RECONCILIATION_SQL = _with(
    """
SELECT
  (SELECT COUNT(*) FROM raw) AS raw_rows,
  (SELECT COUNT(*) FROM raw WHERE year = 2015) AS excluded_rows,
  (SELECT COUNT(*) FROM excluded) - (SELECT COUNT(*) FROM complete) AS incomplete_rows,
  (SELECT COUNT(*) FROM staged) AS staged_rows,
  (SELECT COUNT(*) FROM staged) AS fact_rows,
  CAST(0 AS BIGINT) AS rejected_rows,
  (SELECT CAST(SUM(total_volume) AS BIGINT) FROM staged) AS staged_volume,
  (SELECT CAST(SUM(total_volume) AS DECIMAL(20,2)) FROM cube) AS fact_volume"""
)

VOLUME_BY_QUARTER_SQL = _with(f"SELECT year, quarter, {_VOL} FROM cube GROUP BY year, quarter")
VOLUME_BY_YEAR_SQL = _with(f"SELECT year, {_VOL} FROM cube GROUP BY year")
DICE_REGION_YEAR_SQL = _with(
    f"SELECT region, year, {_VOL} FROM cube WHERE region = 'Port Alden' AND year = 2017 GROUP BY region, year"
)
DICE_REGION_MONTH_SQL = _with(
    f"SELECT region, month, year, {_VOL} FROM cube WHERE region = 'Coastal Reach' AND month = 1"
    " GROUP BY region, month, year"
)
QUARTERS_OF_YEAR_SQL = _with(f"SELECT year, quarter, {_VOL} FROM cube WHERE year = 2018 GROUP BY year, quarter")
REGIONS_OF_YEAR_SQL = _with(f"SELECT region, year, {_VOL} FROM cube WHERE year = 2018 GROUP BY region, year")
MONTHS_OF_REGION_SQL = _with(
    f"SELECT region, month, year, {_VOL} FROM cube WHERE region = 'Port Alden' AND year = 2018"
    " GROUP BY region, month, year"
)
VOLUME_BY_YEAR_RANGE_SQL = _with(f"SELECT year, {_VOL} FROM cube WHERE year BETWEEN 2016 AND 2018 GROUP BY year")
REGIONS_OF_2016_SQL = _with(f"SELECT region, year, {_VOL} FROM cube WHERE year = 2016 GROUP BY region, year")
TOP_REGIONS_SQL = _with(
    f"SELECT region, {_VOL} FROM cube WHERE year = 2017 GROUP BY region ORDER BY total_volume DESC, region LIMIT 10"
)
CUMULATIVE_VOLUME_SQL = _with(
    """
SELECT region, date,
       CAST(SUM(total_volume) OVER (PARTITION BY region ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS cumulative_volume
FROM cube ORDER BY region, date"""
)
_YEARLY_MEANS = f"""
means AS (SELECT region, year, {_MEAN_PRICE} AS avg_price FROM cube {{where}} GROUP BY region, year),
compared AS (
  SELECT region, year, avg_price,
         lag(avg_price) OVER (PARTITION BY region ORDER BY year) AS avg_price_prev_year,
         lead(avg_price) OVER (PARTITION BY region ORDER BY year) AS avg_price_next_year
  FROM means)"""
PRICE_VS_ADJACENT_YEARS_SQL = (
    f"WITH {STAGED_CTES},{_YEARLY_MEANS.format(where='WHERE year BETWEEN 2016 AND 2018')}\n"
    "SELECT * FROM compared WHERE year = 2017"
)
YEARLY_PRICE_WITH_NEIGHBOURS_SQL = f"WITH {STAGED_CTES},{_YEARLY_MEANS.format(where='')}\nSELECT * FROM compared"
MEAN_PRICE_BY_REGION_YEAR_SQL = _with(f"SELECT region, year, {_MEAN_PRICE} AS avg_price FROM cube GROUP BY region, year")

DICE_CITY_YEAR_SQL = _with(
    f"SELECT city, year, {_VOL} FROM cube WHERE city = 'Harbor Gate' AND year = 2017 GROUP BY city, year"
)
DICE_CITY_MONTH_SQL = _with(
    f"SELECT city, month, year, {_VOL} FROM cube WHERE city = 'Sunfield' AND month = 1 GROUP BY city, month, year"
)
CITIES_OF_YEAR_SQL = _with(f"SELECT city, year, {_VOL} FROM cube WHERE year = 2018 GROUP BY city, year")
MONTHS_OF_CITY_SQL = _with(
    f"SELECT city, month, year, {_VOL} FROM cube WHERE city = 'Milltown' AND year = 2018 GROUP BY city, month, year"
)
VOLUME_BY_REGION_YEAR_QUARTER_SQL = _with(
    f"SELECT region, year, quarter, {_VOL} FROM cube GROUP BY region, year, quarter"
)
VOLUME_BY_YEAR_MONTH_SQL = _with(f"SELECT year, month, {_VOL} FROM cube GROUP BY year, month")
VOLUME_BY_TYPE_YEAR_SQL = _with(f"SELECT type, year, {_VOL} FROM cube GROUP BY type, year")

# Folding as an accent- and case-insensitive collation compares names: accents stripped, case folded.
REGION_SPELLING_COLLISIONS_SQL = _with(
    """
SELECT region, folded, spellings FROM (
  SELECT region, folded, COUNT(*) OVER (PARTITION BY folded) AS spellings
  FROM (SELECT DISTINCT region, lower(strip_accents(region)) AS folded FROM staged)
) WHERE spellings > 1"""
)
DICE_REGION_YEAR_CI_SQL = _with(
    f"SELECT 'Port Alden' AS region, year, {_VOL} FROM cube"
    " WHERE lower(strip_accents(region)) = 'port alden' AND year = 2017 GROUP BY year"
)

REGION_HIERARCHY_TOTALS_SQL = _with(f"""
SELECT coalesce(level, 'unlisted') AS level, CAST(year(date) AS INT) AS year, COUNT(DISTINCT region) AS regions, {_VOL}
FROM staged LEFT JOIN region_levels USING (region) GROUP BY 1, 2
""")

VOLUME_BY_SIZE_SQL = _with("""
SELECT region, CAST(year(date) AS INT) AS year, size, CAST(SUM(units) AS BIGINT) AS units
FROM (
    SELECT region, date, plu_4046 AS plu_code_4046, plu_4225 AS plu_code_4225, plu_4770 AS plu_code_4770,
        small_bags, large_bags, xlarge_bags
    FROM staged
)
UNPIVOT (units FOR size IN (plu_code_4046, plu_code_4225, plu_code_4770, small_bags, large_bags, xlarge_bags))
GROUP BY ALL
""")

SQL_AFTER_RELOAD_SQL = _with(f"""
SELECT region, CAST(type_encoded AS VARCHAR) AS type, CAST(year(date) AS INT) AS year, COUNT(*) AS facts, {_VOL}
FROM staged GROUP BY 1, 2, 3
""")

MATERIALIZE_ROLLUPS_SQL = _with(f"""
SELECT year, quarter, month, region, type, COUNT(*) AS facts, {_VOL}, {_MEAN_PRICE} AS avg_price
FROM cube
GROUP BY GROUPING SETS ((), (year), (year, quarter), (year, quarter, month)), CUBE (region, type)
""")

MERGE_REGION_MEMBERS_SQL = _with(f"""
SELECT region, first_value(region) OVER (PARTITION BY lower(strip_accents(region)) ORDER BY first, region) AS survivor, facts, total_volume
FROM (SELECT region, MIN(delivered_at) AS first, COUNT(*) AS facts, {_VOL} FROM staged GROUP BY region)
""")

_GOOD_CELLS = {
    "week_date": "regexp_full_match(week_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(week_date AS DATE) IS NOT NULL",
    **{
        c: f"regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" AND coalesce(abs(TRY_CAST({c} AS DOUBLE)) < 99999999.995, false)"
        for c in ("average_price", *VOLUME_COLUMNS)
    },
    "type": "type IN ('conventional', 'organic')",
    "year": "regexp_full_match(year, '[0-9]{4}')",
}
_BAD_CELLS = ", ".join(f"CASE WHEN NOT ({good}) THEN '{c}' END" for c, good in _GOOD_CELLS.items())
_COMPLETE_LINE = " AND ".join(f"{c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ({_TOKENS})" for c in _RAW_COLUMNS.split(", "))

# Complete landed lines outside the excluded year, with the names of their malformed cells.
JUDGED_LINES_SQL = f"""
SELECT *, list_filter([{_BAD_CELLS}], lambda x: x IS NOT NULL) AS bad_columns
FROM landed_scans WHERE year IS DISTINCT FROM '2015' AND {_COMPLETE_LINE}"""

LOAD_RESENT_FILES_SQL = f"""
SELECT line_id, source_file, CAST(week_date AS DATE) AS date, region, city,
  CASE type WHEN 'organic' THEN '1' ELSE '0' END AS type, CAST(average_price AS DECIMAL(10,2)) AS average_price,
  CAST(trunc(CAST(total_volume AS DOUBLE)) AS DECIMAL(10,2)) AS total_volume,
  CAST(year(CAST(week_date AS DATE)) AS INTEGER) AS year
FROM ({JUDGED_LINES_SQL})
JOIN (SELECT source_file, MAX(delivered_at) AS delivered_at FROM landed_scans GROUP BY source_file) USING (source_file, delivered_at)
WHERE len(bad_columns) = 0"""


REFRESH_ROLLUPS_SQL = f"""
SELECT year, quarter, month, region, type, COUNT(*) AS facts, {_VOL}, {_MEAN_PRICE} AS avg_price
FROM (SELECT *, CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month FROM ({LOAD_RESENT_FILES_SQL}))
GROUP BY GROUPING SETS ((), (year), (year, quarter), (year, quarter, month)), CUBE (region, type)"""

_CITY_PERIODS = """
volumes AS (SELECT city, date_trunc('quarter', date) AS quarter, region, SUM(total_volume) AS volume FROM cube GROUP BY ALL),
homes AS (SELECT * FROM volumes QUALIFY row_number() OVER (PARTITION BY city, quarter ORDER BY volume DESC, region) = 1),
moves AS (
  SELECT * FROM homes QUALIFY region IS DISTINCT FROM lag(region) OVER (PARTITION BY city ORDER BY quarter)
),
periods AS (
  SELECT city, region, CAST(quarter AS DATE) AS valid_from,
    CAST(lead(quarter) OVER (PARTITION BY city ORDER BY quarter) AS DATE) - 1 AS valid_to
  FROM moves
)"""
CITY_REGION_HISTORY_SQL = f"WITH {STAGED_CTES},{_CITY_PERIODS}\nSELECT * FROM periods"
LOAD_BY_VALID_REGION_SQL = f"""WITH {STAGED_CTES},{_CITY_PERIODS}
SELECT line_id, f.city, date, f.region, p.region AS valid_region, total_volume
FROM ({LOAD_RESENT_FILES_SQL}) f
LEFT JOIN periods p ON f.city = p.city AND date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')"""

# For each month's end, the newest deliveries by then are looked up anew.
REPORT_AS_KNOWN_SQL = f"""
WITH months AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', CAST(MIN(delivered_at) AS TIMESTAMP)),
    CAST(MAX(delivered_at) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS as_of
  FROM landed_scans
),
known AS (
  SELECT as_of, source_file, MAX(delivered_at) AS delivered_at
  FROM months JOIN (SELECT DISTINCT source_file, delivered_at FROM landed_scans) ON CAST(delivered_at AS TIMESTAMP) < as_of + 1
  GROUP BY ALL
)
SELECT as_of, region, CAST(year(CAST(week_date AS DATE)) AS INTEGER) AS year, COUNT(*) AS facts,
  CAST(SUM(trunc(CAST(total_volume AS DOUBLE))) AS DECIMAL(20,2)) AS total_volume
FROM ({JUDGED_LINES_SQL}) JOIN known USING (source_file, delivered_at)
WHERE len(bad_columns) = 0 GROUP BY ALL"""

OVERLAPPING_DELIVERIES_SQL = """
WITH files AS (
  SELECT source_file, split_part(source_file, '/', 1) AS feed, MIN(delivered_at) AS start, MAX(delivered_at) AS finish
  FROM weekly_scans GROUP BY ALL
)
SELECT a.feed, a.source_file AS first_file, b.source_file AS second_file, b.start AS overlap_from, least(a.finish, b.finish) AS overlap_to
FROM files a JOIN files b ON a.feed = b.feed AND (a.start, a.source_file) < (b.start, b.source_file) AND b.start <= a.finish"""

PRICE_ELASTICITY_SQL = _with(
    """
SELECT region, type, count(*) AS facts,
       CASE WHEN min(average_price) < max(average_price)
            THEN regr_slope(ln(CAST(total_volume AS DOUBLE)), ln(CAST(average_price AS DOUBLE))) END AS elasticity
FROM cube WHERE average_price > 0 AND total_volume > 0 GROUP BY region, type"""
)
