"""Expected-result SQL (DuckDB dialect) for the star schema and the reports.

Each constant states, over the raw tables registered as views under their own
names (``staged_flights``, ``airport_zones`` ...), what the matching job in
:mod:`contrail.plans.jobs` returns.  The tests run both and compare.  The SQL is
written from the rules, not from the Spark code: the distance band, for
instance, is a ``CASE`` ladder here and arithmetic there.
"""

from __future__ import annotations


def _band_ladder(n: str, width: int = 100, cap: int = 3000) -> str:
    """``CASE`` ladder over the rounded mileage ``n``: one branch per band."""
    branches = [f"WHEN {n} IS NULL THEN NULL", f"WHEN {n} <= {width} THEN '0-{width} miles'"]
    for upper in range(2 * width, cap + 1, width):
        branches.append(f"WHEN {n} <= {upper} THEN '{upper - width + 1}-{upper} miles'")
    branches.append(f"ELSE '{cap}+ miles'")
    return "CASE " + " ".join(branches) + " END"


def _clock(c: str) -> str:
    return (
        f"CASE WHEN {c} BETWEEN 0 AND 2359 AND {c} % 100 < 60 THEN "
        f"lpad(CAST({c} // 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST({c} % 100 AS VARCHAR), 2, '0') || ':00' END"
    )


def _date(c: str) -> str:
    return f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"


AIRLINE_NAME_SQL = (
    "trim(regexp_replace(regexp_replace({c}, ':\\s*[A-Z0-9]+.*$', ''), '\\s*\\([^)]*\\)\\s*', '', 'g'))"
)
AIRLINE_NOTES_SQL = "CASE WHEN regexp_matches({c}, '\\(([^)]*)\\)') THEN regexp_extract({c}, '\\(([^)]*)\\)', 1) END"
AIRPORT_NAME_SQL = "trim(regexp_replace({c}, '^[^:]+:\\s*', ''))"

FACT_FLIGHTS = f"""
SELECT CAST(TRANSACTIONID AS VARCHAR) AS TRANSACTIONID,
       {_date('FLIGHTDATE')} AS FLIGHTDATE,
       AIRLINECODE AS AIRLINE,
       ORIGINAIRPORTCODE AS ORIGAIRPORT,
       DESTAIRPORTCODE AS DESTAIRPORT,
       dep AS DEPTIME,
       CAST(DEPDELAY AS DECIMAL(10,2)) AS DEPDELAY,
       arr AS ARRTIME,
       CAST(ARRDELAY AS DECIMAL(10,2)) AS ARRDELAY,
       CASE WHEN CANCELLED THEN 1 ELSE 0 END AS CANCELLED,
       TRY_CAST(miles AS DECIMAL(10,2)) AS DISTANCE,
       {_band_ladder('TRY_CAST(miles AS DECIMAL(38,0))')} AS DISTANCEGROUP,
       CASE WHEN DEPDELAY > 15 THEN 1 ELSE 0 END AS DEPDELAYGT15,
       CASE WHEN dep IS NOT NULL AND arr IS NOT NULL AND arr < dep THEN 1 ELSE 0 END AS NEXTDAYARR
FROM (SELECT *, {_clock('DEPTIME')} AS dep, {_clock('ARRTIME')} AS arr,
             regexp_replace(DISTANCE, '[^0-9.]', '', 'g') AS miles
      FROM staged_flights WHERE TRANSACTIONID IS NOT NULL)
"""

DIM_AIRLINE = f"""
SELECT DISTINCT AIRLINECODE AS AIRLINE,
       {AIRLINE_NAME_SQL.format(c='AIRLINENAME')} AS AIRLINENAME,
       {AIRLINE_NOTES_SQL.format(c='AIRLINENAME')} AS NOTES
FROM staged_flights WHERE AIRLINECODE IS NOT NULL AND AIRLINENAME IS NOT NULL
"""

_ORIGINS = f"""
SELECT DISTINCT ORIGINAIRPORTCODE AS AIRPORT, {AIRPORT_NAME_SQL.format(c='ORIGAIRPORTNAME')} AS AIRPORTNAME,
       ORIGINCITYNAME AS CITY, ORIGINSTATENAME AS STATE
FROM staged_flights WHERE ORIGINAIRPORTCODE IS NOT NULL
"""
_DESTS = f"""
SELECT DISTINCT DESTAIRPORTCODE AS AIRPORT, {AIRPORT_NAME_SQL.format(c='DESTAIRPORTNAME')} AS AIRPORTNAME,
       DESTCITYNAME AS CITY, DESTSTATENAME AS STATE
FROM staged_flights WHERE DESTAIRPORTCODE IS NOT NULL
"""
DIM_AIRPORT = f"""
SELECT * FROM ({_ORIGINS}) o
UNION ALL
SELECT * FROM ({_DESTS}) d WHERE d.AIRPORT NOT IN (SELECT ORIGINAIRPORTCODE FROM staged_flights WHERE ORIGINAIRPORTCODE IS NOT NULL)
"""

DIM_DATE = f"""
SELECT DATE,
       CAST(year(DATE) AS INTEGER) AS YEAR, CAST(quarter(DATE) AS INTEGER) AS QUARTER,
       CAST(month(DATE) AS INTEGER) AS MONTH, strftime(DATE, '%B') AS MONTHNAME,
       CAST(day(DATE) AS INTEGER) AS DAYOFMONTH, CAST(dayofweek(DATE) AS INTEGER) AS DAYOFWEEK,
       strftime(DATE, '%A') AS DAYNAME, CAST(weekofyear(DATE) AS INTEGER) AS WEEKOFYEAR,
       CASE WHEN dayofweek(DATE) IN (0, 6) THEN 1 ELSE 0 END AS ISWEEKEND
FROM (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS DATE
      FROM (SELECT min(d) AS lo, max(d) AS hi FROM (SELECT {_date('FLIGHTDATE')} AS d FROM staged_flights))
      WHERE lo IS NOT NULL)
"""

FLIGHTS_VIEW = """
SELECT f.TRANSACTIONID, f.FLIGHTDATE, f.DEPTIME, f.ARRTIME, c.YEAR, c.QUARTER, c.MONTH, c.MONTHNAME,
       c.DAYOFMONTH, c.DAYOFWEEK, c.DAYNAME, c.WEEKOFYEAR, c.ISWEEKEND, f.AIRLINE, a.AIRLINENAME,
       f.ORIGAIRPORT, o.AIRPORTNAME AS ORIGAIRPORTNAME, o.CITY AS ORIGCITY, o.STATE AS ORIGSTATE,
       f.DESTAIRPORT, d.AIRPORTNAME AS DESTAIRPORTNAME, d.CITY AS DESTCITY, d.STATE AS DESTSTATE,
       f.DEPDELAY, f.ARRDELAY, f.CANCELLED, f.DISTANCE, f.DISTANCEGROUP, f.DEPDELAYGT15, f.NEXTDAYARR
FROM fact f
JOIN dim_airline a ON f.AIRLINE = a.AIRLINE
JOIN dim_airport o ON f.ORIGAIRPORT = o.AIRPORT
JOIN dim_airport d ON f.DESTAIRPORT = d.AIRPORT
JOIN dim_date c ON f.FLIGHTDATE = c.DATE
"""

STAR = f"""
WITH fact AS ({FACT_FLIGHTS}),
     dim_airline AS ({DIM_AIRLINE}),
     dim_airport AS ({DIM_AIRPORT}),
     dim_date AS ({DIM_DATE}),
     v AS ({FLIGHTS_VIEW})
"""


def over_star(select: str) -> str:
    """A query over the star schema CTEs (``fact``, ``dim_*`` and the view ``v``)."""
    return STAR + select


def _mean(c: str) -> str:
    return f"avg(CAST({c} AS DOUBLE))"


def _pct(c: str) -> str:
    return f"avg(CAST({c} AS DOUBLE)) * 100"


def _sum(c: str) -> str:
    return f"CAST(sum({c}) AS BIGINT)"


def _rounded_pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN ((20000 * ({part}) + ({whole})) // (2 * ({whole}))) / 100.0 END"


BUILD_FACT_FLIGHTS = f"SELECT * FROM ({FACT_FLIGHTS})"
BUILD_DIM_AIRLINE = DIM_AIRLINE
BUILD_DIM_AIRPORT = DIM_AIRPORT
BUILD_DIM_DATE = DIM_DATE
FLIGHTS_VIEW_ROWS = over_star("SELECT * FROM v")

AIRLINE_SUMMARY = over_star(
    f"SELECT AIRLINENAME, count(*) AS total_flights, {_mean('DEPDELAY')} AS avg_departure_delay, "
    f"{_sum('DEPDELAYGT15')} AS delayed_flights, {_sum('CANCELLED')} AS cancelled_flights, "
    f"{_mean('DISTANCE')} AS avg_distance FROM v GROUP BY AIRLINENAME"
)
DELAY_BY_DISTANCE = over_star(f"SELECT DISTANCEGROUP, {_mean('DEPDELAY')} AS avg_delay FROM v GROUP BY DISTANCEGROUP")
DISTANCE_SHARE = over_star(
    "SELECT DISTANCEGROUP, cnt, "
    + _rounded_pct("cnt", "(SELECT count(*) FROM v)")
    + " AS pct_of_total FROM (SELECT DISTANCEGROUP, count(*) AS cnt FROM v GROUP BY DISTANCEGROUP)"
)
AIRLINE_DELAY_RATE = over_star(f"SELECT AIRLINENAME, count(*) AS total_flights, {_pct('DEPDELAYGT15')} AS pct_delayed FROM v GROUP BY AIRLINENAME")
REDEYE_ROUTES = over_star(
    f"SELECT ORIGAIRPORT, DESTAIRPORT, count(*) AS total_flights, {_sum('NEXTDAYARR')} AS redeye_flights "
    "FROM v GROUP BY ORIGAIRPORT, DESTAIRPORT HAVING sum(NEXTDAYARR) > 0"
)
DAILY_ON_TIME = over_star(
    f"SELECT AIRLINENAME, FLIGHTDATE, count(*) AS flights, {_pct('DEPDELAYGT15')} AS pct_delayed, "
    f"{_mean('DEPDELAY')} AS avg_delay_minutes FROM v WHERE CANCELLED = 0 GROUP BY AIRLINENAME, FLIGHTDATE"
)
ROUTE_ANALYSIS = over_star(
    f"SELECT ORIGAIRPORT || ' → ' || DESTAIRPORT AS route, ORIGCITY || ', ' || ORIGSTATE AS origin, "
    f"DESTCITY || ', ' || DESTSTATE AS destination, count(*) AS frequency, {_mean('DISTANCE')} AS avg_distance, "
    f"{_sum('CANCELLED')} AS cancellations FROM v GROUP BY 1, 2, 3"
)
DISTANCE_SEGMENTATION = over_star(
    f"SELECT DISTANCEGROUP, count(*) AS flights, {_mean('DEPDELAY')} AS avg_delay, {_sum('CANCELLED')} AS cancellations, "
    f"{_pct('DEPDELAYGT15')} AS pct_delayed FROM v GROUP BY DISTANCEGROUP"
)
CALENDAR_SERIES = over_star(
    f"SELECT YEAR, 'Q' || CAST(QUARTER AS VARCHAR) AS QUARTER_NAME, MONTHNAME AS MONTH_NAME, count(*) AS flights, "
    f"{_mean('DEPDELAY')} AS avg_delay FROM v GROUP BY YEAR, QUARTER, MONTH, MONTHNAME"
)
BUSIEST_ROUTES = over_star(
    "SELECT ORIGAIRPORTNAME || ' → ' || DESTAIRPORTNAME AS route, count(*) AS flights FROM v "
    "GROUP BY 1 ORDER BY flights DESC, route ASC NULLS LAST LIMIT 10"
)
WORST_AIRLINES = over_star(
    f"SELECT AIRLINENAME, count(*) AS total_flights, {_pct('DEPDELAYGT15')} AS pct_delayed, {_mean('DEPDELAY')} AS avg_delay_minutes "
    "FROM v WHERE CANCELLED = 0 GROUP BY AIRLINENAME HAVING count(*) > 100"
)
CANCELLATION_BY_DISTANCE = over_star(
    "SELECT DISTANCEGROUP, total_flights, cancelled, "
    + _rounded_pct("cancelled", "total_flights")
    + f" AS cancellation_rate FROM (SELECT DISTANCEGROUP, count(*) AS total_flights, {_sum('CANCELLED')} AS cancelled FROM v GROUP BY DISTANCEGROUP)"
)
MONTHLY_TREND = over_star(
    f"SELECT YEAR, MONTHNAME AS MONTH_NAME, count(*) AS flights, {_mean('DEPDELAY')} AS avg_delay, {_sum('CANCELLED')} AS cancellations "
    "FROM v GROUP BY YEAR, MONTH, MONTHNAME"
)
QUARTERLY_ON_TIME = over_star(
    f"SELECT YEAR, 'Q' || CAST(QUARTER AS VARCHAR) AS QUARTER_NAME, count(*) AS flights, {_pct('DEPDELAYGT15')} AS pct_delayed "
    "FROM v WHERE CANCELLED = 0 GROUP BY YEAR, QUARTER"
)
_HEADLINE = (
    f"count(*) AS flights, {_pct('DEPDELAYGT15')} AS pct_delayed, {_pct('CANCELLED')} AS pct_cancelled, "
    f"{_mean('DEPDELAY')} AS avg_dep_delay, {_mean('ARRDELAY')} AS avg_arr_delay, {_mean('DISTANCE')} AS avg_distance"
)
FLIGHT_KPIS_OVERALL = over_star(f"SELECT {_HEADLINE} FROM v")
FLIGHT_KPIS_BY_WEEKDAY = over_star(f"SELECT DAYOFWEEK, DAYNAME, ISWEEKEND, {_HEADLINE} FROM v GROUP BY DAYOFWEEK, DAYNAME, ISWEEKEND")


def _within(c: str) -> str:
    return f"CASE WHEN count({c}) > 0 THEN count(CASE WHEN {c} <= 15 THEN 1 END) * 100.0 / count({c}) END"


ARRIVAL_PERFORMANCE = over_star(
    f"SELECT AIRLINENAME, count(*) AS flights, {_mean('DEPDELAY')} AS avg_dep_delay, {_mean('ARRDELAY')} AS avg_arr_delay, "
    f"{_within('DEPDELAY')} AS pct_dep_within_15, {_within('ARRDELAY')} AS pct_arr_within_15 "
    "FROM v WHERE CANCELLED = 0 GROUP BY AIRLINENAME"
)
DELAY_BY_HOUR = over_star(
    f"SELECT CAST(substr(DEPTIME, 1, 2) AS INTEGER) AS DEP_HOUR, count(*) AS flights, {_pct('DEPDELAYGT15')} AS pct_delayed, "
    f"{_mean('DEPDELAY')} AS avg_delay, {_pct('CANCELLED')} AS pct_cancelled FROM v GROUP BY 1"
)
ROUTE_RELIABILITY = over_star(
    "SELECT ORIGAIRPORT, DESTAIRPORT, flights, cancellations, pct_cancelled, pct_delayed, "
    "CAST(rank() OVER (ORDER BY pct_cancelled DESC, pct_delayed DESC) AS INTEGER) AS rank FROM ("
    f"SELECT ORIGAIRPORT, DESTAIRPORT, count(*) AS flights, {_sum('CANCELLED')} AS cancellations, "
    f"{_pct('CANCELLED')} AS pct_cancelled, {_pct('DEPDELAYGT15')} AS pct_delayed FROM v "
    "GROUP BY ORIGAIRPORT, DESTAIRPORT HAVING count(*) >= 100)"
)
AIRPORT_DELAY_RATES = over_star(
    f"SELECT ORIGAIRPORT, ORIGAIRPORTNAME, count(*) AS flights, {_pct('DEPDELAYGT15')} AS pct_delayed, "
    f"{_mean('DEPDELAY')} AS avg_delay, {_pct('CANCELLED')} AS pct_cancelled FROM v GROUP BY ORIGAIRPORT, ORIGAIRPORTNAME"
)
AIRLINE_DISTANCE_MIX = over_star(
    "SELECT AIRLINENAME, DISTANCEGROUP, flights, flights * 100.0 / sum(flights) OVER (PARTITION BY AIRLINENAME) AS share_pct "
    "FROM (SELECT AIRLINENAME, DISTANCEGROUP, count(*) AS flights FROM v GROUP BY AIRLINENAME, DISTANCEGROUP)"
)
AIRLINE_VS_INDUSTRY = over_star(
    "SELECT AIRLINENAME, flights, pct_delayed, ind_delayed AS industry_pct_delayed, pct_delayed - ind_delayed AS pct_delayed_diff, "
    "pct_cancelled, ind_cancelled AS industry_pct_cancelled, pct_cancelled - ind_cancelled AS pct_cancelled_diff, "
    "avg_dep_delay, ind_delay AS industry_avg_dep_delay, avg_dep_delay - ind_delay AS avg_dep_delay_diff FROM ("
    "SELECT *, sum(delayed) OVER () * 100.0 / sum(flights) OVER () AS ind_delayed, "
    "sum(cancelled) OVER () * 100.0 / sum(flights) OVER () AS ind_cancelled, "
    "sum(delay_sum) OVER () / sum(delay_n) OVER () AS ind_delay FROM ("
    f"SELECT AIRLINENAME, count(*) AS flights, {_pct('DEPDELAYGT15')} AS pct_delayed, {_pct('CANCELLED')} AS pct_cancelled, "
    f"{_mean('DEPDELAY')} AS avg_dep_delay, sum(DEPDELAYGT15) AS delayed, sum(CANCELLED) AS cancelled, "
    "sum(CAST(DEPDELAY AS DOUBLE)) AS delay_sum, count(DEPDELAY) AS delay_n FROM v GROUP BY AIRLINENAME))"
)
HUB_VS_SPOKE = over_star(
    "SELECT CLASS, count(DISTINCT ORIGAIRPORT) AS airports, count(*) AS flights, "
    f"{_pct('DEPDELAYGT15')} AS pct_delayed, {_pct('CANCELLED')} AS pct_cancelled, {_mean('DEPDELAY')} AS avg_delay "
    "FROM (SELECT v.*, CASE WHEN count(*) OVER (PARTITION BY ORIGAIRPORT) >= 0.05 * count(*) OVER () THEN 'hub' ELSE 'spoke' END AS CLASS FROM v) "
    "GROUP BY CLASS"
)
DAILY_SERIES = over_star(
    "SELECT c.DATE, count(f.FLIGHTDATE) AS flights, CAST(coalesce(sum(f.CANCELLED), 0) AS BIGINT) AS cancelled, "
    "CAST(coalesce(sum(f.DEPDELAYGT15), 0) AS BIGINT) AS delayed FROM dim_date c LEFT JOIN fact f ON f.FLIGHTDATE = c.DATE GROUP BY c.DATE"
)
FLIGHT_DURATION = over_star(
    "SELECT TRANSACTIONID, FLIGHTDATE, DEPTIME, ARRTIME, NEXTDAYARR, "
    "CAST((CAST(substr(ARRTIME, 1, 2) AS INTEGER) * 60 + CAST(substr(ARRTIME, 4, 2) AS INTEGER)) "
    "- (CAST(substr(DEPTIME, 1, 2) AS INTEGER) * 60 + CAST(substr(DEPTIME, 4, 2) AS INTEGER)) + 1440 * NEXTDAYARR AS INTEGER) AS DURATION_MINUTES FROM fact"
)
AIRLINE_MONTHLY_SCORECARD = over_star(
    "SELECT YEAR, MONTH, AIRLINENAME, flights, pct_delayed, pct_cancelled, "
    "CAST(rank() OVER (PARTITION BY YEAR, MONTH ORDER BY pct_delayed) AS INTEGER) AS rank_in_month FROM ("
    f"SELECT YEAR, MONTH, AIRLINENAME, count(*) AS flights, {_pct('DEPDELAYGT15')} AS pct_delayed, {_pct('CANCELLED')} AS pct_cancelled "
    "FROM v GROUP BY YEAR, MONTH, AIRLINENAME)"
)
STATE_DELAY_RATES = over_star(
    f"SELECT ORIGSTATE, count(DISTINCT ORIGAIRPORT) AS airports, count(*) AS flights, {_pct('DEPDELAYGT15')} AS pct_delayed, "
    f"{_pct('CANCELLED')} AS pct_cancelled, {_mean('DEPDELAY')} AS avg_delay FROM v GROUP BY ORIGSTATE"
)
DAILY_SUMMARY_SNAPSHOT = over_star(
    f"SELECT FLIGHTDATE, AIRLINE, count(*) AS total_flights, {_mean('DEPDELAY')} AS avg_dep_delay, {_sum('CANCELLED')} AS total_cancelled "
    "FROM fact GROUP BY FLIGHTDATE, AIRLINE"
)
AIRLINE_DAILY_STATS_SNAPSHOT = over_star(
    f"SELECT FLIGHTDATE, AIRLINE, count(*) AS flights, {_mean('DEPDELAY')} AS avg_delay, {_sum('DEPDELAYGT15')} AS delayed_count "
    "FROM fact GROUP BY FLIGHTDATE, AIRLINE"
)
WRITE_CLUSTERED_FACT = over_star("SELECT * FROM fact")
WRITE_PARTITIONED_FACT = over_star("SELECT *, CAST(year(FLIGHTDATE) AS INTEGER) AS YEAR, CAST(quarter(FLIGHTDATE) AS INTEGER) AS QUARTER FROM fact")
ARCHIVE_SPLIT = over_star(
    "SELECT *, CASE WHEN FLIGHTDATE < CAST(DATE '2023-06-30' - INTERVAL 60 MONTH AS DATE) THEN 'archive' ELSE 'current' END AS TIER FROM fact"
)
LOOKUP_FLIGHTS_BY_ID = over_star(
    "SELECT * FROM fact WHERE TRANSACTIONID IN (SELECT CAST(TRANSACTIONID AS VARCHAR) FROM staged_flights "
    "WHERE TRANSACTIONID IS NOT NULL GROUP BY TRANSACTIONID HAVING count(*) > 1)"
)
MATERIALIZE_FLIGHTS_VIEW = FLIGHTS_VIEW_ROWS
SAMPLE_DERIVED_COLUMNS = over_star(
    "SELECT TRANSACTIONID, DISTANCE, DISTANCEGROUP, DEPDELAY, DEPDELAYGT15, DEPTIME, ARRTIME, NEXTDAYARR FROM v "
    "ORDER BY TRANSACTIONID, DISTANCE NULLS LAST, DISTANCEGROUP NULLS LAST, DEPDELAY NULLS LAST, DEPDELAYGT15, "
    "DEPTIME NULLS LAST, ARRTIME NULLS LAST, NEXTDAYARR LIMIT 100"
)
VERIFY_DISTANCE_BINS = over_star(f"SELECT DISTANCEGROUP, count(*) AS cnt, {_mean('DISTANCE')} AS avg_distance FROM v GROUP BY DISTANCEGROUP")
VERIFY_DELAY_FLAG = over_star(
    "SELECT count(CASE WHEN DEPDELAY > 15 THEN 1 END) AS should_be_flagged, CAST(coalesce(sum(DEPDELAYGT15), 0) AS BIGINT) AS actually_flagged FROM v"
)
ORPHAN_COUNTS = over_star(
    "SELECT 'AIRLINE' AS KEY_NAME, count(*) AS ORPHANS FROM fact f LEFT JOIN (SELECT DISTINCT AIRLINE FROM dim_airline) d ON f.AIRLINE = d.AIRLINE WHERE d.AIRLINE IS NULL "
    "UNION ALL SELECT 'ORIGAIRPORT', count(*) FROM fact f LEFT JOIN (SELECT DISTINCT AIRPORT FROM dim_airport) d ON f.ORIGAIRPORT = d.AIRPORT WHERE d.AIRPORT IS NULL "
    "UNION ALL SELECT 'DESTAIRPORT', count(*) FROM fact f LEFT JOIN (SELECT DISTINCT AIRPORT FROM dim_airport) d ON f.DESTAIRPORT = d.AIRPORT WHERE d.AIRPORT IS NULL "
    "UNION ALL SELECT 'FLIGHTDATE', count(*) FROM fact f LEFT JOIN dim_date d ON f.FLIGHTDATE = d.DATE WHERE d.DATE IS NULL"
)
INSPECT_DIMENSION_NAMES = over_star(
    "SELECT 'airline' AS DIMENSION, AIRLINENAME AS NAME, AIRLINE AS CODE FROM dim_airline "
    "UNION ALL SELECT 'airport', AIRPORTNAME, AIRPORT FROM dim_airport"
)
TABLE_SIZES = over_star(
    "SELECT 'STG_FLIGHTS_RAW' AS TABLE_NAME, count(*) AS ROW_COUNT FROM staged_flights "
    "UNION ALL SELECT 'FACT_FLIGHTS', count(*) FROM fact UNION ALL SELECT 'DIM_AIRLINE', count(*) FROM dim_airline "
    "UNION ALL SELECT 'DIM_AIRPORT', count(*) FROM dim_airport UNION ALL SELECT 'DIM_DATE', count(*) FROM dim_date"
)
DATA_FRESHNESS = over_star(
    "SELECT max(FLIGHTDATE) AS LATEST_FLIGHTDATE, CAST(current_date - max(FLIGHTDATE) AS INTEGER) AS AGE_DAYS FROM fact"
)
DATE_GAPS = over_star(
    "SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS DATE "
    "FROM (SELECT min(FLIGHTDATE) AS lo, max(FLIGHTDATE) AS hi FROM fact) WHERE lo IS NOT NULL "
    "EXCEPT SELECT FLIGHTDATE FROM fact"
)

_VIEW_ORDER = (
    "TRANSACTIONID, FLIGHTDATE NULLS LAST, DEPTIME NULLS LAST, ARRTIME NULLS LAST, YEAR NULLS LAST, QUARTER NULLS LAST, "
    "MONTH NULLS LAST, MONTHNAME NULLS LAST, DAYOFMONTH NULLS LAST, DAYOFWEEK NULLS LAST, DAYNAME NULLS LAST, "
    "WEEKOFYEAR NULLS LAST, ISWEEKEND NULLS LAST, AIRLINE NULLS LAST, AIRLINENAME NULLS LAST, ORIGAIRPORT NULLS LAST, "
    "ORIGAIRPORTNAME NULLS LAST, ORIGCITY NULLS LAST, ORIGSTATE NULLS LAST, DESTAIRPORT NULLS LAST, DESTAIRPORTNAME NULLS LAST, "
    "DESTCITY NULLS LAST, DESTSTATE NULLS LAST, DEPDELAY NULLS LAST, ARRDELAY NULLS LAST, CANCELLED NULLS LAST, "
    "DISTANCE NULLS LAST, DISTANCEGROUP NULLS LAST, DEPDELAYGT15 NULLS LAST, NEXTDAYARR NULLS LAST"
)
SAMPLE_REDEYE_FLIGHTS = over_star(f"SELECT * FROM v WHERE NEXTDAYARR = 1 ORDER BY {_VIEW_ORDER} LIMIT 20")

# The view's 30 columns with their types: on a correct build every column is 'ok'.
_VIEW_TYPES = [
    ("TRANSACTIONID", "string"), ("FLIGHTDATE", "date"), ("DEPTIME", "string"), ("ARRTIME", "string"),
    ("YEAR", "int"), ("QUARTER", "int"), ("MONTH", "int"), ("MONTHNAME", "string"), ("DAYOFMONTH", "int"),
    ("DAYOFWEEK", "int"), ("DAYNAME", "string"), ("WEEKOFYEAR", "int"), ("ISWEEKEND", "int"), ("AIRLINE", "string"),
    ("AIRLINENAME", "string"), ("ORIGAIRPORT", "string"), ("ORIGAIRPORTNAME", "string"), ("ORIGCITY", "string"),
    ("ORIGSTATE", "string"), ("DESTAIRPORT", "string"), ("DESTAIRPORTNAME", "string"), ("DESTCITY", "string"),
    ("DESTSTATE", "string"), ("DEPDELAY", "decimal(10,2)"), ("ARRDELAY", "decimal(10,2)"), ("CANCELLED", "int"),
    ("DISTANCE", "decimal(10,2)"), ("DISTANCEGROUP", "string"), ("DEPDELAYGT15", "int"), ("NEXTDAYARR", "int"),
]
CHECK_VIEW_SCHEMA = (
    "SELECT * FROM (VALUES "
    + ", ".join(f"('{n}', '{t}', '{t}', 'ok')" for n, t in _VIEW_TYPES)
    + ") AS t(COLUMN_NAME, EXPECTED_TYPE, ACTUAL_TYPE, STATUS)"
)

AIRPORT_HOURLY_MOVEMENTS = over_star("""
, moves AS (
    SELECT ORIGAIRPORT AS AIRPORT, FLIGHTDATE AS day, CAST(substr(DEPTIME, 1, 2) AS INTEGER) AS HOUR, 0 AS arrives FROM fact WHERE CANCELLED = 0
    UNION ALL
    SELECT DESTAIRPORT, CAST(FLIGHTDATE + NEXTDAYARR AS DATE), CAST(substr(ARRTIME, 1, 2) AS INTEGER), 1 FROM fact WHERE CANCELLED = 0),
daily AS (
    SELECT AIRPORT, HOUR, day, count(*) AS n, sum(arrives) AS a FROM moves
    WHERE AIRPORT IS NOT NULL AND HOUR IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT AIRPORT, HOUR, sum(n - a) AS departures, sum(a) AS arrivals, max(n) AS peak_movements, first(day ORDER BY n DESC, day) AS peak_date
FROM daily GROUP BY AIRPORT, HOUR
""")

_USUAL_BAND = _band_ladder("CAST(r.miles AS DECIMAL(38,0))")
ROUTE_DISTANCE_MIX = over_star(f"""
, n AS (SELECT ORIGAIRPORT, DESTAIRPORT, DISTANCE, count(*) AS n FROM v WHERE DISTANCE IS NOT NULL GROUP BY ALL),
r AS (SELECT ORIGAIRPORT, DESTAIRPORT, first(DISTANCE ORDER BY n DESC, DISTANCE) AS miles FROM n GROUP BY ALL),
g AS (SELECT ORIGAIRPORT, DESTAIRPORT, DISTANCEGROUP, count(*) AS flights FROM v GROUP BY ALL)
SELECT g.*, r.miles AS route_distance, {_USUAL_BAND} AS expected_group, DISTANCEGROUP IS NOT DISTINCT FROM {_USUAL_BAND} AS as_expected
FROM g LEFT JOIN r ON g.ORIGAIRPORT = r.ORIGAIRPORT AND g.DESTAIRPORT = r.DESTAIRPORT
""")

SCHEDULE_BLOCK_TIMES = """
SELECT AIRLINECODE, ORIGINAIRPORTCODE, DESTAIRPORTCODE, count(*) AS flights, avg(CRSELAPSEDTIME) AS scheduled_minutes,
       avg(ACTUALELAPSEDTIME) AS actual_minutes,
       100.0 * count(*) FILTER (WHERE ACTUALELAPSEDTIME > CRSELAPSEDTIME) / count(*) AS pct_over_schedule
FROM staged_flights WHERE ACTUALELAPSEDTIME IS NOT NULL AND CANCELLED IS NOT TRUE GROUP BY ALL
"""

_MONTH = f"date_trunc('month', {_date('FLIGHTDATE')})"
MONTHLY_CORRECTION_REFRESH = f"""
WITH restated AS (SELECT * FROM restated_flights WHERE {_MONTH} IS NOT NULL),
     corrected AS (
        SELECT * FROM staged_flights WHERE {_MONTH} IS NULL OR {_MONTH} NOT IN (SELECT {_MONTH} FROM restated)
        UNION ALL BY NAME SELECT * FROM restated)
{FACT_FLIGHTS.replace("staged_flights", "corrected")}
"""

CORRECTION_IMPACT = f"""
WITH fact AS ({FACT_FLIGHTS}), corrected_fact AS ({MONTHLY_CORRECTION_REFRESH}),
     b AS (SELECT FLIGHTDATE, AIRLINE, count(*) AS n, {_mean('DEPDELAY')} AS delay, {_sum('CANCELLED')} AS cancelled FROM fact GROUP BY ALL),
     a AS (SELECT FLIGHTDATE, AIRLINE, count(*) AS n, {_mean('DEPDELAY')} AS delay, {_sum('CANCELLED')} AS cancelled FROM corrected_fact GROUP BY ALL)
SELECT coalesce(b.FLIGHTDATE, a.FLIGHTDATE) AS FLIGHTDATE, coalesce(b.AIRLINE, a.AIRLINE) AS AIRLINE,
       coalesce(b.n, 0) AS total_flights_before, coalesce(a.n, 0) AS total_flights_after,
       b.delay AS avg_dep_delay_before, a.delay AS avg_dep_delay_after,
       coalesce(b.cancelled, 0) AS total_cancelled_before, coalesce(a.cancelled, 0) AS total_cancelled_after
FROM b FULL JOIN a ON b.FLIGHTDATE = a.FLIGHTDATE AND b.AIRLINE IS NOT DISTINCT FROM a.AIRLINE
WHERE date_trunc('month', coalesce(b.FLIGHTDATE, a.FLIGHTDATE)) IN (SELECT {_MONTH} FROM restated_flights)
"""

AIRCRAFT_TURNAROUNDS = f"""
WITH f AS ({FACT_FLIGHTS.replace("AS TRANSACTIONID,", "AS TRANSACTIONID, TAILNUM,", 1)}),
     flown AS (SELECT *, CAST(FLIGHTDATE AS TIMESTAMP) + CAST(DEPTIME AS INTERVAL) AS left_at,
                      CAST(FLIGHTDATE AS TIMESTAMP) + to_days(NEXTDAYARR) + CAST(ARRTIME AS INTERVAL) AS came_at
               FROM f WHERE TAILNUM IS NOT NULL AND CANCELLED = 0),
     came AS (SELECT TAILNUM, DESTAIRPORT, came_at, any_value(ARRTIME) AS ARRTIME, max(ARRDELAY) AS ARRDELAY
              FROM flown WHERE DESTAIRPORT IS NOT NULL AND came_at IS NOT NULL GROUP BY TAILNUM, DESTAIRPORT, came_at)
SELECT d.TRANSACTIONID, d.TAILNUM, d.ORIGAIRPORT AS AIRPORT, d.FLIGHTDATE, d.DEPTIME, d.DEPDELAY,
       CAST(c.came_at AS DATE) AS INBOUND_DATE, c.ARRTIME AS INBOUND_ARRTIME, c.ARRDELAY AS INBOUND_ARRDELAY,
       date_diff('minute', c.came_at, d.left_at) AS GROUND_MINUTES
FROM (SELECT * FROM flown WHERE ORIGAIRPORT IS NOT NULL AND left_at IS NOT NULL) d
ASOF LEFT JOIN came c ON d.TAILNUM = c.TAILNUM AND d.ORIGAIRPORT = c.DESTAIRPORT AND d.left_at > c.came_at
"""
