"""Expected-result SQL (DuckDB dialect) for the profiling, validation and slowly
changing dimension jobs, over the raw tables registered under their own names.

The tests run each constant beside its job and compare the rows.
"""

from __future__ import annotations

from contrail.plans.duckdb_sql import AIRLINE_NAME_SQL, AIRLINE_NOTES_SQL, AIRPORT_NAME_SQL, DIM_AIRLINE, DIM_AIRPORT, DIM_DATE, FACT_FLIGHTS, FLIGHTS_VIEW, over_star
from contrail.schemas import STAGING_COLUMNS

_VALID_DAY = "(FLIGHTDATE BETWEEN 10000000 AND 99999999 AND try_strptime(CAST(FLIGHTDATE AS VARCHAR), '%Y%m%d') IS NOT NULL)"
_DAY = "CAST(try_strptime(CAST(FLIGHTDATE AS VARCHAR), '%Y%m%d') AS DATE)"


def _valid_clock(c: str) -> str:
    return f"({c} BETWEEN 0 AND 2359 AND {c} % 100 < 60)"


_MILES = "TRY_CAST(regexp_replace(DISTANCE, '[^0-9.]', '', 'g') AS DOUBLE)"

DUPLICATE_TRANSACTION_IDS = "SELECT TRANSACTIONID, count(*) AS cnt FROM staged_flights GROUP BY TRANSACTIONID HAVING count(*) > 1"

NULL_PROFILE = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE TRANSACTIONID IS NULL) AS missing_transactionid,
       count(*) FILTER (WHERE FLIGHTDATE IS NULL) AS missing_flightdate,
       count(*) FILTER (WHERE DISTANCE IS NULL OR DISTANCE = '') AS missing_distance
FROM staged_flights
"""

DISTINCT_AIRLINE_NAMES = "SELECT DISTINCT AIRLINENAME FROM staged_flights ORDER BY AIRLINENAME NULLS LAST"

RANGE_VIOLATIONS = f"SELECT * FROM staged_flights WHERE DEPDELAY < -150 OR ARRDELAY < -150 OR {_MILES} < 0"

CANCELLED_VALUE_COUNTS = "SELECT CANCELLED, count(*) AS cnt FROM staged_flights GROUP BY CANCELLED"

COMPLETENESS_REPORT = """
WITH n AS (SELECT count(*) AS rows_,
                  count(*) FILTER (WHERE TRANSACTIONID IS NULL) AS m_id,
                  count(*) FILTER (WHERE FLIGHTDATE IS NULL) AS m_date,
                  count(*) FILTER (WHERE AIRLINECODE IS NULL OR AIRLINECODE = '') AS m_airline,
                  count(*) FILTER (WHERE DISTANCE IS NULL OR DISTANCE = '') AS m_distance,
                  count(*) FILTER (WHERE DEPDELAY IS NULL) AS m_delay
           FROM staged_flights),
     r AS (SELECT 'TRANSACTIONID' AS COLUMN_NAME, m_id AS MISSING, 0.0 AS LIMIT_PCT, rows_ FROM n
           UNION ALL SELECT 'FLIGHTDATE', m_date, 1.0, rows_ FROM n
           UNION ALL SELECT 'AIRLINECODE', m_airline, 0.0, rows_ FROM n
           UNION ALL SELECT 'DISTANCE', m_distance, 5.0, rows_ FROM n
           UNION ALL SELECT 'DEPDELAY', m_delay, 10.0, rows_ FROM n)
SELECT COLUMN_NAME, MISSING, pct AS MISSING_PCT, LIMIT_PCT,
       CASE WHEN LIMIT_PCT = 0 THEN pct = 0 ELSE pct < LIMIT_PCT END AS PASSED
FROM (SELECT *, CASE WHEN rows_ > 0 THEN MISSING * 100.0 / rows_ ELSE 0.0 END AS pct FROM r)
"""

VALIDITY_REPORT = f"""
WITH n AS (SELECT count(*) AS rows_,
  count(*) FILTER (WHERE FLIGHTDATE IS NOT NULL AND (NOT {_VALID_DAY} OR {_DAY} < DATE '2018-01-01' OR {_DAY} > DATE '2020-12-31')) AS v_date,
  count(*) FILTER (WHERE DEPTIME IS NOT NULL AND NOT {_valid_clock('DEPTIME')}) AS v_dep,
  count(*) FILTER (WHERE ARRTIME IS NOT NULL AND NOT {_valid_clock('ARRTIME')}) AS v_arr,
  count(*) FILTER (WHERE DISTANCE IS NOT NULL AND DISTANCE <> '' AND ({_MILES} IS NULL OR {_MILES} < 0 OR {_MILES} > 5000)) AS v_dist,
  count(*) FILTER (WHERE DEPDELAY < -60 OR DEPDELAY > 500) AS v_depd,
  count(*) FILTER (WHERE ARRDELAY < -60 OR ARRDELAY > 500) AS v_arrd,
  count(*) FILTER (WHERE CANCELLED IS NULL) AS v_canc
  FROM staged_flights),
 r AS (SELECT 'flight_date' AS RULE, v_date AS VIOLATIONS, rows_ FROM n UNION ALL SELECT 'dep_time', v_dep, rows_ FROM n
       UNION ALL SELECT 'arr_time', v_arr, rows_ FROM n UNION ALL SELECT 'distance', v_dist, rows_ FROM n
       UNION ALL SELECT 'dep_delay', v_depd, rows_ FROM n UNION ALL SELECT 'arr_delay', v_arrd, rows_ FROM n
       UNION ALL SELECT 'cancelled', v_canc, rows_ FROM n)
SELECT RULE, VIOLATIONS, CASE WHEN rows_ > 0 THEN VIOLATIONS * 100.0 / rows_ ELSE 0.0 END AS VIOLATION_PCT FROM r
"""

_GATE_COUNTS = f"""
SELECT count(*) AS rows_,
  count(*) FILTER (WHERE FLIGHTDATE IS NULL) AS m_FLIGHTDATE,
  count(*) FILTER (WHERE FLIGHTDATE IS NOT NULL AND NOT {_VALID_DAY}) AS i_FLIGHTDATE,
  count(*) FILTER (WHERE {_VALID_DAY} AND ({_DAY} < DATE '2018-01-01' OR {_DAY} > DATE '2020-12-31')) AS o_FLIGHTDATE,
  count(*) FILTER (WHERE AIRLINECODE IS NULL OR AIRLINECODE = '') AS m_AIRLINECODE, 0 AS i_AIRLINECODE, 0 AS o_AIRLINECODE,
  count(*) FILTER (WHERE DEPTIME IS NULL) AS m_DEPTIME,
  count(*) FILTER (WHERE DEPTIME IS NOT NULL AND NOT {_valid_clock('DEPTIME')}) AS i_DEPTIME, 0 AS o_DEPTIME,
  count(*) FILTER (WHERE ARRTIME IS NULL) AS m_ARRTIME,
  count(*) FILTER (WHERE ARRTIME IS NOT NULL AND NOT {_valid_clock('ARRTIME')}) AS i_ARRTIME, 0 AS o_ARRTIME,
  count(*) FILTER (WHERE DEPDELAY IS NULL) AS m_DEPDELAY, 0 AS i_DEPDELAY,
  count(*) FILTER (WHERE DEPDELAY < -60 OR DEPDELAY > 500) AS o_DEPDELAY,
  count(*) FILTER (WHERE ARRDELAY IS NULL) AS m_ARRDELAY, 0 AS i_ARRDELAY,
  count(*) FILTER (WHERE ARRDELAY < -60 OR ARRDELAY > 500) AS o_ARRDELAY,
  count(*) FILTER (WHERE DISTANCE IS NULL OR DISTANCE = '') AS m_DISTANCE,
  count(*) FILTER (WHERE DISTANCE <> '' AND {_MILES} IS NULL) AS i_DISTANCE,
  count(*) FILTER (WHERE DISTANCE <> '' AND ({_MILES} < 0 OR {_MILES} > 5000)) AS o_DISTANCE
FROM staged_flights
"""
_GATE_LIMITS = {"FLIGHTDATE": 1.0, "AIRLINECODE": 0.0, "DISTANCE": 5.0, "DEPDELAY": 10.0, "DEPTIME": 5.0, "ARRTIME": 5.0, "ARRDELAY": 5.0}


def _gate_row(c: str) -> str:
    def pct(x: str) -> str:
        return f"CASE WHEN rows_ > 0 THEN {x}_{c} * 100.0 / rows_ ELSE 0.0 END"

    limit = _GATE_LIMITS[c]
    missing_ok = f"({pct('m')}) = 0" if limit == 0 else f"({pct('m')}) < {limit}"
    return (
        f"SELECT '{c}' AS COLUMN_NAME, {pct('m')} AS MISSING_PCT, {pct('i')} AS INVALID_PCT, {pct('o')} AS OUTLIER_PCT, "
        f"({missing_ok} AND ({pct('i')}) < 2 AND ({pct('o')}) < 1) AS PASSED FROM g"
    )


QUALITY_GATE = f"WITH g AS ({_GATE_COUNTS}) " + " UNION ALL ".join(_gate_row(c) for c in _GATE_LIMITS)

_AIRLINE_CLEAN = AIRLINE_NAME_SQL.format(c="AIRLINENAME")
_ORIG_CLEAN = AIRPORT_NAME_SQL.format(c="ORIGAIRPORTNAME")
_DEST_CLEAN = AIRPORT_NAME_SQL.format(c="DESTAIRPORTNAME")
CLEANSING_IMPACT = f"""
SELECT 'airline_name' AS RULE, count(*) FILTER (WHERE {_AIRLINE_CLEAN} IS NOT NULL AND {_AIRLINE_CLEAN} <> AIRLINENAME) AS CHANGED,
       count(*) FILTER (WHERE AIRLINENAME IS NOT NULL AND {_AIRLINE_CLEAN} IS NULL) AS LOST FROM staged_flights
UNION ALL SELECT 'origin_airport_name', count(*) FILTER (WHERE {_ORIG_CLEAN} IS NOT NULL AND {_ORIG_CLEAN} <> ORIGAIRPORTNAME),
       count(*) FILTER (WHERE ORIGAIRPORTNAME IS NOT NULL AND {_ORIG_CLEAN} IS NULL) FROM staged_flights
UNION ALL SELECT 'dest_airport_name', count(*) FILTER (WHERE {_DEST_CLEAN} IS NOT NULL AND {_DEST_CLEAN} <> DESTAIRPORTNAME),
       count(*) FILTER (WHERE DESTAIRPORTNAME IS NOT NULL AND {_DEST_CLEAN} IS NULL) FROM staged_flights
UNION ALL SELECT 'flight_date', NULL, count(*) FILTER (WHERE FLIGHTDATE IS NOT NULL AND NOT {_VALID_DAY}) FROM staged_flights
UNION ALL SELECT 'dep_time', NULL, count(*) FILTER (WHERE DEPTIME IS NOT NULL AND NOT {_valid_clock('DEPTIME')}) FROM staged_flights
UNION ALL SELECT 'arr_time', NULL, count(*) FILTER (WHERE ARRTIME IS NOT NULL AND NOT {_valid_clock('ARRTIME')}) FROM staged_flights
UNION ALL SELECT 'distance', NULL, count(*) FILTER (WHERE DISTANCE IS NOT NULL
       AND TRY_CAST(regexp_replace(DISTANCE, '[^0-9.]', '', 'g') AS DECIMAL(10,2)) IS NULL) FROM staged_flights
"""

# -- slowly changing dimensions ---------------------------------------------------------
_AIRLINE_FEED = f"""
SELECT DISTINCT CHANGE_ID, upper(trim(AIRLINECODE)) AS AIRLINE, {AIRLINE_NAME_SQL.format(c='AIRLINENAME')} AS AIRLINENAME,
       {AIRLINE_NOTES_SQL.format(c='AIRLINENAME')} AS NOTES, CHANGED_AT FROM airline_changes
"""
_AIRPORT_FEED = f"""
SELECT DISTINCT CHANGE_ID, upper(trim(AIRPORTCODE)) AS AIRPORT, {AIRPORT_NAME_SQL.format(c='AIRPORTNAME')} AS AIRPORTNAME,
       CITYNAME AS CITY, STATENAME AS STATE, CHANGED_AT FROM airport_changes
"""


def _latest(feed: str, key: str, attrs: str) -> str:
    return (
        f"SELECT {key}, {attrs} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY CHANGED_AT DESC, CHANGE_ID DESC) AS rn "
        f"FROM ({feed})) WHERE rn = 1"
    )


UPSERT_AIRLINE_DIM = (
    f"WITH d AS ({DIM_AIRLINE}), l AS ({_latest(_AIRLINE_FEED, 'AIRLINE', 'AIRLINENAME, NOTES')}) "
    "SELECT * FROM d WHERE AIRLINE NOT IN (SELECT AIRLINE FROM l) UNION ALL SELECT AIRLINE, AIRLINENAME, NOTES FROM l"
)
UPSERT_AIRPORT_DIM = (
    f"WITH d AS ({DIM_AIRPORT}), l AS ({_latest(_AIRPORT_FEED, 'AIRPORT', 'AIRPORTNAME, CITY, STATE')}) "
    "SELECT * FROM d WHERE AIRPORT NOT IN (SELECT AIRPORT FROM l) UNION ALL SELECT AIRPORT, AIRPORTNAME, CITY, STATE FROM l"
)


def _history(feed: str, key: str, attrs: list[str]) -> str:
    cols = ", ".join(attrs)
    differs = " OR ".join(f"{a} IS DISTINCT FROM prev_{a}" for a in attrs)
    prevs = ", ".join(f"lag({a}) OVER (PARTITION BY {key} ORDER BY CHANGED_AT) AS prev_{a}" for a in attrs)
    return (
        f"WITH last_at_instant AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, CHANGED_AT ORDER BY CHANGE_ID DESC) AS rn "
        f"FROM ({feed})) WHERE rn = 1), "
        f"marked AS (SELECT *, {prevs}, row_number() OVER (PARTITION BY {key} ORDER BY CHANGED_AT) AS n FROM last_at_instant), "
        f"starts AS (SELECT {key}, {cols}, CHANGED_AT FROM marked WHERE n = 1 OR {differs}) "
        f"SELECT {key}, {cols}, CHANGED_AT AS VALID_FROM, lead(CHANGED_AT) OVER (PARTITION BY {key} ORDER BY CHANGED_AT) AS VALID_TO, "
        f"lead(CHANGED_AT) OVER (PARTITION BY {key} ORDER BY CHANGED_AT) IS NULL AS IS_CURRENT FROM starts"
    )


AIRLINE_HISTORY_SCD2 = _history(_AIRLINE_FEED, "AIRLINE", ["AIRLINENAME", "NOTES"])
AIRPORT_HISTORY_SCD2 = _history(_AIRPORT_FEED, "AIRPORT", ["AIRPORTNAME", "CITY", "STATE"])

DIMENSION_CHANGES = f"""
WITH o AS ({DIM_AIRLINE}), n AS ({UPSERT_AIRLINE_DIM}),
     only_old AS (SELECT * FROM o EXCEPT SELECT * FROM n),
     only_new AS (SELECT * FROM n EXCEPT SELECT * FROM o)
SELECT *, 'old' AS SIDE, CASE WHEN AIRLINE IN (SELECT AIRLINE FROM n) THEN 'changed' ELSE 'removed' END AS CODE_STATUS FROM only_old
UNION ALL
SELECT *, 'new' AS SIDE, CASE WHEN AIRLINE IN (SELECT AIRLINE FROM o) THEN 'changed' ELSE 'added' END AS CODE_STATUS FROM only_new
"""

FLIGHTS_WITH_AIRLINE_AS_OF = over_star(
    f", h AS ({AIRLINE_HISTORY_SCD2}) "
    "SELECT f.TRANSACTIONID, f.FLIGHTDATE, f.AIRLINE, h.AIRLINENAME AS AIRLINENAME_AT_FLIGHT, h.NOTES AS NOTES_AT_FLIGHT "
    "FROM fact f LEFT JOIN h ON f.AIRLINE = h.AIRLINE "
    "AND h.VALID_FROM <= timezone('UTC', CAST(f.FLIGHTDATE AS TIMESTAMP)) "
    "AND (h.VALID_TO IS NULL OR timezone('UTC', CAST(f.FLIGHTDATE AS TIMESTAMP)) < h.VALID_TO)"
)

DISTINCT_FLIGHT_DATES = "SELECT DISTINCT FLIGHTDATE FROM staged_flights ORDER BY FLIGHTDATE NULLS LAST LIMIT 100"
DISTINCT_CLOCK_TUPLES = (
    "SELECT DISTINCT CRSDEPTIME, DEPTIME, CRSARRTIME, ARRTIME FROM staged_flights "
    "ORDER BY CRSDEPTIME NULLS LAST, DEPTIME NULLS LAST, CRSARRTIME NULLS LAST, ARRTIME NULLS LAST LIMIT 100"
)
DIMENSION_KEY_CONFLICTS = f"""
WITH rows_ AS (SELECT 'airline' AS DIMENSION, AIRLINE AS CODE, AIRLINENAME AS NAME, CAST(NULL AS VARCHAR) AS CITY, CAST(NULL AS VARCHAR) AS STATE
               FROM ({DIM_AIRLINE})
               UNION ALL SELECT 'airport', AIRPORT, AIRPORTNAME, CITY, STATE FROM ({DIM_AIRPORT})),
     c AS (SELECT DIMENSION, CODE, count(*) AS ROWS_FOR_CODE FROM rows_ GROUP BY DIMENSION, CODE HAVING count(*) > 1)
SELECT r.DIMENSION, r.CODE, r.NAME, r.CITY, r.STATE, c.ROWS_FOR_CODE FROM rows_ r JOIN c USING (DIMENSION, CODE)
"""

WEEKLY_DIMENSION_REFRESH = (
    f"WITH fact AS ({FACT_FLIGHTS}), dim_airline AS ({UPSERT_AIRLINE_DIM}), dim_airport AS ({UPSERT_AIRPORT_DIM}), dim_date AS ({DIM_DATE}) {FLIGHTS_VIEW}"
)

ENFORCE_FLIGHT_KEY = """
SELECT *, CASE WHEN TRANSACTIONID IS NULL THEN 'missing' WHEN count(*) OVER (PARTITION BY TRANSACTIONID) > 1 THEN 'shared' ELSE 'unique' END AS KEY_STATUS
FROM (SELECT DISTINCT * FROM staged_flights)
"""


def _gated(load: str) -> str:
    rows = over_star(f"""
    , gate AS ({QUALITY_GATE}),
    repeated AS (SELECT AIRLINE FROM dim_airline GROUP BY 1 HAVING count(*) > 1 UNION ALL SELECT AIRPORT FROM dim_airport GROUP BY 1 HAVING count(*) > 1),
    verdict AS (SELECT (SELECT bool_and(PASSED) FROM gate) AND NOT EXISTS (FROM repeated) AS published)
    SELECT 'this load' AS LOAD, gate.*, published AS PUBLISHED, CASE WHEN published THEN (SELECT count(*) FROM v) END AS VIEW_ROWS FROM gate, verdict
    """)
    return f"SELECT * FROM ({rows.replace('staged_flights', load).replace('this load', load)})"


GATED_PUBLISH = f"{_gated('staged_flights')} UNION ALL {_gated('restated_flights')}"


def _valid_then(version: str) -> str:
    day = "timezone('UTC', CAST(f.FLIGHTDATE AS TIMESTAMP))"
    return f"{version}.VALID_FROM <= {day} AND ({version}.VALID_TO IS NULL OR {day} < {version}.VALID_TO)"


HISTORICAL_FLIGHTS_VIEW = f"WITH fact AS ({FACT_FLIGHTS}), dim_airline AS ({AIRLINE_HISTORY_SCD2}), dim_airport AS ({AIRPORT_HISTORY_SCD2}), dim_date AS ({DIM_DATE}) {FLIGHTS_VIEW}" + (
    f" WHERE {_valid_then('a')} AND {_valid_then('o')} AND {_valid_then('d')}"
)


def _describe(position: int, name: str, kind: str) -> str:
    v = f"nullif({name}, '')" if kind == "string" else name
    return (
        f"SELECT '{name}' AS COLUMN_NAME, {position} AS POSITION, count(*) - count({v}) AS MISSING, count(DISTINCT {v}) AS DISTINCT_VALUES, "
        f"CAST(min({v}) AS VARCHAR) AS MIN_VALUE, CAST(max({v}) AS VARCHAR) AS MAX_VALUE, "
        f"(SELECT CAST({v} AS VARCHAR) FROM staged_flights WHERE {v} IS NOT NULL GROUP BY {v} ORDER BY count(*) DESC, {v} LIMIT 1) AS TOP_VALUE, "
        f"coalesce((SELECT count(*) FROM staged_flights WHERE {v} IS NOT NULL GROUP BY {v} ORDER BY count(*) DESC LIMIT 1), 0) AS TOP_COUNT FROM staged_flights"
    )


STAGING_DATA_DICTIONARY = " UNION ALL ".join(_describe(i, name, kind) for i, (name, kind, _) in enumerate(STAGING_COLUMNS, start=1))
