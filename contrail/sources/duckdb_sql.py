"""Expected-result SQL (DuckDB dialect) for the landed-file reports, the tolerant loader
and the load and refresh histories, over the raw tables registered under their
own names.  The tests run each constant beside its job and compare the rows.
"""

from __future__ import annotations

from contrail.plans.duckdb_sql import STAR, _date
from contrail.schemas import STAGING_COLUMNS

_TRUE = "('true', 't', 'yes', 'on', '1')"
_FALSE = "('false', 'f', 'no', 'off', '0')"
_FIELD = '\\|("(?:[^"]|"")*"|[^|]*)'
_UNQUOTE = (
    "CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"
)
_FIELDS = f"list_transform(regexp_extract_all('|' || t, '{_FIELD}', 1), lambda x: nullif({_UNQUOTE}, ''))"


def _check(i: int, kind: str, digits: int | None) -> str:
    v = f"fs[{i}]"
    if kind in ("bigint", "int"):
        return f"({v} IS NULL OR regexp_full_match({v}, '-?[0-9]{{1,{digits}}}'))"
    if kind == "boolean":
        return f"({v} IS NULL OR lower({v}) IN {_TRUE} OR lower({v}) IN {_FALSE})"
    return "TRUE"


def _value(i: int, name: str, kind: str) -> str:
    v = f"fs[{i}]"
    if kind == "bigint":
        return f"CAST({v} AS BIGINT) AS {name}"
    if kind == "int":
        return f"CAST({v} AS INTEGER) AS {name}"
    if kind == "boolean":
        return f"CASE WHEN lower({v}) IN {_TRUE} THEN TRUE WHEN lower({v}) IN {_FALSE} THEN FALSE END AS {name}"
    return f"{v} AS {name}"


_ALL_VALID = " AND ".join(_check(i, kind, digits) for i, (_, kind, digits) in enumerate(STAGING_COLUMNS, start=1))
_TYPED = ", ".join(_value(i, name, kind) for i, (name, kind, _) in enumerate(STAGING_COLUMNS, start=1))

PARSED_LINES = f"""
SELECT *, CASE WHEN t = '' THEN 'blank' WHEN len(fs) <> 31 THEN 'field_count' WHEN NOT ({_ALL_VALID}) THEN 'bad_value' END AS REASON
FROM (SELECT *, {_FIELDS} AS fs FROM (SELECT FILE_NAME, LINE_NO, LANDED_AT, LINE, regexp_replace(LINE, '\\r$', '') AS t
                                      FROM landed_lines WHERE LINE_NO > 1))
"""

LOAD_FLIGHT_FILES = f"SELECT {_TYPED} FROM ({PARSED_LINES}) WHERE REASON IS NULL"
INCREMENTAL_FLIGHT_LOAD = LOAD_FLIGHT_FILES
REJECTED_LINES = f"SELECT FILE_NAME, LINE_NO, LINE, REASON FROM ({PARSED_LINES}) WHERE REASON IS NOT NULL"

LANDED_FILE_LIST = """
SELECT FILE_NAME, count(*) AS LINE_COUNT, CAST(sum(octet_length(encode(LINE)) + 1) AS BIGINT) AS BYTES, min(LANDED_AT) AS LANDED_AT
FROM landed_lines GROUP BY FILE_NAME
"""

COUNT_SOURCE_ROWS = "SELECT FILE_NAME, count(*) FILTER (WHERE LINE_NO > 1) AS RECORDS FROM landed_lines GROUP BY FILE_NAME"

PREVIEW_LANDED_FILE = (
    "WITH first_file AS (SELECT FILE_NAME FROM landed_lines GROUP BY FILE_NAME ORDER BY min(LANDED_AT), FILE_NAME LIMIT 1), "
    f"p AS (SELECT FILE_NAME, LINE_NO, {_FIELDS} AS fs FROM (SELECT *, regexp_replace(LINE, '\\r$', '') AS t FROM landed_lines) "
    "WHERE FILE_NAME IN (SELECT FILE_NAME FROM first_file) AND LINE_NO BETWEEN 2 AND 12) "
    "SELECT FILE_NAME, LINE_NO, " + ", ".join(f"fs[{i}] AS C{i}" for i in range(1, 32)) + " FROM p"
)


def _infer_position(i: int) -> str:
    v = f"fs[{i}]"
    return (
        f"SELECT {i} AS POSITION, (SELECT min(upper(fs[{i}])) FROM h) AS COLUMN_NAME, "
        f"CASE WHEN count({v}) = 0 THEN 'TEXT' "
        f"WHEN count({v}) = count(*) FILTER (WHERE regexp_full_match({v}, '-?[0-9]+')) "
        f"THEN 'NUMBER(' || CAST(max(length(ltrim({v}, '-'))) AS VARCHAR) || ',0)' "
        f"WHEN count({v}) = count(*) FILTER (WHERE lower({v}) IN {_TRUE} OR lower({v}) IN {_FALSE}) THEN 'BOOLEAN' "
        f"ELSE 'TEXT' END AS TYPE, CAST(max(length({v})) AS INTEGER) AS MAX_LENGTH FROM d"
    )


INFER_LANDED_SCHEMA = (
    f"WITH s AS (SELECT LINE_NO, {_FIELDS} AS fs FROM (SELECT *, regexp_replace(LINE, '\\r$', '') AS t FROM landed_lines)), "
    "h AS (SELECT fs FROM s WHERE LINE_NO = 1), d AS (SELECT fs FROM s WHERE LINE_NO > 1 AND len(fs) = 31) "
    + " UNION ALL ".join(_infer_position(i) for i in range(1, 32))
)

LOAD_HISTORY = """
SELECT DISTINCT LOAD_ID, FILE_NAME, LAST_LOAD_TIME, ROW_PARSED, ROW_COUNT, ERROR_COUNT, FIRST_ERROR, STATUS FROM load_log
WHERE upper(TABLE_NAME) = 'STG_FLIGHTS_RAW'
  AND LAST_LOAD_TIME BETWEEN (SELECT max(LAST_LOAD_TIME) FROM load_log) - INTERVAL 1 HOUR AND (SELECT max(LAST_LOAD_TIME) FROM load_log)
"""

REFRESH_HISTORY = """
SELECT l.SNAPSHOT_NAME, l.REFRESH_ID, l.STARTED_AT, l.FINISHED_AT, l.STATUS, l.ROW_COUNT, s.RUNS, s.FAILED_RUNS, s.LAST_SUCCESS_AT
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY SNAPSHOT_NAME ORDER BY STARTED_AT DESC, REFRESH_ID DESC) AS rn FROM refresh_log) WHERE rn = 1) l
JOIN (SELECT SNAPSHOT_NAME, count(*) AS RUNS, count(*) FILTER (WHERE STATUS = 'FAILED') AS FAILED_RUNS,
             max(FINISHED_AT) FILTER (WHERE STATUS = 'SUCCEEDED') AS LAST_SUCCESS_AT FROM refresh_log GROUP BY SNAPSHOT_NAME) s
USING (SNAPSHOT_NAME)
"""

MERGE_NEW_FLIGHTS = (
    f"WITH src AS ({LOAD_FLIGHT_FILES}) "
    "SELECT * FROM staged_flights UNION ALL "
    "SELECT * FROM src WHERE TRANSACTIONID IS NOT NULL AND TRANSACTIONID NOT IN (SELECT TRANSACTIONID FROM staged_flights WHERE TRANSACTIONID IS NOT NULL)"
)


def _star_over_combined() -> str:
    """The star CTEs with ``staged_flights`` replaced by staging plus the accepted landed lines."""
    return STAR.replace("FROM staged_flights", "FROM combined").replace("WITH fact AS", ", fact AS", 1)


BUILD_WAREHOUSE = (
    f"WITH combined AS (SELECT * FROM staged_flights UNION ALL {LOAD_FLIGHT_FILES}) "
    + _star_over_combined()
    + """
, counts AS (
  SELECT 1 AS o, 'file' AS STAGE, (SELECT count(*) FROM landed_lines WHERE LINE_NO > 1) AS ROW_COUNT
  UNION ALL SELECT 2, 'loaded', (SELECT count(*) FROM combined) - (SELECT count(*) FROM staged_flights)
  UNION ALL SELECT 3, 'staging', (SELECT count(*) FROM combined)
  UNION ALL SELECT 4, 'fact', (SELECT count(*) FROM fact)
  UNION ALL SELECT 5, 'view', (SELECT count(*) FROM v))
SELECT STAGE, CAST(ROW_COUNT AS BIGINT) AS ROW_COUNT, CAST(ROW_COUNT - lag(ROW_COUNT) OVER (ORDER BY o) AS BIGINT) AS DIFF_FROM_PREVIOUS FROM counts
"""
)

QUALITY_SCORECARD = (
    STAR
    + f""", parsed AS ({PARSED_LINES}),
s AS (SELECT count(*) AS rows_,
        count(*) FILTER (WHERE TRANSACTIONID IS NOT NULL AND FLIGHTDATE IS NOT NULL AND AIRLINECODE IS NOT NULL AND DEPDELAY IS NOT NULL
                          AND DISTANCE IS NOT NULL AND DISTANCE <> '') AS complete_,
        count(*) FILTER (WHERE FLIGHTDATE BETWEEN 10000000 AND 99999999 AND try_strptime(CAST(FLIGHTDATE AS VARCHAR), '%Y%m%d') IS NOT NULL) AS dates_,
        count(DEPTIME) + count(ARRTIME) AS times_,
        count(*) FILTER (WHERE DEPTIME BETWEEN 0 AND 2359 AND DEPTIME % 100 < 60)
          + count(*) FILTER (WHERE ARRTIME BETWEEN 0 AND 2359 AND ARRTIME % 100 < 60) AS valid_times_
      FROM staged_flights),
r AS (
  SELECT 'loaded' AS METRIC, (SELECT count(*) FILTER (WHERE REASON IS NULL) FROM parsed) AS n, (SELECT count(*) FROM parsed) AS d, 95.0 AS TARGET_PCT
  UNION ALL SELECT 'complete', complete_, rows_, 90.0 FROM s
  UNION ALL SELECT 'dates', dates_, rows_, 98.0 FROM s
  UNION ALL SELECT 'times', valid_times_, times_, 95.0 FROM s
  UNION ALL SELECT 'airlines', (SELECT count(*) FROM fact WHERE AIRLINE IN (SELECT AIRLINE FROM dim_airline)), (SELECT count(*) FROM fact), 100.0
  UNION ALL SELECT 'airports', (SELECT count(*) FROM fact WHERE ORIGAIRPORT IN (SELECT AIRPORT FROM dim_airport)
                                 AND DESTAIRPORT IN (SELECT AIRPORT FROM dim_airport)), (SELECT count(*) FROM fact), 100.0)
SELECT METRIC, v AS VALUE_PCT, TARGET_PCT, CASE WHEN TARGET_PCT = 100 THEN v = 100 ELSE v > TARGET_PCT END AS PASSED
FROM (SELECT *, CASE WHEN d > 0 THEN n * 100.0 / d ELSE 100.0 END AS v FROM r)
"""
)

DAILY_WAREHOUSE_RUNS = f"""
WITH files AS (SELECT FILE_NAME, CAST(timezone('UTC', min(LANDED_AT)) AS DATE) AS RUN_DATE FROM landed_lines GROUP BY FILE_NAME),
     parsed AS (SELECT RUN_DATE, REASON, {_TYPED} FROM ({PARSED_LINES}) JOIN files USING (FILE_NAME)),
     fresh AS (SELECT * FROM parsed WHERE REASON IS NULL AND TRANSACTIONID IS NOT NULL
               AND TRANSACTIONID NOT IN (SELECT TRANSACTIONID FROM staged_flights WHERE TRANSACTIONID IS NOT NULL)),
     inserted AS (SELECT * FROM fresh QUALIFY RUN_DATE = min(RUN_DATE) OVER (PARTITION BY TRANSACTIONID)),
     runs AS (SELECT RUN_DATE, count(*) AS FILES FROM files GROUP BY RUN_DATE),
     p AS (SELECT RUN_DATE, count(*) AS n, count(REASON) AS bad FROM parsed GROUP BY RUN_DATE),
     i AS (SELECT RUN_DATE, count(*) AS n, count(DISTINCT {_date('FLIGHTDATE')}) AS days FROM inserted GROUP BY RUN_DATE),
     joined AS (SELECT RUN_DATE, FILES, coalesce(p.n, 0) AS ROW_PARSED, coalesce(p.n - p.bad, 0) AS ROW_COUNT, coalesce(p.bad, 0) AS ERROR_COUNT,
                       coalesce(i.n, 0) AS INSERTED, coalesce(i.days, 0) AS DAYS_CHANGED
                FROM runs LEFT JOIN p USING (RUN_DATE) LEFT JOIN i USING (RUN_DATE))
SELECT *, CAST((SELECT count(*) FROM staged_flights) + sum(INSERTED) OVER (ORDER BY RUN_DATE) AS BIGINT) AS STAGING_ROWS,
       CAST((SELECT count(TRANSACTIONID) FROM staged_flights) + sum(INSERTED) OVER (ORDER BY RUN_DATE) AS BIGINT) AS FACT_ROWS
FROM joined
"""
