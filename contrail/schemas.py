"""Table layouts of the warehouse: staging, dimensions, fact and view.

Column names are upper case, as in the source files.  Clock times are stored as
zero-padded ``HH:mm:ss`` strings, which compare chronologically.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 staging columns in file order, with the most digits an integer column may hold.
STAGING_COLUMNS: list[tuple[str, str, int | None]] = [
    ("TRANSACTIONID", "bigint", 9),
    ("FLIGHTDATE", "int", 8),
    ("AIRLINECODE", "string", None),
    ("AIRLINENAME", "string", None),
    ("TAILNUM", "string", None),
    ("FLIGHTNUM", "int", 4),
    ("ORIGINAIRPORTCODE", "string", None),
    ("ORIGAIRPORTNAME", "string", None),
    ("ORIGINCITYNAME", "string", None),
    ("ORIGINSTATE", "string", None),
    ("ORIGINSTATENAME", "string", None),
    ("DESTAIRPORTCODE", "string", None),
    ("DESTAIRPORTNAME", "string", None),
    ("DESTCITYNAME", "string", None),
    ("DESTSTATE", "string", None),
    ("DESTSTATENAME", "string", None),
    ("CRSDEPTIME", "int", 4),
    ("DEPTIME", "int", 4),
    ("DEPDELAY", "int", 4),
    ("TAXIOUT", "int", 4),
    ("WHEELSOFF", "int", 4),
    ("WHEELSON", "int", 4),
    ("TAXIIN", "int", 4),
    ("CRSARRTIME", "int", 4),
    ("ARRTIME", "int", 4),
    ("ARRDELAY", "int", 4),
    ("CRSELAPSEDTIME", "int", 3),
    ("ACTUALELAPSEDTIME", "int", 3),
    ("CANCELLED", "boolean", None),
    ("DIVERTED", "boolean", None),
    ("DISTANCE", "string", None),
]

STAGING_NAMES = [name for name, _, _ in STAGING_COLUMNS]

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
}

STAGING_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind, _ in STAGING_COLUMNS]
)

FACT_COLUMNS: list[tuple[str, str]] = [
    ("TRANSACTIONID", "string"),
    ("FLIGHTDATE", "date"),
    ("AIRLINE", "string"),
    ("ORIGAIRPORT", "string"),
    ("DESTAIRPORT", "string"),
    ("DEPTIME", "string"),
    ("DEPDELAY", "decimal(10,2)"),
    ("ARRTIME", "string"),
    ("ARRDELAY", "decimal(10,2)"),
    ("CANCELLED", "int"),
    ("DISTANCE", "decimal(10,2)"),
    ("DISTANCEGROUP", "string"),
    ("DEPDELAYGT15", "int"),
    ("NEXTDAYARR", "int"),
]
FACT_NAMES = [name for name, _ in FACT_COLUMNS]

DIM_AIRLINE_COLUMNS = [("AIRLINE", "string"), ("AIRLINENAME", "string"), ("NOTES", "string")]
DIM_AIRPORT_COLUMNS = [
    ("AIRPORT", "string"),
    ("AIRPORTNAME", "string"),
    ("CITY", "string"),
    ("STATE", "string"),
]
DIM_DATE_COLUMNS = [
    ("DATE", "date"),
    ("YEAR", "int"),
    ("QUARTER", "int"),
    ("MONTH", "int"),
    ("MONTHNAME", "string"),
    ("DAYOFMONTH", "int"),
    ("DAYOFWEEK", "int"),
    ("DAYNAME", "string"),
    ("WEEKOFYEAR", "int"),
    ("ISWEEKEND", "int"),
]

VIEW_COLUMNS: list[tuple[str, str]] = [
    ("TRANSACTIONID", "string"),
    ("FLIGHTDATE", "date"),
    ("DEPTIME", "string"),
    ("ARRTIME", "string"),
    ("YEAR", "int"),
    ("QUARTER", "int"),
    ("MONTH", "int"),
    ("MONTHNAME", "string"),
    ("DAYOFMONTH", "int"),
    ("DAYOFWEEK", "int"),
    ("DAYNAME", "string"),
    ("WEEKOFYEAR", "int"),
    ("ISWEEKEND", "int"),
    ("AIRLINE", "string"),
    ("AIRLINENAME", "string"),
    ("ORIGAIRPORT", "string"),
    ("ORIGAIRPORTNAME", "string"),
    ("ORIGCITY", "string"),
    ("ORIGSTATE", "string"),
    ("DESTAIRPORT", "string"),
    ("DESTAIRPORTNAME", "string"),
    ("DESTCITY", "string"),
    ("DESTSTATE", "string"),
    ("DEPDELAY", "decimal(10,2)"),
    ("ARRDELAY", "decimal(10,2)"),
    ("CANCELLED", "int"),
    ("DISTANCE", "decimal(10,2)"),
    ("DISTANCEGROUP", "string"),
    ("DEPDELAYGT15", "int"),
    ("NEXTDAYARR", "int"),
]
VIEW_NAMES = [name for name, _ in VIEW_COLUMNS]

# Table names used when the warehouse is published to SQL users.
STAGING_TABLE = "STG_FLIGHTS_RAW"
FACT_TABLE = "FACT_FLIGHTS"
DIM_AIRLINE_TABLE = "DIM_AIRLINE"
DIM_AIRPORT_TABLE = "DIM_AIRPORT"
DIM_DATE_TABLE = "DIM_DATE"
VIEW_NAME = "VW_FLIGHTS"
HISTORICAL_VIEW_NAME = "VW_FLIGHTS_HISTORICAL"
AIRLINE_HISTORY_TABLE = "DIM_AIRLINE_HISTORY"
AIRPORT_HISTORY_TABLE = "DIM_AIRPORT_HISTORY"


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL string such as ``A string, B int`` for ``createDataFrame`` or ``from_csv``."""
    return ", ".join(f"{name} {kind}" for name, kind in columns)
