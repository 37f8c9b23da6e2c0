"""Column rules against worked examples and exhaustive small domains."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from contrail.functions import cleanse as C
from contrail.operators.dimensions import calendar_attributes

AIRLINE_NAMES = [
    (
        "America West Airlines Inc.: HP (Merged with US Airways 9/05.Stopped reporting 10/07.)",
        "America West Airlines Inc.",
        "Merged with US Airways 9/05.Stopped reporting 10/07.",
    ),
    ("US Airways Inc.: US", "US Airways Inc.", None),
    ("Comair Inc.: OH (1)", "Comair Inc.", "1"),
    ("ExpressJet Airlines Inc. (1): XE", "ExpressJet Airlines Inc.", "1"),
    ("ExpressJet Airlines Inc.: EV", "ExpressJet Airlines Inc.", None),
    ("AA - American Airlines", "AA - American Airlines", None),
    ("Blue (x) Air (y)", "BlueAir", "x"),
    ("Blue: air", "Blue: air", None),
    ("  Spaced Air: SP  ", "Spaced Air", None),
    ("Empty () Air: EA", "EmptyAir", ""),
]


@pytest.mark.parametrize("raw,name,notes", AIRLINE_NAMES)
def test_airline_name_and_notes(spark, raw, name, notes):
    row = spark.createDataFrame([(raw,)], "n string").select(
        C.clean_airline_name("n").alias("name"), C.extract_notes("n").alias("notes")
    ).first()
    assert (row.name, row.notes) == (name, notes)


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("AlbuquerqueNM: Albuquerque International Sunport", "Albuquerque International Sunport"),
        ("New YorkNY: John F Kennedy International", "John F Kennedy International"),
        ("TownXX: Field: North", "Field: North"),
        ("Plain Field", "Plain Field"),
        (None, None),
    ],
)
def test_airport_name(spark, raw, clean):
    assert spark.createDataFrame([(raw,)], "n string").select(C.clean_airport_name("n")).first()[0] == clean


@pytest.mark.parametrize(
    "raw,miles,band",
    [
        ("274 miles", "274.00", "201-300 miles"),
        ("0", "0.00", "0-100 miles"),
        ("100", "100.00", "0-100 miles"),
        ("100.4", "100.40", "0-100 miles"),
        ("100.495", "100.50", "0-100 miles"),
        ("100.5", "100.50", "101-200 miles"),
        ("101", "101.00", "101-200 miles"),
        ("1,234 miles", "1234.00", "1201-1300 miles"),
        ("3000", "3000.00", "2901-3000 miles"),
        ("3001", "3001.00", "3000+ miles"),
        ("-50 miles", "50.00", "0-100 miles"),
        ("123456789", None, "3000+ miles"),
        ("n/a", None, None),
        ("1.2.3", None, None),
        ("", None, None),
        (None, None, None),
        (" 274 Miles  ", "274.00", "201-300 miles"),
    ],
)
def test_distance(spark, raw, miles, band):
    row = spark.createDataFrame([(raw,)], "d string").select(
        C.parse_measure("d").alias("m"), C.distance_group("d").alias("b")
    ).first()
    assert (None if row.m is None else str(row.m)) == miles
    assert row.b == band


def _expected_band(text: str):
    try:
        n = Decimal(text).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if n <= 100:
        return "0-100 miles"
    if n > 3000:
        return "3000+ miles"
    upper = int(math.ceil(n / 100)) * 100
    return f"{upper - 99}-{upper} miles"


def test_distance_bands_exhaustive(spark):
    """Every whole mile 0..5000 and every half mile around the band edges."""
    texts = [str(m) for m in range(0, 5001)] + [f"{b}.{d}" for b in range(95, 3106, 100) for d in (4, 5, 49, 50, 51)]
    got = dict(spark.createDataFrame([(t,) for t in texts], "d string").select("d", C.distance_group("d")).collect())
    for t in texts:
        assert got[t] == _expected_band(t), t


def _expected_clock(v):
    if v is None or v < 0 or v > 2359 or v % 100 >= 60:
        return None
    return f"{v // 100:02d}:{v % 100:02d}:00"


def test_hhmm_exhaustive(spark):
    values = list(range(-999, 10000)) + [None]
    got = dict(spark.createDataFrame([(v,) for v in values], "v int").select("v", C.parse_hhmm("v")).collect())
    for v in values:
        assert got[v] == _expected_clock(v), v


@pytest.mark.parametrize(
    "value,expected",
    [(20020101, dt.date(2002, 1, 1)), (20020230, None), (None, None), (2018011, None), (20181301, None), (19180615, dt.date(1918, 6, 15)), (-20020101, None)],
)
def test_parse_yyyymmdd(spark, value, expected):
    assert spark.createDataFrame([(value,)], "v int").select(C.parse_yyyymmdd("v")).first()[0] == expected


def test_flags(spark):
    rows = spark.createDataFrame([(True, 16), (False, 15), (None, -10), (None, None)], "c boolean, d int").select(
        C.bool_to_flag("c"), C.threshold_flag("d")
    ).collect()
    assert [tuple(r) for r in rows] == [(1, 1), (0, 0), (0, 0), (0, 0)]


@pytest.mark.parametrize(
    "dep,arr,flag",
    [(2300, 200, 1), (830, 1145, 0), (900, 900, 0), (2300, 2400, 0), (None, 200, 0)],
)
def test_next_day_flag(spark, dep, arr, flag):
    df = spark.createDataFrame([(dep, arr)], "d int, a int")
    assert df.select(C.next_day_flag(C.parse_hhmm("d"), C.parse_hhmm("a"))).first()[0] == flag


@pytest.mark.parametrize(
    "day,weekday,weekend,week,names",
    [
        (dt.date(2002, 1, 1), 2, 0, 1, ("January", "Tuesday")),
        (dt.date(2002, 1, 5), 6, 1, 1, ("January", "Saturday")),
        (dt.date(2002, 1, 6), 0, 1, 1, ("January", "Sunday")),
        (dt.date(2002, 12, 30), 1, 0, 1, ("December", "Monday")),
    ],
)
def test_calendar_attributes(spark, day, weekday, weekend, week, names):
    row = spark.createDataFrame([(day,)], "d date").select(*calendar_attributes(F.col("d"))).first()
    assert (row.DAYOFWEEK, row.ISWEEKEND, row.WEEKOFYEAR) == (weekday, weekend, week)
    assert (row.MONTHNAME, row.DAYNAME) == names
    assert row.YEAR == day.year


def test_labels_null_when_a_part_is_null(spark):
    rows = spark.createDataFrame([("A", "B"), ("A", None)], "a string, b string").select(C.join_label("a", "b", " → ")).collect()
    assert [r[0] for r in rows] == ["A → B", None]


def test_parse_yyyymmdd_exhaustive(spark):
    """Every month 0..13 and day 0..32 of leap, common and edge years against Python's calendar."""
    values = [y * 10000 + m * 100 + d for y in (1000, 1900, 1918, 2000, 2019, 2020, 2081, 2100, 9999) for m in range(14) for d in range(33)]
    got = dict(spark.createDataFrame([(v,) for v in values], "v int").select("v", C.parse_yyyymmdd("v")).collect())
    for v in values:
        y, m, d = v // 10000, v // 100 % 100, v % 100
        try:
            expected = dt.date(y, m, d)
        except ValueError:
            expected = None
        assert got[v] == expected, v
