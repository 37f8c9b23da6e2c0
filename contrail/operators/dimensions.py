"""Dimension builders: airline, airport and a gap-free calendar.

Each builder first reduces the staging rows to their distinct raw attribute
tuples (a partial aggregate before the shuffle, so a hot code never gathers its
rows in one task), then applies the cleansing rules to that small result and
deduplicates once more.  The dimensions are therefore tiny next to staging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.cleanse import (
    clean_airline_name,
    clean_airport_name,
    extract_notes,
    parse_yyyymmdd,
)


def build_dim_airline(stg: DataFrame, code: str = "AIRLINECODE", name: str = "AIRLINENAME") -> DataFrame:
    """One row per distinct (``AIRLINE``, cleaned ``AIRLINENAME``, ``NOTES``).

    Only rows with both a code and a raw name count.  ``DISTINCT`` does not make
    the code unique: a code with two spellings gives two rows.
    """
    raw = stg.where(F.col(code).isNotNull() & F.col(name).isNotNull()).select(code, name).distinct()
    return raw.select(
        F.col(code).alias("AIRLINE"),
        clean_airline_name(name).alias("AIRLINENAME"),
        extract_notes(name).alias("NOTES"),
    ).distinct()


def _airport_tuples(stg: DataFrame, code: str, name: str, city: str, state: str) -> DataFrame:
    raw = stg.where(F.col(code).isNotNull()).select(code, name, city, state).distinct()
    return raw.select(
        F.col(code).alias("AIRPORT"),
        clean_airport_name(name).alias("AIRPORTNAME"),
        F.col(city).alias("CITY"),
        F.col(state).alias("STATE"),
    ).distinct()


def build_dim_airport(stg: DataFrame) -> DataFrame:
    """Origin airports, then destination airports whose code is not an origin code.

    ``STATE`` is the full state name.  Origin attributes win: destination tuples
    for a code already present are ignored (an insert-only merge).
    """
    origins = _airport_tuples(stg, "ORIGINAIRPORTCODE", "ORIGAIRPORTNAME", "ORIGINCITYNAME", "ORIGINSTATENAME")
    dests = _airport_tuples(stg, "DESTAIRPORTCODE", "DESTAIRPORTNAME", "DESTCITYNAME", "DESTSTATENAME")
    return merge_airports(origins, dests)


def merge_airports(origins: DataFrame, dests: DataFrame) -> DataFrame:
    """Origin tuples plus the destination tuples whose code no origin has."""
    fresh = dests.join(origins.select("AIRPORT").distinct(), "AIRPORT", "left_anti")
    return origins.unionByName(fresh)


# Kinds of raw attribute tuples collected by :func:`dimension_sources`.
AIRLINE_SOURCE, ORIGIN_SOURCE, DEST_SOURCE, DATE_SOURCE = 0, 1, 2, 3


def dimension_sources(stg: DataFrame) -> DataFrame:
    """Every distinct raw tuple that feeds a dimension, from a single scan of staging.

    Each staged row contributes its airline (code, name), origin and
    destination (code, name, city, state name) and flight date; the distinct
    aggregate collapses them on each task before the shuffle, so the result is
    the small vocabulary the dimensions are built from, whatever the size of
    staging.
    """
    none_s = F.lit(None).cast("string")
    none_i = F.lit(None).cast("int")

    def kind(k: int, code, name, city, state, day) -> Column:
        return F.struct(
            F.lit(k).alias("KIND"), code.alias("CODE"), name.alias("NAME"), city.alias("CITY"), state.alias("STATE"), day.alias("DAY")
        )

    c = F.col
    tuples = F.array(
        kind(AIRLINE_SOURCE, c("AIRLINECODE"), c("AIRLINENAME"), none_s, none_s, none_i),
        kind(ORIGIN_SOURCE, c("ORIGINAIRPORTCODE"), c("ORIGAIRPORTNAME"), c("ORIGINCITYNAME"), c("ORIGINSTATENAME"), none_i),
        kind(DEST_SOURCE, c("DESTAIRPORTCODE"), c("DESTAIRPORTNAME"), c("DESTCITYNAME"), c("DESTSTATENAME"), none_i),
        kind(DATE_SOURCE, none_s, none_s, none_s, none_s, c("FLIGHTDATE")),
    )
    return stg.select(F.inline(tuples)).distinct()


def dims_from_sources(sources: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The airline, airport and calendar dimensions from :func:`dimension_sources`."""

    def of(k: int) -> DataFrame:
        return sources.where(F.col("KIND") == k)

    airline = build_dim_airline(of(AIRLINE_SOURCE), code="CODE", name="NAME")
    origins = _airport_tuples(of(ORIGIN_SOURCE), "CODE", "NAME", "CITY", "STATE")
    dests = _airport_tuples(of(DEST_SOURCE), "CODE", "NAME", "CITY", "STATE")
    calendar = build_dim_date(of(DATE_SOURCE), col="DAY")
    return airline, merge_airports(origins, dests), calendar


def date_spine(df: DataFrame, col: str | Column, name: str = "DATE") -> DataFrame:
    """Every day from the smallest to the largest non-NULL date of ``col``, both included.

    No cap on the number of days; no rows when there is no date.  The bounds
    are one partial aggregate; the days are generated from that single row.
    """
    c = F.col(col) if isinstance(col, str) else col
    bounds = df.select(c.alias("_d")).agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def calendar_attributes(day: Column) -> list[Column]:
    """Year, quarter, month, full month name, day, weekday (0 = Sunday), full day
    name, ISO week and weekend flag of a date column."""
    weekday = F.dayofweek(day) - 1
    return [
        F.year(day).alias("YEAR"),
        F.quarter(day).alias("QUARTER"),
        F.month(day).alias("MONTH"),
        F.date_format(day, "MMMM").alias("MONTHNAME"),
        F.dayofmonth(day).alias("DAYOFMONTH"),
        weekday.alias("DAYOFWEEK"),
        F.date_format(day, "EEEE").alias("DAYNAME"),
        F.weekofyear(day).alias("WEEKOFYEAR"),
        F.when(weekday.isin(0, 6), F.lit(1)).otherwise(F.lit(0)).alias("ISWEEKEND"),
    ]


def build_dim_date(stg: DataFrame, col: str = "FLIGHTDATE", name_style: str = "full") -> DataFrame:
    """Gap-free calendar over the valid ``YYYYMMDD`` dates of staging.

    ``name_style='short'`` gives ``Jan`` and ``Sun`` instead of full names.
    """
    days = stg.select(col).distinct().select(parse_yyyymmdd(col).alias("_day"))
    spine = date_spine(days, "_day")
    attrs = calendar_attributes(F.col("DATE"))
    if name_style == "short":
        attrs[3] = F.date_format("DATE", "MMM").alias("MONTHNAME")
        attrs[6] = F.date_format("DATE", "EEE").alias("DAYNAME")
    return spine.select("DATE", *attrs)
