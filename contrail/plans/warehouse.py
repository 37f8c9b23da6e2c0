"""The star schema: fact table, wide view and derived fact columns.

The fact is a single projection of staging (one filter, no shuffle).  The view
joins it to the four dimensions; each dimension is broadcast only after its
row count has been checked against a bound, and otherwise joins by shuffle,
where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.cleanse import (
    bool_to_flag,
    clock_minutes,
    distance_group,
    next_day_flag,
    parse_hhmm,
    parse_measure,
    parse_yyyymmdd,
    threshold_flag,
    widen_decimal,
)
from contrail.operators.dimensions import calendar_attributes
from contrail.operators.scd import as_of_join, merged_by_time, utc_midnight
from contrail.schemas import VIEW_NAMES

# Largest dimension (in rows) joined by broadcast.
BROADCAST_DIMENSION_ROWS = 1_000_000
# An aircraft is at one airport on few days, so its movements there are merged by the quarter.
TURNAROUND_SPAN_SECONDS = 91 * 86_400


def build_fact_flights(stg: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``FACT_FLIGHTS``: one row per staged record with a non-NULL id, repeats kept.

    Dates and clock times are parsed (invalid gives NULL), delays widened to
    ``decimal(10,2)``, distance cleaned and banded, and the delay and red-eye
    flags derived.  ``keep`` names staging columns to add as they are.
    """
    dep = parse_hhmm("DEPTIME")
    arr = parse_hhmm("ARRTIME")
    return stg.where(F.col("TRANSACTIONID").isNotNull()).select(
        F.col("TRANSACTIONID").cast("string").alias("TRANSACTIONID"),
        parse_yyyymmdd("FLIGHTDATE").alias("FLIGHTDATE"),
        F.col("AIRLINECODE").alias("AIRLINE"),
        F.col("ORIGINAIRPORTCODE").alias("ORIGAIRPORT"),
        F.col("DESTAIRPORTCODE").alias("DESTAIRPORT"),
        dep.alias("DEPTIME"),
        widen_decimal("DEPDELAY").alias("DEPDELAY"),
        arr.alias("ARRTIME"),
        widen_decimal("ARRDELAY").alias("ARRDELAY"),
        bool_to_flag("CANCELLED").alias("CANCELLED"),
        parse_measure("DISTANCE").alias("DISTANCE"),
        distance_group("DISTANCE").alias("DISTANCEGROUP"),
        threshold_flag("DEPDELAY", 15).alias("DEPDELAYGT15"),
        next_day_flag(dep, arr).alias("NEXTDAYARR"),
        *keep,
    )


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_DIMENSION_ROWS, rows: int | None = None) -> DataFrame:
    """``dim`` with a broadcast hint when it holds at most ``max_rows`` rows.

    ``rows`` is the known row count (for instance observed while the dimension
    was written); without it the frame is counted, an action that on a stored
    dimension reads Parquet footers only.
    """
    known = dim.count() if rows is None else rows
    return F.broadcast(dim) if known <= max_rows else dim


def flights_view(
    fact: DataFrame,
    dim_airline: DataFrame,
    dim_airport: DataFrame,
    dim_date: DataFrame,
    max_broadcast_rows: int = BROADCAST_DIMENSION_ROWS,
    dimension_rows: tuple[int, int, int] | None = None,
) -> DataFrame:
    """``VW_FLIGHTS``: the 30-column wide table of facts and their dimensions.

    Four inner joins: facts with a NULL or unmatched key are dropped, and a key
    held by several dimension rows multiplies the fact.  The airport dimension
    plays both the origin and the destination role.  ``dimension_rows`` gives
    the known row counts of the airline, airport and calendar dimensions.
    """
    n_airline, n_airport, n_date = dimension_rows or (None, None, None)
    airline = sized_broadcast(dim_airline.select("AIRLINE", "AIRLINENAME"), max_broadcast_rows, n_airline)
    airports = dim_airport.select("AIRPORT", "AIRPORTNAME", "CITY", "STATE")
    origin = sized_broadcast(
        airports.select(
            F.col("AIRPORT").alias("ORIGAIRPORT"),
            F.col("AIRPORTNAME").alias("ORIGAIRPORTNAME"),
            F.col("CITY").alias("ORIGCITY"),
            F.col("STATE").alias("ORIGSTATE"),
        ),
        max_broadcast_rows,
        n_airport,
    )
    dest = sized_broadcast(
        airports.select(
            F.col("AIRPORT").alias("DESTAIRPORT"),
            F.col("AIRPORTNAME").alias("DESTAIRPORTNAME"),
            F.col("CITY").alias("DESTCITY"),
            F.col("STATE").alias("DESTSTATE"),
        ),
        max_broadcast_rows,
        n_airport,
    )
    calendar = sized_broadcast(dim_date.withColumnRenamed("DATE", "FLIGHTDATE"), max_broadcast_rows, n_date)
    joined = (
        fact.join(airline, "AIRLINE")
        .join(origin, "ORIGAIRPORT")
        .join(dest, "DESTAIRPORT")
        .join(calendar, "FLIGHTDATE")
    )
    return joined.select(*VIEW_NAMES)


def historical_view(fact: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """The wide view with the airline and airport names that were valid on each flight's date.

    ``airlines`` and ``airports`` are type 2 histories (see :func:`contrail.operators.scd.scd2_history`).  A fact row
    without a date, or whose airline, origin or destination has no version valid on it, is left out.  Every other
    fact row gives one row, since the versions of a code never overlap.
    """
    day, known = utc_midnight(F.col("FLIGHTDATE")), F.lit(True)
    rows = as_of_join(fact.where("FLIGHTDATE IS NOT NULL"), airlines.withColumn("_known", known), "AIRLINE", day, ["AIRLINENAME", "_known"])
    for role in ("ORIG", "DEST"):
        names = {"AIRPORTNAME": f"{role}AIRPORTNAME", "CITY": f"{role}CITY", "STATE": f"{role}STATE"}
        versions = airports.withColumnsRenamed({"AIRPORT": f"{role}AIRPORT", **names}).withColumn("_known", known)
        rows = as_of_join(rows.where("_known").drop("_known"), versions, f"{role}AIRPORT", day, [*names.values(), "_known"])
    return rows.where("_known").select("*", *calendar_attributes(F.col("FLIGHTDATE"))).select(*VIEW_NAMES)


def publish_view(df: DataFrame, name: str = "VW_FLIGHTS") -> DataFrame:
    """Expose ``df`` to SQL users under ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def publish_stored(spark: SparkSession, path: str, name: str = "VW_FLIGHTS") -> None:
    """Publish a stored table as the catalog's view ``name``, which other sessions can query.

    One catalog change replaces the earlier view, so readers see its rows or the new ones. A temporary view of
    this session under the same name would hide it and is dropped.
    """
    spark.catalog.dropTempView(name)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")


def flight_duration(fact: DataFrame) -> DataFrame:
    """Clock duration in minutes: arrival minute minus departure minute plus 1440
    times ``NEXTDAYARR``; NULL when either time is.  Local clocks are compared
    without time zones."""
    minutes = clock_minutes("ARRTIME") - clock_minutes("DEPTIME") + F.col("NEXTDAYARR") * F.lit(1440)
    return fact.select(
        "TRANSACTIONID",
        "FLIGHTDATE",
        "DEPTIME",
        "ARRTIME",
        "NEXTDAYARR",
        minutes.cast("int").alias("DURATION_MINUTES"),
    )


def aircraft_turnarounds(stg: DataFrame) -> DataFrame:
    """Each departure of an operated flight with the same aircraft's last arrival at that airport before it.

    ``INBOUND_DATE``, ``INBOUND_ARRTIME`` and ``INBOUND_ARRDELAY`` describe that arrival and ``GROUND_MINUTES`` is the
    time since; all are NULL without one.  Of several arrivals in one minute the largest delay counts.  Clocks are
    the airport's own, so no time zones are needed.  Movements without an airport, date or time are ignored.

    Arrivals and departures of an aircraft at an airport are merged in the order of time, each quarter by itself.
    """
    flown = build_fact_flights(stg, ["TAILNUM"]).where("TAILNUM IS NOT NULL AND CANCELLED = 0")

    def moves(airport: str, day: Column, clock: str) -> DataFrame:
        place = F.struct("TAILNUM", F.col(airport).alias("AIRPORT")).alias("PLACE")
        minute = F.unix_date(day).cast("bigint") * 1440 + clock_minutes(clock)
        return flown.select("*", place, minute.alias("MINUTE")).where(f"{airport} IS NOT NULL AND MINUTE IS NOT NULL")

    arrivals = moves("DESTAIRPORT", F.date_add("FLIGHTDATE", F.col("NEXTDAYARR")), "ARRTIME")
    arrivals = arrivals.groupBy("PLACE", "MINUTE").agg(F.max("ARRDELAY").alias("INBOUND_ARRDELAY"))
    arrivals = arrivals.withColumns({"VALID_FROM": F.timestamp_seconds(F.col("MINUTE") * 60), "VALID_TO": F.lit(None).cast("timestamp")})
    arrivals = arrivals.withColumnRenamed("MINUTE", "INBOUND_MINUTE")
    departures = moves("ORIGAIRPORT", F.col("FLIGHTDATE"), "DEPTIME").select("TRANSACTIONID", "PLACE", "FLIGHTDATE", "DEPTIME", "DEPDELAY", "MINUTE")

    minute_before = F.timestamp_seconds((F.col("MINUTE") - 1) * 60)
    joined = merged_by_time(departures, arrivals, "PLACE", minute_before, ["INBOUND_ARRDELAY", "INBOUND_MINUTE"], TURNAROUND_SPAN_SECONDS)
    inbound = [
        F.date_from_unix_date(F.floor(F.col("INBOUND_MINUTE") / 1440).cast("int")).alias("INBOUND_DATE"),
        parse_hhmm(F.floor(F.pmod("INBOUND_MINUTE", F.lit(1440)) / 60) * 100 + F.pmod("INBOUND_MINUTE", F.lit(60))).alias("INBOUND_ARRTIME"),
        "INBOUND_ARRDELAY",
    ]
    ground = (F.col("MINUTE") - F.col("INBOUND_MINUTE")).alias("GROUND_MINUTES")
    return joined.select("TRANSACTIONID", "PLACE.TAILNUM", "PLACE.AIRPORT", "FLIGHTDATE", "DEPTIME", "DEPDELAY", *inbound, ground)


def add_utc_times(fact: DataFrame, airport_zones: DataFrame) -> DataFrame:
    """UTC departure and arrival instants from a caller-supplied zone table.

    ``DEP_UTC`` is ``FLIGHTDATE`` at ``DEPTIME`` in the origin's zone.
    ``ARR_UTC`` is the earliest instant not before ``DEP_UTC`` whose local time
    in the destination's zone is ``ARRTIME`` on ``FLIGHTDATE`` or a following
    day (the next-day flag is ignored).  Skipped local times move forward by
    the gap and repeated ones take the earlier instant.  Any missing input
    gives NULL.  The zone table holds one row per airport and is broadcast.

    Only two arrival candidates are needed.  Let d be the destination's local
    date at the departure instant, but not before ``FLIGHTDATE``.  Arrivals on
    earlier local dates are before the departure.  The arrival on the day after
    d is always after it.  So the answer is the arrival on d when that is not
    before the departure, else the one on the next day.
    """
    zones = airport_zones.select("AIRPORT", "TIMEZONE").where(F.col("AIRPORT").isNotNull())
    zones = sized_broadcast(zones)
    o = zones.select(F.col("AIRPORT").alias("ORIGAIRPORT"), F.col("TIMEZONE").alias("_otz"))
    d = zones.select(F.col("AIRPORT").alias("DESTAIRPORT"), F.col("TIMEZONE").alias("_dtz"))
    f = fact.join(o, "ORIGAIRPORT", "left").join(d, "DESTAIRPORT", "left")

    def clock_parts(clock):
        return F.substring(clock, 1, 2).cast("int"), F.substring(clock, 4, 2).cast("int")

    def local_instant(day, clock, tz):
        hour, minute = clock_parts(clock)
        zero = F.lit(0).cast("decimal(16,6)")
        return F.try_make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, zero, tz)

    dep_hour, dep_minute = clock_parts(F.col("DEPTIME"))
    dep_wall = F.make_timestamp_ntz(
        F.year("FLIGHTDATE"), F.month("FLIGHTDATE"), F.dayofmonth("FLIGHTDATE"), dep_hour, dep_minute, F.lit(0).cast("decimal(16,6)")
    )
    f = f.withColumn("DEP_UTC", local_instant(F.col("FLIGHTDATE"), F.col("DEPTIME"), F.col("_otz")))
    # Destination-local date at the departure instant, not before the flight date.
    dest_day = F.greatest(F.col("FLIGHTDATE"), F.to_date(F.convert_timezone(F.col("_otz"), F.col("_dtz"), dep_wall)))
    f = f.withColumn("_dest_day", F.when(F.col("DEP_UTC").isNotNull() & F.col("_dtz").isNotNull(), dest_day))
    same_day = local_instant(F.col("_dest_day"), F.col("ARRTIME"), F.col("_dtz"))
    next_day = local_instant(F.date_add(F.col("_dest_day"), 1), F.col("ARRTIME"), F.col("_dtz"))
    f = f.withColumn("_same", same_day)
    arr = F.when(F.col("_same") >= F.col("DEP_UTC"), F.col("_same")).otherwise(next_day)
    f = f.withColumn("ARR_UTC", F.when(F.col("_same").isNotNull(), arr))
    elapsed = F.floor((F.unix_micros("ARR_UTC") - F.unix_micros("DEP_UTC")) / F.lit(60_000_000)).cast("bigint")
    return f.select(
        "TRANSACTIONID",
        "FLIGHTDATE",
        "ORIGAIRPORT",
        "DESTAIRPORT",
        "DEP_UTC",
        "ARR_UTC",
        elapsed.alias("ELAPSED_MINUTES"),
    )
