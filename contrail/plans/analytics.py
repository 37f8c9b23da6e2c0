"""Reports over the wide flights view (and a few over the fact).

Every report is a ``groupBy().agg()`` over shared metric expressions, so Spark
plans a partial aggregate on each task, shuffles only one row per group per
task, and a hot group never gathers its flights in one task.  Windows run only
over already-aggregated rows.  Sort orders are part of each report, but
grouped results are small, so the final sort is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.cleanse import LABEL_ARROW, distance_group, join_label, operated_flights
from contrail.functions.metrics import (
    flights,
    headline_metrics,
    mean,
    pct_cancelled,
    pct_delayed,
    pct_within,
    round_half_up_pct,
    total,
)


def airline_summary(vw: DataFrame) -> DataFrame:
    """By airline name: flights, mean departure delay, delayed and cancelled
    flights and mean distance; busiest first.  Codes sharing a cleaned name merge."""
    return (
        vw.groupBy("AIRLINENAME")
        .agg(
            flights().alias("total_flights"),
            mean("DEPDELAY").alias("avg_departure_delay"),
            total("DEPDELAYGT15").alias("delayed_flights"),
            total("CANCELLED").alias("cancelled_flights"),
            mean("DISTANCE").alias("avg_distance"),
        )
        .orderBy(F.col("total_flights").desc(), F.col("AIRLINENAME").asc_nulls_last())
    )


def delay_by_distance(vw: DataFrame) -> DataFrame:
    """Mean departure delay per distance band, highest first."""
    return (
        vw.groupBy("DISTANCEGROUP")
        .agg(mean("DEPDELAY").alias("avg_delay"))
        .orderBy(F.col("avg_delay").desc_nulls_last(), F.col("DISTANCEGROUP").asc_nulls_last())
    )


def distance_share(vw: DataFrame) -> DataFrame:
    """Flights per band and the band's share of all flights (percent, 2 decimals,
    half-up), ordered by the band's mean distance, which is not output."""
    per_band = vw.groupBy("DISTANCEGROUP").agg(flights().alias("cnt"), mean("DISTANCE").alias("_avg"))
    # The grand total is a window over the banded rows: at most a few dozen.
    grand = F.sum("cnt").over(Window.partitionBy())
    return (
        per_band.select("DISTANCEGROUP", "cnt", "_avg", round_half_up_pct(F.col("cnt"), grand).alias("pct_of_total"))
        .orderBy(F.col("_avg").asc_nulls_last(), F.col("DISTANCEGROUP").asc_nulls_last())
        .drop("_avg")
    )


def airline_delay_rate(vw: DataFrame) -> DataFrame:
    """Share of each airline's flights departing more than 15 minutes late, best first."""
    return (
        vw.groupBy("AIRLINENAME")
        .agg(flights().alias("total_flights"), pct_delayed().alias("pct_delayed"))
        .orderBy(F.col("pct_delayed").asc(), F.col("AIRLINENAME").asc_nulls_last())
    )


def redeye_routes(vw: DataFrame) -> DataFrame:
    """Routes by airport code with any next-day arrival, most red-eyes first."""
    return (
        vw.groupBy("ORIGAIRPORT", "DESTAIRPORT")
        .agg(flights().alias("total_flights"), total("NEXTDAYARR").alias("redeye_flights"))
        .where(F.col("redeye_flights") > 0)
        .orderBy(F.col("redeye_flights").desc(), "ORIGAIRPORT", "DESTAIRPORT")
    )


def daily_on_time(vw: DataFrame) -> DataFrame:
    """Operated flights per airline name and day: flights, delayed share, mean delay."""
    return operated_flights(vw).groupBy("AIRLINENAME", "FLIGHTDATE").agg(
        flights().alias("flights"),
        pct_delayed().alias("pct_delayed"),
        mean("DEPDELAY").alias("avg_delay_minutes"),
    )


def route_labels(vw: DataFrame) -> DataFrame:
    """The view with ``route`` (codes), ``origin`` and ``destination`` (city, state) labels."""
    return vw.select(
        "*",
        join_label("ORIGAIRPORT", "DESTAIRPORT", LABEL_ARROW).alias("route"),
        join_label("ORIGCITY", "ORIGSTATE", ", ").alias("origin"),
        join_label("DESTCITY", "DESTSTATE", ", ").alias("destination"),
    )


def route_analysis(vw: DataFrame) -> DataFrame:
    """Route frequency, mean distance and cancellations, most frequent first."""
    return (
        route_labels(vw)
        .groupBy("route", "origin", "destination")
        .agg(flights().alias("frequency"), mean("DISTANCE").alias("avg_distance"), total("CANCELLED").alias("cancellations"))
        .orderBy(F.col("frequency").desc(), F.col("route").asc_nulls_last(), F.col("origin").asc_nulls_last(), F.col("destination").asc_nulls_last())
    )


def distance_segmentation(vw: DataFrame) -> DataFrame:
    """Per band: flights, mean delay, cancellations and delayed share, ordered by label as text."""
    return (
        vw.groupBy("DISTANCEGROUP")
        .agg(
            flights().alias("flights"),
            mean("DEPDELAY").alias("avg_delay"),
            total("CANCELLED").alias("cancellations"),
            pct_delayed().alias("pct_delayed"),
        )
        .orderBy(F.col("DISTANCEGROUP").asc_nulls_last())
    )


def _quarter_name() -> Column:
    return F.concat(F.lit("Q"), F.col("QUARTER").cast("string"))


def calendar_series(vw: DataFrame) -> DataFrame:
    """Monthly flights and mean delay, labelled with quarter and month names; chronological."""
    return (
        vw.groupBy("YEAR", "QUARTER", "MONTH", "MONTHNAME")
        .agg(flights().alias("flights"), mean("DEPDELAY").alias("avg_delay"))
        .orderBy("YEAR", "QUARTER", "MONTH")
        .select("YEAR", _quarter_name().alias("QUARTER_NAME"), F.col("MONTHNAME").alias("MONTH_NAME"), "flights", "avg_delay")
    )


def busiest_routes(vw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest routes labelled by airport names (airports sharing a name
    merge), ties broken by route with NULL last."""
    route = join_label("ORIGAIRPORTNAME", "DESTAIRPORTNAME", LABEL_ARROW)
    return (
        vw.groupBy(route.alias("route"))
        .agg(flights().alias("flights"))
        .orderBy(F.col("flights").desc(), F.col("route").asc_nulls_last())
        .limit(k)
    )


def worst_airlines(vw: DataFrame, min_flights: int = 100) -> DataFrame:
    """Airlines with more than ``min_flights`` operated flights, worst delayed share first."""
    return (
        operated_flights(vw)
        .groupBy("AIRLINENAME")
        .agg(flights().alias("total_flights"), pct_delayed().alias("pct_delayed"), mean("DEPDELAY").alias("avg_delay_minutes"))
        .where(F.col("total_flights") > min_flights)
        .orderBy(F.col("pct_delayed").desc(), F.col("AIRLINENAME").asc_nulls_last())
    )


def cancellation_by_distance(vw: DataFrame) -> DataFrame:
    """Cancellations and the cancellation rate (percent, 2 decimals, half-up) per band."""
    per_band = vw.groupBy("DISTANCEGROUP").agg(flights().alias("total_flights"), total("CANCELLED").alias("cancelled"))
    return per_band.select(
        "DISTANCEGROUP",
        "total_flights",
        "cancelled",
        round_half_up_pct(F.col("cancelled"), F.col("total_flights")).alias("cancellation_rate"),
    ).orderBy(F.col("cancellation_rate").desc_nulls_last(), F.col("DISTANCEGROUP").asc_nulls_last())


def monthly_trend(vw: DataFrame) -> DataFrame:
    """Flights, mean delay and cancellations per month; chronological."""
    return (
        vw.groupBy("YEAR", "MONTH", "MONTHNAME")
        .agg(flights().alias("flights"), mean("DEPDELAY").alias("avg_delay"), total("CANCELLED").alias("cancellations"))
        .orderBy("YEAR", "MONTH")
        .select("YEAR", F.col("MONTHNAME").alias("MONTH_NAME"), "flights", "avg_delay", "cancellations")
    )


def quarterly_on_time(vw: DataFrame) -> DataFrame:
    """Operated flights and delayed share per quarter; chronological."""
    return (
        operated_flights(vw)
        .groupBy("YEAR", "QUARTER")
        .agg(flights().alias("flights"), pct_delayed().alias("pct_delayed"))
        .orderBy("YEAR", "QUARTER")
        .select("YEAR", _quarter_name().alias("QUARTER_NAME"), "flights", "pct_delayed")
    )


def flight_kpis(vw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Headline indicators overall, or per any view columns ``by``."""
    if by:
        return vw.groupBy(*by).agg(*headline_metrics())
    return vw.agg(*headline_metrics())


def arrival_performance(vw: DataFrame, limit: int = 15) -> DataFrame:
    """Per airline, operated flights' mean delays and shares within ``limit`` minutes."""
    return operated_flights(vw).groupBy("AIRLINENAME").agg(
        flights().alias("flights"),
        mean("DEPDELAY").alias("avg_dep_delay"),
        mean("ARRDELAY").alias("avg_arr_delay"),
        pct_within("DEPDELAY", limit).alias("pct_dep_within_15"),
        pct_within("ARRDELAY", limit).alias("pct_arr_within_15"),
    )


def delay_by_hour(vw: DataFrame) -> DataFrame:
    """Delay indicators by local departure hour (NULL hour for missing times)."""
    hour = F.substring("DEPTIME", 1, 2).cast("int")
    return (
        vw.groupBy(hour.alias("DEP_HOUR"))
        .agg(flights().alias("flights"), pct_delayed().alias("pct_delayed"), mean("DEPDELAY").alias("avg_delay"), pct_cancelled().alias("pct_cancelled"))
        .orderBy(F.col("DEP_HOUR").asc_nulls_last())
    )


def route_reliability(vw: DataFrame, min_flights: int = 100) -> DataFrame:
    """Routes with at least ``min_flights`` flights ranked by cancellation rate,
    then delayed share; equal pairs share a rank."""
    per_route = (
        vw.groupBy("ORIGAIRPORT", "DESTAIRPORT")
        .agg(flights().alias("flights"), total("CANCELLED").alias("cancellations"), pct_cancelled().alias("pct_cancelled"), pct_delayed().alias("pct_delayed"))
        .where(F.col("flights") >= min_flights)
    )
    # Ranking runs over one row per qualifying route, never over flights.
    order = Window.orderBy(F.col("pct_cancelled").desc(), F.col("pct_delayed").desc())
    return per_route.withColumn("rank", F.rank().over(order).cast("int"))


def airport_hourly_movements(fact: DataFrame) -> DataFrame:
    """Departures and arrivals of flights not cancelled, per airport and local hour, with the busiest day
    of that hour (the earliest on ties). A movement without an airport, date or time is left out."""

    def movement(airport: str, day: Column, clock: str, arrives: bool) -> Column:
        hour = F.substring(clock, 1, 2).cast("int")
        return F.struct(F.col(airport).alias("AIRPORT"), day.alias("_day"), hour.alias("HOUR"), F.lit(int(arrives)).alias("_arrives"))

    departure = movement("ORIGAIRPORT", F.col("FLIGHTDATE"), "DEPTIME", False)
    arrival = movement("DESTAIRPORT", F.date_add("FLIGHTDATE", F.col("NEXTDAYARR")), "ARRTIME", True)
    moves = fact.where("CANCELLED = 0").select(F.inline(F.array(departure, arrival))).dropna()
    daily = moves.groupBy("AIRPORT", "HOUR", "_day").agg(flights().alias("_all"), F.sum("_arrives").alias("_arrivals"))
    peak = F.max(F.struct("_all", (-F.unix_date("_day")).alias("_before")))
    return (
        daily.groupBy("AIRPORT", "HOUR")
        .agg(F.sum(F.col("_all") - F.col("_arrivals")).alias("departures"), F.sum("_arrivals").alias("arrivals"), peak.alias("_peak"))
        .select(
            "AIRPORT", "HOUR", "departures", "arrivals",
            F.col("_peak._all").alias("peak_movements"), F.date_from_unix_date(-F.col("_peak._before")).alias("peak_date"),
        )
    )


def route_distance_mix(vw: DataFrame) -> DataFrame:
    """Flights per route and distance band beside the band of the route's most frequent distance (the
    smallest on ties), to find routes with inconsistent distances."""
    route = ["ORIGAIRPORT", "DESTAIRPORT"]
    # Windows see one row per route, band and distance, never flights.
    counts = vw.groupBy(*route, "DISTANCEGROUP", "DISTANCE").agg(flights().alias("_n"))
    same = F.sum("_n").over(Window.partitionBy(*route, "DISTANCE"))
    choice = F.when(F.col("DISTANCE").isNotNull(), F.struct(F.col("_same"), (-F.col("DISTANCE")).alias("_less")))
    usual = (-F.max(choice).over(Window.partitionBy(*route))["_less"]).cast("decimal(10,2)")
    mix = counts.withColumn("_same", same).withColumn("route_distance", usual)
    expected = distance_group(F.col("route_distance").cast("string"))
    return (
        mix.groupBy(*route, "DISTANCEGROUP", "route_distance")
        .agg(F.sum("_n").alias("flights"))
        .withColumn("expected_group", expected)
        .select(*route, "DISTANCEGROUP", "flights", "route_distance", "expected_group", F.col("DISTANCEGROUP").eqNullSafe(F.col("expected_group")).alias("as_expected"))
    )


def schedule_block_times(stg: DataFrame) -> DataFrame:
    """Scheduled against actual elapsed minutes of each airline's routes, over operated flights with a known time."""
    flown = stg.where(F.col("ACTUALELAPSEDTIME").isNotNull() & ~F.coalesce("CANCELLED", F.lit(False)))
    over = F.when(F.col("ACTUALELAPSEDTIME") > F.col("CRSELAPSEDTIME"), 100.0).otherwise(0.0)
    return flown.groupBy("AIRLINECODE", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE").agg(
        flights().alias("flights"),
        mean("CRSELAPSEDTIME").alias("scheduled_minutes"),
        mean("ACTUALELAPSEDTIME").alias("actual_minutes"),
        F.avg(over).alias("pct_over_schedule"),
    )


def airport_delay_rates(vw: DataFrame) -> DataFrame:
    """Origin airports by departure volume and delayed share."""
    return (
        vw.groupBy("ORIGAIRPORT", "ORIGAIRPORTNAME")
        .agg(flights().alias("flights"), pct_delayed().alias("pct_delayed"), mean("DEPDELAY").alias("avg_delay"), pct_cancelled().alias("pct_cancelled"))
        .orderBy(F.col("pct_delayed").desc(), "ORIGAIRPORT")
    )


def airline_distance_mix(vw: DataFrame) -> DataFrame:
    """Each airline's share of its flights in every distance band."""
    per_pair = vw.groupBy("AIRLINENAME", "DISTANCEGROUP").agg(flights().alias("flights"))
    # The airline total is a window over (airline, band) rows, not over flights.
    airline_total = F.sum("flights").over(Window.partitionBy("AIRLINENAME"))
    return per_pair.withColumn("share_pct", F.col("flights").cast("double") * F.lit(100.0) / airline_total)


def airline_vs_industry(vw: DataFrame) -> DataFrame:
    """Airline delayed and cancelled shares and mean delay against the flight-weighted industry."""
    sums = vw.groupBy("AIRLINENAME").agg(
        flights().alias("flights"),
        total("DEPDELAYGT15").alias("_delayed"),
        total("CANCELLED").alias("_cancelled"),
        F.sum(F.col("DEPDELAY").cast("double")).alias("_delay_sum"),
        F.count("DEPDELAY").alias("_delay_n"),
    )
    everyone = Window.partitionBy()
    all_flights = F.sum("flights").over(everyone)
    ind_delay_n = F.sum("_delay_n").over(everyone)
    out = sums.select(
        "AIRLINENAME",
        "flights",
        (F.col("_delayed") * F.lit(100.0) / F.col("flights")).alias("pct_delayed"),
        (F.sum("_delayed").over(everyone) * F.lit(100.0) / all_flights).alias("industry_pct_delayed"),
        (F.col("_cancelled") * F.lit(100.0) / F.col("flights")).alias("pct_cancelled"),
        (F.sum("_cancelled").over(everyone) * F.lit(100.0) / all_flights).alias("industry_pct_cancelled"),
        F.when(F.col("_delay_n") > 0, F.col("_delay_sum") / F.col("_delay_n")).alias("avg_dep_delay"),
        F.when(ind_delay_n > 0, F.sum("_delay_sum").over(everyone) / ind_delay_n).alias("industry_avg_dep_delay"),
    )
    return out.select(
        "AIRLINENAME",
        "flights",
        "pct_delayed",
        "industry_pct_delayed",
        (F.col("pct_delayed") - F.col("industry_pct_delayed")).alias("pct_delayed_diff"),
        "pct_cancelled",
        "industry_pct_cancelled",
        (F.col("pct_cancelled") - F.col("industry_pct_cancelled")).alias("pct_cancelled_diff"),
        "avg_dep_delay",
        "industry_avg_dep_delay",
        (F.col("avg_dep_delay") - F.col("industry_avg_dep_delay")).alias("avg_dep_delay_diff"),
    )


def hub_vs_spoke(vw: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Hubs (origins with at least ``min_share`` of all departures) against the rest."""
    per_airport = vw.groupBy("ORIGAIRPORT").agg(
        flights().alias("_flights"),
        total("DEPDELAYGT15").alias("_delayed"),
        total("CANCELLED").alias("_cancelled"),
        F.sum(F.col("DEPDELAY").cast("double")).alias("_delay_sum"),
        F.count("DEPDELAY").alias("_delay_n"),
    )
    share = F.col("_flights") / F.sum("_flights").over(Window.partitionBy())
    classed = per_airport.withColumn("CLASS", F.when(share >= min_share, F.lit("hub")).otherwise(F.lit("spoke")))
    return classed.groupBy("CLASS").agg(
        F.count("ORIGAIRPORT").alias("airports"),
        F.sum("_flights").alias("flights"),
        (F.sum("_delayed") * F.lit(100.0) / F.sum("_flights")).alias("pct_delayed"),
        (F.sum("_cancelled") * F.lit(100.0) / F.sum("_flights")).alias("pct_cancelled"),
        F.when(F.sum("_delay_n") > 0, F.sum("_delay_sum") / F.sum("_delay_n")).alias("avg_delay"),
    )


def daily_series(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar day: flights, cancellations and delayed flights, 0 on empty days.

    The fact is aggregated per day before the calendar joins it.
    """
    per_day = fact.where(F.col("FLIGHTDATE").isNotNull()).groupBy("FLIGHTDATE").agg(
        flights().alias("_f"), total("CANCELLED").alias("_c"), total("DEPDELAYGT15").alias("_d")
    )
    joined = dim_date.select("DATE").join(per_day, F.col("DATE") == F.col("FLIGHTDATE"), "left")
    return joined.select(
        "DATE",
        F.coalesce("_f", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("_c", F.lit(0)).cast("bigint").alias("cancelled"),
        F.coalesce("_d", F.lit(0)).cast("bigint").alias("delayed"),
    )


def airline_monthly_scorecard(vw: DataFrame) -> DataFrame:
    """Per month and airline: flights, delayed and cancelled shares and the rank
    within the month by delayed share (lowest first; ties share a rank)."""
    per = vw.groupBy("YEAR", "MONTH", "AIRLINENAME").agg(
        flights().alias("flights"), pct_delayed().alias("pct_delayed"), pct_cancelled().alias("pct_cancelled")
    )
    month = Window.partitionBy("YEAR", "MONTH").orderBy(F.col("pct_delayed").asc())
    return per.withColumn("rank_in_month", F.rank().over(month).cast("int"))


def state_delay_rates(vw: DataFrame) -> DataFrame:
    """Departures by origin state name: airports, flights, delayed and cancelled shares, mean delay."""
    return vw.groupBy("ORIGSTATE").agg(
        F.countDistinct("ORIGAIRPORT").alias("airports"),
        flights().alias("flights"),
        pct_delayed().alias("pct_delayed"),
        pct_cancelled().alias("pct_cancelled"),
        mean("DEPDELAY").alias("avg_delay"),
    )


def airline_distance_quantiles(vw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile distance per airline.

    ``percentile_approx`` keeps a bounded sketch per group (partial aggregation,
    no sort of the flights); ``accuracy`` bounds the rank error to
    ``1/accuracy`` of the group, and the sketch holds on the order of
    ``accuracy`` entries per group and task.
    """
    q = F.percentile_approx(F.col("DISTANCE").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = vw.where(F.col("DISTANCE").isNotNull()).groupBy("AIRLINENAME").agg(flights().alias("flights"), q.alias("_q"))
    return per.select(
        "AIRLINENAME",
        "flights",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def airline_fleet_size(stg: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct tail numbers per airline code (HyperLogLog++), with exact flights."""
    return stg.where(F.col("AIRLINECODE").isNotNull()).groupBy("AIRLINECODE").agg(
        flights().alias("flights"),
        F.approx_count_distinct("TAILNUM", rsd).alias("tails"),
    )


def snapshot_daily_summary(fact: DataFrame) -> DataFrame:
    """Per flight date and airline code: flights, mean departure delay, cancellations."""
    return fact.groupBy("FLIGHTDATE", "AIRLINE").agg(
        flights().alias("total_flights"), mean("DEPDELAY").alias("avg_dep_delay"), total("CANCELLED").alias("total_cancelled")
    )


def daily_totals(fact: DataFrame) -> DataFrame:
    """Sums per flight date and airline code from which :func:`summary_of_totals` makes the daily summary."""
    return fact.groupBy("FLIGHTDATE", "AIRLINE").agg(
        flights().alias("FLIGHTS"),
        F.count("DEPDELAY").alias("DELAYS"),
        F.sum(F.col("DEPDELAY").cast("double")).alias("DELAY_MINUTES"),
        total("CANCELLED").alias("CANCELLED"),
    )


def summary_of_totals(totals: DataFrame) -> DataFrame:
    """The rows of :func:`snapshot_daily_summary` from the daily totals of any number of parts of the fact."""
    return totals.groupBy("FLIGHTDATE", "AIRLINE").agg(
        F.sum("FLIGHTS").alias("total_flights"),
        F.try_divide(F.sum("DELAY_MINUTES"), F.sum("DELAYS")).alias("avg_dep_delay"),
        F.sum("CANCELLED").alias("total_cancelled"),
    )


def snapshot_airline_daily_stats(fact: DataFrame) -> DataFrame:
    """Per flight date and airline code: flights, mean departure delay, delayed count."""
    return fact.groupBy("FLIGHTDATE", "AIRLINE").agg(
        flights().alias("flights"), mean("DEPDELAY").alias("avg_delay"), total("DEPDELAYGT15").alias("delayed_count")
    )
