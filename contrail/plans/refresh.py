"""Jobs that change an existing warehouse: gated publishing, corrections, dimension updates and file loads.

Each replaces tables of the store that ``contrail.warehouse.dir`` names (see
:func:`contrail.plans.jobs.warehouse`) and returns what it stored.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.cleanse import parse_yyyymmdd
from contrail.operators import quality as Q
from contrail.operators import scd as S
from contrail.plans import analytics as A
from contrail.plans import jobs as J
from contrail.plans import warehouse as W
from contrail.schemas import DIM_AIRLINE_TABLE, DIM_AIRPORT_TABLE, STAGING_NAMES, STAGING_TABLE
from contrail.sources import landed as L
from contrail.sources import tables as TB

LOADS = ("staged_flights", "restated_flights")


def publish_load(spark: SparkSession, flights: DataFrame, name: str) -> DataFrame:
    """Judge one load and publish its view if it is sound (see :func:`contrail.plans.jobs.publish_if_sound`).

    Returns the gate's verdicts with ``LOAD``, ``PUBLISHED`` and ``VIEW_ROWS``.
    """
    verdicts, rows = J.publish_if_sound(J.warehouse(spark, "gate"), flights)
    return verdicts.select(
        F.lit(name).alias("LOAD"), "*", F.lit(rows is not None).alias("PUBLISHED"), F.lit(rows).cast("bigint").alias("VIEW_ROWS")
    )


def gated_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the staged and the re-issued flights one after the other, each as a load of its own."""
    reports = [publish_load(spark, J.read_flights(spark, source_dir, name), name) for name in LOADS]
    return reduce(DataFrame.unionByName, reports)


def enforce_flight_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Make the transaction id a key of staging: copies become one record, and records whose id is missing
    or shared go to a quarantine table. Returns all records with their ``KEY_STATUS``."""
    store = J.warehouse(spark, "flight-key")
    staged = J.staged(spark, source_dir).select(*STAGING_NAMES)
    repeated = store.replace("REPEATED_DIGESTS", Q.repeated_digests(staged))
    repeated = W.sized_broadcast(repeated, rows=store.rows["REPEATED_DIGESTS"])
    records = store.replace("STAGED_RECORDS", Q.distinct_records(staged, repeated))
    shared = store.replace("SHARED_KEYS", Q.duplicate_keys(records.where("TRANSACTIONID IS NOT NULL"), ["TRANSACTIONID"]))
    shared = W.sized_broadcast(shared.select("TRANSACTIONID"), rows=store.rows["SHARED_KEYS"])
    tagged = Q.key_status(records, shared, "TRANSACTIONID")
    keyed = store.replace("KEYED_FLIGHTS", tagged.where("KEY_STATUS = 'unique'"))
    return keyed.unionByName(store.replace("KEY_QUARANTINE", tagged.where("KEY_STATUS <> 'unique'")))


def corrected_staging(staging: DataFrame, restated: DataFrame) -> DataFrame:
    """Staging with the months that ``restated`` holds taken from there; rows without a valid date stay.

    The months are broadcast: eight-digit dates have at most 108,000.
    """
    month = F.trunc(parse_yyyymmdd("FLIGHTDATE"), "month")
    restated = restated.select(*STAGING_NAMES, month.alias("_month")).where("_month IS NOT NULL")
    months = F.broadcast(restated.select("_month").distinct())
    kept = staging.select(*STAGING_NAMES, month.alias("_month")).join(months, "_month", "left_anti")
    return kept.unionByName(restated).select(*STAGING_NAMES)


SNAPSHOTS = {"daily_summary": A.snapshot_daily_summary, "airline_daily_stats": A.snapshot_airline_daily_stats}


def refresh_snapshots(store: TB.TableStore, fact: DataFrame, months: list[_dt.date]) -> None:
    """Bring the stored daily snapshots up to date after the facts of some months have changed."""
    for name, summarise in SNAPSHOTS.items():
        if store.exists(name):
            TB.refresh_months(store, name, fact, summarise, months)


def restated_months(restated: DataFrame) -> list[_dt.date]:
    """The first days of the months that have a re-issued record; eight-digit dates have at most 108,000."""
    month = F.trunc(parse_yyyymmdd("FLIGHTDATE"), "month").alias("month")
    return [r["month"] for r in restated.select(month).distinct().dropna().collect()]


def monthly_correction_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the re-issued months in staging and rebuild dimensions, fact and view; returns the new fact.

    Starts from the staging table of the lasting warehouse where there is one.
    """
    restated = J.read_flights(spark, source_dir, "restated_flights").select(*STAGING_NAMES)
    return correct_months(J.warehouse(spark, "corrections"), J.staged(spark, source_dir), restated, restated_months(restated))


def correct_months(store: TB.TableStore, flights: DataFrame, restated: DataFrame, months: list[_dt.date]) -> DataFrame:
    """Replace the re-issued ``months`` of ``flights`` and rebuild the store's tables from the result; returns the fact.

    Re-issued rows without a valid date are set aside, stored daily snapshots are refreshed for these months, and the
    run is added to the load history.
    """
    spark = store.spark
    undated = parse_yyyymmdd("FLIGHTDATE").isNull()
    aside = store.replace("RESTATED_QUARANTINE", restated.where(undated))
    staging = store.replace(STAGING_TABLE, corrected_staging(flights, restated))
    built = J.build_star(spark, staging, "corrected-star", store_fact=True, store=store)
    refresh_snapshots(store, built.fact, months)
    if J.keys_are_unique(built.dim_airline, built.dim_airport):
        J.publish(store, built.view)
    read, errors = restated.count(), aside.count()
    status = "LOADED" if not errors else "PARTIALLY_LOADED" if errors < read else "LOAD_FAILED"
    now = _dt.datetime.now(_dt.timezone.utc)
    entry = (int(now.timestamp() * 1e6), STAGING_TABLE, "restated_flights", now, read, read - errors, errors, "invalid FLIGHTDATE" if errors else None, status)
    schema = "LOAD_ID bigint, TABLE_NAME string, FILE_NAME string, LAST_LOAD_TIME timestamp, ROW_PARSED bigint, ROW_COUNT bigint, ERROR_COUNT bigint, FIRST_ERROR string, STATUS string"
    store.append("LOAD_HISTORY", spark.createDataFrame([entry], schema))
    return built.fact


def correction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the monthly correction and compare the daily summary of its months before and after.

    One row for each date and airline (NULL: a group of its own) that the summary held on either side. Where it held
    none, counts are 0 and the mean delay is NULL.
    """
    store = J.warehouse(spark, "correction-impact")
    flights = J.staged(spark, source_dir)
    restated = J.read_flights(spark, source_dir, "restated_flights").select(*STAGING_NAMES)
    months = restated_months(restated)
    before = TB.materialize(store, "daily_summary", A.snapshot_daily_summary(W.build_fact_flights(flights)))
    correct_months(store, flights, restated, months)
    sides = {"before": before, "after": store.read("daily_summary")}
    both = reduce(DataFrame.unionByName, [rows.withColumn("side", F.lit(side)) for side, rows in sides.items()])

    def value(name: str, side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(name)))

    count = lambda name, side: F.coalesce(value(name, side), F.lit(0)).alias(f"{name}_{side}")
    return both.where(F.trunc("FLIGHTDATE", "month").isin(months)).groupBy("FLIGHTDATE", "AIRLINE").agg(
        *(count("total_flights", side) for side in sides),
        *(value("avg_dep_delay", side).alias(f"avg_dep_delay_{side}") for side in sides),
        *(count("total_cancelled", side) for side in sides),
    )


def weekly_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply both change feeds to the stored dimensions and return the view with the new names.

    The view is published only when no airline or airport code has more than one row.
    """
    store = J.warehouse(spark, "dimension-refresh")
    built = J.build_star(spark, J.staged(spark, source_dir), "refresh-star", store=store)
    airline_feed, airport_feed = J.airline_changes(spark, source_dir), J.airport_changes(spark, source_dir)
    airline = store.replace(DIM_AIRLINE_TABLE, S.scd1_upsert(built.dim_airline, airline_feed, "AIRLINE", J.AIRLINE_ATTRS))
    airport = store.replace(DIM_AIRPORT_TABLE, S.scd1_upsert(built.dim_airport, airport_feed, "AIRPORT", J.AIRPORT_ATTRS))
    rows = (store.rows[DIM_AIRLINE_TABLE], store.rows[DIM_AIRPORT_TABLE], built.dimension_rows[2])
    wide = W.flights_view(built.fact, airline, airport, built.dim_date, dimension_rows=rows)
    return J.publish(store, wide) if J.keys_are_unique(airline, airport) else wide


def load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delimited file under ``folder`` (gzip or plain) and report each one.

    Accepted records are appended to staging, rejected lines to the quarantine and one entry per file to the
    load history; a file that an earlier run has loaded is reported from there. Columns: ``FILE_NAME`` (the file's path), ``ROW_PARSED``, ``ROW_COUNT``, ``ERROR_COUNT``,
    ``FIRST_ERROR_LINE`` and ``STATUS``. Files without records are listed too.
    """
    files = L.list_files(spark, folder).select(F.col("path").alias("FILE_NAME"))
    store = J.warehouse(spark, "file-load")
    history = J.load_landed(spark, L.read_landed_files(spark, folder), store).history
    counts = history.select("FILE_NAME", "ROW_PARSED", "ROW_COUNT", "ERROR_COUNT", "STATUS")
    report = files.join(counts, "FILE_NAME", "left")
    if store.exists("QUARANTINE"):
        errors = store.read("QUARANTINE").groupBy("FILE_NAME").agg(F.min("LINE_NO").cast("int").alias("FIRST_ERROR_LINE"))
        report = report.join(errors, "FILE_NAME", "left")
    else:
        report = report.withColumn("FIRST_ERROR_LINE", F.lit(None).cast("int"))
    return report.fillna(0, ["ROW_PARSED", "ROW_COUNT", "ERROR_COUNT"]).fillna("LOADED", ["STATUS"]).select(
        "FILE_NAME", "ROW_PARSED", "ROW_COUNT", "ERROR_COUNT", "FIRST_ERROR_LINE", "STATUS"
    )
