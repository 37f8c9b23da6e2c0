"""Daily incremental loads into a lasting warehouse.

Each run merges the files that landed on one day into staging and brings the star
schema and the daily summary up to date from the new rows alone.  However many days
are loaded in a row, the ids of the old staging rows are read once and the old facts
only if they have changed since the last load.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.cleanse import parse_yyyymmdd
from contrail.operators import dimensions as D
from contrail.plans import analytics as A
from contrail.plans import jobs as J
from contrail.plans import warehouse as W
from contrail.schemas import DIM_AIRLINE_TABLE, DIM_AIRPORT_TABLE, DIM_DATE_TABLE, FACT_TABLE, STAGING_TABLE
from contrail.sources import loader as LD
from contrail.sources import tables as TB

SUMMARY = "daily_summary"
TOTALS = "DAILY_TOTALS"
KEYS = ["TRANSACTIONID"]
DIMENSIONS = (DIM_AIRLINE_TABLE, DIM_AIRPORT_TABLE, DIM_DATE_TABLE)
COUNTS = ("FILES", "ROW_PARSED", "ROW_COUNT", "ERROR_COUNT")
REPORT = ("RUN_DATE", *COUNTS, "INSERTED", "DAYS_CHANGED", "STAGING_ROWS", "FACT_ROWS")


def utc_day(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def arrivals(lines: DataFrame) -> DataFrame:
    """Each landed file with ``RUN_DATE``, the UTC date on which it began to land, and its first ``LINE_NO``.

    Files without an arrival time have no run; they wait until it is known.
    """
    files = lines.groupBy("FILE_NAME").agg(utc_day(F.min("LANDED_AT")).alias("RUN_DATE"), F.min("LINE_NO").alias("LINE_NO"))
    return files.where("RUN_DATE IS NOT NULL")


def by_arrival(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The lines of ``files`` (all that have arrived) with their file's ``RUN_DATE``."""
    return lines.join((files or arrivals(lines)).select("FILE_NAME", "RUN_DATE"), "FILE_NAME")


def totals_of(store: TB.TableStore, fact: DataFrame) -> DataFrame:
    """Daily totals of facts, marked with the newest change of the fact table."""
    return A.daily_totals(fact).withColumn("FACT_CHANGE", F.lit(store.version(FACT_TABLE)))


def keep_summary(store: TB.TableStore) -> None:
    """Build daily totals and summary anew unless they cover the fact as it stands."""
    if store.exists(SUMMARY) and store.exists(TOTALS):
        if not store.read(TOTALS).where(F.col("FACT_CHANGE") == store.version(FACT_TABLE)).isEmpty():
            return
    totals = store.replace(TOTALS, totals_of(store, store.read(FACT_TABLE)))
    TB.materialize(store, SUMMARY, A.summary_of_totals(totals))


def add_facts(store: TB.TableStore, added: DataFrame) -> None:
    """Add the facts of new staging rows and their daily totals."""
    store.append(TOTALS, totals_of(store, store.append(FACT_TABLE, W.build_fact_flights(added))))


def add_to_star(store: TB.TableStore, added: DataFrame) -> J.Star:
    """Bring the stored star schema up to date with rows that were added to staging.

    These are small writes that don't wait for each other, so they run at the same time.
    """
    with ThreadPoolExecutor() as writers:
        facts = writers.submit(add_facts, store, added)
        sources = store.replace("DIM_SOURCES", store.read("DIM_SOURCES").unionByName(D.dimension_sources(added)).distinct())
        dimensions = list(writers.map(store.replace, DIMENSIONS, D.dims_from_sources(sources)))
        facts.result()
    fact = store.read(FACT_TABLE)
    return J.Star(store, fact, fact, *dimensions, tuple(store.rows[name] for name in DIMENSIONS))


def run_day(store: TB.TableStore, files: DataFrame, parsed: DataFrame, held: DataFrame) -> dict[_dt.date | None, int]:
    """Merge one day's files into the warehouse; returns the number of added rows for each flight date (None: no valid one).

    ``parsed`` holds the files' records and ``held`` every id that these may share with staging.
    A run that adds no row leaves star, summary and view as they are.
    """
    loaded = J.load_landed(store.spark, files, store, keys=KEYS, parsed=parsed, held=held)
    if not store.rows["LOAD_COUNTS"]:
        return {}
    changed = {r["day"]: r["count"] for r in loaded.added.groupBy(parse_yyyymmdd("FLIGHTDATE").alias("day")).count().collect()}
    if changed:
        built = add_to_star(store, loaded.added)
        with ThreadPoolExecutor() as writers:
            summary = writers.submit(TB.refresh_days, store, SUMMARY, store.read(TOTALS), A.summary_of_totals, list(changed))
            repeated = J.repeated_keys(built)
            summary.result()
        if not any(repeated):
            J.publish(store, built.view)
    else:
        last = J.last_run(store)
        repeated = [last["DUPLICATE_AIRLINE_KEYS"], last["DUPLICATE_AIRPORT_KEYS"]]
    J.log_run(store, not any(repeated), repeated)
    return changed


def daily_warehouse_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed files day by day, as they arrived, and report every run."""
    return run_days(J.warehouse(spark, "daily-runs"), J.landed(spark, source_dir), J.staged(spark, source_dir))


def run_days(store: TB.TableStore, landed: DataFrame, flights: DataFrame) -> DataFrame:
    """Merge landed lines into the warehouse, one run for each day with files; a new warehouse starts from ``flights``.

    Records whose transaction id staging holds already are not loaded, so repeating a run changes neither staging nor
    fact. The records of new files are parsed and stored by day first, so that each run reads only its own, and their
    ids are looked up in staging once for all runs.
    """
    spark = store.spark
    J.run_warehouse(spark, landed.limit(0), flights, store)
    keep_summary(store)
    files = store.replace("LANDED_FILES", arrivals(landed))
    fresh = store.replace("NEW_FILES", J.not_loaded(store, files))
    parsed = store.replace("LANDED_BY_DAY", LD.parse_landed_lines(by_arrival(landed, fresh), keep=["RUN_DATE"]), partition_by=["RUN_DATE"])
    staging, start = store.read(STAGING_TABLE), store.version(STAGING_TABLE)
    held = store.replace("HELD_KEYS", TB.shared_keys(staging, LD.accepted_records(parsed), KEYS))
    staging_rows, fact_rows = staging.count(), store.read(FACT_TABLE).count()
    runs = []
    for day in sorted(r["RUN_DATE"] for r in files.select("RUN_DATE").distinct().collect()):
        of_day = F.col("RUN_DATE") == F.lit(day)
        known = held.unionByName(store.added_since(STAGING_TABLE, start).select(*KEYS))
        changed = run_day(store, fresh.where(of_day), parsed.where(of_day).drop("RUN_DATE"), known)
        inserted = sum(changed.values())
        staging_rows, fact_rows = staging_rows + inserted, fact_rows + inserted  # only rows with an id are added
        runs.append((day, inserted, len(changed.keys() - {None}), staging_rows, fact_rows))
    runs = spark.createDataFrame(runs, "RUN_DATE date, INSERTED bigint, DAYS_CHANGED bigint, STAGING_ROWS bigint, FACT_ROWS bigint")
    history = store.read("LOAD_HISTORY" if store.exists("LOAD_HISTORY") else "LOAD_COUNTS")
    counts = files.select("FILE_NAME", "RUN_DATE").join(history, "FILE_NAME").groupBy("RUN_DATE").agg(F.countDistinct("FILE_NAME").alias("FILES"), *(F.sum(c).alias(c) for c in COUNTS[1:]))
    return runs.join(counts, "RUN_DATE").select(*REPORT)
