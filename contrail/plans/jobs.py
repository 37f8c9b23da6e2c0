"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

The raw tables are Parquet files named after the table (``staged_flights``,
``landed_lines``, ``airline_changes`` ...).  Jobs that write tables do so in a
fresh *workspace* under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor sees the files and a rerun never
reads its own half-written output.  Jobs that write return what they read back.

A job builds what it needs from staging: the dimensions are stored first (they
are tiny, and storing them gives the planner their true size for broadcast
decisions), while the fact stays a lazy projection of staging unless the job's
purpose is to store it.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from contrail.functions.cleanse import parse_measure, parse_yyyymmdd
from contrail.operators import dimensions as D
from contrail.operators import quality as Q
from contrail.operators import scd as S
from contrail.plans import analytics as A
from contrail.plans import warehouse as W
from contrail.schemas import (
    AIRLINE_HISTORY_TABLE,
    AIRPORT_HISTORY_TABLE,
    DIM_AIRLINE_TABLE,
    DIM_AIRPORT_TABLE,
    DIM_DATE_TABLE,
    FACT_NAMES,
    FACT_TABLE,
    HISTORICAL_VIEW_NAME,
    STAGING_NAMES,
    STAGING_TABLE,
    VIEW_COLUMNS,
    VIEW_NAME,
)
from contrail.sources import landed as L
from contrail.sources import loader as LD
from contrail.sources import tables as TB


# -- run environment -------------------------------------------------------------
def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a folder of its own, created here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="contrail-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/contrail/{label}-{uuid.uuid4().hex}"


def warehouse(spark: SparkSession, label: str) -> TB.TableStore:
    """The store whose tables and snapshots a job replaces.

    With ``contrail.warehouse.dir`` set in the session, tables last between runs:
    each run adds a version that readers then see, and logs keep every run.
    Without it each run has a store of its own.
    """
    return TB.TableStore(spark, lasting_root(spark) or workspace(spark, label))


def lasting_root(spark: SparkSession) -> str | None:
    return spark.conf.get("contrail.warehouse.dir", None)


def staging_table(store: TB.TableStore, flights: DataFrame) -> DataFrame:
    """The warehouse's staging table; that of a new warehouse starts from the given flights."""
    if not store.exists(STAGING_TABLE):
        return store.replace(STAGING_TABLE, flights.select(*STAGING_NAMES))
    return store.read(STAGING_TABLE)


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table, read as it is stored."""
    return spark.read.parquet(table_path(source_dir, name))


def read_flights(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of flights, spread over ``contrail.input.partitions`` tasks if the session sets that.

    The setting is for tables stored in very few row groups, which only as many
    tasks could parse; column pruning and filters still reach the scan.
    """
    df = read_table(spark, source_dir, name)
    partitions = spark.conf.get("contrail.input.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


@dataclass
class Star:
    """One run's star schema: dimensions, the fact and the wide view.

    ``dimension_rows`` holds proven upper bounds on the row counts of the
    airline, airport and calendar dimensions, used to decide broadcasts.
    """

    store: TB.TableStore
    staging: DataFrame
    fact: DataFrame
    dim_airline: DataFrame
    dim_airport: DataFrame
    dim_date: DataFrame
    dimension_rows: tuple[int, int, int]

    @property
    def view(self) -> DataFrame:
        return W.flights_view(self.fact, self.dim_airline, self.dim_airport, self.dim_date, dimension_rows=self.dimension_rows)


def build_star(spark: SparkSession, staging: DataFrame, label: str, store_fact: bool = False, store_dims: bool = True, store: TB.TableStore | None = None) -> Star:
    """Build the star schema in a new workspace, or in ``store`` in place of the tables there.

    Staging is scanned once for all three dimensions: the distinct raw tuples
    are stored first, and the dimensions are built from that small table.  With
    ``store_dims`` the dimensions are stored too (their observed row counts then
    bound the broadcasts); without it they stay lazy over the stored tuples,
    whose row count bounds the airline and airport dimensions, while the date
    range observed while the tuples were written bounds the calendar.
    """
    store = store or TB.TableStore(spark, workspace(spark, label))
    day = F.when(F.col("KIND") == D.DATE_SOURCE, parse_yyyymmdd("DAY"))
    span = {"first_day": F.min(day), "last_day": F.max(day)}
    sources = store.replace("DIM_SOURCES", D.dimension_sources(staging), metrics=span)
    airline, airport, calendar = D.dims_from_sources(sources)
    if store_dims:
        airline = store.replace(DIM_AIRLINE_TABLE, airline)
        airport = store.replace(DIM_AIRPORT_TABLE, airport)
        calendar = store.replace(DIM_DATE_TABLE, calendar)
        bounds = (store.rows[DIM_AIRLINE_TABLE], store.rows[DIM_AIRPORT_TABLE], store.rows[DIM_DATE_TABLE])
    else:
        first, last = store.metrics["DIM_SOURCES"]["first_day"], store.metrics["DIM_SOURCES"]["last_day"]
        days = 0 if first is None else (last - first).days + 1
        bounds = (store.rows["DIM_SOURCES"], store.rows["DIM_SOURCES"], days)
    fact = W.build_fact_flights(staging)
    if store_fact:
        fact = store.replace(FACT_TABLE, fact)
    return Star(store, staging, fact, airline, airport, calendar, bounds)


def open_star(spark: SparkSession, root: str) -> Star:
    """The star schema stored in a warehouse (see :func:`run_warehouse`).

    Reports over its view read the stored fact and dimensions only, so repeated
    reporting scans the fact once per report and never rebuilds the
    dimensions.  Dimension row counts come from Parquet footers.
    """
    store = TB.TableStore(spark, root)
    airline = store.read(DIM_AIRLINE_TABLE)
    airport = store.read(DIM_AIRPORT_TABLE)
    calendar = store.read(DIM_DATE_TABLE)
    fact = store.read(FACT_TABLE)
    bounds = (airline.count(), airport.count(), calendar.count())
    return Star(store, fact, fact, airline, airport, calendar, bounds)


def staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging table: that of the lasting warehouse where there is one, else the raw table."""
    root = lasting_root(spark)
    if root and (store := TB.TableStore(spark, root)).exists(STAGING_TABLE):
        return store.read(STAGING_TABLE)
    return read_flights(spark, source_dir, "staged_flights")


def staged_bytes(spark: SparkSession, source_dir: str) -> int:
    return TB.table_storage(spark, table_path(source_dir, "staged_flights"))[0]


STAR_TABLES = (FACT_TABLE, DIM_AIRLINE_TABLE, DIM_AIRPORT_TABLE, DIM_DATE_TABLE)


def star(spark: SparkSession, source_dir: str, label: str = "star", store_dims: bool = False) -> Star:
    """The star schema of the lasting warehouse where a rebuild has stored one, else one built from staging.

    Reports over a stored star scan the fact alone.
    """
    root = lasting_root(spark)
    if root and all(TB.TableStore(spark, root).exists(name) for name in STAR_TABLES):
        return open_star(spark, root)
    return build_star(spark, staged(spark, source_dir), label, store_dims=store_dims)


def view(spark: SparkSession, source_dir: str) -> DataFrame:
    return star(spark, source_dir).view


def keys_are_unique(dim_airline: DataFrame, dim_airport: DataFrame) -> bool:
    """Whether no airline or airport code has more than one dimension row, as publishing requires."""
    return Q.duplicate_keys(dim_airline, ["AIRLINE"]).isEmpty() and Q.duplicate_keys(dim_airport, ["AIRPORT"]).isEmpty()


def published(spark: SparkSession) -> bool:
    """Whether the catalog holds a published view that a temporary one would hide."""
    return any(t.name.upper() == VIEW_NAME and not t.isTemporary for t in spark.catalog.listTables())


def publish(store: TB.TableStore, wide: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Store the wide view and publish it to all sessions that share the catalog; returns the stored rows."""
    stored = store.replace(name, wide)
    W.publish_stored(store.spark, store.path(name), name)
    return stored


# -- star schema builds ------------------------------------------------------------
def build_fact_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the typed fact table and return it."""
    store = warehouse(spark, "fact")
    return store.replace(FACT_TABLE, W.build_fact_flights(staged(spark, source_dir)))


def build_dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    store = warehouse(spark, "dim-airline")
    return store.replace(DIM_AIRLINE_TABLE, D.build_dim_airline(staged(spark, source_dir)))


def build_dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    store = warehouse(spark, "dim-airport")
    return store.replace(DIM_AIRPORT_TABLE, D.build_dim_airport(staged(spark, source_dir)))


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    store = warehouse(spark, "dim-date")
    return store.replace(DIM_DATE_TABLE, D.build_dim_date(staged(spark, source_dir)))


def flights_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide view, which SQL users query as ``VW_FLIGHTS``.

    A view that a rebuild has published stays what they see; otherwise the session gets one of its own.
    """
    wide = view(spark, source_dir)
    return wide if published(spark) else W.publish_view(wide, VIEW_NAME)


# -- loading -------------------------------------------------------------------------
def landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_flights(spark, source_dir, "landed_lines")


def load_flight_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed files: quarantine rejected lines, log per-file counts,
    append accepted rows to staging; return the rows that this run added."""
    store = warehouse(spark, "load")
    if lasting_root(spark):
        staging_table(store, staged(spark, source_dir))
    return load_landed(spark, landed(spark, source_dir), store).accepted


@dataclass
class LoadResult:
    """What one load took in, the load history of all loads, and the rows that were added to staging."""

    parsed: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    history: DataFrame
    added: DataFrame


def not_loaded(store: TB.TableStore, lines: DataFrame) -> DataFrame:
    """The rows of those landed files that have no entry in the load history yet."""
    if not store.exists("LOAD_HISTORY"):
        return lines
    known = store.read("LOAD_HISTORY").where(F.col("TABLE_NAME") == STAGING_TABLE).select("FILE_NAME").distinct()
    return lines.join(known, "FILE_NAME", "left_anti")


def load_landed(
    spark: SparkSession,
    lines: DataFrame,
    store: TB.TableStore,
    load_time: _dt.datetime | None = None,
    keys: list[str] | None = None,
    parsed: DataFrame | None = None,
    held: DataFrame | None = None,
) -> LoadResult:
    """Parse the lines once into a stored table, then split it: accepted rows are
    appended to the staging table, rejected lines to the quarantine and per-file
    counts to the load history.

    The history is also the register of loaded files: a file that has an entry is
    not loaded again, so a load can be repeated.  With ``keys``, only rows whose key
    staging doesn't hold yet are added (see :func:`contrail.sources.tables.missing_rows`,
    also for ``held``).

    A caller that has stored the parsed records of files not loaded yet passes them as
    ``parsed``; of ``lines`` only the headers' ``FILE_NAME`` and ``LINE_NO`` are read then.
    """
    when = load_time or _dt.datetime.now(_dt.timezone.utc)
    if parsed is None:
        lines = not_loaded(store, lines)
        parsed = store.replace("LANDED_PARSED", LD.parse_landed_lines(lines))
    history = store.replace("LOAD_COUNTS", LD.load_counts(parsed, STAGING_TABLE, when, lines))
    added = LD.accepted_records(parsed)
    if store.rows["LOAD_COUNTS"]:
        store.append("QUARANTINE", LD.rejected_records(parsed))
        added = store.append(STAGING_TABLE, TB.missing_rows(store.read(STAGING_TABLE), added, keys, held=held) if keys else added)
        store.append("LOAD_HISTORY", history)
    history = store.read("LOAD_HISTORY") if store.exists("LOAD_HISTORY") else history
    return LoadResult(parsed, LD.accepted_records(parsed), LD.rejected_records(parsed), history, added)


def rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return LD.rejected_records(LD.parse_landed_lines(landed(spark, source_dir)))


def landed_file_list(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.list_landed_files(landed(spark, source_dir))


def preview_landed_file(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.preview_file(landed(spark, source_dir))


def infer_landed_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.infer_schema(landed(spark, source_dir))


def count_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.count_source_rows(landed(spark, source_dir))


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return LD.load_history(read_table(spark, source_dir, "load_log"), STAGING_TABLE)


def merge_new_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert-only merge of newly loaded records into the staging table; returns the merged table."""
    store = warehouse(spark, "merge")
    staging_table(store, staged(spark, source_dir))
    # The merge reads its source more than once, so the parsed lines are stored first.
    source = LD.accepted_records(store.replace("LANDED_PARSED", LD.parse_landed_lines(landed(spark, source_dir))))
    return TB.merge_insert_missing(store, STAGING_TABLE, source, ["TRANSACTIONID"])


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh from landed files to the published view; row counts per stage."""
    return run_warehouse(spark, landed(spark, source_dir), staged(spark, source_dir)).counts


@dataclass
class WarehouseRun:
    """Outcome of a full refresh: stage counts, whether the view was published and the warehouse."""

    counts: DataFrame
    published: bool
    store: TB.TableStore


def _table_versions(store: TB.TableStore) -> str:
    return ",".join(f"{name}:{store.version(name)}" for name in (STAGING_TABLE, *STAR_TABLES))


def log_run(store: TB.TableStore, published: bool, duplicate_keys: list[int]) -> None:
    """Add a run to the run log, with the tables as it left them."""
    now = _dt.datetime.now(_dt.timezone.utc)
    entry = (now, "SUCCEEDED" if published else "FAILED", *duplicate_keys, _table_versions(store))
    schema = "FINISHED_AT timestamp, STATUS string, DUPLICATE_AIRLINE_KEYS bigint, DUPLICATE_AIRPORT_KEYS bigint, TABLES string"
    store.append("RUN_LOG", store.spark.createDataFrame([entry], schema))


def last_run(store: TB.TableStore) -> Row | None:
    """The latest entry of the run log."""
    return store.read("RUN_LOG").orderBy(F.desc("FINISHED_AT")).first() if store.exists("RUN_LOG") else None


def repeated_keys(built: Star) -> list[int]:
    """How many airline and airport codes have more than one dimension row."""
    return [Q.duplicate_keys(built.dim_airline, ["AIRLINE"]).count(), Q.duplicate_keys(built.dim_airport, ["AIRPORT"]).count()]


def run_warehouse(spark: SparkSession, lines: DataFrame, staging: DataFrame, store: TB.TableStore | None = None) -> WarehouseRun:
    """Load, build, check and publish.

    Landed files that the warehouse doesn't hold yet are appended to its staging table (a new warehouse starts
    from ``staging``), and dimensions and fact are built from that. Publishing the view is refused when an airline
    or airport code has more than one dimension row. Every run adds an entry to the run log. A run that finds
    nothing new and the tables as the run before left them changes no table.
    """
    store = store or warehouse(spark, "warehouse")
    staging_table(store, staging)
    loaded = load_landed(spark, lines, store)
    last = last_run(store)
    if last and last["TABLES"] == _table_versions(store):
        built, published = open_star(spark, store.root), last["STATUS"] == "SUCCEEDED"
        repeated = [last["DUPLICATE_AIRLINE_KEYS"], last["DUPLICATE_AIRPORT_KEYS"]]
    else:
        built = build_star(spark, store.read(STAGING_TABLE), "star", store_fact=True, store=store)
        repeated = repeated_keys(built)
        published = not any(repeated)
        if published:
            publish(store, built.view)
    log_run(store, published, repeated)
    files = loaded.history.join(lines.select("FILE_NAME").distinct(), "FILE_NAME", "left_semi")
    stages = [
        ("file", files.agg(F.coalesce(F.sum("ROW_PARSED"), F.lit(0)))),
        ("loaded", files.agg(F.coalesce(F.sum("ROW_COUNT"), F.lit(0)))),
        # Counts of stored tables come from their footers; only a view held back is joined to be counted.
        *[(name, rows.agg(F.count(F.lit(1)))) for name, rows in (("staging", store.read(STAGING_TABLE)), ("fact", built.fact), ("view", store.read(VIEW_NAME) if published else built.view))],
    ]
    return WarehouseRun(Q.reconcile_counts(stages), published, store)


# -- sinks and layouts -----------------------------------------------------------------
def daily_summary_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    store = warehouse(spark, "snapshots")
    return TB.materialize(store, "daily_summary", A.snapshot_daily_summary(W.build_fact_flights(staged(spark, source_dir))))


def airline_daily_stats_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    store = warehouse(spark, "snapshots")
    return TB.materialize(store, "airline_daily_stats", A.snapshot_airline_daily_stats(W.build_fact_flights(staged(spark, source_dir))))


def materialize_flights_view(spark: SparkSession, source_dir: str) -> DataFrame:
    built = star(spark, source_dir, "flights-wide", store_dims=True)
    return TB.materialize(warehouse(spark, "snapshots"), "flights_wide", built.view)


def write_fact_by_date(spark: SparkSession, source_dir: str, path: str) -> None:
    fact = W.build_fact_flights(staged(spark, source_dir))
    TB.write_clustered(fact, path, ["FLIGHTDATE"], spread=["TRANSACTIONID"], input_bytes=staged_bytes(spark, source_dir))


def write_clustered_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    path = workspace(spark, "fact-clustered")
    write_fact_by_date(spark, source_dir, path)
    return spark.read.parquet(path)


def write_partitioned_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    path = workspace(spark, "fact-partitioned")
    fact = W.build_fact_flights(staged(spark, source_dir))
    fact = fact.withColumn("YEAR", F.year("FLIGHTDATE")).withColumn("QUARTER", F.quarter("FLIGHTDATE"))
    TB.write_partitioned(fact, path, ["YEAR", "QUARTER"])
    stored = spark.read.parquet(path)
    return stored.select(*FACT_NAMES, F.col("YEAR").cast("int"), F.col("QUARTER").cast("int"))


def archive_split(spark: SparkSession, source_dir: str, as_of: str = "2023-06-30", years: int = 5) -> DataFrame:
    """Write archive and current fact rows in one pass to a folder for each tier; return both, tagged."""
    tagged = TB.archive_split(W.build_fact_flights(staged(spark, source_dir)), as_of, years)
    return warehouse(spark, "archive").replace("FACT_FLIGHTS_TIERS", tagged, partition_by=["TIER"])


def lookup_flights_by_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows for every id that repeats in staging, from a layout written for lookups."""
    stg = staged(spark, source_dir)
    path = workspace(spark, "fact-lookup")
    TB.write_for_lookup(
        W.build_fact_flights(stg),
        path,
        "TRANSACTIONID",
        ["TRANSACTIONID", "AIRLINE"],
        spread=["FLIGHTDATE", "DEPTIME"],
        input_bytes=staged_bytes(spark, source_dir),
    )
    repeated = Q.duplicate_keys(stg.where(F.col("TRANSACTIONID").isNotNull()), ["TRANSACTIONID"])
    ids = repeated.select(F.col("TRANSACTIONID").cast("string").alias("TRANSACTIONID"))
    return TB.lookup(spark.read.parquet(path), "TRANSACTIONID", ids)


def refresh_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return TB.refresh_history(read_table(spark, source_dir, "refresh_log"))


# -- profiling and validation ------------------------------------------------------------
def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_keys(staged(spark, source_dir), ["TRANSACTIONID"])


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.null_profile(staged(spark, source_dir), ["TRANSACTIONID", "FLIGHTDATE", "DISTANCE"], text_cols=["DISTANCE"])


def staging_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.data_dictionary(staged(spark, source_dir).select(*STAGING_NAMES))


def distinct_airline_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.distinct_values(staged(spark, source_dir), ["AIRLINENAME"])


def distinct_flight_dates(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """The first distinct raw flight dates of staging, sorted, to review date formats."""
    return Q.distinct_values(staged(spark, source_dir), ["FLIGHTDATE"], limit)


def distinct_clock_tuples(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """The first distinct (scheduled and actual departure and arrival) clock tuples of staging."""
    return Q.distinct_values(staged(spark, source_dir), ["CRSDEPTIME", "DEPTIME", "CRSARRTIME", "ARRTIME"], limit)


def dimension_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline and airport codes held by more than one dimension row, with those rows.

    These are the keys that multiply facts in the view and stop the warehouse
    from publishing it.
    """
    s = build_star(spark, staged(spark, source_dir), "key-conflicts")
    airline = s.dim_airline.select(
        F.lit("airline").alias("DIMENSION"), F.col("AIRLINE").alias("CODE"), F.col("AIRLINENAME").alias("NAME"),
        F.lit(None).cast("string").alias("CITY"), F.lit(None).cast("string").alias("STATE"),
    )
    airport = s.dim_airport.select(
        F.lit("airport").alias("DIMENSION"), F.col("AIRPORT").alias("CODE"), F.col("AIRPORTNAME").alias("NAME"), "CITY", "STATE"
    )
    rows = airline.unionByName(airport)
    conflicted = Q.duplicate_keys(rows, ["DIMENSION", "CODE"]).withColumnRenamed("cnt", "ROWS_FOR_CODE")
    return rows.join(conflicted, ["DIMENSION", "CODE"])


def range_violations(spark: SparkSession, source_dir: str, limit: int = -150) -> DataFrame:
    distance = parse_measure("DISTANCE", 38, 10)
    stg = staged(spark, source_dir)
    return Q.range_violations(stg, [F.col("DEPDELAY") < limit, F.col("ARRDELAY") < limit, distance < 0])


def cancelled_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.value_counts(staged(spark, source_dir), "CANCELLED")


def sample_derived_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.sample_derived(view(spark, source_dir))


def verify_distance_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.verify_distance_bins(view(spark, source_dir))


def verify_delay_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.verify_flag(view(spark, source_dir), F.col("DEPDELAY") > 15, "DEPDELAYGT15")


def sample_redeye_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.sample_redeyes(view(spark, source_dir))


def check_view_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staged(spark, source_dir)
    dims = D.build_dim_airline(stg), D.build_dim_airport(stg), D.build_dim_date(stg)
    # Only the schema is read, so nothing runs and no dimension needs counting.
    wide = W.flights_view(W.build_fact_flights(stg), *dims, dimension_rows=(0, 0, 0))
    return Q.check_schema(spark, wide, VIEW_COLUMNS)


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    dims = (s.dim_airline, s.dim_airport, s.dim_date)
    airline, airport, calendar = (W.sized_broadcast(d, rows=n) for d, n in zip(dims, s.dimension_rows))
    return Q.orphan_counts(
        s.fact,
        [
            ("AIRLINE", airline, "AIRLINE"),
            ("ORIGAIRPORT", airport, "AIRPORT"),
            ("DESTAIRPORT", airport, "AIRPORT"),
            ("FLIGHTDATE", calendar, "DATE"),
        ],
    )


def inspect_dimension_names(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    both = Q.inspect_dimension(s.dim_airline, "airline", "AIRLINENAME", "AIRLINE").unionByName(
        Q.inspect_dimension(s.dim_airport, "airport", "AIRPORTNAME", "AIRPORT")
    )
    return both.orderBy(*[F.col(c).asc_nulls_last() for c in ("DIMENSION", "NAME", "CODE")])


def completeness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.completeness_report(staged(spark, source_dir))


def validity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.validity_report(staged(spark, source_dir))


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    parsed = LD.parse_landed_lines(landed(spark, source_dir))
    return Q.quality_scorecard(s.staging, parsed, s.fact, s.dim_airline, s.dim_airport)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate verdicts per column; the view is published only when every column passes."""
    return publish_if_sound(warehouse(spark, "gate"), staged(spark, source_dir))[0]


def publish_if_sound(store: TB.TableStore, flights: DataFrame) -> tuple[DataFrame, int | None]:
    """Run the gate over one load and publish its view only if every column passes and no dimension key repeats.

    Returns the stored verdicts and the rows of the published view. A load that is held leaves the published view as
    it was.
    """
    verdicts = store.replace("QUALITY_GATE", Q.quality_gate(flights))
    if not verdicts.where(~F.col("PASSED")).isEmpty():
        return verdicts, None
    built = build_star(store.spark, flights, "gated-star", store_fact=True)
    if not keys_are_unique(built.dim_airline, built.dim_airport):
        return verdicts, None
    publish(store, built.view)
    return verdicts, store.rows[VIEW_NAME]


def cleansing_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.cleansing_impact(staged(spark, source_dir))


def data_freshness(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    return Q.freshness(W.build_fact_flights(staged(spark, source_dir)), "FLIGHTDATE", as_of)


def date_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.date_gaps(W.build_fact_flights(staged(spark, source_dir)))


def table_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return Q.table_sizes(
        [
            (STAGING_TABLE, s.staging),
            (FACT_TABLE, s.fact),
            (DIM_AIRLINE_TABLE, s.dim_airline),
            (DIM_AIRPORT_TABLE, s.dim_airport),
            (DIM_DATE_TABLE, s.dim_date),
        ]
    )


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, bytes and files of every stored table: those of the lasting warehouse, each version by itself,
    where there is one, else the raw tables. Nothing is built."""
    root = lasting_root(spark)
    if root and (names := TB.TableStore(spark, root).names()):
        store = TB.TableStore(spark, root)
        return TB.table_inventory(spark, [f"{root}/{name}/{change}" for name in names for change in store.changes(name)])
    return TB.table_inventory(spark, [f"{source_dir.rstrip('/')}/*.parquet"])


def clustering_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored fact file: its date range, rows and how many other files' ranges overlap it."""
    path = workspace(spark, "fact-clustered")
    write_fact_by_date(spark, source_dir, path)
    return TB.clustering_report(spark.read.parquet(path), "FLIGHTDATE")


# -- reports ---------------------------------------------------------------------------------
def airline_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.airline_summary(view(spark, source_dir))


def delay_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.delay_by_distance(view(spark, source_dir))


def distance_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.distance_share(view(spark, source_dir))


def airline_delay_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.airline_delay_rate(view(spark, source_dir))


def redeye_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.redeye_routes(view(spark, source_dir))


def daily_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.daily_on_time(view(spark, source_dir))


def route_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.route_analysis(view(spark, source_dir))


def distance_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.distance_segmentation(view(spark, source_dir))


def calendar_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.calendar_series(view(spark, source_dir))


def busiest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.busiest_routes(view(spark, source_dir))


def worst_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.worst_airlines(view(spark, source_dir))


def cancellation_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.cancellation_by_distance(view(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_trend(view(spark, source_dir))


def quarterly_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.quarterly_on_time(view(spark, source_dir))


def flight_kpis_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.flight_kpis(view(spark, source_dir))


def flight_kpis_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.flight_kpis(view(spark, source_dir), ["DAYOFWEEK", "DAYNAME", "ISWEEKEND"])


def arrival_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.arrival_performance(view(spark, source_dir))


def delay_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.delay_by_hour(view(spark, source_dir))


def route_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.route_reliability(view(spark, source_dir))


def airport_delay_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.airport_delay_rates(view(spark, source_dir))


def airline_distance_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.airline_distance_mix(view(spark, source_dir))


def airline_vs_industry(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.airline_vs_industry(view(spark, source_dir))


def hub_vs_spoke(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.hub_vs_spoke(view(spark, source_dir))


def daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return A.daily_series(s.fact, s.dim_date)


def flight_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.flight_duration(W.build_fact_flights(staged(spark, source_dir)))


def aircraft_turnarounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.aircraft_turnarounds(staged(spark, source_dir))


def airport_hourly_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.airport_hourly_movements(W.build_fact_flights(staged(spark, source_dir)))


def route_distance_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.route_distance_mix(view(spark, source_dir))


def schedule_block_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.schedule_block_times(staged(spark, source_dir))


def utc_flight_times(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = W.build_fact_flights(staged(spark, source_dir))
    return W.add_utc_times(fact, read_table(spark, source_dir, "airport_zones"))


def airline_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.airline_monthly_scorecard(view(spark, source_dir))


def state_delay_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.state_delay_rates(view(spark, source_dir))


def airline_distance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.airline_distance_quantiles(view(spark, source_dir))


def airline_fleet_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.airline_fleet_size(staged(spark, source_dir))


# -- slowly changing dimensions ------------------------------------------------------------------
AIRLINE_ATTRS = ["AIRLINENAME", "NOTES"]
AIRPORT_ATTRS = ["AIRPORTNAME", "CITY", "STATE"]


def airline_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.airline_change_attributes(read_table(spark, source_dir, "airline_changes"))


def airport_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.airport_change_attributes(read_table(spark, source_dir, "airport_changes"))


def stored_dimension(store: TB.TableStore, name: str, built: DataFrame) -> DataFrame:
    """The warehouse's dimension; that of a new warehouse is built from staging."""
    return store.read(name) if store.exists(name) else store.replace(name, built)


def upsert_airline_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    store = warehouse(spark, "scd1-airline")
    target = stored_dimension(store, DIM_AIRLINE_TABLE, D.build_dim_airline(staged(spark, source_dir)))
    updated = S.scd1_upsert(target, airline_changes(spark, source_dir), "AIRLINE", AIRLINE_ATTRS)
    return store.replace(DIM_AIRLINE_TABLE, updated)


def upsert_airport_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    store = warehouse(spark, "scd1-airport")
    target = stored_dimension(store, DIM_AIRPORT_TABLE, D.build_dim_airport(staged(spark, source_dir)))
    updated = S.scd1_upsert(target, airport_changes(spark, source_dir), "AIRPORT", AIRPORT_ATTRS)
    return store.replace(DIM_AIRPORT_TABLE, updated)


def airline_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.scd2_history(airline_changes(spark, source_dir), "AIRLINE", AIRLINE_ATTRS)


def airport_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.scd2_history(airport_changes(spark, source_dir), "AIRPORT", AIRPORT_ATTRS)


def dimension_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TB.TableStore(spark, workspace(spark, "dim-changes"))
    old = store.replace(DIM_AIRLINE_TABLE, D.build_dim_airline(staged(spark, source_dir)))
    new = store.replace(DIM_AIRLINE_TABLE, S.scd1_upsert(old, airline_changes(spark, source_dir), "AIRLINE", AIRLINE_ATTRS))
    return S.dimension_changes(old, new, "AIRLINE")


def flights_with_airline_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = W.build_fact_flights(staged(spark, source_dir)).select("TRANSACTIONID", "FLIGHTDATE", "AIRLINE")
    history = airline_history_scd2(spark, source_dir)
    joined = S.as_of_join(fact, history, "AIRLINE", S.utc_midnight(F.col("FLIGHTDATE")), AIRLINE_ATTRS)
    return joined.select(
        "TRANSACTIONID",
        "FLIGHTDATE",
        "AIRLINE",
        F.col("AIRLINENAME").alias("AIRLINENAME_AT_FLIGHT"),
        F.col("NOTES").alias("NOTES_AT_FLIGHT"),
    )


def historical_flights_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both type 2 dimensions and publish the view over them, ``VW_FLIGHTS_HISTORICAL``; returns its rows."""
    store = warehouse(spark, "historical")
    airlines = store.replace(AIRLINE_HISTORY_TABLE, airline_history_scd2(spark, source_dir))
    airports = store.replace(AIRPORT_HISTORY_TABLE, airport_history_scd2(spark, source_dir))
    fact = W.build_fact_flights(staged(spark, source_dir))
    return publish(store, W.historical_view(fact, airlines, airports), HISTORICAL_VIEW_NAME)
