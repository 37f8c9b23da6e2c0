"""Table sinks: versioned Parquet tables, merges, snapshots and storage layouts.

Spark's Parquet tables take no ``MERGE``, constraints or in-place replacement of
a table that is being read.  :class:`TableStore` therefore writes every
replacement and every addition as a new numbered folder and commits it by
Spark's ``_SUCCESS`` marker.  Readers take the newest committed replacement and
the additions after it, so a failed or half-written change is never read and a
read-modify-write never reads its own output.

A store's root should be shared storage that every executor sees, such as the
cluster's checkpoint folder (see :func:`contrail.plans.jobs.workspace`).
"""

from __future__ import annotations

import datetime as _dt
import math
import re
import time
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

_CHANGE = re.compile(r"^([va])(\d{8})$")


class TableStore:
    """Named tables under one root folder.

    A table's changes are folders in one numbered order: ``v`` and a number holds the whole table, ``a`` and a
    number rows added since.  One job at a time may change a table; of two that take the same number, the second
    fails.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Row counts of the last change written to each table through this store, observed during the write.
        self.rows: dict[str, int] = {}
        self.metrics: dict[str, dict] = {}

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _folders(self, path: str) -> list:
        fs, p = self._fs_path(path)
        return [status.getPath() for status in fs.listStatus(p)] if fs.exists(p) else []

    def changes(self, name: str, committed: bool = True) -> list[str]:
        """The folders of a table's changes in their order."""
        found = [p for p in self._folders(f"{self.root}/{name}") if _CHANGE.match(p.getName())]
        if committed:
            found = [p for p in found if self._fs_path(p.toString())[0].exists(p.suffix("/_SUCCESS"))]
        return sorted((p.getName() for p in found), key=lambda change: change[1:])

    def current(self, name: str) -> list[str]:
        """The changes that make up the table as it stands: the newest whole version and what was added since."""
        changes = self.changes(name)
        whole = [i for i, change in enumerate(changes) if change.startswith("v")]
        return changes[whole[-1] :] if whole else changes

    def version(self, name: str) -> str | None:
        """The table's newest change."""
        return (self.changes(name) or [None])[-1]

    def names(self) -> list[str]:
        """The tables that have a committed change."""
        return sorted(name for name in (p.getName() for p in self._folders(self.root)) if self.changes(name))

    def path(self, name: str) -> str:
        """Folder of the newest whole version of ``name``."""
        current = self.current(name)
        if not current or not current[0].startswith("v"):
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self.root}/{name}/{current[0]}"

    def exists(self, name: str) -> bool:
        return bool(self.changes(name))

    def read(self, name: str) -> DataFrame:
        """The table as it stands."""
        current = self.current(name)
        if not current:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(*(f"{self.root}/{name}/{change}" for change in current))

    def added_since(self, name: str, version: str) -> DataFrame:
        """The rows added to a table after one of its changes, while no other change replaced the table."""
        later = [change for change in self.current(name) if change[1:] > version[1:]]
        schema = self.spark.read.parquet(f"{self.root}/{name}/{version}").schema
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{name}/{change}" for change in later)) if later else self.spark.createDataFrame([], schema)

    def _write(self, kind: str, name: str, df: DataFrame, partition_by: Iterable[str], metrics: dict[str, Column] | None) -> DataFrame:
        """Write the next change; the row count and ``metrics`` are observed meanwhile, without a second scan."""
        number = int((self.changes(name, committed=False) or ["v0"])[-1][1:]) + 1
        target = f"{self.root}/{name}/{kind}{number:08d}"
        observation = Observation(f"rows_{name}_{number}_{int(time.time() * 1e6)}")
        observed = [F.count(F.lit(1)).alias("rows")] + [c.alias(k) for k, c in (metrics or {}).items()]
        df.observe(observation, *observed).write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
        values = observation.get
        self.rows[name] = int(values["rows"])
        self.metrics[name] = {k: values[k] for k in (metrics or {})}
        # The schema is known, so no job needs to read it from the files, of which an empty table may have none.
        return self.spark.read.schema(df.schema).parquet(target)

    def replace(self, name: str, df: DataFrame, partition_by: Iterable[str] = (), metrics: dict[str, Column] | None = None) -> DataFrame:
        """Write ``df`` as the whole table from now on and return the stored rows."""
        return self._write("v", name, df, partition_by, metrics)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to a table, which need not exist, and return them as stored."""
        return self._write("a", name, df, (), None)


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select and cast ``df`` to a table layout."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def append_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """``INSERT ... SELECT`` by column list: add the rows in the table's column order and types."""
    return store.append(name, conform(df, store.read(name).dtypes))


# Largest number of distinct new keys broadcast into the scan of the merge target.
BROADCAST_MERGE_KEYS = 2_000_000


def shared_keys(target: DataFrame, source: DataFrame, keys: list[str], broadcast_keys: int = BROADCAST_MERGE_KEYS) -> DataFrame:
    """The distinct keys that both tables hold, without those with a NULL part."""
    wanted = source.select(*keys).dropna().distinct()
    wanted = F.broadcast(wanted) if wanted.count() <= broadcast_keys else wanted
    return target.select(*keys).join(wanted, keys, "left_semi").distinct()


def missing_rows(
    target: DataFrame, source: DataFrame, keys: list[str], broadcast_keys: int = BROADCAST_MERGE_KEYS, held: DataFrame | None = None
) -> DataFrame:
    """The source rows that an insert-only merge adds to the target: those whose key is new.

    Source rows with a NULL key part or a key already in the target are dropped
    (never an update); several source rows with one new key are all inserted.
    Merging the same source again adds nothing.

    The source (newly loaded rows) is normally far smaller than the target.
    When its distinct keys number at most ``broadcast_keys`` they are
    broadcast into the scan of the target, which then yields only the target
    keys that collide, without shuffling the target.  Otherwise the target's
    keys are deduplicated (partially, before the shuffle) and anti-joined.

    A caller that merges many sources in a row can look their keys up in the
    target once (:func:`shared_keys`) and pass as ``held`` every key that the
    target may share with this source; the target itself is then not read.
    """
    stored = target if held is None else held
    candidates = source.dropna(subset=keys)
    source_keys = candidates.select(*keys).distinct()
    if source_keys.count() <= broadcast_keys:
        known = stored.select(*keys).join(F.broadcast(source_keys), keys, "left_semi").distinct()
    else:
        known = stored.select(*keys).dropna(subset=keys).distinct()
    return candidates.join(known, keys, "left_anti").select(*target.columns)


def merge_insert_missing(store: TableStore, name: str, source: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-only merge into a stored table (see :func:`missing_rows`); returns the whole table.

    Only the new rows are written, as an addition; the files of the rows already there stay as they are.
    """
    target = store.read(name)
    return target.unionByName(store.append(name, missing_rows(target, source, keys)))


# Input bytes that one task of a clustered write sorts and stores.
CLUSTERED_TASK_BYTES = 512 * 1024**2


def write_clustered(
    df: DataFrame,
    path: str,
    cols: list[str],
    options: dict[str, str] | None = None,
    spread: list[str] | None = None,
    input_bytes: int = 0,
    partition_by: Iterable[str] = (),
) -> None:
    """Lay rows out by ``cols`` for range scans: range-partitioned, sorted within files.

    Each output file then covers a narrow key range, so Parquet min/max
    statistics let a range filter skip most files and row groups.  ``spread``
    columns extend the range key so that one hot value of ``cols`` (a day
    holding a large share of all rows) is split over several files instead of
    landing in one task; files stay ordered by ``cols``.

    Adaptive execution merges small ranges but never splits large ones, so
    inputs whose ``input_bytes`` would overfill the session's shuffle partitions
    get as many ranges as they need.
    """
    keys = list(cols) + list(spread or [])
    ranges = [F.col(c).asc_nulls_last() for c in keys]
    needed = math.ceil(input_bytes / CLUSTERED_TASK_BYTES)
    if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        laid_out = df.repartitionByRange(needed, *ranges)
    else:
        laid_out = df.repartitionByRange(*ranges)
    writer = laid_out.sortWithinPartitions(*keys).write
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    # A new table: an existing path is refused rather than replaced.
    writer.mode("errorifexists").partitionBy(*partition_by).parquet(path)


LOOKUP_BUCKETS = 64
LOOKUP_BUCKET = "LOOKUP_BUCKET"


def lookup_bucket(key: Column) -> Column:
    """The partition of a lookup layout that holds a key."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(LOOKUP_BUCKETS)).cast("int")


def write_for_lookup(
    df: DataFrame, path: str, key: str, bloom_cols: list[str], spread: list[str] | None = None, input_bytes: int = 0
) -> None:
    """Write a layout for equality lookups: partitioned by a hash of ``key``, clustered by it within each
    partition and with Parquet bloom filters on ``bloom_cols``.

    A lookup lists only the partitions of its keys; within these, statistics and bloom filters skip files and row
    groups.  ``spread`` and ``input_bytes`` are those of :func:`write_clustered`."""
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in bloom_cols}
    bucketed = df.withColumn(LOOKUP_BUCKET, lookup_bucket(F.col(key)))
    write_clustered(bucketed, path, [LOOKUP_BUCKET, key], options, spread, input_bytes, partition_by=[LOOKUP_BUCKET])


def lookup(table: DataFrame, key: str, ids: list[str] | DataFrame) -> DataFrame:
    """Rows of a lookup layout whose ``key`` equals one of ``ids``, every repeat included.

    Only the partitions that can hold the ids are read: at most 64 partition numbers pass through the Spark driver.
    The ids of a list become an ``IN`` filter that reaches the Parquet scan; those of a DataFrame a semi join, however
    many they are.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias(key)).distinct()
        match = lambda rows: rows.join(wanted, key, "left_semi")
    else:
        wanted = table.sparkSession.createDataFrame([(i,) for i in ids], f"`{key}` {dict(table.dtypes)[key]}")
        match = lambda rows: rows.where(F.col(key).isin(list(ids)))
    buckets = [r[0] for r in wanted.select(lookup_bucket(F.col(key))).distinct().collect()]
    return match(table.where(F.col(LOOKUP_BUCKET).isin(buckets))).select(*(c for c in table.columns if c != LOOKUP_BUCKET))


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Partitioned write that replaces only the partitions present in ``df``.

    Replacing those partitions is the purpose of the operation; partitions the
    input does not hold are left untouched.  NULL partition values are stored
    in a partition of their own.  Rows are gathered by partition first, and large
    partitions split again, so each holds few files.
    """
    (
        df.hint("rebalance", *by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def archive_split(fact: DataFrame, as_of: _dt.date | str = "2023-06-30", years: int = 5, col: str = "FLIGHTDATE") -> DataFrame:
    """Tag rows ``archive`` when ``col`` is before ``as_of`` minus ``years`` calendar
    years (day clamped to the month's end), else ``current``; NULL dates stay current."""
    cutoff = F.add_months(F.lit(as_of).cast("date"), -12 * years)
    tier = F.when(F.col(col) < cutoff, F.lit("archive")).otherwise(F.lit("current"))
    return fact.withColumn("TIER", tier)


REFRESH_LOG_COLUMNS = ["REFRESH_ID", "SNAPSHOT_NAME", "STARTED_AT", "FINISHED_AT", "STATUS", "ROW_COUNT", "TRIGGERED_BY"]


def materialize(store: TableStore, name: str, df: DataFrame, log_name: str = "refresh_log", triggered_by: str = "manual") -> DataFrame:
    """Store a snapshot of ``df`` as the next version of ``name`` and log the refresh.

    The row count comes from an observation of the write itself, so the
    snapshot is not scanned again.  Running it again is the manual refresh.
    """
    started = _dt.datetime.now(_dt.timezone.utc)
    status, rows = "SUCCEEDED", None
    try:
        stored = store.replace(name, df)
        rows = store.rows[name]
    except Exception:
        status = "FAILED"
        raise
    finally:
        finished = _dt.datetime.now(_dt.timezone.utc)
        entry = store.spark.createDataFrame(
            [(int(started.timestamp() * 1e6), name, started, finished, status, rows, triggered_by)],
            "REFRESH_ID bigint, SNAPSHOT_NAME string, STARTED_AT timestamp, FINISHED_AT timestamp, "
            "STATUS string, ROW_COUNT bigint, TRIGGERED_BY string",
        )
        store.append(log_name, entry)
    return stored


def refresh_months(store: TableStore, name: str, fact: DataFrame, summarise: Callable[[DataFrame], DataFrame], months: list[_dt.date], day: str = "FLIGHTDATE") -> DataFrame:
    """Refresh a daily snapshot after the facts of some months have changed.

    ``summarise`` runs over the facts of these months only (``months`` holds their first days); the snapshot's rows of
    all other days, and those without a date, are carried over.
    """
    changed = F.coalesce(F.trunc(day, "month").isin(months), F.lit(False))
    spans = [(F.col(day) >= F.lit(m)) & (F.col(day) < F.add_months(F.lit(m), 1)) for m in months]
    rows = fact.where(reduce(Column.__or__, spans, F.lit(False)))  # a plain range, so that it reaches the scan
    return materialize(store, name, store.read(name).where(~changed).unionByName(summarise(rows)))


def refresh_days(store: TableStore, name: str, fact: DataFrame, summarise: Callable[[DataFrame], DataFrame], days: list[_dt.date | None], day: str = "FLIGHTDATE") -> DataFrame:
    """Refresh a daily snapshot after the facts of some days have changed; None stands for those without a date."""
    changed = F.when(F.col(day).isNull(), F.lit(None in days)).otherwise(F.col(day).isin([d for d in days if d is not None]))
    return materialize(store, name, store.read(name).where(~changed).unionByName(summarise(fact.where(changed))))


def refresh_history(log: DataFrame, name: str | None = None) -> DataFrame:
    """Per snapshot: its latest run (largest ``STARTED_AT``, then ``REFRESH_ID``) with
    outcome and row count, the number of runs and failures, and the last success."""
    if name is not None:
        log = log.where(F.col("SNAPSHOT_NAME") == name)
    order = F.struct("STARTED_AT", "REFRESH_ID")
    latest = F.max_by(F.struct("REFRESH_ID", "STARTED_AT", "FINISHED_AT", "STATUS", "ROW_COUNT"), order)
    summary = log.groupBy("SNAPSHOT_NAME").agg(
        latest.alias("_latest"),
        F.count(F.lit(1)).alias("RUNS"),
        F.count(F.when(F.col("STATUS") == "FAILED", F.lit(1))).alias("FAILED_RUNS"),
        F.max(F.when(F.col("STATUS") == "SUCCEEDED", F.col("FINISHED_AT"))).alias("LAST_SUCCESS_AT"),
    )
    return summary.select(
        "SNAPSHOT_NAME",
        "_latest.REFRESH_ID",
        "_latest.STARTED_AT",
        "_latest.FINISHED_AT",
        "_latest.STATUS",
        "_latest.ROW_COUNT",
        F.col("RUNS").cast("bigint"),
        F.col("FAILED_RUNS").cast("bigint"),
        "LAST_SUCCESS_AT",
    )


def table_storage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Stored bytes and number of data files of a table (metadata calls on the file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    marker = fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
    return int(summary.getLength()), int(summary.getFileCount()) - int(marker)


def table_inventory(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Rows, bytes and files of each stored table and version, with the version that readers see last.

    ``folders`` are those of a :class:`TableStore`'s changes, or Parquet tables named ``<table>.parquet`` (no
    ``VERSION``).  One scan over all files reads no column, so the row counts come from the Parquet footers.
    """
    scan = spark.read.schema("_none int").option("recursiveFileLookup", "true").parquet(*folders)
    files = scan.groupBy(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes")).count()
    change = r"/([^/]+)/([va][0-9]{8})/[^/]*"
    version = F.regexp_extract("_file", change, 2)
    name = F.when(version != "", F.regexp_extract("_file", change, 1)).otherwise(F.regexp_extract("_file", r"/([^/]+)\.parquet(?:/|$)", 1))
    return files.groupBy(name.alias("TABLE_NAME"), F.nullif(version, F.lit("")).alias("VERSION")).agg(
        F.sum("count").alias("ROW_COUNT"), F.sum("_bytes").alias("STORED_BYTES"), F.count(F.lit(1)).alias("FILE_COUNT")
    )


def clustering_report(stored: DataFrame, col: str) -> DataFrame:
    """How well a stored table is clustered by ``col``: one row per data file.

    ``FILE_NAME``, ``ROWS``, ``MIN_VALUE`` and ``MAX_VALUE`` of the file, and
    ``OVERLAPPING_FILES``: the other files whose [min, max] range intersects
    it.  A well-clustered table has few overlaps, so a range filter reads few
    files.  Overlaps are counted without pairing files: for a file f they are
    the files starting on or before f's max minus those ending before f's
    min, read from running counts over the distinct range bounds.
    """
    files = (
        stored.select(F.col("_metadata.file_name").alias("FILE_NAME"), F.col(col).alias("_v"))
        .groupBy("FILE_NAME")
        .agg(F.count(F.lit(1)).alias("ROWS"), F.min("_v").alias("MIN_VALUE"), F.max("_v").alias("MAX_VALUE"))
    )
    ranged = files.where(F.col("MIN_VALUE").isNotNull())
    bounds = (
        ranged.select(F.col("MIN_VALUE").alias("_b"), F.lit(1).alias("_starts"), F.lit(0).alias("_ends"))
        .unionByName(ranged.select(F.col("MAX_VALUE").alias("_b"), F.lit(0).alias("_starts"), F.lit(1).alias("_ends")))
        .groupBy("_b")
        .agg(F.sum("_starts").alias("_starts"), F.sum("_ends").alias("_ends"))
    )
    # One row per distinct bound value: bounded by the number of distinct values of col.
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    running = bounds.select(
        "_b",
        F.sum("_starts").over(upto).alias("_started_by"),
        F.coalesce(F.sum("_ends").over(before), F.lit(0)).alias("_ended_before"),
    )
    at_max = running.select(F.col("_b").alias("MAX_VALUE"), "_started_by")
    at_min = running.select(F.col("_b").alias("MIN_VALUE"), "_ended_before")
    out = files.join(at_max, "MAX_VALUE", "left").join(at_min, "MIN_VALUE", "left")
    overlaps = (F.col("_started_by") - F.col("_ended_before") - F.lit(1)).cast("bigint")
    return out.select(
        "FILE_NAME",
        F.col("ROWS").cast("bigint"),
        "MIN_VALUE",
        "MAX_VALUE",
        overlaps.alias("OVERLAPPING_FILES"),
    )
