"""Incremental loading and continuously maintained statistics with Structured Streaming.

Landed files arrive in a landing folder in the lines layout (one Parquet file
per landed file, columns ``FILE_NAME``, ``LINE_NO``, ``LANDED_AT``, ``LINE``).
The file stream source hands each new file to exactly one micro-batch and keeps
its progress in the checkpoint, so stopping and restarting neither loses nor
repeats files.

Batch writes are idempotent by batch id: every output of batch *n* goes to its
own ``batch_id=n`` folder, written in overwrite mode, so a replayed batch
rewrites the same rows instead of adding them twice.  A ledger of the line
ranges loaded from each file makes sure a line is loaded once even if its file
lands again or in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.warehouse import build_fact_flights
from contrail.schemas import STAGING_COLUMNS, STAGING_NAMES, STAGING_TABLE
from contrail.sources.landed import number_lines, text_with_metadata
from contrail.sources.loader import accepted_records, load_counts, parse_landed_lines, rejected_records

LINES_SCHEMA = "FILE_NAME string, LINE_NO int, LANDED_AT timestamp, LINE string"


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of landed lines, oldest landed files first."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of all ``batch_id=*`` folders under ``path``."""
    fs, p = _fs(spark, path)
    return spark.read.option("basePath", path).parquet(path) if fs.exists(p) else None


LEDGER_BUCKETS = 64
RANGE_LINES = 100_000


def file_bucket() -> Column:
    return F.pmod(F.xxhash64("FILE_NAME"), F.lit(LEDGER_BUCKETS)).cast("int").alias("file_bucket")


def line_ranges(lines: DataFrame) -> DataFrame:
    """Runs of consecutive line numbers: ``FILE_NAME``, ``FIRST_LINE`` and ``LAST_LINE``.

    A file's lines are numbered in stretches of 100,000, so a file of any length is spread over tasks.
    """
    stretch = F.floor(F.col("LINE_NO") / RANGE_LINES).alias("_stretch")
    placed = lines.select("FILE_NAME", "LINE_NO", stretch)
    place = F.row_number().over(Window.partitionBy("FILE_NAME", "_stretch").orderBy("LINE_NO"))
    runs = placed.withColumn("_run", F.col("LINE_NO") - place).groupBy("FILE_NAME", "_stretch", "_run")
    return runs.agg(F.min("LINE_NO").alias("FIRST_LINE"), F.max("LINE_NO").alias("LAST_LINE")).drop("_stretch", "_run")


class IncrementalLoader:
    """Loads newly landed files into staging as they arrive.

    Outputs under ``root``: ``staging`` (accepted rows), ``quarantine``
    (rejected lines with reasons), ``load_history`` (per-file counts of each
    batch, files with only a header included) and ``parsed`` (every line taken
    in), each partitioned by batch id; and ``ledger``, the ranges of lines taken
    in, partitioned by a hash of the file name so that a batch reads the entries
    of its own files, however long the history is.
    """

    def __init__(self, spark: SparkSession, root: str, table_name: str = STAGING_TABLE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_name = table_name

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Load the batch's lines that no earlier batch has loaded; each line of a file counts once.

        A file may arrive in parts, within a batch or over several.
        """
        fresh = self._not_loaded(lines.dropDuplicates(["FILE_NAME", "LINE_NO"]), batch_id).persist()
        try:
            ranges = line_ranges(fresh).withColumns({"file_bucket": file_bucket(), "batch_id": F.lit(batch_id)})
            (
                ranges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("file_bucket", "batch_id").parquet(self._path("ledger"))
            )
            parsed_path = self._path("parsed", batch_id)
            parse_landed_lines(fresh).write.mode("overwrite").parquet(parsed_path)
            parsed = self.spark.read.parquet(parsed_path)
            accepted_records(parsed).write.mode("overwrite").parquet(self._path("staging", batch_id))
            rejected_records(parsed).write.mode("overwrite").parquet(self._path("quarantine", batch_id))
            headers = fresh.where("LINE_NO = 1")
            load_counts(parsed, self.table_name, lines=headers).write.mode("overwrite").parquet(self._path("load_history", batch_id))
        finally:
            fresh.unpersist()

    def _not_loaded(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """The lines outside all ranges that earlier batches have taken in."""
        fs, _ = _fs(self.spark, self.root)
        buckets = [f"{self._path('ledger')}/file_bucket={r[0]}" for r in lines.select(file_bucket()).distinct().collect()]
        known = [b for b in buckets if fs.exists(_fs(self.spark, b)[1])]
        if not known:
            return lines
        ledger = self.spark.read.option("basePath", self._path("ledger")).parquet(*known).where(F.col("batch_id") < batch_id)
        ledger = ledger.select(F.col("FILE_NAME").alias("_file"), "FIRST_LINE", "LAST_LINE")
        return lines.join(ledger, (F.col("FILE_NAME") == F.col("_file")) & F.col("LINE_NO").between(F.col("FIRST_LINE"), F.col("LAST_LINE")), "left_anti")

    def run(self, landing_dir: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
        """Start the stream; with ``available_now`` it stops once every landed file is loaded."""
        writer = (
            landed_stream(self.spark, landing_dir, files_per_batch)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run_files(self, landing_dir: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
        """Stream raw delimited files (gzip or plain) from ``landing_dir``.

        The file source hands whole files to a batch, so each batch numbers its
        files' lines itself and then loads them like landed lines.
        """

        def load(batch: DataFrame, batch_id: int) -> None:
            self.process_batch(number_lines(batch), batch_id)

        stream = text_with_metadata(
            self.spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(landing_dir)
        )
        writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def staging(self) -> DataFrame:
        df = _read_batches(self.spark, self._path("staging"))
        if df is None:
            return self.spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind, _ in STAGING_COLUMNS))
        return df.select(*STAGING_NAMES)

    def quarantine(self) -> DataFrame | None:
        return _read_batches(self.spark, self._path("quarantine"))

    def load_history(self) -> DataFrame | None:
        return _read_batches(self.spark, self._path("load_history"))


STATS_KEYS = ["FLIGHTDATE", "AIRLINE"]


def daily_stats_state(fact: DataFrame) -> DataFrame:
    """Per (flight date, airline) running sums: flights, delay sum and count, delayed flights."""
    return fact.groupBy(*STATS_KEYS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.col("DEPDELAY").cast("double")).alias("_delay_sum"),
        F.count("DEPDELAY").alias("_delay_n"),
        F.sum(F.col("DEPDELAYGT15").cast("bigint")).alias("delayed_count"),
    )


class DailyStatsMaintainer:
    """Keeps per-day, per-carrier statistics current as landed files stream in.

    The streaming aggregate keeps its running sums in the checkpointed state
    store, with no watermark, so late flights update their own day however late
    they arrive.  Each micro-batch emits only the groups it changed; they
    replace their old rows in a new snapshot version ``v<batch id>``, written
    from the previous version, so a replayed batch rewrites the same version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for s in fs.listStatus(p):
            name = s.getPath().getName()
            if name.startswith("v") and name[1:].isdigit() and fs.exists(s.getPath().suffix("/_SUCCESS")):
                out.append(int(name[1:]))
        return sorted(out)

    def process_batch(self, updated: DataFrame, batch_id: int) -> None:
        earlier = [v for v in self._versions() if v < batch_id]
        target = f"{self.root}/v{batch_id}"
        if earlier:
            previous = self.spark.read.parquet(f"{self.root}/v{earlier[-1]}")
            cond = None
            for k in STATS_KEYS:
                c = previous[k].eqNullSafe(updated[k])
                cond = c if cond is None else (cond & c)
            kept = previous.join(updated, cond, "left_anti")
            merged = kept.unionByName(updated)
        else:
            merged = updated
        merged.write.mode("overwrite").parquet(target)

    def run(self, landing_dir: str, checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
        lines = landed_stream(self.spark, landing_dir, files_per_batch)
        fact = build_fact_flights(accepted_records(parse_landed_lines(lines)))
        writer = (
            daily_stats_state(fact)
            .writeStream.outputMode("update")
            .foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        state = self.spark.read.parquet(f"{self.root}/v{versions[-1]}")
        return state.select(
            *STATS_KEYS,
            F.col("flights").cast("bigint"),
            F.when(F.col("_delay_n") > 0, F.col("_delay_sum") / F.col("_delay_n")).alias("avg_delay"),
            F.col("delayed_count").cast("bigint"),
        )
