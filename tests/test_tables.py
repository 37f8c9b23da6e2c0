"""Stored tables: replacement between runs, partition layout, lookup filters, load history and single scans."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from contrail.plans import jobs
from contrail.sources import tables as TB
from contrail.sources.loader import load_counts, parse_landed_lines
from tests.helpers import bag
from tests.test_loader import BASE, lines_frame
from tests.test_plans import plan_text


def test_a_lasting_warehouse_replaces_snapshots_and_keeps_its_log(spark, small_dir, tmp_path):
    spark.conf.set("contrail.warehouse.dir", str(tmp_path))
    try:
        first = bag(jobs.daily_summary_snapshot(spark, small_dir).collect())
        jobs.daily_summary_snapshot(spark, small_dir)
        jobs.build_fact_flights(spark, small_dir)
        jobs.build_fact_flights(spark, small_dir)
    finally:
        spark.conf.unset("contrail.warehouse.dir")
    store = TB.TableStore(spark, str(tmp_path))
    assert bag(store.read("daily_summary").collect()) == first
    assert store.path("daily_summary").endswith("v00000002") and store.path("FACT_FLIGHTS").endswith("v00000002")
    assert TB.refresh_history(store.read("refresh_log")).first().RUNS == 2


def test_partitioned_write_keeps_other_partitions_in_few_files(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(0, 4000, numPartitions=8).withColumn("part", F.col("id") % 4)
    TB.write_partitioned(rows, path, ["part"])
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert len(files) == 4
    TB.write_partitioned(spark.range(3).withColumn("part", F.lit(2).cast("long")), path, ["part"])
    counts = {r["part"]: r["count"] for r in spark.read.parquet(path).groupBy("part").count().collect()}
    assert counts == {0: 1000, 1: 1000, 2: 3, 3: 1000}


def test_lookup_files_hold_bloom_filters(spark, tmp_path):
    path = str(tmp_path / "lookup")
    rows = spark.range(1000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7).alias("other"))
    TB.write_for_lookup(rows, path, "key", ["key"], spread=["other"])
    found = duckdb.sql(f"SELECT path_in_schema, bool_and(bloom_filter_offset IS NOT NULL) FROM parquet_metadata('{path}/*/*.parquet') GROUP BY 1")
    assert dict(found.fetchall())["key"] is True


def test_clustered_write_makes_ranges_for_its_input(spark, tmp_path):
    path = str(tmp_path / "clustered")
    TB.write_clustered(spark.range(10_000), path, ["id"], input_bytes=12 * TB.CLUSTERED_TASK_BYTES)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 12


def test_files_with_only_a_header_are_in_the_history(spark):
    lines = lines_frame(spark, [BASE, ""], "full").unionByName(lines_frame(spark, [], "header-only"))
    history = load_counts(parse_landed_lines(lines), lines=lines).collect()
    found = {r.FILE_NAME: (r.ROW_PARSED, r.ROW_COUNT, r.ERROR_COUNT, r.STATUS) for r in history}
    assert found == {"full": (2, 1, 1, "PARTIALLY_LOADED"), "header-only": (0, 0, 0, "LOADED")}


def test_orphans_are_counted_in_one_broadcast_scan(spark, small_dir):
    plan = plan_text(jobs.orphan_counts(spark, small_dir))
    assert plan.count("staged_flights.parquet") == 1
    assert "SortMergeJoin" not in plan
