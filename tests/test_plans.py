"""Physical plans: broadcast star joins, pushed filters, pruned scans, no Python in the hot path."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import analytics as A
from contrail.plans import jobs
from contrail.sources.loader import parse_landed_lines
from contrail.sources.tables import lookup, write_for_lookup


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_joins_broadcast_dimensions(spark, small_dir):
    plan = plan_text(A.airline_summary(jobs.view(spark, small_dir)))
    star_joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "Inner" in line]
    assert len(star_joins) == 4
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_prune_columns(spark, small_dir):
    plan = plan_text(A.airline_summary(jobs.view(spark, small_dir)))
    scan = [line for line in plan.splitlines() if "staged_flights" in line and "ReadSchema" in line]
    assert scan, plan
    for line in scan:
        read = line.split("ReadSchema: ")[1]
        assert "TAILNUM" not in read and "WHEELSOFF" not in read


def test_filters_reach_the_scan(spark, small_dir):
    stg = jobs.staged(spark, small_dir).where(F.col("AIRLINECODE") == "AA").select("TRANSACTIONID")
    plan = plan_text(stg)
    assert "PushedFilters: [IsNotNull(AIRLINECODE), EqualTo(AIRLINECODE,AA)]" in plan


def test_report_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = plan_text(A.airline_summary(jobs.view(spark, small_dir)))
    assert "partial_" in plan


def test_the_parse_of_landed_lines_compiles(spark, small_dir):
    """Methods of 8,000 bytes and more are only interpreted by the JVM; a size below 0 means that compiling failed."""
    parsed = parse_landed_lines(jobs.landed(spark, small_dir))
    stages = parsed._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and all(0 < size < 8000 for size in sizes)


def test_a_lookup_reads_only_the_partitions_of_its_ids(spark, tmp_path):
    path = str(tmp_path / "lookup")
    rows = spark.range(5000).select(F.col("id").cast("string").alias("key"), F.col("id").alias("other"))
    write_for_lookup(rows, path, "key", ["key"])
    for ids in (["17", "no such id"], spark.createDataFrame([("17",), ("no such id",)], "id string")):
        found = lookup(spark.read.parquet(path), "key", ids)
        assert [tuple(r) for r in found.collect()] == [("17", 17)]
        files = found.inputFiles()
        assert 0 < len({f.rsplit("/", 2)[1] for f in files}) <= 64
        scan = [line for line in plan_text(found).splitlines() if "PartitionFilters" in line]
        assert "LOOKUP_BUCKET" in scan[0].split("PartitionFilters: ")[1].split("]")[0]
