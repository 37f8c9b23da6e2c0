"""One warehouse that lasts between runs: each job sees what the jobs before it have changed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import analytics as A
from contrail.plans import jobs, refresh
from contrail.sources.tables import TableStore
from tests.helpers import bag
from tests.test_plans import plan_text


@pytest.fixture()
def store(spark, tmp_path):
    spark.conf.set("contrail.warehouse.dir", str(tmp_path))
    yield TableStore(spark, str(tmp_path))
    spark.conf.unset("contrail.warehouse.dir")


def test_jobs_in_a_row_share_one_staging_table(spark, small_dir, store):
    raw = jobs.read_table(spark, small_dir, "staged_flights")
    added = jobs.load_flight_files(spark, small_dir).count()
    assert added > 0 and store.read("STG_FLIGHTS_RAW").count() == raw.count() + added
    assert jobs.load_flight_files(spark, small_dir).count() == 0

    files = store.current("STG_FLIGHTS_RAW")
    merged = bag(jobs.merge_new_flights(spark, small_dir).collect())
    assert merged == bag(store.read("STG_FLIGHTS_RAW").collect()) and sum(merged.values()) == raw.count() + added
    assert store.current("STG_FLIGHTS_RAW")[: len(files)] == files

    keyed = refresh.enforce_flight_key(spark, small_dir)
    assert bag(keyed.drop("KEY_STATUS").collect()) == bag(store.read("STG_FLIGHTS_RAW").distinct().collect())

    restated = jobs.read_table(spark, small_dir, "restated_flights")
    expected = bag(refresh.corrected_staging(store.read("STG_FLIGHTS_RAW"), restated).collect())
    refresh.monthly_correction_refresh(spark, small_dir)
    assert bag(store.read("STG_FLIGHTS_RAW").collect()) == expected

    counts = {r.STAGE: r.ROW_COUNT for r in jobs.build_warehouse(spark, small_dir).collect()}
    assert counts["loaded"] == added and counts["staging"] == sum(expected.values())
    before = {name: store.version(name) for name in store.names()}
    assert {r.STAGE: r.ROW_COUNT for r in jobs.build_warehouse(spark, small_dir).collect()} == counts
    changed = {name for name in store.names() if store.version(name) != before[name]}
    assert changed <= {"RUN_LOG", "LANDED_PARSED", "LOAD_COUNTS"} and store.read("RUN_LOG").count() == 2


def test_a_clean_warehouse_is_published_and_reports_read_its_fact(spark, small_dir, store):
    """The re-issued flights have one name for each code."""
    lines = jobs.landed(spark, small_dir).limit(0)
    run = jobs.run_warehouse(spark, lines, jobs.read_table(spark, small_dir, "restated_flights"))
    assert run.published and store.read("RUN_LOG").first().STATUS == "SUCCEEDED"
    assert spark.newSession().table("VW_FLIGHTS").count() == {r.STAGE: r.ROW_COUNT for r in run.counts.collect()}["view"] > 0
    report = jobs.airline_summary(spark, small_dir)
    assert {f.split("/")[-3] for f in report.inputFiles()} == {"FACT_FLIGHTS", "DIM_AIRLINE", "DIM_AIRPORT", "DIM_DATE"}
    assert len([line for line in plan_text(report).splitlines() if "FileScan" in line and "DEPDELAYGT15" in line]) == 1
    jobs.flights_view(spark, small_dir)
    assert not any(t.isTemporary and t.name.upper() == "VW_FLIGHTS" for t in spark.catalog.listTables())


def test_a_correction_refreshes_only_its_months(spark, small_dir, store):
    jobs.daily_summary_snapshot(spark, small_dir)
    marked = store.read("daily_summary").withColumn("total_flights", F.when(F.month("FLIGHTDATE") == 7, F.lit(-1)).otherwise(F.col("total_flights")))
    store.replace("daily_summary", marked)
    refresh.monthly_correction_refresh(spark, small_dir)
    july = F.coalesce(F.month("FLIGHTDATE") == 7, F.lit(False))
    found, full = store.read("daily_summary"), A.snapshot_daily_summary(store.read("FACT_FLIGHTS"))
    assert bag(found.where(~july).collect()) == bag(full.where(~july).collect())
    assert {r.total_flights for r in found.where(july).collect()} == {-1}


def test_unfinished_changes_are_not_read(spark, store, tmp_path):
    store.replace("T", spark.range(3))
    store.append("T", spark.range(3, 5))
    spark.range(9).write.parquet(f"{tmp_path}/T/a00000003")
    (tmp_path / "T/a00000003/_SUCCESS").unlink()
    assert store.read("T").count() == 5
    store.append("T", spark.range(1))
    assert store.version("T") == "a00000004" and store.read("T").count() == 6
    store.replace("T", spark.range(2))
    assert store.read("T").count() == 2


def test_the_inventory_shows_growth(spark, small_dir, store):
    store.replace("T", spark.range(30))
    store.append("T", spark.range(12))
    found = {(r.TABLE_NAME, r.VERSION): (r.ROW_COUNT, r.FILE_COUNT > 0, r.STORED_BYTES > 0) for r in jobs.table_inventory(spark, small_dir).collect()}
    assert found == {("T", "v00000001"): (30, True, True), ("T", "a00000002"): (12, True, True)}
    assert store.names() == ["T"]
