"""Daily loads into a lasting warehouse: their report, what they keep up to date and what a repeated run changes."""

from __future__ import annotations

from contrail.operators import dimensions as D
from contrail.plans import analytics as A
from contrail.plans import daily, jobs
from contrail.plans import warehouse as W
from contrail.sources import loader as LD
from contrail.sources import tables as TB
from contrail.sources.duckdb_sql import DAILY_WAREHOUSE_RUNS
from contrail.sources.tables import TableStore
from tests.conftest import duck_over
from tests.helpers import bag

TABLES = ("STG_FLIGHTS_RAW", "FACT_FLIGHTS", "DIM_AIRLINE", "DIM_AIRPORT", "DIM_DATE", "daily_summary", "QUARANTINE", "LOAD_HISTORY")


def test_daily_runs_keep_the_whole_warehouse_current(spark, small_dir, tmp_path, monkeypatch):
    lines = daily.by_arrival(jobs.landed(spark, small_dir)).where("RUN_DATE BETWEEN '2020-01-08' AND '2020-01-14'").drop("RUN_DATE")
    lines.write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    flights = jobs.read_table(spark, small_dir, "staged_flights")
    store = TableStore(spark, f"{tmp_path}/warehouse")

    read, refresh_days, missing_rows = [], TB.refresh_days, TB.missing_rows

    def refresh(store, name, source, *rest):
        read.extend(source.inputFiles())
        return refresh_days(store, name, source, *rest)

    def missing(*args, held, **options):
        read.extend(held.inputFiles())
        return missing_rows(*args, held=held, **options)

    monkeypatch.setattr(TB, "refresh_days", refresh)
    monkeypatch.setattr(TB, "missing_rows", missing)
    first = daily.run_days(store, lines, flights).collect()
    assert read and not any("/FACT_FLIGHTS/" in f or "/STG_FLIGHTS_RAW/v" in f for f in read), "a run reads old facts or old staging rows"
    duck = duck_over(small_dir)
    duck.execute(f"CREATE OR REPLACE VIEW landed_lines AS SELECT * FROM read_parquet('{tmp_path}/lines/*.parquet')")
    assert len(first) > 1 and bag(first) == bag(duck.execute(DAILY_WAREHOUSE_RUNS).fetchall())

    versions = [store.version(name) for name in TABLES]
    again = daily.run_days(store, lines, flights).collect()
    assert {r.INSERTED for r in again} == {0} and bag(r[:5] for r in again) == bag(r[:5] for r in first)
    assert [store.version(name) for name in TABLES] == versions

    staging = store.read("STG_FLIGHTS_RAW")
    expected = {
        "FACT_FLIGHTS": W.build_fact_flights(staging),
        "DIM_AIRLINE": D.build_dim_airline(staging),
        "DIM_AIRPORT": D.build_dim_airport(staging),
        "DIM_DATE": D.build_dim_date(staging),
        "daily_summary": A.snapshot_daily_summary(store.read("FACT_FLIGHTS")),
        "QUARANTINE": LD.rejected_records(LD.parse_landed_lines(lines)),
    }
    for name, rows in expected.items():
        assert bag(store.read(name).collect()) == bag(rows.collect()), name
    assert store.read("LOAD_HISTORY").count() == lines.select("FILE_NAME").distinct().count()
