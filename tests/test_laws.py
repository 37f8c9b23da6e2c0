"""Invariants that hold whatever the data: conservation, idempotence, no gaps."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators import quality as Q
from contrail.operators import scd as S
from contrail.plans import analytics as A
from contrail.plans import jobs
from contrail.plans import warehouse as W
from contrail.sources import tables as TB
from tests.helpers import bag


def test_fact_is_staging_minus_null_ids(spark, small_dir):
    stg = jobs.staged(spark, small_dir)
    assert W.build_fact_flights(stg).count() == stg.where(F.col("TRANSACTIONID").isNotNull()).count()


def test_view_matches_brute_force_join(spark, small_dir):
    """The view equals a row-by-row lookup into the dimensions done in Python."""
    s = jobs.star(spark, small_dir)
    airlines = collections.defaultdict(list)
    for r in s.dim_airline.collect():
        airlines[r.AIRLINE].append(r.AIRLINENAME)
    airports = collections.defaultdict(list)
    for r in s.dim_airport.collect():
        airports[r.AIRPORT].append((r.AIRPORTNAME, r.CITY, r.STATE))
    days = {r.DATE for r in s.dim_date.collect()}
    expected = collections.Counter()
    for f in s.fact.collect():
        if f.FLIGHTDATE not in days:
            continue
        for name in airlines.get(f.AIRLINE, []):
            for o in airports.get(f.ORIGAIRPORT, []):
                for d in airports.get(f.DESTAIRPORT, []):
                    expected[(f.TRANSACTIONID, name, o, d)] += 1
    got = collections.Counter(
        (r.TRANSACTIONID, r.AIRLINENAME, (r.ORIGAIRPORTNAME, r.ORIGCITY, r.ORIGSTATE), (r.DESTAIRPORTNAME, r.DESTCITY, r.DESTSTATE))
        for r in s.view.collect()
    )
    assert got == expected


def test_calendar_has_no_gaps(spark, small_dir):
    days = sorted(r.DATE for r in jobs.build_dim_date(spark, small_dir).collect())
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


def test_calendar_empty_without_valid_dates(spark):
    stg = spark.createDataFrame([(20020230,), (None,)], "FLIGHTDATE int")
    assert jobs.D.build_dim_date(stg).count() == 0


def test_merge_twice_adds_nothing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "TRANSACTIONID bigint, V string")
    source = spark.createDataFrame([(2, "changed"), (3, "c"), (3, "c2"), (None, "x")], "TRANSACTIONID bigint, V string")
    store = TB.TableStore(spark, jobs.workspace(spark, "test-merge"))
    store.replace("T", target)
    once = TB.merge_insert_missing(store, "T", source, ["TRANSACTIONID"])
    twice = TB.merge_insert_missing(store, "T", source, ["TRANSACTIONID"])
    assert bag(once.collect()) == bag([(1, "a"), (2, "b"), (None, "n"), (3, "c"), (3, "c2")])
    assert bag(twice.collect()) == bag(once.collect())


def test_scd1_twice_is_idempotent(spark, small_dir):
    changes = jobs.airline_changes(spark, small_dir)
    once = S.scd1_upsert(jobs.D.build_dim_airline(jobs.staged(spark, small_dir)), changes, "AIRLINE", jobs.AIRLINE_ATTRS)
    twice = S.scd1_upsert(once, changes, "AIRLINE", jobs.AIRLINE_ATTRS)
    assert bag(once.collect()) == bag(twice.collect())


def test_scd2_versions_neither_overlap_nor_gap(spark, small_dir):
    hist = jobs.airline_history_scd2(spark, small_dir)
    w = Window.partitionBy("AIRLINE").orderBy("VALID_FROM")
    chained = hist.withColumn("_next", F.lead("VALID_FROM").over(w))
    assert chained.where(~F.col("VALID_TO").eqNullSafe(F.col("_next"))).count() == 0
    assert hist.groupBy("AIRLINE").agg(F.sum(F.col("IS_CURRENT").cast("int")).alias("c")).where("c != 1").count() == 0


def test_scd2_same_instant_and_cleaning(spark):
    t0, t1, t2 = (dt.datetime(2020, 1, d) for d in (1, 2, 3))
    changes = spark.createDataFrame(
        [
            (1, " ab ", "Alpha Air: AB", t0),
            (1, " ab ", "Alpha Air: AB", t0),
            (2, "AB", "  Alpha Air: AB  ", t1),
            (3, "AB", "Beta Air: AB", t2),
            (4, "AB", "Gamma Air: AB", t2),
        ],
        "CHANGE_ID bigint, AIRLINECODE string, AIRLINENAME string, CHANGED_AT timestamp",
    )
    hist = S.scd2_history(S.airline_change_attributes(changes), "AIRLINE", ["AIRLINENAME", "NOTES"]).orderBy("VALID_FROM").collect()
    assert [(r.AIRLINE, r.AIRLINENAME, r.VALID_FROM, r.VALID_TO, r.IS_CURRENT) for r in hist] == [
        ("AB", "Alpha Air", t0, t2, False),
        ("AB", "Gamma Air", t2, None, True),
    ]


def test_as_of_join_keeps_every_fact(spark, small_dir):
    df = jobs.flights_with_airline_as_of(spark, small_dir)
    assert df.count() == W.build_fact_flights(jobs.staged(spark, small_dir)).count()


def test_reconcile_counts(spark, small_dir):
    counts = {r.STAGE: (r.ROW_COUNT, r.DIFF_FROM_PREVIOUS) for r in jobs.build_warehouse(spark, small_dir).collect()}
    assert counts["file"][1] is None
    assert counts["staging"][1] == counts["staging"][0] - counts["loaded"][0]


def test_warehouse_refuses_duplicate_keys(spark, small_dir):
    """The sample has a carrier code under two spellings, so publishing is refused."""
    run = jobs.run_warehouse(spark, jobs.landed(spark, small_dir), jobs.staged(spark, small_dir))
    log = run.store.read("RUN_LOG").first()
    assert run.published is False
    assert log.STATUS == "FAILED" and log.DUPLICATE_AIRLINE_KEYS == 1


def test_partitioned_rewrite_changes_nothing(spark, small_dir):
    fact = W.build_fact_flights(jobs.staged(spark, small_dir)).withColumn("YEAR", F.year("FLIGHTDATE")).withColumn("QUARTER", F.quarter("FLIGHTDATE"))
    path = jobs.workspace(spark, "test-partitioned")
    TB.write_partitioned(fact, path, ["YEAR", "QUARTER"])
    first = bag(spark.read.parquet(path).collect())
    TB.write_partitioned(fact, path, ["YEAR", "QUARTER"])
    assert bag(spark.read.parquet(path).collect()) == first
    one = spark.read.parquet(path).where((F.col("YEAR") == 2019) & (F.col("QUARTER") == 2)).count()
    assert one == fact.where((F.col("YEAR") == 2019) & (F.col("QUARTER") == 2)).count()


def test_clustered_range_filter(spark, small_dir):
    df = jobs.write_clustered_fact(spark, small_dir)
    fact = W.build_fact_flights(jobs.staged(spark, small_dir))
    rng = (F.col("FLIGHTDATE") >= "2018-03-01") & (F.col("FLIGHTDATE") < "2018-04-01")
    assert bag(df.where(rng).collect()) == bag(fact.where(rng).collect())


def test_archive_tiers_partition_the_fact(spark, small_dir):
    df = jobs.archive_split(spark, small_dir)
    assert df.where(F.col("FLIGHTDATE").isNull() & (F.col("TIER") != "current")).count() == 0
    assert df.where((F.col("TIER") == "archive") & (F.col("FLIGHTDATE") >= "2018-06-30")).count() == 0


def test_materialize_logs_refresh(spark, small_dir):
    store = TB.TableStore(spark, jobs.workspace(spark, "test-snap"))
    frame = spark.range(5)
    TB.materialize(store, "snap", frame)
    TB.materialize(store, "snap", frame)
    log = store.read("refresh_log")
    summary = TB.refresh_history(log).first()
    assert summary.RUNS == 2 and summary.ROW_COUNT == 5 and summary.STATUS == "SUCCEEDED"


def test_lookup_by_list_and_by_frame(spark, small_dir):
    fact = W.build_fact_flights(jobs.staged(spark, small_dir))
    path = jobs.workspace(spark, "test-lookup")
    TB.write_for_lookup(fact, path, "TRANSACTIONID", ["TRANSACTIONID", "AIRLINE"])
    stored = spark.read.parquet(path)
    some = [r.TRANSACTIONID for r in fact.limit(3).collect()] + ["no-such-id"]
    assert bag(TB.lookup(stored, "TRANSACTIONID", some).collect()) == bag(fact.where(F.col("TRANSACTIONID").isin(some)).collect())


def test_quantiles_within_two_percent(spark, mid_dir):
    vw = jobs.view(spark, mid_dir)
    approx = {r.AIRLINENAME: r for r in A.airline_distance_quantiles(vw).collect()}
    values = collections.defaultdict(list)
    for r in vw.where(F.col("DISTANCE").isNotNull()).select("AIRLINENAME", "DISTANCE").collect():
        values[r.AIRLINENAME].append(float(r.DISTANCE))
    for name, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[name].flights == n
        for q, got in ((0.5, approx[name].p50), (0.9, approx[name].p90), (0.99, approx[name].p99)):
            need = q * n
            exact = next(v for i, v in enumerate(vals, start=1) if i >= need)
            assert abs(got - exact) <= 0.02 * abs(exact), (name, q)


def test_fleet_size_within_two_percent(spark, mid_dir):
    stg = jobs.staged(spark, mid_dir)
    exact = {r.AIRLINECODE: r.n for r in stg.where(F.col("AIRLINECODE").isNotNull()).groupBy("AIRLINECODE").agg(F.countDistinct("TAILNUM").alias("n")).collect()}
    for r in A.airline_fleet_size(stg).collect():
        assert abs(r.tails - exact[r.AIRLINECODE]) <= 0.02 * exact[r.AIRLINECODE]


def test_utc_times_against_zoneinfo(spark, small_dir):
    from zoneinfo import ZoneInfo

    utc = ZoneInfo("UTC")
    fact = W.build_fact_flights(jobs.staged(spark, small_dir))
    zones = dict((r.AIRPORT, r.TIMEZONE) for r in jobs.read_table(spark, small_dir, "airport_zones").collect())
    out = W.add_utc_times(fact, jobs.read_table(spark, small_dir, "airport_zones")).collect()

    def instant(day, clock, tz):
        naive = dt.datetime.combine(day, dt.time(int(clock[:2]), int(clock[3:5])))
        local = naive.replace(tzinfo=ZoneInfo(tz))
        shifted = local.astimezone(utc).astimezone(ZoneInfo(tz))
        if shifted.replace(tzinfo=None) != naive:
            # Skipped local time: move forward by the gap.
            local = naive.replace(tzinfo=ZoneInfo(tz), fold=1)
        return local.astimezone(utc).replace(tzinfo=None)

    expected = collections.Counter()
    checked = 0
    for f in fact.collect():
        otz, dtz = zones.get(f.ORIGAIRPORT), zones.get(f.DESTAIRPORT)
        dep = arr = elapsed = None
        if f.FLIGHTDATE is not None and f.DEPTIME is not None and otz is not None:
            dep = instant(f.FLIGHTDATE, f.DEPTIME, otz)
            if f.ARRTIME is not None and dtz is not None:
                arr = next(a for a in (instant(f.FLIGHTDATE + dt.timedelta(days=k), f.ARRTIME, dtz) for k in range(4)) if a >= dep)
                elapsed = int((arr - dep).total_seconds() // 60)
                checked += 1
        expected[(f.TRANSACTIONID, f.FLIGHTDATE, f.ORIGAIRPORT, f.DESTAIRPORT, dep, arr, elapsed)] += 1
    assert collections.Counter(tuple(r) for r in out) == expected
    assert checked > 100


def test_quality_gate_blocks_a_bad_load(spark):
    rows = [(1, 20180101, "AA", 830, 900, 5, 5, False, "100 miles")] * 50 + [(2, 20180230, None, 2400, 999, 900, 900, None, "n/a")] * 50
    stg = spark.createDataFrame(
        rows, "TRANSACTIONID bigint, FLIGHTDATE int, AIRLINECODE string, DEPTIME int, ARRTIME int, DEPDELAY int, ARRDELAY int, CANCELLED boolean, DISTANCE string"
    )
    verdicts = {r.COLUMN_NAME: r.PASSED for r in Q.quality_gate(stg).collect()}
    assert not any(verdicts.values())
    clean = stg.where(F.col("TRANSACTIONID") == 1)
    assert all(r.PASSED for r in Q.quality_gate(clean).collect())


def test_completeness_on_empty_input(spark):
    empty = spark.createDataFrame([], "TRANSACTIONID bigint, FLIGHTDATE int, AIRLINECODE string, DISTANCE string, DEPDELAY int")
    rows = Q.completeness_report(empty).collect()
    assert all(r.MISSING == 0 and r.MISSING_PCT == 0.0 for r in rows)


def test_rounded_rates_are_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (0, 0)], "n bigint, d bigint")
    from contrail.functions.metrics import round_half_up_pct

    got = [r[0] for r in df.select(round_half_up_pct(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, 33.33, 66.67, None]


@pytest.mark.parametrize("n", [100, 101])
def test_worst_airlines_threshold(spark, n):
    base = dict(CANCELLED=0, DEPDELAYGT15=0, DEPDELAY=Decimal("1.00"))
    rows = [("Air X", base["CANCELLED"], base["DEPDELAYGT15"], base["DEPDELAY"])] * n
    vw = spark.createDataFrame(rows, "AIRLINENAME string, CANCELLED int, DEPDELAYGT15 int, DEPDELAY decimal(10,2)")
    assert A.worst_airlines(vw).count() == (1 if n > 100 else 0)


def test_gate_publishes_sound_loads_only(spark, small_dir):
    """The re-issued flights pass; with every twentieth distance missing they don't."""
    flights = jobs.read_table(spark, small_dir, "restated_flights")
    store = TB.TableStore(spark, jobs.workspace(spark, "test-gate"))
    assert jobs.publish_if_sound(store, flights)[1] == store.read("VW_FLIGHTS").count() > 0
    holes = flights.withColumn("DISTANCE", F.when(F.col("TRANSACTIONID") % 10 > 0, F.col("DISTANCE")))
    verdicts, rows = jobs.publish_if_sound(store, holes)
    assert rows is None and "DISTANCE" in {r.COLUMN_NAME for r in verdicts.where("NOT PASSED").collect()}
    assert len(store.changes("VW_FLIGHTS")) == 1


def test_as_of_merge_equals_the_broadcast_join(spark):
    """Keys with many versions, gaps in the history, facts at a version's first and last instant, and missing keys and times."""
    at = lambda hours: dt.datetime(2020, 1, 1) + dt.timedelta(hours=hours)
    versions = [(k, f"{k}{i}", at(7 * i), at(7 * i + (5 if i % 4 == 0 else 7)) if i < 40 else None) for k in "ab" for i in range(41)]
    history = spark.createDataFrame([*versions, (None, "none", at(0), None)], "K string, NAME string, VALID_FROM timestamp, VALID_TO timestamp")
    facts = [(i, k, at(i) if i % 31 else None) for i in range(-20, 400) for k in ("a", "b", "c", None)]
    facts = spark.createDataFrame(facts, "ID int, K string, T timestamp")
    small = S.as_of_join(facts, history, "K", F.col("T"), ["NAME"])
    large = S.as_of_join(facts, history, "K", F.col("T"), ["NAME"], broadcast_rows=0)
    assert small.columns == large.columns and bag(small.collect()) == bag(large.collect())
    assert large.where("NAME IS NOT NULL").count() > 500
    plan = large._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_clustering_overlaps_against_pairs(spark):
    """Overlap counts of files written without clustering match a pairwise count."""
    days = spark.range(0, 400).select(F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") * 7 % 365).cast("int")).alias("D"))
    path = jobs.workspace(spark, "test-overlap")
    days.repartition(5).write.parquet(path)
    report = {r.FILE_NAME: r for r in TB.clustering_report(spark.read.parquet(path), "D").collect()}
    assert len(report) == 5
    for name, r in report.items():
        pairs = sum(1 for o in report.values() if o.FILE_NAME != name and o.MIN_VALUE <= r.MAX_VALUE and o.MAX_VALUE >= r.MIN_VALUE)
        assert r.OVERLAPPING_FILES == pairs
    TB.write_clustered(days, path + "-clustered", ["D"])
    clustered = TB.clustering_report(spark.read.parquet(path + "-clustered"), "D").collect()
    assert sum(r.ROWS for r in clustered) == 400


def test_table_inventory_of_raw_tables(spark, small_dir):
    inventory = {r.TABLE_NAME: r for r in jobs.table_inventory(spark, small_dir).collect()}
    for name in ("staged_flights", "airline_changes"):
        found = inventory[name]
        assert found.ROW_COUNT == jobs.read_table(spark, small_dir, name).count()
        assert (found.STORED_BYTES, found.FILE_COUNT) == (os.path.getsize(f"{small_dir}/{name}.parquet"), 1)


def test_reports_over_a_stored_warehouse(spark, small_dir):
    """Reports over the stored star of a full refresh match a rebuild from the same staging."""
    run = jobs.run_warehouse(spark, jobs.landed(spark, small_dir), jobs.staged(spark, small_dir))
    stored = jobs.open_star(spark, run.store.root)
    combined = jobs.staged(spark, small_dir).unionByName(jobs.load_flight_files(spark, small_dir))
    rebuilt = jobs.build_star(spark, combined, "test-rebuilt")
    assert bag(A.airline_summary(stored.view).collect()) == bag(A.airline_summary(rebuilt.view).collect())


def test_as_of_merge_by_longer_spans(spark):
    """Versions of number and text attributes, carried over spans without any and merged within one."""
    at = lambda day: dt.datetime(2020, 1, 1) + dt.timedelta(days=day)
    history = spark.createDataFrame([(k, f"{k}{i}", i, at(17 * i), None) for k in "ab" for i in range(12)], "K string, NAME string, N int, VALID_FROM timestamp, VALID_TO timestamp")
    facts = spark.createDataFrame([(i, k, at(i)) for i in range(-5, 400, 3) for k in "abc"], "ID int, K string, T timestamp")
    for attrs in (["N"], ["NAME", "N"]):
        merged = S.merged_by_time(facts, history, "K", F.col("T"), attrs, span_seconds=91 * 86_400)
        expected = [(r.ID, r.K, r.T, *(({"NAME": f"{r.K}{n}", "N": n}[a] if n >= 0 and r.K != "c" else None) for a in attrs)) for r in facts.collect() for n in [min(r.ID // 17, 11)]]
        assert bag(merged.collect()) == bag(expected)
