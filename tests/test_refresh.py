"""Jobs that change an existing warehouse: publishing, corrections and loads of stored files."""

from __future__ import annotations

import gzip

from contrail.operators import quality as Q
from contrail.plans import jobs, refresh
from contrail.sources.tables import TableStore
from tests.helpers import bag
from tests.test_loader import BASE


def test_a_held_load_leaves_the_published_view(spark, small_dir):
    """The re-issued flights pass the gate; the staged ones hold a carrier code under two spellings."""
    report = refresh.publish_load(spark, jobs.read_table(spark, small_dir, "restated_flights"), "restated").first()
    other = spark.newSession()
    assert report.PUBLISHED and other.table("VW_FLIGHTS").count() == report.VIEW_ROWS
    held = refresh.publish_load(spark, jobs.staged(spark, small_dir), "staged").first()
    assert (held.PUBLISHED, held.VIEW_ROWS) == (False, None)
    assert other.table("VW_FLIGHTS").count() == report.VIEW_ROWS


def test_repeated_corrections_change_nothing(spark, small_dir, tmp_path):
    spark.conf.set("contrail.warehouse.dir", str(tmp_path))
    try:
        first = bag(refresh.monthly_correction_refresh(spark, small_dir).collect())
        assert bag(refresh.monthly_correction_refresh(spark, small_dir).collect()) == first
    finally:
        spark.conf.unset("contrail.warehouse.dir")
    assert TableStore(spark, str(tmp_path)).read("LOAD_HISTORY").count() == 2


def test_every_stored_file_is_reported(spark, tmp_path):
    """The records are made up for the test."""
    header = "|".join(f"C{i}" for i in range(31))
    record = BASE if isinstance(BASE, str) else "|".join(BASE)
    files = {"good": [header, record, record], "mixed": [header, record, "", "short|line"], "bad": [header, "short"], "header": [header], "empty": []}
    for name, lines in files.items():
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    report = {r.FILE_NAME.rsplit("/", 1)[1][:-3]: tuple(r)[1:] for r in refresh.load_files(spark, str(tmp_path)).collect()}
    assert report == {
        "good": (2, 2, 0, None, "LOADED"),
        "mixed": (3, 1, 2, 3, "PARTIALLY_LOADED"),
        "bad": (1, 0, 1, 2, "LOAD_FAILED"),
        "header": (0, 0, 0, None, "LOADED"),
        "empty": (0, 0, 0, None, "LOADED"),
    }


def test_distinct_records_compares_only_possible_copies_whole(spark):
    rows = [(1, "a"), (1, "a"), (1, None), (1, None), (None, "a"), (2, "a"), (None, None), (None, None)]
    records = spark.createDataFrame(rows, "ID int, NAME string")
    found = Q.distinct_records(records, Q.repeated_digests(records))
    assert bag(found.collect()) == bag(set(rows))
    alike = spark.createDataFrame([(digest,) for digest in {r[0] for r in records.select(Q.row_digest(records)).collect()}], "DIGEST bigint")
    assert bag(Q.distinct_records(records, alike).collect()) == bag(set(rows))
    plan = Q.repeated_digests(records)._jdf.queryExecution().executedPlan().toString()
    assert "keys=[DIGEST" in plan and "keys=[ID" not in plan
