"""Incremental loading from raw files: each file once, across stops and restarts."""

from __future__ import annotations

import collections
import gzip
import os
import tempfile

from contrail.sources import loader as LD
from contrail.sources.landed import read_landed_files
from contrail.streaming.incremental import IncrementalLoader
from tests.test_loader import BASE, HEADER, _with


def _write_gz(folder, name, lines):
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join([HEADER] + lines) + "\n")


def test_raw_file_stream_loads_each_file_once(spark):
    run = tempfile.mkdtemp(prefix="contrail-stream-")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    loader = IncrementalLoader(spark, os.path.join(run, "out"))
    checkpoint = os.path.join(run, "checkpoint")
    # Made-up flight records: two good lines, a bad value and a blank line.
    _write_gz(landing, "f1.dat.gz", [BASE, _with(1, "2"), _with(19, "NA"), ""])
    loader.run_files(landing, checkpoint).awaitTermination()
    _write_gz(landing, "f2.dat.gz", [_with(1, "3")])
    _write_gz(landing, "f1_resend.dat.gz", [BASE])
    loader.run_files(landing, checkpoint).awaitTermination()
    loader.run_files(landing, checkpoint).awaitTermination()
    ids = collections.Counter(r.TRANSACTIONID for r in loader.staging().collect())
    assert ids == collections.Counter({1: 2, 2: 1, 3: 1})
    reasons = sorted((os.path.basename(r.FILE_NAME), r.LINE_NO, r.REASON) for r in loader.quarantine().collect())
    assert reasons == [("f1.dat.gz", 4, "bad_value"), ("f1.dat.gz", 5, "blank")]
    batch = LD.accepted_records(LD.parse_landed_lines(read_landed_files(spark, landing)))
    assert collections.Counter(tuple(r) for r in batch.collect()) == collections.Counter(tuple(r) for r in loader.staging().collect())


def test_replayed_batches_do_not_repeat_rows(spark):
    """A batch written again under the same id (a replay after a failure) changes nothing."""
    import datetime as dt

    from contrail.streaming.incremental import DailyStatsMaintainer, daily_stats_state
    from contrail.plans.warehouse import build_fact_flights

    rows = [("inbound/f.dat.gz", i + 1, dt.datetime(2020, 1, 1), text) for i, text in enumerate([HEADER, BASE, _with(1, "2")])]
    lines = spark.createDataFrame(rows, "FILE_NAME string, LINE_NO int, LANDED_AT timestamp, LINE string")
    run = tempfile.mkdtemp(prefix="contrail-replay-")
    loader = IncrementalLoader(spark, os.path.join(run, "out"))
    loader.process_batch(lines, 0)
    loader.process_batch(lines, 0)
    assert sorted(r.TRANSACTIONID for r in loader.staging().collect()) == [1, 2]
    loader.process_batch(lines, 1)
    assert sorted(r.TRANSACTIONID for r in loader.staging().collect()) == [1, 2]

    stats = DailyStatsMaintainer(spark, os.path.join(run, "stats"))
    fact = build_fact_flights(LD.accepted_records(LD.parse_landed_lines(lines)))
    update = daily_stats_state(fact)
    stats.process_batch(update, 0)
    stats.process_batch(update, 0)
    got = stats.current().collect()
    assert len(got) == 1 and got[0].flights == 2 and got[0].delayed_count == 0 and got[0].avg_delay == 15.0
