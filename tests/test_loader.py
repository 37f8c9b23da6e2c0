"""The tolerant loader: field splitting, verdicts, counts and a gzip round trip."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from contrail.schemas import STAGING_NAMES
from contrail.sources import landed as L
from contrail.sources import loader as LD

# A made-up record in the 31-field layout.
BASE = (
    "1|20020101|US|US Airways Inc.: US|N001|101|ABQ|AlbuquerqueNM: Albuquerque International Sunport|Albuquerque|NM|"
    "New Mexico|JFK|New YorkNY: John F Kennedy International|New York|NY|New York|815|830|15|10|840|1425|5|1420|1430|"
    "10|245|240|False|False|1826 miles"
)
HEADER = "|".join(STAGING_NAMES)


def _fields(line):
    return line.split("|")


def _with(position, value, line=BASE):
    f = _fields(line)
    f[position - 1] = value
    return "|".join(f)


def lines_frame(spark, lines, name="inbound/test_0001.dat.gz"):
    rows = [(name, i + 1, dt.datetime(2020, 1, 1), text) for i, text in enumerate([HEADER] + lines)]
    return spark.createDataFrame(rows, "FILE_NAME string, LINE_NO int, LANDED_AT timestamp, LINE string")


def test_split_fields_quotes_and_empties(spark):
    samples = ['a|b', '|b', '', '|', 'a|"b|c"|d', 'a|"x""y"|', '""|x']
    got = [r[0] for r in spark.createDataFrame([(s,) for s in samples], "l string").select(L.split_fields(F.col("l"))).collect()]
    assert got == [["a", "b"], [None, "b"], [None], [None, None], ["a", "b|c", "d"], ["a", 'x"y', None], [None, "x"]]


def test_verdicts(spark):
    cases = [
        (BASE, None),
        (BASE + "\r", None),
        ("", "blank"),
        ("\r", "blank"),
        ("|".join(_fields(BASE)[:30]), "field_count"),
        (BASE + "|extra", "field_count"),
        (_with(19, "NA"), "bad_value"),
        (_with(18, "12345"), "bad_value"),
        (_with(29, "maybe"), "bad_value"),
        (_with(1, "1234567890"), "bad_value"),
        (_with(29, "T"), None),
        (_with(29, "yes"), None),
        (_with(29, "0"), None),
        (_with(29, "TRUE"), None),
        (_with(4, '"Blue | Air: BA"'), None),
        (_with(19, ""), None),
        (_with(19, '""'), None),
        (_with(19, "-15"), None),
    ]
    parsed = LD.parse_landed_lines(lines_frame(spark, [c for c, _ in cases])).orderBy("LINE_NO").collect()
    assert [r.REASON for r in parsed] == [r for _, r in cases]
    assert parsed[14].AIRLINENAME == "Blue | Air: BA"
    assert parsed[15].DEPDELAY is None and parsed[16].DEPDELAY is None and parsed[17].DEPDELAY == -15
    assert parsed[10].CANCELLED is True and parsed[12].CANCELLED is False
    assert parsed[0].TRANSACTIONID == 1 and parsed[0].DISTANCE == "1826 miles"


def test_counts_add_up(spark, mid_dir):
    lines = spark.read.parquet(os.path.join(mid_dir, "landed_lines.parquet"))
    parsed = LD.parse_landed_lines(lines)
    counts = {r.FILE_NAME: r for r in LD.load_counts(parsed, load_time=dt.datetime(2020, 2, 1)).collect()}
    data_lines = {r.FILE_NAME: r.RECORDS for r in L.count_source_rows(lines).collect()}
    assert set(counts) == set(data_lines)
    for name, row in counts.items():
        assert row.ROW_COUNT + row.ERROR_COUNT == row.ROW_PARSED == data_lines[name]
        assert row.STATUS == ("LOADED" if row.ERROR_COUNT == 0 else "PARTIALLY_LOADED" if row.ROW_COUNT else "LOAD_FAILED")


def test_agrees_with_python_csv(spark, small_dir):
    """Field counts agree with Python's csv reader on every well-formed line."""
    lines = spark.read.parquet(os.path.join(small_dir, "landed_lines.parquet")).where(F.col("LINE_NO") > 1)
    rows = lines.select("LINE", F.size(L.split_fields(L.strip_carriage_return(F.col("LINE")))).alias("n")).collect()
    checked = 0
    for r in rows:
        text = r.LINE[:-1] if r.LINE.endswith("\r") else r.LINE
        if text == "" or text.count('"') % 2:
            continue
        expected = next(csv.reader([text], delimiter="|", quotechar='"', doublequote=True))
        assert r.n == len(expected), text
        checked += 1
    assert checked > 100


def test_gzip_round_trip(spark):
    """Files on storage, gzip and plain, reach the lines layout with their line numbers."""
    folder = tempfile.mkdtemp(prefix="contrail-landed-")
    records = [BASE, _with(1, "2"), "", _with(19, "NA")]
    with gzip.open(os.path.join(folder, "a.dat.gz"), "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join([HEADER] + records) + "\n")
    with open(os.path.join(folder, "b.dat"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join([HEADER.lower(), _with(1, "3")]) + "\r\n")
    lines = L.read_landed_files(spark, folder)
    got = sorted((os.path.basename(r.FILE_NAME), r.LINE_NO, r.LINE) for r in lines.collect())
    assert [(f, n) for f, n, _ in got] == [("a.dat.gz", i) for i in range(1, 6)] + [("b.dat", 1), ("b.dat", 2)]
    parsed = LD.parse_landed_lines(lines)
    accepted = sorted(r.TRANSACTIONID for r in LD.accepted_records(parsed).collect())
    assert accepted == [1, 2, 3]
    reasons = sorted(r.REASON for r in LD.rejected_records(parsed).collect())
    assert reasons == ["bad_value", "blank"]


def test_infer_schema_types(spark):
    lines = lines_frame(spark, [BASE, _with(29, "T")])
    schema = {r.POSITION: r for r in L.infer_schema(lines).collect()}
    assert schema[1].TYPE == "NUMBER(1,0)" and schema[1].COLUMN_NAME == "TRANSACTIONID"
    assert schema[19].TYPE == "NUMBER(2,0)"
    assert schema[29].TYPE == "BOOLEAN" and schema[29].MAX_LENGTH == 5
    assert schema[31].TYPE == "TEXT" and schema[31].MAX_LENGTH == len("1826 miles")


def test_preview_keeps_text_untrimmed(spark):
    lines = lines_frame(spark, [_with(4, " Spaced "), _with(4, "")] + [BASE] * 12)
    rows = L.preview_file(lines).orderBy("LINE_NO").collect()
    assert len(rows) == 11 and rows[0].LINE_NO == 2
    assert rows[0].C4 == " Spaced " and rows[1].C4 is None
