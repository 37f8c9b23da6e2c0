"""Field splitting and repeated deliveries, with expected values written by hand. All lines are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions.cleanse import clean_airline_name, distance_group
from contrail.sources import landed
from contrail.streaming.incremental import LINES_SCHEMA, IncrementalLoader

LONG = "x|y" * 70_000

CASES = {
    '"Blue" Air: BA|1': ['"Blue" Air: BA', "1"],
    f'"{LONG}"|2': [LONG, "2"],
    '"open|3': ['"open', "3"],
    '"a ""b"" c"||': ['a "b" c', None, None],
    '|"x|y"': [None, "x|y"],
}


@pytest.mark.parametrize("line", CASES, ids=range(len(CASES)))
def test_fields_keep_their_text(spark, line):
    row = spark.createDataFrame([(line,)], "line string").select(landed.split_fields(F.col("line"))).first()
    assert row[0] == CASES[line]


def test_only_one_carriage_return_goes_and_numbers_end_at_the_end(spark):
    table = spark.createDataFrame([("a\r\r", "12\n"), ("a\r\n", "12")], "line string, number string")
    found = table.select(landed.strip_carriage_return(F.col("line")), landed.is_whole_number(F.col("number"))).collect()
    assert [tuple(r) for r in found] == [("a\r", False), ("a\r\n", True)]


def test_long_distances_and_names_with_line_breaks(spark):
    table = spark.createDataFrame([("9" * 39, "Blue Air: BA\nnote")], "miles string, name string")
    assert tuple(table.select(distance_group("miles"), clean_airline_name("name")).first()) == ("3000+ miles", "Blue Air")


def test_each_line_of_a_file_loads_once(spark, tmp_path):
    record = "|".join([""] * 31)
    lines = lambda name, *numbers: spark.createDataFrame([(name, n, None, record) for n in numbers], "FILE_NAME string, LINE_NO int, LANDED_AT timestamp, LINE string").select(
        *(F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], LINES_SCHEMA).schema)
    )
    loader = IncrementalLoader(spark, str(tmp_path))
    batches = [lines("a", 1, 2, 3), lines("a", 4, 5).union(lines("b", 2, 3)).union(lines("b", 2, 3)), lines("a", 2, 3)]
    for number, batch in enumerate(batches):
        loader.process_batch(batch, number)
    loader.process_batch(batches[1], 1)
    assert loader.staging().count() == 6
    ledger = spark.read.parquet(f"{tmp_path}/ledger")
    assert {tuple(r) for r in ledger.select("batch_id", "FILE_NAME", "FIRST_LINE", "LAST_LINE").collect()} == {(0, "a", 1, 3), (1, "a", 4, 5), (1, "b", 2, 3)}
    loader.process_batch(lines("only header", 1), 3)
    history = loader.load_history().where("FILE_NAME = 'only header'").first()
    assert (history.ROW_PARSED, history.STATUS) == (0, "LOADED")


def test_an_empty_stream_has_the_staging_types(spark, tmp_path):
    assert dict(IncrementalLoader(spark, str(tmp_path / "none")).staging().dtypes)["FLIGHTDATE"] == "int"
