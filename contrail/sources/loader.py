"""Tolerant bulk loading of landed files into the typed staging layout.

Each data line (every line after a file's header) is either *accepted*, when it
has exactly 31 fields and every field converts to its staging type, or
*rejected* with a coarse reason.  Nothing stops the load: rejected lines are
kept for quarantine and counted per file for the load history.

The parse is one projection over the lines, evaluated in the JVM.  Callers that
need both sides write :func:`parse_landed_lines` once and split the stored
result, so no line is parsed twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schemas import STAGING_NAMES, STAGING_TABLE
from contrail.sources.landed import FIELD_END, VALID_LINE, plain_line, strip_carriage_return, typed_fields

FIELD_COUNT = len(STAGING_NAMES)

REJECT_BLANK = "blank"
REJECT_FIELD_COUNT = "field_count"
REJECT_BAD_VALUE = "bad_value"

LOAD_HISTORY_COLUMNS = [
    "LOAD_ID",
    "TABLE_NAME",
    "FILE_NAME",
    "LAST_LOAD_TIME",
    "ROW_PARSED",
    "ROW_COUNT",
    "ERROR_COUNT",
    "FIRST_ERROR",
    "STATUS",
]


def parse_landed_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every data line with its verdict and, when accepted, its typed fields.

    Output: ``FILE_NAME``, ``LINE_NO``, ``LANDED_AT``, ``LINE``, ``REASON``
    (NULL when accepted, else ``blank``, ``field_count`` or ``bad_value``) and
    the 31 staging columns.  ``keep`` names columns of the lines to add as they are.
    """
    data = lines.where(F.col("LINE_NO") > 1).select(
        "FILE_NAME",
        "LINE_NO",
        "LANDED_AT",
        "LINE",
        strip_carriage_return(F.col("LINE")).alias("_text"),
        *keep,
    )
    data = data.withColumn("_plain", plain_line(F.col("_text")))
    data = data.withColumn("_fields", F.split("_plain", FIELD_END))
    reason = (
        F.when(F.col("_text") == "", F.lit(REJECT_BLANK))
        .when(F.size("_fields") != FIELD_COUNT, F.lit(REJECT_FIELD_COUNT))
        .when(~F.col("_plain").rlike(VALID_LINE), F.lit(REJECT_BAD_VALUE))
    )
    return data.select("FILE_NAME", "LINE_NO", "LANDED_AT", "LINE", reason.alias("REASON"), *typed_fields(F.col("_fields")), *keep)


def accepted_records(parsed: DataFrame) -> DataFrame:
    """The accepted lines in the 31 staging columns."""
    return parsed.where(F.col("REASON").isNull()).select(*STAGING_NAMES)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """The quarantine: ``FILE_NAME``, ``LINE_NO``, ``LINE`` as stored and ``REASON``."""
    return parsed.where(F.col("REASON").isNotNull()).select("FILE_NAME", "LINE_NO", "LINE", "REASON")


def load_counts(
    parsed: DataFrame,
    table_name: str = STAGING_TABLE,
    load_time: _dt.datetime | Column | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Per-file load history rows: parsed, loaded and error counts, first error and status.

    ``STATUS`` is ``LOADED`` when every data line loaded, ``LOAD_FAILED`` when
    none did (and there were some), else ``PARTIALLY_LOADED``.  With the landed
    ``lines``, files that hold only a header get an entry too.
    """
    when = F.current_timestamp() if load_time is None else (load_time if isinstance(load_time, Column) else F.lit(load_time))
    rejected = F.col("REASON").isNotNull()
    first_error = F.min_by(
        F.when(rejected, F.format_string("%s at line %d", F.col("REASON"), F.col("LINE_NO"))),
        F.when(rejected, F.col("LINE_NO")),
    )
    rows = parsed.select("FILE_NAME", "LINE_NO", "REASON", F.lit(True).alias("_record"))
    if lines is not None:
        headers = lines.where(F.col("LINE_NO") == 1)
        rows = rows.unionByName(
            headers.select("FILE_NAME", "LINE_NO", F.lit(None).cast("string").alias("REASON"), F.lit(False).alias("_record"))
        )
    counts = rows.groupBy("FILE_NAME").agg(
        F.count(F.when(F.col("_record"), F.lit(1))).alias("ROW_PARSED"),
        F.count(F.when(F.col("_record") & ~rejected, F.lit(1))).alias("ROW_COUNT"),
        F.count(F.when(rejected, F.lit(1))).alias("ERROR_COUNT"),
        first_error.alias("FIRST_ERROR"),
    )
    status = (
        F.when(F.col("ERROR_COUNT") == 0, F.lit("LOADED"))
        .when(F.col("ROW_COUNT") == 0, F.lit("LOAD_FAILED"))
        .otherwise(F.lit("PARTIALLY_LOADED"))
    )
    return counts.select(
        F.abs(F.xxhash64(F.lit(table_name), F.col("FILE_NAME"), when)).alias("LOAD_ID"),
        F.lit(table_name).alias("TABLE_NAME"),
        "FILE_NAME",
        when.alias("LAST_LOAD_TIME"),
        F.col("ROW_PARSED").cast("bigint"),
        F.col("ROW_COUNT").cast("bigint"),
        F.col("ERROR_COUNT").cast("bigint"),
        "FIRST_ERROR",
        status.alias("STATUS"),
    )


def load_history(log: DataFrame, table: str = STAGING_TABLE, as_of: _dt.datetime | None = None) -> DataFrame:
    """Loads into ``table`` (name matched ignoring case) in the hour up to ``as_of``.

    ``as_of`` defaults to the latest load time in the whole log; repeated
    identical entries appear once.
    """
    latest = F.lit(as_of) if as_of is not None else log.agg(F.max("LAST_LOAD_TIME")).scalar()
    window = (F.col("LAST_LOAD_TIME") >= latest - F.expr("INTERVAL 1 HOUR")) & (F.col("LAST_LOAD_TIME") <= latest)
    return (
        log.where((F.upper("TABLE_NAME") == table.upper()) & window)
        .select(
            "LOAD_ID",
            "FILE_NAME",
            "LAST_LOAD_TIME",
            "ROW_PARSED",
            "ROW_COUNT",
            "ERROR_COUNT",
            "FIRST_ERROR",
            "STATUS",
        )
        .distinct()
    )
