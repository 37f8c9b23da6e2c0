"""Landed flight files as a table of raw lines, and the reports run before loading.

A landed file is ``|``-delimited UTF-8 text with a header line; ``"`` may quote
a field, with inner quotes doubled.  Files are handled in the *lines layout*:
one row per line with ``FILE_NAME``, ``LINE_NO`` (1-based), ``LANDED_AT`` and
``LINE``.  :func:`read_landed_files` turns files on storage into that layout;
every other function takes a lines DataFrame, so the same code serves batch
loads, streams and tests.

Fields are split by a regular expression evaluated in the JVM, so no line ever
passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.schemas import STAGING_COLUMNS

# One field: a quoted run (inner quotes doubled) that ends the field, or anything up to
# the next '|'. Nothing is tried twice, so long fields need no stack.
# Every field is matched together with the '|' before it, so a '|' is put in
# front of the line first; that keeps an empty first field from being skipped.
FIELD_PATTERN = r'\|("[^"]*+(?:""[^"]*+)*+"(?=\||\z)|[^|]*+)'

# Spellings accepted as booleans, compared case-insensitively.
TRUE_WORDS = ["true", "t", "yes", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "off", "0"]

LINES_COLUMNS = ["FILE_NAME", "LINE_NO", "LANDED_AT", "LINE"]


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def raw_fields(line: Column) -> Column:
    """``array<string>`` of the line's fields, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and make doubled quotes single; other text is kept."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """``array<string>`` of unquoted field values; an empty field, quoted or not, is NULL."""

    def one(field: Column) -> Column:
        value = unquote(field)
        return F.when(value != "", value)

    return F.transform(raw_fields(line), one)


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position of a :func:`split_fields` array, NULL when the line is shorter."""
    return F.get(fields, position - 1)


def raw_field(tokens: Column, position: int) -> Column:
    """Unquoted value at a 1-based position of a :func:`raw_fields` array.

    An empty field is NULL, as is a position past the end of the line.  Unlike
    :func:`split_fields`, which unquotes every field through a lambda, this
    uses plain string functions only, so it compiles into the generated code of
    the stage; the hot paths read fields this way.
    """
    value = unquote(F.get(tokens, position - 1))
    return F.when(value != "", value)


# Noncharacters, which no text file holds: they end a field and mark where a quoted run ended.
FIELD_END, QUOTE_END = "\ufdd0", "\ufdd1"
CAPTURED_FIELD = r'\|(?:"([^"]*+(?:""[^"]*+)*+)"(?=\||\z)|([^|]*+))'


def plain_line(line: Column) -> Column:
    """The line with its quotes undone and ``FIELD_END`` between its fields.

    Only lines with a quote are matched field by field.
    """
    fields = F.regexp_replace(F.concat(F.lit("|"), line), F.lit(CAPTURED_FIELD), F.lit(f"{FIELD_END}$1{QUOTE_END}$2"))
    # A field's text stands before the mark if it was quoted, else after it.
    single = F.regexp_replace(fields, f'""(?=[^{FIELD_END}{QUOTE_END}]*+{QUOTE_END})', '"')
    undone = F.translate(single, QUOTE_END, "").substr(F.lit(2), F.length(single))
    return F.when(F.contains(line, F.lit('"')), undone).otherwise(F.replace(line, F.lit("|"), F.lit(FIELD_END)))


def is_whole_number(value: Column, digits: int | None = None) -> Column:
    quantifier = "+" if digits is None else "{1,%d}" % digits
    return value.rlike(r"^-?[0-9]%s\z" % quantifier)


def is_boolean_word(value: Column) -> Column:
    return F.lower(value).isin(TRUE_WORDS + FALSE_WORDS)


def _valid_text(kind: str, digits: int | None) -> str:
    """A pattern of the texts that a staging column takes, the empty one included."""
    if kind in ("bigint", "int"):
        return "(?:-?[0-9]{1,%d})?" % digits
    if kind == "boolean":
        return f"(?i:{'|'.join(TRUE_WORDS + FALSE_WORDS)})?"
    return f"[^{FIELD_END}]*+"


VALID_LINE = "^" + FIELD_END.join(_valid_text(kind, digits) for _, kind, digits in STAGING_COLUMNS) + r"\z"
"""Matches a :func:`plain_line` of 31 fields that all convert.

Integers must be whole numbers within the column's digit limit; booleans accept true/false, t/f, yes/no, on/off and
1/0 in any case; text is kept as is, spaces included; empty fields are always valid.
"""


def typed_fields(fields: Column) -> list[Column]:
    """The 31 staging columns converted from the fields of a valid line; an empty field is NULL.

    One pattern has checked the whole line before, so the conversions stay small enough to be compiled together.
    """

    def typed(value: Column, kind: str) -> Column:
        if kind in ("bigint", "int"):
            return value.try_cast(kind)
        text = F.nullif(value, F.lit(""))
        return text if kind == "string" else text.rlike(f"^(?i:{'|'.join(TRUE_WORDS)})\\z")

    return [typed(F.get(fields, i), kind).alias(name) for i, (name, kind, _) in enumerate(STAGING_COLUMNS)]


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Files on storage under ``path`` as a table: ``path``, ``length`` and
    ``modificationTime``.  Only file metadata is read; the contents are pruned."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select(F.col("_metadata.file_path").alias("path"), "length", "modificationTime")


def list_landed_files(lines: DataFrame) -> DataFrame:
    """One row per file: ``LINE_COUNT`` (header included), ``BYTES`` (UTF-8 bytes of
    every line plus one newline each) and ``LANDED_AT`` (earliest arrival)."""
    return lines.groupBy("FILE_NAME").agg(
        F.count(F.lit(1)).alias("LINE_COUNT"),
        F.sum(F.octet_length("LINE") + F.lit(1)).cast("bigint").alias("BYTES"),
        F.min("LANDED_AT").alias("LANDED_AT"),
    )


def count_source_rows(lines: DataFrame) -> DataFrame:
    """Data records of each file (lines after the header, blank and malformed included)."""
    return lines.groupBy("FILE_NAME").agg(
        F.count(F.when(F.col("LINE_NO") > 1, F.lit(1))).cast("bigint").alias("RECORDS")
    )


def earliest_file(lines: DataFrame) -> DataFrame:
    """The one-row frame naming the file that landed first (ties: smallest name)."""
    arrivals = lines.groupBy("FILE_NAME").agg(F.min("LANDED_AT").alias("_landed"))
    return arrivals.orderBy(F.col("_landed").asc_nulls_last(), F.col("FILE_NAME")).limit(1).select("FILE_NAME")


def preview_file(lines: DataFrame, n: int = 11, width: int = 31) -> DataFrame:
    """The first ``n`` records of the earliest file as positional text fields C1..C31.

    Fields are split at '|' outside quotes, unquoted and kept untrimmed; empty
    and missing fields are NULL and fields beyond ``width`` are dropped.
    """
    chosen = F.broadcast(earliest_file(lines))
    rows = lines.join(chosen, "FILE_NAME").where(F.col("LINE_NO").between(2, n + 1))
    rows = rows.withColumn("_tokens", raw_fields(strip_carriage_return(F.col("LINE"))))
    return rows.select(
        "FILE_NAME",
        "LINE_NO",
        *[raw_field(F.col("_tokens"), i).alias(f"C{i}") for i in range(1, width + 1)],
    )


def infer_schema(lines: DataFrame, width: int = 31) -> DataFrame:
    """Detected type and longest value for each position of the landed records.

    Only data lines with exactly ``width`` fields count, and only their
    non-empty values.  ``NUMBER(p,0)`` when every value is an optional '-' and
    digits (p the most digits), else ``BOOLEAN`` when every value is a boolean
    word, else ``TEXT``.  ``COLUMN_NAME`` is the header field, upper-cased.

    One aggregate over all lines computes every position's statistics, so the
    lines are scanned once and never multiplied by the width.
    """
    text = strip_carriage_return(F.col("LINE"))
    parsed = lines.select(
        (F.col("LINE_NO") == 1).alias("_header"),
        raw_fields(text).alias("_fields"),
    )
    records = (~F.col("_header")) & (F.size("_fields") == width)
    aggs: list[Column] = []
    for i in range(1, width + 1):
        value = F.when(records, raw_field(F.col("_fields"), i))
        present = value.isNotNull()
        aggs += [
            F.count(value).alias(f"n{i}"),
            F.count(F.when(present & ~is_whole_number(value), F.lit(1))).alias(f"nonint{i}"),
            F.count(F.when(present & ~is_boolean_word(value), F.lit(1))).alias(f"nonbool{i}"),
            F.max(F.length(F.regexp_replace(value, "^-", ""))).alias(f"digits{i}"),
            F.max(F.length(value)).alias(f"len{i}"),
            F.min(F.when(F.col("_header"), F.upper(raw_field(F.col("_fields"), i)))).alias(f"name{i}"),
        ]
    stats = parsed.agg(*aggs)
    per_position = F.array(
        *[
            F.struct(
                F.lit(i).alias("POSITION"),
                F.col(f"name{i}").alias("COLUMN_NAME"),
                F.when(F.col(f"n{i}") == 0, F.lit("TEXT"))
                .when(F.col(f"nonint{i}") == 0, F.format_string("NUMBER(%d,0)", F.col(f"digits{i}")))
                .when(F.col(f"nonbool{i}") == 0, F.lit("BOOLEAN"))
                .otherwise(F.lit("TEXT"))
                .alias("TYPE"),
                F.col(f"len{i}").cast("int").alias("MAX_LENGTH"),
            )
            for i in range(1, width + 1)
        ]
    )
    return stats.select(F.inline(per_position))


def number_lines(raw: DataFrame) -> DataFrame:
    """Turn text lines with ``FILE_NAME``, ``_block`` and ``LANDED_AT`` into the lines layout.

    ``LINE_NO`` is computed without gathering a file in one task: each input
    split numbers its own lines by row id (ids are consecutive within a split
    and fixed by the file listing, so both scans of ``raw`` agree), and the
    splits of one file are offset by the line counts of the splits before them.
    """
    raw = raw.withColumn("_rid", F.monotonically_increasing_id())
    # One row per input split: small next to the lines it describes.
    blocks = raw.groupBy("FILE_NAME", "_block").agg(
        F.min("_rid").alias("_first_rid"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("FILE_NAME").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = raw.join(blocks.select("FILE_NAME", "_block", "_first_rid", "_offset"), ["FILE_NAME", "_block"])
    return numbered.select(
        "FILE_NAME",
        (F.col("_offset") + F.col("_rid") - F.col("_first_rid") + 1).cast("int").alias("LINE_NO"),
        "LANDED_AT",
        "LINE",
    )


def text_with_metadata(df: DataFrame) -> DataFrame:
    """Select the line and the file metadata from a text source's output."""
    return df.select(
        F.col("value").alias("LINE"),
        F.col("_metadata.file_path").alias("FILE_NAME"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("LANDED_AT"),
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited files (gzip or plain) into the lines layout.

    ``LINE_NO`` is the 1-based line number within the file and ``LANDED_AT``
    the file's modification time.  Lines are split at ``\n`` only.
    """
    return number_lines(text_with_metadata(spark.read.option("lineSep", "\n").text(path)))
