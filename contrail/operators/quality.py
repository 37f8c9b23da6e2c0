"""Profiling and validation operators.

Every check is one aggregate (or a handful, unioned), so a check over billions
of staged rows is a single scan with partial aggregation; only the small
summary rows are shuffled.  Checks report and never delete.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.cleanse import (
    clean_airline_name,
    clean_airport_name,
    distance_digits,
    is_missing_text,
    is_valid_hhmm,
    parse_hhmm,
    parse_measure,
    parse_yyyymmdd,
)
from contrail.operators.dimensions import date_spine


def _rate(count: Column, rows: Column) -> Column:
    """``100 * count / rows`` as a double, 0 when there are no rows."""
    return F.when(rows > 0, count.cast("double") * F.lit(100.0) / rows).otherwise(F.lit(0.0))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their counts (NULL keys form one group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def row_digest(df: DataFrame) -> Column:
    """A 64-bit digest of a whole row; equal rows have equal digests, and other rows hardly ever."""
    return F.xxhash64(*df.columns)


def repeated_digests(df: DataFrame) -> DataFrame:
    """The row digests that occur more than once, as ``DIGEST``."""
    return duplicate_keys(df.select(row_digest(df).alias("DIGEST")), ["DIGEST"]).select("DIGEST")


def distinct_records(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """The distinct rows of ``df``; ``repeated`` holds its :func:`repeated_digests`.

    Only rows with a repeated digest can have copies and are compared whole, so a task never keeps all rows that it
    reads in memory, as a plain ``distinct`` of wide rows does.
    """
    marked = df.withColumn("DIGEST", row_digest(df))
    single = marked.join(repeated, "DIGEST", "left_anti")
    copies = marked.join(repeated, "DIGEST", "left_semi").distinct()
    return single.unionByName(copies).select(*df.columns)


def key_status(records: DataFrame, shared: DataFrame, key: str) -> DataFrame:
    """Distinct records with ``KEY_STATUS``: ``missing`` without a key, ``shared`` when ``shared`` lists it, else ``unique``."""
    listed = shared.select(key, F.lit(True).alias("_shared"))
    status = F.when(F.col(key).isNull(), "missing").when(F.col("_shared"), "shared").otherwise("unique")
    return records.join(listed, key, "left").select(*records.columns, status.alias("KEY_STATUS"))


def null_profile(df: DataFrame, cols: Sequence[str], text_cols: Sequence[str] = ()) -> DataFrame:
    """One row: ``total_rows`` and ``missing_<col>`` per column; for text columns
    the empty string counts as missing too."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in cols:
        missing = is_missing_text(c) if c in text_cols else F.col(c).isNull()
        aggs.append(F.count(F.when(missing, F.lit(1))).alias(f"missing_{c.lower()}"))
    return df.agg(*aggs)


def distinct_values(df: DataFrame, cols: Sequence[str], limit: int | None = None) -> DataFrame:
    """Distinct value tuples, sorted with NULLs last, optionally the first ``limit``."""
    out = df.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return out.limit(limit) if limit is not None else out


def data_dictionary(df: DataFrame) -> DataFrame:
    """What each column holds: missing and distinct values, range and most frequent value (the smallest on ties).

    NULL and the empty text are missing, and all else regards the other values, shown as text.  Whole numbers are
    ordered by value, text by code points.  Every column has a row, also over an empty table.

    Equal values of a column are counted on each task before the shuffle, so a frequent value is no hot key.
    """
    whole = {"tinyint", "smallint", "int", "bigint"}

    def entry(position: int, name: str, kind: str) -> Column:
        number, text = (F.col(name), F.lit(None)) if kind in whole else (F.lit(None), F.nullif(F.col(name).cast("string"), F.lit("")))
        return F.struct(F.lit(position).alias("POSITION"), number.cast("bigint").alias("number"), text.cast("string").alias("text"))

    entries = [entry(i, name, kind) for i, (name, kind) in enumerate(df.dtypes, start=1)]
    counted = df.select(F.inline(F.array(*entries))).groupBy("POSITION", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    present = F.coalesce(F.col("number").cast("string"), F.col("text")).isNotNull()
    value = F.struct("number", "text")
    found = counted.groupBy("POSITION").agg(
        F.sum(F.when(~present, F.col("n"))).alias("missing"),
        F.count(F.when(present, F.lit(1))).alias("distinct"),
        F.min(F.when(present, value)).alias("least"),
        F.max(F.when(present, value)).alias("most"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("rank"), "number", "text"))).alias("top"),
    )

    def shown(col: str) -> Column:
        return F.coalesce(F.col(f"{col}.number").cast("string"), F.col(f"{col}.text"))

    def number(c: Column) -> Column:
        return F.coalesce(c, F.lit(0)).cast("bigint")

    columns = df.sparkSession.createDataFrame([(name, i) for i, name in enumerate(df.columns, start=1)], "COLUMN_NAME string, POSITION int")
    return columns.join(found, "POSITION", "left").select(
        "COLUMN_NAME",
        "POSITION",
        number(F.col("missing")).alias("MISSING"),
        number(F.col("distinct")).alias("DISTINCT_VALUES"),
        shown("least").alias("MIN_VALUE"),
        shown("most").alias("MAX_VALUE"),
        shown("top").alias("TOP_VALUE"),
        number(-F.col("top.rank")).alias("TOP_COUNT"),
    )


def range_violations(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Rows matching any predicate; a NULL predicate does not match."""
    cond = F.lit(False)
    for p in predicates:
        cond = cond | F.coalesce(p, F.lit(False))
    return df.where(cond)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Row count per value of ``col``, NULL included."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))


def reconcile_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count per stage and its difference from the stage before (NULL for the first).

    Each stage comes with a frame of one value, its count.
    """
    counted = None
    for order, (name, count) in enumerate(stages):
        row = count.toDF("ROW_COUNT").select(F.lit(order).alias("_order"), F.lit(name).alias("STAGE"), F.col("ROW_COUNT").cast("bigint"))
        counted = row if counted is None else counted.unionByName(row)
    # At most a handful of rows: the global ordering window is cheap.
    prev = F.lag("ROW_COUNT").over(Window.orderBy("_order"))
    return counted.select("STAGE", "ROW_COUNT", (F.col("ROW_COUNT") - prev).alias("DIFF_FROM_PREVIOUS"))


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (NULLs last), planned as a top-k."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def sample_derived(vw: DataFrame, n: int = 100) -> DataFrame:
    """Derived distance band, delay flag and red-eye flag beside their inputs,
    for the first ``n`` rows by id compared as text."""
    cols = ["TRANSACTIONID", "DISTANCE", "DISTANCEGROUP", "DEPDELAY", "DEPDELAYGT15", "DEPTIME", "ARRTIME", "NEXTDAYARR"]
    return first_rows(vw.select(*cols), cols, n)


def sample_redeyes(vw: DataFrame, n: int = 20) -> DataFrame:
    """Full rows of the first ``n`` next-day arrivals by id compared as text."""
    return first_rows(vw.where(F.col("NEXTDAYARR") == 1), vw.columns, n)


def verify_distance_bins(vw: DataFrame) -> DataFrame:
    """Row count and mean distance per band, ordered by that mean."""
    return (
        vw.groupBy("DISTANCEGROUP")
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg(F.col("DISTANCE").cast("double")).alias("avg_distance"))
        .orderBy(F.col("avg_distance").asc_nulls_last())
    )


def verify_flag(df: DataFrame, predicate: Column, flag: str) -> DataFrame:
    """Recompute a flag: rows meeting ``predicate`` against the sum of the stored flag."""
    return df.agg(
        F.count(F.when(predicate, F.lit(1))).cast("bigint").alias("should_be_flagged"),
        F.coalesce(F.sum(F.col(flag).cast("bigint")), F.lit(0)).alias("actually_flagged"),
    )


def inspect_dimension(dim: DataFrame, label: str, name_col: str, code_col: str) -> DataFrame:
    """Dimension rows as (``DIMENSION``, ``NAME``, ``CODE``), duplicates kept."""
    return dim.select(F.lit(label).alias("DIMENSION"), F.col(name_col).alias("NAME"), F.col(code_col).alias("CODE"))


def check_schema(spark: SparkSession, df: DataFrame, expected: Sequence[tuple[str, str]]) -> DataFrame:
    """Each column in the expected list or the frame, names compared ignoring case.

    ``STATUS`` is ``ok``, ``missing`` (only expected), ``extra`` (only actual)
    or ``type_mismatch``.  Both lists are schema metadata, a few rows each.
    """
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    exp = spark.createDataFrame([(n, n.upper(), t) for n, t in expected], "E_NAME string, _k string, EXPECTED_TYPE string")
    act = spark.createDataFrame([(n, n.upper(), t) for n, t in actual], "A_NAME string, _k string, ACTUAL_TYPE string")
    joined = exp.join(act, "_k", "full")
    status = (
        F.when(F.col("A_NAME").isNull(), F.lit("missing"))
        .when(F.col("E_NAME").isNull(), F.lit("extra"))
        .when(F.col("EXPECTED_TYPE") == F.col("ACTUAL_TYPE"), F.lit("ok"))
        .otherwise(F.lit("type_mismatch"))
    )
    return joined.select(
        F.coalesce("E_NAME", "A_NAME").alias("COLUMN_NAME"), "EXPECTED_TYPE", "ACTUAL_TYPE", status.alias("STATUS")
    )


def orphan_counts(fact: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``KEY_NAME`` and ``ORPHANS`` for each (foreign key, dimension, its key), from one scan of the fact.

    An orphan is a fact row whose key is NULL or missing from the dimension.
    """
    marked = fact.select(*[fk for fk, _, _ in references])
    for fk, dim, pk in references:
        keys = dim.select(F.col(pk).alias(fk)).distinct().withColumn(f"_known_{fk}", F.lit(True))
        marked = marked.join(keys, fk, "left")
    summary = marked.agg(*[F.count(F.when(F.col(f"_known_{fk}").isNull(), F.lit(1))).alias(fk) for fk, _, _ in references])
    return _unpivot(summary, [(fk, [F.col(fk)]) for fk, _, _ in references], ["KEY_NAME", "ORPHANS"])


def table_sizes(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``TABLE_NAME`` and ``ROW_COUNT`` for each table."""
    out = None
    for name, df in tables:
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("ROW_COUNT")).select(F.lit(name).alias("TABLE_NAME"), "ROW_COUNT")
        out = row if out is None else out.unionByName(row)
    return out


# Missing-value limits (percent) for the critical staging columns; 0 means none allowed.
COMPLETENESS_LIMITS: dict[str, float] = {
    "TRANSACTIONID": 0.0,
    "FLIGHTDATE": 1.0,
    "AIRLINECODE": 0.0,
    "DISTANCE": 5.0,
    "DEPDELAY": 10.0,
}
TEXT_COLUMNS = {"AIRLINECODE", "AIRLINENAME", "DISTANCE", "TAILNUM", "ORIGINAIRPORTCODE", "DESTAIRPORTCODE"}


def _missing(col: str, text_cols: set[str]) -> Column:
    return is_missing_text(col) if col in text_cols else F.col(col).isNull()


def _unpivot(summary: DataFrame, rows: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row summary into one row per entry, via ``inline`` of an array of structs."""
    arr = F.array(*[F.struct(F.lit(key).alias(names[0]), *[c.alias(n) for c, n in zip(vals, names[1:])]) for key, vals in rows])
    return summary.select(F.inline(arr))


def completeness_report(df: DataFrame, limits: Mapping[str, float] = COMPLETENESS_LIMITS, text_cols: set[str] = TEXT_COLUMNS) -> DataFrame:
    """Missing count and rate per column against its limit; a limit of 0 allows none."""
    summary = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(_missing(c, text_cols), F.lit(1))).alias(f"_m_{c}") for c in limits],
    )
    rows = []
    for c, limit in limits.items():
        pct = _rate(F.col(f"_m_{c}"), F.col("_rows"))
        passed = (pct == 0) if limit == 0 else (pct < F.lit(float(limit)))
        rows.append((c, [F.col(f"_m_{c}").cast("bigint"), pct, F.lit(float(limit)), passed]))
    return _unpivot(summary, rows, ["COLUMN_NAME", "MISSING", "MISSING_PCT", "LIMIT_PCT", "PASSED"])


def _distance_number(col: str = "DISTANCE") -> Column:
    """The number read from the distance text (digits and '.' kept), or NULL."""
    return distance_digits(col).try_cast("double")


def validity_rules(start: _dt.date | str = "2018-01-01", end: _dt.date | str = "2020-12-31") -> list[tuple[str, Column]]:
    """The validity rules over staging columns, each as (name, predicate that is
    true when a row breaks it).  NULL values break no rule except ``cancelled``."""
    day = parse_yyyymmdd("FLIGHTDATE")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    distance = _distance_number()
    distance_given = ~is_missing_text("DISTANCE")
    return [
        ("flight_date", F.col("FLIGHTDATE").isNotNull() & (day.isNull() | (day < lo) | (day > hi))),
        ("dep_time", F.col("DEPTIME").isNotNull() & ~is_valid_hhmm("DEPTIME")),
        ("arr_time", F.col("ARRTIME").isNotNull() & ~is_valid_hhmm("ARRTIME")),
        ("distance", distance_given & (distance.isNull() | (distance < 0) | (distance > 5000))),
        ("dep_delay", (F.col("DEPDELAY") < -60) | (F.col("DEPDELAY") > 500)),
        ("arr_delay", (F.col("ARRDELAY") < -60) | (F.col("ARRDELAY") > 500)),
        ("cancelled", F.col("CANCELLED").isNull()),
    ]


def validity_report(df: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Violations and violation rate per rule, in one scan."""
    rules = list(rules) if rules is not None else validity_rules()
    summary = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(p, F.lit(1))).alias(f"_v{i}") for i, (_, p) in enumerate(rules)],
    )
    rows = [(name, [F.col(f"_v{i}").cast("bigint"), _rate(F.col(f"_v{i}"), F.col("_rows"))]) for i, (name, _) in enumerate(rules)]
    return _unpivot(summary, rows, ["RULE", "VIOLATIONS", "VIOLATION_PCT"])


# Quality targets in percent: a value must exceed its target, or equal 100 for a target of 100.
SCORECARD_TARGETS = {"loaded": 95.0, "complete": 90.0, "dates": 98.0, "times": 95.0, "airlines": 100.0, "airports": 100.0}


def quality_scorecard(stg: DataFrame, parsed_lines: DataFrame, fact: DataFrame, dim_airline: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Rate a load: loaded share of landed lines, complete staged rows, valid
    dates and clock times, and fact rows whose airline and airports resolve."""
    loaded = parsed_lines.agg(
        F.count(F.lit(1)).alias("_d"), F.count(F.when(F.col("REASON").isNull(), F.lit(1))).alias("_n")
    ).select(F.lit("loaded").alias("METRIC"), "_n", "_d")
    complete = (
        F.col("TRANSACTIONID").isNotNull()
        & F.col("FLIGHTDATE").isNotNull()
        & F.col("AIRLINECODE").isNotNull()
        & F.col("DEPDELAY").isNotNull()
        & ~is_missing_text("DISTANCE")
    )
    staged = stg.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(complete, F.lit(1))).alias("_complete"),
        F.count(F.when(parse_yyyymmdd("FLIGHTDATE").isNotNull(), F.lit(1))).alias("_dates"),
        (F.count("DEPTIME") + F.count("ARRTIME")).alias("_times"),
        (F.count(F.when(is_valid_hhmm("DEPTIME"), F.lit(1))) + F.count(F.when(is_valid_hhmm("ARRTIME"), F.lit(1)))).alias("_valid_times"),
    )
    staged_rows = staged.select(
        F.inline(
            F.array(
                F.struct(F.lit("complete").alias("METRIC"), F.col("_complete").alias("_n"), F.col("_rows").alias("_d")),
                F.struct(F.lit("dates").alias("METRIC"), F.col("_dates").alias("_n"), F.col("_rows").alias("_d")),
                F.struct(F.lit("times").alias("METRIC"), F.col("_valid_times").alias("_n"), F.col("_times").alias("_d")),
            )
        )
    )
    airline_codes = dim_airline.select(F.col("AIRLINE").alias("_code"), F.lit(True).alias("_al")).distinct()
    airport_o = dim_airport.select(F.col("AIRPORT").alias("_o"), F.lit(True).alias("_ok_o")).distinct()
    airport_d = dim_airport.select(F.col("AIRPORT").alias("_dd"), F.lit(True).alias("_ok_d")).distinct()
    resolved = (
        fact.select("AIRLINE", "ORIGAIRPORT", "DESTAIRPORT")
        .join(airline_codes, F.col("AIRLINE") == F.col("_code"), "left")
        .join(airport_o, F.col("ORIGAIRPORT") == F.col("_o"), "left")
        .join(airport_d, F.col("DESTAIRPORT") == F.col("_dd"), "left")
        .agg(
            F.count(F.lit(1)).alias("_d"),
            F.count(F.when(F.col("_al"), F.lit(1))).alias("_airlines"),
            F.count(F.when(F.col("_ok_o") & F.col("_ok_d"), F.lit(1))).alias("_airports"),
        )
        .select(
            F.inline(
                F.array(
                    F.struct(F.lit("airlines").alias("METRIC"), F.col("_airlines").alias("_n"), F.col("_d")),
                    F.struct(F.lit("airports").alias("METRIC"), F.col("_airports").alias("_n"), F.col("_d")),
                )
            )
        )
    )
    rows = loaded.unionByName(staged_rows).unionByName(resolved)
    targets = F.create_map(*[x for k, v in SCORECARD_TARGETS.items() for x in (F.lit(k), F.lit(v))])
    value = F.when(F.col("_d") > 0, F.col("_n").cast("double") * F.lit(100.0) / F.col("_d")).otherwise(F.lit(100.0))
    target = targets[F.col("METRIC")]
    passed = F.when(target == 100.0, value == 100.0).otherwise(value > target)
    return rows.select("METRIC", value.alias("VALUE_PCT"), target.alias("TARGET_PCT"), passed.alias("PASSED"))


GATE_COLUMNS = ["FLIGHTDATE", "AIRLINECODE", "DEPTIME", "ARRTIME", "DEPDELAY", "ARRDELAY", "DISTANCE"]


def quality_gate(
    df: DataFrame,
    start: _dt.date | str = "2018-01-01",
    end: _dt.date | str = "2020-12-31",
    missing_limit: float = 5.0,
    invalid_limit: float = 2.0,
    outlier_limit: float = 1.0,
    limits: Mapping[str, float] = COMPLETENESS_LIMITS,
) -> DataFrame:
    """Per column: missing, invalid and outlier rates and whether the load may proceed.

    A column passes when its missing rate is below its completeness limit (the
    default limit for columns without one), its invalid rate below
    ``invalid_limit`` and its outlier rate below ``outlier_limit``.  Outliers are
    well-formed values outside the validity ranges.
    """
    day = parse_yyyymmdd("FLIGHTDATE")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    distance = _distance_number()

    def checks(c: str) -> tuple[Column, Column, Column]:
        missing = _missing(c, TEXT_COLUMNS)
        present = ~missing
        if c == "FLIGHTDATE":
            return missing, present & day.isNull(), present & day.isNotNull() & ((day < lo) | (day > hi))
        if c in ("DEPTIME", "ARRTIME"):
            return missing, present & ~is_valid_hhmm(c), F.lit(False)
        if c == "DISTANCE":
            return missing, present & distance.isNull(), present & distance.isNotNull() & ((distance < 0) | (distance > 5000))
        if c in ("DEPDELAY", "ARRDELAY"):
            return missing, F.lit(False), present & ((F.col(c) < -60) | (F.col(c) > 500))
        return missing, F.lit(False), F.lit(False)

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in GATE_COLUMNS:
        m, i, o = checks(c)
        aggs += [
            F.count(F.when(m, F.lit(1))).alias(f"_m_{c}"),
            F.count(F.when(i, F.lit(1))).alias(f"_i_{c}"),
            F.count(F.when(o, F.lit(1))).alias(f"_o_{c}"),
        ]
    summary = df.agg(*aggs)
    rows = []
    for c in GATE_COLUMNS:
        m = _rate(F.col(f"_m_{c}"), F.col("_rows"))
        i = _rate(F.col(f"_i_{c}"), F.col("_rows"))
        o = _rate(F.col(f"_o_{c}"), F.col("_rows"))
        limit = float(limits.get(c, missing_limit))
        missing_ok = (m == 0) if limit == 0 else (m < F.lit(limit))
        passed = missing_ok & (i < F.lit(invalid_limit)) & (o < F.lit(outlier_limit))
        rows.append((c, [m, i, o, passed]))
    return _unpivot(summary, rows, ["COLUMN_NAME", "MISSING_PCT", "INVALID_PCT", "OUTLIER_PCT", "PASSED"])


def cleansing_impact(stg: DataFrame) -> DataFrame:
    """Per cleansing rule: records whose value it changed and whose value it lost."""
    names = [
        ("airline_name", "AIRLINENAME", clean_airline_name),
        ("origin_airport_name", "ORIGAIRPORTNAME", clean_airport_name),
        ("dest_airport_name", "DESTAIRPORTNAME", clean_airport_name),
    ]
    parsers = [
        ("flight_date", "FLIGHTDATE", parse_yyyymmdd),
        ("dep_time", "DEPTIME", parse_hhmm),
        ("arr_time", "ARRTIME", parse_hhmm),
        ("distance", "DISTANCE", parse_measure),
    ]
    aggs = []
    for rule, col, fn in names:
        cleaned = fn(col)
        aggs.append(F.count(F.when(cleaned.isNotNull() & (cleaned != F.col(col)), F.lit(1))).alias(f"_c_{rule}"))
        aggs.append(F.count(F.when(F.col(col).isNotNull() & cleaned.isNull(), F.lit(1))).alias(f"_l_{rule}"))
    for rule, col, fn in parsers:
        aggs.append(F.count(F.when(F.col(col).isNotNull() & fn(col).isNull(), F.lit(1))).alias(f"_l_{rule}"))
    summary = stg.agg(*aggs)
    rows = [(rule, [F.col(f"_c_{rule}").cast("bigint"), F.col(f"_l_{rule}").cast("bigint")]) for rule, _, _ in names]
    rows += [(rule, [F.lit(None).cast("bigint"), F.col(f"_l_{rule}").cast("bigint")]) for rule, _, _ in parsers]
    return _unpivot(summary, rows, ["RULE", "CHANGED", "LOST"])


def freshness(df: DataFrame, col: str = "FLIGHTDATE", as_of: _dt.date | str | None = None) -> DataFrame:
    """The latest date of ``col`` and its age in days on ``as_of`` (default today)."""
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return df.agg(F.max(col).alias("LATEST_FLIGHTDATE")).select(
        "LATEST_FLIGHTDATE", F.datediff(ref, F.col("LATEST_FLIGHTDATE")).cast("int").alias("AGE_DAYS")
    )


def date_gaps(df: DataFrame, col: str = "FLIGHTDATE") -> DataFrame:
    """Days between the first and last date of ``col`` on which no row has that date."""
    days = df.select(F.col(col).alias("DATE")).where(F.col("DATE").isNotNull()).distinct()
    return date_spine(days, "DATE").join(days, "DATE", "left_anti")
