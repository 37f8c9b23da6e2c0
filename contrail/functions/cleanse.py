"""Cleansing rules as Column -> Column functions.

Every rule is a built-in Spark expression, so it runs inside whole-stage code
generation with no Python on the executors.  Unparseable input becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Airline names look like ``Name: CODE``, ``Name: CODE (note)`` or ``Name (note): CODE``.
AIRLINE_CODE_SUFFIX = r"(?s):\s*[A-Z0-9]+.*$"
PARENTHESISED_GROUP = r"\s*\([^)]*\)\s*"
FIRST_PARENTHESISED = r"\(([^)]*)\)"
# Airport names carry a ``CityST: `` prefix.
CITY_STATE_PREFIX = r"^[^:]+:\s*"
# Everything a distance keeps: digits and the decimal point.
NOT_DISTANCE_CHAR = r"[^0-9.]"

LABEL_ARROW = " → "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_airline_name(c: Column | str) -> Column:
    """Drop the ``: CODE...`` tail, then every ``(...)`` group with its surrounding
    whitespace, then outer spaces.  A name without such a colon keeps its text."""
    c = _col(c)
    no_code = F.regexp_replace(c, AIRLINE_CODE_SUFFIX, "")
    return F.trim(F.regexp_replace(no_code, PARENTHESISED_GROUP, ""))


def extract_notes(c: Column | str) -> Column:
    """Text inside the first parentheses of the raw name, or NULL when there are none."""
    c = _col(c)
    return F.when(c.rlike(FIRST_PARENTHESISED), F.regexp_extract(c, FIRST_PARENTHESISED, 1))


def clean_airport_name(c: Column | str) -> Column:
    """Remove the leading ``CityST:`` prefix once, then trim; NULL stays NULL."""
    return F.trim(F.regexp_replace(_col(c), CITY_STATE_PREFIX, ""))


def is_real_yyyymmdd(c: Column | str) -> Column:
    """True when an integer ``YYYYMMDD`` value names a real calendar day."""
    return parse_yyyymmdd(c).isNotNull()


def parse_yyyymmdd(c: Column | str) -> Column:
    """Integer ``YYYYMMDD`` to a date; impossible days, other widths and NULL give NULL.

    Integer arithmetic instead of text parsing (which is far slower per row):
    the day is counted on from the first of the month, and a day past the
    month's end shows up as a change of month.
    """
    c = _col(c)
    year = F.floor(c / 10000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    in_range = (c >= 10000000) & (c <= 99999999) & month.between(1, 12) & day.between(1, 31)
    candidate = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    return F.when(in_range, F.when(F.month(candidate) == month, candidate))


def is_valid_hhmm(c: Column | str) -> Column:
    """A clock value v is valid when 0 <= v <= 2359 and its minutes are below 60."""
    c = _col(c)
    return (c >= 0) & (c <= 2359) & (c % 100 < 60)


def parse_hhmm(c: Column | str) -> Column:
    """Integer ``HHMM`` to a zero-padded ``HH:mm:ss`` clock string; invalid gives NULL.

    ``830`` becomes ``08:30:00``; ``2400``, ``1260`` and negative values become NULL.
    """
    c = _col(c)
    hours = F.lpad(F.floor(c / 100).cast("int").cast("string"), 2, "0")
    minutes = F.lpad((c % 100).cast("int").cast("string"), 2, "0")
    return F.when(is_valid_hhmm(c), F.concat(hours, F.lit(":"), minutes, F.lit(":00")))


def clock_minutes(c: Column | str) -> Column:
    """Minute of the day of an ``HH:mm:ss`` clock string."""
    c = _col(c)
    return F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")


def widen_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Widen whole minutes to a decimal; negatives and NULL are kept."""
    return _col(c).cast(f"decimal({precision},{scale})")


def bool_to_flag(c: Column | str) -> Column:
    """TRUE gives 1; FALSE and NULL give 0."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0))


def distance_digits(c: Column | str) -> Column:
    """The distance text with every character but digits and '.' removed.

    The minus sign goes too, so ``-274 miles`` reads as 274.
    """
    return F.regexp_replace(_col(c), NOT_DISTANCE_CHAR, "")


def parse_measure(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """``274 miles`` to 274.00, rounded half-up; non-numbers and overflow give NULL."""
    return distance_digits(c).try_cast(f"decimal({precision},{scale})")


def distance_group(c: Column | str, width: int = 100, cap: int = 3000) -> Column:
    """Distance band label from the raw distance text.

    The cleaned text is rounded half-up to whole miles n (so 100.4 is in
    ``0-100 miles`` and 100.5 in ``101-200 miles``).  Bands are upper-bound
    inclusive: ``0-100 miles``, ``101-200 miles`` ... ``2901-3000 miles`` and
    ``3000+ miles`` above the cap.  Text that is not a number gives NULL.
    """
    digits = distance_digits(c)
    n = digits.try_cast("decimal(38,0)")
    upper = F.ceil(n / F.lit(width)).cast("bigint") * F.lit(width)
    band = F.concat((upper - F.lit(width - 1)).cast("string"), F.lit("-"), upper.cast("string"), F.lit(" miles"))
    return (
        F.when(n.isNull(), F.when(digits.try_cast("double") > cap, F.lit(f"{cap}+ miles")))
        .when(n <= width, F.lit(f"0-{width} miles"))
        .when(n > cap, F.lit(f"{cap}+ miles"))
        .otherwise(band)
    )


def threshold_flag(c: Column | str, limit: int = 15) -> Column:
    """1 when strictly above the limit, else 0; NULL counts as not above."""
    return F.when(_col(c) > limit, F.lit(1)).otherwise(F.lit(0))


def next_day_flag(dep: Column | str, arr: Column | str) -> Column:
    """1 when both clock strings are present and the arrival is earlier than the departure."""
    dep, arr = _col(dep), _col(arr)
    return F.when(dep.isNotNull() & arr.isNotNull() & (arr < dep), F.lit(1)).otherwise(F.lit(0))


def join_label(a: Column | str, b: Column | str, sep: str) -> Column:
    """``a + sep + b``; NULL when either part is NULL."""
    return F.concat(_col(a), F.lit(sep), _col(b))


def is_missing_text(c: Column | str) -> Column:
    """NULL or the empty string."""
    c = _col(c)
    return c.isNull() | (c == "")


def require_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column."""
    return df.dropna(subset=cols)


def operated_flights(vw: DataFrame) -> DataFrame:
    """Flights that operated: ``CANCELLED = 0``."""
    return vw.where(F.col("CANCELLED") == 0)


def normalise_code(c: Column | str) -> Column:
    """Codes compared without regard to case or outer spaces."""
    return F.upper(F.trim(_col(c)))
