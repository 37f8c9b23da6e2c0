"""Shared metric expressions for the flight reports.

Means are of non-NULL values as doubles (NULL when there are none).  Rates of a
0/1 flag are over all rows of the group, so a NULL delay counts as not delayed.
Everything is a built-in aggregate, so Spark plans a partial aggregate before
the shuffle and a hot group never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flights() -> Column:
    return F.count(F.lit(1))


def mean(col: str) -> Column:
    """Mean of the non-NULL values as a double."""
    return F.avg(F.col(col).cast("double"))


def total(col: str) -> Column:
    """Sum of a 0/1 flag as bigint (0 for a non-empty group)."""
    return F.sum(F.col(col).cast("bigint"))


def pct_of_flag(col: str) -> Column:
    """100 times the mean of a 0/1 flag over all rows."""
    return F.avg(F.col(col).cast("double")) * F.lit(100.0)


def pct_delayed() -> Column:
    return pct_of_flag("DEPDELAYGT15")


def pct_cancelled() -> Column:
    return pct_of_flag("CANCELLED")


def pct_within(col: str, limit: int = 15) -> Column:
    """100 times the share of non-NULL values at or below the limit; NULL without values."""
    c = F.col(col)
    hits = F.count(F.when(c <= limit, F.lit(1)))
    seen = F.count(c)
    return F.when(seen > 0, hits.cast("double") * F.lit(100.0) / seen)


def round_half_up_pct(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half-up to 2 decimals, exactly, as a double.

    Integer arithmetic avoids the binary-fraction ties of a floating round:
    201 of 20,000 is 1.01.
    """
    part = part.cast("bigint")
    whole = whole.cast("bigint")
    numerator = part * F.lit(20000) + whole
    denominator = whole * F.lit(2)
    # Exact floor division: the difference is a multiple of the denominator.
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(whole > 0, hundredths.cast("double") / F.lit(100.0))


def headline_metrics() -> list[Column]:
    """The headline indicators: count, delayed and cancelled shares, mean delays and distance."""
    return [
        flights().alias("flights"),
        pct_delayed().alias("pct_delayed"),
        pct_cancelled().alias("pct_cancelled"),
        mean("DEPDELAY").alias("avg_dep_delay"),
        mean("ARRDELAY").alias("avg_arr_delay"),
        mean("DISTANCE").alias("avg_distance"),
    ]
