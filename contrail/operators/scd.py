"""Slowly changing dimensions: type 1 upserts, type 2 history, change reports and
as-of lookups.

Change feeds are small next to the facts, but every step is still a
distributed aggregate or window: the latest change per key is a ``max_by``
aggregate (partial aggregation before the shuffle), and history windows are
partitioned by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.cleanse import clean_airline_name, clean_airport_name, extract_notes, normalise_code

# Largest history joined by broadcast; a bigger one joins by shuffle with skew handling.
BROADCAST_HISTORY_ROWS = 2_000_000


def airline_change_attributes(changes: DataFrame) -> DataFrame:
    """Airline change feed with normalised codes and the dimension's derived attributes."""
    return changes.select(
        "CHANGE_ID",
        normalise_code("AIRLINECODE").alias("AIRLINE"),
        clean_airline_name("AIRLINENAME").alias("AIRLINENAME"),
        extract_notes("AIRLINENAME").alias("NOTES"),
        "CHANGED_AT",
    )


def airport_change_attributes(changes: DataFrame) -> DataFrame:
    """Airport change feed with normalised codes and the dimension's derived attributes."""
    return changes.select(
        "CHANGE_ID",
        normalise_code("AIRPORTCODE").alias("AIRPORT"),
        clean_airport_name("AIRPORTNAME").alias("AIRPORTNAME"),
        F.col("CITYNAME").alias("CITY"),
        F.col("STATENAME").alias("STATE"),
        "CHANGED_AT",
    )


def latest_per_key(changes: DataFrame, key: str, attrs: list[str], ts: str = "CHANGED_AT", tiebreak: str = "CHANGE_ID") -> DataFrame:
    """Each key's latest change: largest ``ts``, ties broken by largest ``tiebreak``.

    Repeated deliveries are identical rows and so cannot change the winner.
    """
    winner = F.max_by(F.struct(*[F.col(a) for a in attrs]), F.struct(F.col(ts), F.col(tiebreak)))
    return changes.groupBy(key).agg(winner.alias("_w")).select(key, *[F.col(f"_w.{a}").alias(a) for a in attrs])


def scd1_upsert(dim: DataFrame, changes: DataFrame, key: str, attrs: list[str], ts: str = "CHANGED_AT", tiebreak: str = "CHANGE_ID") -> DataFrame:
    """Type 1 update: for every key with a change, one row from its latest change
    replaces all dimension rows of that key; other rows are kept unchanged.

    Applying the same feed twice gives the same table.
    """
    latest = latest_per_key(changes, key, attrs, ts, tiebreak)
    kept = dim.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(key, *attrs))


def _differs(attrs: list[str], previous: str) -> Column:
    """True when any attribute differs from its value in the previous row (NULL equals NULL)."""
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"{previous}{a}"))
    return changed


def scd2_history(changes: DataFrame, key: str, attrs: list[str], ts: str = "CHANGED_AT", tiebreak: str = "CHANGE_ID") -> DataFrame:
    """Type 2 history: one row per version with ``VALID_FROM``, ``VALID_TO`` and ``IS_CURRENT``.

    Per key, changes are ordered by ``ts``; of several changes at one instant
    only the one with the largest ``tiebreak`` counts.  A change opens a new
    version only when its attributes differ from the previous change's.  A
    version is valid from its first change until the next version starts, so a
    key's versions neither overlap nor leave gaps.
    """
    # Copies share a change id; one change per (key, instant) survives.
    per_instant = changes.groupBy(key, ts).agg(
        F.max_by(F.struct(*[F.col(a) for a in attrs]), F.col(tiebreak)).alias("_w")
    ).select(key, ts, *[F.col(f"_w.{a}").alias(a) for a in attrs])
    by_time = Window.partitionBy(key).orderBy(ts)
    previous = per_instant.select(
        "*", *[F.lag(a).over(by_time).alias(f"_prev_{a}") for a in attrs], F.row_number().over(by_time).alias("_n")
    )
    starts = previous.where((F.col("_n") == 1) | _differs(attrs, "_prev_")).select(key, ts, *attrs)
    valid_to = F.lead(ts).over(Window.partitionBy(key).orderBy(ts))
    return starts.select(
        key,
        *attrs,
        F.col(ts).alias("VALID_FROM"),
        valid_to.alias("VALID_TO"),
    ).withColumn("IS_CURRENT", F.col("VALID_TO").isNull())


def dimension_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows present in exactly one of two dimension versions (NULL equal to NULL).

    ``SIDE`` is ``old`` or ``new``; ``CODE_STATUS`` is ``added`` when the key is
    absent from the old version, ``removed`` when absent from the new one, else
    ``changed``.
    """
    cols = old.columns
    only_old = old.subtract(new.select(*cols))
    only_new = new.select(*cols).subtract(old)
    old_keys = old.select(key).distinct().withColumn("_in_old", F.lit(True))
    new_keys = new.select(key).distinct().withColumn("_in_new", F.lit(True))
    removed = only_old.join(new_keys, key, "left").select(
        *cols,
        F.lit("old").alias("SIDE"),
        F.when(F.col("_in_new").isNull(), F.lit("removed")).otherwise(F.lit("changed")).alias("CODE_STATUS"),
    )
    added = only_new.join(old_keys, key, "left").select(
        *cols,
        F.lit("new").alias("SIDE"),
        F.when(F.col("_in_old").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("CODE_STATUS"),
    )
    return removed.unionByName(added)


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    at: Column,
    attrs: list[str],
    broadcast_rows: int = BROADCAST_HISTORY_ROWS,
) -> DataFrame:
    """Attach the history version valid at instant ``at`` of each fact row.

    A version matches when its key equals the fact's and
    ``VALID_FROM <= at < VALID_TO`` (open-ended when ``VALID_TO`` is NULL).
    Facts without a match keep NULL attributes; every fact row is kept once,
    since a key's versions never overlap.  The history is broadcast when its
    row count is within ``broadcast_rows``; otherwise facts and versions are
    merged in the order of time (see :func:`merged_by_time`).
    """
    if history.count() > broadcast_rows:
        return merged_by_time(facts, history, key, at, attrs)
    h = history.select(
        F.col(key).alias("_h_key"),
        F.col("VALID_FROM").alias("_h_from"),
        F.col("VALID_TO").alias("_h_to"),
        *[F.col(a).alias(f"_h_{a}") for a in attrs],
    )
    h = F.broadcast(h)
    f = facts.withColumn("_at", at)
    cond = (
        (f[key] == h["_h_key"])
        & (h["_h_from"] <= f["_at"])
        & (h["_h_to"].isNull() | (f["_at"] < h["_h_to"]))
    )
    joined = f.join(h, cond, "left")
    return joined.select(*facts.columns, *[F.col(f"_h_{a}").alias(a) for a in attrs])


MERGE_SPAN_SECONDS = 86_400


def merged_by_time(
    facts: DataFrame, history: DataFrame, key: str, at: Column, attrs: list[str], span_seconds: int = MERGE_SPAN_SECONDS
) -> DataFrame:
    """As-of join by one sorted merge: each fact takes the last version that started before it.

    Facts and versions of a key are sorted together by time, so no fact is compared with all versions.  Each day of
    a key is a group of its own, so a key with a large share of the facts is spread over many tasks; the version
    valid when a day begins is carried in from the days before.  Many keys with few rows a day each need a longer
    ``span_seconds`` than a day, or a version is carried in for nearly every fact.
    """
    day = F.floor(F.unix_timestamp("_at") / span_seconds).alias("_day")
    version = F.struct("VALID_FROM", "VALID_TO", *attrs).alias("_version")
    placed = facts.select(F.struct(*facts.columns).alias("_fact"), F.col(key).alias("_key"), at.alias("_at"))
    timed = placed.where("_key IS NOT NULL AND _at IS NOT NULL").select("_key", day, "_at", "_fact")
    versions = history.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col("VALID_FROM").alias("_at"), version).select("_key", day, "_at", "_version")

    # One row per key and day with facts or versions: small next to the facts. Attributes by themselves, since Spark
    # aggregates numbers and dates without sorting, but not structs.
    fields = ["VALID_FROM", "VALID_TO", *attrs]
    days = timed.select("_key", "_day").unionByName(versions.select("_key", "_day", "_at", "_version.*"), allowMissingColumns=True)
    days = days.groupBy("_key", "_day").agg(*(F.max_by(name, "_at").alias(name) for name in fields))
    days = days.select("_key", "_day", F.when(F.col("VALID_FROM").isNotNull(), F.struct(*fields)).alias("_version"))
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", F.last("_version", ignorenulls=True).over(before).alias("_version")).where("_version IS NOT NULL")
    versions = versions.unionByName(carried.withColumn("_at", F.col("_version.VALID_FROM")))

    so_far = Window.partitionBy("_key", "_day").orderBy("_at", F.col("_fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = timed.unionByName(versions, allowMissingColumns=True)
    merged = merged.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("_fact IS NOT NULL")
    rest = placed.where("_key IS NULL OR _at IS NULL").select("_at", "_fact")
    merged = merged.select("_at", "_fact", "_version").unionByName(rest, allowMissingColumns=True)
    valid = F.col("_version.VALID_TO").isNull() | (F.col("_at") < F.col("_version.VALID_TO"))
    return merged.select("_fact.*", *[F.when(valid, F.col(f"_version.{a}")).alias(a) for a in attrs])
