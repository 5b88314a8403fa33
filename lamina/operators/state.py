"""Current state from an append-only log, and the key-replacing merges.

The newest time per key is a partial-then-final aggregate, and the rows at
that time come back through a semi-join on (key, time).  Unlike a window over
the key, no task ever has to hold all the rows of one hot key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_start(day: dt.date | str) -> Column:
    """Midnight at the start of ``day`` as a zone-less timestamp."""
    return F.lit(str(day)).cast("date").cast("timestamp_ntz")


def datetime_window(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows whose datetime lies in [start 00:00, end 00:00], both ends inclusive.

    The end is midnight at the start of the end date, so later times that day
    fall outside, as when a datetime is compared with date bounds.
    """
    c = F.col(column)
    if start is not None:
        df = df.where(c >= day_start(start))
    if end is not None:
        df = df.where(c <= day_start(end))
    return df


def date_window(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows whose date lies in [start, end], both ends inclusive; NULL dates are out."""
    c = F.col(column)
    df = df.where(c.isNotNull())
    if start is not None:
        df = df.where(c >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(c <= F.lit(str(end)).cast("date"))
    return df


def on_day(df: DataFrame, column: str, day: dt.date | str) -> DataFrame:
    """Rows whose ``column`` (a date, or a date-time taken at its day) falls on ``day``."""
    return df.where(F.to_date(F.col(column)) == F.lit(str(day)).cast("date"))


def latest_rows(log: DataFrame, key: str, ts: str) -> DataFrame:
    """Distinct rows at the newest ``ts`` of each ``key``; ties all survive.

    Rows with a NULL key or time are ignored.
    """
    rows = log.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    newest = rows.groupBy(key).agg(F.max(ts).alias(ts))
    return rows.join(newest, [key, ts], "left_semi").select(*rows.columns).distinct()


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the batch, plus the whole batch.

    Whole key groups are swapped.  A NULL key never matches, so such rows are
    kept (and pile up), and an empty batch leaves the target as it is.
    """
    keys = list(keys)
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def multiset_difference(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per distinct value of ``columns`` (NULLs equal), its count on each side where they differ."""
    tagged = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*columns).agg(F.sum("_l").alias("left_count"), F.sum("_r").alias("right_count"))
    return counts.where(F.col("left_count") != F.col("right_count"))
