"""Date-partitioned, clustered table writes.

A table is partitioned by a date, the day of a timestamp, or the month of
either, and clustered inside each partition by up to three columns.  Rows are
range-partitioned on (partition value, cluster columns, tie-breaker) with an
explicit task count, so one busy date is spread over several tasks while each
task still writes only a few partitions, and each file's rows arrive sorted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamina.session import write_parallelism

GRAINS = ("day", "month")
# Rows per written file.
MAX_RECORDS_PER_FILE = 1_000_000


def partition_column(df: DataFrame, date_col: str, grain: str) -> tuple[str, Column | None]:
    """The column to partition by, and its expression when it must be derived."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    is_date = isinstance(df.schema[date_col].dataType, T.DateType)
    if grain == "day" and is_date:
        return date_col, None
    day = F.to_date(F.col(date_col))
    return f"{date_col}_{grain}", (day if grain == "day" else F.trunc(day, "month"))


def clustered(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``keys`` with an explicit task count and sorted within tasks."""
    count = partitions or write_parallelism(df.sparkSession)
    return df.repartitionByRange(count, *keys).sortWithinPartitions(*keys)


def write_partitioned(
    df: DataFrame,
    path: str,
    date_col: str,
    grain: str = "day",
    cluster_by: Sequence[str] = (),
    tiebreak: str | None = None,
    mode: str = "overwrite",
    partitions: int | None = None,
) -> str:
    """Write ``df`` to ``path`` partitioned by ``grain`` of ``date_col``; returns the partition column.

    NULL dates form their own partition.
    """
    if len(cluster_by) > 3:
        raise ValueError("cluster by at most three columns")
    part, expr = partition_column(df, date_col, grain)
    rows = df if expr is None else df.withColumn(part, expr)
    keys = [part, *cluster_by, *([tiebreak] if tiebreak else [])]
    (
        clustered(rows, keys, partitions).write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(part).parquet(path)
    )
    return part


def with_load_date(df: DataFrame, as_of: dt.date) -> DataFrame:
    """``df`` stamped with the day it is loaded, for tables partitioned by load date."""
    return df.withColumn("load_date", F.lit(as_of.isoformat()).cast("date"))
