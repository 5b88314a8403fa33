"""Grouped statistics over raw feed tables.

The statistics service groups a feed by its descriptive fields and sums its
count fields.  Here that is one plan over the landed table: exact duplicate
rows collapse first (a partial-then-final aggregate), then the grouping sums
each count as an integer, ignoring NULL and non-integer text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lamina.functions.text import integer_or_null


def integer_sum(name: str) -> Column:
    """Sum of a text column read as integers; NULL when no value counts."""
    return F.sum(integer_or_null(name)).alias(name)


def grouped_counts(df: DataFrame, dims: Sequence[str], measures: Sequence[str], distinct_rows: bool = True) -> DataFrame:
    """Group ``df`` by ``dims`` and sum ``measures`` as integers.

    NULL forms its own group, as in SQL GROUP BY.  With ``distinct_rows``,
    exact duplicate input rows (NULLs equal) count once.
    """
    src = df.distinct() if distinct_rows else df
    return src.groupBy(*dims).agg(*[integer_sum(m) for m in measures]).select(*dims, *measures)


def distinct_listing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all by default); NULLs compare equal."""
    return (df.select(*columns) if columns else df).distinct()
