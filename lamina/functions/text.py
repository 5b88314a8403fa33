"""Column expressions for cleaning raw text values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as text: optional sign, then ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; other values, blanks included, stay as they are."""
    return F.nullif(col(c), F.lit(""))


def is_integer_text(c: str | Column) -> Column:
    return col(c).rlike(INTEGER_TEXT)


def integer_or_null(c: str | Column) -> Column:
    """Strict integer text as bigint; NULL for anything else (or an overflow)."""
    c = col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def decimal_or_null(c: str | Column) -> Column:
    """Plain decimal text as double; NULL for anything else."""
    c = col(c)
    return F.when(F.trim(c).rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def capitalized(c: str | Column) -> Column:
    """Trimmed, first letter upper-case and the rest lower-case ('' stays '')."""
    t = F.trim(col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def collapsed_upper(c: str | Column) -> Column:
    """Runs of white space collapsed to one space, trimmed, upper-cased; '' becomes NULL."""
    squeezed = F.trim(F.regexp_replace(col(c), r"\s+", " "))
    return F.nullif(F.upper(squeezed), F.lit(""))


def trimmed_lower(c: str | Column) -> Column:
    """Trimmed and lower-cased; '' becomes NULL."""
    return F.nullif(F.lower(F.trim(col(c))), F.lit(""))


def non_empty(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, equal for exact copies only; NULLs compare equal and differ from ''.

    The values' lengths come first, so text can't move from one column to the next unnoticed.
    """
    texts = [F.col(c).cast("string") for c in columns]
    lengths = [F.coalesce(F.octet_length(t).cast("string"), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(F.concat_ws(",", *lengths), F.lit(":"), *[F.coalesce(t, F.lit("")) for t in texts]), 256))
