"""Load gates: verdicts, and a wrapper that stops a load on a failed one.

Verdicts are plain codes so they can be logged and compared:

* ``not_empty``: 'error_01' when the table is missing, 'error_02' when it has
  no rows, 'pass' otherwise or when the gate is off;
* ``unique``: 'error' when any key (NULLs equal) repeats, 'pass' otherwise,
  for an empty table, or when the gate is off;
* freshness verdicts come from ``lamina.plans.tasks.freshness_verdicts``.

Each check reads at most what it needs: emptiness looks at one row, and the
key check stops at the first repeated key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PASS = "pass"
MISSING = "error_01"
EMPTY = "error_02"
REPEATED = "error"


class GateError(RuntimeError):
    """A gate did not pass; the load must not go on."""


def not_empty(spark: SparkSession, path: str, enabled: bool = True) -> str:
    """Verdict of the non-empty gate on the Parquet table at ``path``."""
    if not enabled:
        return PASS
    try:
        table = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return MISSING
        raise
    return EMPTY if table.isEmpty() else PASS


def unique(df: DataFrame, keys: Sequence[str], enabled: bool = True) -> str:
    """Verdict of the duplicate-key gate on ``df`` over ``keys``."""
    if not enabled:
        return PASS
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return REPEATED if not repeated.isEmpty() else PASS


def require(verdict: str, gate: str) -> None:
    """Raise ``GateError`` unless ``verdict`` passed."""
    if verdict != PASS:
        raise GateError(f"{gate}: {verdict}")


def require_all(verdicts: DataFrame, gate: str, column: str = "verdict") -> None:
    """Raise ``GateError`` if any row of a verdict table did not pass.

    The message names every failing row; a verdict table has one row per rule.
    """
    failing = verdicts.where(F.coalesce(F.col(column) != PASS, F.lit(True))).collect()
    if failing:
        raise GateError(f"{gate}: " + "; ".join(str(row.asDict()) for row in failing))
