"""Row and key counts of the raw tables, and the gates every load applies.

Each table is scanned once.  Counting distinct rows and key repeats is done in
two aggregations: exact copies collapse first, then the copies' counts roll up
by key.  Copies are known by their key and the SHA-256 digest of the row, so a
row's text is never shuffled.  Both aggregations combine map-side, so a key that
holds a large share of the rows never lands in one task as rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.functions.text import row_digest
from lamina.sources.tables import read_table

# Raw tables and the key column each is audited on.
RAW_KEYS = [
    ("pub_stats", "DocArticleUuid"),
    ("pub_authors", "DocArticleUuid"),
    ("treatments", "DocUuid"),
    ("material_citations", "MatCitId"),
    ("treatment_citations", "TreatCitCitId"),
    ("qc_errors", "DocDocId"),
    ("status_log", "filename"),
]
# Tables under the non-empty gate, and tables under a key gate with its columns.
NOT_EMPTY_GATED = ["pub_stats", "pub_authors", "treatments", "material_citations", "treatment_citations", "qc_errors"]
KEY_GATED = {"status_log": ["filename", "status", "inserted_at"]}


def key_profile(table: DataFrame, name: str, key: str) -> DataFrame:
    """One row: rows, distinct rows, distinct/NULL/repeated keys of ``table``."""
    copies = table.groupBy(key, row_digest(table.columns).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    per_key = copies.groupBy(key).agg(F.sum("n").alias("key_rows"), F.count(F.lit(1)).alias("key_distinct_rows"))
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("key_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("key_distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(k).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("key_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(k.isNotNull() & (F.col("key_rows") > 1)).cast("bigint").alias("repeated_keys"),
    ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*")


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and key counts of each raw table, one row per table."""
    profiles = [key_profile(read_table(spark, root, name), name, key) for name, key in RAW_KEYS]
    return reduce(DataFrame.unionByName, profiles)


def gate_report(table: DataFrame, name: str) -> DataFrame:
    """One row: the row count and the verdicts of the gates on for ``name``."""
    not_empty_on = name in NOT_EMPTY_GATED
    keys = KEY_GATED.get(name)
    if keys:
        groups = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        counted = groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count_if(F.col("n") > 1).cast("bigint").alias("repeated_groups"),
        )
        unique_pass = (F.col("rows") == 0) | (F.col("repeated_groups") == 0)
    else:
        counted = table.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("repeated_groups"))
        unique_pass = F.lit(None).cast("boolean")
    not_empty = (F.col("rows") > 0) if not_empty_on else F.lit(None).cast("boolean")
    return counted.select(
        F.lit(name).alias("table_name"),
        "rows",
        not_empty.alias("not_empty_pass"),
        "repeated_groups",
        unique_pass.alias("unique_pass"),
    )


def table_health_report(spark: SparkSession, root: str) -> DataFrame:
    """The non-empty and duplicate-key gates of every raw table, one row per table."""
    reports = [gate_report(read_table(spark, root, name), name) for name, _ in RAW_KEYS]
    return reduce(DataFrame.unionByName, reports)


def _row_counts_sql() -> str:
    parts = []
    for name, key in RAW_KEYS:
        parts.append(
            f"SELECT '{name}' AS table_name, '{key}' AS key_column, "
            f"(SELECT count(*) FROM {name}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
            f"(SELECT count(DISTINCT {key}) FROM {name}) AS distinct_keys, "
            f"(SELECT count(*) FROM {name} WHERE {key} IS NULL) AS null_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys"
        )
    return "\nUNION ALL\n".join(parts)


def _health_sql() -> str:
    parts = []
    for name, _ in RAW_KEYS:
        not_empty = "(SELECT count(*) FROM {0}) > 0".format(name) if name in NOT_EMPTY_GATED else "CAST(NULL AS BOOLEAN)"
        keys = KEY_GATED.get(name)
        if keys:
            cols = ", ".join(keys)
            repeated = f"(SELECT count(*) FROM (SELECT {cols} FROM {name} GROUP BY {cols} HAVING count(*) > 1))"
            unique = f"((SELECT count(*) FROM {name}) = 0 OR {repeated} = 0)"
        else:
            repeated, unique = "CAST(NULL AS BIGINT)", "CAST(NULL AS BOOLEAN)"
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
            f"{not_empty} AS not_empty_pass, {repeated} AS repeated_groups, {unique} AS unique_pass"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL: the same counts and gate verdicts stated directly.
RAW_ROW_COUNTS_SQL = _row_counts_sql()
TABLE_HEALTH_REPORT_SQL = _health_sql()
