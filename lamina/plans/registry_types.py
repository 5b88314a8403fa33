"""Column types of the people registry, learned from its dropped files.

A registry file is text throughout.  The type of a column is the narrowest one
that fits all values of the files so far; a later file is held against it, so a
column that changes its meaning is reported before it is loaded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.operators.loads import write_load
from lamina.plans.registry import REGISTRY_COLUMNS, newest_drop
from lamina.sources.csv_text import csv_records
from lamina.sources.tables import read_table

# Types from narrow to wide; any text is a string.
TYPES = ("bigint", "double", "date", "string")


def fits(value: Column, kind: str) -> Column:
    """Whether a text is written as a value of ``kind``; outer blanks make it a string."""
    if kind == "bigint":
        return value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    if kind == "double":
        return value.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z")
    if kind == "date":
        return value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & value.try_cast("date").isNotNull()
    return F.lit(True)


def field_values(drops: DataFrame) -> DataFrame:
    """One row per filled field: its file, record number, column and value."""
    names = F.array(*map(F.lit, REGISTRY_COLUMNS))
    fields = csv_records(drops).select("file_name", "record_no", F.posexplode("fields").alias("place", "value"))
    return fields.where((F.col("value") != "") & (F.col("place") < len(REGISTRY_COLUMNS))).select(
        "file_name", "record_no", F.get(names, F.col("place")).alias("column_name"), "value"
    )


def narrowest(total: Column, misfits: Mapping[str, Column]) -> Column:
    """The first type without misfits; NULL if there are no values."""
    return F.when(total > 0, F.coalesce(*[F.when(misfits[k] == 0, k) for k in TYPES[:-1]], F.lit(TYPES[-1])))


def schema_check(drops: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Per file and column: its type, the type known before, and the values that do not fit that one.

    ``types`` gives known types by column name, which count instead of those of
    the earlier files.  Files follow each other by drop time, then name.  The
    values are read once: each file's misfits are counted for every type, and
    the known type then picks its count.
    """
    values = field_values(drops)
    out = {k: ~fits(F.col("value"), k) for k in TYPES[:-1]}
    counted = values.groupBy("file_name", "column_name").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(c).alias(k) for k, c in out.items()],
        *[F.min(F.when(c, F.struct("record_no", "value")))["value"].alias(f"first_{k}") for k, c in out.items()],
    )
    every = drops.select("file_name", "dropped_at", F.explode(F.array(*map(F.lit, REGISTRY_COLUMNS))).alias("column_name"))
    files = every.join(counted, ["file_name", "column_name"], "left")
    earlier = Window.partitionBy("column_name").orderBy("dropped_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    before = {k: F.sum(k).over(earlier) for k in ("total", *TYPES[:-1])}
    given = [F.when(F.col("column_name") == name, kind) for name, kind in (types or {}).items()]
    typed = files.withColumn("known_type", F.coalesce(*given, narrowest(before["total"], before)))
    known = [F.col("known_type") == k for k in TYPES[:-1]]
    return typed.select(
        "file_name", "column_name",
        narrowest(F.col("total"), {k: F.col(k) for k in TYPES[:-1]}).alias("file_type"),
        "known_type",
        F.coalesce(*[F.when(is_k, F.col(k)) for is_k, k in zip(known, TYPES)], F.lit(0)).cast("bigint").alias("misfits"),
        F.coalesce(*[F.when(is_k, F.col(f"first_{k}")) for is_k, k in zip(known, TYPES)]).alias("first_misfit"),
    )


def load_typed_registry(drops: DataFrame, run: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Load the newest file under ``run`` with typed columns; returns the registry.

    A column takes its known type, or the file's own if there is none.  Values
    that do not fit become NULL there and are kept in ``run``/misfits.
    """
    spark = drops.sparkSession
    newest = newest_drop(drops)
    report = schema_check(drops, types).join(newest, "file_name", "left_semi")
    kinds = {r.column_name: r.kind or "string" for r in report.select("column_name", F.coalesce("known_type", "file_type").alias("kind")).collect()}
    records = csv_records(newest)
    raw = [F.nullif(F.get("fields", F.lit(i)), F.lit("")) for i in range(len(REGISTRY_COLUMNS))]
    write_load(
        records.select(*[F.when(fits(v, kinds[c]), v).try_cast(kinds[c]).alias(c) for c, v in zip(REGISTRY_COLUMNS, raw)]),
        f"{run}/registry", "typed_registry", f"{run}/audit", source="newest drop",
    )
    wrong = F.coalesce(*[F.when((F.col("column_name") == c), ~fits(F.col("value"), k)) for c, k in kinds.items()])
    write_load(field_values(newest).where(wrong), f"{run}/misfits", "registry_misfits", f"{run}/audit", source="newest drop")
    return spark.read.parquet(f"{run}/registry")


def registry_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Column types of every dropped registry file, and the values that break with earlier files."""
    return schema_check(read_table(spark, root, "csv_drops"))
