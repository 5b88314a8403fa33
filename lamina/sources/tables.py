"""Reading zone tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lamina.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table under ``root`` read with its declared schema.

    The explicit schema keeps column types stable across files and lets the
    scan prune columns and push filters into Parquet.
    """
    schema = RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
