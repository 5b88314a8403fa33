"""CSV files landed as text: header row, comma separators, optional double
quotes with "" for a quote, line breaks inside quotes, CRLF or LF line ends.

Quoted line breaks rule out splitting a body into lines, so each body is read
by the standard ``csv`` module inside ``mapInPandas``: the work is spread over
files by Spark, and a file's records stream out in bounded batches instead of
being built into one large value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_SCHEMA = "file_name string, dropped_at timestamp_ntz, record_no long, fields array<string>"
BATCH_ROWS = 10_000


def csv_records(files: DataFrame) -> DataFrame:
    """One row per data record of every (file_name, dropped_at, body) file."""

    # Defined here so the function travels to the Python workers by value and
    # needs nothing but the standard library and pandas there.
    def records(batches):
        import csv
        import io
        import sys

        import pandas as pd

        csv.field_size_limit(sys.maxsize)  # a field may be as long as its file

        def frame(rows):
            return pd.DataFrame(rows, columns=["file_name", "dropped_at", "record_no", "fields"])

        for batch in batches:
            rows = []
            for name, dropped, body in zip(batch["file_name"], batch["dropped_at"], batch["body"]):
                reader = csv.reader(io.StringIO(body or "", newline=""))
                next(reader, None)  # header row
                for no, fields in enumerate(reader):
                    if not fields:
                        continue
                    rows.append((name, dropped, no, fields))
                    if len(rows) >= BATCH_ROWS:
                        yield frame(rows)
                        rows = []
            if rows:
                yield frame(rows)

    return files.select("file_name", "dropped_at", "body").mapInPandas(records, RECORDS_SCHEMA)


def bind_columns(records: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Fields bound by position to ``columns``; an empty field is NULL."""
    return records.select(
        *keep, *[F.nullif(F.get(F.col("fields"), i), F.lit("")).alias(c) for i, c in enumerate(columns)]
    )


def read_csv_files(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """CSV files under ``path`` (header row, quoted fields, line breaks inside
    quotes) as rows of string ``columns`` bound by position, with the file each
    row came from; an empty field is NULL.

    Whole-file parsing (``multiLine``) is needed for quoted line breaks, so
    each file is read by one task and many files by many tasks.  Spark's CSV
    reader turns a CRLF inside a quoted field into LF; where values must be
    kept byte for byte, land the file bodies as a table and use
    ``csv_records``.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns], F.col("_metadata.file_name").alias("file_name"))


def stream_csv_files(spark: SparkSession, path: str, columns: Sequence[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files landing under ``path``, as a stream of rows like ``read_csv_files``."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.readStream.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(path)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns], F.col("_metadata.file_name").alias("file_name"))
