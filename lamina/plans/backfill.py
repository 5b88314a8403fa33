"""History loads in date slices, and the partitioned rewrite of the raw table.

A backfill covers [start, end) in slices: calendar months, weeks ending on
Sundays, or slices of any lengths listed in a table.  Each row gets the first day of its slice, and all slices are written
in one job, partitioned by slice, with dynamic partition overwrite: every slice
is its own replaceable load, so a retried slice replaces itself and no row
lands twice.  Each slice then gets an audit row with the rows it wrote
(read back from the written partitions, not by a second pass over the input).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.operators.gates import EMPTY, PASS
from lamina.operators.loads import LoadContext, append_records, init_audit, report_checks
from lamina.operators.partitioned import write_partitioned
from lamina.schemas import MATERIAL_CITATIONS, PUB_STATS, TREATMENTS
from lamina.session import new_run_dir, write_parallelism
from lamina.sources.tables import read_table
from lamina.streaming.versions import init_versions, latest_version, record_version

# The span the history backfills cover.
BACKFILL_START = dt.date(2020, 1, 1)
BACKFILL_END = dt.date(2022, 1, 2)


def _day(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def month_slice(c: Column, start: dt.date) -> Column:
    """First day of the calendar month of ``c``, or ``start`` for the first, clipped month."""
    return F.greatest(F.trunc(c, "month"), _day(start))


def week_slice(c: Column, start: dt.date) -> Column:
    """The latest tick on or before ``c``: ``start`` or a Sunday after it."""
    sunday_on_or_before = F.date_sub(F.next_day(c, "Sun"), 7)
    return F.greatest(sunday_on_or_before, _day(start))


def month_ticks(start: dt.date, end: dt.date) -> Column:
    months = F.sequence(F.trunc(_day(start), "month"), F.trunc(F.date_sub(_day(end), 1), "month"), F.expr("interval 1 month"))
    return F.transform(months, lambda m: F.greatest(m, _day(start)))


def week_ticks(start: dt.date, end: dt.date) -> Column:
    first_sunday = F.next_day(_day(start), "Sun")
    sundays = F.sequence(first_sunday, F.date_sub(_day(end), 1), F.expr("interval 7 days"))
    return F.when(first_sunday < _day(end), F.concat(F.array(_day(start)), sundays)).otherwise(F.array(_day(start)))


def sliced(df: DataFrame, column: str, start: dt.date, end: dt.date, slice_of) -> DataFrame:
    """Rows with ``column`` in [start, end), each with the start of its slice."""
    c = F.col(column)
    inside = df.where((c >= _day(start)) & (c < _day(end)))
    return inside.withColumn("slice_start", slice_of(c, start))


def backfill(
    df: DataFrame,
    column: str,
    start: dt.date,
    end: dt.date,
    slice_of,
    ticks: Column,
    target: str,
    audit: str,
    name: str,
    spread: str,
) -> DataFrame:
    """Load ``df``'s span slice by slice into ``target`` and audit every slice; returns the audit rows.

    Rows are range-partitioned on (slice, ``spread``) before the write, so one
    busy slice is written by several tasks rather than one.
    """
    slices = df.sparkSession.range(1).select(F.explode(ticks).alias("slice_start"))
    return load_slices(sliced(df, column, start, end, slice_of), slices, target, audit, name, spread, end)


def load_slices(rows: DataFrame, slices: DataFrame, target: str, audit: str, name: str, spread: str, end: dt.date) -> DataFrame:
    """Write ``rows`` (with their ``slice_start``) as one load per row of ``slices``; returns the audit rows."""
    spark = rows.sparkSession
    (
        rows.repartitionByRange(write_parallelism(spark), "slice_start", spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("slice_start").parquet(target)
    )
    written = spark.read.schema(rows.schema).parquet(target).groupBy("slice_start").agg(F.count(F.lit(1)).alias("n"))
    now = F.localtimestamp()
    report = slices.join(written, "slice_start", "left").select(
        F.expr("uuid()").alias("load_id"),
        F.lit(name).alias("target"),
        F.lit("append").alias("mode"),
        F.date_format("slice_start", "yyyy-MM-dd").alias("source"),
        F.lit("success").alias("outcome"),
        F.lit(None).cast("string").alias("error"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_written"),
        now.alias("started_at"),
        now.alias("finished_at"),
    )
    init_audit(spark, audit)
    append_records(report, audit, LoadContext(process="backfill", zone="raw", process_date=end))
    return report


def uneven_slices(spark: SparkSession, start: dt.date, end: dt.date, daily: Sequence[dt.date]) -> DataFrame:
    """Slices (slice_start, slice_end) that cover [start, end): calendar months, those in ``daily`` day by day."""
    months = spark.range(1).select(F.explode(month_ticks(start, end)).alias("first"))
    stop = F.least(F.add_months(F.trunc("first", "month"), 1), _day(end))
    days = F.when(F.trunc("first", "month").isin([d.replace(day=1) for d in daily]), F.sequence("first", F.date_sub(stop, 1)))
    return months.select(F.explode(F.coalesce(days, F.array("first"))).alias("slice_start"), stop.alias("stop"), days.isNotNull().alias("daily")).select(
        "slice_start", F.when(F.col("daily"), F.date_add("slice_start", 1)).otherwise(F.col("stop")).alias("slice_end")
    )


def in_slices(df: DataFrame, column: str, slices: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` lies in one of the half-open ``slices``, each with the start of its slice.

    The slices are laid out as calendar days, so a row finds its slice by an
    equal date however many slices there are, and the side sent to all tasks
    holds one row a day of the span.  Rows without a date are left out.
    """
    days = slices.select("slice_start", F.explode(F.sequence("slice_start", F.date_sub("slice_end", 1))).alias("_day"))
    return df.join(F.broadcast(days), df[column] == days["_day"]).select(*df.columns, "slice_start")


def _loaded(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    schema = df.schema.add("slice_start", "date")
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def backfill_monthly_publications(
    spark: SparkSession, root: str, start: dt.date = BACKFILL_START, end: dt.date = BACKFILL_END
) -> DataFrame:
    """Publication history in calendar-month slices of update date."""
    run = new_run_dir(spark, "backfill_publications")
    pub = read_table(spark, root, "pub_stats")
    backfill(pub, "DocUpdateDate", start, end, month_slice, month_ticks(start, end), f"{run}/pub_stats", f"{run}/audit", "pub_stats",
             "DocArticleUuid")
    return _loaded(spark, f"{run}/pub_stats", pub.select(*PUB_STATS.fieldNames()))


def backfill_weekly_treatments(
    spark: SparkSession, root: str, start: dt.date = BACKFILL_START, end: dt.date = BACKFILL_END
) -> DataFrame:
    """Treatment history in weekly slices ending on Sundays."""
    run = new_run_dir(spark, "backfill_treatments")
    treatments = read_table(spark, root, "treatments")
    backfill(treatments, "DocUpdateDate", start, end, week_slice, week_ticks(start, end), f"{run}/treatments", f"{run}/audit", "treatments",
             "DocUuid")
    return _loaded(spark, f"{run}/treatments", treatments.select(*TREATMENTS.fieldNames()))


# Months with so many specimen citations that each of their days is a load of its own.
HEAVY_MONTHS = (dt.date(2021, 8, 1),)


def backfill_material_citations(
    spark: SparkSession, root: str, start: dt.date = BACKFILL_START, end: dt.date = BACKFILL_END, daily: Sequence[dt.date] = HEAVY_MONTHS
) -> DataFrame:
    """Specimen citation history in calendar-month slices of update date, heavy months in daily ones."""
    run = new_run_dir(spark, "backfill_citations")
    citations = read_table(spark, root, "material_citations").select(*MATERIAL_CITATIONS.fieldNames())
    slices = uneven_slices(spark, start, end, daily)
    target = f"{run}/material_citations"
    load_slices(in_slices(citations, "DocUpdateDate", slices), slices, target, f"{run}/audit", "material_citations", "MatCitId", end)
    loaded = _loaded(spark, target, citations)
    report_checks(spark, f"{run}/checks", [("material_citations", "not_empty", EMPTY if loaded.isEmpty() else PASS)])
    return loaded


# Partitioned rewrite -------------------------------------------------------------

CLUSTER_COLUMNS = ["BibSource", "DocUploadUser", "DocUpdateUser"]


def rewrite_partitioned(pub_stats: DataFrame, target: str, batch_id: int) -> str:
    """Write the whole table as a new version under ``target``, partitioned by update date.

    Files are clustered by source and users within each date.  The new version
    becomes current only once it is completely written; readers keep seeing
    the old one until then.  NULL dates form their own partition.
    """
    spark = pub_stats.sparkSession
    init_versions(spark, target)
    path = f"{target.rstrip('/')}/v={batch_id}"
    write_partitioned(pub_stats, path, "DocUpdateDate", "day", CLUSTER_COLUMNS, tiebreak="DocArticleUuid")
    record_version(spark, target, batch_id)
    return path


def rewrite_partitioned_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw publication table rewritten partitioned by update date and clustered."""
    run = new_run_dir(spark, "partitioned_raw")
    pub = read_table(spark, root, "pub_stats")
    target = f"{run}/pub_stats"
    rewrite_partitioned(pub, target, 0)
    return spark.read.schema(PUB_STATS).parquet(latest_version(spark, target)).select(*PUB_STATS.fieldNames())


# Reference SQL (DuckDB dialect): the span filter plus each row's slice start.
BACKFILL_MONTHLY_PUBLICATIONS_SQL = """
SELECT *, greatest(CAST(date_trunc('month', DocUpdateDate) AS DATE), DATE '2020-01-01') AS slice_start
FROM pub_stats WHERE DocUpdateDate >= DATE '2020-01-01' AND DocUpdateDate < DATE '2022-01-02'
"""
BACKFILL_WEEKLY_TREATMENTS_SQL = """
SELECT *, greatest(CAST(DocUpdateDate - CAST(dayofweek(DocUpdateDate) AS INTEGER) AS DATE), DATE '2020-01-01') AS slice_start
FROM treatments WHERE DocUpdateDate >= DATE '2020-01-01' AND DocUpdateDate < DATE '2022-01-02'
"""
BACKFILL_MATERIAL_CITATIONS_SQL = """
SELECT *, CASE WHEN date_trunc('month', DocUpdateDate) = DATE '2021-08-01' THEN DocUpdateDate
               ELSE greatest(CAST(date_trunc('month', DocUpdateDate) AS DATE), DATE '2020-01-01') END AS slice_start
FROM material_citations WHERE DocUpdateDate >= DATE '2020-01-01' AND DocUpdateDate < DATE '2022-01-02'
"""
REWRITE_PARTITIONED_RAW_SQL = "SELECT * FROM pub_stats"
