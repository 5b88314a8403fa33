"""Streaming loads run over the landed tables: each query streams its source
into a fresh run folder until caught up and returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lamina.plans.registry import REGISTRY_SCHEMA
from lamina.schemas import RAW_TABLES
from lamina.session import new_run_dir
from lamina.sources.tables import read_table
from lamina.streaming import jobs
from lamina.streaming.versions import latest_version

STATUS_COUNTS_SCHEMA = "status string, day date, rows bigint"
ARRIVALS_SCHEMA = "feed string, slice_start string, responses bigint, ok_responses bigint, records bigint"


def _latest(spark: SparkSession, out: str, schema) -> DataFrame:
    path = latest_version(spark, out)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def status_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running count of status-log rows per status and day."""
    run = new_run_dir(spark, "status_counts")
    jobs.run_running_aggregate(jobs.status_counts(jobs.stream_table(spark, root, "status_log")), f"{run}/counts", f"{run}/cp")
    return _latest(spark, f"{run}/counts", STATUS_COUNTS_SCHEMA)


def feed_arrivals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running count of responses and delivered records per feed and slice."""
    run = new_run_dir(spark, "feed_arrivals")
    jobs.run_running_aggregate(
        jobs.arrival_counts(jobs.stream_table(spark, root, "feed_responses")), f"{run}/arrivals", f"{run}/cp"
    )
    return _latest(spark, f"{run}/arrivals", ARRIVALS_SCHEMA)


def file_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Current file state kept up to date from the streamed status log."""
    run = new_run_dir(spark, "file_state_stream")
    jobs.run_file_state(jobs.stream_table(spark, root, "status_log"), f"{run}/state", f"{run}/cp", f"{run}/audit")
    return jobs.file_state_table(f"{run}/state").read(spark)


def raw_feed_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """The raw publication table with every streamed publication-statistics delta applied."""
    run = new_run_dir(spark, "feed_merge_stream")
    initial = read_table(spark, root, "pub_stats")
    jobs.run_feed_merge(
        jobs.stream_table(spark, root, "feed_responses"), initial, "publications_stats",
        f"{run}/pub_stats", f"{run}/cp", f"{run}/audit",
    )
    return jobs.feed_table(f"{run}/pub_stats", "publications_stats").read(spark).select(*RAW_TABLES["pub_stats"].names)


def stream_late_watermark_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log rows per status and day, counted from a stream whose old days close."""
    run = new_run_dir(spark, "day_counts")
    jobs.run_day_counts(jobs.stream_table(spark, root, "status_log"), f"{run}/counts", f"{run}/cp")
    return _latest(spark, f"{run}/counts", jobs.DAY_COUNTS_SCHEMA)


def registry_csv_stream(spark: SparkSession, root: str) -> DataFrame:
    """The registry after loading every dropped CSV file as it arrived."""
    run = new_run_dir(spark, "registry_stream")
    jobs.run_registry_drops(jobs.stream_table(spark, root, "csv_drops"), f"{run}/registry", f"{run}/cp", f"{run}/audit")
    return _latest(spark, f"{run}/registry", REGISTRY_SCHEMA)


# Reference SQL (DuckDB dialect): what each stream's table equals once caught up.
STATUS_COUNTS_STREAM_SQL = """
SELECT status, CAST(inserted_at AS DATE) AS day, count(*) AS rows FROM status_log GROUP BY 1, 2
"""
FEED_ARRIVALS_STREAM_SQL = """
SELECT feed, slice_start, count(*) AS responses, count(*) FILTER (WHERE http_status = 200) AS ok_responses,
       coalesce(sum(CASE WHEN http_status = 200 THEN coalesce(json_array_length(body, '$.data'), 0) END), 0) AS records
FROM feed_responses GROUP BY 1, 2
"""
FILE_STATE_STREAM_SQL = """
WITH w AS (SELECT * FROM status_log WHERE filename IS NOT NULL AND inserted_at IS NOT NULL),
n AS (SELECT filename, max(inserted_at) AS inserted_at FROM w GROUP BY 1)
SELECT DISTINCT w.publisher_full_name, w.publisher_short_name, w.scraper_name, w.year, w.volume, w.issue,
       w.start_page, w.end_page, w.publication_type, w.doi, w.first_author_surname, w.link, w.filename,
       w.status, 'platform' AS source, w.inserted_at
FROM w JOIN n ON w.filename = n.filename AND w.inserted_at = n.inserted_at
"""
