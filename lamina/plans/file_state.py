"""File lifecycle over the append-only status log.

Every crawled article file moves SCRAPED -> DOWNLOADED -> UPLOADED, and each
change appends a full row.  The current state of a file is the set of its log
rows at its newest time; the queues, funnel and waiting times below all read
that state.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.operators.loads import LoadContext, ZoneTable
from lamina.operators.state import datetime_window, latest_rows
from lamina.schemas import LOG_COLUMNS, STATE_COLUMNS
from lamina.session import new_run_dir
from lamina.sources.tables import read_table

STATE_AS_OF = dt.date(2022, 7, 1)
LAST_CRAWL_DAY = dt.date(2022, 6, 19)
ONE_DAY = dt.timedelta(days=1)
SOURCE = "platform"


def current_state(log: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows at each file's newest time inside [start 00:00, end 00:00], with their source.

    Different rows tied at the newest time all stay; exact copies collapse.
    """
    window = datetime_window(log.select(*LOG_COLUMNS, "inserted_at"), "inserted_at", start, end)
    newest = latest_rows(window, "filename", "inserted_at")
    return newest.select(*LOG_COLUMNS, F.lit(SOURCE).alias("source"), "inserted_at")


def full_state(log: DataFrame, as_of: dt.date) -> DataFrame:
    """FULL load window: from the earliest log day (every row qualifies) to as_of + 1 day, 00:00."""
    return current_state(log, None, as_of + ONE_DAY)


def with_day(state: DataFrame) -> DataFrame:
    return state.withColumn("day", F.to_date("inserted_at"))


def state_table(run: str, state: DataFrame, as_of: dt.date, partition_by: str | None = None) -> ZoneTable:
    """The written file state; a file may be in several states at once, but in each only once."""
    context = LoadContext("load_file_state", "trusted", "transfers", as_of)
    return ZoneTable(run, "file_state", state.schema, ["filename", "status"], partition_by, context)


def land_state(log: DataFrame, run: str, as_of: dt.date) -> DataFrame:
    """Write the state of the whole log so far under ``run``; returns it as written."""
    state = full_state(log, as_of)
    return state_table(run, state, as_of).refresh(state)


def file_state_full(spark: SparkSession, root: str, as_of: dt.date = STATE_AS_OF) -> DataFrame:
    """Current state of every publication file, rebuilt from the whole log and landed partitioned by the day of its rows."""
    state = with_day(full_state(read_table(spark, root, "status_log"), as_of))
    return state_table(new_run_dir(spark, "file_state"), state, as_of, "day").refresh(state).drop("day")


def file_state_incremental(spark: SparkSession, root: str, as_of: dt.date = LAST_CRAWL_DAY) -> DataFrame:
    """The landed state of the day before, with the files of one day's log rows replaced."""
    log, run = read_table(spark, root, "status_log"), new_run_dir(spark, "file_state")
    prior = land_state(log, run, as_of - ONE_DAY)
    batch = current_state(log, as_of, as_of + ONE_DAY)
    return state_table(run, prior, as_of).replace(batch, ["filename"])


def work_queue(state: DataFrame) -> DataFrame:
    """Files waiting for download (SCRAPED) or upload (DOWNLOADED); a tie on both is in both queues."""
    queue = F.when(F.col("status") == "SCRAPED", "download").when(F.col("status") == "DOWNLOADED", "upload")
    return state.select(queue.alias("queue"), *STATE_COLUMNS).where(F.col("queue").isNotNull())


def file_work_queue(spark: SparkSession, root: str, as_of: dt.date = STATE_AS_OF) -> DataFrame:
    return work_queue(full_state(read_table(spark, root, "status_log"), as_of))


def pending_work(log: DataFrame, state: DataFrame, as_of: dt.date) -> DataFrame:
    """The crawl day's SCRAPED log rows plus the files still waiting in the state; duplicates stay."""
    today = log.where((F.col("status") == "SCRAPED") & (F.to_date("inserted_at") == F.lit(str(as_of)).cast("date")))
    waiting = state.where(F.col("status").isin("SCRAPED", "DOWNLOADED"))
    cols = ["filename", "status", "inserted_at"]
    return today.select(*cols).unionByName(waiting.select(*cols))


def pending_work_query(spark: SparkSession, root: str, as_of: dt.date = LAST_CRAWL_DAY) -> DataFrame:
    log = read_table(spark, root, "status_log")
    return pending_work(log, full_state(log, as_of), as_of)


def has_pending_work(spark: SparkSession, root: str, as_of: dt.date = LAST_CRAWL_DAY) -> DataFrame:
    """One row: whether the transfer stages have anything to do, and how many rows are pending."""
    pending = pending_work_query(spark, root, as_of)
    counted = pending.agg(F.count(F.lit(1)).alias("pending_rows"))
    return counted.select((F.col("pending_rows") > 0).alias("pending"), "pending_rows")


def crawl_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records appended by each scraper run (one run = one scraper and one stamp time)."""
    log = read_table(spark, root, "status_log")
    runs = log.where((F.col("status") == "SCRAPED") & F.col("inserted_at").isNotNull())
    return runs.groupBy("scraper_name", "inserted_at").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("filename").alias("distinct_files")
    )


def duplicate_keys(log: DataFrame) -> DataFrame:
    """Log key groups (filename, status, inserted_at) holding more than one row."""
    groups = log.groupBy("filename", "status", "inserted_at").agg(F.count(F.lit(1)).alias("rows"))
    return groups.where(F.col("rows") > 1)


def status_log_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The repeated keys of the status log."""
    return duplicate_keys(read_table(spark, root, "status_log"))


def file_status_funnel(spark: SparkSession, root: str, as_of: dt.date = STATE_AS_OF) -> DataFrame:
    """Distinct files per publisher and current status."""
    state = full_state(read_table(spark, root, "status_log"), as_of)
    return state.groupBy("publisher_full_name", "status").agg(F.count_distinct("filename").alias("files"))


def stuck_files(spark: SparkSession, root: str, as_of: dt.date = STATE_AS_OF, threshold_days: int = 14) -> DataFrame:
    """Files waiting for download or upload since before as_of minus the threshold."""
    state = full_state(read_table(spark, root, "status_log"), as_of)
    cutoff = F.lit(str(as_of - dt.timedelta(days=threshold_days))).cast("date").cast("timestamp_ntz")
    waiting = state.where(F.col("status").isin("SCRAPED", "DOWNLOADED") & (F.col("inserted_at") < cutoff))
    return waiting.select(
        "filename", "publisher_full_name", "status", "inserted_at",
        F.datediff(F.lit(str(as_of)).cast("date"), F.to_date("inserted_at")).cast("int").alias("days_waiting"),
    )


def file_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """When each file first reached each status, and the hours from scrape to upload."""
    log = read_table(spark, root, "status_log").where(F.col("filename").isNotNull())

    def first(status: str) -> F.Column:
        return F.min(F.when(F.col("status") == status, F.col("inserted_at")))

    firsts = log.groupBy("filename").agg(
        first("SCRAPED").alias("first_scraped_at"),
        first("DOWNLOADED").alias("first_downloaded_at"),
        first("UPLOADED").alias("first_uploaded_at"),
    )
    micros = F.unix_micros(F.col("first_uploaded_at").cast("timestamp")) - F.unix_micros(
        F.col("first_scraped_at").cast("timestamp")
    )
    return firsts.withColumn("hours_to_upload", micros.cast("double") / 3.6e9)


def latest_publication(log: DataFrame) -> DataFrame:
    """Per publisher, the newest article (year, volume, issue, start page as integers).

    Only rows whose four values are all digit strings count; ties go to the
    smallest filename, NULL last.  A min over a struct of negated numbers finds
    it in one partial-then-final aggregate.
    """
    parts = ["year", "volume", "issue", "start_page"]
    numeric = log.where(reduce(lambda x, y: x & y, [F.col(p).rlike("^[0-9]+$") for p in parts]))
    ranked = numeric.select(
        "publisher_full_name",
        F.struct(
            *[(-F.col(p).try_cast("bigint")).alias(p) for p in parts],
            F.col("filename").isNull().alias("no_file"),
            "filename",
        ).alias("k"),
    )
    best = ranked.groupBy("publisher_full_name").agg(F.min("k").alias("k"))
    return best.select("publisher_full_name", *[(-F.col(f"k.{p}")).alias(p) for p in parts], F.col("k.filename").alias("filename"))


def latest_publication_per_publisher(spark: SparkSession, root: str) -> DataFrame:
    """The crawl high-water mark of every publisher already in the status log."""
    return latest_publication(read_table(spark, root, "status_log"))


# Reference SQL (DuckDB dialect) for the status-log queries.
def state_sql(name: str, end: str, start: str | None = None) -> str:
    """CTEs ``{name}_w``, ``{name}_n`` and ``{name}``: the state over one datetime window."""
    lower = f"AND inserted_at >= TIMESTAMP '{start} 00:00:00'" if start else ""
    return f"""
{name}_w AS (
  SELECT * FROM status_log
  WHERE filename IS NOT NULL AND inserted_at IS NOT NULL AND inserted_at <= TIMESTAMP '{end} 00:00:00' {lower}
), {name}_n AS (SELECT filename, max(inserted_at) AS inserted_at FROM {name}_w GROUP BY 1),
{name} AS (
  SELECT DISTINCT w.publisher_full_name, w.publisher_short_name, w.scraper_name, w.year, w.volume, w.issue,
         w.start_page, w.end_page, w.publication_type, w.doi, w.first_author_surname, w.link, w.filename,
         w.status, 'platform' AS source, w.inserted_at
  FROM {name}_w w JOIN {name}_n n ON w.filename = n.filename AND w.inserted_at = n.inserted_at
)
"""


def state_cte(end: str) -> str:
    return "WITH " + state_sql("state", end)


FILE_STATE_FULL_SQL = state_cte("2022-07-02") + "SELECT * FROM state"

FILE_STATE_INCREMENTAL_SQL = (
    "WITH " + state_sql("prior", "2022-06-19") + ", " + state_sql("batch", "2022-06-20", "2022-06-19")
    + "SELECT * FROM prior WHERE filename NOT IN (SELECT filename FROM batch) UNION ALL SELECT * FROM batch"
)

FILE_WORK_QUEUE_SQL = state_cte("2022-07-02") + """
SELECT CASE status WHEN 'SCRAPED' THEN 'download' ELSE 'upload' END AS queue, *
FROM state WHERE status IN ('SCRAPED', 'DOWNLOADED')
"""

PENDING_WORK_SQL = state_cte("2022-06-20") + """
SELECT filename, status, inserted_at FROM status_log
WHERE status = 'SCRAPED' AND CAST(inserted_at AS DATE) = DATE '2022-06-19'
UNION ALL
SELECT filename, status, inserted_at FROM state WHERE status IN ('SCRAPED', 'DOWNLOADED')
"""

CRAWL_RUN_SUMMARY_SQL = """
SELECT scraper_name, inserted_at, count(*) AS records, count(DISTINCT filename) AS distinct_files
FROM status_log WHERE status = 'SCRAPED' AND inserted_at IS NOT NULL GROUP BY 1, 2
"""

STATUS_LOG_DUPLICATE_KEYS_SQL = """
SELECT filename, status, inserted_at, count(*) AS rows FROM status_log GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

FILE_STATUS_FUNNEL_SQL = state_cte("2022-07-02") + """
SELECT publisher_full_name, status, count(DISTINCT filename) AS files FROM state GROUP BY 1, 2
"""

STUCK_FILES_SQL = state_cte("2022-07-02") + """
SELECT filename, publisher_full_name, status, inserted_at,
       CAST(DATE '2022-07-01' - CAST(inserted_at AS DATE) AS INTEGER) AS days_waiting
FROM state WHERE status IN ('SCRAPED', 'DOWNLOADED') AND inserted_at < TIMESTAMP '2022-06-17 00:00:00'
"""

FILE_STAGE_DURATIONS_SQL = """
SELECT filename,
       min(inserted_at) FILTER (WHERE status = 'SCRAPED') AS first_scraped_at,
       min(inserted_at) FILTER (WHERE status = 'DOWNLOADED') AS first_downloaded_at,
       min(inserted_at) FILTER (WHERE status = 'UPLOADED') AS first_uploaded_at,
       epoch_us(first_uploaded_at - first_scraped_at) / 3600000000.0 AS hours_to_upload
FROM status_log WHERE filename IS NOT NULL GROUP BY 1
"""

LATEST_PUBLICATION_PER_PUBLISHER_SQL = """
SELECT publisher_full_name, y AS year, v AS volume, i AS issue, s AS start_page, filename FROM (
  SELECT publisher_full_name, TRY_CAST(year AS BIGINT) AS y, TRY_CAST(volume AS BIGINT) AS v,
         TRY_CAST(issue AS BIGINT) AS i, TRY_CAST(start_page AS BIGINT) AS s, filename,
         row_number() OVER (PARTITION BY publisher_full_name ORDER BY y DESC, v DESC, i DESC, s DESC, filename ASC NULLS LAST) AS rn
  FROM status_log
  WHERE regexp_full_match(year, '[0-9]+') AND regexp_full_match(volume, '[0-9]+')
    AND regexp_full_match(issue, '[0-9]+') AND regexp_full_match(start_page, '[0-9]+')
) WHERE rn = 1
"""
