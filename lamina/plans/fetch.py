"""Fetch jobs that land raw responses: statistics feeds, property-database
pages (following cursors) and journal web pages (following links).

Requests are DataFrames and go through a transport (see ``transport``), so
fetching is spread over the executors.  Paged and linked sources are fetched
in rounds: each round requests every chain's next page (or every page's new
links) at once and lands the answers before the next round is planned from
what landed, so a round's plan is always read back from storage rather than
grown as one long lineage.  The number of rounds is the longest chain (or the
number of hops), not the number of chains or pages.

Run over the landed tables, the transport replays what already landed; the
queries then show exactly what a fresh fetch would land.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.functions.html import resolve
from lamina.operators.loads import write_load
from lamina.plans.crawl import ARCHIVE_PAGE, article_anchor_rows, issue_anchor_rows
from lamina.session import new_run_dir
from lamina.sources.property_pages import FIRST, PAGE
from lamina.sources.tables import read_table
from lamina.sources.transport import Transport, replay


def _stamp() -> F.Column:
    return F.localtimestamp()


# Statistics feeds -----------------------------------------------------------------


def slice_requests(spark: SparkSession, feeds: list[str], start: dt.date, end: dt.date, days: int = 1) -> DataFrame:
    """One request per feed and slice of ``days`` days covering [start, end).

    Slices are half-open: each ends where the next starts, and the last is
    clipped to ``end``.  Built with ``sequence`` and ``explode``, so the plan
    of requests is a DataFrame, however long the span.
    """
    first, stop = F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date")
    starts = F.sequence(first, F.date_sub(stop, 1), F.expr(f"interval {days} days"))
    feed_list = spark.createDataFrame([(f,) for f in feeds], "feed string")
    planned = feed_list.select("feed", F.explode(F.when(first < stop, starts)).alias("s"))
    return planned.select(
        "feed",
        F.date_format("s", "yyyy-MM-dd").alias("slice_start"),
        F.date_format(F.least(F.date_add("s", days), stop), "yyyy-MM-dd").alias("slice_end"),
    )


def feed_requests(responses: DataFrame) -> DataFrame:
    """One request per (feed, slice) that the landed responses name."""
    return responses.select("feed", "slice_start", "slice_end").distinct()


def landed_feed_answers(responses: DataFrame) -> DataFrame:
    """The last landed answer per (feed, slice), as replay answers."""
    last = responses.groupBy("feed", "slice_start", "slice_end").agg(
        F.max(F.struct("requested_at", "response_id", "http_status", "body")).alias("r")
    )
    return last.select("feed", "slice_start", "slice_end", F.col("r.http_status").alias("status"), F.col("r.body").alias("body"))


def fetch_feeds(requests: DataFrame, transport: Transport) -> DataFrame:
    """Call the service once per request; every response lands with its status."""
    answered = transport(requests)
    return answered.select(
        F.xxhash64("feed", "slice_start", "slice_end", _stamp()).alias("response_id"),
        "feed", "slice_start", "slice_end",
        _stamp().alias("requested_at"),
        F.col("status").alias("http_status"),
        "body",
    )


def fetch_feed_responses(spark: SparkSession, root: str, transport: Transport | None = None) -> DataFrame:
    """Land one response per feed and date slice."""
    responses = read_table(spark, root, "feed_responses")
    transport = transport or replay(landed_feed_answers(responses), ["feed", "slice_start", "slice_end"])
    run = new_run_dir(spark, "fetch_feeds")
    write_load(fetch_feeds(feed_requests(responses), transport), f"{run}/responses", "feed_responses", f"{run}/audit", mode="append")
    return spark.read.parquet(f"{run}/responses")


# Property databases -----------------------------------------------------------------


def first_page_requests(chains: DataFrame) -> DataFrame:
    """The first page of every (db_name, chain_id) query."""
    return chains.select("db_name", "chain_id").distinct().withColumn("cursor", F.lit(FIRST))


def landed_page_answers(pages: DataFrame) -> DataFrame:
    """Each landed (chain, cursor) page, its first fetch, as replay answers."""
    keyed = pages.select("chain_id", F.coalesce("start_cursor", F.lit(FIRST)).alias("cursor"), "page_id", "body")
    first = keyed.groupBy("chain_id", "cursor").agg(F.min(F.struct("page_id", "body")).alias("p"))
    return first.select("chain_id", "cursor", F.lit(200).alias("status"), F.col("p.body").alias("body"))


def follow_cursors(chains: DataFrame, transport: Transport, landing: str, audit: str) -> int:
    """Fetch every chain to its end, page by page, into ``landing``; returns the rounds run.

    A cursor already asked for is not asked again, so a chain that loops ends too.
    """
    spark = chains.sparkSession
    requests = first_page_requests(chains)
    rounds = 0
    while True:
        answered = transport(requests).select(
            "db_name", "chain_id", F.nullif("cursor", F.lit(FIRST)).alias("start_cursor"),
            F.lit(rounds).alias("round"), _stamp().alias("fetched_at"), "status", "body",
        )
        write_load(answered, landing, "property_pages", audit, mode="append", source=f"round {rounds}")
        rounds += 1
        landed = spark.read.parquet(landing)
        page = F.from_json("body", PAGE)
        latest = landed.where((F.col("round") == rounds - 1) & (F.col("status") == 200)).select(
            "db_name", "chain_id", page.alias("page")
        )
        asked = landed.select("chain_id", F.coalesce("start_cursor", F.lit(FIRST)).alias("cursor"))
        requests = (
            latest.where(F.col("page.has_more") & F.col("page.next_cursor").isNotNull())
            .select("db_name", "chain_id", F.col("page.next_cursor").alias("cursor"))
            .join(asked, ["chain_id", "cursor"], "left_anti")
            .distinct()
        )
        if requests.isEmpty():
            return rounds


def fetch_property_pages(spark: SparkSession, root: str, transport: Transport | None = None) -> DataFrame:
    """Land every page of every property-database query, following cursors."""
    pages = read_table(spark, root, "property_pages")
    transport = transport or replay(landed_page_answers(pages), ["chain_id", "cursor"])
    run = new_run_dir(spark, "fetch_property_pages")
    follow_cursors(pages.select("db_name", "chain_id"), transport, f"{run}/pages", f"{run}/audit")
    return spark.read.parquet(f"{run}/pages")


# Journal web pages -----------------------------------------------------------------


def landed_site_answers(pages: DataFrame) -> DataFrame:
    """Each landed URL's latest page, as replay answers."""
    last = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "html")).alias("p"))
    return last.select("url", F.lit(200).alias("status"), F.col("p.html").alias("body"))


def crawl_hops(seeds: DataFrame, transport: Transport, landing: str, audit: str, landed_before: DataFrame | None = None) -> None:
    """Fetch archive pages, then their issue pages, then their article pages.

    Each hop requests only URLs not landed yet (before this run or in an
    earlier hop) and lands every answer with its status and hop number.
    """
    spark = seeds.sparkSession
    frontier = seeds.select("url").distinct()
    hops = [("archive", None), ("issue", issue_anchor_rows), ("article", article_anchor_rows)]
    for hop, (kind, links) in enumerate(hops):
        if links is not None:
            previous = spark.read.parquet(landing).where((F.col("hop") == hop - 1) & (F.col("status") == 200))
            pages = previous.select("url", F.col("body").alias("html"))
            frontier = links(pages).select(resolve(F.col("href"), F.col("url")).alias("url")).distinct()
        if landed_before is not None:
            frontier = frontier.join(landed_before.select("url"), "url", "left_anti")
        if hop > 0:
            frontier = frontier.join(spark.read.parquet(landing).select("url"), "url", "left_anti")
        answered = transport(frontier).select(
            "url", F.lit(hop).alias("hop"), F.lit(kind).alias("kind"), _stamp().alias("fetched_at"), "status", "body"
        )
        write_load(answered, landing, "site_pages", audit, mode="append", source=f"hop {hop}")


def fetch_site_pages(spark: SparkSession, root: str, transport: Transport | None = None) -> DataFrame:
    """Crawl the journal sites hop by hop from their archive pages."""
    pages = read_table(spark, root, "site_pages")
    transport = transport or replay(landed_site_answers(pages), ["url"])
    run = new_run_dir(spark, "fetch_site_pages")
    seeds = pages.where(F.col("url").contains(ARCHIVE_PAGE)).select("url")
    crawl_hops(seeds, transport, f"{run}/pages", f"{run}/audit")
    return spark.read.parquet(f"{run}/pages")
