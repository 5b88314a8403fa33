"""The daily run from landed responses to the dashboard mart.

Each day the new publication responses are merged into the raw table, and the
articles that they changed are carried on: only those are typed anew in the
trusted table, and only those move in the mart.  A response is applied once,
whatever else is run again, and a zone starts only after the load before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamina.operators.loads import LoadContext, ZoneTable, append_records, init_audit, read_audit, write_load
from lamina.operators.merge import delta_report, newest_per_key, sorted_deltas
from lamina.operators.partitioned import with_load_date
from lamina.plans.zones import FULL_AS_OF, mart_full, mart_table, publication_rejects, trusted_full, trusted_table
from lamina.schemas import PUB_STATS, STAGING_UNIQUE
from lamina.session import new_run_dir
from lamina.sources.feeds import ok_responses, typed_records
from lamina.sources.tables import read_table
from lamina.streaming.jobs import DELTA_ORDER, before_deltas, delta_audit

FEED, RAW, KEY = "publications_stats", "pub_stats", "DocArticleUuid"


class Warehouse:
    """The raw, trusted and mart tables under ``path``, with their audit records and checks."""

    def __init__(self, spark: SparkSession, path: str, as_of: dt.date) -> None:
        self.spark, self.path, self.as_of = spark, path, as_of
        order = [T.StructField("requested_at", T.TimestampNTZType()), T.StructField("response_id", T.LongType())]
        self.raw = ZoneTable(path, RAW, T.StructType([*PUB_STATS.fields, *order]), [KEY], context=LoadContext("load_raw_feed", "raw", FEED, as_of))
        self.trusted = trusted_table(path, as_of)
        self.mart = mart_table(path, mart_full(self.trusted.read(spark), as_of), as_of)

    def build(self, pub_stats: DataFrame) -> None:
        """Fill all three zones from a raw table, as their FULL loads do."""
        init_audit(self.spark, f"{self.path}/audit")
        raw = self.raw.refresh(before_deltas(pub_stats.select(*PUB_STATS.names)))
        write_load(publication_rejects(raw), f"{self.path}/rejects", "trusted_rejects", f"{self.path}/audit")
        trusted = self.trusted.refresh(trusted_full(raw, self.as_of))
        self.mart.refresh(with_load_date(mart_full(trusted, self.as_of), self.as_of))

    def merge(self, responses: DataFrame) -> DataFrame:
        """Apply the responses not applied before to the raw table; returns the keys they changed."""
        audit = f"{self.path}/audit"
        applied = read_audit(self.spark, audit).where(F.col("mode") == "merge").select(F.col("source").cast("bigint").alias("response_id"))
        new = responses.join(applied, "response_id", "left_anti")
        landing = new_run_dir(self.spark, "deltas")
        typed_records(new, FEED, PUB_STATS).select(*DELTA_ORDER, *PUB_STATS.names).write.parquet(landing)
        staging, accepted, repeated = sorted_deltas(self.spark.read.parquet(landing), DELTA_ORDER, STAGING_UNIQUE[FEED])
        staging.join(repeated, DELTA_ORDER, "left_semi").write.mode("append").parquet(f"{self.path}/rejected_deltas")
        # Stored rows of the same keys compete with the deltas, so an older response that lands late changes nothing.
        stored = self.raw.read(self.spark).join(accepted.select(KEY).distinct(), KEY, "left_semi")
        ours = accepted.select(*self.raw.schema.names, F.lit(True).alias("new"))
        winners = newest_per_key(stored.withColumn("new", F.lit(False)).unionByName(ours), KEY, DELTA_ORDER).where("new").drop("new")
        changes = new_run_dir(self.spark, "changes")
        winners.write.parquet(changes)
        won = self.spark.read.schema(self.raw.schema).parquet(changes)
        self.raw.replace(won, [KEY])
        report = delta_report(staging, repeated, DELTA_ORDER, ok_responses(new, FEED).select(*DELTA_ORDER))
        append_records(delta_audit(report, RAW), audit, LoadContext("load_raw_feed", "raw", FEED, self.as_of))
        return won.select(KEY).distinct()

    def carry_on(self, changed: DataFrame) -> None:
        """Type the changed articles anew in the trusted table and move them in the mart."""
        raw = self.raw.read(self.spark)
        touched = raw.join(changed, raw[KEY].eqNullSafe(changed[KEY]), "left_semi")
        rejects = publication_rejects(touched)
        write_load(rejects, f"{self.path}/rejects", "trusted_rejects", f"{self.path}/audit", mode="append")
        keys = changed.select(F.col(KEY).alias("article_uuid"))
        trusted = self.trusted.replace(trusted_full(touched, self.as_of), ["article_uuid"], keys)
        moved = trusted.join(keys, trusted["article_uuid"].eqNullSafe(keys["article_uuid"]), "left_semi")
        self.mart.replace(with_load_date(mart_full(moved, self.as_of), self.as_of), ["article_uuid"], keys)

    def run(self, responses: DataFrame) -> DataFrame:
        """One daily run; returns the mart after it."""
        self.carry_on(self.merge(responses))
        return self.mart.read(self.spark).drop("load_date")


def daily_warehouse_run(spark: SparkSession, root: str, as_of: dt.date = FULL_AS_OF) -> DataFrame:
    """The dashboard mart after the landed responses went through all zones."""
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"), as_of)
    warehouse.build(read_table(spark, root, RAW))
    return warehouse.run(read_table(spark, root, "feed_responses"))
