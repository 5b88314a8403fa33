"""The zone loads run with their audit trail, and the load-parameter table.

``load_audit`` runs the FULL loads of the trusted publications, the journal
mart, the file state and the people registry into their targets, each writing
one audit record (target, mode, outcome, error text, rows written).

Load parameters say, per (zone, dataset, table), which column a load windows
on, how often it runs, the two day offsets of its DAILY window and the last
date it loaded.  They are kept by insert-or-replace on that three-column key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.operators.loads import read_audit, refresh_when_rows, skip_load
from lamina.operators.partitioned import with_load_date
from lamina.operators.state import replace_by_key
from lamina.plans.file_state import STATE_AS_OF, full_state
from lamina.plans.registry import load_registry
from lamina.plans.zones import DAILY_END_OFFSET, DAILY_START_OFFSET, FULL_AS_OF, mart_full, trusted_full
from lamina.session import new_run_dir
from lamina.streaming.versions import latest_version
from lamina.sources.tables import read_table

PARAM_KEY = ["zone", "dataset", "table_name"]
PARAMS_SCHEMA = (
    "zone string, dataset string, table_name string, delta_column string, frequency string, "
    "start_offset int, end_offset int, last_loaded date"
)
# Stored parameters of the refined loads: (zone, dataset, table, delta column, frequency).
REFINED_TARGETS = [
    ("trusted", "publications", "publication_stats", "update_date", "DAILY"),
    ("trusted", "transfers", "file_state", "inserted_at", "DAILY"),
    ("mart", "dashboard", "journal_publication_stats", "upload_date", "DAILY"),
]
# Raw feed tables and the column their deltas are windowed on.
RAW_DELTA_COLUMNS = [
    ("pub_stats", "DocUpdateDate"),
    ("pub_authors", "DocUpdateDate"),
    ("treatments", "DocUpdateDate"),
    ("material_citations", "DocUpdateDate"),
    ("treatment_citations", "DocUpdateDate"),
    ("qc_errors", "DocUpdateDate"),
]


def run_full_loads(spark: SparkSession, root: str, run: str, as_of: dt.date = FULL_AS_OF) -> str:
    """Run the FULL zone loads into ``run``; returns the audit table path."""
    audit = f"{run}/audit"
    pub = read_table(spark, root, "pub_stats")
    # A FULL refresh replaces the trusted table only when it has rows.
    refresh_when_rows(trusted_full(pub, as_of), f"{run}/trusted_publications", 0, "trusted_publications", audit)
    current = latest_version(spark, f"{run}/trusted_publications")
    if current is None:
        skip_load(spark, audit, "journal_mart", "full", "no trusted publications to load from")
    else:
        # The mart is partitioned by the day each row was loaded.
        mart = with_load_date(mart_full(spark.read.parquet(current), as_of), as_of)
        refresh_when_rows(mart, f"{run}/journal_mart", 0, "journal_mart", audit, "load_date")
    log = read_table(spark, root, "status_log")
    refresh_when_rows(full_state(log, STATE_AS_OF), f"{run}/file_state", 0, "file_state", audit)
    load_registry(read_table(spark, root, "csv_drops"), f"{run}/registry", audit)
    return audit


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit record per load of a FULL run of the zone loads."""
    run = new_run_dir(spark, "full_loads")
    return read_audit(spark, run_full_loads(spark, root, run))


def stored_params(spark: SparkSession) -> DataFrame:
    """The refined loads' parameters as first stored, before any load ran."""
    rows = [(z, d, t, c, f, DAILY_START_OFFSET, DAILY_END_OFFSET, None) for z, d, t, c, f in REFINED_TARGETS]
    return spark.createDataFrame(rows, PARAMS_SCHEMA)


def upsert_params(params: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert ``rows``, replacing any parameter row with the same key."""
    latest = rows.groupBy(*PARAM_KEY).agg(F.max(F.struct(*[c for c in params.columns if c not in PARAM_KEY])).alias("r"))
    batch = latest.select(*PARAM_KEY, "r.*")
    return replace_by_key(params, batch.select(*params.columns), PARAM_KEY)


def high_water_rows(spark: SparkSession, root: str) -> DataFrame:
    """One parameter row per raw feed table, with the newest delta date it holds."""
    rows = [
        read_table(spark, root, name).agg(F.max(column).alias("last_loaded")).select(
            F.lit("raw").alias("zone"), F.lit("stats_service").alias("dataset"), F.lit(name).alias("table_name"),
            F.lit(column).alias("delta_column"), F.lit("DAILY").alias("frequency"),
            F.lit(DAILY_START_OFFSET).alias("start_offset"), F.lit(DAILY_END_OFFSET).alias("end_offset"), "last_loaded",
        )
        for name, column in RAW_DELTA_COLUMNS
    ]
    return reduce(DataFrame.unionByName, rows)


def load_params_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The parameter table after upserting each raw table's high-water mark
    and the trusted publications' newest loaded update date."""
    trusted_mark = trusted_full(read_table(spark, root, "pub_stats"), FULL_AS_OF).agg(F.max("update_date").alias("last_loaded"))
    zone, dataset, table, column, frequency = REFINED_TARGETS[0]
    trusted_row = trusted_mark.select(
        F.lit(zone).alias("zone"), F.lit(dataset).alias("dataset"), F.lit(table).alias("table_name"),
        F.lit(column).alias("delta_column"), F.lit(frequency).alias("frequency"),
        F.lit(DAILY_START_OFFSET).alias("start_offset"), F.lit(DAILY_END_OFFSET).alias("end_offset"), "last_loaded",
    )
    updates = high_water_rows(spark, root).unionByName(trusted_row)
    return upsert_params(stored_params(spark), updates)
