"""Mart loads that stored tables steer: one per journal, all in one job.

A parameter row says which days of upload a journal's mart load takes in, a
freshness rule which upstream task must be fresh before it.  Both are tables
joined to the data, so adding a journal or moving a window changes rows, not code,
and a run with very many journals is still one pass over the trusted table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.operators.gates import EMPTY, PASS, REPEATED
from lamina.operators.loads import FAILED, SKIPPED, SUCCESS, LoadContext, ZoneTable, append_records, init_audit, read_audit
from lamina.operators.partitioned import with_load_date
from lamina.plans.audited_loads import PARAMS_SCHEMA
from lamina.plans.tasks import RULES_SCHEMA, rule_verdicts
from lamina.plans.zones import DASHBOARD_JOURNAL, FULL_AS_OF, trusted_full
from lamina.schemas import MART_COLUMNS
from lamina.session import new_run_dir
from lamina.sources.tables import read_table

# The first stored parameters: days of upload before the run date, and the dashboard journal's longer window.
START_OFFSET, DASHBOARD_START_OFFSET, END_OFFSET = 30, 365, -1
# Tasks that a mart load waits for, how old their last start may be, and the states that count as done.
TRUSTED_RULE = ("trusted_daily_0000", "check_source", 1, ["success", "skipped"])
STRICT_JOURNAL, STRICT_RULE = "Acta Vestralia", ("marts_daily_0000", "check_source", 0, ["success"])
# Its rule's switch was never set, which blocks the load until somebody decides.
UNDECIDED_JOURNAL = "Notes on Tropical Fauna"

# The load log's columns beside the names under which audit records hold them.
LOAD_LOG = {
    "service": "service", "process": "process", "load_mode": "mode", "zone": "zone", "project_id": "project", "dataset": "dataset", "table_name": "target",
    "start_process_date": "process_date", "status": "outcome", "response": "error", "message": "message", "num_rows_inserted": "rows_written",
    "logged_from": "logged_from", "ran_at": "started_at",
}


def first_params(trusted: DataFrame) -> DataFrame:
    """A mart load per publication (exact text), as first stored."""
    start = F.when(F.col("publication") == DASHBOARD_JOURNAL, DASHBOARD_START_OFFSET).otherwise(START_OFFSET)
    values = {"zone": F.lit("REFINED"), "dataset": F.lit("marts"), "table_name": F.col("publication"), "delta_column": F.lit("upload_date"),
              "frequency": F.lit("DAILY"), "start_offset": start, "end_offset": F.lit(END_OFFSET), "last_loaded": F.lit(None).cast("date")}
    return trusted.where(F.col("publication").isNotNull()).select("publication").distinct().select(*(v.alias(k) for k, v in values.items()))


def first_rules(params: DataFrame) -> DataFrame:
    """The freshness rules of the loads, as first stored."""
    def rule(load: F.Column, task: tuple, enabled: F.Column) -> DataFrame:
        dag_id, task_id, days, states = task
        return params.select(load.alias("load_name"), F.lit(dag_id).alias("dag_id"), F.lit(task_id).alias("task_id"), F.lit(days).alias("tolerance_days"),
                             F.array(*map(F.lit, states)).alias("states"), enabled.alias("enabled"))

    name = F.col("table_name")
    every = rule(name, TRUSTED_RULE, F.when(name != UNDECIDED_JOURNAL, F.lit(True)))
    return every.unionByName(rule(name, STRICT_RULE, F.lit(True)).where(F.col("load_name") == STRICT_JOURNAL))


def run_mart_loads(trusted: DataFrame, runs: DataFrame, params: DataFrame, rules: DataFrame, warehouse: str, as_of: dt.date) -> DataFrame:
    """Load every mart that ``params`` names under ``warehouse``; returns this run's records of the load log.

    A load fails when one of its rules does, is skipped when no article was
    uploaded in its window, and else replaces its batch's articles in its mart.
    Marts are one table with the mart's name in ``table_name``, partitioned by
    the day each row was loaded.  Run again for the same day and the load log
    stays as it is.
    """
    spark = trusted.sparkSession
    audit, day = f"{warehouse}/audit", F.lit(as_of.isoformat()).cast("date")
    failing = rule_verdicts(runs, rules, as_of).where(F.col("verdict") != PASS)
    errors = failing.groupBy(F.col("load_name").alias("table_name")).agg(F.array_join(F.array_sort(F.collect_list("verdict")), ",").alias("errors"))
    loads = params.select("table_name", "start_offset", "end_offset").join(errors, "table_name", "left")
    inside = F.col("upload_date").between(F.date_sub(day, F.col("start_offset")), F.date_sub(day, F.col("end_offset")))
    wanted = trusted.withColumnRenamed("publication", "table_name").join(loads.where(F.col("errors").isNull()), "table_name").where(inside)

    batch = with_load_date(wanted.select("table_name", *MART_COLUMNS), as_of)
    marts = ZoneTable(warehouse, "marts", batch.schema, ["table_name", "article_uuid"], "load_date", LoadContext("load_marts", "REFINED", "marts", as_of))
    marts.replace(batch, ["table_name", "article_uuid"])
    # The batch is what the marts now hold of this day.
    articles = marts.read(spark).where(F.col("load_date") == day).groupBy("table_name", "article_uuid").agg(F.count(F.lit(1)).alias("n"))
    written = articles.groupBy("table_name").agg(F.sum("n").alias("rows"), F.max("n").alias("most"))

    done = loads.join(written, "table_name", "left")
    outcome = F.when(F.col("errors").isNotNull(), FAILED).when(F.col("rows").isNull(), SKIPPED).otherwise(SUCCESS)
    rows, now = F.when(F.col("errors").isNull(), F.coalesce("rows", F.lit(0))).otherwise(0), F.localtimestamp()
    records = done.select(
        F.concat_ws(":", F.lit(f"mart {as_of}"), "table_name").alias("load_id"), F.col("table_name").alias("target"), F.lit("UPDATE").alias("mode"), outcome.alias("outcome"),
        F.coalesce("errors", F.lit("")).alias("error"), rows.alias("rows_written"), F.format_string("%d rows from uploads of the last %d days", rows, "start_offset").alias("message"),
        now.alias("started_at"), now.alias("finished_at"),
    )
    init_audit(spark, audit)
    append_records(records, audit, LoadContext("mart_load", "REFINED", "marts", as_of))
    checks = written.select("table_name", F.explode(F.create_map(
        F.lit("not_empty"), F.when(F.col("rows") > 0, PASS).otherwise(EMPTY), F.lit("unique"), F.when(F.col("most") > 1, REPEATED).otherwise(PASS),
    )).alias("check", "verdict"))
    checks.select(*(F.col(a).alias(b) for a, b in zip(checks.columns, ("target", "check", "verdict")))).coalesce(1).write.mode("append").parquet(f"{warehouse}/mart_checks")
    logged = read_audit(spark, audit).where((F.col("process") == "mart_load") & (F.col("process_date") == day))
    return logged.select(*(F.col(held).alias(name) for name, held in LOAD_LOG.items()))


def mart_loads_from_params(spark: SparkSession, root: str, as_of: dt.date = FULL_AS_OF) -> DataFrame:
    """The load log of one run of every journal's mart load, steered by parameters and rules stored before it."""
    warehouse = new_run_dir(spark, "param_loads")
    trusted = trusted_full(read_table(spark, root, "pub_stats"), as_of)
    first_params(trusted).write.parquet(f"{warehouse}/load_params")
    params = spark.read.schema(PARAMS_SCHEMA).parquet(f"{warehouse}/load_params")
    first_rules(params).write.parquet(f"{warehouse}/freshness_rules")
    rules = spark.read.schema(RULES_SCHEMA).parquet(f"{warehouse}/freshness_rules")
    return run_mart_loads(trusted, read_table(spark, root, "task_events"), params, rules, warehouse, as_of)


# Reference SQL (DuckDB dialect): each load's outcome and rows; ``trusted`` is the trusted publication table of the run date.
MART_LOADS_SQL = """
WITH latest AS (SELECT dag_id, state, CAST(timezone('UTC', start_date) AS DATE) AS day FROM task_events
                WHERE task_id = 'check_source' QUALIFY start_date = max(start_date) OVER (PARTITION BY dag_id, task_id)),
v AS (SELECT CASE WHEN count(*) = 0 THEN 'error_02' WHEN bool_or(coalesce(state NOT IN ('success', 'skipped'), TRUE) OR day < DATE '2022-06-30') THEN 'error_03' END AS t FROM latest WHERE dag_id = 'trusted_daily_0000'),
m AS (SELECT CASE WHEN count(*) = 0 THEN 'error_02' WHEN bool_or(coalesce(state <> 'success', TRUE) OR day < DATE '2022-07-01') THEN 'error_03' END AS t FROM latest WHERE dag_id = 'marts_daily_0000'),
loads AS (
  SELECT publication, CASE publication WHEN 'Notes on Tropical Fauna' THEN 'error_04' WHEN 'Acta Vestralia' THEN concat_ws(',', least(v.t, m.t), CASE WHEN v.t IS NOT NULL AND m.t IS NOT NULL THEN greatest(v.t, m.t) END) ELSE coalesce(v.t, '') END AS response,
         count(*) FILTER (WHERE upload_date BETWEEN DATE '2022-07-01' - (CASE publication WHEN 'Journal of Meridian Taxonomy' THEN 365 ELSE 30 END) AND DATE '2022-07-02') AS n
  FROM trusted, v, m WHERE publication IS NOT NULL GROUP BY ALL)
SELECT publication AS table_name, CASE WHEN response <> '' THEN 'failed' WHEN n = 0 THEN 'skipped' ELSE 'success' END AS status, response,
       CASE WHEN response = '' THEN n ELSE 0 END AS num_rows_inserted
FROM loads
"""
