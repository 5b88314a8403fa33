"""Loads never lose data silently: what cannot be used is reported, and what lands can be read back.

All rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lamina.operators.gates import GateError, require_all
from lamina.operators.loads import land, read_audit
from lamina.session import new_run_dir
from lamina.sources.csv_text import csv_records


def page(**parts):
    return json.dumps({"results": [{"id": "r", "properties": {}}], **parts})


def test_a_csv_field_may_be_very_long(spark):
    long = "x" * 140_000
    files = spark.createDataFrame([("f", dt.datetime(2022, 1, 1), f'a,b\r\n"{long}",2\r\n')], "file_name string, dropped_at timestamp_ntz, body string")
    assert [r["fields"] for r in csv_records(files).collect()] == [[long, "2"]]


def test_every_failing_rule_is_named(spark):
    verdicts = spark.createDataFrame([("t1", "error_02"), ("t2", "pass"), ("t3", None)], "task string, verdict string")
    with pytest.raises(GateError, match="t1.*t3|t3.*t1"):
        require_all(verdicts, "freshness")


def test_a_landed_table_reads_back_with_audit_and_checks(spark):
    run = new_run_dir(spark, "test")
    rows = spark.createDataFrame([("a", dt.date(2022, 1, 1), 1), ("a", dt.date(2022, 1, 2), 2), ("b", None, 3)], "key string, day date, n int")
    landed = land(rows, run, "table", ["key"], "day")
    assert landed.columns == rows.columns and sorted(map(str, landed.collect())) == sorted(map(str, rows.collect()))
    assert land(rows.limit(0), f"{run}/empty", "table", ["key"], "day").count() == 0
    audit = {r.outcome: r.rows_written for r in read_audit(spark, f"{run}/audit").union(read_audit(spark, f"{run}/empty/audit")).collect()}
    assert audit == {"success": 3, "skipped": 0}
    checks = spark.read.parquet(f"{run}/checks").withColumn("run", F.lit(1)).collect()
    assert {(r.check, r.verdict) for r in checks} == {("not_empty", "pass"), ("unique", "error")}
