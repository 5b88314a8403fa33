"""What responses changed, registry column types, page requests, and loads that run twice."""

import datetime as dt
import json
import os

import pytest

from lamina.operators.loads import append_once, read_audit
from lamina.plans.registry import REGISTRY_COLUMNS
from lamina.plans.registry_types import load_typed_registry, schema_check
from lamina.schemas import CSV_DROPS, FEED_RESPONSES, QC_ERRORS
from lamina.session import new_run_dir


def responses(spark, deltas):
    """One response a day for the protocol errors, with the given (id, user) records."""
    rows = []
    for i, records in enumerate(deltas):
        body = json.dumps({"data": [{"DocDocId": k, "DocSubjectDocId": v} for k, v in records]})
        row = {"response_id": i, "feed": "eph_stats", "slice_start": "", "slice_end": "", "requested_at": dt.datetime(2022, 1, 1 + i), "http_status": 200, "body": body}
        rows.append([row[c] for c in FEED_RESPONSES.names])
    return spark.createDataFrame(rows, FEED_RESPONSES)


def qc_rows(spark, rows):
    return spark.createDataFrame([[{"DocDocId": k, "DocSubjectDocId": v}.get(c) for c in QC_ERRORS.names] for k, v in rows], QC_ERRORS)


def test_a_load_that_runs_again_replaces_itself(spark):
    run = new_run_dir(spark, "test")
    day = spark.createDataFrame([("a", dt.datetime(2022, 1, 1, 5)), ("b", None)], "name string, at timestamp_ntz")
    for load in ("one", "two", "one"):
        table = append_once(day, run, "things", load, "at", ["name"])
    assert sorted(r.name for r in table.collect()) == ["a", "a", "b", "b"]
    assert append_once(day.where("false"), run, "things", "none", "at").count() == 4
    assert append_once(day.where("false"), new_run_dir(spark, "test"), "things", "none", "at").count() == 0
    assert sorted((r.source, r.rows_written) for r in read_audit(spark, f"{run}/audit").collect()) == [("none", 0), ("one", 2), ("two", 2)]


def registry_file(*values):
    """A made-up registry file with the given first and last fields."""
    blank = "," * (len(REGISTRY_COLUMNS) - 1)
    return "\n".join([",".join(REGISTRY_COLUMNS), *[f"{a}{blank}{b}" for a, b in values]])


def test_registry_types_widen_and_misfits_are_kept(spark):
    day = [dt.datetime(2022, 1, d) for d in (1, 2, 3)]
    files = [
        ("b.csv", day[0], registry_file(("5", "2022-02-28"), ("-7", ""))),
        ("a.csv", day[1], registry_file(("1.5", "2022-02-30"), ("9" * 30, "2022-03-01"))),
        ("c.csv", day[2], registry_file((" 5", "x"), ("3", "y"), ("4", "x"))),
        ("empty.csv", day[0], ""),
    ]
    drops = spark.createDataFrame(files, CSV_DROPS)
    rows = schema_check(drops).collect()
    assert len(rows) == 4 * len(REGISTRY_COLUMNS)
    got = {(r.file_name, r.column_name): tuple(r)[2:] for r in rows if r.column_name in ("Name", "Hourly_Rate", "Email")}
    assert got["b.csv", "Name"] == ("bigint", None, 0, None)
    assert got["a.csv", "Name"] == ("double", "bigint", 2, "1.5")
    assert got["c.csv", "Name"] == ("string", "double", 1, " 5")
    assert got["a.csv", "Hourly_Rate"] == ("string", "date", 1, "2022-02-30")
    assert got["c.csv", "Hourly_Rate"] == ("string", "string", 0, None)
    assert got["c.csv", "Email"] == (None, None, 0, None) == got["b.csv", "Email"]
    run = new_run_dir(spark, "test")
    registry = load_typed_registry(drops, run, {"Hourly_Rate": "bigint"})
    assert sorted(r.Name for r in registry.select("Name").collect() if r.Name is not None) == [3.0, 4.0]
    kept = {(r.column_name, r.value) for r in spark.read.parquet(f"{run}/misfits").collect()}
    assert kept == {("Name", " 5"), ("Hourly_Rate", "x"), ("Hourly_Rate", "y")}
