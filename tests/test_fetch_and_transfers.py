"""Fetch jobs and transfer stages through replay transports."""

import datetime as dt
import json


from lamina.operators.loads import EmptyLoadError, read_audit, write_load
from lamina.schemas import LOG_COLUMNS


def page(next_cursor):
    return json.dumps({"results": [], "has_more": next_cursor is not None, "next_cursor": next_cursor})


def state_row(filename, link, status, at):
    values = {c: None for c in LOG_COLUMNS}
    values.update(filename=filename, link=link, status=status, publisher_short_name="P")
    return tuple(values[c] for c in LOG_COLUMNS) + ("platform", at)


def test_empty_required_load_is_audited_as_failed(spark, tmp_path):
    empty = spark.createDataFrame([], "x int")
    audit = str(tmp_path / "audit")
    try:
        write_load(empty, str(tmp_path / "t"), "t", audit, fail_when_empty=True)
        raise AssertionError("expected EmptyLoadError")
    except EmptyLoadError:
        pass
    write_load(spark.range(3), str(tmp_path / "u"), "u", audit)
    got = {(r["target"], r["outcome"], r["rows_written"]) for r in read_audit(spark, audit).collect()}
    assert got == {("t", "failed", 0), ("u", "success", 3)}


def test_partitioned_write_by_month_of_timestamp(spark, tmp_path):
    from lamina.operators.partitioned import write_partitioned

    # Made-up events, one without a time.
    rows = [(1, dt.datetime(2022, 1, 5, 10), "b"), (2, dt.datetime(2022, 1, 30, 23), "a"),
            (3, dt.datetime(2022, 2, 1), "a"), (4, None, "c")]
    df = spark.createDataFrame(rows, "id int, at timestamp_ntz, src string")
    path = str(tmp_path / "t")
    part = write_partitioned(df, path, "at", "month", ["src"], tiebreak="id")
    back = spark.read.parquet(path)
    got = {(r["id"], str(r[part]) if r[part] else None) for r in back.collect()}
    assert got == {(1, "2022-01-01"), (2, "2022-01-01"), (3, "2022-02-01"), (4, None)}


def test_full_refresh_keeps_target_on_empty_batch(spark, tmp_path):
    from lamina.operators.loads import refresh_when_rows
    from lamina.streaming.versions import latest_version

    root, audit = str(tmp_path / "t"), str(tmp_path / "audit")
    assert refresh_when_rows(spark.range(4), root, 0, "t", audit) == 4
    assert refresh_when_rows(spark.range(0), root, 1, "t", audit) == 0
    assert spark.read.parquet(latest_version(spark, root)).count() == 4
    outcomes = sorted(r["outcome"] for r in read_audit(spark, audit).collect())
    assert outcomes == ["skipped", "success"]


def test_slice_requests_cover_the_span_once(spark):
    from lamina.plans.fetch import slice_requests

    rows = slice_requests(spark, ["a", "b"], dt.date(2021, 12, 30), dt.date(2022, 1, 6), days=3).collect()
    per_feed = sorted((r["slice_start"], r["slice_end"]) for r in rows if r["feed"] == "a")
    assert per_feed == [("2021-12-30", "2022-01-02"), ("2022-01-02", "2022-01-05"), ("2022-01-05", "2022-01-06")]
    assert len(rows) == 6
    assert slice_requests(spark, ["a"], dt.date(2022, 1, 1), dt.date(2022, 1, 1)).count() == 0
