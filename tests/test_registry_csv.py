"""CSV drops: quoting, line ends, empty fields, and the newest-drop rule."""

import datetime as dt

from lamina.plans.registry import REGISTRY_COLUMNS, load_registry, newest_drop, registry_rows
from lamina.operators.loads import read_audit
from lamina.schemas import CSV_DROPS

HEADER = ",".join(REGISTRY_COLUMNS)


def drops(spark, rows):
    return spark.createDataFrame(rows, CSV_DROPS)


def test_quotes_line_breaks_and_empty_fields(spark):
    # Made-up registry rows: a quoted comma, a doubled quote, a quoted CRLF
    # line break, an empty field, a blank-only field and a short record.
    body = (
        HEADER + "\r\n"
        + '"Doe, Jane",Inst,,"  ","x""y","line1\r\nline2"\r\n'
        + "Solo\n"
    )
    rows = registry_rows(drops(spark, [("a.csv", dt.datetime(2022, 1, 1), body)])).collect()
    assert len(rows) == 2
    first = [r for r in rows if r["Name"] == "Doe, Jane"][0]
    assert first["Institutions"] == "Inst"
    assert first["Departments"] is None
    assert first["Institution"] == "  "
    assert first["Institutional_Roles"] == 'x"y'
    assert first["Interaction_Roles"] == "line1\r\nline2"
    assert first["Hourly_Rate"] is None
    solo = [r for r in rows if r["Name"] == "Solo"][0]
    assert all(solo[c] is None for c in REGISTRY_COLUMNS[1:])


def test_newest_drop_breaks_ties_by_file_name(spark):
    t = dt.datetime(2022, 5, 1)
    df = drops(spark, [("a.csv", t, HEADER), ("b.csv", t, HEADER), ("c.csv", t - dt.timedelta(days=1), HEADER)])
    assert [r["file_name"] for r in newest_drop(df).collect()] == ["b.csv"]


def test_empty_file_replaces_registry_and_fails_audit(spark, tmp_path):
    df = drops(spark, [("only-header.csv", dt.datetime(2022, 1, 1), HEADER + "\n")])
    assert load_registry(df, str(tmp_path / "registry"), str(tmp_path / "audit")) == 0
    assert spark.read.parquet(str(tmp_path / "registry")).count() == 0
    audit = read_audit(spark, str(tmp_path / "audit")).collect()
    assert [(a["outcome"], a["rows_written"]) for a in audit] == [("failed", 0)]
