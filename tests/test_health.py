"""Row/key counts and gate verdicts on small built tables."""

from lamina.plans.health import gate_report, key_profile


def test_key_profile_counts_nulls_copies_and_repeats(spark):
    df = spark.createDataFrame(
        [("k1", "a"), ("k1", "a"), ("k1", "b"), ("k2", "c"), (None, "d"), (None, "d")], "k string, v string"
    )
    row = key_profile(df, "t", "k").first()
    assert (row["rows"], row["distinct_rows"], row["distinct_keys"], row["null_keys"], row["repeated_keys"]) == (6, 4, 2, 2, 1)


def test_rows_differ_by_nulls_blanks_and_the_column_a_text_stands_in(spark):
    rows = [("k", None, "ab"), ("k", "", "ab"), ("k", "a", "b"), ("k", "ab", None), ("k", "ab", ""), ("k", "1:", "a"), ("k", "1", ":a"), ("k", "a", "b")]
    row = key_profile(spark.createDataFrame(rows, "k string, v string, w string"), "t", "k").first()
    assert (row["rows"], row["distinct_rows"]) == (8, 7)


def test_row_counts_shuffle_keys_but_no_other_text(spark):
    df = spark.createDataFrame([("k1", "a")], "k string, long_text string")
    plan = key_profile(df, "t", "k")._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and not any("long_text" in line for line in shuffles)


def test_gates_on_empty_and_repeated_tables(spark):
    log = spark.createDataFrame([], "filename string, status string, inserted_at timestamp_ntz")
    empty = gate_report(log, "status_log").first()
    assert (empty["rows"], empty["not_empty_pass"], empty["repeated_groups"], empty["unique_pass"]) == (0, None, 0, True)
    feed = spark.createDataFrame([], "DocArticleUuid string")
    verdict = gate_report(feed, "pub_stats").first()
    assert (verdict["not_empty_pass"], verdict["unique_pass"]) == (False, None)
