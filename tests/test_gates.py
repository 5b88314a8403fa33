"""Gate verdicts and the wrapper that stops a load."""

import pytest

from lamina.operators.gates import EMPTY, MISSING, PASS, REPEATED, GateError, not_empty, require, require_all, unique


def test_missing_and_empty_tables_fail_differently(spark, tmp_path):
    assert not_empty(spark, str(tmp_path / "absent")) == MISSING
    spark.createDataFrame([], "x int").write.parquet(str(tmp_path / "empty"))
    assert not_empty(spark, str(tmp_path / "empty")) == EMPTY
    spark.range(2).write.parquet(str(tmp_path / "full"))
    assert not_empty(spark, str(tmp_path / "full")) == PASS
    assert not_empty(spark, str(tmp_path / "absent"), enabled=False) == PASS


def test_unique_gate_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "k string, v int")
    assert unique(df, ["k", "v"]) == REPEATED
    assert unique(df.distinct(), ["k", "v"]) == PASS
    assert unique(df.limit(0), ["k"]) == PASS
    assert unique(df, ["k"], enabled=False) == PASS


def test_require_raises_on_failure(spark):
    require(PASS, "ok")
    with pytest.raises(GateError):
        require(EMPTY, "raw table")
    verdicts = spark.createDataFrame([("t1", "pass"), ("t2", "error_03")], "task_id string, verdict string")
    with pytest.raises(GateError, match="t2"):
        require_all(verdicts, "freshness")
    require_all(verdicts.where("verdict = 'pass'"), "freshness")
