"""Streaming jobs stopped and restarted over a landing folder that grows.

The log is landed in two files with the newer rows first, so the second run
sees late, older rows; the final tables must equal one batch pass.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lamina.operators.loads import init_audit, read_audit
from lamina.streaming.buckets import BucketedTable
from tests.conftest import data_root


def land(df, landing, name, part):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"parts-{part}"))
    src = os.path.join(landing, f"parts-{part}")
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    os.makedirs(os.path.join(landing, f"{name}.parquet"), exist_ok=True)
    os.replace(os.path.join(src, files[0]), os.path.join(landing, f"{name}.parquet", f"{part}.parquet"))


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def halves(df, column):
    cut = df.agg(F.percentile_approx(column, 0.5)).first()[0]
    return df.where(F.col(column) >= cut), df.where((F.col(column) < cut) | F.col(column).isNull())


def test_an_empty_table_is_seeded_with_nothing(spark, tmp_path):
    table, audit = BucketedTable(str(tmp_path / "t"), StructType.fromDDL("k string, n int"), "k", 8), str(tmp_path / "audit")
    table.create(spark)
    init_audit(spark, audit)
    table.seed(spark.createDataFrame([], table.schema), "t", audit)
    assert table.files(spark) == {} and read_audit(spark, audit).count() == 0
    # A batch that leaves a bucket without rows empties it.
    one = spark.createDataFrame([("k1", 1)], table.schema)
    for batch_id, change in enumerate((lambda prior: prior.unionByName(one), lambda prior: prior.where("k != 'k1'"))):
        table.update(one, batch_id, change, "t", audit)
        assert table.read(spark).count() == len(table.files(spark)) == 1 - batch_id


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table, audit = BucketedTable(str(tmp_path / "t"), StructType.fromDDL("k string, n int"), "k", 8), str(tmp_path / "audit")
    table.create(spark)
    init_audit(spark, audit)
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(60)] + [(None, i) for i in range(9)], table.schema)
    table.seed(rows, "t", audit)
    before = table.files(spark)
    one = spark.createDataFrame([("k7", 700)], table.schema)
    change = lambda prior: prior.where("k IS NULL OR k != 'k7'").unionByName(one)
    for _ in range(2):  # the second time is a replay
        table.update(one, 0, change, "t", audit)
    after = table.files(spark)
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert sorted(map(str, table.read(spark).collect())) == sorted(map(str, change(rows).collect()))
    assert read_audit(spark, audit).count() == 2
