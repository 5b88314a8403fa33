"""Tables that a stream keeps up to date by rewriting only what a batch touches.

Rows are split into buckets by a hash of their key.  A micro-batch rewrites the
buckets of its own keys under ``<root>/batch=<id>`` and then records them; every
other bucket keeps the files of the batch that last touched it.  A batch replayed
after a failure reads only what earlier batches recorded and writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamina.operators.loads import LoadContext, write_load

RECORDS_SCHEMA = "batch_id long, bucket int, filled boolean"
SEED_BATCH = -1


@dataclass(frozen=True)
class BucketedTable:
    """A table at ``root`` split by ``key``; take as many ``buckets`` as make one fit a few tasks (their number stays fixed)."""

    root: str
    schema: T.StructType
    key: str
    buckets: int = 16

    def bucket(self) -> Column:
        """A row's bucket; rows without a key are spread by all their values."""
        spread = F.when(F.col(self.key).isNull(), F.xxhash64(*self.schema.names)).otherwise(F.xxhash64(self.key))
        return F.pmod(spread, F.lit(self.buckets)).cast("int")

    def create(self, spark: SparkSession) -> None:
        spark.createDataFrame([], RECORDS_SCHEMA).write.mode("append").parquet(f"{self.root}/records")

    def files(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """Per bucket, the folder of the batch that wrote it last (below ``before`` when given)."""
        records = spark.read.schema(RECORDS_SCHEMA).parquet(f"{self.root}/records")
        records = records if before is None else records.where(F.col("batch_id") < before)
        newest = records.groupBy("bucket").agg(F.max(F.struct("batch_id", "filled")).alias("r")).select("bucket", "r.*").collect()
        return {r.bucket: f"{self.root}/batch={r.batch_id}/bucket={r.bucket}" for r in newest if r.filled}

    def read(self, spark: SparkSession, before: int | None = None, only: set[int] | None = None) -> DataFrame:
        """The table as the recorded batches left it, or some of its buckets."""
        paths = [path for bucket, path in sorted(self.files(spark, before).items()) if only is None or bucket in only]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def update(self, batch: DataFrame, batch_id: int, change: Callable[[DataFrame], DataFrame], name: str, audit: str) -> None:
        """Replace the buckets that ``batch`` has keys of by ``change`` of their rows; one audit record a batch, replayed or not."""
        spark = batch.sparkSession
        touched = {r.bucket for r in batch.select(self.bucket().alias("bucket")).distinct().collect()}
        if touched:
            self._write(change(self.read(spark, batch_id, touched)), batch_id, touched, name, audit)

    def _write(self, rows: DataFrame, batch_id: int, touched: set[int], name: str, audit: str) -> None:
        """Write ``rows`` by bucket and record their buckets; those of ``touched`` without rows are recorded as empty."""
        spark = rows.sparkSession
        rows = rows.select(*self.schema.names).withColumn("bucket", self.bucket())
        path, context = f"{self.root}/batch={batch_id}", LoadContext(f"stream {name}")
        write_load(rows.repartition("bucket"), path, name, audit, partition_by=["bucket"], source=f"batch {batch_id}", context=context, load_id=f"{self.root}:{batch_id}")
        # The folders' names tell which buckets have rows, without reading any.
        files = spark.read.schema("bucket int").parquet(path).inputFiles()
        filled = {int(PurePosixPath(file).parent.name.removeprefix("bucket=")) for file in files}
        spark.createDataFrame([(batch_id, b, b in filled) for b in sorted(touched | filled)], RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/records")

    def seed(self, rows: DataFrame, name: str, audit: str) -> None:
        """Fill a table that no batch has written yet."""
        if not self.files(rows.sparkSession) and not rows.isEmpty():
            self._write(rows, SEED_BATCH, set(), name, audit)
