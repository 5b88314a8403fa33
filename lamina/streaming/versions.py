"""Tables rewritten once per micro-batch, kept as one version per batch id.

A micro-batch writes its table to ``<root>/v=<batch id>`` and then records the
version in ``<root>/_versions``.  A batch replayed after a failure overwrites
its own version and reads only versions below its id, so a replay gives the
same result, and readers see only recorded (complete) versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())])


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id}"


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(VERSIONS_SCHEMA).parquet(f"{root.rstrip('/')}/_versions")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_id(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest recorded version's batch id (below ``before`` when given)."""
    versions = _versions(spark, root)
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    return versions.agg(F.max("batch_id").alias("b")).first()["b"]


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest recorded version (below ``before`` when given)."""
    newest = latest_id(spark, root, before)
    return None if newest is None else version_path(root, newest)


def init_versions(spark: SparkSession, root: str) -> None:
    """Create the (empty) version record of ``root`` if it is not there yet."""
    spark.createDataFrame([], VERSIONS_SCHEMA).write.mode("append").parquet(f"{root.rstrip('/')}/_versions")


def record_version(spark: SparkSession, root: str, batch_id: int) -> None:
    """Mark the version of ``batch_id`` as complete."""
    marker = spark.createDataFrame([(batch_id, version_path(root, batch_id))], VERSIONS_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_versions")


def write_version(df: DataFrame, root: str, batch_id: int) -> str:
    """Write ``df`` as the version of ``batch_id`` and record it."""
    path = version_path(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    record_version(df.sparkSession, root, batch_id)
    return path


def read_latest(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest recorded version, or an empty table of ``schema``."""
    path = latest_version(spark, root, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
