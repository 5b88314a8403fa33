"""Writing a load's target and keeping its audit trail.

Every load writes its target, counts the rows it wrote while writing them (an
``Observation`` on the write, so no second pass over the data), and appends one
audit record: target, mode, outcome (success, failed or skipped), error text, rows
written, and the job and zone it belongs to.  A failed load is audited and then
re-raised.  A record whose load id is already in the audit table is not written
again, so a load that is repeated after a failure leaves one record.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lamina.operators.gates import EMPTY, PASS, unique
from lamina.operators.partitioned import clustered, partition_column
from lamina.streaming.versions import init_versions, latest_id, read_latest, record_version, version_path

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("service", T.StringType()),
        T.StructField("process", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("process_date", T.DateType()),
        T.StructField("message", T.StringType()),
        T.StructField("logged_from", T.StringType()),
    ]
)


@dataclass(frozen=True)
class LoadContext:
    """What a load belongs to, as its audit records name it: the job, the zone and dataset it fills, and the day it runs for."""

    process: str | None = None
    zone: str | None = None
    dataset: str | None = None
    process_date: dt.date | None = None
    project: str = "warehouse"
    service: str = "lamina"
    logged_from: str = "spark"


NO_CONTEXT = LoadContext()

SUCCESS, FAILED, SKIPPED = "success", "failed", "skipped"


class EmptyLoadError(RuntimeError):
    """A load that must write rows wrote none."""


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def append_audit(
    spark: SparkSession,
    audit_path: str,
    target: str,
    mode: str,
    outcome: str,
    rows: int | None,
    started_at: dt.datetime,
    error: str | None = None,
    source: str | None = None,
    context: LoadContext = NO_CONTEXT,
    load_id: str | None = None,
) -> None:
    """Append one audit record to the audit table at ``audit_path``."""
    record = asdict(context) | {
        "load_id": load_id or uuid.uuid4().hex, "target": target, "mode": mode, "source": source, "outcome": outcome, "error": error,
        "rows_written": rows, "started_at": started_at, "finished_at": utc_now(), "message": error or f"{rows or 0} rows written",
    }
    row = spark.createDataFrame([tuple(record[f] for f in AUDIT_SCHEMA.names)], AUDIT_SCHEMA)
    if load_id:
        append_records(row, audit_path)
    else:
        row.coalesce(1).write.mode("append").parquet(audit_path)


def append_records(records: DataFrame, audit_path: str, context: LoadContext = NO_CONTEXT) -> None:
    """Append audit records, but none whose ``load_id`` the audit table already holds.

    Columns of the audit table that ``records`` lacks are taken from ``context``.
    """
    spark = records.sparkSession
    given = asdict(context)
    full = records.select(*[
        (F.col(f.name) if f.name in records.columns else F.lit(given.get(f.name))).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA.fields
    ])
    new = full.join(read_audit(spark, audit_path).select("load_id"), "load_id", "left_anti")
    new.coalesce(1).write.mode("append").parquet(audit_path)


def write_load(
    df: DataFrame,
    path: str,
    target: str,
    audit_path: str,
    mode: str = "overwrite",
    fail_when_empty: bool = False,
    partition_by: Sequence[str] | None = None,
    source: str | None = None,
    context: LoadContext = NO_CONTEXT,
    load_id: str | None = None,
) -> int:
    """Write ``df`` to ``path`` and audit it; returns the rows written.

    ``mode`` is the write mode (overwrite replaces the whole target).  With
    ``fail_when_empty`` a load that writes no rows is audited as failed and
    raises ``EmptyLoadError``; the target is still replaced, as an empty file
    is a real (if suspicious) delivery.
    """
    spark = df.sparkSession
    started = utc_now()
    obs = Observation(f"load_{uuid.uuid4().hex}")
    try:
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(obs.get.get("rows", 0))
    except Exception as exc:
        append_audit(spark, audit_path, target, mode, FAILED, 0, started, f"{type(exc).__name__}: {exc}", source, context, load_id)
        raise
    if fail_when_empty and rows == 0:
        append_audit(spark, audit_path, target, mode, FAILED, 0, started, "no rows written", source, context, load_id)
        raise EmptyLoadError(f"{target}: no rows written")
    append_audit(spark, audit_path, target, mode, SUCCESS, rows, started, None, source, context, load_id)
    return rows


def skip_load(
    spark: SparkSession, audit_path: str, target: str, mode: str, reason: str, source: str | None = None, context: LoadContext = NO_CONTEXT
) -> None:
    """Audit a load that had nothing to do."""
    append_audit(spark, audit_path, target, mode, SKIPPED, 0, utc_now(), reason, source, context)


def init_audit(spark: SparkSession, audit_path: str) -> None:
    """Create the (empty) audit table if it is not there yet."""
    spark.createDataFrame([], AUDIT_SCHEMA).write.mode("append").parquet(audit_path)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The audit table, empty when no load has written to it yet."""
    try:
        return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], AUDIT_SCHEMA)
        raise


def refresh_when_rows(
    df: DataFrame, target_root: str, batch_id: int, target: str, audit_path: str, partition_by: str | None = None,
    spread_by: Sequence[str] = (), mode: str = "full", context: LoadContext = NO_CONTEXT, may_empty: bool = False,
) -> int:
    """FULL refresh that replaces the target only when the batch has rows (or ``may_empty``).

    The batch is written once, as version ``batch_id`` of the versioned table
    at ``target_root``; it becomes the current version only if it holds rows.
    An empty batch leaves the current version in place and is audited as
    skipped.  Returns the rows written.

    With ``partition_by`` the version is partitioned by that column, and each
    of its values is written by few tasks; a value with very many rows is spread
    over tasks by the columns ``spread_by``.
    """
    init_versions(df.sparkSession, target_root)
    return _refresh(df, target_root, batch_id, target, audit_path, partition_by, spread_by, mode, context, may_empty)


def _refresh(
    df: DataFrame, target_root: str, batch_id: int, target: str, audit_path: str, partition_by: str | None, spread_by: Sequence[str],
    mode: str, context: LoadContext, may_empty: bool,
) -> int:
    spark = df.sparkSession
    if partition_by:
        df = clustered(df, [partition_by, *spread_by])
    started = utc_now()
    obs = Observation(f"refresh_{uuid.uuid4().hex}")
    try:
        # Nobody reads a version before it is recorded, so its files may be committed by the tasks, many at once.
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(version_path(target_root, batch_id))
        rows = int(obs.get.get("rows", 0))
    except Exception as exc:
        append_audit(spark, audit_path, target, mode, FAILED, 0, started, f"{type(exc).__name__}: {exc}", context=context)
        raise
    if rows == 0 and not may_empty:
        append_audit(spark, audit_path, target, mode, SKIPPED, 0, started, "empty batch: target kept", context=context)
        return 0
    record_version(spark, target_root, batch_id)
    append_audit(spark, audit_path, target, mode, SUCCESS, rows, started, context=context)
    return rows


CHECKS_SCHEMA = "target string, check string, verdict string"


def report_checks(spark: SparkSession, path: str, verdicts: Sequence[tuple[str, str, str]]) -> None:
    """Append (target, check, verdict) rows to the checks table at ``path``."""
    spark.createDataFrame(list(verdicts), CHECKS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def append_once(
    df: DataFrame, run: str, target: str, load: str, date_column: str, spread_by: Sequence[str] = (), context: LoadContext = NO_CONTEXT
) -> DataFrame:
    """Add ``df`` to the table ``target`` under the folder ``run``, by day of ``date_column``; returns the table as it is then.

    Every load has a folder of its own in the table, named ``load``, so a load
    that runs again replaces what it wrote before and leaves one audit record.
    A load without rows adds no files to it.  Whether the table then holds rows is
    reported in ``run``/checks.

    The rows are worked out once, into a staging folder: spreading them over the
    days reads them twice.
    """
    spark = df.sparkSession
    init_audit(spark, f"{run}/audit")
    staged = f"{run}/staging/{target}/{uuid.uuid4().hex}"
    df.write.parquet(staged)
    landed = spark.read.schema(df.schema).parquet(staged)
    day, value = partition_column(df, date_column, "day")
    rows = landed if value is None else landed.withColumn(day, value)
    write_load(
        clustered(rows, [day, *spread_by]), f"{run}/{target}/load={load}", target, f"{run}/audit", partition_by=[day], source=load,
        context=context, load_id=f"{target} {load}",
    )
    table = spark.read.schema(df.schema).parquet(f"{run}/{target}").select(*df.columns)
    report_checks(spark, f"{run}/checks", [(target, "not_empty", EMPTY if table.isEmpty() else PASS)])
    return table


@dataclass(frozen=True)
class ZoneTable:
    """A zone's table under the folder ``run``, and how its loads change it.

    A FULL load (``refresh``) replaces the table, a DAILY one (``replace``) the
    rows of the keys that its batch holds.  An empty batch leaves the table as it
    is.  Every load is audited in ``run``/audit, and its non-empty and
    duplicate-key checks are reported in ``run``/checks.  A repeated key is
    reported, not refused: an article may have several versions.
    """

    run: str
    name: str
    schema: T.StructType
    unique_key: Sequence[str]
    partition_by: str | None = None
    context: LoadContext = NO_CONTEXT

    @property
    def path(self) -> str:
        return f"{self.run}/{self.name}"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_latest(spark, self.path, self.schema).select(*self.schema.names)

    def _write(self, df: DataFrame, mode: str) -> DataFrame:
        spark = df.sparkSession
        init_versions(spark, self.path)
        version = latest_id(spark, self.path)
        rows = _refresh(
            df.select(*self.schema.names), self.path, 0 if version is None else version + 1, self.name, f"{self.run}/audit",
            self.partition_by, self.unique_key, mode, self.context, may_empty=mode == "daily",
        )
        written = self.read(spark)
        verdicts = [(self.name, "not_empty", PASS if rows else EMPTY), (self.name, "unique", unique(written, self.unique_key))]
        report_checks(spark, f"{self.run}/checks", verdicts)
        return written

    def refresh(self, df: DataFrame) -> DataFrame:
        """Replace the whole table by ``df``; returns the table as it is then."""
        return self._write(df, "full")

    def replace(self, batch: DataFrame, keys: Sequence[str], changed: DataFrame | None = None) -> DataFrame:
        """Replace the rows whose ``keys`` the batch holds by the batch; returns the table as it is then.

        ``changed`` may name more keys whose rows go although the batch has none
        for them; there a NULL key means the rows without one, which else stay
        and pile up.  Without rows and keys nothing is written.
        """
        spark = batch.sparkSession
        staged = f"{self.run}/{self.name}_batch/{uuid.uuid4().hex}"
        batch.select(*self.schema.names).write.parquet(staged)
        landed = spark.read.schema(self.schema).parquet(staged)
        gone = (landed if changed is None else changed).select(*keys).distinct()
        if landed.isEmpty() and gone.isEmpty():
            skip_load(spark, f"{self.run}/audit", self.name, "daily", "empty batch: target kept", context=self.context)
            return self.read(spark)
        before = self.read(spark)
        same = [before[k] == gone[k] if changed is None else before[k].eqNullSafe(gone[k]) for k in keys]
        kept = before.join(gone, same, "left_anti").select(*self.schema.names)
        return self._write(kept.unionByName(landed), "daily")


def land(df: DataFrame, run: str, target: str, key: Sequence[str], partition_by: str | None = None, context: LoadContext = NO_CONTEXT) -> DataFrame:
    """Land a FULL zone load under ``run`` (see ``ZoneTable``) and return the table as it was written."""
    return ZoneTable(run, target, df.schema, key, partition_by, context).refresh(df)
