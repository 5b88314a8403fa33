"""The people registry: a CSV export dropped as a whole file, replacing the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.operators.loads import EmptyLoadError, write_load
from lamina.session import new_run_dir
from lamina.sources.csv_text import bind_columns, csv_records
from lamina.sources.tables import read_table

# The registry's 38 columns, in header order.
REGISTRY_COLUMNS = [
    "Name", "Institutions", "Departments", "Institution", "Institutional_Roles", "Interaction_Roles",
    "Workload", "Open_Tasks", "Productivity_Dashboard", "Google_Drive", "Contract", "Time_Off", "Timezone",
    "Affiliation", "Email", "ORCID", "GitHub", "Skype", "Decisions", "Full_Name", "Emergency_Contact",
    "EC_Email", "EC_Phone", "Projects", "Campaigns", "Tasks", "Events", "Talks_Leading_Author",
    "Talks_Coauthor", "Discussions", "Count_Total_Tasks", "Priority_Count", "Address", "Meetings", "Off_Time",
    "Reimbursements", "Related_to_Hardware_DB", "Hourly_Rate",
]
REGISTRY_SCHEMA = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
TARGET = "registry"


def newest_drop(drops: DataFrame) -> DataFrame:
    """The newest dropped file: greatest dropped_at, ties to the greatest file name."""
    newest = drops.agg(F.max(F.struct("dropped_at", "file_name")).alias("n")).select(
        F.col("n.dropped_at").alias("dropped_at"), F.col("n.file_name").alias("file_name")
    )
    return drops.join(newest, ["dropped_at", "file_name"], "left_semi")


def registry_rows(drops: DataFrame) -> DataFrame:
    """Every data record of the given files as registry rows."""
    return bind_columns(csv_records(drops), REGISTRY_COLUMNS)


def load_registry(drops: DataFrame, path: str, audit_path: str) -> int:
    """Overwrite the registry at ``path`` with the newest drop; audited, failed when it has no records."""
    newest = newest_drop(drops)
    try:
        return write_load(registry_rows(newest), path, TARGET, audit_path, fail_when_empty=True, source="newest drop")
    except EmptyLoadError:
        return 0


def registry_csv_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The registry as the newest dropped CSV file gives it, loaded and read back."""
    run = new_run_dir(spark, "registry")
    load_registry(read_table(spark, root, "csv_drops"), f"{run}/registry", f"{run}/audit")
    return spark.read.schema(REGISTRY_SCHEMA).parquet(f"{run}/registry")
