"""The statistics service's six grouped queries, run over the landed feeds.

Each query names its output fields, grouping fields and filters; the counts
are summed as integers.  ``publication_stats_sliced`` applies the delta filters
(year, month and a date range on upload or update fields) before grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.functions.text import integer_or_null
from lamina.operators.stats import distinct_listing, grouped_counts
from lamina.sources.tables import read_table

PUBLICATION_DIMS = [
    "DocArticleUuid", "DocName", "DocDoi", "DocUploadUser", "DocUploadDate", "DocUploadYear",
    "DocUploadMonth", "DocUpdateUser", "DocUpdateDate", "DocUpdateYear", "DocUpdateMonth", "BibTitle",
    "BibYear", "BibSource", "BibVolume", "BibIssue", "BibNumero", "BibFirstPage", "BibLastPage",
]
PUBLICATION_MEASURES = [
    "ContPageCount", "ContTreatCount", "ContTreatCitCount", "ContMatCitCount", "ContFigCount",
    "ContTabCount", "ContBibRefCitCount",
]
TREATMENT_DIMS = [
    "DocUuid", "DocArticleUuid", "DocUploadUser", "DocUploadDate", "DocUpdateUser", "DocUpdateDate",
    "TaxKingdomEpithet", "TaxPhylumEpithet", "TaxClassEpithet", "TaxOrderEpithet", "TaxFamilyEpithet",
    "TaxGenusEpithet", "TaxSpeciesEpithet", "TaxAuthName", "TaxAuthYear", "TaxStatus", "TaxIsKey",
]
TREATMENT_MEASURES = ["CitTreatCitCount", "CitBibRefCitCount", "CitFigCitCount", "CitTabCitCount", "MatMatCitCount"]
ERROR_DIMS = ["DocDocId", "DocSubjectDocId", "DocUpdateUser", "DocUpdateDate", "DocPrevDocId", "DocNextDocId"]
ERROR_MEASURES = [
    "DocErrors", "DocErrorsRemoved", "DocFalsePos", "DocFalsePosAdded",
    "DocErrorsBlocker", "DocErrorsRemovedBlocker", "DocFalsePosBlocker", "DocFalsePosAddedBlocker",
    "DocErrorsCritical", "DocErrorsRemovedCritical", "DocFalsePosCritical", "DocFalsePosAddedCritical",
]

# Filter names a slice may carry, and the column each one reads.
SLICE_FIELDS = {
    "upload_year": "DocUploadYear",
    "upload_month": "DocUploadMonth",
    "update_year": "DocUpdateYear",
    "update_month": "DocUpdateMonth",
}
SLICE_RANGES = {"upload_date": "DocUploadDate", "update_date": "DocUpdateDate"}


def slice_filter(df: DataFrame, filters: dict | None) -> DataFrame:
    """AND of the slice's filters; unknown names are ignored, no filter keeps all rows.

    Year and month compare exactly as text ('08' does not match '8'); a date
    range ``(start, end)`` is inclusive at both ends.
    """
    cond = F.lit(True)
    for name, value in (filters or {}).items():
        if name in SLICE_FIELDS:
            cond = cond & (F.col(SLICE_FIELDS[name]) == F.lit(str(value)))
        elif name in SLICE_RANGES:
            start, end = value
            column = F.col(SLICE_RANGES[name])
            if name == "upload_date":
                cond = cond & column.between(F.lit(str(start)), F.lit(str(end)))
            else:
                cond = cond & column.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return df.where(cond)


def publication_statistics(pub_stats: DataFrame, filters: dict | None = None) -> DataFrame:
    """Per-article statistics: 19 descriptive fields and seven summed counts, by upload date."""
    stats = grouped_counts(slice_filter(pub_stats, filters), PUBLICATION_DIMS, PUBLICATION_MEASURES)
    return stats.orderBy("DocUploadDate")


def publication_stats(spark: SparkSession, root: str) -> DataFrame:
    """The unfiltered per-article statistics query."""
    return publication_statistics(read_table(spark, root, "pub_stats"))


# The finest backfill slice: one day-range of August 2021 on update fields.
AUGUST_2021_SLICE = {
    "update_year": "2021",
    "update_month": "8",
    "update_date": (dt.date(2021, 8, 1), dt.date(2021, 8, 31)),
}


def publication_stats_sliced(spark: SparkSession, root: str) -> DataFrame:
    """Per-article statistics of one delta slice (update year, month and date range)."""
    return publication_statistics(read_table(spark, root, "pub_stats"), AUGUST_2021_SLICE)


def author_listing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct article-author rows; all eight author fields are grouping fields."""
    return distinct_listing(read_table(spark, root, "pub_authors"))


def treatment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-treatment statistics by taxonomy and document fields with five citation counts."""
    return grouped_counts(read_table(spark, root, "treatments"), TREATMENT_DIMS, TREATMENT_MEASURES)


def material_citation_listing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct specimen citations with place, coordinates and collector."""
    return distinct_listing(read_table(spark, root, "material_citations"))


def treatment_citation_listing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cited-taxon and cited-source rows of treatment citations."""
    return distinct_listing(read_table(spark, root, "treatment_citations"))


def error_protocol_statistics(qc_errors: DataFrame) -> DataFrame:
    """Quality-control statistics per protocol; year and month come from the update date."""
    sums = grouped_counts(qc_errors, ERROR_DIMS, ERROR_MEASURES)
    date = F.col("DocUpdateDate")
    return sums.select(
        *ERROR_DIMS,
        F.year(date).cast("string").alias("DocUpdateYear"),
        F.month(date).cast("string").alias("DocUpdateMonth"),
        *ERROR_MEASURES,
    )


def error_protocol_stats(spark: SparkSession, root: str) -> DataFrame:
    return error_protocol_statistics(read_table(spark, root, "qc_errors"))


def qc_error_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly errors found, fixed and false positives, with the share of errors removed."""
    qc = read_table(spark, root, "qc_errors").distinct()
    monthly = qc.groupBy(F.trunc("DocUpdateDate", "month").alias("month")).agg(
        F.count_distinct("DocDocId").alias("protocols"),
        F.sum(integer_or_null("DocErrors")).alias("errors"),
        F.sum(integer_or_null("DocErrorsRemoved")).alias("removed"),
        F.sum(integer_or_null("DocFalsePos")).alias("false_pos"),
        F.sum(integer_or_null("DocErrorsBlocker")).alias("blocker_errors"),
        F.sum(integer_or_null("DocErrorsCritical")).alias("critical_errors"),
    )
    rate = F.when(F.col("errors") != 0, F.col("removed").cast("double") / F.col("errors").cast("double"))
    return monthly.withColumn("removal_rate", rate)


def _int_sum_sql(name: str) -> str:
    return f"sum(CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN TRY_CAST({name} AS BIGINT) END) AS {name}"


def _grouped_sql(table: str, dims: list[str], measures: list[str], where: str = "TRUE") -> str:
    return (
        f"SELECT {', '.join(dims)}, {', '.join(_int_sum_sql(m) for m in measures)} "
        f"FROM (SELECT DISTINCT * FROM {table} WHERE {where}) GROUP BY ALL"
    )


# Reference SQL for the statistics queries (DuckDB dialect, tables as views).
PUBLICATION_STATS_SQL = _grouped_sql("pub_stats", PUBLICATION_DIMS, PUBLICATION_MEASURES)
PUBLICATION_STATS_SLICED_SQL = _grouped_sql(
    "pub_stats", PUBLICATION_DIMS, PUBLICATION_MEASURES,
    "DocUpdateYear = '2021' AND DocUpdateMonth = '8' AND DocUpdateDate BETWEEN DATE '2021-08-01' AND DATE '2021-08-31'",
)
TREATMENT_STATS_SQL = _grouped_sql("treatments", TREATMENT_DIMS, TREATMENT_MEASURES)
AUTHOR_LISTING_SQL = "SELECT DISTINCT * FROM pub_authors"
MATERIAL_CITATION_LISTING_SQL = "SELECT DISTINCT * FROM material_citations"
TREATMENT_CITATION_LISTING_SQL = "SELECT DISTINCT * FROM treatment_citations"
ERROR_PROTOCOL_STATS_SQL = (
    f"SELECT {', '.join(ERROR_DIMS)}, CAST(year(DocUpdateDate) AS VARCHAR) AS DocUpdateYear, "
    f"CAST(month(DocUpdateDate) AS VARCHAR) AS DocUpdateMonth, {', '.join(_int_sum_sql(m) for m in ERROR_MEASURES)} "
    f"FROM (SELECT DISTINCT * FROM qc_errors) GROUP BY ALL"
)
QC_ERROR_TREND_SQL = """
SELECT CAST(date_trunc('month', DocUpdateDate) AS DATE) AS month,
       count(DISTINCT DocDocId) AS protocols,
       sum(CASE WHEN regexp_full_match(DocErrors, '[+-]?[0-9]+') THEN CAST(DocErrors AS BIGINT) END) AS errors,
       sum(CASE WHEN regexp_full_match(DocErrorsRemoved, '[+-]?[0-9]+') THEN CAST(DocErrorsRemoved AS BIGINT) END) AS removed,
       sum(CASE WHEN regexp_full_match(DocFalsePos, '[+-]?[0-9]+') THEN CAST(DocFalsePos AS BIGINT) END) AS false_pos,
       sum(CASE WHEN regexp_full_match(DocErrorsBlocker, '[+-]?[0-9]+') THEN CAST(DocErrorsBlocker AS BIGINT) END) AS blocker_errors,
       sum(CASE WHEN regexp_full_match(DocErrorsCritical, '[+-]?[0-9]+') THEN CAST(DocErrorsCritical AS BIGINT) END) AS critical_errors,
       CAST(removed AS DOUBLE) / NULLIF(errors, 0) AS removal_rate
FROM (SELECT DISTINCT * FROM qc_errors)
GROUP BY 1
"""
