"""Column lists and Spark schemas of the raw, trusted and mart tables.

Raw feed columns keep the statistics service's own names and are strings as
delivered, except the update date.  Tables are always read with these schemas
and written by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
L = T.LongType()
TS_NTZ = T.TimestampNTZType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _strings(names: str) -> list[tuple[str, T.DataType]]:
    return [(n.strip(), S) for n in names.split(",") if n.strip()]


PUB_STATS = _struct(
    *_strings("DocArticleUuid, DocName, DocDoi, DocUploadUser, DocUploadDate, DocUploadYear, DocUploadMonth, DocUpdateUser"),
    ("DocUpdateDate", D),
    *_strings(
        "DocUpdateYear, DocUpdateMonth, BibTitle, BibYear, BibSource, BibVolume, BibIssue, BibNumero, "
        "BibFirstPage, BibLastPage, ContPageCount, ContTreatCount, ContTreatCitCount, ContMatCitCount, "
        "ContFigCount, ContTabCount, ContBibRefCitCount"
    ),
)

PUB_AUTHORS = _struct(
    ("DocArticleUuid", S),
    ("DocUpdateDate", D),
    *_strings("AuthName, AuthAff, AuthEmail, AuthLsid, AuthOrcid, AuthUrl"),
)

TREATMENTS = _struct(
    *_strings("DocUuid, DocArticleUuid, DocUploadUser, DocUploadDate, DocUpdateUser"),
    ("DocUpdateDate", D),
    *_strings(
        "TaxKingdomEpithet, TaxPhylumEpithet, TaxClassEpithet, TaxOrderEpithet, TaxFamilyEpithet, "
        "TaxGenusEpithet, TaxSpeciesEpithet, TaxAuthName, TaxAuthYear, TaxStatus, TaxIsKey, "
        "CitTreatCitCount, CitBibRefCitCount, CitFigCitCount, CitTabCitCount, MatMatCitCount"
    ),
)

MATERIAL_CITATIONS = _struct(
    *_strings("DocUuid, DocArticleUuid"),
    ("DocUpdateDate", D),
    *_strings(
        "MatCitId, MatCitCountry, MatCitRegion, MatCitMunicipality, MatCitLongitude, MatCitLatitude, "
        "MatCitLongLatStatus, MatCitDate, MatCitCollector, MatCitCollectionCode, MatCitSpecimenCode, "
        "MatCitTypeStatus"
    ),
)

TREATMENT_CITATIONS = _struct(
    *_strings("DocUuid, DocArticleUuid"),
    ("DocUpdateDate", D),
    *_strings(
        "TreatCitCitId, TreatCitRank, TreatCitKingdomEpithet, TreatCitPhylumEpithet, TreatCitClassEpithet, "
        "TreatCitOrderEpithet, TreatCitFamilyEpithet, TreatCitGenusEpithet, TreatCitSpeciesEpithet, "
        "TreatCitAuthName, TreatCitAuthYear, TreatCitCitAuthor, TreatCitCitYear, TreatCitCitSource, "
        "TreatCitCitVolume, TreatCitCitPage, TreatCitCitRefString"
    ),
)

QC_ERRORS = _struct(
    *_strings("DocDocId, DocSubjectDocId, DocUpdateUser"),
    ("DocUpdateDate", D),
    *_strings(
        "DocUpdateYear, DocUpdateMonth, DocPrevDocId, DocNextDocId, DocErrors, DocErrorsRemoved, DocFalsePos, "
        "DocFalsePosAdded, DocErrorsBlocker, DocErrorsRemovedBlocker, DocFalsePosBlocker, "
        "DocFalsePosAddedBlocker, DocErrorsCritical, DocErrorsRemovedCritical, DocFalsePosCritical, "
        "DocFalsePosAddedCritical"
    ),
)

# The file status log: 14 descriptive columns, then the event time.
LOG_COLUMNS = [
    "publisher_full_name", "publisher_short_name", "scraper_name", "year", "volume", "issue",
    "start_page", "end_page", "publication_type", "doi", "first_author_surname", "link",
    "filename", "status",
]
STATUS_LOG = _struct(*[(c, S) for c in LOG_COLUMNS], ("inserted_at", TS_NTZ))
# Current state adds the constant source column before the time.
STATE_COLUMNS = LOG_COLUMNS + ["source", "inserted_at"]

TASK_EVENTS = _struct(
    *_strings("state, dag_id, task_id, run_id"),
    ("job_id", L),
    ("execution_date", TS),
    *_strings("owner, schedule_interval"),
    ("start_date", TS),
    ("end_date", TS),
    ("duration", T.DecimalType(38, 9)),
    ("try_number", L),
    ("max_tries", L),
    ("prev_attempted_tries", L),
    *_strings("log_url, log_filepath"),
)

FEED_RESPONSES = _struct(
    ("response_id", L),
    *_strings("feed, slice_start, slice_end"),
    ("requested_at", TS_NTZ),
    ("http_status", L),
    ("body", S),
)

PROPERTY_PAGES = _struct(
    ("page_id", L),
    *_strings("db_name, chain_id, start_cursor"),
    ("fetched_at", TS_NTZ),
    ("body", S),
)

SITE_PAGES = _struct(("url", S), ("fetched_at", TS_NTZ), ("html", S))

CSV_DROPS = _struct(("file_name", S), ("dropped_at", TS_NTZ), ("body", S))

# Answers of the file hosts, and files downloaded but not yet published.
FILE_RESPONSES = T.StructType([T.StructField("link", T.StringType()), T.StructField("body", T.StringType()), T.StructField("http_status", T.LongType())])
STORED_FILES = T.StructType([T.StructField("filename", T.StringType()), T.StructField("body", T.StringType()), T.StructField("stored_at", T.TimestampNTZType())])

RAW_TABLES: dict[str, T.StructType] = {
    "pub_stats": PUB_STATS,
    "pub_authors": PUB_AUTHORS,
    "treatments": TREATMENTS,
    "material_citations": MATERIAL_CITATIONS,
    "treatment_citations": TREATMENT_CITATIONS,
    "qc_errors": QC_ERRORS,
    "status_log": STATUS_LOG,
    "task_events": TASK_EVENTS,
    "feed_responses": FEED_RESPONSES,
    "property_pages": PROPERTY_PAGES,
    "site_pages": SITE_PAGES,
    "csv_drops": CSV_DROPS,
    "file_responses": FILE_RESPONSES,
    "stored_files": STORED_FILES,
}

# Which statistics feed lands in which raw table, and the key a delta replaces by.
FEEDS = {
    "publications_stats": ("pub_stats", "DocArticleUuid"),
    "publications_authors": ("pub_authors", "DocArticleUuid"),
    "treatments_stats": ("treatments", "DocUuid"),
    "materials_citation": ("material_citations", "MatCitId"),
    "treatment_citation": ("treatment_citations", "TreatCitCitId"),
    "eph_stats": ("qc_errors", "DocDocId"),
}

# Columns a feed's staging rows must be unique on before a merge.
STAGING_UNIQUE = {
    "publications_stats": ["DocArticleUuid"],
    "publications_authors": ["DocArticleUuid", "AuthName"],
    "treatments_stats": ["DocUuid"],
    "materials_citation": ["MatCitId"],
    "treatment_citation": ["TreatCitCitId"],
    "eph_stats": ["DocDocId"],
}

# Trusted publication table: raw name -> typed name, in the trusted column order.
TRUSTED_PUBLICATIONS = _struct(
    ("article_uuid", S), ("document_name", S), ("doi", S), ("upload_user", S), ("upload_date", D),
    ("update_user", S), ("update_date", D), ("title", S), ("year_published", S), ("publication", S),
    ("volume", S), ("issue", L), ("numero", L), ("first_page", L), ("last_page", L), ("num_pages", L),
    ("num_treatments", L), ("num_treat_citations", L), ("num_mat_citations", L), ("num_figures", L),
    ("num_tables", L), ("num_references", L),
)

# Raw measures that must be integers, in the order rejects report them.
INTEGER_MEASURES = [
    ("BibIssue", "issue"), ("BibNumero", "numero"), ("BibFirstPage", "first_page"),
    ("BibLastPage", "last_page"), ("ContPageCount", "num_pages"), ("ContTreatCount", "num_treatments"),
    ("ContTreatCitCount", "num_treat_citations"), ("ContMatCitCount", "num_mat_citations"),
    ("ContFigCount", "num_figures"), ("ContTabCount", "num_tables"), ("ContBibRefCitCount", "num_references"),
]

MART_COLUMNS = [
    "article_uuid", "title", "year_published", "num_treatments", "num_treat_citations",
    "num_mat_citations", "num_pages", "num_figures", "num_tables", "num_references",
]
