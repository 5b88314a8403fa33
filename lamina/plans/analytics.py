"""Dashboard analytics over the raw feeds: specimens, taxa, authors and articles.

Names and epithets arrive with mixed case and stray blanks, so each query
normalizes them the same way before grouping.  Distinct counts run as a
distinct on (group, id) followed by a count, both partially aggregated before
the shuffle, so a hot article or journal never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.functions.text import (
    DECIMAL_TEXT,
    blank_to_null,
    capitalized,
    collapsed_upper,
    integer_or_null,
    non_empty,
    trimmed_lower,
)
from lamina.sources.tables import read_table

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(c) -> F.Column:
    """A 'YYYY-MM-DD' text as a date; NULL when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def ranked_top(counts: DataFrame, value: str, label: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties by ``label``, ranked 1..n."""
    top = counts.orderBy(F.desc(value), F.asc(label)).limit(n)
    order = Window.orderBy(F.desc(value), F.asc(label))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), label, value)


def specimen_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cited specimens per country and type status, case and blanks merged."""
    mc = read_table(spark, root, "material_citations")
    keyed = mc.select(
        trimmed_lower("MatCitCountry").alias("country"),
        trimmed_lower("MatCitTypeStatus").alias("type_status"),
        "MatCitId",
    ).distinct()
    return keyed.groupBy("country", "type_status").agg(F.count("MatCitId").alias("specimens"))


def coordinate_class(lon, lat) -> F.Column:
    lon, lat = F.trim(F.col(lon)), F.trim(F.col(lat))
    missing = lon.isNull() | lat.isNull() | (lon == "") | (lat == "")
    plain = lon.rlike(DECIMAL_TEXT) & lat.rlike(DECIMAL_TEXT)
    in_range = (F.abs(lon.try_cast("double")) <= 180) & (F.abs(lat.try_cast("double")) <= 90)
    return (
        F.when(missing, "missing")
        .when(plain & in_range, "valid")
        .when(plain, "out_of_range")
        .otherwise("unparseable")
    )


def coordinate_quality(spark: SparkSession, root: str) -> DataFrame:
    """Specimen coordinates classed as valid, missing, out of range or unparseable."""
    mc = read_table(spark, root, "material_citations").distinct()
    classed = mc.withColumn("quality", coordinate_class("MatCitLongitude", "MatCitLatitude"))
    return classed.groupBy("quality").agg(
        F.count_distinct("MatCitId").alias("citations"), F.count(F.lit(1)).alias("rows")
    )


def top_collectors(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The collectors with the most distinct cited specimens; joint collectors split at ' & '."""
    mc = read_table(spark, root, "material_citations")
    names = mc.select(F.explode(F.split("MatCitCollector", " & ")).alias("collector"), "MatCitId")
    names = names.select(F.trim("collector").alias("collector"), "MatCitId").where(non_empty("collector"))
    counts = names.distinct().groupBy("collector").agg(F.count("MatCitId").alias("specimens"))
    return ranked_top(counts, "specimens", "collector", n)


def cited_taxon(genus: str, species: str) -> F.Column:
    g = capitalized(genus)
    s = F.lower(F.trim(F.col(species)))
    return F.when(non_empty(s), F.concat(g, F.lit(" "), s)).otherwise(g)


def most_cited_taxa(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The taxa most often cited by treatments (distinct citations), ranked."""
    tc = read_table(spark, root, "treatment_citations")
    keyed = tc.where(non_empty(capitalized("TreatCitGenusEpithet"))).select(
        cited_taxon("TreatCitGenusEpithet", "TreatCitSpeciesEpithet").alias("taxon"), "TreatCitCitId"
    )
    counts = keyed.distinct().groupBy("taxon").agg(F.count("TreatCitCitId").alias("citations"))
    return ranked_top(counts, "citations", "taxon", n)


def author_orcid_variants(spark: SparkSession, root: str) -> DataFrame:
    """ORCID identifiers written with more than one author name spelling."""
    pa = read_table(spark, root, "pub_authors")
    spelled = (
        pa.select(F.trim("AuthOrcid").alias("orcid"), "AuthName")
        .where(non_empty("orcid") & F.col("AuthName").isNotNull())
        .distinct()
    )
    grouped = spelled.groupBy("orcid").agg(
        F.count("AuthName").alias("spellings"),
        F.sort_array(F.collect_list("AuthName")).alias("names"),
        F.count_distinct(collapsed_upper("AuthName")).alias("normalized_names"),
    )
    return grouped.where(F.col("spellings") > 1)


def author_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Articles and ORCID identifiers per author, across case and blank variants of the name."""
    pa = read_table(spark, root, "pub_authors")
    keyed = pa.select(
        collapsed_upper("AuthName").alias("author"),
        "DocArticleUuid",
        F.nullif(F.trim("AuthOrcid"), F.lit("")).alias("orcid"),
    ).where(F.col("author").isNotNull())
    return keyed.groupBy("author").agg(
        F.count_distinct("DocArticleUuid").alias("articles"), F.count_distinct("orcid").alias("orcids")
    )


def taxonomy_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Genera that treatments place in more than one family."""
    tr = read_table(spark, root, "treatments")
    keyed = tr.select(
        capitalized("TaxGenusEpithet").alias("genus"), capitalized("TaxFamilyEpithet").alias("family"), "DocUuid"
    ).where(non_empty("genus") & non_empty("family"))
    families = keyed.select("genus", "family").distinct().groupBy("genus").agg(
        F.sort_array(F.collect_list("family")).alias("families")
    ).where(F.size("families") > 1)
    treatments = keyed.select("genus", "DocUuid").distinct().groupBy("genus").agg(
        F.count("DocUuid").alias("treatments")
    )
    return families.join(treatments, "genus")


def doi_collisions(spark: SparkSession, root: str) -> DataFrame:
    """DOIs (case-insensitive) attached to more than one article."""
    ps = read_table(spark, root, "pub_stats")
    keyed = ps.select(F.lower(F.trim("DocDoi")).alias("doi"), "DocArticleUuid").where(non_empty("doi")).distinct()
    counts = keyed.groupBy("doi").agg(F.count("DocArticleUuid").alias("articles")).where(F.col("articles") > 1)
    lists = keyed.join(counts.select("doi"), "doi", "left_semi").groupBy("doi").agg(
        F.sort_array(F.collect_list("DocArticleUuid")).alias("article_uuids")
    )
    return counts.join(lists, "doi")


def article_versions(spark: SparkSession, root: str) -> DataFrame:
    """Raw versions per article, their update-date span and distinct titles."""
    versions = read_table(spark, root, "pub_stats").distinct()
    return versions.groupBy("DocArticleUuid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("DocUpdateDate").alias("first_update"),
        F.max("DocUpdateDate").alias("last_update"),
        F.count_distinct("BibTitle").alias("titles"),
    )


def declared_counts(pub_stats: DataFrame) -> DataFrame:
    """Per article, the treatment and specimen counts of its newest version.

    Rows with the greatest update date win (NULL dates only when no date
    exists); among them the greatest integer value.  One aggregate per
    (article, date), then a max over a struct picks the newest group.
    """
    per_date = pub_stats.groupBy("DocArticleUuid", "DocUpdateDate").agg(
        F.max(integer_or_null("ContTreatCount")).alias("t"), F.max(integer_or_null("ContMatCitCount")).alias("m")
    )
    newest = per_date.groupBy("DocArticleUuid").agg(
        F.max(F.struct(F.col("DocUpdateDate").isNotNull().alias("dated"), "DocUpdateDate", "t", "m")).alias("v")
    )
    return newest.select(
        "DocArticleUuid", F.col("v.t").alias("declared_treatments"), F.col("v.m").alias("declared_specimens")
    )


def article_content_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Declared treatment and specimen counts of each article against what the feeds delivered."""
    declared = declared_counts(read_table(spark, root, "pub_stats"))
    treatments = (
        read_table(spark, root, "treatments").select("DocArticleUuid", "DocUuid").distinct()
        .groupBy("DocArticleUuid").agg(F.count(F.lit(1)).alias("found_treatments"))
    )
    specimens = (
        read_table(spark, root, "material_citations").select("DocArticleUuid", "MatCitId").distinct()
        .groupBy("DocArticleUuid").agg(F.count(F.lit(1)).alias("found_specimens"))
    )
    joined = declared.join(treatments, "DocArticleUuid", "left").join(specimens, "DocArticleUuid", "left")
    return joined.select(
        "DocArticleUuid",
        "declared_treatments",
        F.coalesce("found_treatments", F.lit(0)).alias("found_treatments"),
        "declared_specimens",
        F.coalesce("found_specimens", F.lit(0)).alias("found_specimens"),
        (F.col("declared_treatments") == F.coalesce("found_treatments", F.lit(0))).alias("treatments_match"),
    )


def journal_monthly_output(spark: SparkSession, root: str) -> DataFrame:
    """Articles, treatments and specimens per journal and upload month."""
    ps = read_table(spark, root, "pub_stats")
    groups = ps.select(
        blank_to_null("BibSource").alias("journal"),
        F.trunc(iso_date("DocUploadDate"), "month").alias("month"),
        "DocArticleUuid",
    ).distinct()
    # One tagged union of (group, kind, id) and a single aggregate: NULL journals
    # and months stay groups of their own, with no join on nullable keys.
    parts = [groups.select("journal", "month", F.lit("a").alias("kind"), F.col("DocArticleUuid").alias("id"))]
    for table, id_col, kind in (("treatments", "DocUuid", "t"), ("material_citations", "MatCitId", "m")):
        ids = read_table(spark, root, table).select("DocArticleUuid", id_col).distinct()
        parts.append(
            groups.join(ids, "DocArticleUuid").select("journal", "month", F.lit(kind).alias("kind"), F.col(id_col).alias("id"))
        )
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return tagged.groupBy("journal", "month").agg(
        F.count(F.when(F.col("kind") == "a", 1)).alias("articles"),
        F.count(F.when(F.col("kind") == "t", 1)).alias("treatments"),
        F.count(F.when(F.col("kind") == "m", 1)).alias("specimens"),
    )


def new_taxa_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Newly described species ('sp. nov.') per family and upload year."""
    tr = read_table(spark, root, "treatments").where(F.col("TaxStatus") == "sp. nov.")
    keyed = tr.select(
        F.substring("DocUploadDate", 1, 4).try_cast("int").alias("year"),
        capitalized("TaxFamilyEpithet").alias("family"),
        "DocUuid",
    )
    return keyed.distinct().groupBy("year", "family").agg(F.count("DocUuid").alias("new_species"))


def journal_species(spark: SparkSession, root: str) -> DataFrame:
    """(journal, species) pairs: every journal an article names, every species it treats."""
    journals = (
        read_table(spark, root, "pub_stats")
        .select(F.col("BibSource").alias("journal"), "DocArticleUuid")
        .where(non_empty("journal"))
        .distinct()
    )
    genus, epithet = capitalized("TaxGenusEpithet"), F.lower(F.trim("TaxSpeciesEpithet"))
    species = (
        read_table(spark, root, "treatments")
        .where(non_empty(genus) & non_empty(epithet))
        .select("DocArticleUuid", F.concat(genus, F.lit(" "), epithet).alias("species"))
        .distinct()
    )
    return journals.join(species, "DocArticleUuid").select("journal", "species")


def approx_distinct_species_per_journal(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct species per journal (relative error ``rsd``)."""
    pairs = journal_species(spark, root)
    return pairs.groupBy("journal").agg(
        F.approx_count_distinct("species", rsd).cast("double").alias("species_estimate")
    )


def approx_upload_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of upload-to-update days per journal."""
    ps = read_table(spark, root, "pub_stats").distinct()
    lags = ps.select(
        F.col("BibSource").alias("journal"),
        F.datediff("DocUpdateDate", iso_date("DocUploadDate")).alias("lag"),
    ).where(non_empty("journal") & F.col("lag").isNotNull() & (F.col("lag") >= 0))
    return lags.groupBy("journal").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("lag", 0.9, accuracy).cast("double").alias("p90"),
    )


# Reference SQL (DuckDB dialect) for the exact analytics queries.
SPECIMEN_COUNTRY_COUNTS_SQL = """
SELECT NULLIF(lower(trim(MatCitCountry)), '') AS country, NULLIF(lower(trim(MatCitTypeStatus)), '') AS type_status,
       count(DISTINCT MatCitId) AS specimens
FROM material_citations GROUP BY 1, 2
"""

COORDINATE_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM material_citations),
c AS (
  SELECT *, trim(MatCitLongitude) AS lon, trim(MatCitLatitude) AS lat FROM d
)
SELECT CASE
         WHEN lon IS NULL OR lat IS NULL OR lon = '' OR lat = '' THEN 'missing'
         WHEN regexp_full_match(lon, '[+-]?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(lat, '[+-]?[0-9]+(\\.[0-9]+)?')
           THEN CASE WHEN abs(CAST(lon AS DOUBLE)) <= 180 AND abs(CAST(lat AS DOUBLE)) <= 90 THEN 'valid' ELSE 'out_of_range' END
         ELSE 'unparseable' END AS quality,
       count(DISTINCT MatCitId) AS citations, count(*) AS rows
FROM c GROUP BY 1
"""

TOP_COLLECTORS_SQL = """
WITH names AS (
  SELECT trim(unnest(string_split(MatCitCollector, ' & '))) AS collector, MatCitId FROM material_citations
), counts AS (
  SELECT collector, count(DISTINCT MatCitId) AS specimens FROM names WHERE collector <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY specimens DESC, collector) AS INTEGER) AS rank, collector, specimens
FROM counts ORDER BY specimens DESC, collector LIMIT 20
"""

MOST_CITED_TAXA_SQL = """
WITH t AS (
  SELECT upper(substr(trim(TreatCitGenusEpithet), 1, 1)) || lower(substr(trim(TreatCitGenusEpithet), 2)) AS genus,
         lower(trim(TreatCitSpeciesEpithet)) AS species, TreatCitCitId
  FROM treatment_citations
), counts AS (
  SELECT CASE WHEN species IS NOT NULL AND species <> '' THEN genus || ' ' || species ELSE genus END AS taxon,
         count(DISTINCT TreatCitCitId) AS citations
  FROM t WHERE genus IS NOT NULL AND genus <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY citations DESC, taxon) AS INTEGER) AS rank, taxon, citations
FROM counts ORDER BY citations DESC, taxon LIMIT 50
"""

AUTHOR_PRODUCTIVITY_SQL = """
SELECT NULLIF(upper(trim(regexp_replace(AuthName, '\\s+', ' ', 'g'))), '') AS author,
       count(DISTINCT DocArticleUuid) AS articles,
       count(DISTINCT NULLIF(trim(AuthOrcid), '')) AS orcids
FROM pub_authors WHERE author IS NOT NULL GROUP BY 1
"""

AUTHOR_ORCID_VARIANTS_SQL = """
SELECT trim(AuthOrcid) AS orcid, count(DISTINCT AuthName) AS spellings,
       list_sort(list(DISTINCT AuthName)) AS names,
       count(DISTINCT NULLIF(upper(trim(regexp_replace(AuthName, '\\s+', ' ', 'g'))), '')) AS normalized_names
FROM pub_authors
WHERE AuthOrcid IS NOT NULL AND trim(AuthOrcid) <> '' AND AuthName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT AuthName) > 1
"""

TAXONOMY_CONFLICTS_SQL = """
WITH t AS (
  SELECT upper(substr(trim(TaxGenusEpithet), 1, 1)) || lower(substr(trim(TaxGenusEpithet), 2)) AS genus,
         upper(substr(trim(TaxFamilyEpithet), 1, 1)) || lower(substr(trim(TaxFamilyEpithet), 2)) AS family, DocUuid
  FROM treatments
)
SELECT genus, list_sort(list(DISTINCT family)) AS families, count(DISTINCT DocUuid) AS treatments
FROM t WHERE genus <> '' AND family <> '' GROUP BY 1 HAVING count(DISTINCT family) > 1
"""

DOI_COLLISIONS_SQL = """
SELECT lower(trim(DocDoi)) AS doi, count(DISTINCT DocArticleUuid) AS articles,
       list_sort(list(DISTINCT DocArticleUuid)) AS article_uuids
FROM pub_stats WHERE DocDoi IS NOT NULL AND trim(DocDoi) <> ''
GROUP BY 1 HAVING count(DISTINCT DocArticleUuid) > 1
"""

ARTICLE_VERSIONS_SQL = """
SELECT DocArticleUuid, count(*) AS versions, min(DocUpdateDate) AS first_update,
       max(DocUpdateDate) AS last_update, count(DISTINCT BibTitle) AS titles
FROM (SELECT DISTINCT * FROM pub_stats) GROUP BY 1
"""

ARTICLE_CONTENT_RECONCILIATION_SQL = """
WITH p AS (
  SELECT DocArticleUuid, DocUpdateDate,
         CASE WHEN regexp_full_match(ContTreatCount, '[+-]?[0-9]+') THEN TRY_CAST(ContTreatCount AS BIGINT) END AS t,
         CASE WHEN regexp_full_match(ContMatCitCount, '[+-]?[0-9]+') THEN TRY_CAST(ContMatCitCount AS BIGINT) END AS m
  FROM pub_stats
), newest AS (
  SELECT DocArticleUuid, max(DocUpdateDate) AS d FROM p GROUP BY 1
), declared AS (
  SELECT p.DocArticleUuid, max(t) AS declared_treatments, max(m) AS declared_specimens
  FROM p JOIN newest n ON p.DocArticleUuid = n.DocArticleUuid
   AND (p.DocUpdateDate = n.d OR (n.d IS NULL AND p.DocUpdateDate IS NULL))
  GROUP BY 1
), ft AS (SELECT DocArticleUuid, count(DISTINCT DocUuid) AS c FROM treatments GROUP BY 1),
fs AS (SELECT DocArticleUuid, count(DISTINCT MatCitId) AS c FROM material_citations GROUP BY 1)
SELECT d.DocArticleUuid, declared_treatments, coalesce(ft.c, 0) AS found_treatments,
       declared_specimens, coalesce(fs.c, 0) AS found_specimens,
       declared_treatments = coalesce(ft.c, 0) AS treatments_match
FROM declared d LEFT JOIN ft USING (DocArticleUuid) LEFT JOIN fs USING (DocArticleUuid)
"""

JOURNAL_MONTHLY_OUTPUT_SQL = """
WITH g AS (
  SELECT DISTINCT NULLIF(BibSource, '') AS journal,
         CAST(date_trunc('month', CASE WHEN regexp_full_match(DocUploadDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                       THEN TRY_CAST(DocUploadDate AS DATE) END) AS DATE) AS month,
         DocArticleUuid
  FROM pub_stats
)
SELECT journal, month, count(DISTINCT g.DocArticleUuid) AS articles,
       (SELECT count(DISTINCT t.DocUuid) FROM treatments t JOIN g g2 ON t.DocArticleUuid = g2.DocArticleUuid
         WHERE g2.journal IS NOT DISTINCT FROM g.journal AND g2.month IS NOT DISTINCT FROM g.month) AS treatments,
       (SELECT count(DISTINCT m.MatCitId) FROM material_citations m JOIN g g3 ON m.DocArticleUuid = g3.DocArticleUuid
         WHERE g3.journal IS NOT DISTINCT FROM g.journal AND g3.month IS NOT DISTINCT FROM g.month) AS specimens
FROM g GROUP BY journal, month
"""

NEW_TAXA_PER_YEAR_SQL = """
SELECT TRY_CAST(substr(DocUploadDate, 1, 4) AS INTEGER) AS year,
       upper(substr(trim(TaxFamilyEpithet), 1, 1)) || lower(substr(trim(TaxFamilyEpithet), 2)) AS family,
       count(DISTINCT DocUuid) AS new_species
FROM treatments WHERE TaxStatus = 'sp. nov.' GROUP BY 1, 2
"""
