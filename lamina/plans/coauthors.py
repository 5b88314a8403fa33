"""Author pairs who published at least two articles together.

Authors are compared by their normalized name (trimmed, blanks collapsed,
upper-cased).  Every article lists each of its pairs once, and pairs are counted
with partial sums on the map side.  An article's authors are dealt into blocks of
about ``BLOCK`` by their hash, and its pairs are listed per pair of blocks, so a
very wide article is many small pieces of work instead of one key.

Only authors with at least two articles, and articles with at least two such
authors, take part at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.functions.text import collapsed_upper
from lamina.sources.tables import read_table

# Authors of an article that are paired with each other in one piece of work.
BLOCK = 64


def authorships(pub_authors: DataFrame) -> DataFrame:
    """Distinct (article, normalized author) rows."""
    return (
        pub_authors.select(F.col("DocArticleUuid").alias("article"), collapsed_upper("AuthName").alias("author"))
        .where(F.col("author").isNotNull() & F.col("article").isNotNull())
        .distinct()
    )


def pairs_sharing(ab: DataFrame, min_shared: int = 2, block: int = BLOCK) -> DataFrame:
    """(author_a, author_b, shared_articles) with author_a < author_b and at least ``min_shared`` articles."""
    active = ab.groupBy("author").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    ab = ab.join(active.select("author"), "author", "left_semi")
    blocks = F.ceil(F.count(F.lit(1)) / block).cast("int")
    width = ab.groupBy("article").agg(F.count(F.lit(1)).alias("width"), blocks.alias("blocks")).where(F.col("width") >= 2)
    dealt = ab.join(width, "article").select("article", "author", F.pmod(F.hash("author"), F.col("blocks")).alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    left = dealt.select("article", F.col("own").alias("i"), F.col("other").alias("j"), F.col("author").alias("author_a"))
    right = dealt.select("article", F.col("other").alias("i"), F.col("own").alias("j"), F.col("author").alias("author_b"))
    pairs = left.join(right, ["article", "i", "j"]).where(F.col("author_a") < F.col("author_b"))
    return pairs.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).cast("bigint").alias("shared_articles")).where(F.col("shared_articles") >= min_shared)


def coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pairs_sharing(authorships(read_table(spark, root, "pub_authors")))


# Reference SQL (DuckDB dialect): every pair on every article, counted.
COAUTHOR_PAIRS_SQL = """
WITH ab AS (
  SELECT DISTINCT DocArticleUuid AS article, NULLIF(upper(trim(regexp_replace(AuthName, '\\s+', ' ', 'g'))), '') AS author
  FROM pub_authors
)
SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.article) AS shared_articles
FROM ab a JOIN ab b ON a.article = b.article AND a.author < b.author
WHERE a.author IS NOT NULL AND b.author IS NOT NULL AND a.article IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT a.article) >= 2
"""
