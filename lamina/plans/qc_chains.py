"""Quality-control protocols ordered along their previous/next links.

A protocol names the protocol it replaces (previous) and the one replacing it
(next).  Chains start at protocols with no previous id and follow the next ids
among protocols of the same subject, stopping at a missing id or a repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.operators.chains import reach_from_starts
from lamina.sources.tables import read_table


def protocols(qc_errors: DataFrame) -> DataFrame:
    """One row per DocDocId with its subject and links ('' as none).

    A protocol listed with different links takes its greatest
    (subject, previous, next) triple, so the choice does not depend on row order.
    """
    triple = F.struct(
        F.col("DocSubjectDocId").alias("subject"),
        F.coalesce("DocPrevDocId", F.lit("")).alias("prev"),
        F.coalesce("DocNextDocId", F.lit("")).alias("next"),
    )
    picked = qc_errors.where(F.col("DocDocId").isNotNull()).groupBy("DocDocId").agg(F.max(triple).alias("t"))
    return picked.select(
        "DocDocId",
        F.col("t.subject").alias("DocSubjectDocId"),
        F.nullif(F.col("t.prev"), F.lit("")).alias("prev"),
        F.nullif(F.col("t.next"), F.lit("")).alias("next"),
    )


def protocol_chains(qc_errors: DataFrame) -> DataFrame:
    """Each protocol's chain start, position and whether it ends its chain."""
    nodes = protocols(qc_errors).withColumn("is_start", F.col("prev").isNull())
    reach = reach_from_starts(nodes, "DocSubjectDocId", "DocDocId", "next", "is_start")
    return reach.select(
        "DocDocId",
        "DocSubjectDocId",
        F.col("reach_start").alias("chain_start"),
        F.col("reach_pos").cast("int").alias("chain_pos"),
        F.col("walk_ends").alias("is_latest"),
    )


def qc_protocol_chains(spark: SparkSession, root: str) -> DataFrame:
    return protocol_chains(read_table(spark, root, "qc_errors"))


# Reference SQL (DuckDB dialect): every walk from every start, step by step,
# then the smallest start per protocol; a protocol is latest when it is the
# last step of that start's walk.
QC_PROTOCOL_CHAINS_SQL = """
WITH RECURSIVE p AS (
  SELECT DocDocId AS id, t.subject AS subj, NULLIF(t.prev, '') AS prev, NULLIF(t.nxt, '') AS nxt
  FROM (
    SELECT DocDocId, max({'subject': DocSubjectDocId, 'prev': coalesce(DocPrevDocId, ''), 'nxt': coalesce(DocNextDocId, '')}) AS t
    FROM qc_errors WHERE DocDocId IS NOT NULL GROUP BY DocDocId
  )
), walk(start, id, pos, seen) AS (
  SELECT id, id, 0, [id] FROM p WHERE prev IS NULL
  UNION ALL
  SELECT w.start, q.id, w.pos + 1, list_append(w.seen, q.id)
  FROM walk w JOIN p cur ON cur.id = w.id JOIN p q ON q.id = cur.nxt AND q.subj = cur.subj
  WHERE NOT list_contains(w.seen, q.id)
), best AS (
  SELECT id, min(start) AS chain_start FROM walk GROUP BY id
), placed AS (
  SELECT b.id, b.chain_start, min(w.pos) AS chain_pos FROM best b JOIN walk w ON w.id = b.id AND w.start = b.chain_start
  GROUP BY b.id, b.chain_start
), last_step AS (
  SELECT start, max(pos) AS last_pos FROM walk GROUP BY start
)
SELECT p.id AS DocDocId, p.subj AS DocSubjectDocId, pl.chain_start, CAST(pl.chain_pos AS INTEGER) AS chain_pos,
       coalesce(pl.chain_pos = l.last_pos, false) AS is_latest
FROM p LEFT JOIN placed pl ON pl.id = p.id
LEFT JOIN last_step l ON l.start = pl.chain_start
"""
