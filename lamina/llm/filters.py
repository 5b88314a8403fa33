"""How text filters act together: what each removes alone, after others, and in every order.

Each document is reduced to the set of filters that it fails, and equal sets are
counted per part of the corpus.  Filters applied one after another walk the
lattice of subsets: a state is the set already applied, an edge applies one more
filter.  What an edge removes depends only on its state, so the few edges answer
for every order.  The orders through an edge are those that reach its state
times those that leave its end; with that weight an edge's removals add up to
the filter's Shapley value, and one order's steps are the edges on its path.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.texts import table
from lamina.session import new_run_dir

SEPARATORS = r"[\x20\x09-\x0D]+"
#: Fewest words of a document, least percentage of distinct words and highest percentage of capitals.
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 100, 80, 10
#: The filters' letters in the order of their bits: short, repetitive, shouting, markup, copied.
FILTERS = "ABCDE"
COPIED = 1 << FILTERS.index("E")
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """The filters that a text fails by itself, as bits; all but the one for copies."""
    words = F.filter(F.split(text, SEPARATORS), lambda w: w != "")
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
        100 * capitals.cast("long") > MAX_CAPITALS * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (language) and set of failed filters (``mask``), and how many of them are good or toxic.

    A text is a copy if a smaller doc_id has the same one.  The first id of each
    text is found by a partial-then-final minimum and met on text and id
    together, so a text that a third of all documents have is no hot key.
    Null texts and languages count as empty ones; a row without doc_id is never
    a copy and has no label.  Of repeated labels, one that says 1 counts.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("text_id"),
    )
    path = f"{new_run_dir(docs.sparkSession, 'filters')}/failures"
    judged.write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    known = rows.where(F.col("doc_id").isNotNull())
    firsts = known.groupBy("text_id").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(0))
    flags = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    met = known.join(firsts, ["text_id", "doc_id"], "left").join(flags, "doc_id", "left")
    marked = met.select("part", (F.col("mask") + F.coalesce("first", F.lit(COPIED))).alias("mask"), "good", "toxic")
    nameless = rows.where(F.col("doc_id").isNull()).select("part", "mask", F.lit(None).cast("int").alias("good"), F.lit(None).cast("int").alias("toxic"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return marked.unionByName(nameless).groupBy("part", "mask").agg(F.count(F.lit(1)).alias("docs"), total("good"), total("toxic"))


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """Per lattice state, the orders that reach it from no filter and those that lead on from it to all filters."""
    states = range(1 << filters)
    forward, backward = [0] * len(states), [0] * len(states)
    forward[0] = backward[-1] = 1
    for state in states:
        for bit in range(filters):
            if not state >> bit & 1:
                forward[state | 1 << bit] += forward[state]
    for state in reversed(states):
        for bit in range(filters):
            if not state >> bit & 1:
                backward[state] += backward[state | 1 << bit]
    return forward, backward


def edge_table(spark: SparkSession, filters: int) -> DataFrame:
    """Every edge (state, filter) with its number of orders, against every set of failed filters it can meet.

    ``kept``, ``removed``, ``redundant`` and ``unique_fails`` say what the edge does to a document with that set.
    """
    forward, backward = path_counts(filters)
    rows = []
    for state in range(1 << filters):
        for bit in range(filters):
            if state >> bit & 1:
                continue
            after = state | 1 << bit
            for mask in range(1 << filters):
                fails, gone = mask >> bit & 1, int(mask & state > 0)
                rows.append((mask, state, bit, forward[state] * backward[after], int(mask & after == 0), fails * (1 - gone), fails * gone, int(mask == 1 << bit)))
    return spark.createDataFrame(rows, "mask int, state int, filter int, orders long, kept int, removed int, redundant int, unique_fails int")


def order_table(spark: SparkSession, letters: str) -> DataFrame:
    """The edge that each step of each order takes."""
    rows = []
    for order in permutations(range(len(letters))):
        state = 0
        for step, bit in enumerate(order, 1):
            rows.append(("".join(letters[b] for b in order), step, state, bit))
            state |= 1 << bit
    return spark.createDataFrame(rows, "filter_order string, step int, state int, filter int")


def interactions(counts: DataFrame, letters: str = FILTERS) -> DataFrame:
    """Per part, order and step of the filters: the ``MEASURES`` and the filter's ``shapley`` sum over all orders.

    ``counts`` has part, mask, docs, good and toxic.  The tables made here grow
    with the number of filters alone (5 filters: 80 edges, 600 steps); a part has
    a row for every step, zeros included, and no documents give no rows.
    """
    spark = counts.sparkSession
    met = counts.join(F.broadcast(edge_table(spark, len(letters))), "mask")
    total = lambda value: F.sum(value).cast("long")
    edges = met.groupBy("part", "state", "filter", "orders").agg(
        *(total(F.col(m) * F.col("docs")).alias(m) for m in MEASURES[:4]),
        total(F.col("removed") * F.col("good")).alias("good_lost"), total(F.col("removed") * F.col("toxic")).alias("toxic_lost"),
    )
    shapley = edges.groupBy("part", "filter").agg(total(F.col("orders") * F.col("removed")).alias("shapley"))
    steps = edges.join(F.broadcast(order_table(spark, letters)), ["state", "filter"])
    return steps.join(shapley, ["part", "filter"]).select("part", "filter_order", "step", *MEASURES, "shapley")


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """The interaction of the five text filters over all documents, per language."""
    return interactions(failure_counts(table(spark, root, "documents"), table(spark, root, "labels")))
