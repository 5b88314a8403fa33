"""Connected components of a large graph, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lamina.session import new_run_dir


def components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node that each node of ``edges`` (a, b) reaches.

    Each round hangs every node's larger neighbours on its smallest neighbour,
    then its smaller ones; both keep the graph connected as it was and shorten
    all paths, until every node hangs on its component's smallest.  Each round
    is written to the shared folder, so no plan and no lost executor reaches
    back further than one round.
    """
    spark = edges.sparkSession
    run_dir = new_run_dir(spark, "components")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before, round_no = None, 0
    while True:
        path = f"{run_dir}/{round_no}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before, round_no = state, round_no + 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = hung.union(lower.select("a", "m")).distinct()
