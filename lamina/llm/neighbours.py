"""Nearest neighbours by multiprobe p-stable hashing.

A vector's hash is the cell that random Gaussian projections, shifted and
divided by a width, put it in.  A query visits not only its own cell but also
cells next to it, in the order of how likely a neighbour lies there: the nearer
a query's projection is to a cell's border, the likelier the cell behind it.
All vectors of the visited cells of all tables are ranked by their exact
Euclidean distance.

Width and number of probes are fitted on a sample of at most ``SAMPLE`` vectors,
so that the expected recall there reaches ``RECALL``; every vector is indexed.
Cells are cut into blocks of limited size and so are the queries that visit a
cell, so a cell that holds a third of all vectors is many small pieces of work.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.llm.texts import table
from lamina.session import new_run_dir

TABLES = 2
PROJECTIONS = 6
SAMPLE = 4_000
RECALL = 0.97
#: Vectors and queries that meet at once.
BLOCK = 2_048


class Hashing(NamedTuple):
    """Projections and shifts of each table, the cell width, and how many cells a query visits in each."""

    planes: np.ndarray
    shifts: np.ndarray
    width: float
    probes: int

    def places(self, vectors: np.ndarray, t: int) -> np.ndarray:
        return vectors @ self.planes[t] / self.width + self.shifts[t]

    def cells(self, vectors: np.ndarray, t: int) -> np.ndarray:
        return cell_keys(np.floor(self.places(vectors, t)).astype(np.int64))

    def visited(self, vectors: np.ndarray, t: int, steps: np.ndarray) -> np.ndarray:
        """Cells that each query visits, likeliest first; ``steps`` lists the perturbations to choose from."""
        places = self.places(vectors, t)
        own = np.floor(places)
        inside = places - own
        below, above = inside**2, (1 - inside) ** 2
        cost = below @ (steps == -1).T + above @ (steps == 1).T
        nearest = np.argsort(cost, axis=1, kind="stable")[:, :self.probes]
        return cell_keys((own[:, None, :] + steps[nearest]).astype(np.int64))


def cell_keys(cells: np.ndarray) -> np.ndarray:
    """Cells as single numbers."""
    key = np.zeros(cells.shape[:-1], dtype=np.int64)
    for k in range(cells.shape[-1]):
        key = key * np.int64(1_000_003) + cells[..., k]
    return key


def perturbations(projections: int = PROJECTIONS) -> np.ndarray:
    """Every way to step down, stay or step up along each projection."""
    return np.array(list(itertools.product((0, -1, 1), repeat=projections)), dtype=np.int64)


def fit(sample: np.ndarray, k: int, seed: int = 11) -> Hashing:
    """Projections for vectors like the sample, with as many probes as its own nearest neighbours need."""
    rng = np.random.default_rng(seed)
    dim = sample.shape[1]
    planes, shifts = rng.normal(size=(TABLES, dim, PROJECTIONS)), rng.uniform(size=(TABLES, PROJECTIONS))
    spread = float(np.std(sample @ planes[0])) or 1.0
    steps = perturbations()
    hashing = Hashing(planes, shifts, 2.0 * spread, len(steps))
    queries = sample[:: max(1, len(sample) // 200)]
    squares = (sample**2).sum(axis=1)
    near = np.argsort(squares[None] - 2 * queries @ sample.T, axis=1)[:, 1:k + 1]
    rank = np.full(near.shape, len(steps))
    for t in range(TABLES):
        cells, visited = hashing.cells(sample, t), hashing.visited(queries, t, steps)
        same = visited[:, None, :] == cells[near][:, :, None]
        rank = np.minimum(rank, np.where(same.any(axis=2), same.argmax(axis=2), len(steps)))
    probes = int(np.quantile(rank, RECALL)) + 1 if rank.size else len(steps)
    return hashing._replace(probes=min(probes, len(steps)))


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, each from the differences themselves."""
    return np.stack([np.sqrt(((vectors - q) ** 2).sum(axis=1)) for q in queries])


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """Vectors that can be compared: not null, not zero, all components finite, with an id."""
    values = F.col(column)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & values.isNotNull() & finite & F.exists(values, lambda x: x != 0)).select(F.col(id_column).cast("long").alias("vec_id"), values.cast("array<double>").alias("v"))


def visits(vectors: DataFrame, hashing: Hashing, many: bool) -> DataFrame:
    """One row per vector and cell: its own cell in each table, or with ``many`` all that it visits as a query."""
    shared = vectors.sparkSession.sparkContext.broadcast(hashing)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = perturbations()
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                v = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                for t in range(TABLES):
                    cells = shared.value.visited(v, t, steps) if many else shared.value.cells(v, t)[:, None]
                    rows = part.take(pa.array(np.repeat(np.arange(part.num_rows), cells.shape[1])))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(cells.size, t, dtype=np.int32)), pa.array(cells.ravel()), *rows.columns], ["t", "cell", "vec_id", "v"])

    return vectors.select("vec_id", "v").mapInArrow(run, "t int, cell long, vec_id long, v array<double>")


def packed(rows: DataFrame, prefix: str) -> DataFrame:
    """Rows of each cell in blocks of about BLOCK: their ids, and their vectors end to end."""
    parts = rows.groupBy("t", "cell").agg((F.count("*") / BLOCK + 1).cast("int").alias("parts"))
    dealt = rows.join(parts, ["t", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    block = dealt.groupBy("t", "cell", "part").agg(F.collect_list(F.struct("vec_id", "v")).alias("rows"))
    return block.select("t", "cell", F.col("rows.vec_id").alias(f"{prefix}_ids"), F.flatten("rows.v").alias(f"{prefix}_values"))


def ranked(met: DataFrame, k: int) -> DataFrame:
    """The k nearest vectors of each query within each pair of blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, query_values, ids, values = (batch.column(c)[i].values.to_numpy() for c in ("query_ids", "query_values", "ids", "values"))
                vectors, out = values.reshape(len(ids), -1), []
                for query_id, score in zip(query_ids, distances(query_values.reshape(len(query_ids), -1), vectors), strict=True):
                    order = np.lexsort((ids, score))[:k + 1]
                    order = order[ids[order] != query_id][:k]
                    out.append((np.full(len(order), query_id), ids[order], score[order]))
                columns = [np.concatenate(c) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return met.select("query_ids", "query_values", F.col("row_ids").alias("ids"), F.col("row_values").alias("values")).mapInArrow(run, "query_id long, vec_id long, score double")


def low_hashed(vectors: DataFrame, ids: int, rows: int) -> DataFrame:
    """Vectors whose ids have the lowest hashes: about twice ``rows``, given about how many ids there are.

    The driver picks the lowest ``rows`` from what every task offers.  Without
    this each task would offer that many, however many tasks there are.
    """
    return vectors.where(F.xxhash64("vec_id") / F.lit(2.0**64) + 0.5 < 2 * rows / ids)


def meeting(index: DataFrame, visitors: DataFrame) -> DataFrame:
    """Blocks of the index with the blocks of queries that visit their cell.

    Each query is there once for every cell that it visits, which Spark can't
    foresee: it would take the queries for small and broadcast them.
    """
    return index.join(packed(visitors, "query").hint("merge"), ["t", "cell"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest of ``vectors`` (vec_id, v) found for each of ``queries``.

    Ties go to the smaller vec_id; a query does not find its own id.  A query
    whose visited cells hold fewer than k others is compared with all vectors.
    Repeated rows count once; vectors of another length than most take no part.
    """
    spark = vectors.sparkSession
    run_dir = new_run_dir(spark, "neighbours")
    usual = vectors.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("count"), F.approx_count_distinct("vec_id").alias("ids")).orderBy(F.desc("count"), "dim").first()
    result = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], result)
    same = lambda df: df.where(F.size("v") == usual["dim"]).dropDuplicates(["vec_id"])
    vectors, queries = same(vectors), same(queries)
    sample = low_hashed(vectors, usual["ids"], SAMPLE).orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    hashing = fit(np.stack(sample["v"]), k)

    packed(visits(vectors, hashing, many=False), "row").write.parquet(f"{run_dir}/index")
    index = spark.read.parquet(f"{run_dir}/index")
    met = meeting(index, visits(queries, hashing, many=True))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    best(ranked(met, k)).write.parquet(f"{run_dir}/found")
    found = spark.read.schema("query_id long, vec_id long, score double, rank int").parquet(f"{run_dir}/found")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti").withColumn("t", F.lit(0)).withColumn("cell", F.lit(0).cast("long"))
    rest = best(ranked(index.where("t = 0").join(packed(short, "query").drop("cell"), "t"), k))
    found = found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
    return found.unionByName(rest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = usable(table(spark, root, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
