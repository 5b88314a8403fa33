"""Near-duplicate documents: a Jaccard self-join of word-shingle sets by T-occurrence search.

Two sets of n and m shingles reach a similarity of p percent only if they share
T = ceil(p (n + m) / (100 + p)) shingles.  As in DivideSkip, a document's
shingles are divided by how common they are.  The inverted lists of its rarest
ones are short and are merged (here by Spark's shuffle on the shingle); those of
its T - 1 most common ones are long and are never read.  What the merge finds is
probed in the long part by binary search, which gives the exact overlap.

How common a shingle is decides only the order, never the result, so it may be
estimated: shingles repeated within a batch are counted, and the others are
ordered by how common their words are.

Equal sets are one node of the join, whatever their number.  A list first meets
only its pivot, the document with the fewest rarer shingles; members of a large
group of near copies are joined that way without all their pairs.  Then every
pair of a list that is not yet in one component is tried, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.bitmaps import bitmap, may_hold
from lamina.llm.components import components
from lamina.llm.texts import Block, Words, blocks, mix, table, words
from lamina.session import new_run_dir

#: Words and shingles whose frequency every task knows.
COMMON = 1 << 16
#: Shingles that a task holds at once while it looks for frequent ones.
HELD_SHINGLES = 1 << 21
#: Bits that tell early how much two sets differ; those of sets with over LARGE shingles soon all differ, so these have wider ones too.
PARITY_BITS, WIDE_BITS = 512, 8192
LARGE = 1000


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block's texts in order, and the first word of each.

    A text of fewer words is one shingle.
    """
    n = len(found.hashes)
    lengths = np.diff(found.firsts)
    first, end = np.repeat(found.firsts[:-1], lengths), np.repeat(found.firsts[1:], lengths)
    at = np.arange(n)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        inside = at + k < end
        total[inside] = total[inside] * np.uint64(0x9E3779B97F4A7C15) + found.hashes[at[inside] + k]
    whole = (at + width <= end) | ((at == first) & (end - first < width))
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def text_sets(block: Block, found: Words, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text of a block: its distinct shingles in order of their hashes, and where each first stands."""
    hashes, at = shingles(found, width)
    for a, b in np.searchsorted(at, np.stack([found.firsts[:-1], found.firsts[1:]], axis=1)):
        values, places = np.unique(hashes[a:b], return_index=True)
        yield values, at[a:b][places]


def profile(docs: DataFrame, width: int) -> DataFrame:
    """One pass over all texts: per document its set's size and two hashes; per batch its common words and shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mixed, seen_words, seen_shingles = [], [], [], [], []
            for block in blocks(batch.column("text")):
                found = words(block)
                seen_words.append(np.unique(found.hashes, return_counts=True))
                for values, _ in text_sets(block, found, width):
                    sizes.append(len(values))
                    sums.append(values.sum(dtype=np.uint64))
                    mixed.append(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64))
                    seen_shingles.append(values)
                if sum(map(len, seen_shingles)) > HELD_SHINGLES:
                    yield from frequent(seen_shingles)
            n = len(sizes)
            yield rows("set", batch.column("doc_id").cast(pa.int64()), np.array(sizes, dtype=np.int64), np.array(sums, dtype=np.uint64), np.array(mixed, dtype=np.uint64), n)
            if n == 0:
                continue
            yield from frequent(seen_shingles)
            order = np.concatenate([v for v, _ in seen_words])
            values, back = np.unique(order, return_inverse=True)
            counts = np.bincount(back, np.concatenate([c for _, c in seen_words]), len(values)).astype(np.int64) if len(values) else np.zeros(0, dtype=np.int64)
            kept = counts > 7
            yield rows("word", None, counts[kept], values[kept], values[kept], int(kept.sum()))

    def frequent(seen: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Shingles that more than two of the texts since the last call have; sorted in place to spare memory."""
        values = np.concatenate(seen) if seen else np.zeros(0, dtype=np.uint64)
        seen.clear()
        values.sort()
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, dtype=np.int64)
        counts = np.diff(np.append(first, len(values)))
        kept = counts > 2
        found = values[first[kept]]
        yield rows("shingle", None, counts[kept], found, found, len(found))

    def rows(kind: str, ids: pa.Array | None, n: np.ndarray, x: np.ndarray, y: np.ndarray, count: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * count, pa.string()), ids if ids is not None else pa.nulls(count, pa.int64()), pa.array(n.astype(np.int64)), pa.array(x.view(np.int64)), pa.array(y.view(np.int64))],
            ["kind", "doc_id", "n", "x", "y"],
        )

    return docs.select("doc_id", "text").mapInArrow(run, "kind string, doc_id long, n long, x long, y long")


def known_counts(profiled: DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The COMMON most frequent words or shingles, by hash, and a rank that grows with their counts."""
    top = profiled.where(F.col("kind") == kind).groupBy("x").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "x").limit(COMMON).toArrow()
    hashes = top["x"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.log2(top["n"].to_numpy()[order].astype(float) + 1)


def looked_up(known: tuple[np.ndarray, np.ndarray], values: np.ndarray) -> np.ndarray:
    hashes, ranks = known
    if len(hashes) == 0:
        return np.zeros(len(values))
    place = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)
    return np.where(hashes[place] == values, ranks[place], 0.0)


def parity(values: np.ndarray, width: int = PARITY_BITS) -> np.ndarray:
    """``width`` bits, each telling whether an odd number of a set's shingles falls on it."""
    odd = np.bincount((values >> np.uint64(20)).astype(np.int64) & (width - 1), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def short_lists(docs: DataFrame, width: int, percent: int, common: tuple, frequent: tuple) -> DataFrame:
    """doc_id, n, parity bits (and wide ones of large sets), and the shingles of each document whose lists are merged, rarest first."""
    known = docs.sparkSession.sparkContext.broadcast((common, frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, frequent = known.value
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for block in blocks(batch.column("text")):
                found = words(block)
                weight = np.concatenate([np.round(8 * looked_up(common, found.hashes)), np.zeros(width)])
                weight = sum(weight[k:k + len(found.hashes)] for k in range(width)).astype(np.uint64)
                sizes, lists, bits, wide = [], [], [], []
                for values, places in text_sets(block, found, width):
                    n = len(values)
                    rank = (np.round(32 * looked_up(frequent, values)).astype(np.uint64) << np.uint64(53)) | (np.minimum(weight[places], np.uint64(4095)) << np.uint64(41)) | (values >> np.uint64(23))
                    merged = n - -(-percent * n // 100) + 1 if n else 0
                    lists.append(values[np.argsort(rank)[:merged]])
                    sizes.append(n)
                    bits.append(parity(values))
                    wide.append(parity(values, WIDE_BITS) if n > LARGE else None)
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32))
                merged = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(lists).view(np.int64)))
                bits = pa.ListArray.from_arrays(pa.array(np.arange(block.rows + 1) * (PARITY_BITS // 64), pa.int32()), pa.array(np.concatenate(bits)))
                yield pa.RecordBatch.from_arrays([ids.slice(block.first, block.rows), pa.array(sizes, pa.int64()), merged, bits, pa.array(wide, pa.list_(pa.int64()))], ["doc_id", "n", "short", "bits", "wide"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, short array<long>, bits array<long>, wide array<long>")


def whole_sets(docs: DataFrame, width: int, pairs: DataFrame) -> DataFrame:
    """doc_id and all distinct shingles, sorted, of the documents in ``pairs`` (a, b).

    A bitmap of their ids lets each task pass over the others, so no text is shuffled.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(pairs.select("a").union(pairs.select("b"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            batch = batch.filter(pa.array(may_hold(wanted.value, ids.fill_null(-1).to_numpy())) if len(ids) else pa.array([], pa.bool_()))
            ids = batch.column("doc_id").cast(pa.int64())
            for block in blocks(batch.column("text")):
                sets = [np.sort(values.view(np.int64)) for values, _ in text_sets(block, words(block), width)]
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([ids.slice(block.first, block.rows), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sets)))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def shared_postings(merged: DataFrame) -> DataFrame:
    """shingle, doc_id, n, place of the postings whose shingle more than one document may have.

    Most rare shingles stand in one document.  Only their hashes are shuffled to
    find that out; postings themselves are dealt out when they have company.
    """
    common = merged.select(F.explode("short").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("k")).where("k > 1").select("shingle")
    shared = merged.sparkSession.sparkContext.broadcast(bitmap(common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("short")
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            values = lists.flatten().to_numpy()
            row = np.repeat(np.arange(len(lists)), lengths)
            place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            kept = may_hold(shared.value, values)
            row = pa.array(row[kept])
            yield pa.RecordBatch.from_arrays([pa.array(values[kept]), batch.column("doc_id").take(row), batch.column("n").take(row), pa.array(place[kept].astype(np.int32))], ["shingle", "doc_id", "n", "place"])

    return merged.mapInArrow(run, "shingle long, doc_id long, n long, place int")


def close_pairs(pairs: DataFrame, merged: DataFrame, percent: int, column: str = "bits") -> DataFrame:
    """The pairs (a, b) whose parity bits do not rule them out; a pair without bits in ``column`` stays.

    A shingle that only one of two sets has changes one bit, so the sets differ
    in at least as many shingles as their bits do.  This spares most pairs of a
    large group the transport of their sets.
    """
    bits = merged.select("doc_id", "n", column)
    met = pairs.join(bits.toDF("a", "n", "x"), "a").join(bits.toDF("b", "m", "y"), "b")
    apart = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, k: total + k)
    ruled_out = (100 + percent) * apart > (100 - percent) * (F.col("n") + F.col("m"))
    return met.where(~F.coalesce(ruled_out, F.lit(False))).select("a", "b").distinct()


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough; the smaller set is probed in the larger by binary search."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                few, many = sorted((x.values.to_numpy(), y.values.to_numpy()), key=len)
                place = np.minimum(np.searchsorted(many, few), len(many) - 1)
                shared = int((many[place] == few).sum())
                keep.append(100 * shared >= percent * (len(few) + len(many) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(keep, pa.bool_())), batch.column("b").filter(pa.array(keep, pa.bool_()))], ["a", "b"])

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def can_link(x: str, y: str, percent: int) -> Column:
    """Whether sizes and places in the rarest-first order still allow the required overlap of two members of a list."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    left = F.least(n - F.col(f"{x}.place"), m - F.col(f"{y}.place"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * left >= percent * (n + m))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id of every row of ``docs``.

    Words are runs of bytes other than white space, A-Z taken as a-z; a document
    is the set of its ``width``-word shingles, or of its whole word sequence if
    that is shorter.  Two documents link if their sets' Jaccard similarity is at
    least ``percent`` percent; the component is the smallest doc_id reachable.
    Null, empty and blank texts have no shingle and link with nothing.  Rows that
    share a doc_id are one document.  A row without a doc_id has the component
    of the documents with equal sets, or none.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "jaccard")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    profile(docs, width).write.partitionBy("kind").parquet(f"{run_dir}/profile")
    profiled = spark.read.schema("doc_id long, n long, x long, y long, kind string").parquet(f"{run_dir}/profile")
    sets = profiled.where("kind = 'set'").drop("kind")
    classes = stored("classes", sets.where("n > 0 and doc_id is not null").groupBy("x", "y", "n").agg(F.min("doc_id").alias("node")))
    nodes = classes.select(F.col("node").alias("doc_id")).distinct()

    merged = short_lists(docs, width, percent, known_counts(profiled, "word"), known_counts(profiled, "shingle"))
    merged = stored("short", merged.join(nodes, "doc_id", "left_semi"))
    postings = stored("postings", shared_postings(merged))
    heads = postings.groupBy("shingle").agg(F.min(F.struct("place", "doc_id", "n")).alias("pivot"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high")
    lists = stored("lists", postings.join(heads.select("shingle", "pivot"), "shingle"))

    # First every list's members against its pivot.
    met = lists.select(F.struct("doc_id", "n", "place").alias("m"), "pivot").where("m.doc_id != pivot.doc_id").where(can_link("m", "pivot", percent))
    tried = stored("tried", met.select(F.greatest("m.doc_id", "pivot.doc_id").alias("a"), F.least("m.doc_id", "pivot.doc_id").alias("b")).distinct())
    # Wide bits, a kilobyte each, are met only by the few pairs that the others leave.
    close = stored("close", close_pairs(stored("near", close_pairs(tried, merged, percent)), merged, percent, "wide"))
    links = stored("links", linked(close, stored("close_sets", whole_sets(docs, width, close)), percent))
    joined = components(links)

    # Then the pairs of a list that are still apart: those outside its largest component against all others.
    placed = stored("placed", lists.drop("pivot").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    held = placed.groupBy("shingle", "component").agg(F.count("*").alias("k")).groupBy("shingle").agg(F.max(F.struct("k", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    apart = placed.join(held.select("shingle", F.col("main.component").alias("main")), "shingle")
    row = F.struct("doc_id", "n", "place", "component", "main")
    strays = apart.where("component != main").select("shingle", row.alias("s"))
    others = apart.select("shingle", row.alias("o"))
    open_pairs = strays.join(others, "shingle").where("s.component != o.component and (o.component = o.main or s.doc_id > o.doc_id)").where(can_link("s", "o", percent))
    untried = open_pairs.select(F.greatest("s.doc_id", "o.doc_id").alias("a"), F.least("s.doc_id", "o.doc_id").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    rest = stored("rest", close_pairs(stored("rest_near", close_pairs(untried, merged, percent)), merged, percent, "wide"))
    more = stored("more", linked(rest, stored("rest_sets", whole_sets(docs, width, rest)), percent))
    final = components(joined.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    labelled = classes.join(final, "node", "left").select("x", "y", "n", F.coalesce("component", "node").alias("component"))
    # Rows that share a doc_id are one document, so the smallest component of their sets is theirs.
    return sets.join(labelled, ["x", "y", "n"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 90 percent alike."""
    return near_duplicates(table(spark, root, "documents"), width=3, percent=90)


def keep_first(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest doc_id."""
    # Written first, so that Spark knows their size: while the ids are few it sends them to the texts and not the texts to them.
    path = f"{new_run_dir(docs.sparkSession, 'jaccard')}/removed"
    near_duplicates(docs, width, percent).where("doc_id != component_id").select("doc_id").distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)
