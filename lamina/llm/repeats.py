"""Long repeated passages, removed byte by byte wherever they stand.

A passage counts if its LENGTH bytes also start anywhere else in the corpus.
Every such string has one anchor: the least hash among its GRAM-byte strings.
Equal strings have equal anchors at the same place in them, so it is enough to
compare what surrounds equal anchors.

Surroundings that are equal as a whole are found by counting their hashes.  The
others are laid under each other by their anchors and indexed by a run-length
Burrows-Wheeler transform by column: each column, from the right, orders the
rows by what follows.  Inside a run of equal bytes neighbours stay neighbours
and their match grows by one; only at the ends of runs is a match length taken
anew.  Streaming through the columns gives each row's matching statistic, the
longest match that begins there with any other row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.bitmaps import bitmap, may_hold
from lamina.llm.texts import Block, _power_tables, blocks, mix, portions, table
from lamina.session import new_run_dir

LENGTH = 200
GRAM = 32
#: Bytes of a surrounding before its anchor, and in all.
BEFORE = LENGTH - GRAM
WIDE = BEFORE + LENGTH
#: Surroundings of one anchor that are indexed together; a larger group is compared by hashes.
GROUP = 20_000
MISSING = 256


def anchors(block: Block) -> tuple[np.ndarray, ...]:
    """row, place, start and end of its surrounding, anchor hash and surrounding hash of every anchor of a block."""
    n = len(block.data)
    long_rows = np.flatnonzero(np.diff(block.bounds) >= LENGTH)
    if len(long_rows) == 0:
        return (np.zeros(0, dtype=np.int64),) * 4 + (np.zeros(0, dtype=np.uint64),) * 2
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((block.data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[:n - GRAM + 1]
    order = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    order = (order & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(order), dtype=np.uint64)
    window = BEFORE + 1
    table_ = np.full(-(-(len(order) + window) // window) * window, np.iinfo(np.uint64).max, dtype=np.uint64)
    table_[:len(order)] = order
    table_ = table_.reshape(-1, window)
    head = np.minimum.accumulate(table_, axis=1).ravel()
    tail = np.minimum.accumulate(table_[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(tail[:n - LENGTH + 1], head[window - 1:window - 1 + n - LENGTH + 1]) & np.uint64(0xFFFFFFFF)
    inside = np.zeros(n + 1, dtype=np.int8)
    inside[block.bounds[long_rows]] += 1
    np.subtract.at(inside, block.bounds[long_rows + 1] - LENGTH + 1, 1)
    least = least[np.cumsum(inside[:n - LENGTH + 1]) > 0]
    at = least[np.concatenate([[True], least[1:] != least[:-1]])].astype(np.int64)
    row = np.searchsorted(block.bounds, at, side="right") - 1
    start, end = np.maximum(at - BEFORE, block.bounds[row]), np.minimum(at + LENGTH, block.bounds[row + 1])
    around = mix((sums[end] - sums[start]) * down[start] + (at - start).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return row, at, start, end, mix(grams[at]), around


def count_surroundings(docs: DataFrame) -> DataFrame:
    """anchor, around, contested of every anchor that occurs more than once; ``around`` is one of its surroundings.

    Counts are summed within each batch and each task before they are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(block)[-2:] for block in blocks(batch.column("text"))]
            if found:
                anchor, around = (np.concatenate(x) for x in zip(*found, strict=True))
                around, first, k = np.unique(around, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor[first].view(np.int64)), pa.array(around.view(np.int64)), pa.array(k)], ["anchor", "around", "k"])

    counted = docs.select("text").mapInArrow(run, "anchor long, around long, k long").groupBy("anchor")
    ends = counted.agg(F.min("around").alias("around"), F.max("around").alias("other"), F.sum("k").alias("k")).where("k > 1")
    return ends.select("anchor", "around", (F.col("around") != F.col("other")).alias("contested"))


def occurrences(docs: DataFrame, repeated: DataFrame, contested: DataFrame) -> DataFrame:
    """Where surroundings stand that may be repeated or contested: _row, start, around; for contested ones also
    anchor, bytes before it, and once a batch their content."""
    shared = docs.sparkSession.sparkContext.broadcast((bitmap(repeated), bitmap(contested)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, contested = shared.value
        for batch in batches:
            ids = batch.column("_row")
            for block in blocks(batch.column("text")):
                row, at, start, end, anchor, around = anchors(block)
                open_ = may_hold(contested, anchor.view(np.int64))
                kept = np.flatnonzero(open_ | may_hold(repeated, around.view(np.int64)))
                first = np.zeros(len(at), dtype=bool)
                first[np.unique(around, return_index=True)[1]] = True
                content = [block.data[start[i]:end[i]].tobytes() if open_[i] and first[i] else None for i in kept]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(row[kept] + block.first)), pa.array((start - block.bounds[row])[kept]), pa.array((end - start)[kept].astype(np.int32)), pa.array(around[kept].view(np.int64)),
                    pa.array(anchor[kept].view(np.int64)), pa.array((at - start)[kept].astype(np.int32)), pa.array(content, pa.binary()),
                ], ["_row", "start", "size", "around", "anchor", "before", "content"])

    return docs.select("_row", "text").mapInArrow(run, "_row long, start long, size int, around long, anchor long, before int, content binary")


def aligned(before: np.ndarray, content: list[bytes]) -> np.ndarray:
    """Surroundings as rows of a matrix with their anchors in one column."""
    cells = np.full((len(content), WIDE), MISSING, dtype=np.int16)
    for i, (b, c) in enumerate(zip(before, content, strict=True)):
        cells[i, BEFORE - b:BEFORE - b + len(c)] = np.frombuffer(c, dtype=np.uint8)
    return cells


def matched_columns(group: np.ndarray, cells: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the first and last column where ``length`` bytes begin that another row of its group has there; -1 if none.

    Rows of a group must stand together.
    """
    n = len(group)
    first, last = np.full(n, -1), np.full(n, -1)
    order, match = np.arange(n), np.zeros(n + 1, dtype=np.int64)
    group = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]])) if n else group
    for column in range(cells.shape[1] - 1, -1, -1):
        byte = cells[order, column]
        key = group[order] * (MISSING + 1) + byte
        place = np.argsort(key, kind="stable")
        together = np.concatenate([[False], key[place[1:]] == key[place[:-1]]]) & (byte[place] != MISSING)
        grown = np.zeros(n + 1, dtype=np.int64)
        inner = together & np.concatenate([[False], place[1:] == place[:-1] + 1])
        grown[:n][inner] = match[place[inner]] + 1
        ends = np.flatnonzero(together & ~inner)  # the only neighbours whose match is not known from before
        if len(ends):
            spans = np.stack([place[ends - 1] + 1, place[ends] + 1], axis=1).ravel()
            grown[ends] = np.minimum.reduceat(match, spans)[::2] + 1
        order, match = order[place], grown
        hit = order[np.maximum(match[:n], match[1:]) >= length]
        last[hit] = np.maximum(last[hit], column)
        first[hit] = column
    return first, last


def index_groups(surroundings: DataFrame) -> DataFrame:
    """around, first, last: where in each contested surrounding strings begin that another one of its anchor has.

    All surroundings of an anchor are in one partition, next to each other.
    """
    def answer(rows: list[tuple]) -> pa.RecordBatch:
        anchor, around, before, content = (list(c) for c in zip(*rows, strict=True))
        first, last = matched_columns(np.array(anchor), aligned(np.array(before), content))
        hit = np.flatnonzero(first >= 0)
        shift = BEFORE - np.array(before)
        return pa.RecordBatch.from_arrays([pa.array(np.array(around)[hit]), pa.array((first - shift)[hit]), pa.array((last - shift)[hit])], ["around", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "around", "before", "content")), strict=True):
                if len(held) >= 4096 and held[-1][0] != row[0]:
                    yield answer(held)
                    held = []
                held.append(row)
        if held:
            yield answer(held)

    return surroundings.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "around", "before", "content").mapInArrow(run, "around long, first long, last long")


def compare_by_hash(surroundings: DataFrame, length: int = LENGTH) -> DataFrame:
    """The same answer as ``index_groups`` for anchors with very many surroundings: every string's hash is counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, around, before, content in zip(*(batch.column(c).to_pylist() for c in ("anchor", "around", "before", "content")), strict=True):
                starts = range(len(content) - length + 1)
                strings = [int.from_bytes(hashlib.blake2b(content[s:s + length], digest_size=8).digest(), "little", signed=True) for s in starts]
                yield pa.RecordBatch.from_arrays([pa.array([anchor] * len(strings), pa.int64()), pa.array([around] * len(strings), pa.int64()), pa.array(starts, pa.int64()), pa.array([s - before for s in starts], pa.int64()), pa.array(strings, pa.int64())], ["anchor", "around", "at", "column", "string"])

    strings = surroundings.select("anchor", "around", "before", "content").mapInArrow(run, "anchor long, around long, at long, column long, string long")
    twice = strings.groupBy("anchor", "column", "string").agg(F.count("*").alias("k")).where("k > 1").drop("k")
    return strings.join(twice, ["anchor", "column", "string"]).groupBy("around").agg(F.min("at").alias("first"), F.max("at").alias("last"))


def repeated_spans(docs: DataFrame, group: int = GROUP) -> DataFrame:
    """_row, start, end: bytes of each row's text that a repeated string covers; spans may overlap."""
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "repeats")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    counted = stored("counted", count_surroundings(docs))
    found = stored("found", occurrences(docs, counted.where("not contested").select("around"), counted.where("contested").select("anchor")))

    # Every place of a repeated or contested surrounding is in ``found``, so its counts are those of the corpus.
    whole = found.groupBy("around").agg(F.count("*").alias("k"), F.max("size").alias("end")).where("k > 1").select("around", F.lit(0).cast("long").alias("first"), F.col("end").cast("long").alias("end"))
    surroundings = stored("surroundings", found.where("content is not null").select("anchor", "around", "before", "content").dropDuplicates(["around"]))
    parts = surroundings.groupBy("anchor").agg(F.count("*").alias("parts")).where("parts > 1")
    surroundings = surroundings.join(parts, "anchor")
    matched = index_groups(surroundings.where(F.col("parts") <= group)).unionByName(compare_by_hash(surroundings.where(F.col("parts") > group)))
    marks = stored("marks", whole.union(matched.select("around", "first", (F.col("last") + LENGTH).alias("end"))).groupBy("around").agg(F.min("first").alias("first"), F.max("end").alias("end")))
    places = found.select("_row", "start", "around").join(marks, "around")
    return places.select("_row", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("end")).alias("end"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text without its repeated passages, and n_bytes, n_removed, n_spans, kept_sha256 of every row.

    Every copy goes, the first one too.  Null texts are empty; texts shorter than
    LENGTH bytes stay as they are; a text that repeats itself loses both places.
    Repeated rows are copies of each other.  What is left of a text is given as
    bytes, because a cut may fall within a character.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    found = repeated_spans(rows).distinct().groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    path = f"{new_run_dir(docs.sparkSession, 'repeats')}/spans"
    found.write.parquet(path)
    spans = docs.sparkSession.read.parquet(path)
    touched = docs.sparkSession.sparkContext.broadcast(bitmap(spans.select("_row")))

    def pick(met: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_hold(touched.value, batch.column("_row").to_numpy()) == met))

        return rows.mapInArrow(run, rows.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, "text")):
            kept, facts = [], []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                data, at, pieces, runs = (text.as_py() or "").encode(), 0, [], 0
                for span in found.as_py() or []:
                    if span["start"] > at or runs == 0:
                        pieces.append(data[at:span["start"]])
                        runs += 1
                    at = max(at, span["end"])
                left = b"".join([*pieces, data[at:]])
                kept.append(left)
                facts.append((len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest()))
            n_bytes, n_removed, n_spans, digests = zip(*facts, strict=True) if facts else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)), pa.array(digests, pa.string())], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    # Only texts that lose something are shuffled to their spans.
    joined = pick(True).join(spans, "_row", "left").select("doc_id", "text", "spans")
    joined = joined.union(pick(False).select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType)))
    return joined.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages of 200 bytes that stand anywhere else."""
    return remove_repeats(table(spark, root, "documents")).drop("kept")
