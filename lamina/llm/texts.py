"""Whole texts as flat byte arrays inside Spark tasks.

Arrow hands a task its texts as one byte buffer with offsets.  The helpers here
keep that layout, so word and byte work is a few numpy passes over a block of
texts instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Small enough that the dozen 8-byte numbers a byte that some searches hold stay below 100 MB a task.
BLOCK_BYTES = 1 << 19

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

MULTIPLIER = 0x9E3779B97F4A7C15


class Block(NamedTuple):
    """Consecutive texts: rows ``first`` .. of their batch, their bytes, and where each starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Word hashes in order, the first word of each text, and each word's start and end byte."""

    hashes: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a column of texts (null: empty) into blocks of about ``size`` bytes; a longer text is a block of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("" if not pa.types.is_large_binary(texts.type) and not pa.types.is_binary(texts.type) else b"").cast(pa.large_binary())
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def portions(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch into parts of about ``size`` bytes of text, so that work on one part holds little beside the batch."""
    ends = np.cumsum(np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float)))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + (1 << 16))
        for name, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def words(block: Block) -> Words:
    """Words of a block: runs of bytes other than space and 0x09-0x0D, with A-Z hashed as a-z."""
    n = len(block.data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(block.rows + 1, dtype=np.int64), none, none)
    inside = ~SEPARATOR[block.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[block.bounds] = True
    starts_here, ends_here = inside.copy(), inside.copy()
    starts_here[1:] &= ~inside[:-1] | edge[1:n]
    ends_here[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    up, down = _power_tables(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((LOWER[block.data].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, block.bounds), starts, ends)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % F.lit(folds)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int = 5) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents outside fold 0, picked by a hash of their ids."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != 0))
        .select("doc_id", F.col(label).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(rows)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_label", "doc_id").toPandas().sort_values("doc_id")
    return found["text"].tolist(), found["_label"].to_numpy(dtype=int)
