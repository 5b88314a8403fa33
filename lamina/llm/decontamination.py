"""Benchmark passages in documents, also slightly edited ones.

An item of m bytes with at most e edits still shares m + 1 - Q (e + 1) of its
Q-byte grams with the passage (the q-gram lemma), and they lie on nearby
diagonals: place in the text less place in the item shifts by e at most.  So
shared grams are counted per item in diagonal bands that overlap by half, bands
that reach the bound are kept, and a banded alignment settles each of them.

Texts are compared with A-Z as a-z.  Every document is read once against a
block of items of limited size; a larger benchmark is taken in several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.texts import LOWER, Block, blocks, portions, table

Q = 8
#: One edit is allowed for so many bytes of an item.
BYTES_PER_EDIT = 20
#: Bytes of items that every task holds at once.
ITEM_BYTES = 1 << 23

STEP = 1 << 24


class Items(NamedTuple):
    """Items and an inverted list of their grams: for each distinct gram the (item, place) pairs from ``firsts``."""

    ids: np.ndarray
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    maybe: np.ndarray
    grams: np.ndarray
    firsts: np.ndarray
    item: np.ndarray
    place: np.ndarray


def grams_of(low: np.ndarray) -> np.ndarray:
    """The Q bytes from each place of ``low`` on, as one number."""
    if len(low) < Q:
        return np.zeros(0, dtype=np.uint64)
    return np.ndarray(len(low) - Q + 1, dtype="<u8", buffer=np.ascontiguousarray(low), strides=(1,)).copy()


def slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def index_items(ids: list[int], texts: list[str]) -> Items:
    """Index items for the search.  Items shorter than a gram cannot be told from chance and are left out."""
    kept = [(i, LOWER[np.frombuffer(t.encode(), dtype=np.uint8)]) for i, t in zip(ids, texts, strict=True) if t and len(t.encode()) >= Q]
    lengths = np.array([len(t) for _, t in kept], dtype=np.int64)
    edits = np.minimum(lengths // BYTES_PER_EDIT, np.maximum(lengths // Q - 1, 0))
    each = [grams_of(t) for _, t in kept]
    all_grams = np.concatenate(each) if each else np.zeros(0, dtype=np.uint64)
    order = np.argsort(all_grams, kind="stable")
    grams, firsts = np.unique(all_grams[order], return_index=True)
    maybe = np.zeros(1 << 22, dtype=bool)
    maybe[slots(grams)] = True
    item = np.repeat(np.arange(len(kept)), [len(g) for g in each])[order]
    place = (np.concatenate([np.arange(len(g)) for g in each]) if each else np.zeros(0, dtype=np.int64))[order]
    return Items(np.array([i for i, _ in kept], dtype=np.int64), [t for _, t in kept], edits, np.maximum(lengths + 1 - Q * (edits + 1), 1), maybe, grams, np.concatenate([firsts, [len(order)]]), item, place)


def align(item: np.ndarray, low: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits between an item and a stretch of ``low`` that begins in each band, with its start and end.

    A band holds the ``width`` diagonals from ``starts`` on.  All bands of an
    item go through the table together; a cell holds edits and start in one
    number, so that the smallest also tells where the stretch begins.
    """
    offsets = np.arange(width)
    shift = offsets * STEP
    cell = np.broadcast_to(offsets, (len(starts), width)).astype(np.int64)
    reach = len(low)
    for i, byte in enumerate(item):
        at = starts[:, None] + offsets + i
        inside = (at >= 0) & (at < reach)
        same = inside & (low[np.clip(at, 0, max(reach - 1, 0))] == byte)
        skip_item = np.concatenate([cell[:, 1:] + STEP, np.full((len(starts), 1), 1 << 60)], axis=1)
        cell = np.minimum(np.where(same, cell, cell + STEP), skip_item)
        cell = np.minimum.accumulate(cell - shift, axis=1) + shift
    best = cell.argmin(axis=1)
    value = cell[np.arange(len(starts)), best]
    begin = starts + value % STEP
    return value // STEP, np.maximum(begin, 0), np.minimum(starts + best + len(item), reach)


def search(block: Block, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(row, item, first byte, end byte, edits) of every passage of a block's texts that is an item within its budget."""
    if len(block.data) < Q or len(items.ids) == 0:
        return []
    low = LOWER[block.data]
    grams = grams_of(low)
    at = np.flatnonzero(items.maybe[slots(grams)])
    k = np.minimum(np.searchsorted(items.grams, grams[at]), len(items.grams) - 1)
    row = np.searchsorted(block.bounds, at, side="right") - 1
    real = (items.grams[k] == grams[at]) & (at + Q <= block.bounds[row + 1])
    at, k, row = at[real], k[real], row[real]
    many = items.firsts[k + 1] - items.firsts[k]
    hit = np.repeat(items.firsts[k] - np.cumsum(many) + many, many) + np.arange(many.sum())
    at, row, item = np.repeat(at, many), np.repeat(row, many), items.item[hit]
    diagonal = at - items.place[hit]
    half = items.edits[item] + 1
    band = diagonal // half
    found = []
    # Only the pairs of row and item that occur are numbered: all possible ones would not fit beside the band.
    owners, owner = np.unique(row * len(items.ids) + item, return_inverse=True)
    code = np.concatenate([owner * (1 << 34) + band, owner * (1 << 34) + band - 1]) + (1 << 33)
    code, counts = np.unique(code, return_counts=True)
    owner, band = np.divmod(code, 1 << 34)
    row, item = np.divmod(owners[owner], len(items.ids))
    kept = counts >= items.needed[item]
    row, item, band = row[kept], item[kept], band[kept] - (1 << 33)
    for i in np.unique(item):
        e, mine = int(items.edits[i]), item == i
        for r in np.unique(row[mine]):
            a, b = block.bounds[r], block.bounds[r + 1]
            starts = band[mine & (row == r)] * (e + 1) - e - a
            edits, begin, end = align(items.texts[i], low[a:b], starts, 4 * e + 2)
            taken: list[tuple[int, int]] = []
            for d, s, t in sorted(zip(edits.tolist(), begin.tolist(), end.tolist(), strict=True)):
                if d <= e and all(t <= x or y <= s for x, y in taken):
                    taken.append((s, t))
                    found.append((int(r), int(i), s, t, d))
    return sorted(found)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of about ITEM_BYTES."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    for part in range(parts):
        some = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").where("item_id is not null").orderBy("item_id", "text").toPandas()
        yield index_items(some["item_id"].tolist(), some["text"].tolist())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start, end (code points, end exclusive) and edits of every benchmark passage in ``docs``.

    Null and empty texts hold none.  Copies of an item under other ids are found
    under each; overlapping finds of one item are one passage, that with the
    fewest edits.
    """
    def scan(items: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, out = batch.column("doc_id").cast(pa.int64()), []
                for block in blocks(batch.column("text")):
                    for row, item, start, end, edits in search(block, shared.value):
                        data = block.data[block.bounds[row]:block.bounds[row + 1]]
                        before = int(np.count_nonzero((data[:start] & 0xC0) != 0x80))
                        out.append((ids[block.first + row].as_py(), int(shared.value.ids[item]), before, before + int(np.count_nonzero((data[start:end] & 0xC0) != 0x80)), edits))
                columns = list(zip(*out, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "end", "edits"])

        return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, start long, end long, edits long")

    found = None
    for items in item_blocks(benchmark):
        found = scan(items) if found is None else found.union(scan(items))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged and without a shuffle."""
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in portions(whole, "text")):
                clean = np.ones(batch.num_rows, dtype=bool)
                for block in blocks(batch.column("text")):
                    clean[[block.first + row for row, *_ in search(block, shared.value)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of ``documents`` that is an item of ``benchmark``, within one edit per 20 bytes."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
