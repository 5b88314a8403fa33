"""How likely a text is: prediction by partial matching over bytes, with a word-count score beside it.

The model is a trie of byte contexts.  A context predicts the bytes seen after
it by their counts and leaves an escape share for the rest (as many parts as it
has seen different bytes); the escape share is spread by the next shorter
context over the bytes that the longer one has not seen (symbol exclusion).  A
text's score is the log10 probability of all its bytes and of its end.

Counts come from every training text, and every context seen there predicts.
Every task holds the contexts with at least one ``CONTEXTS``-th of all positions
as a trie, and beside it the most frequent of the other grams (a context of
``ORDER`` bytes and its next symbol).  What neither holds is looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lamina.llm.texts import Block, blocks, fold, table, words
from lamina.session import new_run_dir

ORDER = 4
CONTEXTS = 1 << 13
#: Grams outside the trie that every task holds, at most; the others are looked up by a join.
COMMON_GRAMS = 1 << 20
#: Words that hold at least one such share of all tokens are counted in every task; the others by a join.
COMMON_WORDS = 1 << 16

END = 256
SYMBOLS = 257


def histories(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a block with an end after each text, the ORDER bytes before each, and each text's first place.

    Row k of the second result is the byte k + 1 places back; before a text's
    start it is 0.
    """
    lengths = np.diff(block.bounds)
    firsts = block.bounds[:-1] + np.arange(block.rows) * (ORDER + 1)
    padded = np.zeros(len(block.data) + block.rows * (ORDER + 1), dtype=np.uint8)
    places = np.arange(len(block.data)) + np.repeat(np.arange(block.rows) * (ORDER + 1) + ORDER, lengths)
    padded[places] = block.data
    ends = firsts + ORDER + lengths
    real = np.ones(len(padded), dtype=bool)
    for k in range(ORDER):
        real[firsts + k] = False
    symbols = padded.astype(np.int64)
    symbols[ends] = END
    at = np.flatnonzero(real)
    return symbols[at], np.stack([padded[at - k - 1] for k in range(ORDER)]), np.concatenate([[0], np.cumsum(lengths + 1)])


def grams_of(symbols: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Each symbol with the ORDER bytes before it as one number: the symbol lowest, then the bytes, newest first."""
    grams = symbols.astype(np.uint64)
    for k in range(ORDER):
        grams |= back[k].astype(np.uint64) << np.uint64(9 + 8 * k)
    return grams.view(np.int64)


def find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted ``known``, and whether it does."""
    if len(known) == 0:
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return place, known[place] == values


def count_unique(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often (or with what summed weight) each occurs."""
    if weights is None:
        return np.unique(values, return_counts=True)
    order = np.argsort(values, kind="stable")
    values, weights = values[order], weights[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, dtype=np.int64)
    return values[starts], np.add.reduceat(weights, starts) if len(values) else weights


def count_training(docs: DataFrame) -> DataFrame:
    """Counts over all texts: kind ``word`` (a word's hash), ``end`` (texts), ``gram`` (ORDER bytes and the next symbol)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = 0, {"word": [], "gram": []}

        def out(kind: str, values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([kind] * len(values), pa.string()), pa.array(values.astype(np.int64)), pa.array(counts.astype(np.int64))], ["kind", "value", "n"])

        def squeeze(kind: str, least: int) -> Iterator[pa.RecordBatch]:
            if sum(len(v) for v, _ in held[kind]) > least:
                merged = count_unique(*(np.concatenate(x) for x in zip(*held[kind], strict=True)))
                held[kind] = [merged]
                if len(merged[0]) > least // 2:
                    held[kind] = []
                    for i in range(0, len(merged[0]), 1 << 18):
                        yield out(kind, merged[0][i:i + (1 << 18)], merged[1][i:i + (1 << 18)])

        for batch in batches:
            for block in blocks(batch.column(0)):
                texts += block.rows
                symbols, back, _ = histories(block)
                held["gram"].append(count_unique(grams_of(symbols, back)))
                held["word"].append(count_unique(words(block).hashes))
                for kind in held:
                    yield from squeeze(kind, 1 << 21)
        for kind in held:
            yield from squeeze(kind, 0)
        yield out("end", np.zeros(1), np.array([texts]))

    return docs.select("text").mapInArrow(run, "kind string, value long, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))


class Trie(NamedTuple):
    """Nodes are contexts, node 0 the empty one.  ``longer[node, byte]`` is the context one byte longer, or -1."""

    longer: np.ndarray
    log10: np.ndarray

    def code_length(self, block: Block, known: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 probability of every text of a block, without the grams that neither the trie nor ``known`` holds.

        Those follow, with the first of each text.
        """
        symbols, back, firsts = histories(block)
        node = np.zeros(len(symbols), dtype=np.int32)
        going = np.ones(len(symbols), dtype=bool)
        for k in range(ORDER):
            step = self.longer[node, back[k]]
            going &= step >= 0
            node = np.where(going, step, node)
        each = self.log10[node, symbols].astype(np.float64)
        short = np.flatnonzero(~going)
        grams = grams_of(symbols[short], back[:, short])
        place, held = find(known, grams)
        each[short] = 0.0
        each[short[held]] = logs[place[held]]
        return np.add.reduceat(each, firsts[:-1]), grams[~held], np.searchsorted(short[~held], firsts)


def build_trie(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Trie:
    """From (contexts, symbols, counts) of each order, contexts as their last bytes, newest lowest."""
    shorter = np.full((1, SYMBOLS), 1.0 / SYMBOLS)
    parents, tables, longer = np.zeros(1, dtype=np.uint64), [], []
    first = 0
    for order, (contexts, symbols, counts) in enumerate(levels):
        nodes, row = np.unique(contexts, return_inverse=True)
        if len(nodes) == 0 and order:
            break
        n = np.zeros((max(len(nodes), 1), SYMBOLS))
        np.add.at(n, (row, symbols), counts)
        parent = np.searchsorted(parents, nodes & np.uint64((1 << 8 * max(order - 1, 0)) - 1)) if order else np.zeros(1, dtype=np.int64)
        base = shorter[parent]
        seen = n > 0
        total, kinds = n.sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
        rest = np.where(seen, 0.0, base)
        left = rest.sum(axis=1, keepdims=True)
        escape = np.where(left > 0, kinds, 0)
        share = np.where(kinds == 0, 1.0, escape / np.maximum(total + escape, 1))
        p = n / np.maximum(total + escape, 1) + share * rest / np.where(left > 0, left, 1.0)
        if order:
            longer[-1][parent, (nodes >> np.uint64(8 * (order - 1))).astype(np.int64)] = first + np.arange(len(nodes))
        tables.append(np.log10(p).astype(np.float32))
        longer.append(np.full((len(p), 256), -1, dtype=np.int32))
        first += len(p)
        parents, shorter = nodes, p
    return Trie(np.concatenate(longer), np.concatenate(tables))


def count_levels(grams: DataFrame) -> DataFrame:
    """Counts ``n`` of the grams of every order, with the positions (``held``) and different symbols (``kinds``) of each one's context."""
    orders = F.explode(F.array(*(F.struct(F.lit(k).alias("order"), F.col("value").bitwiseAND(F.lit((1 << 9 + 8 * k) - 1)).alias("value")) for k in range(ORDER + 1))))
    counted = grams.select(orders.alias("g"), "n").groupBy("g.order", "g.value").agg(F.sum("n").alias("n"))
    context = Window.partitionBy("order", F.shiftrightunsigned("value", 9))
    return counted.select("order", "value", "n", F.sum("n").over(context).alias("held"), F.count("*").over(context).alias("kinds"))


def collected(rows: DataFrame) -> list[np.ndarray]:
    """The columns of ``rows`` in the order of the first."""
    columns = [c.to_numpy() for c in rows.toArrow().columns]
    order = np.argsort(columns[0], kind="stable")
    return [c[order] for c in columns]


def train_trie(grams: DataFrame) -> Trie:
    """The trie of the frequent contexts, from counts of ORDER bytes and the next symbol (value, n)."""
    return frequent_trie(count_levels(grams), grams.agg(F.sum("n")).first()[0] or 0)


def frequent_trie(levels: DataFrame, positions: int) -> Trie:
    order, value, n = collected(levels.where(F.col("held") * CONTEXTS >= positions).select("order", "value", "n"))
    each = [order == k for k in range(ORDER + 1)]
    return build_trie([((value[k] >> 9).astype(np.uint64), value[k] & 511, n[k].astype(float)) for k in each])


def common_grams(levels: DataFrame, positions: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams whose context is not in the trie, sorted, and their log10 probabilities."""
    apart = levels.where((F.col("order") == ORDER) & (F.col("held") * CONTEXTS < positions))
    # No more than COMMON_GRAMS grams can have ``enough``; the least count that still fits is taken.
    enough = positions // COMMON_GRAMS + 1
    least, more = enough, 0
    for n, grams in sorted(apart.groupBy(F.least("n", F.lit(enough)).alias("n")).count().collect(), reverse=True):
        more += grams
        if more > COMMON_GRAMS:
            break
        least = n
    value, n, held, kinds = collected(apart.where(F.col("n") >= least).select("value", "n", "held", "kinds"))
    return value, np.log10(n / (held + np.where(kinds < SYMBOLS, kinds, 0)))


def gram_logs(wanted: np.ndarray, grams: np.ndarray, counts: np.ndarray, short: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """log10 probability of each wanted gram.

    ``grams`` are all training grams that share their two newest bytes with a
    wanted one; ``short`` has the sorted grams and counts of orders 0 and 1.  A
    symbol seen after a context was also seen after the shorter one, so what a
    context's symbols hold there needs no further escape.
    """
    p = np.full(len(wanted), 1.0 / SYMBOLS)
    shorter, shares = np.zeros(0, dtype=np.int64), np.zeros(0)
    for order in range(ORDER + 1):
        known, n = short[order] if order < len(short) else count_unique(grams & ((1 << 9 + 8 * order) - 1), counts)
        if len(known) == 0:
            break
        contexts, firsts, row = np.unique(known >> 9, return_index=True, return_inverse=True)
        total, kinds = np.add.reduceat(n, firsts).astype(float), np.bincount(row)
        base = shares[np.searchsorted(shorter, known & ((1 << 1 + 8 * order) - 1))] if order else np.full(len(known), 1.0 / SYMBOLS)
        open_ = kinds < SYMBOLS
        total += np.where(open_, kinds, 0)
        escape = np.where(open_, kinds / total / np.where(open_, 1.0 - np.add.reduceat(base, firsts), 1.0), 0.0)
        shorter, shares = known, n / total[row]
        mine = wanted & ((1 << 9 + 8 * order) - 1)
        place, seen = find(known, mine)
        at, met = find(contexts, mine >> 9)
        p = np.where(seen, shares[place], np.where(met, escape[at], 1.0) * p)
    return np.log10(p)


def look_up(wanted: DataFrame, grams: DataFrame, levels: DataFrame) -> DataFrame:
    """value and log10 probability of every gram in ``wanted``, from all training grams (value, n) and their levels."""
    order, value, n = collected(levels.where("order < 2").select("order", "value", "n").orderBy("order", "value"))
    short = [(value[order == k], n[order == k]) for k in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if held:
            values, n = (np.concatenate(x) for x in zip(*held, strict=True))
            asked = values[n == 0]
            logs = gram_logs(asked, values[n > 0], n[n > 0], short)
            for i in range(0, len(asked), 1 << 18):
                yield pa.RecordBatch.from_arrays([pa.array(asked[i:i + (1 << 18)]), pa.array(logs[i:i + (1 << 18)])], ["value", "log10"])

    both = wanted.select("value").distinct().withColumn("n", F.lit(0).cast("long")).union(grams.select("value", "n"))
    return both.repartition(F.shiftrightunsigned("value", 9).bitwiseAND(F.lit(0xFFFF))).mapInArrow(run, "value long, log10 double")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Both scores of every row of ``docs``, learned from the rows of ``training``.

    Null and empty texts are one end.  Without training texts every byte is
    equally likely and every word unknown.  Repeated rows are scored each.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "scoring")
    count_training(training).write.partitionBy("kind").parquet(f"{run_dir}/counts")
    counts = spark.read.schema("value long, n long, kind string").parquet(f"{run_dir}/counts")
    vocabulary = counts.where("kind = 'word'").select(F.col("value").alias("word"), F.col("n").alias("c"))
    ends = counts.where("kind = 'end'").agg(F.sum("n")).first()[0] or 0
    kinds, tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
    tokens += ends
    unit = float(np.log10(tokens + kinds + (ends > 0) + 1))
    common = vocabulary.where(F.col("c") * COMMON_WORDS >= tokens).orderBy("word").toPandas()
    grams = counts.where("kind = 'gram'").select("value", "n")
    count_levels(grams).write.parquet(f"{run_dir}/levels")
    levels = spark.read.parquet(f"{run_dir}/levels")
    positions = levels.where("order = 0").agg(F.sum("n")).first()[0] or 0
    model = spark.sparkContext.broadcast((frequent_trie(levels, positions), *common_grams(levels, positions), common["word"].to_numpy(np.int64), common["c"].to_numpy(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, grams_held, gram_log10, known, seen = model.value
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = words(block)
                hashes = found.hashes.view(np.int64)
                place, is_common = find(known, hashes)
                logs = np.concatenate([[0.0], np.cumsum(np.where(is_common, np.log10(seen[place] + 1.0), 0.0) if len(known) else np.zeros(len(hashes)))])
                ones = np.concatenate([[0], np.cumsum(is_common)])
                a, b = found.firsts[:-1], found.firsts[1:]
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~is_common)])[found.firsts].astype(np.int32)), pa.array(hashes[~is_common]))
                score, left, lefts = trie.code_length(block, grams_held, gram_log10)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first, block.rows).cast(pa.int64()), pa.array(b - a + 1), pa.array(ones[b] - ones[a] + (ends > 0)),
                    pa.array(logs[b] - logs[a] + np.log10(ends + 1)), pa.array(score), rare,
                    pa.ListArray.from_arrays(pa.array(lefts.astype(np.int32)), pa.array(left)),
                ], ["doc_id", "n_tokens", "n_known", "logs", "score", "rare", "grams"])

    schema = "doc_id long, n_tokens long, n_known long, logs double, score double, rare array<long>, grams array<long>"
    docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{run_dir}/scored")
    scored = spark.read.parquet(f"{run_dir}/scored")
    rare = scored.select("_row", F.explode("rare").alias("word")).join(vocabulary, "word")
    found = rare.groupBy("_row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("c") + 1.0)).alias("more_logs"))
    left = scored.select("_row", F.explode("grams").alias("value"))
    longer = left.join(look_up(left, grams, levels), "value").groupBy("_row").agg(F.sum("log10").alias("more_score"))
    return scored.drop("rare", "grams").join(found, "_row", "left").join(longer, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(unit)).alias("base_score"), (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document, learned from all folds but the third of seven."""
    docs = table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
