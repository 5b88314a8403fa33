"""SentencePiece encoding by sampling: distinct segmentations of a text, and decoding.

A text's lattice has an edge for every vocabulary piece at every place.  The
search draws ``samples`` different paths without replacement: each path set of
the lattice carries its probability plus Gumbel noise, the set with the largest
perturbed value is opened next, and opening it fixes one path and leaves its
alternatives as new sets with noise cut off at that value.  Sets are kept by
where they leave a path already drawn, so an opened set needs new draws only
from there on.  Noise comes from the row's key, never from its neighbours.

No piece reaches over a blank or a line end, so the lattice falls into units
between them.  A block of texts shares one lattice of its distinct units, and
all units take their steps together in numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from lamina.llm.texts import Block, _power_tables, blocks, mix, table

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
BLANK, LINE_END = 0x20, 0x0A
#: Bytes of text that share a lattice: the more, the more often its units repeat, but each takes up to 200 bytes of memory.
BLOCK = 1 << 19
#: What a byte of a character without a piece costs, in natural logs.
BYTE_SCORE = -12.0
#: Alternatives that hold a smaller share than this of their set are not opened.
LEAST_SHARE = 1e-6


#: Bytes of the character that each byte begins; 0 for bytes within one.
LEAD = np.repeat(np.array([1, 0, 2, 3, 4], dtype=np.int8), [0x80, 0x40, 0x20, 0x10, 0x10])


class Vocabulary(NamedTuple):
    """Pieces as bytes (the blank sign as a blank), their log-probabilities and their hashes.

    ``maybe`` and ``begins`` tell by a hash's top bits whether it can be that of a piece, or of the beginning of one.
    """

    texts: np.ndarray
    firsts: np.ndarray
    scores: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    maybe: np.ndarray
    begins: np.ndarray
    byte_ids: np.ndarray


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch of ``data`` follows, and the factors to use with them."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return sums, down


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """Read a model file.  A merge model lists pieces by how early they were merged; their probabilities follow Zipf's law of that rank."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    texts = [(p.piece.replace("▁", " ").encode() if p.type == 1 else bytes([int(p.piece[3:5], 16)]) if p.type == 6 else b"") for p in model.pieces]
    merged = model.trainer_spec.model_type == 2
    rank = np.array([min(-p.score, len(texts)) if p.type == 1 else 0 for p in model.pieces])
    scores = -np.log((rank + 3) * np.sum(1 / (np.arange(len(texts)) + 3))) if merged else np.array([p.score for p in model.pieces])
    byte_ids = np.zeros(256, dtype=np.int64)
    for i, p in enumerate(model.pieces):
        if p.type == 6:
            byte_ids[texts[i][0]] = i
            scores[i] = BYTE_SCORE
    usable = [i for i, p in enumerate(model.pieces) if p.type == 1 and texts[i] and b" " not in texts[i][1:]]
    flat = np.frombuffer(b"".join(texts), dtype=np.uint8)
    firsts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    sums, down = byte_sums(flat)
    hashes = mix((sums[firsts[1:]] - sums[firsts[:-1]]) * down[firsts[:-1]])[usable]
    order = np.argsort(hashes)
    maybe = np.zeros(1 << 22, dtype=bool)
    maybe[hashes >> np.uint64(42)] = True
    begins = np.zeros(1 << 22, dtype=bool)
    for length in range(1, max(len(texts[i]) for i in usable) + 1):
        at = firsts[[i for i in usable if len(texts[i]) >= length]]
        begins[mix((sums[at + length] - sums[at]) * down[at]) >> np.uint64(42)] = True
    return Vocabulary(flat, firsts, scores, hashes[order], np.array(usable)[order], maybe, begins, byte_ids)


class Lattice(NamedTuple):
    """Nodes and their edges, likeliest long pieces first; ``ends`` counts up a node's edge shares to 1."""

    node_of: np.ndarray
    first: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    target: np.ndarray
    total: np.ndarray


def build_lattice(data: np.ndarray, unit_ends: np.ndarray, v: Vocabulary) -> Lattice:
    """The lattice of units laid end to end in ``data``; ``unit_ends`` holds for each byte where its unit ends."""
    n = len(data)
    sums, down = byte_sums(data)
    lead = LEAD[data]
    known = np.zeros(n, dtype=bool)
    found, i, length = [], np.flatnonzero(lead > 0), 1
    while len(i):  # places where some piece begins with the first ``length`` bytes
        i = i[i + length <= unit_ends[i]]
        h = mix((sums[i + length] - sums[i]) * down[i])
        top = h >> np.uint64(42)
        likely = v.maybe[top]
        here, h = i[likely], h[likely]
        place = np.minimum(np.searchsorted(v.hashes, h), len(v.hashes) - 1)
        same = v.hashes[place] == h
        here = here[same]
        found.append((here, length, v.ids[place[same]]))
        known[here[lead[here] == length]] = True
        i, length = i[v.begins[top]], length + 1
    starts = np.flatnonzero(lead > 0)
    lost = starts[~known[starts]]
    unknown = (lost[:, None] + np.arange(4))[np.arange(4) < lead[lost][:, None]]
    found.append((unknown, 1, v.byte_ids[data[unknown]]))

    edges = np.bincount(np.concatenate([f[0] for f in found]), minlength=n)
    places = np.flatnonzero(edges)
    places = places[np.argsort(unit_ends[places] - places, kind="stable")]
    node_of = np.full(n + 1, -1)
    node_of[places] = np.arange(len(places))
    first = np.concatenate([[0], np.cumsum(edges[places])])
    piece, target = np.zeros(first[-1], dtype=np.int32), np.zeros(first[-1], dtype=np.int32)
    filled = first[:-1].copy()
    for i, length, ids in reversed(found):
        node = node_of[i]
        piece[filled[node]] = ids
        target[filled[node]] = np.where(i + length < unit_ends[i], node_of[i + length], -1)
        filled[node] += 1
    score = v.scores[piece]
    total, log_share = np.zeros(len(places) + 1), np.zeros(len(piece))  # the last total is that of a unit's end
    left = unit_ends[places] - places
    for a, b in zip(bounds := np.flatnonzero(np.concatenate([[True], left[1:] != left[:-1]])), [*bounds[1:], len(places)], strict=True):
        e = slice(first[a], first[b])
        value = score[e] + total[target[e]]
        begins, sizes = first[a:b] - first[a], np.diff(first[a:b + 1])
        top = np.maximum.reduceat(value, begins)
        total[a:b] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, sizes)), begins))
        log_share[e] = value - np.repeat(total[a:b], sizes)
    running = np.cumsum(np.exp(log_share))
    ends = running - np.repeat(np.concatenate([[0.0], running])[first[:-1]], np.diff(first))
    ends[first[1:] - 1] = 2.0
    return Lattice(node_of, first, ends, piece, score, target, total)


class Draws(NamedTuple):
    """Pieces drawn for a list of units, where each unit's pieces begin, and each unit's log-probability."""

    pieces: np.ndarray
    firsts: np.ndarray
    log_share: np.ndarray


def uniform(keys: np.ndarray) -> np.ndarray:
    return ((mix(keys) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def draw(lattice: Lattice, nodes: np.ndarray, keys: np.ndarray) -> Draws:
    """One path for each unit, from its first node to its end; a key gives the same path at any time."""
    log_share = -lattice.total[nodes]
    counts = np.zeros(len(nodes), dtype=np.int64)
    active, node, steps = np.arange(len(nodes)), nodes, []
    while len(active):
        u = uniform(keys[active] + np.uint64((len(steps) * 0xC2B2AE3D27D4EB4F) % (1 << 64)))
        edge = lattice.first[node]
        late = np.flatnonzero(u > lattice.ends[edge])
        while len(late):
            edge[late] += 1
            late = late[u[late] > lattice.ends[edge[late]]]
        steps.append((active, lattice.piece[edge]))
        log_share[active] += lattice.score[edge]
        counts[active] += 1
        node = lattice.target[edge]
        going = node >= 0
        active, node = active[going], node[going]
    firsts = np.concatenate([[0], np.cumsum(counts)])
    pieces = np.zeros(firsts[-1], dtype=np.int32)
    for k, (units, ids) in enumerate(steps):
        pieces[firsts[units] + k] = ids
    return Draws(pieces, firsts, np.minimum(log_share, 0.0))


def draw_other(lattice: Lattice, node: int, taken: list[list[int]], key: np.uint64) -> tuple[np.ndarray, float]:
    """A path of one unit that is none of ``taken``, by its share among those left; and its log-probability.

    At each node an edge weighs what it holds without the taken paths that use
    it, so nothing is drawn in vain, however likely the taken paths are.
    """
    def held(at: int, path: list[int]) -> float:
        log = 0.0
        for piece in path:
            edge = next(e for e in range(lattice.first[at], lattice.first[at + 1]) if lattice.piece[e] == piece)
            log += lattice.score[edge] + lattice.total[lattice.target[edge]] - lattice.total[at]
            at = lattice.target[edge]
        return float(np.exp(log))

    head, log_share, at = [], 0.0, node
    while taken and at >= 0:
        edges = np.arange(lattice.first[at], lattice.first[at + 1])
        logs = lattice.score[edges] + lattice.total[lattice.target[edges]] - lattice.total[at]
        weights = np.array([max(0.0, np.exp(log) - sum(held(at, t) for t in taken if t[0] == lattice.piece[e])) for e, log in zip(edges, logs, strict=True)])
        weights[[any(t == [lattice.piece[e]] for t in taken) for e in edges]] = 0.0
        key = mix(np.array([key + np.uint64(1)]))[0]
        pick = min(int(np.searchsorted(np.cumsum(weights), uniform(np.array([key]))[0] * weights.sum(), side="right")), int(np.flatnonzero(weights).max(initial=0)))
        head.append(int(lattice.piece[edges[pick]]))
        log_share += logs[pick]
        taken = [t[1:] for t in taken if t[0] == head[-1]]
        at = lattice.target[edges[pick]]
    if at >= 0:
        rest = draw(lattice, np.array([at]), np.array([key]))
        head.extend(rest.pieces.tolist())
        log_share += rest.log_share[0]
    return np.array(head, dtype=np.int32), min(float(log_share), 0.0)


class Path:
    """A drawn segmentation of one text and the perturbed values of the sets that leave it at each unit."""

    def __init__(self, pieces: np.ndarray, firsts: np.ndarray, log_share: np.ndarray, value: float, noise: np.ndarray, begin: int) -> None:
        self.pieces, self.firsts, self.log_share, self.value = pieces, firsts, log_share, value
        self.before = np.concatenate([[0.0], np.cumsum(log_share)])
        self.used = -np.expm1(log_share)  # share of the alternatives at each unit
        self.open = np.full(len(log_share), -np.inf)
        at = np.arange(begin, len(log_share))
        at = at[self.used[at] > LEAST_SHARE]
        self.open[at] = cut_gumbel(self.before[at] + np.log(self.used[at]), value, noise[at])
        self.taken: dict[int, list[list[int]]] = {}

    def unit(self, k: int) -> list[int]:
        return self.pieces[self.firsts[k]:self.firsts[k + 1]].tolist()


def cut_gumbel(place: np.ndarray, most: float, u: np.ndarray) -> np.ndarray:
    """Gumbel noise around ``place``, given that it stays below ``most``."""
    return place - np.log(np.exp(np.minimum(place - most, 700.0)) - np.log(u))


def sample_block(block: Block, keys: np.ndarray, v: Vocabulary, samples: int) -> list[tuple[list[Path], float]]:
    """Per text: its drawn paths, best perturbed value first, and the value of the best set left closed."""
    lengths = np.diff(block.bounds)
    extra = (lengths > 0).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths + extra)])
    data = np.full(bounds[-1], BLANK, dtype=np.uint8)
    data[np.arange(len(block.data)) + np.repeat(np.cumsum(extra), lengths)] = block.data
    begins = (data == BLANK) | (data == LINE_END)
    begins[1:] |= data[:-1] == LINE_END
    begins[bounds[:-1][lengths > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.concatenate([starts[1:], [len(data)]]) if len(starts) else starts
    unit_firsts = np.searchsorted(starts, bounds)
    if len(starts) == 0:
        return [([], -np.inf)] * block.rows
    sums, down = byte_sums(data)
    _, one, unit = np.unique(mix((sums[ends] - sums[starts]) * down[starts]), return_index=True, return_inverse=True)
    sizes = ends[one] - starts[one]
    laid = np.concatenate([[0], np.cumsum(sizes)])
    lattice = build_lattice(data[np.arange(laid[-1]) + np.repeat(starts[one] - laid[:-1], sizes)], np.repeat(laid[1:], sizes), v)
    nodes = lattice.node_of[laid[:-1]][unit]
    place = np.arange(len(starts)) - np.repeat(unit_firsts[:-1], np.diff(unit_firsts))
    unit_keys = mix(np.repeat(keys, np.diff(unit_firsts)) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def salted(k: np.ndarray, salt: int) -> np.ndarray:
        return mix(k ^ np.uint64((salt * 0xD1342543DE82EF95 + 1) % (1 << 64)))

    drawn = draw(lattice, nodes, salted(unit_keys, 0))
    noise = uniform(salted(unit_keys, 1))
    roots = -np.log(-np.log(uniform(salted(keys, 2))))
    paths: list[list[Path]] = []
    for row in range(block.rows):
        a, b = unit_firsts[row], unit_firsts[row + 1]
        f = drawn.firsts[a:b + 1]
        paths.append([Path(drawn.pieces[f[0]:f[-1]], f - f[0], drawn.log_share[a:b], roots[row], noise[a:b], 0)] if b > a else [])
    for k in range(1, samples):
        opened = []
        for row, own in enumerate(paths):
            best = max(((p.open.max(), i) for i, p in enumerate(own)), default=(-np.inf, 0))
            if len(own) == k and best[0] > -np.inf:
                opened.append((row, own[best[1]], int(own[best[1]].open.argmax()), best[0]))
        if not opened:
            break
        begin = np.array([unit_firsts[row] + d for row, _, d, _ in opened])
        count = np.array([unit_firsts[row + 1] for row, *_ in opened]) - begin
        firsts = np.concatenate([[0], np.cumsum(count)])
        which = np.arange(firsts[-1]) + np.repeat(begin - firsts[:-1], count)
        tail = draw(lattice, nodes[which], salted(unit_keys[which], 3 * k))
        noise = uniform(salted(unit_keys[which], 3 * k + 1))
        for j, (row, path, d, value) in enumerate(opened):
            taken = path.taken.setdefault(d, [path.unit(d)])
            a, b = firsts[j], firsts[j + 1]
            f = tail.firsts[a:b + 1]
            first, share = tail.pieces[f[0]:f[1]], tail.log_share[a]
            if first.tolist() in taken:  # the set holds only the other segmentations of this unit
                first, share = draw_other(lattice, nodes[which[a]], taken, salted(unit_keys[which[a:a + 1]], 3 * k + 2)[0])
            taken.append(first.tolist())
            left = path.used[d] - np.exp(share)
            path.used[d] = left
            u = uniform(salted(unit_keys[which[a:a + 1]], 3 * k + (1 << 60)))[0]
            path.open[d] = cut_gumbel(path.before[d] + np.log(left), value, u) if left > LEAST_SHARE else -np.inf
            cut = path.firsts[d]
            pieces = np.concatenate([path.pieces[:cut], first, tail.pieces[f[1]:f[-1]]])
            unit_starts = np.concatenate([path.firsts[:d + 1], f[1:] - f[1] + cut + len(first)])
            shares = np.concatenate([path.log_share[:d], [share], tail.log_share[a + 1:b]])
            paths[row].append(Path(pieces, unit_starts, shares, value, np.concatenate([np.ones(d), noise[a:b]]), d + 1))
    return [(own, max((p.open.max() for p in own), default=-np.inf)) for own in paths]


def decode(pieces: np.ndarray, v: Vocabulary) -> bytes:
    """The text of a list of pieces, without the blank that encoding puts before it."""
    sizes = v.firsts[pieces + 1] - v.firsts[pieces]
    ends = np.cumsum(sizes)
    return v.texts[np.arange(ends[-1] if len(ends) else 0) + np.repeat(v.firsts[pieces] - ends + sizes, sizes)].tobytes()[1:]


def sample_pieces(docs: DataFrame, model_path: str, samples: int = SAMPLES) -> DataFrame:
    """One row per document and drawn segmentation.

    ``sample`` counts from 1, ``log_prob`` is the segmentation's natural
    log-probability, ``inclusion`` the chance that a draw of this size holds it,
    ``pieces`` its ids and ``exact`` whether decoding gives the text back.  A
    text with fewer segmentations has fewer rows; a null or empty text has one
    row without pieces.  Equal keys and texts give equal samples.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(SparkFiles.get(name))
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            row_keys = mix(ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + np.uint64(0x632BE59BD9B4E019))
            for block in blocks(batch.column("text"), BLOCK):
                rows, ranks, logs, inclusion, pieces, exact = [], [], [], [], [], []
                for row, (paths, closed) in enumerate(sample_block(block, row_keys[block.first:block.first + block.rows], v, samples)):
                    text = block.data[block.bounds[row]:block.bounds[row + 1]].tobytes()
                    for rank, path in enumerate(paths, 1):
                        log_prob = float(path.before[-1])
                        rows.append(row)
                        ranks.append(rank)
                        logs.append(log_prob)
                        inclusion.append(float(-np.expm1(-np.exp(min(log_prob - closed, 50.0)))) if closed > -np.inf else 1.0)
                        pieces.append(path.pieces)
                        exact.append(decode(path.pieces, v) == text)
                    if not paths:
                        for column, value in ((rows, row), (ranks, 1), (logs, 0.0), (inclusion, 1.0), (pieces, np.zeros(0, dtype=np.int32)), (exact, True)):
                            column.append(value)
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    ids.slice(block.first, block.rows).take(pa.array(rows, pa.int64())), pa.array(ranks, pa.int32()), pa.array(logs, pa.float64()), pa.array(inclusion, pa.float64()),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pieces).astype(np.int32))), pa.array(exact, pa.bool_()),
                ], ["doc_id", "sample", "log_prob", "inclusion", "pieces", "exact"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, sample int, log_prob double, inclusion double, pieces array<int>, exact boolean")


def document_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Sampled segmentations of every document, with the model in the folder that TOKENIZER_DIR names unless another is given."""
    return sample_pieces(table(spark, root, "documents"), model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
