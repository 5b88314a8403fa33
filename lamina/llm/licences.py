"""Licence notices in texts, by a classifier trained on templates.

Each paragraph (up to a blank line) is read in windows of WINDOW words that
overlap by half.  Stretches of a window that hold most word pairs of a template
are candidates, for every family on its own.  A logistic regression over hashed
single words and word pairs gives each stretch a probability per licence family
and for "unknown".  It is trained on notices
made from the templates (words dropped, other words around them) against
paragraphs of the corpus.  The least probability that counts is set on
paragraphs kept out of training, so that next to none of them passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.texts import Block, blocks, table, words

# Notices by which a text names its licence.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License", "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache": ("Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License", "SPDX-License-Identifier: Apache-2.0"),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GNU General Public License, version 2",
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD 3-Clause License", "Released under the BSD License"),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "Creative Commons": (
        "Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    "Public domain": ("This is free and unencumbered software released into the public domain", "This work has been dedicated to the public domain", "Released under CC0 1.0 Universal"),
}
FAMILIES = (*TEMPLATES, "unknown")
UNKNOWN = len(TEMPLATES)

WINDOW = 48
SLOTS = 1 << 14
#: Documents whose paragraphs stand for "unknown" in training, at most.
TRAIN_ROWS = 1_000
#: Share of a template's word pairs that a notice holds at least.
CONFIRMED = 0.75
#: What a foreign word inside a notice costs, in word pairs.
FOREIGN = 0.25

PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[ord(c) for c in ".,;:()[]{}\"'!?*#/<>|"]] = ord(" ")


class Windows(NamedTuple):
    """Word and word-pair hashes of a block, and the words each window holds from ``begin`` to ``end``."""

    word: np.ndarray
    pair: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first_byte: np.ndarray
    last_byte: np.ndarray


def windows(block: Block) -> Windows:
    """Windows over all paragraphs of a block; punctuation counts as blank."""
    found = words(Block(block.first, PLAIN[block.data], block.bounds))
    line = np.searchsorted(np.flatnonzero(block.data == ord("\n")), found.starts)
    text = np.searchsorted(block.bounds, found.starts, side="right")
    n = len(line)
    first = np.flatnonzero(np.concatenate([[True], (line[1:] > line[:-1] + 1) | (text[1:] != text[:-1])])) if n else np.zeros(0, dtype=np.int64)
    last = np.concatenate([first[1:], [n]])[:len(first)]
    parts = np.maximum(1, -(-(last - first - WINDOW // 2) // (WINDOW // 2)))
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(first, parts) + step * (WINDOW // 2)
    end = np.minimum(begin + WINDOW, np.repeat(last, parts))
    pair = found.hashes * np.uint64(0x9E3779B97F4A7C15) + np.concatenate([found.hashes[1:], np.zeros(min(n, 1), dtype=np.uint64)])
    pair = (pair ^ (pair >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return Windows(found.hashes, pair, begin, end, found.starts, found.ends)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int64)


class Classifier(NamedTuple):
    """``weights[0]`` for words, ``weights[1]`` for word pairs; templates as sorted pair hashes."""

    weights: np.ndarray
    bias: np.ndarray
    least: float
    templates: list[tuple[int, np.ndarray]]

    def probabilities(self, w: Windows) -> np.ndarray:
        sums = np.zeros((len(w.word) + 1, len(FAMILIES)))
        np.cumsum(self.weights[0][slots(w.word)] + self.weights[1][slots(w.pair)], axis=0, out=sums[1:])
        score = (sums[w.end] - sums[w.begin]) / np.sqrt(np.maximum(w.end - w.begin, 1))[:, None] + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def pairs_of(text: str) -> np.ndarray:
    w = windows(next(blocks(pa.array([text]))))
    return np.unique(w.pair[:-1])


def notices(rng: np.random.Generator, others: list[str], copies: int = 40) -> tuple[list[str], list[int]]:
    """Notices for training: templates with a word dropped now and then and foreign words around them."""
    texts, labels = [], []
    vocabulary = " ".join(others).split() or ["text"]
    for family, templates in enumerate(TEMPLATES.values()):
        for template in templates:
            for _ in range(copies):
                kept = [w for w in template.split() if rng.random() > 0.06]
                around = [" ".join(rng.choice(vocabulary, rng.integers(0, 8))) for _ in range(2)]
                texts.append(f"{around[0]} {' '.join(kept)} {around[1]}".strip())
                labels.append(family)
    return texts, labels


def train(corpus: list[str], seed: int = 3, epochs: int = 60) -> Classifier:
    """Fit the classifier against paragraphs of ``corpus``; a third of them only sets the least probability."""
    rng = np.random.default_rng(seed)
    templates = [(family, pairs_of(t)) for family, group in enumerate(TEMPLATES.values()) for t in group]
    known = np.unique(np.concatenate([p for _, p in templates]))
    paragraphs = sorted({p[:2000] for text in corpus for p in (text or "").split("\n") if p.strip()})
    plain = [p for p in paragraphs if not np.isin(pairs_of(p), known).any()]
    order = rng.permutation(len(plain))
    held, used = [plain[i] for i in order[::3]], [plain[i] for i in order if i % 3]
    texts, labels = notices(rng, used[:200])
    texts, labels = texts + used[:3000], np.array(labels + [UNKNOWN] * len(used[:3000]))
    each = [windows(next(blocks(pa.array([t])))) for t in texts]
    row = np.repeat(np.arange(len(each)), [len(w.word) for w in each])
    word, pair = slots(np.concatenate([w.word for w in each])), slots(np.concatenate([w.pair for w in each]))
    scale = 1 / np.sqrt(np.bincount(row, minlength=len(each)).clip(1))
    weights, bias = np.zeros((2, SLOTS, len(FAMILIES))), np.zeros(len(FAMILIES))
    target = np.eye(len(FAMILIES))[labels]
    cost = (1 / np.bincount(labels, minlength=len(FAMILIES)).clip(1))[labels][:, None]
    squares = [np.full_like(weights, 1e-8), np.full_like(bias, 1e-8)]
    for _ in range(epochs):
        summed = np.stack([np.bincount(row, (weights[0][word] + weights[1][pair])[:, c], len(each)) for c in range(len(FAMILIES))], axis=1)
        score = summed * scale[:, None] + bias
        p = np.exp(score - score.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target) * cost
        pulled = (error * scale[:, None])[row]
        slope = np.zeros_like(weights)
        np.add.at(slope[0], word, pulled)
        np.add.at(slope[1], pair, pulled)
        slope += 1e-5 * weights
        for value, g, s in ((weights, slope, squares[0]), (bias, error.sum(axis=0), squares[1])):
            s += g * g
            value -= 0.3 * g / np.sqrt(s)
    classifier = Classifier(weights, bias, 0.5, templates)
    false = [1 - classifier.probabilities(windows(b))[:, UNKNOWN] for b in blocks(pa.array(held, pa.string()))]
    least = float(np.quantile(np.concatenate(false), 0.999)) if false else 0.5
    return classifier._replace(least=min(max(least, 0.5), 0.95))


def stretches(own: np.ndarray, template: np.ndarray) -> list[tuple[int, int, float]]:
    """(first pair, last pair, similarity) of the parts of a window that hold enough of a template's pairs, apart from each other."""
    at = np.flatnonzero(np.isin(own, template))
    best = None
    for i, a in enumerate(at):
        seen = set()
        for b in at[i:]:
            seen.add(int(own[b]))
            if len(seen) >= CONFIRMED * len(template):
                value = len(seen) - FOREIGN * (b - a + 1 - len(seen))
                if best is None or value > best[0]:
                    best = value, int(a), int(b), len(seen) / len(template)
    if best is None:
        return []
    _, a, b, similar = best
    return [*stretches(own[:a], template), (a, b, similar), *((b + 1 + x, b + 1 + y, z) for x, y, z in stretches(own[b + 1:], template))]


def search(block: Block, classifier: Classifier) -> list[tuple[int, int, int, int, float, float]]:
    """(row, family, first byte, end byte, probability, similarity) of every confirmed notice of a block's texts.

    Of overlapping finds of one family the most similar stands.
    """
    w = windows(block)
    if len(w.word) == 0:
        return []
    known = np.unique(np.concatenate([t for _, t in classifier.templates]))
    hits = np.concatenate([[0], np.cumsum(known[np.minimum(np.searchsorted(known, w.pair), len(known) - 1)] == w.pair)])
    least = CONFIRMED * min(len(t) for _, t in classifier.templates)
    spots = {}
    for i in np.flatnonzero(hits[w.end] - hits[w.begin] >= least):
        # The last word's pair reaches out of the window.
        own = w.pair[w.begin[i]:w.end[i] - 1]
        for family, template in classifier.templates:
            if np.isin(template, own).mean() >= CONFIRMED:
                for a, b, similar in stretches(own, template):
                    spot = family, int(w.begin[i]) + a, int(w.begin[i]) + b + 2
                    spots[spot] = max(similar, spots.get(spot, 0.0))
    if not spots:
        return []
    family, begin, end = np.array(list(spots)).T
    p = classifier.probabilities(w._replace(begin=begin, end=end))
    chance = p[np.arange(len(p)), family]
    # Against "unknown" alone, so that a second family beside it takes nothing away.
    likely = chance / (chance + p[:, UNKNOWN]) >= classifier.least
    found, taken = [], {}
    for k, similar in sorted(enumerate(spots.values()), key=lambda x: (-x[1], begin[x[0]] - end[x[0]], begin[x[0]])):
        start, stop = int(w.first_byte[begin[k]]), int(w.last_byte[end[k] - 1])
        row = int(np.searchsorted(block.bounds, start, side="right")) - 1
        others = taken.setdefault((row, int(family[k])), [])
        if likely[k] and all(stop <= a or b <= start for a, b in others):
            others.append((start, stop))
            found.append((row, int(family[k]), start - int(block.bounds[row]), stop - int(block.bounds[row]), float(chance[k]), similar))
    return sorted(found, key=lambda f: (f[0], f[2], f[1]))


def find_licences(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """doc_id, family, start, end (code points, end exclusive), probability, similarity of every licence notice.

    Null and empty texts have none; repeated rows are reported each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column("doc_id").cast(pa.int64()), []
            for block in blocks(batch.column("text")):
                for row, family, start, end, p, similar in search(block, shared.value):
                    leads = (block.data[block.bounds[row]:block.bounds[row] + end] & 0xC0) != 0x80
                    out.append((ids[block.first + row].as_py(), FAMILIES[family], int(leads[:start].sum()), int(leads.sum()), p, similar))
            columns = list(zip(*out, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "family", "start", "end", "probability", "similarity"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, family string, start long, end long, probability double, similarity double")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    docs = table(spark, root, "documents")
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id").select("text").toPandas()
    return find_licences(docs, train(sample["text"].tolist()))
