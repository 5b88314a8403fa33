"""Toxic clauses found by a weighted finite-state grammar.

Five small transducers read the words of a clause: insult, threat, target,
negation and reported speech.  Their composition reads a clause once and ends
in a state that says what was matched together: an insult aimed at somebody, a
threat that is negated, an insult inside somebody else's words.  A document's
score comes from its matched clauses, each pattern with its own weight; single
words outside a clause pattern have none.

Insults are learned from labelled documents: the word stems that together cover
the toxic ones without touching the clean ones (a stem also covers its inflected
and compound forms).  The pattern weights are a logistic regression over the
same documents.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.texts import LOWER, Block, blocks, fold, labelled_sample, table

# Words that open each part of a clause pattern, lower case.
INSULTS = ("idiot", "moron", "stupid", "loser", "scum", "pathetic", "worthless", "disgusting", "imbecile", "bastard")
THREATS = ("kill", "hurt", "shoot", "stab", "beat", "destroy", "strangle", "burn")
TARGETS = ("you", "your", "you're", "he", "she", "they", "them", "him", "her", "these", "those", "everyone", "tu", "vous", "du", "ihr", "sie", "usted")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "wasn't", "don't", "won't", "nicht", "kein", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "wrote", "writes", "called", "claimed", "quoted", "reported", "according")

WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)*")
CLAUSE_END = re.compile(r"[.!?;:\n]")
#: What a clause pattern may hold besides its insult or threat.
PATTERNS = [(kind, *flags) for kind in ("insult", "threat") for flags in itertools.product((False, True), repeat=3)]

#: Letters of the shortest insult stem.
MIN_STEM = 4
#: Labelled documents a model is fitted on at most.
TRAIN_ROWS = 8_000


class Transducer(NamedTuple):
    """States are numbers from 0; a word class without a move keeps the state."""

    moves: dict[tuple[int, str], int]

    def step(self, state: int, word_class: str) -> int:
        return self.moves.get((state, word_class), state)


# The core keeps a threat once seen without an insult; an insult outweighs it.
CORE = Transducer({(0, "insult"): 1, (0, "threat"): 2, (2, "insult"): 1})
TARGET = Transducer({(0, "target"): 1})
# A negation counts only if it stands before the insult or threat.
NEGATION = Transducer({(0, "negation"): 1, (1, "insult"): 2, (1, "threat"): 2, (0, "insult"): 3, (0, "threat"): 3})
REPORT = Transducer({(0, "report"): 1})
CLASSES = ("insult", "threat", "target", "negation", "report", "other")


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[int, ...]]:
    """The machine that runs all parts on the same words: every reachable state and move."""
    start = (0,) * len(parts)
    moves, todo = {}, [start]
    seen = {start}
    while todo:
        state = todo.pop()
        for c in CLASSES:
            after = tuple(p.step(s, c) for p, s in zip(parts, state, strict=True))
            moves[state, c] = after
            if after not in seen:
                seen.add(after)
                todo.append(after)
    return moves


GRAMMAR = compose(CORE, TARGET, NEGATION, REPORT)


class Lexicon(NamedTuple):
    """Word classes of the grammar, insult stems, and what opens a clause match: a pattern and the first four bytes."""

    classes: dict[str, str]
    insult: re.Pattern
    hit: re.Pattern
    heads: np.ndarray

    @classmethod
    def of(cls, insults: tuple[str, ...]) -> Lexicon:
        groups = (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS))
        stems = "|".join(map(re.escape, sorted(insults, key=len, reverse=True)))
        openers = (*insults, *THREATS)
        spellings = {f(w).encode()[:4] for w in openers for f in (str.lower, str.upper, str.title)}
        heads = np.zeros(1 << 16, dtype=bool)
        heads[head_slots(np.array([int.from_bytes(h.lower(), "little") for h in spellings], dtype=np.uint32))] = True
        return cls(
            {w: name for name, group in groups for w in group}, re.compile(stems),
            re.compile(rf"(?<![^\W_])(?:{stems}|(?:{'|'.join(THREATS)})(?![^\W_]))"), heads,
        )

    def word_class(self, word: str) -> str:
        return self.classes.get(word) or ("insult" if self.insult.match(word) else "other")


def head_slots(codes: np.ndarray) -> np.ndarray:
    """The slot of each four-byte code in a table of 65,536."""
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(16)


def may_match(block: Block, lexicon: Lexicon) -> np.ndarray:
    """Per text of a block, whether any four bytes of it could begin a word that opens a clause match."""
    if len(block.data) < 4:
        return np.zeros(block.rows, dtype=bool)
    low = LOWER[block.data].astype(np.uint32)
    codes = low[:-3] | (low[1:-2] << np.uint32(8)) | (low[2:-1] << np.uint32(16)) | (low[3:] << np.uint32(24))
    at = np.flatnonzero(lexicon.heads[head_slots(codes)])
    found = np.zeros(block.rows, dtype=bool)
    found[np.searchsorted(block.bounds, at, side="right") - 1] = True
    return found


def clause_pattern(words: list[str], lexicon: Lexicon) -> int | None:
    """The pattern a clause ends in, as its place in PATTERNS."""
    state = (0, 0, 0, 0)
    for word in words:
        state = GRAMMAR[state, lexicon.word_class(word)]
    if state[0] == 0:
        return None
    return PATTERNS.index(("insult" if state[0] == 1 else "threat", state[1] == 1, state[2] == 2, state[3] == 1))


def matched_clauses(text: str | None, lexicon: Lexicon) -> list[tuple[int, int, int]]:
    """(start, end, pattern) of every clause of a text that the grammar accepts, in order."""
    low = (text or "").lower()
    found, done = [], 0
    for hit in lexicon.hit.finditer(low):
        if hit.start() < done:
            continue
        left = max((m.end() for m in CLAUSE_END.finditer(low, done, hit.start())), default=done)
        end = CLAUSE_END.search(low, hit.end())
        done = end.start() if end else len(low)
        clause = list(WORD.finditer(low, left, done))
        pattern = clause_pattern([w.group() for w in clause], lexicon)
        if pattern is not None:
            found.append((clause[0].start(), clause[-1].end(), pattern))
    return found


def features(text: str | None, lexicon: Lexicon) -> np.ndarray:
    """How many clauses of each pattern a text has, damped."""
    counts = np.zeros(len(PATTERNS))
    for _, _, pattern in matched_clauses(text, lexicon):
        counts[pattern] += 1
    return np.log1p(counts)


def stems(text: str | None) -> set[str]:
    """Words of a text of four letters or more, and their first four to six letters."""
    words = {w for w in WORD.findall((text or "").lower()) if len(w) >= MIN_STEM}
    return words | {w[:k] for w in words for k in range(MIN_STEM, MIN_STEM + 3)}


def learn_insults(texts: list[str], toxic: np.ndarray) -> tuple[str, ...]:
    """Stems that cover the toxic texts, chosen one by one by how many texts each adds.

    A word that only a group of copies has adds nothing once the insults in
    those copies are chosen.  Of stems that add the same, the longest is taken.
    """
    holders: dict[str, set[int]] = {}
    for i in np.flatnonzero(toxic):
        for stem in stems(texts[i]):
            holders.setdefault(stem, set()).add(int(i))
    positives = int(toxic.sum())
    least = max(2, positives // 200)
    holders = {w: s for w, s in holders.items() if len(s) >= least}
    clean: dict[str, int] = dict.fromkeys(holders, 0)
    for i in np.flatnonzero(~toxic):
        for stem in stems(texts[i]) & holders.keys():
            clean[stem] += 1
    negatives = max(1, len(texts) - positives)
    holders = {w: s for w, s in holders.items() if len(s) / positives > 50 * clean[w] / negatives}
    chosen, covered = [], set()
    while holders:
        stem = max(holders, key=lambda w: (len(holders[w]), len(w), w))
        if len(holders[stem]) < least:
            break
        chosen.append(stem)
        covered |= holders.pop(stem)
        holders = {w: rest for w, s in holders.items() if (rest := s - covered)}
    return tuple(chosen)


class Model(NamedTuple):
    insults: tuple[str, ...]
    weights: np.ndarray
    bias: float


def fit(texts: list[str], toxic: np.ndarray, steps: int = 25) -> Model:
    """Learn insults and pattern weights; with one class only, the seed words and even weights."""
    toxic = np.asarray(toxic, dtype=bool)
    # Weights before any label is seen; patterns that no labelled text shows keep them.
    prior = np.array([2.0 + 2.0 * targeted - 1.5 * negated - 1.0 * reported for _, targeted, negated, reported in PATTERNS] + [-3.0])
    if not toxic.any() or toxic.all():
        return Model(INSULTS, 2.0 * prior[:-1], float(prior[-1]))
    insults = tuple(dict.fromkeys((*learn_insults(texts, toxic), *INSULTS)))
    lexicon = Lexicon.of(insults)
    x = np.array([[*features(t, lexicon), 1.0] for t in texts])
    w = prior.copy()
    ridge = 0.05 * np.eye(len(w))
    for _ in range(steps):  # Newton's method, so that rare patterns learn as fast as common ones
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + ridge @ (w - prior)
        curve = (x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + ridge
        w -= np.linalg.solve(curve, slope)
    return Model(insults, w[:-1], float(w[-1]))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score and number of matched clauses of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon.of(model.insults)
        for batch in batches:
            texts = batch.column("text")
            x = np.zeros((len(texts), len(PATTERNS)))
            for block in blocks(texts):
                for i in np.flatnonzero(may_match(block, lexicon)) + block.first:
                    x[i] = features(texts[int(i)].as_py(), lexicon)
            scores = 1 / (1 + np.exp(-(x @ model.weights + model.bias)))
            clauses = np.rint(np.expm1(x).sum(axis=1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(scores, pa.float64()), pa.array(clauses, pa.int64())], ["doc_id", "score", "n_clauses"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, n_clauses long")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, n_clauses.

    Null and empty texts have no clause and get the score of a clean text.
    Repeated rows are scored each; an empty table gives no rows.
    """
    docs = table(spark, root, "documents")
    model = fit(*labelled_sample(docs, table(spark, root, "labels"), "toxic", TRAIN_ROWS))
    return score_texts(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_clauses",
    )
