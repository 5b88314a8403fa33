"""Finds personal data in texts: by fixed shapes, and beyond them by labelers that vote.

Fixed shapes (mail and IP addresses, payment cards, international phone numbers)
are always reported.  Looser candidates, such as a number without a country code
or an address spelled out, are too often something else.  Labelers vote on every
candidate: by its shape, by word lists, and by what stands around it.  None is
right throughout, so expectation-maximisation estimates from their agreement how
reliable each is and how likely each candidate is personal.  Those estimates
train a logistic classifier on the candidates' own features, which decides.

Votes and features take few values, so the corpus is counted per combination:
every candidate of every document has its part in the model, and only these
counts reach Spark's driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lamina.llm.texts import table
from lamina.session import new_run_dir

#: Kinds in the order in which spans that start together are listed; the first four have fixed shapes.
KINDS = ("email", "ip", "card", "phone", "spelled", "number", "person")
BASE = KINDS[:4]
#: Least probability at which a candidate without a fixed shape is reported.
THRESHOLD = 0.5
EM_ROUNDS = 100

LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[0-9(](?:[ ().-]{0,2}[0-9])++")
SPELLED_AT = re.compile(r" ?(?:[(\[]at[)\]]) ?| at ")
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?: ?(?:[(\[]dot[)\]]) ?[A-Za-z0-9-]++| dot [A-Za-z0-9-]++|\.[A-Za-z0-9-]++)++")
PERSON = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra|Sr)\b\.? ([A-Z][a-z]+(?:[ -][A-Z][a-z]+){0,2})")

# Word lists of the labelers: common mail domains' ends, calling codes, first digits of cards, given names.
MAIL_ENDS = set("com org net edu gov info io co uk de fr es it nl ch at be eu us ca au jp br".split())
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "52", "54", "55", "61", "81", "82", "86", "90", "91")
ISSUERS = ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
GIVEN_NAMES = set("Anna Carlos Claire David Elena Hans Hugo James Jane John Jose Juan Julia Karl Laura Maria Marie Mary Michael Paul Peter Pierre Robert Sarah Sofia Thomas".split())
# Words before a candidate that speak for personal data, and those that speak for some other number or code.
PERSONAL_CUES = re.compile(r"(?i)\b(?:e-?mail|mail|contact|call|phone|tel|telephone|mobile|cell|fax|reach|write|card|visa|mastercard|account|address|host|login|name|born|ssn|whatsapp)\b")
OTHER_CUES = re.compile(r"(?i)\b(?:version|isbn|issn|doi|order|invoice|item|part|serial|page|pages|pp|vol|volume|figure|fig|table|no|nr|number|ref|id|grant|code|from|since|score)\b")
CUE_REACH = 32

CANDIDATE = "struct<start:int,kind:int,end:int,votes:string,features:string>"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def count_digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def at_spans(text: str, ats: Iterator[tuple[int, int]], domain: re.Pattern, kind: int) -> Iterator[Span]:
    """Mail addresses around the places of their "at": the run of local characters before it and the domain behind it.

    Each stretch between two places is read once, however long a text without blanks may be.
    """
    free = 0
    for at, after in ats:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(LOCAL)))
        found = domain.match(text, after) if start < at else None
        if found:
            yield Span(start, kind, found.end())
        free = found.end() if found else after


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of the fixed shapes; a match that fails its check is dropped without another try."""
    found = []
    if "@" in text:
        found += at_spans(text, ((m.start(), m.end()) for m in re.finditer("@", text)), DOMAIN, 0)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(Span(m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        found += [Span(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= count_digits(m[0]) <= 15]
    return sorted(found)


def loose_spans(text: str, base: list[Span]) -> list[Span]:
    """Candidates without a fixed shape that touch none with one."""
    found = []
    if "(at)" in text or "[at]" in text or " dot " in text:
        places = ((m.start(), m.end()) for m in SPELLED_AT.finditer(text))
        # "at" as a word starts an address only if its dots are spelled out too.
        found += [s for s in at_spans(text, places, SPELLED_DOMAIN, 4) if " at " not in text[s.start:s.end] or " dot " in text[s.start:s.end]]
    found += [Span(m.start(), 5, m.end()) for m in NUMBER.finditer(text) if m.end() - m.start() >= 7 and 7 <= count_digits(m[0]) <= 19]
    found += [Span(m.start(1), 6, m.end(1)) for m in PERSON.finditer(text)]
    loose, at = [], 0
    for span in sorted(found):
        while at < len(base) and base[at].end <= span.start:
            at += 1
        if at == len(base) or base[at].start >= span.end:
            loose.append(span)
    return loose


def shape_vote(kind: int, value: str, digits: str) -> int:
    """Whether the value is built like personal data of its kind."""
    if KINDS[kind] == "number":
        if re.fullmatch(r"[12][0-9]{3}[ .-][0-9]{1,2}[ .-][0-9]{1,2}|[0-9]{1,2}[ .-][0-9]{1,2}[ .-][12][0-9]{3}|[12][0-9]{3} ?- ?[12][0-9]{3}", value):
            return -1
        return 1 if re.fullmatch(r"\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{1,4}[ -][0-9]{5,8}", value) else -1
    return 1 if len(set(digits)) != 1 else -1


def list_vote(kind: int, value: str, digits: str) -> int:
    """What the word lists say of the value."""
    name = KINDS[kind]
    if name in ("email", "spelled"):
        return 1 if re.split(r"[^A-Za-z0-9]+", value)[-1].lower() in MAIL_ENDS else -1
    if name == "ip":
        return -1 if value.startswith(("0.", "10.", "127.", "192.168.", "255.")) else 1
    if name == "card":
        return 1 if digits.startswith(ISSUERS) else -1
    if name == "phone":
        return 1 if digits.startswith(CALLING_CODES) else -1
    if name == "number":
        return 1 if len(digits) == 10 and digits[0] > "1" and digits[3] > "1" else 0
    return 1 if value.split()[0] in GIVEN_NAMES else 0


def context_vote(before: str) -> int:
    """What the words shortly before the value speak for; the nearest counts."""
    personal = max((m.end() for m in PERSONAL_CUES.finditer(before)), default=0)
    other = max((m.end() for m in OTHER_CUES.finditer(before)), default=0)
    return (personal > other) - (other > personal)


def edge_vote(before: str, after: str) -> int:
    """Whether the value stands free, not inside a longer code, sum or path."""
    return -1 if before[-1:].isalnum() or after[:1].isalnum() or before[-1:] in "#$€£/=_-." and before or after[:1] in "%$€£/=_" and after else 1


def judged(text: str, span: Span) -> dict:
    """A span with its labelers' votes and the features that the classifier reads, each as a short code."""
    value, before, after = text[span.start:span.end], text[max(0, span.start - CUE_REACH):span.start], text[span.end:span.end + 1]
    digits = "".join(c for c in value if "0" <= c <= "9")[:20]
    votes = (shape_vote(span.kind, value[:200], digits), list_vote(span.kind, value[:200], digits), context_vote(before), edge_vote(before, after))
    marks = "".join(mark for mark in " -.(" if mark in value[:200]) if span.kind == 5 else ""
    features = (KINDS[span.kind], str(len(digits)) if span.kind in (2, 3, 5) else "", marks, "-0+"[votes[2] + 1], "-0+"[votes[3] + 1], "-0+"[votes[0] + 1])
    return {**span._asdict(), "votes": "".join("-0+"[v + 1] for v in votes), "features": "|".join(features)}


def candidates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, and its ``found`` spans of every kind with votes and features."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("votes", pa.string()), ("features", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = base_spans(text)
                found.append([judged(text, s) for s in sorted([*base, *loose_spans(text, base)])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, found array<{CANDIDATE}>")


def estimate_truth(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of each (kind, votes) combination to be personal data, by expectation-maximisation.

    A labeler's reliability is how it votes on personal data and on other data;
    a kind has its own share of personal data.  One pseudo-count of agreement a
    cell keeps a labeler that never met one of the two from being fully trusted.
    """
    truth = np.clip(0.5 + 0.2 * votes.sum(axis=1), 0.05, 0.95)
    for _ in range(EM_ROUNDS):
        weight = np.stack([1 - truth, truth]) * counts
        odds = np.zeros((2, len(counts)))
        for kind in np.unique(kinds):
            share = weight[:, kinds == kind].sum(axis=1) + 1
            odds[:, kinds == kind] += np.log(share / share.sum())[:, None]
        for labeler in votes.T:
            # Prior counts say that labelers are right more often than wrong.
            cells = np.array([[weight[y, labeler == v].sum() + (4 if (v > 0) == bool(y) else 1) for v in (-1, 0, 1)] for y in (0, 1)])
            odds += np.log(cells / cells.sum(axis=1, keepdims=True))[:, labeler + 1]
        new = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
        if np.abs(new - truth).max() < 1e-6:
            break
        truth = new
    return new


def fit_classifier(features: list[str], truth: np.ndarray, counts: np.ndarray) -> dict[str, float]:
    """Logistic regression (Newton's method) on one-hot feature parts, with ``truth`` as soft labels; its score per feature code."""
    parts = [[f"{i}{p}" for i, p in enumerate(code.split("|"))] for code in features]
    index = {p: i for i, p in enumerate(sorted({p for row in parts for p in row}))}
    x = np.zeros((len(parts), len(index) + 1))
    x[:, -1] = 1
    for row, names in enumerate(parts):
        x[row, [index[p] for p in names]] = 1
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (truth - p)) - w
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
        w += np.clip(step, -5, 5)
    return dict(zip(features, (1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))).tolist()))


def train(found: DataFrame) -> dict[str, float]:
    """The classifier's score per feature code, learnt from all candidates.

    At most 7 x 81 vote rows and some ten thousand feature codes exist, whatever the corpus.
    """
    spans = found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes", "s.features").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if spans.empty:
        return {}
    patterns = spans.groupby(["kind", "votes"], as_index=False)["n"].sum()
    votes = np.array([["-0+".index(v) - 1 for v in code] for code in patterns["votes"]])
    patterns["truth"] = estimate_truth(patterns["kind"].to_numpy(), votes, patterns["n"].to_numpy(dtype=float))
    rows = spans.merge(patterns[["kind", "votes", "truth"]], on=["kind", "votes"])
    rows["sure"] = rows["truth"] * rows["n"]
    codes = rows.groupby("features", as_index=False)[["n", "sure"]].sum().sort_values("features")
    return fit_classifier(codes["features"].tolist(), (codes["sure"] / codes["n"]).to_numpy(), codes["n"].to_numpy(dtype=float))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``base`` spans of fixed shape and ``added`` ones that the classifier reports.

    Starts and ends are code points, ends exclusive.  Null and empty texts have
    none; repeated rows are returned each.
    """
    path = f"{new_run_dir(docs.sparkSession, 'personal')}/candidates"
    candidates(docs).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    scores = train(found)
    accepted = F.array(*(F.lit(code) for code, score in sorted(scores.items()) if score >= THRESHOLD and code.split("|")[0] not in BASE)).cast("array<string>")
    return found.select(
        "doc_id", F.filter("found", lambda s: s["kind"] < len(BASE)).alias("base"),
        F.filter("found", lambda s: (s["kind"] >= len(BASE)) & F.array_contains(accepted, s["features"])).alias("added"),
    )


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: doc_id, a count per fixed shape, base_sha256, spans and n_added."""
    found = find_personal_data(table(spark, root, "documents"))
    of_kind = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return found.select(
        "doc_id", *(of_kind(i) for i in range(len(BASE))), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"), F.size("added").cast("long").alias("n_added"),
    )
