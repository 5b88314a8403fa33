"""Personal data: fixed shapes against their plain patterns, looser ones on texts whose answer is known.

All persons, addresses and numbers are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from lamina.llm.personal import base_spans, document_personal_data, estimate_truth, find_personal_data, listed, luhn

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")), "phone": 9 <= len(digits) <= 15}[kind]


def plain_spans(text):
    found = [(m.start(), i, m.end()) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if passes(kind, m[0])]
    return sorted(found)


def test_fixed_shapes_match_their_plain_patterns():
    rng = random.Random(8)
    bits = ["@", ".", "-", " ", "+", "(", ")", "a", "B.c", "1", "25", "256", "001", "4539578763621486", "10.0.0.1", "x@y.zz", "é漢", "%", "+49 30 1234567", "\n", "_"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 25)))
        assert [tuple(s) for s in base_spans(text)] == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 400_000, "1" * 400_000, "a@" * 200_000, "+" * 200_000, "1." * 200_000, "(" * 400_000, "1 " * 200_000, " at " * 100_000])
def test_long_runs_take_little_time(text):
    assert all(text[s.start:s.end] for s in base_spans(text))


CALLS = [f"You can call me, my phone is ({n % 700 + 210}) 555-{1000 + n * 7} in the evening." for n in range(60)]
ORDERS = [f"The order no {n % 700 + 210}555{1000 + n * 7}#x was sent; see page {n}." for n in range(60)]
SPELLED = [f"Contact: john{n} (at) mail{n}.example.com or call." for n in range(30)]


@pytest.fixture(scope="module")
def found(spark):
    texts = [*CALLS, *ORDERS, *SPELLED, None, "", "Write to É <k.l+m@n-o.example.org> é", "+49 30 1234567 " + "w " * 1_200_000 + "10.1.2.3"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    rows = find_personal_data(docs).select("doc_id", listed("base").alias("base"), listed("added").alias("added")).collect()
    assert find_personal_data(docs.limit(0)).isEmpty()
    return texts, {r.doc_id: r for r in rows}


def test_labelers_tell_phone_numbers_from_order_numbers(found):
    texts, rows = found
    assert all(rows[i].added == f"number:{texts[i].index('(')}:{texts[i].index(' in ')}" for i in range(60))
    assert not any(rows[i].added for i in range(60, 120))
    assert all(rows[i].added.startswith("spelled:9:") for i in range(120, 150))


def test_odd_texts(found):
    texts, rows = found
    assert [rows[i].base + rows[i].added for i in (150, 151)] == ["", ""]
    assert rows[152].base == "email:12:33"
    assert rows[153].base == f"phone:0:14,ip:{15 + 2_400_000}:{15 + 2_400_000 + 8}"


def test_reliability_is_estimated_without_labels():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.4
    # Three labelers that are right in 90, 80 and 55 percent of all cases.
    votes = np.stack([np.where(rng.random(20_000) < p, truth, ~truth) * 2 - 1 for p in (0.9, 0.8, 0.55)], axis=1)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    got = estimate_truth(np.zeros(len(patterns), dtype=int), patterns, counts.astype(float))
    best = max((votes[:, 0] > 0, votes.sum(axis=1) > 0), key=lambda guess: (guess == truth).mean())
    assert ((got[place.ravel()] > 0.5) == truth).mean() >= (best == truth).mean() - 0.01


def test_the_report_of_given_documents(spark, sf_small):
    rows = document_personal_data(spark, sf_small).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert len(rows) == len(texts) and any(r.n_email for r in rows)
    for r in rows:
        want = ",".join(f"{list(PLAIN)[k]}:{a}:{b}" for a, k, b in plain_spans(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))
