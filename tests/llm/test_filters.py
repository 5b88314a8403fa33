"""The filter audit against a plain walk through every order.

All texts are made up for the tests.
"""

import re
from itertools import permutations

from lamina.llm.filters import MEASURES, failure_counts, interactions, path_counts

TEXTS = [
    (1, " ".join(f"w{i}" for i in range(120)), "en"), (2, " ".join(f"w{i}" for i in range(120)), "en"), (2, " ".join(f"w{i}" for i in range(120)), "en"),
    (3, "la " * 300, "en"), (4, "la " * 300, "fr"), (5, "", "fr"), (6, None, None), (7, " \t\n", ""), (8, "SHOUT " * 99, "en"), (9, "A & B", "en"),
    (10, "é漢字\x0bé漢字 É", "en"), (None, "la " * 300, "en"), (None, None, "de"), (11, "x" * 2_500_000 + " #", "de"), (12, "SHOUT " * 99, "en"),
    (0, "only " * 50 + "$", "en"), (13, "only " * 50 + "$", "en"), (14, "\x1cone word", "en"),
]
LABELS = [(1, 1, 0), (2, 1, 0), (3, 0, 1), (8, 1, 1), (12, None, 1), (12, 1, None), (99, 1, 1), (None, 1, 1)]


def failures(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smaller = any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in TEXTS)
    checks = {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": smaller,
    }
    return {name for name, fails in checks.items() if fails}


def walked(rows):
    """Each order's steps, one document after another."""
    out, removed_by = {}, {}
    for order in permutations("ABCDE"):
        left = list(range(len(rows)))
        for step, name in enumerate(order, 1):
            gone = [i for i in left if name in rows[i][0]]
            earlier = [i for i in range(len(rows)) if i not in left and name in rows[i][0]]
            left = [i for i in left if i not in gone]
            alone = sum(fails == {name} for fails, _, _ in rows)
            out["".join(order), step] = [len(left), len(gone), len(earlier), alone, sum(rows[i][1] for i in gone), sum(rows[i][2] for i in gone)]
            removed_by[name] = removed_by.get(name, 0) + len(gone)
    return {key: [*values, removed_by[key[0][key[1] - 1]]] for key, values in out.items()}


def test_every_order_matches_a_plain_walk(spark):
    docs = spark.createDataFrame([(*row, "x", 7) for row in TEXTS], "doc_id long, text string, lang string, mask string, part int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    good = {i for i, q, _ in LABELS if q == 1 and i is not None}
    toxic = {i for i, _, t in LABELS if t == 1 and i is not None}
    parts = {}
    for doc_id, text, lang in TEXTS:
        parts.setdefault(lang or "", []).append((failures(doc_id, text), doc_id in good, doc_id in toxic))
    got = {(r.part, r.filter_order, r.step): [r[m] for m in (*MEASURES, "shapley")] for r in interactions(failure_counts(docs, labels)).collect()}
    assert got == {(part, *key): values for part, rows in parts.items() for key, values in walked(rows).items()}
    assert interactions(failure_counts(docs.limit(0), labels)).isEmpty()


def test_all_orders_pass_through_each_level():
    forward, backward = path_counts(5)
    for level in range(6):
        assert sum(forward[s] * backward[s] for s in range(32) if s.bit_count() == level) == 120
