"""Co-author pairs and protocol chains on small built inputs, against brute force."""

import itertools
import random
from collections import Counter

import pytest
from lamina.plans.coauthors import authorships, pairs_sharing
from lamina.plans.qc_chains import protocol_chains


def brute_pairs(rows):
    by_article = {}
    for article, name in rows:
        if article is None or name is None:
            continue
        norm = " ".join(name.split()).upper()
        if norm:
            by_article.setdefault(article, set()).add(norm)
    shared = Counter()
    for names in by_article.values():
        for a, b in itertools.combinations(sorted(names), 2):
            shared[(a, b)] += 1
    return {pair: n for pair, n in shared.items() if n >= 2}


@pytest.mark.parametrize("block", [1, 2, 64])
def test_coauthor_pairs_match_brute_force(spark, block):
    # Made-up author lists: spelling variants, blanks, a NULL name, repeated
    # rows and one wide article sharing authors with narrow ones.
    rows = [
        ("a1", "ann lee"), ("a1", "Bo  Chan"), ("a1", "cy"), ("a1", "cy"),
        ("a2", "ANN LEE "), ("a2", "bo chan"), ("a2", "dee"),
        ("a3", "cy"), ("a3", "dee"), ("a3", "ann lee"), ("a3", None), ("a3", "   "),
        ("w", "ann lee"), ("w", "bo chan"), ("w", "cy"), ("w", "dee"), ("w", "eve"), ("w", "fay"),
        ("w2", "eve"), ("w2", "fay"), ("w2", "cy"), ("w2", "dee"), ("w2", "gus"),
        (None, "ann lee"),
    ]
    df = spark.createDataFrame(rows, "DocArticleUuid string, AuthName string")
    got = {(r["author_a"], r["author_b"]): r["shared_articles"] for r in pairs_sharing(authorships(df), 2, block).collect()}
    assert got == brute_pairs(rows)


def brute_chains(protocols):
    """protocols: id -> (subject, prev, next)."""
    best = {}
    for start, (subj, prev, _) in protocols.items():
        if prev:
            continue
        walk, node = [], start
        while node in protocols and protocols[node][0] == subj and node not in walk:
            walk.append(node)
            node = protocols[node][2]
        for pos, node in enumerate(walk):
            cand = (start, pos, pos == len(walk) - 1)
            if node not in best or cand[0] < best[node][0]:
                best[node] = cand
    return {p: best.get(p, (None, None, False)) for p in protocols}


def test_protocol_chains_match_brute_force(spark):
    protocols = {
        # a straight chain s1 -> b -> c
        "s1": ("S", "", "b"), "b": ("S", "s1", "c"), "c": ("S", "b", ""),
        # a second start merging into the same chain
        "s0": ("S", "", "c"),
        # a chain running into a loop: t -> u -> v -> u
        "t": ("T", "", "u"), "u": ("T", "t", "v"), "v": ("T", "u", "u"),
        # a link into another subject stops the walk
        "x": ("X", "", "b"),
        # unreachable: its previous id is set but nothing links to it
        "orphan": ("S", "zz", ""),
        # a next id that does not exist
        "y": ("Y", "", "missing"),
    }
    rows = [(p, s, prev, nxt) for p, (s, prev, nxt) in protocols.items()]
    rows.append(("b", "S", "s1", "c"))  # an exact copy
    df = spark.createDataFrame(rows, "DocDocId string, DocSubjectDocId string, DocPrevDocId string, DocNextDocId string")
    got = {r["DocDocId"]: (r["chain_start"], r["chain_pos"], r["is_latest"]) for r in protocol_chains(df).collect()}
    assert got == brute_chains(protocols)


def test_random_links_match_brute_force(spark):
    # Made-up protocols: one subject with a long chain, others whose links merge, loop or lead nowhere.
    pick = random.Random(4)
    protocols = {f"c{i:02d}": ("long", f"c{i - 1:02d}" if i else "", f"c{i + 1:02d}") for i in range(40)}
    for subject in range(40):
        ids = [f"p{subject}-{i}" for i in range(pick.randint(1, 9))]
        protocols |= {p: (f"S{subject}", pick.choice(["", "", "zz"]), pick.choice([*ids, *ids, "", "gone", "c05"])) for p in ids}
    rows = [(p, s, prev, nxt) for p, (s, prev, nxt) in protocols.items()] + [("no subject", None, "", "c01"), (None, "S1", "", "")]
    df = spark.createDataFrame(rows, "DocDocId string, DocSubjectDocId string, DocPrevDocId string, DocNextDocId string")
    chains = protocol_chains(df)
    got = [(r["DocDocId"], (r["chain_start"], r["chain_pos"], r["is_latest"])) for r in chains.collect()]
    assert len(got) == len(protocols) and dict(got) == brute_chains(protocols)


def test_protocols_are_worked_out_once_and_joined_by_number(spark):
    rows = [(f"p{i}", f"S{i // 4}", f"p{i - 1}" if i % 4 else "", f"p{i + 1}") for i in range(40)]
    df = spark.createDataFrame(rows, "DocDocId string, DocSubjectDocId string, DocPrevDocId string, DocNextDocId string")
    plan = protocol_chains(df)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("SortMergeJoin [n#" in line for line in joins) and "Aggregate" not in plan
