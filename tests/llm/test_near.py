"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re

from atmoframe.llm import jobs, near

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def grams(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def all_pairs(docs, similarity=0.8):
    """Class, number of linked sets and copies of each document."""
    sets = {d: grams(t) for d, t in docs}
    unique = {s: min(d for d in sets if sets[d] == s) for s in set(sets.values()) if s}
    holders, links, group = {}, {s: 0 for s in unique}, {s: s for s in unique}

    def root(s):
        while group[s] is not s:
            s = group[s]
        return s

    for s in unique:
        both = {}
        for g in s:
            for o in holders.setdefault(g, []):
                both[o] = both.get(o, 0) + 1
            holders[g].append(s)
        for o, n in both.items():
            if n >= similarity * (len(s) + len(o) - n):
                links[s] += 1
                links[o] += 1
                group[root(s)] = root(o)
    least = {}
    for s, d in unique.items():
        least[root(s)] = min(d, least.get(root(s), d))
    return {d: (least[root(s)], links[s], unique[s]) if s else (d, 0, d) for d, s in sets.items()}


def test_similar_documents_match_all_pairs(spark):
    docs = [tuple(r) for r in jobs.table(spark, FOLDER, "documents").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.class_id, r.n_links, r.copy_of) for r in jobs.similar_documents(spark, FOLDER).collect()}
    want = all_pairs(docs)
    assert len(got) == len(docs) and got == want
    assert sum(c != d for d, (c, _, _) in want.items()) > 20


def test_large_group_loses_no_link(spark):
    """600 different texts that are all alike, and copies of one, are compared in blocks."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    docs = []
    for i in range(600):
        text = list(base)
        text[draw.randrange(300)] = f"x{i}"
        docs.append((i, " ".join(text)))
    docs += [(1000 + i, docs[5][1]) for i in range(50)] + [(2000, "alone in the world with other words")]
    rows = near.join_similar(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.copy_of) for r in rows} == all_pairs(docs)
    assert {r.n_copies for r in rows if r.doc_id >= 1000} == {51, 1}


def test_odd_rows(spark):
    long = " ".join(map(str, range(40)))
    docs = spark.createDataFrame(
        [(1, None, 1), (2, "", 1), (3, " .. ", 1), (4, "a b", 1), (5, "A, b!", 1), (6, long, 1), (6, long, 1), (7, long + " z", 1),
         (None, long, 1), (None, "nothing like it", 1), (8, "b a", 1)], "doc_id long, text string, class_id int")
    rows = near.join_similar(docs).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in rows) == [
        (0, 0), (0, 6), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (6, 6), (7, 6), (8, 8)]
    kept = near.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 8]
    assert near.join_similar(docs.limit(0)).count() == 0


def test_each_row_is_judged_by_its_own_text(spark):
    long, other = " ".join(map(str, range(40))), " ".join(map(str, range(100, 140)))
    docs = [(1, long), (2, long), (2, other), (None, other), (None, "a b c"), (None, "a b c")]
    kept = near.keep_one(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, long), (2, other), (None, "a b c")]


def test_chain_is_one_component(spark):
    edges = [(bytes([i]), bytes([i + 1])) for i in range(60)] + [(b"x", b"y"), (b"y", b"x"), (b"z", b"z")]
    roots = near.components(spark.createDataFrame(edges, "a binary, b binary")).collect()
    assert len(roots) == 63 and len({bytes(r.root) for r in roots}) == 2


def test_bands_reach_the_recall():
    for s in (0.5, 0.8, 0.95):
        bands, rows = near.choose_bands(s, 0.999)
        assert 1 - (1 - s ** rows) ** bands >= 0.999
