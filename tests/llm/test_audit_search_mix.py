"""The filter audit, the ranked search and the source mix against plain calculations over rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from atmoframe.llm import audit, jobs, mixing, search
from atmoframe.workspace import new_folder

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up(n: int, seed: int) -> list[tuple]:
    """Invented documents: doc_id, text, lang, source and columns that share names with the operators' own."""
    draw = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gamma", "DELTA", "é", "x1", "don't", "$5", "a|b", "the", "of", "and"] + [f"w{i}" for i in range(300)]
    rows = []
    for i in range(n):
        text = draw.choice([" ", "  ", "\n"]).join(draw.choices(vocabulary[:draw.choice([5, 12, 312])], k=draw.choice([0, 3, 150, 260, 400])))
        rows.append((i, text, draw.choice(["en", "de", None, ""]), draw.choice(["b", "b", "b", "a", "ä", None])))
    rows += [(n, None, "en", "a"), (n + 1, "", None, None), (n + 2, rows[5][1], "de", "b"), (n + 3, rows[5][1], "en", "b"), rows[5],
             (None, rows[7][1], "en", "b"), (None, "the of and", "en", "a"), (n + 4, "the of " * 30_000, "en", "c")]
    return [(*r, 7, 7, 7, "x") for r in rows]


SCHEMA = "doc_id long, text string, lang string, source string, row int, n int, target int, part string"


def failures(rows: list[tuple]) -> list[set]:
    first: dict = {}
    for r in rows:
        if r[0] is not None:
            first[r[1] or ""] = min(first.get(r[1] or "", r[0]), r[0])
    out = []
    for r in rows:
        text = r[1] or ""
        words = WORDS.findall(text)
        out.append({name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": r[0] is not None and r[0] > first[text]}.items() if fails})
    return out


@pytest.mark.parametrize("rows", [made_up(120, 1), []], ids=["rows", "empty"])
def test_audit_counts_every_order_step_by_step(spark, rows):
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 100, 2)] + [(4, 1, 0), (4, 0, 1)]
    got = audit.audit_filters(spark.createDataFrame(rows, SCHEMA).repartition(3),
                              spark.createDataFrame([(a, b, int(c)) for a, b, c in labels], "doc_id long, quality int, toxic int"),
                              jobs.AUDITED, repeats="E").collect()
    good, toxic = ({d for d, *x in labels if x[k]} for k in (0, 1))
    failed, want = failures(rows), {}
    for part in {r[2] or "" for r in rows}:
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = [i for i, r in enumerate(rows) if (r[2] or "") == part]
            every = left
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shapley[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failed[i] for i in every) - len(gone), sum(failed[i] == {name} for i in every),
                    sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone), name]
        for (p, order, step), row in want.items():
            if p == part:
                row[6] = shapley[row[6]]
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
            for r in got} == want
    assert len(got) == len(want)


def ranked(rows: list[tuple], items: list[tuple], most: int) -> dict:
    docs = [(r[0], Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERMS.findall(r[1] or ""))) for r in rows]
    full, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(x.lower() for x in TERMS.findall(text or ""))
    out = {}
    for item, terms in wanted.items():
        scores = []
        for doc_id, c in docs:
            m = 100 - 90 + 90 * c.total() * full // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:most], 1):
            out[item, rank] = (doc_id, -score)
    return out


@pytest.mark.parametrize("pairs", [search.BLOCK_PAIRS, 40])
def test_search_ranks_as_a_plain_search(spark, pairs):
    rows = made_up(200, 2)
    items = [(i, " ".join(r[1].split()[:12])) for i, r in enumerate(made_up(25, 3)) if r[1]] + [
        (90, None), (91, ""), (92, "nowhere"), (None, "gamma w7"), (93, "w3 W4"), (93, "w5 é"), (94, "the")]
    got = search.search(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(items, "item_id long, text string"),
                        most=7, pairs=pairs).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == ranked(rows, items, 7)
    assert len({(r.item_id, r["rank"]) for r in got}) == len(got)


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("q", "the")], "item_id string, text string")
    assert search.search(docs, items).count() == 0
    assert search.search(spark.createDataFrame(made_up(9, 1), SCHEMA), items.limit(0)).count() == 0


def test_excess_over_a_limit_goes_to_the_others():
    assert mixing.share_out([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.share_out([10, 1000, 0], [3, 1, 2], 1515, 2) == pytest.approx([20, 1495, 0])
    assert mixing.share_out([], [], 0, 2) == [] and mixing.share_out([0], [3], 0, 2) == [0]


def test_mix_takes_each_source_to_its_target(spark):
    rows = made_up(900, 4)
    docs = spark.createDataFrame(rows, SCHEMA)
    first = mixing.draw_mix(docs.repartition(5), shards=7, blocks=256).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(WORDS.findall(r[1] or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = dict(zip(names, mixing.share_out([sizes[s] for s in names], [3, 1, 2, 3, 1], 1.5 * sizes.total(), 2), strict=True))
    assert Counter((r.doc_id, r.size) for r in first) == Counter((r[0], len(WORDS.findall(r[1] or ""))) for r in rows)
    taken, longest = Counter(), Counter()
    for r in first:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and len(r.copies) <= 2
        taken[r.source] += r.size * len(r.copies)
        longest[r.source] = max(longest[r.source], r.size)
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 + 1 for s in names)
    by_shard = Counter(c.shard for r in first for c in r.copies for _ in range(r.size) if r.source == "b")
    assert set(by_shard) == set(range(7)) and max(by_shard.values()) < 2 * min(by_shard.values())
    again = mixing.draw_mix(docs.repartition(2), shards=7, blocks=256).collect()
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.size, r.copies)
    assert sorted(again, key=key) == sorted(first, key=key)
    assert mixing.draw_mix(docs.limit(0)).count() == 0


def test_quotas_are_split_exactly():
    for shards in (1, 2, 7, 40):
        dealt = mixing.draw_blocks([300, 0, 5, 1000], shards, 3)
        assert len(dealt) == 1305
        counts = Counter(dealt.tolist())
        assert max(counts.values()) - min(counts[s] for s in range(shards)) <= 5


def test_written_mix_holds_whole_rows(spark):
    rows = made_up(60, 5)
    docs, folder = spark.createDataFrame(rows, SCHEMA), new_folder(spark, "mix")
    mixing.write_mix(docs, folder, shards=3, blocks=20)
    want = Counter()
    for r in mixing.draw_mix(docs, shards=3, blocks=20).collect():
        want[r.doc_id, r.size] += len(r.copies)
    stored = spark.read.parquet(folder).collect()
    assert Counter((r.doc_id, len(WORDS.findall(r.text))) for r in stored) == +want
    assert {(r.doc_id, r.text, r.lang, r.source) for r in stored} <= {r[:4] for r in rows}
