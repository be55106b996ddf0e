"""Packing, stored tokens, benchmark overlap, host rules and shards against plain calculations, text by text."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from atmoframe.llm import hilbert, hosts, jobs, overlap, packing, token_files
from atmoframe.workspace import new_folder

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

# Invented rows with odd texts, repeated rows and columns that share names with the operators' own.
ODD = [(1, "The cat  sat on the mat \n and\n\n left. ", "a"), (2, None, None), (3, "", "a"), (3, "", "a"),
       (None, "no id here", "b"), (5, "x " * 3000, "b"), (6, " lead  gap café é 　", None), (7, "\n\t ", "c"),
       (8, "don't they'll  say <|endoftext|> 12345", "c")]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [tuple(r) for r in jobs.table(spark, FOLDER, "documents").select("doc_id", "text", "source").collect()]
    return rows


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, 9, 9, 9) for r in ODD],
                                 "doc_id long, text string, source string, shard int, n_words int, position int").repartition(3)


def tokens(name, text, end):
    t = Tokenizer.from_file(jobs.vocabulary(name))
    t.encode_special_tokens = True
    return [np.array(e.ids + [end], "<u4") for e in t.encode_batch(text, add_special_tokens=False)]


def check_packed(rows, texts, doc_ids):
    want = Counter()
    for d, ids in zip(doc_ids, tokens("byte_bpe_50k.json", texts, 0), strict=True):
        start = 0
        for n in packing.binary_lengths(len(ids), 1024):
            want[d, start, n, zlib.crc32(ids[start:start + n].tobytes()), len(ids)] += 1
            start += n
        assert start == len(ids)
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == want
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.offset == 0 and r.sequence_id >> 58 == np.log2(r.length) for r in rows)


def test_packed_sequences_hold_every_token_once(spark, documents):
    check_packed(jobs.packed_sequences(spark, FOLDER).collect(), [t or "" for _, t, _ in documents],
                 [d for d, _, _ in documents])


def test_packing_odd_texts(odd):
    packed = packing.pack(odd, jobs.vocabulary("byte_bpe_50k.json")).selectExpr("*", "crc32(ids) AS ids_crc32")
    check_packed(packed.collect(), [t or "" for _, t, _ in ODD], [d for d, _, _ in ODD])
    assert packing.pack(odd.limit(0), jobs.vocabulary("byte_bpe_50k.json")).count() == 0


def check_stored(rows, docs):
    docs = sorted(docs, key=lambda r: -1 if r[0] is None else r[0])
    want, start = [], 0
    for (d, _, _), ids in zip(docs, tokens("word_bpe_49k.json", [t or "" for _, t, _ in docs], 1), strict=True):
        want.append((d, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == want


def test_stored_tokens_round_trip(spark, documents):
    check_stored(jobs.stored_tokens(spark, FOLDER).collect(), documents)


def test_token_files_odd_texts(spark, odd):
    path = jobs.vocabulary("word_bpe_49k.json")
    check_stored(token_files.read_documents(spark, token_files.write_files(odd, new_folder(spark, "t"), path, length=8)).collect(), ODD)
    empty = token_files.write_files(odd.limit(0), new_folder(spark, "t"), path)
    assert token_files.read_documents(spark, empty).count() == 0


def overlaps(text, items, width=10):
    """Words, hit words and items, by looking for every window at every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    at = {}
    w = split(text)
    hit, found = set(), set()
    windows = {}
    for item, t in items:
        v = split(t)
        for i in range(max(1, len(v) - width + 1) if v else 0):
            windows.setdefault(tuple(v[i:i + width]), set()).add(item)
    for n in {len(k) for k in windows}:
        for i in range(len(w) - n + 1):
            if got := windows.get(tuple(w[i:i + n])):
                found |= got
                hit |= set(range(i, i + n))
    return len(w), len(hit), sorted(map(str, found - {None}))


def test_benchmark_overlap(spark, documents):
    items = [tuple(r) for r in jobs.table(spark, FOLDER, "benchmark").select("item_id", "text").collect()]
    got = {r.doc_id: r for r in jobs.benchmark_overlap(spark, FOLDER).collect()}
    assert len(got) == len(documents)
    for d, text, _ in documents:
        n, hit, found = overlaps(text, items)
        assert (got[d].n_words, got[d].n_hit, got[d].n_items) == (n, hit, len(found))
        assert got[d].items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert got[d].contaminated == (hit > 0)
    assert any(r.contaminated for r in got.values())


def test_small_batches_are_joined_up_to_a_limit():
    batches = [pa.RecordBatch.from_pydict({"text": ["x" * n]}) for n in (10, 20, 500, 30, 40, 50)]
    joined = list(overlap.join_batches(batches, 150))
    assert [[len(t) for t in b["text"].to_pylist()] for b in joined] == [[10, 20], [500], [30, 40, 50]]
    assert list(overlap.join_batches([], 150)) == []


def test_overlap_spans_point_into_the_original(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_BYTES", 1)  # an automaton for each item
    items = spark.createDataFrame([(1, "a b c d"), (2, "Café!"), (2, "Café!"), (3, None), (4, "..."), (None, "zz")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "— A, b; c? x CAFé zz"), (2, None), (3, "b  c-d"), (None, "abc")], "doc_id long, text string")
    rows = {r.doc_id: r for r in overlap.find_items(docs, items, 3).collect()}
    # The long dash is beyond ASCII, and so a word.
    assert [(s.start, s.end) for s in rows[1].spans] == [(2, 9), (13, 20)]
    assert (rows[1].n_words, rows[1].n_hit, rows[1].item_ids) == (7, 5, ["1", "2"])
    assert rows[2].n_words == rows[2].n_hit == 0 and rows[3].n_hit == 3 and rows[None].n_hit == 0
    assert not any(r.n_hit for r in overlap.find_items(docs, items.limit(0)).collect())


def test_windows_of_every_width_are_found():
    pick = random.Random(4)
    for _ in range(1500):
        some = ["a", "b", "é", "dd", "E1"][:pick.randint(1, 5)]
        items = [(pick.choice([None, "x", "y"]), " ".join(pick.choices(some, k=pick.randint(0, 12)))) for _ in range(4)]
        text, width = ", ".join(pick.choices([*some, "new"], k=pick.randint(0, 40))), pick.randint(1, 7)
        got = overlap.Windows(items, width).search(overlap.words(text))
        assert ((int(got[0].sum()), sorted(got[1] - {None})) if got else (0, [])) == overlaps(text, items, width)[1:]


def rule_counts(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(w, w[1:], w[2:]))
    inside = {j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_host_rules(spark, documents):
    got = {r.doc_id: r for r in jobs.host_rules(spark, FOLDER).collect()}
    base, failed = {}, {}
    for d, text, _ in documents:
        want = rule_counts(text)
        r = got[d]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        base[d] = want[0] < 50 or 100 * want[4] > 50 * want[0]
        n_lines = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) for x in (text or "").split("\n"))
        failed[d] = base[d] or 10 * want[2] > want[0] or 10 * want[3] > 3 * n_lines
        assert r.base_failed == base[d]
    # Beta prior by moments, over the hosts' own shares.
    by = {}
    for d, _, h in documents:
        by.setdefault(h, []).append(failed[d])
    shares = np.array([np.mean(x) for h, x in by.items() if h is not None])
    m, v = shares.mean(), shares.var(ddof=1)
    weight = m * (1 - m) / v - 1
    for d, _, h in documents:
        if h is not None:
            rate = (sum(by[h]) + m * weight) / (len(by[h]) + weight)
            assert got[d].host_failure_rate == pytest.approx(rate)
            assert rate <= 0.5 and got[d].kept == (not failed[d])
    labels = {r.doc_id: r.quality for r in jobs.table(spark, FOLDER, "labels").collect()}
    assert not any(got[d].kept for d, quality in labels.items() if d in got and not quality)


def test_host_rules_odd_rows(spark, odd):
    rows = hosts.judge(odd, least_words=1).collect()
    assert Counter((r.doc_id, r.n_words, r.n_repeat_words) for r in rows) == Counter(
        (d, rule_counts(t)[0], rule_counts(t)[4]) for d, t, _ in ODD)
    assert all(r.host_failure_rate is None and r.kept != r.base_failed for r in rows if r.host is None)
    assert hosts.judge(odd.limit(0)).count() == 0
    # A host whose documents nearly all fail takes its one passing document with it.
    bad = spark.createDataFrame([(i, "w " if i else "a b c d", "bad") for i in range(40)]
                                + [(100 + i, "a b c d", f"h{i % 4}") for i in range(40)], "doc_id long, text string, source string")
    kept = {r.doc_id for r in hosts.judge(bad, least_words=2).collect() if r.kept}
    assert kept == set(range(100, 140))


def test_symbols_repeated_lines_and_unusual_hosts(spark):
    # Invented texts: 60 different words, with symbols or with lines that repeat.
    good = " ".join(f"w{i}" for i in range(60))
    noisy, lines = good + " #" * 9, "\n".join([good, "a", "b", "a", "b"])
    docs = [(i, good, f"h{i % 40}") for i in range(4000)] + [(5000 + i, noisy, f"h{i % 40}") for i in range(0, 400, 3)]
    docs += [(6000, noisy, None), (6001, lines, None), (6002, good, None)]
    # Two fifths of this host's documents fail, where a few hundredths are usual.
    docs += [(7000 + i, noisy if i % 5 < 2 else good, "odd") for i in range(200)]
    rows = {r.doc_id: r for r in hosts.judge(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert {d for d, r in rows.items() if r.kept} == {*range(4000), 6002}


def test_beta_quantile():
    draw = np.random.default_rng(1)
    for a, b in ((0.3, 2), (3, 17), (400, 9000)):
        assert np.mean(draw.beta(a, b, 400_000) < hosts.beta_quantile(a / (a + b), a + b, 0.99)) == pytest.approx(0.99, abs=1e-3)


def test_shards_differ_by_one_and_have_gapless_slots(spark, documents):
    rows = jobs.document_shards(spark, FOLDER).collect()
    texts = {d: (t or "").encode() for d, t, _ in documents}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {d: (len(t) + 16, zlib.crc32(t)) for d, t in texts.items()}
    check_slots(rows, 40, len(documents))


def check_slots(rows, shards, n):
    counts = Counter(r.shard for r in rows)
    assert len(rows) == n and set(counts) <= set(range(shards))
    assert max(counts.values()) - min(counts.get(s, 0) for s in range(shards)) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, k in counts.items() for i in range(k)}


def test_shards_odd_rows(spark, odd, tmp_path):
    check_slots(hilbert.shard_documents(odd, 4, ("source", "n_words"), 2).collect(), 4, len(ODD))
    assert hilbert.shard_documents(odd.limit(0), 4, ("source",)).count() == 0
    hilbert.write_shards(odd, str(tmp_path / "s"), 4, ("source", "doc_id"), 2)
    assert spark.read.parquet(str(tmp_path / "s")).groupBy("shard").count().count() == 4


def test_neighbours_on_the_curve_share_a_side():
    for bits, n in ((3, 2), (2, 3), (1, 4)):
        cells = np.array(np.unravel_index(np.arange(1 << bits * n), [1 << bits] * n)).T
        order = sorted(cells.tolist(), key=lambda c: hilbert.curve_index(c, bits))
        assert sorted(hilbert.curve_index(c, bits) for c in cells.tolist()) == list(range(1 << bits * n))
        assert all(np.abs(np.subtract(a, b)).sum() == 1 for a, b in zip(order, order[1:]))
