"""Very long texts, malformed pages and clashing names; all texts, keys and passwords here are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from atmoframe.llm import hilbert, jobs, near, pages, secrets
from atmoframe.llm.text import ByteTokenizer
from atmoframe.workspace import join_path, new_folder


def hashes(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [f"{draw.getrandbits(160):040x}" for _ in range(n)]


def test_candidates_equal_a_plain_search(spark):
    found = hashes(20_000, 1)
    texts = [" ".join(found), f"é commit {found[0]}, token={found[0]} password: h7!x key='a b' pwd=x", "a" * 50 + " none", None, "",
             "secret=1 key=2 token=3 pwd=4 secret=5 key=6 token=7 pwd=8 secret=9 key=10 token=11 and " + found[1], "￿" + found[2]]
    rows = secrets.find_candidates(spark.createDataFrame([(i, t, "web") for i, t in enumerate(texts)], "doc_id long, text string, source string"))
    want = []
    for i, text in enumerate(texts):
        for pattern, group in ((secrets.CANDIDATE, 0), (secrets.ASSIGNED, 2)):
            for m in re.finditer(pattern, text or "", re.A):
                before = text[max(0, m.start(group) - 40):m.start(group)].replace("￿", " ")
                want.append((i, m[group], m.start(group), before))
    assert sorted((r.doc_id, r.candidate, r.start, r.before) for r in rows.collect()) == sorted(want)


@pytest.mark.parametrize("source,blocks", [
    ("<p title=it's>We don't stop here.</p>", ["We don't stop here."]), ('<p class="x"">text</p>', ["text"]), ('<a href="a>b">link</a> on', ["link on"]),
    ("a <script> if (a>b) x", ["a"]), ("a <!-- b > c", ["a"]), ('text <a href="x', ["text"]), ("1 < 2 and 3 > 2", ["1 < 2 and 3 > 2"]),
    ('<p title="x>We are here.</p><p>and here</p>', ["We are here.", "and here"]), ("no markup", ["no markup"]), ("<a " * 9, [])])
def test_stray_quotes_and_cut_pages_lose_no_text(source, blocks):
    assert [text for _, text in pages.Page(source).blocks] == blocks


def test_malformed_pages_take_little_time():
    start = time.process_time()
    for part in ("<a ", '<a b="', "<!-", "<script>", "<a b='\">", "<svg "):
        pages.Page(part * (1_000_000 // len(part)))
        pages.Page(part * (1_000_000 // len(part)) + ">")
    assert time.process_time() - start < 12


def test_pages_are_read_without_the_package_at_hand():
    from pyspark import cloudpickle

    assert b"attribute_words" in cloudpickle.dumps(pages.attribute_words)  # by value, not as a name to import


def test_very_long_white_space():
    path = jobs.vocabulary("byte_bpe_50k.json")
    slow = Tokenizer.from_file(path)
    for text in (" " * 1_200_000 + "end", "a\n" + "\n \t" * 150_000, "x" * 200_000):
        assert ByteTokenizer(path, 0).encode(pa.array([text]))[0].tolist() == [*slow.encode(text, add_special_tokens=False).ids, 0]


def test_shards_keep_sources_with_a_long_common_start_apart(spark):
    rows = [(i, "x", f"https://example.org/a-long-way-to/site{i % 8}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spread = defaultdict(set)
    for r in hilbert.shard_documents(docs, 8, ("source",), 3).join(docs, "doc_id").collect():
        spread[r.source].add(r.shard)
    assert all(len(s) == 1 for s in spread.values()) and len(set.union(*spread.values())) == 8
    assert hilbert.level_edges(docs, ["source"], 8)[0] == sorted({r[2] for r in rows})[:-1]


def test_string_levels_count_every_document(spark):
    docs = spark.range(50_000).selectExpr("id AS doc_id", "lpad(CAST(id * 7919 % 50000 AS STRING), 5, '0') AS source", "IF(id % 4 = 0, NULL, 'é') AS lang")
    assert hilbert.level_edges(docs.repartition(7), ["source", "lang"], 8) == [[f"{6250 * i - 1:05}" for i in range(1, 8)], ["é"]]


@pytest.mark.parametrize("pool", [60, 4000], ids=["alike", "apart"])
def test_blocks_are_compared_as_pair_by_pair(pool):
    draw = random.Random(pool)
    sets = [sorted(draw.sample(range(60), 55)) if draw.random() < 0.5 else sorted(draw.sample(range(pool), 40)) for _ in range(60)]
    places = [sorted({9, *draw.sample(range(20), 2)}) for _ in sets]
    for sides in ([0] * 60, [i % 2 for i in range(60)]):
        links, group = near.compare(pa.table({"grams": sets, "side": sides, "buckets": places, "bucket": [9] * 60}), 0.8)
        pairs = [(i, j) for i in range(60) for j in range(60) if i != j and (sides[i] != sides[j] or len(set(sides)) == 1)
                 and min(set(places[i]) & set(places[j])) == 9 and len({*sets[i]} & {*sets[j]}) >= 0.8 * len({*sets[i]} | {*sets[j]})]
        assert list(links) == [sum(i == k for i, _ in pairs) for k in range(60)]
        label = list(range(60))
        for _ in label:
            for i, j in pairs:
                label[i] = label[j] = min(label[i], label[j])
        assert list(group) == label
    assert np.array(links).sum() > 0


def test_pipeline_keeps_rows_with_clashing_names_and_takes_empty_tables(spark, tmp_path):
    words = [f"w{i}" for i in range(400)]
    text = " ".join(words[:200])
    rows = [(1, text, 7, "r", "d", "s"), (2, text, 8, "r", "d", "s"), (None, None, 9, "r", "d", "s"), (4, "", 9, "r", "d", "s"), (None, " ".join(words[200:]), 3, "r", "d", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int, row string, doc string, secrets string")
    kept = near.keep_one(docs).collect()
    assert sorted(map(str, kept)) == sorted(map(str, [r for r in docs.collect() if r.doc_id != 2]))
    folder = str(tmp_path)
    for name in ("labels", "benchmark"):
        jobs.table(spark, jobs_folder(), name).write.parquet(join_path(folder, name + ".parquet"))
    real = jobs.table(spark, jobs_folder(), "documents")
    odd = real.limit(0).unionByName(spark.createDataFrame([(None, None, None, None, None), (5, "", "en", "a", 0), (5, "", "en", "a", 0)], real.schema))
    for k, some in enumerate((real.limit(0), odd)):
        out = join_path(new_folder(spark, "odd"), "documents")
        some.write.parquet(out)
        stage = spark.read.parquet(out)
        for _, apply in corpus_pipeline.STAGES[1:]:
            stage = apply(spark, stage, folder)
        assert (stage.count() > 0) == bool(k)


def jobs_folder() -> str:
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
