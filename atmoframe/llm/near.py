"""Join documents whose sets of word n-grams are alike, and group them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoframe.llm.joins import join_by_key, number_rows
from atmoframe.llm.text import mix, slices, word_hashes
from atmoframe.workspace import new_folder

#: Members of a bucket that one task compares with as many others.
BLOCK = 512

#: Rows with an id of at most 16 bytes that may be broadcast; more are joined by a shuffle.
SMALL = 1_000_000


def choose_bands(similarity: float, recall: float, most: int = 256) -> tuple[int, int]:
    """Bands and rows a band: the most selective that find a pair of just ``similarity`` with chance ``recall``.

    Of the layouts with at most twice the fewest hashes, the one with the most rows a band is taken.
    """
    fits = []
    for rows in range(1, 17):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= most:
            fits.append((bands, rows))
    least = min(b * r for b, r in fits if r > 2 or similarity < 0.5)
    return max((x for x in fits if x[0] * x[1] <= 2 * least), key=lambda x: x[1])


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-gram hashes, sorted, and the len + 1 offsets; a text of fewer words is one n-gram."""
    words, at = word_hashes(texts)
    padded = np.concatenate((words, np.zeros(n, np.uint64)))
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + padded[k:k + len(words)]
    sets = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        if 0 < b - a < n:
            short = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                short = short * np.uint64(0x9E3779B97F4A7C15) + words[k:k + 1]
            sets.append(short)
        else:
            sets.append(np.unique(grams[a:max(a, b - n + 1)]))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat = np.concatenate(sets) if sets else grams
    return mix(flat), np.concatenate(([0], np.cumsum(sizes)))


def sets_ids(flat: np.ndarray, at: np.ndarray) -> pa.Array:
    """A 128-bit id for each set, equal for equal sets and null for an empty one."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)))
            for x in (flat, mix(flat + np.uint64(0x9E3779B97F4A7C15)))]
    ids = np.stack([s[at[1:]] - s[at[:-1]] for s in sums], 1)
    return pa.array([i if n else None for i, n in zip(map(bytes, ids), np.diff(at).tolist(), strict=True)], pa.binary())


def signatures(docs: DataFrame, n: int, bands: int, rows: int, seed: int = 7) -> DataFrame:
    """For each document the id of its n-gram set and a hash for each band of its MinHash signature."""
    draw = np.random.default_rng(seed)
    factors = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    masks = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            flat, at = ngram_sets(texts, n)
            full = np.flatnonzero(np.diff(at))
            buckets = np.zeros((len(texts), bands), np.uint64)
            for b in range(bands if len(full) else 0):
                for k in range(b * rows, b * rows + rows):
                    least = np.minimum.reduceat((flat ^ masks[k]) * factors[k], at[full])
                    buckets[full, b] = buckets[full, b] * factors[k] + least
                buckets[full, b] = mix(buckets[full, b] + np.uint64(b + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), sets_ids(flat, at),
                pa.ListArray.from_arrays(pa.array(np.arange(0, (len(texts) + 1) * bands, bands, dtype=np.int32)),
                                         pa.array(buckets.ravel().view(np.int64))),
            ], ["doc_id", "set_id", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id bigint, set_id binary, buckets array<bigint>")


def candidates(sets: DataFrame) -> DataFrame:
    """Sets that share a bucket with another: set_id, doc_id of one document, and the buckets to compare it in.

    Buckets with the very same members, as most small groups have in several bands, are compared once.
    """
    placed = sets.select("set_id", F.explode("buckets").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("a"),
        F.bit_xor(F.xxhash64("set_id", F.lit(1))).alias("b")).where("members > 1")
    buckets = buckets.groupBy("members", "a", "b").agg(F.min("bucket").alias("bucket")).select("bucket", "members")
    shared = placed.join(buckets, "bucket").groupBy("set_id").agg(  # at most one row for each band
        F.sort_array(F.collect_list(F.struct("bucket", "members"))).alias("places"))
    return shared.join(sets.select("set_id", "doc_id"), "set_id")


def common_sizes(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many n-grams each two sets have in common, given the n-grams as numbers from 0 on and the sets' offsets."""
    n, sizes = len(at) - 1, np.diff(at)
    held = np.bincount(flat)
    shared = np.flatnonzero(held > 1)  # the others are in one set only
    number = np.full(len(held), -1)
    number[shared] = np.arange(len(shared))
    column, row = number[flat], np.repeat(np.arange(n), sizes)
    row, column = row[column >= 0], column[column >= 0]
    both = np.zeros((n, n), np.float32)
    if len(row) * 50 > n * len(shared):  # near copies share most n-grams: multiply 0/1 matrices, some columns at a time
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for first in range(0, len(shared), 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            part = np.zeros((n, min(4096, len(shared) - first)), np.float32)
            part[row[a:b], column[a:b] - first] = 1
            both += part @ part.T
        return both
    mark, ends = np.zeros(len(shared), bool), np.searchsorted(row, np.arange(n + 1))
    for i in range(n):
        own = column[ends[i]:ends[i + 1]]
        mark[own] = True
        both[i] = np.bincount(row, mark[column], n)
        mark[own] = False
    return both


def compare(batch: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each set in a block, and the first set of those that links join it to.

    A pair counts only in the first bucket that both sets lie in.  In a block of two sides, only pairs across count.
    """
    grams = batch.column("grams").combine_chunks()
    at = np.asarray(grams.offsets).astype(np.int64)
    at -= at[0]
    flat = np.unique(np.asarray(grams.flatten()), return_inverse=True)[1]
    sizes, n = np.diff(at), len(at) - 1
    side = np.asarray(batch.column("side"))
    open_ = ~np.eye(n, dtype=bool)
    if side.min() != side.max():
        open_ &= side != side[:, None]
    bucket = batch.column("bucket")[0].as_py()
    holders: dict[int, list[int]] = {}
    for i, places in enumerate(batch.column("buckets").to_pylist()):
        for p in places:
            if p < bucket:
                holders.setdefault(p, []).append(i)
    for held in holders.values():
        if len(held) > 1:
            open_[np.ix_(held, held)] = False
    if not open_.any():
        return np.zeros(n, np.int64), np.arange(n)
    both = common_sizes(flat, at)
    linked = open_ & (both >= similarity * (sizes + sizes[:, None] - both))
    group = np.arange(n)
    while True:  # each set takes the first group among its links' until none changes
        first = np.minimum(group, np.where(linked, group, n).min(1))
        first = first[first]
        if (first == group).all():
            return linked.sum(1), group
        group = first


def verify(found: DataFrame, docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """Check candidate pairs on their full n-gram sets: set_id, its links, and a set that links join it to.

    Buckets are dealt into blocks, and each pair of blocks is compared within one task, so neither a task's
    memory nor the number of rows returned grows with the square of a bucket.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.join(F.broadcast(found) if found.count() <= SMALL // 4 else found, "doc_id")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, t in slices(batches):
            flat, at = ngram_sets(t, n)
            same = pa.compute.equal(sets_ids(flat, at), batch.column("set_id"))  # a repeated id may have other texts
            yield pa.RecordBatch.from_arrays([
                batch.column("set_id"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(flat.view(np.int64))),
                batch.column("places")], ["set_id", "grams", "places"]).filter(pa.compute.fill_null(same, False))

    kind = "set_id binary, grams array<bigint>, places array<struct<bucket:bigint,members:bigint>>"
    folder = new_folder(spark, "ngram-sets")
    texts.select("text", "set_id", "places").mapInArrow(gather, kind).write.parquet(folder)
    placed = spark.read.parquet(folder).select(
        "set_id", "grams", F.col("places.bucket").alias("buckets"), F.explode("places").alias("p")).select(
        "set_id", "grams", "buckets", "p.bucket", F.ceil(F.col("p.members") / BLOCK).alias("blocks"))
    side = F.pmod(F.xxhash64("set_id", F.lit(2)), "blocks")
    placed = placed.withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})

    def check(block: pa.Table) -> pa.Table:
        ids = block.column("set_id")
        first = np.unique(ids.to_numpy(zero_copy_only=False), return_index=True)[1]  # a repeated row may bring a set twice
        block = block.take(pa.array(np.sort(first)))
        links, group = compare(block, similarity)
        linked = np.flatnonzero(links)
        ids = block.column("set_id")
        return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(group[linked])), "links": links[linked]})

    return placed.groupBy("bucket", "low", "high").applyInArrow(check, "a binary, b binary, links bigint")


def components(edges: DataFrame) -> DataFrame:
    """Node and root of every node of ``edges`` (a, b), by contraction.

    In each turn every node joins its least neighbour, and joined nodes become one.  What is left of the edges
    shrinks by half at least, so the turns grow with the logarithm of the longest chain.
    """
    spark = edges.sparkSession

    def kept(df: DataFrame, what: str) -> DataFrame:
        folder = new_folder(spark, what)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    both = "stack(2, a, b, b, a) AS (a, b)"
    left = kept(edges.where("a <> b").selectExpr(both).distinct(), "edges")
    roots = kept(left.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct(), "roots")
    while not left.isEmpty():
        up = kept(left.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up")), "up")
        while True:  # follow the joins to their ends
            far = up.alias("x").join(up.alias("y"), F.expr("x.up = y.a")).selectExpr("x.a", "y.up", "x.up <> y.up AS moved")
            far = kept(far, "up")
            up = far.select("a", "up")
            if far.where("moved").isEmpty():
                break
        roots = kept(roots.join(up, roots.root == up.a, "left").select("node", F.coalesce("up", "root").alias("root")), "roots")
        left = (left.join(up, "a").select(F.col("up").alias("x"), "b")
                    .join(up.withColumnRenamed("a", "b"), "b").selectExpr("x AS a", "up AS b").where("a <> b").distinct())
        left = kept(left, "edges")
    return roots


def join_similar(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group documents that n-gram Jaccard similarity of at least ``similarity`` links, directly or by way of others.

    Returns a row for each document: ``class_id`` (the least doc_id of the group), ``copy_of`` (the least doc_id
    with the same n-gram set), ``n_copies`` (documents with that set) and ``n_links`` (other sets that are alike).
    Pairs are found by MinHash bands chosen for ``recall`` at the threshold, and checked on whole sets.

    Words are lower-cased runs of letters and digits.  A text of fewer than n words is one n-gram; one without
    words, like a null text, is like no other and is its own class.  Copies, however many, are joined once.
    Documents with a null ``doc_id`` have a class only through copies that have one.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(similarity, recall)
    folder = new_folder(spark, "signatures")
    signatures(docs, n, bands, rows).write.parquet(folder)
    signed = spark.read.parquet(folder)
    sets = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), F.first("buckets").alias("buckets"))
    folder = new_folder(spark, "sets")
    sets.write.parquet(folder)
    sets = spark.read.parquet(folder)
    folder = new_folder(spark, "candidates")
    candidates(sets).write.parquet(folder)
    folder, found = new_folder(spark, "links"), spark.read.parquet(folder)
    verify(found, docs, n, similarity).write.parquet(folder)
    links = spark.read.parquet(folder)
    roots = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    linked = sets.join(roots.join(counts, "node", "left"), sets.set_id == F.col("node")).select("set_id", "doc_id", "root", "n_links")
    classes = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    linked = linked.join(classes, "root").select("set_id", "class_id", "n_links")
    folder = new_folder(spark, "classes")
    sets.select("set_id", F.col("doc_id").alias("copy_of"), "n_copies").join(linked, "set_id", "left").write.parquet(folder)
    known = spark.read.parquet(folder)
    return join_by_key(signed.select("doc_id", "set_id"), known, "set_id", "n_copies").select(
        "doc_id", F.coalesce("class_id", "copy_of", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one(docs: DataFrame, **options: float) -> DataFrame:
    """The documents without all but the first (least doc_id, those without one last) of each group of :func:`join_similar`.

    Each row is judged by its own text, whether its doc_id is null, repeated or unique.
    """
    spark = docs.sparkSession
    rows = number_rows(docs)
    classes = join_similar(rows.select(F.col("row").alias("doc_id"), "doc.text"), **options)
    classes = classes.where("n_copies > 1 OR n_links > 0").select(F.col("doc_id").alias("row"), "class_id")
    folder = new_folder(spark, "near-groups")
    classes.join(rows.select("row", "doc.doc_id"), "row").write.parquet(folder)
    members = spark.read.parquet(folder)
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    folder = new_folder(spark, "near-copies")
    members.join(first.select("first.row"), "row", "left_anti").select("row").write.parquet(folder)
    copies = spark.read.parquet(folder)
    small = copies.count() <= SMALL
    return rows.join(F.broadcast(copies) if small else copies, "row", "left_anti").select("doc.*")
