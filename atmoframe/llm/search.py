"""Rank documents for many items at once: the items are indexed, and the documents stream through their index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmoframe.llm.text import slices, word_hashes
from atmoframe.workspace import new_folder

#: Pairs of an item and a term in one index.  More items are searched for in several turns.
BLOCK_PAIRS = 500_000

#: Scores and products that a task works on at a time.
WORK = 4_000_000

#: Stands for a missing doc_id, behind all others.
NO_ID = np.iinfo(np.int64).max


class ItemIndex:
    """The distinct terms of some items, and for each term the items that hold it."""

    def __init__(self, ids: list, terms: list[np.ndarray]) -> None:
        self.ids = ids
        sizes = [len(t) for t in terms]
        self.terms, number = np.unique(np.concatenate(terms), return_inverse=True)
        order = np.argsort(number, kind="stable")
        self.items = np.repeat(np.arange(len(ids)), sizes)[order]
        self.at = np.searchsorted(number[order], np.arange(len(self.terms) + 1))


def item_blocks(items: DataFrame, pairs: int) -> Iterator[ItemIndex]:
    """Indexes over runs of whole items with about ``pairs`` terms each; rows that share an item_id are one item."""
    ids, terms, size = [], [], 0
    for item, text in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        new = np.unique(word_hashes(pa.array([text or ""]))[0])
        if ids and ids[-1] == item:
            terms[-1] = np.union1d(terms[-1], new)
            continue
        if size >= pairs:
            yield ItemIndex(ids, terms)
            ids, terms, size = [], [], 0
        ids.append(item)
        terms.append(new)
        size += len(new)
    if ids:
        yield ItemIndex(ids, terms)


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each document its number of terms, and which of the sorted ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch, texts in slices(batches):
            words, at = word_hashes(texts)
            place = np.minimum(np.searchsorted(wanted, words), max(len(wanted) - 1, 0))
            found = np.flatnonzero(wanted[place] == words) if len(wanted) else np.zeros(0, np.int64)
            doc = np.searchsorted(at, found, "right") - 1
            pairs, times = np.unique(doc * len(wanted) + place[found], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(wanted)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(at)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array((pairs % max(len(wanted), 1)).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int64)))], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id bigint, n bigint, terms array<int>, times array<bigint>")


def keep_best(rows: np.ndarray, most: int) -> np.ndarray:
    """Of rows (item, score, doc_id), the ``most`` best of each item: highest score first, then least doc_id."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    first = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - first < most]


def search_block(docs: DataFrame, index: ItemIndex, most: int) -> DataFrame:
    """The best documents for the items of one index: item (its number), doc_id and score."""
    spark = docs.sparkSession
    folder = new_folder(spark, "term-counts")
    count_terms(docs, index.terms).write.parquet(folder)
    counts = spark.read.parquet(folder)
    full, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(index.terms))
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most BLOCK_PAIRS rows
        holders[term] = n
    weights = np.floor(1000 * np.log((2 * full + 2) / (2 * holders + 1))).astype(np.int64)
    shared = spark.sparkContext.broadcast((weights, index.items, index.at))
    n_items, step = len(index.ids), max(1, WORK // max(len(index.items), len(index.ids)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, items, at = shared.value
        best, least = np.zeros((0, 3), np.int64), np.ones(n_items, np.int64)
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            doc_id = np.asarray(pa.compute.fill_null(batch.column("doc_id"), int(NO_ID)))
            # Python's integers, for these products can pass 64 bits.
            length = np.array([100 - 90 + 90 * n * full // max(total, 1) for n in batch.column("n").to_pylist()], np.int64)
            lists = batch.column("terms")
            doc = np.repeat(np.arange(len(doc_id)), np.diff(np.asarray(lists.offsets)))
            term, times = np.asarray(lists.flatten()), np.asarray(batch.column("times").flatten())
            part = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))
            # Each term's part goes to all items that hold the term.
            n = at[term + 1] - at[term]
            item = items[np.arange(n.sum()) + np.repeat(at[term] - (np.cumsum(n) - n), n)]
            scores = np.zeros(len(doc_id) * n_items, np.int64)
            np.add.at(scores, np.repeat(doc, n) * n_items + item, np.repeat(part, n))
            row, item = np.nonzero(scores.reshape(-1, n_items) >= least)
            if len(row):
                new = np.stack((item, scores[row * n_items + item], doc_id[row]), 1)
                best = keep_best(np.concatenate((best, new)), most)
                last = np.flatnonzero(np.bincount(best[:, 0], minlength=n_items) == most)
                least[last] = best[np.searchsorted(best[:, 0], last, "right") - 1, 1]
        yield pa.RecordBatch.from_arrays([
            pa.array(best[:, 0]), pa.array(best[:, 2], mask=best[:, 2] == NO_ID), pa.array(best[:, 1])], ["item", "doc_id", "score"])

    heaps = counts.mapInArrow(rank, "item bigint, doc_id bigint, score bigint").withColumn("some", F.spark_partition_id() % 1000)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Merged in two steps, so that no task gets the heaps of all others.
    some = heaps.withColumn("rank", F.row_number().over(Window.partitionBy("item", "some").orderBy(*order))).where(F.col("rank") <= most)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(
        F.col("rank") <= most).select("item", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 10, pairs: int = BLOCK_PAIRS) -> DataFrame:
    """The ``most`` documents with the highest scores for each item: item_id, rank (from 1), doc_id and score.

    Terms are lower-cased runs of letters, digits and anything beyond ASCII.  A term adds more the fewer documents hold it and
    the more often this one does; long documents count each occurrence less.  Scores are integers, so they are the same
    wherever they are computed.  Equal scores rank by ascending doc_id, a missing one last.

    The items' index is sent to all tasks, in blocks of about ``pairs`` pairs of item and term; the documents' texts are read
    once for each block.  Each task keeps the best documents of each item and nothing else.

    Items with equal item_id are one item.  Null and empty texts, of documents or items, match nothing; an item that matches no
    document has no rows, as has every item where there are no documents.  Repeated documents rank each by itself.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    found = []
    for index in item_blocks(items, pairs):
        names = spark.createDataFrame(list(enumerate(index.ids)), f"item bigint, item_id {kind}")
        found.append(search_block(docs, index, most).join(names, "item").select("item_id", "rank", "doc_id", "score"))
    empty = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, found) if found else empty
