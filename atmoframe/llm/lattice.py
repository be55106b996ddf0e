"""Score texts with the probability of all ways to build each word from a tokenizer's pieces."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoframe.llm.text import read_pieces, slices, text_buffer
from atmoframe.workspace import new_folder

#: The token that closes each text; no word holds white space.
END = "\n"

#: Words, the most frequent ones, whose scores travel to every task; the others' are joined.
FREQUENT = 500_000

#: Bytes of text worked on at a time, and distinct words that a task counts before it passes them on.
WORK_BYTES, COUNTED = 8 << 20, 1_000_000

#: Odd factor of the hash that pieces are looked up by.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

#: For a length, the piece of that length at every place of some words, and its score.
Arcs = dict[int, tuple[np.ndarray, np.ndarray]]


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, with A-Z lower-cased, and the len + 1 offsets between texts."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, at = lists.flatten(), np.asarray(lists.offsets).astype(np.int64)
    full = np.asarray(pc.not_equal(words, ""))
    return words.filter(pa.array(full)), np.concatenate(([0], np.cumsum(full)))[at - at[0]]


def count_words(docs: DataFrame, languages: int) -> DataFrame:
    """Each distinct word and its occurrences ``n`` by language, where ``held_out`` is false; maybe all 0.

    Tasks count words before the shuffle, so a word costs a row for each task and not for each occurrence.
    """
    def merged(tables: list[pa.Table]) -> pa.Table:
        return (pa.concat_tables(tables).group_by(["word", "language"]).aggregate([("n", "sum")])
                .rename_columns(["word", "language", "n"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, size = [], 0
        for batch, texts in slices(batches, limit=WORK_BYTES):
            part = np.where(batch.column("held_out").to_numpy(zero_copy_only=False), -1, batch.column("language"))
            for language in np.unique(part).tolist():
                of = part == language
                words, weight = split(texts.filter(pa.array(of)))[0].value_counts(), int(language >= 0)
                tables.append(pa.table({
                    "word": pa.concat_arrays([words.field("values").cast(pa.string()), pa.array([END])]),
                    "language": np.full(len(words) + 1, max(language, 0)),
                    "n": weight * np.append(np.asarray(words.field("counts")), of.sum())}))
                size += len(tables[-1])
            if size > COUNTED:
                tables = [merged(tables)]
                size = len(tables[0])
                if size > COUNTED // 2:
                    yield from tables[0].to_batches()
                    tables, size = [], 0
        if tables:
            yield from merged(tables).to_batches()

    counts = docs.select("text", "held_out", "language").mapInArrow(count, "word string, language bigint, n bigint")
    return counts.groupBy("word").agg(F.array(*[
        F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)) for i in range(languages)]).alias("by_language")
    ).withColumn("n", F.aggregate("by_language", F.lit(0).cast("long"), lambda a, x: a + x))


class Lattice:
    """The pieces of a vocabulary, and the log probability of each.  Piece 0 closes a word.

    Words of one length are worked on together: a rolling hash gives each substring a number, so all substrings of a
    length are looked up at once, for every length that a piece has.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        pieces = sorted({p for p in pieces if p}, key=lambda p: (len(p), int.from_bytes(p, "little")))
        self.n = len(pieces) + 1
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for k, group in groupby(enumerate(pieces, 1), key=lambda x: len(x[1])):
            numbers, texts = zip(*group, strict=True)
            chars = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, k).T
            key = np.zeros(len(texts), np.uint64)
            for row in chars:
                key = key * HASH_BASE + row
            order = np.argsort(key)
            self.tables[k] = key[order], np.array(numbers, np.int32)[order]
        self.longest = max(self.tables, default=0)

    def arcs(self, chars: np.ndarray, scores: np.ndarray) -> Arcs:
        """For each length of the pieces found, the piece at every place of every word (0: none) and its score; place first."""
        width, found = len(chars), {}
        key = np.zeros(chars.shape, np.uint64)
        for k in range(1, min(self.longest, width) + 1):
            key = key[:width - k + 1] * HASH_BASE + chars[k - 1:]
            if k in self.tables:
                keys, numbers = self.tables[k]
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                piece = np.where(keys[at] == key, numbers[at], np.int32(0))
                if piece.any():
                    found[k] = piece, np.where(piece > 0, scores[piece], -np.inf)
        return found

    @staticmethod
    def forward(arcs: Arcs, shape: tuple[int, int]) -> np.ndarray:
        """Log probability, over all segmentations, of the first 0, 1 ... bytes of each word; ``shape`` is that of the bytes."""
        out = np.full((shape[0] + 1, shape[1]), -np.inf)
        out[0] = 0
        for end in range(1, len(out)):
            if ways := [out[end - k] + score[end - k] for k, (_, score) in arcs.items() if k <= end]:
                out[end] = np.logaddexp.reduce(ways)
        return out

    def groups(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of words of one length, and their bytes behind a space: one row for each place in the word."""
        data, at = text_buffer(words)
        sizes = np.diff(at)
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            if len(group):
                width, step = int(sizes[group[0]]), max(1, 100_000 // (int(sizes[group[0]]) + 1))
                for i in range(0, len(group), step):
                    rows = group[i:i + step]
                    yield rows, np.vstack((np.full((1, len(rows)), 32, np.uint8),
                                           data[at[rows] + np.arange(width)[:, None]].astype(np.uint8)))

    def log_marginals(self, words: pa.Array, scores: np.ndarray, whole: np.ndarray, apart: np.ndarray) -> np.ndarray:
        """Log probability of each word over all ways through its lattice, its end included.

        One arc, scored ``whole``, spans the word with its end.  All other ways begin with the score ``apart`` and lead over
        pieces.  Both have a row for each language, whose lattices differ in these scores alone.
        """
        out = np.zeros(whole.shape)
        for rows, chars in self.groups(words):
            pieces = self.forward(self.arcs(chars, scores), chars.shape)[-1] + scores[0]
            out[:, rows] = np.logaddexp(whole[:, rows], apart + pieces)
        return out

    def expected(self, words: pa.Array, scores: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, over all their segmentations."""
        counts = np.zeros(self.n)
        for rows, chars in self.groups(words):
            arcs, width = self.arcs(chars, scores), len(chars)
            ahead = self.forward(arcs, chars.shape)
            # The same recursion over the reversed lattice gives what follows each place.
            back = self.forward({k: (p[::-1], s[::-1]) for k, (p, s) in arcs.items()}, chars.shape)[::-1]
            for k, (piece, score) in arcs.items():
                share = np.exp(ahead[:width - k + 1] + score + back[k:] - ahead[-1])
                counts += np.bincount(piece.ravel(), share.ravel(), self.n)
            counts[0] += len(rows)
        return counts


def piece_scores(words: DataFrame, lattice: Lattice, rounds: int = 4) -> np.ndarray:
    """Log probability of each piece, fitted to the distinct training words by expectation maximisation.

    Each word counts once, for the pieces serve words that are rare or new.  Each piece has a little more than its
    count, so every text has a probability.
    """
    scores = np.full(lattice.n, -math.log(lattice.n))
    words = words.where(f"n > 0 AND word <> '{END}'").select("word")
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            counts = sum((lattice.expected(b.column(0), scores) for b in batches), np.zeros(lattice.n))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"piece": used, "n": counts[used]})

        counts = np.full(lattice.n, 0.01)
        for piece, n in words.mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n")).collect():
            counts[piece] += n  # one row for each piece of the vocabulary
        scores = np.log(counts / counts.sum())
    return scores


def score_words(words: DataFrame, languages: int, tokenizer: str) -> tuple[DataFrame, int]:
    """word, n, base (log10 by add-one counts) and model (log10 for each language) of every word; all training tokens.

    In a word's lattice the arc that spans it has its discounted share of the language's tokens, and of the weight that
    the discounts free its share among all tokens, discounted too.  What is freed there goes to the ways over pieces.
    The discount is the number of words seen once, by those seen once and, doubly, twice.
    """
    total, distinct, once, twice, tokens, kinds = words.select(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2),
        F.array(*[F.coalesce(F.sum(F.col("by_language")[i]), F.lit(0)) for i in range(languages)]),
        F.array(*[F.count_if(F.col("by_language")[i] > 0) for i in range(languages)])).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    # The last row is for all languages together.
    tokens, kinds = np.array([*tokens, total], float)[:, None], np.array([*kinds, distinct], float)[:, None]
    free = np.where(tokens > 0, discount * kinds / np.maximum(tokens, 1), 1)
    lattice = Lattice(read_pieces(tokenizer))
    scores = piece_scores(words, lattice)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, word = np.asarray(batch.column("n")), batch.column("word")
            by = np.vstack((np.asarray(batch.column("by_language").flatten()).reshape(-1, languages).T, n))
            with np.errstate(divide="ignore"):
                seen = np.log(np.maximum(by - discount, 0) / np.maximum(tokens, 1))
                whole = np.logaddexp(seen[:-1], np.log(free[:-1]) + seen[-1])
                model = lattice.log_marginals(word, scores, whole, np.log(free[:-1] * free[-1])) / math.log(10)
            yield pa.RecordBatch.from_arrays([
                word, pa.array(n), pa.array(np.log10((n + 1) / (total + distinct + 1))),
                pa.ListArray.from_arrays(pa.array(np.arange(0, model.size + 1, languages, dtype=np.int32)),
                                         pa.array(model.T.ravel())),
            ], ["word", "n", "base", "model"])

    return words.mapInArrow(score, "word string, n bigint, base double, model array<double>"), total


def least_count(words: DataFrame, most: int) -> int:
    """The least count from which on no more than ``most`` words are so frequent, from a histogram of the counts."""
    rows = words.groupBy(F.floor(F.log2(F.greatest("n", F.lit(1))) * 16).alias("step")).agg(
        F.count("*").alias("words"), F.min("n").alias("least"), F.max("n").alias("greatest")).orderBy(F.desc("step")).collect()  # sixteen for each doubling
    least = rows[0]["greatest"] + 1 if rows else 0
    for row in rows:
        most -= row["words"]
        if most < 0:
            break
        least = row["least"]
    return least


def score_texts(docs: DataFrame, tokenizer: str, held_out: str, frequent: int = FREQUENT, most_languages: int = 7) -> DataFrame:
    """The log10 probability of every text, learnt from the texts for which the SQL condition ``held_out`` is not true.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; each text closes with one end token.
    Each language of the training texts (``lang``; beyond ``most_languages``, the rest together) has word scores of
    its own.  A text's probability is its mean over languages, weighted by their training texts; its own ``lang`` is
    not looked at.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one word
    counts) and score.  A null or empty text is its end alone.  Repeated rows are each scored.

    The scores of the most frequent words are sent to all tasks; the rest of the vocabulary, which grows with the
    texts, stays a table and is joined.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"),
                       F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    by = {r["lang"]: r["count"] for r in docs.where("NOT held_out").groupBy("lang").count()
          .orderBy(F.desc("count"), "lang").limit(most_languages + 1).collect()}
    names = [x for x in by if x is not None][:most_languages]
    languages = len(names) + 1
    number = F.coalesce(F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("lang")), F.lit(0))
    docs = docs.select("doc_id", "text", "held_out", number.cast("long").alias("language"))
    folder = new_folder(spark, "word-counts")
    count_words(docs, languages).write.parquet(folder)
    counted = spark.read.parquet(folder)
    scored, total = score_words(counted, languages, tokenizer)
    folder = new_folder(spark, "word-scores")
    scored.write.parquet(folder)
    scored = spark.read.parquet(folder)
    texts_by = np.array((counted.where(F.col("word") == END).first() or {"by_language": [0] * languages})["by_language"]) + 0.5
    prior = np.log10(texts_by / texts_by.sum())
    common = spark.sparkContext.broadcast(scored.where((F.col("n") >= least_count(counted, frequent)) | (F.col("word") == END)).toArrow())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, row = common.value.combine_chunks(), TaskContext.get().partitionId() << 33
        keys = table.column("word").combine_chunks()
        # The last entry is for words that are not in the table.
        known, base = (np.append(np.asarray(table.column(c)), 0) for c in ("n", "base"))
        model = np.asarray(table.column("model").combine_chunks().flatten()).reshape(-1, languages).T
        columns = [(known > 0).astype(float), base, *np.hstack((model, np.zeros((languages, 1))))]
        end = pc.index(keys, pa.scalar(END, keys.type)).as_py()
        for batch, texts in slices(batches, limit=WORK_BYTES):
            words, at = split(texts)
            coded = words.dictionary_encode()
            place = np.asarray(pc.fill_null(pc.index_in(coded.dictionary.cast(keys.type), keys), len(keys)))
            place = place[np.asarray(coded.indices)].astype(np.int64)
            doc = np.repeat(np.arange(len(texts)), np.diff(at))
            sums = [np.bincount(doc, x[place], len(texts)) + x[end] for x in columns]
            rare = place == len(keys)
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(texts))), batch.column("doc_id"), batch.column("held_out"),
                pa.array(np.diff(at) + 1), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]),
                pa.ListArray.from_arrays(pa.array(np.arange(0, (len(texts) + 1) * languages, languages, dtype=np.int32)),
                                         pa.array((np.stack(sums[2:], 1) + prior).ravel())),
                pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare)))[at].astype(np.int32)),
                                         words.filter(pa.array(rare)).cast(pa.string())),
            ], ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "model", "rare"])
            row += len(texts)

    folder = new_folder(spark, "text-scores")
    docs.select("doc_id", "text", "held_out").mapInArrow(
        look_up, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, "
                 "model array<double>, rare array<string>").write.parquet(folder)
    texts = spark.read.parquet(folder)
    rest = texts.select("row", F.explode("rare").alias("word")).join(scored, "word").groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("known"), F.sum("base").alias("base"),
        F.array(*[F.sum(F.col("model")[i]) for i in range(languages)]).alias("more"))
    return texts.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", F.lit(0))).alias("base_score"),
        F.when(F.col("more").isNull(), F.col("model")).otherwise(F.zip_with("model", "more", lambda a, b: a + b)).alias("model"),
    ).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", F.expr(
        "array_max(model) + log10(aggregate(model, 0D, (s, x) -> s + pow(10D, x - array_max(model))))").alias("score"))
