"""Find benchmark questions and answers in documents with one Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoframe.llm.text import SLICE_BYTES, WORD_BYTES, slices

SCHEMA = ("doc_id bigint, n_words bigint, n_hit bigint, item_ids array<string>, "
          "spans array<struct<start:bigint,end:bigint>>")

#: Bytes of item text in one automaton.  A larger benchmark is scanned for in several turns, each over this much text.
BLOCK_BYTES, TURN_BYTES = 4 << 20, 64 << 20


def words(text: str) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of anything beyond ASCII."""
    return text.encode().translate(WORD_BYTES).split()


class Windows:
    """The windows of some items, and an automaton that finds where a text may hold one.

    An item's words are cut into pieces of half a window.  Wherever a window begins in its item, it holds a whole piece, so
    the automaton needs the pieces alone: it is about as large as the items, not as all their overlapping windows.  What lies
    around a piece in a text is then looked up among the windows.
    """

    def __init__(self, items: list[tuple[str | None, str]], width: int) -> None:
        import ahocorasick

        self.width, self.half = width, (width + 1) // 2
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.items: dict[bytes, frozenset | set] = {}
        for item, text in items:
            w, own = words(text), frozenset([item])
            for i in range(max(1, len(w) - width + 1) if w else 0):
                window = b" ".join(w[i:i + width])
                known = self.items.setdefault(window, own)
                if item not in known:
                    if isinstance(known, frozenset):
                        known = self.items[window] = set(known)
                    known.add(item)
            size = self.half if len(w) >= width else len(w)
            for i in range(0, len(w) - size + 1, size or 1):
                if size:
                    self.automaton.add_word(f" {b' '.join(w[i:i + size]).decode()} ", size)
        if self.items:
            self.automaton.make_automaton()

    def search(self, text: list[bytes]) -> tuple[np.ndarray, set] | None:
        """Which words of a normalised text lie in a window, and the items of those windows."""
        plain = f" {b' '.join(text).decode()} "
        pieces = np.array(list(self.automaton.iter(plain)) if self.items else [], np.int64).reshape(-1, 2)
        if not len(pieces):
            return None
        size = pieces[:, 1]
        start = np.searchsorted(np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), "<u4") == 32), pieces[:, 0]) - size
        around = np.unique(start[size == self.half, None] - np.arange(self.width - self.half + 1))
        around = around[(around >= 0) & (around <= len(text) - self.width)]
        edges, found = np.zeros(len(text) + 1, np.int64), {}
        for i, n in chain(zip(start.tolist(), size.tolist(), strict=True), zip(around.tolist(), repeat(self.width))):
            if items := self.items.get(b" ".join(text[i:i + n])):
                edges[i] += 1
                edges[i + n] -= 1
                found[id(items)] = items
        return (np.cumsum(edges)[:-1] > 0, set().union(*found.values())) if found else None


def original_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """The hit words' runs as positions (code points, end exclusive) in the text before normalisation."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    inside = np.where(codes < 128, np.frombuffer(WORD_BYTES, np.uint8)[np.minimum(codes, 127)] != 32, True)
    edge = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(np.int8), [0]))))
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [{"start": int(edge[2 * a]), "end": int(edge[2 * b - 1])} for a, b in runs.reshape(-1, 2)]


def join_batches(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of up to ``limit`` bytes; a larger batch stays as it is."""
    held, size = [], 0
    for batch in batches:
        if held and size + batch.nbytes > limit:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def find_items(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """For each document, the words that lie in a window of ``width`` item words, the items and the text spans.

    An item of fewer words is one window; an item without words has none.  Every document is normalised and
    scanned once for each ``BLOCK_BYTES`` of item text, which is once for any usual benchmark.  The items travel
    to the tasks in such blocks, and a task holds the automaton of one block at a time.

    A null or empty text has no words.  Items may repeat: an id counts once, and a null id marks words as hit
    but is not listed.  Repeated documents are each reported; an empty item table leaves all documents clean.
    """
    sc = docs.sparkSession.sparkContext
    blocks, block, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").distinct().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1].encode())
        if size >= BLOCK_BYTES:
            blocks.append(sc.broadcast(block))
            block, size = [], 0
    if block:
        blocks.append(sc.broadcast(block))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, Windows] = {}
        if len(blocks) > 1:  # each turn builds its automata anew, so it takes as much text as it may
            batches = join_batches(batches, TURN_BYTES)
        for batch, texts in slices(batches, limit=SLICE_BYTES if len(blocks) < 2 else TURN_BYTES):
            rows = []
            split = [words(t) for t in texts.to_pylist()]
            hits, found = [None] * len(split), [set() for _ in split]
            for k, items_ in enumerate(blocks):
                if k not in kept:
                    kept.clear()
                    kept[k] = Windows(items_.value, width)
                for i, text in enumerate(split):
                    if got := kept[k].search(text):
                        hits[i] = got[0] if hits[i] is None else hits[i] | got[0]
                        found[i] |= got[1]
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                hit = hits[i]
                rows.append((doc_id, len(split[i]), 0 if hit is None else int(hit.sum()), sorted(found[i] - {None}),
                             [] if hit is None else original_spans(texts[i].as_py(), hit)))
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                pa.array(columns[3], pa.list_(pa.string())),
                pa.array(columns[4], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ], ["doc_id", "n_words", "n_hit", "item_ids", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, SCHEMA)


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The doc_id of each document that holds ``width`` words of an item in a row, or several short texts of one item.

    A text of fewer words, such as the answer "yes", is no leak by itself.  It counts with another text of the same
    item_id, such as its question.
    """
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = F.split(F.translate("text", capitals, small), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = items.select(F.col("item_id").cast("string").alias("item"), "text", F.array_remove(split, "").alias("words"))
    whole = texts.where(F.size("words") >= width).select(F.lit("whole").alias("item_id"), "text")
    # The label of a short text is its hash and its item, so two labels of one item are two different texts.
    short = texts.where((F.size("words") < width) & (F.size("words") > 0) & F.col("item").isNotNull()).select(
        F.concat(F.lpad(F.hex(F.xxhash64("words")), 16, "0"), "item").alias("item_id"), "text")
    found = find_items(docs, whole.unionByName(short), width).where("n_hit > 0")
    return found.where("""array_contains(item_ids, 'whole')
        OR size(array_distinct(transform(item_ids, x -> substr(x, 17)))) < size(item_ids)""").select("doc_id")
