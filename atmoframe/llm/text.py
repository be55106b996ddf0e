"""Vectorised access to the texts of Arrow batches: byte buffers, words, word hashes and token ids."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at a time; a longer single text is worked on alone.
SLICE_BYTES = 1 << 20

#: Lower-cased byte for each byte of a word (ASCII letters and digits, anything beyond ASCII); a space for the others.
WORD_BYTES = bytes(
    (b | 32 if 65 <= b <= 90 else b) if 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))

_BASE = 0x5851F42D4C957F2D


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the len + 1 offsets between them."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Runs of rows with at most ``limit`` bytes of text, and their texts; a null text is an empty one."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        _, at = text_buffer(texts)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every run of non-spaces that lies in one text, and the len + 1 word offsets of the texts."""
    inside = data != 32
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    cuts = at[(at > 0) & (at < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, at)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 1 on, modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every lower-cased word of every text, and the len + 1 word offsets of the texts."""
    raw, at = text_buffer(texts)
    data = np.frombuffer(raw.tobytes().translate(WORD_BYTES), np.uint8)
    starts, ends, words = word_spans(data, at)
    if not len(starts):
        return np.zeros(0, np.uint64), words
    # A word's polynomial hash is a difference of prefix sums, moved back to exponent 0.
    powers = _powers(_BASE, len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(data * powers, dtype=np.uint64)))
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64)), words


#: How byte-level tokenizers of this kind cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The character that byte-level vocabularies show for each byte: itself if it can be printed, else one from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
SHOWN = {b: b for b in _PRINTED} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}

#: Words of small letters alone, which no tokenizer changes or cuts before it merges their bytes.
PLAIN = "^[a-zß-öø-ÿ]+$"


def read_pieces(path: str) -> dict[bytes, int]:
    """The byte strings of a byte-level tokenizer's vocabulary and their ids; the file shows each byte as a character."""
    table = {chr(c): b for b, c in SHOWN.items()}
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    added = {t["id"] for t in file["added_tokens"]}
    return {bytes(table[c] for c in piece): i for piece, i in file["model"]["vocab"].items() if i not in added}


#: White space so long that the faster tokenizer's pattern can't take it in one piece.
LONG_GAP = re.compile(r"\s{100000}")


class ByteTokenizer:
    """Token ids under a byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, path: str, end_id: int) -> None:
        import tiktoken

        self.coding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=read_pieces(path), special_tokens={})
        self.path, self.end_id = path, end_id

    def ids(self, text: str) -> list[int]:
        """The ids of one text; the few with very long white space take a slower way."""
        if len(text) < 100_000 or not LONG_GAP.search(text):
            return self.coding.encode_ordinary(text)
        from tokenizers import Tokenizer

        slow = Tokenizer.from_file(self.path)
        slow.encode_special_tokens = True  # their strings in a text are ordinary text
        return slow.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts, each closed by the end id, and the len + 1 offsets between texts."""
        ids = [np.array([*self.ids(t), self.end_id], np.uint32) for t in texts.to_pylist()]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])


#: Distinct words whose ids a tokenizer keeps at most, and bytes of text that it works on at a time.
KEPT_WORDS, TOKEN_BYTES = 1_000_000, 8 << 20


class WordTokenizer:
    """Token ids under a vocabulary of lower-case words that drops white space.

    A text's ids are its words' ids in turn, so each distinct word is encoded once as long as it is kept.
    """

    def __init__(self, path: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.end_id = end_id
        self.words, self.sizes, self.flat = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _known(self, words: pa.Array) -> np.ndarray:
        """Where the ids of each of some distinct words are kept; words not met before are encoded first."""
        place = pc.index_in(words, self.words)
        new = words.filter(pc.is_null(place))
        if len(new):
            if len(self.words) + len(new) > KEPT_WORDS:
                new, self.words, self.sizes, self.flat = words, words.slice(0, 0), self.sizes[:0], self.flat[:0]
            new = pa.concat_arrays([new.filter(plain := pc.match_substring_regex(new, PLAIN)), new.filter(pc.invert(plain))])
            k, texts = pc.sum(plain).as_py() or 0, new.to_pylist()
            merge = self.tokenizer.model.tokenize
            ids = [[t.id for t in merge(w.encode().decode("latin-1").translate(SHOWN))] for w in texts[:k]]
            ids += [e.ids for e in self.tokenizer.encode_batch_fast(texts[k:], add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.words, self.sizes = pa.concat_arrays([self.words, new]), np.append(self.sizes, sizes)
            self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())))
            place = pc.index_in(words, self.words)
        return np.asarray(place).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint32) of all texts, each closed by the end id, and the len + 1 offsets between texts."""
        # Capitals and a word's last mark make no other tokens, only more distinct words.
        texts = pc.replace_substring_regex(pc.ascii_lower(texts.cast(pa.string())), r"([a-zß-öø-ÿ])([.,])(\s|$)", r"\1 \2\3")
        pieces = pc.split_pattern(texts, " ")
        at = np.asarray(pieces.offsets).astype(np.int64)
        at -= at[0]
        coded = pieces.flatten().dictionary_encode()
        entry = self._known(coded.dictionary)[np.asarray(coded.indices)]
        entry = np.insert(entry, at[1:], len(self.sizes))
        sizes, flat = np.append(self.sizes, 1), np.append(self.flat, np.uint32(self.end_id))
        n = sizes[entry]
        ends = np.cumsum(n)
        out = flat[np.repeat((np.cumsum(sizes) - sizes)[entry] - (ends - n), n) + np.arange(int(ends[-1]) if len(ends) else 0)]
        return out, np.concatenate(([0], ends[at[1:] + np.arange(len(texts))]))
