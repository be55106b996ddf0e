"""Pack documents into training sequences of power-of-two lengths, none of which crosses documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoframe.llm.text import ByteTokenizer, slices

SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as pieces of ``longest`` and then the powers of two in what is left, longest first."""
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if n % longest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, longest: int = 1024) -> DataFrame:
    """Cut each document's token ids into pieces of power-of-two length; every piece is a whole sequence.

    A document of n tokens gives n // ``longest`` pieces of ``longest`` and one for each binary digit of the
    rest, so nothing is padded and no sequence holds two documents.  Sequences of one length share the top
    digits of ``sequence_id`` (log2 of the length, times 2**58): read in that order, batches have one shape.
    Below that, an id holds the partition and the position in it, as ``monotonically_increasing_id`` does.

    ``ids`` holds little-endian unsigned 32-bit ids.  A null or empty text is the end id alone.  Repeated
    rows are packed each for itself, and a null ``doc_id`` stays null.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ByteTokenizer(tokenizer, end_id)
        task, seen = TaskContext.get().partitionId(), np.zeros(64, np.int64)
        for batch, texts in slices(batches):
            ids, at = tokens.encode(texts)
            sizes = np.diff(at)
            plans = [binary_lengths(int(n), longest) for n in sizes]
            length = np.fromiter((x for p in plans for x in p), np.int64)
            doc = np.repeat(np.arange(len(sizes)), [len(p) for p in plans])
            begin = np.cumsum(length) - length
            order = np.log2(length).astype(np.int64)
            number = np.empty(len(length), np.int64)
            for b in np.unique(order):
                same = order == b
                number[same] = seen[b] + np.arange(same.sum())
                seen[b] += same.sum()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(doc)), pa.array(begin - at[doc]), pa.array(length),
                pa.array(sizes[doc]), pa.array((order << 58) + (task << 33) + number), pa.array(np.zeros_like(length)),
                pa.Array.from_buffers(pa.binary(), len(length), [
                    None, pa.py_buffer(np.append(begin, len(ids)).astype(np.int32) * np.int32(4)),
                    pa.py_buffer(ids.astype("<u4"))]),
            ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, SCHEMA)
