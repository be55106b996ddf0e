"""Store token ids as Arrow files of equal-length sequences with masks, and read documents back from them.

A file holds record batches of two fixed-size lists, ``ids`` (uint16, or uint32 for a larger vocabulary) and
``mask`` (one bit each), so sequence k of a memory-mapped file is found by arithmetic and read without a copy.  The
mask is false for padding, which only a file's last sequence has.  Beside each file lies one with the id and the
number of tokens of each document, in the order of their tokens.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoframe.llm.text import TOKEN_BYTES, WordTokenizer, slices
from atmoframe.workspace import join_path

#: Sequences in a record batch.
BATCH = 1024


def layout(length: int, kind: type = np.uint32) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


def _batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Whole sequences of ``ids``, the last one padded with 0."""
    padded = np.pad(ids, (0, -len(ids) % length))
    columns = padded, np.arange(len(padded)) < len(ids)
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in columns],
                                      schema=layout(length, ids.dtype))


def write_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, length: int = 1024) -> DataFrame:
    """Write all documents' token ids in ascending ``doc_id`` order; returns the files in that order.

    Each task writes one range of ids to files named for the attempt, and only files of attempts that finished are
    listed, so a lost or repeated task leaves no wrong data.  Null or empty texts are the end id alone.  Null ids
    come first; rows with equal ids follow one another.  An empty table has no files.
    """
    from pyarrow import fs

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = WordTokenizer(tokenizer, end_id), TaskContext.get()
        name = join_path(folder, f"part-{task.partitionId():06d}-{uuid.uuid4().hex}")
        store, path = fs.FileSystem.from_uri(name)
        n_docs = n_tokens = 0
        kind = np.uint16 if max(end_id, tokens.tokenizer.get_vocab_size() - 1) < 1 << 16 else np.uint32
        rest = np.zeros(0, kind)
        with (store.open_output_stream(path + ".arrow") as a, pa.ipc.new_file(a, layout(length, kind)) as sequences,
              store.open_output_stream(path + ".docs") as b,
              pa.ipc.new_file(b, pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])) as names):
            for batch, texts in slices(batches, limit=TOKEN_BYTES):
                ids, at = tokens.encode(texts)
                names.write_batch(pa.record_batch([batch.column(0), pa.array(np.diff(at))], ["doc_id", "n_tokens"]))
                n_docs, n_tokens = n_docs + len(texts), n_tokens + len(ids)
                rest = np.concatenate((rest, ids.astype(kind)))
                while len(rest) >= length * BATCH:
                    sequences.write_batch(_batch(rest[:length * BATCH], length))
                    rest = rest[length * BATCH:]
            if len(rest):
                sequences.write_batch(_batch(rest, length))
        if n_docs:
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "file": [name], "n_docs": [n_docs],
                                              "n_tokens": [n_tokens]})

    spark = docs.sparkSession
    (fs.FileSystem.from_uri(folder)[0]).create_dir(fs.FileSystem.from_uri(folder)[1])
    files = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "part bigint, file string, n_docs bigint, n_tokens bigint")).collect()  # one row a file
    start, rows = 0, []
    for f in sorted(files):
        rows.append((f["file"], start, f["n_docs"], f["n_tokens"]))
        start += f["n_tokens"]
    return spark.createDataFrame(rows, "file string, start bigint, n_docs bigint, n_tokens bigint")


def read_documents(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row for each stored document: doc_id, start (tokens of all documents before), n_tokens and their CRC-32.

    Files are read batch by batch, each by one task.
    """
    from pyarrow import fs

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["file"])
            with store.open_input_file(path + ".docs") as f:
                names = pa.ipc.open_file(f).read_all()
            sizes = np.asarray(names.column("n_tokens"))
            ends, sums, crc, before = np.cumsum(sizes), [], 0, 0
            with store.open_input_file(path + ".arrow") as f:
                file = pa.ipc.open_file(f)
                for k in range(file.num_record_batches):
                    ids, real = (file.get_batch(k).column(i).flatten() for i in range(2))
                    ids = np.asarray(ids.filter(real)).astype("<u4")
                    raw, begin = memoryview(ids).cast("B"), 0
                    for end in (ends[len(sums):np.searchsorted(ends, before + len(ids), "right")] - before).tolist():
                        sums.append(zlib.crc32(raw[4 * begin:4 * end], crc))
                        crc, begin = 0, end
                    crc, before = zlib.crc32(raw[4 * begin:], crc), before + len(ids)
            yield from pa.table({"doc_id": names.column("doc_id"), "start": row["start"] + ends - sizes, "n_tokens": sizes,
                                 "ids_crc32": np.array(sums, np.int64)}).to_batches()

    return files.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
