"""Count, mean, squared deviations and extremes of every measure, in a form that more rows can be added to.

The moments of two sets of rows give those of both together, so tasks gather them a batch at a time, Spark merges what the
tasks found, and a stored table of them can be extended later without reading its rows again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOMENTS = "source string, pos int, n bigint, mean double, m2 double, min double, max double"

#: Sources whose moments a task keeps before it passes them on.
KEPT_SOURCES = 100

#: Rows whose moments are taken at a time.
STEP = 512

Moments = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def moments_of(values: np.ndarray) -> Moments:
    """n, mean, squared deviations, min and max of each column, without its NaN values."""
    used = ~np.isnan(values)
    n = used.sum(0)
    with np.errstate(all="ignore"):
        mean = np.where(used, values, 0).sum(0) / n
        spread = np.square(np.where(used, values - mean, 0)).sum(0)
    return n, mean, spread, np.where(used, values, np.inf).min(0), np.where(used, values, -np.inf).max(0)


def add_moments(a: Moments, b: Moments) -> Moments:
    """The moments of both sets of rows together."""
    n = a[0] + b[0]
    with np.errstate(all="ignore"):
        apart = b[1] - a[1]
        # Infinite means have no distance, but a sum.
        mean = np.where(np.isfinite(apart), a[1] + apart * b[0] / n, a[1] * a[0] + b[1] * b[0])
        spread = a[2] + b[2] + apart * apart * (a[0] * b[0] / n)
    one_sided = lambda k, both: np.where(a[0] == 0, b[k], np.where(b[0] == 0, a[k], both))
    return n, one_sided(1, mean), one_sided(2, spread), np.minimum(a[3], b[3]), np.maximum(a[4], b[4])


def gather_moments(rows: DataFrame, source: Column, columns: Sequence[str] = ("x", "y")) -> DataFrame:
    """``source, pos, n, mean, m2, min, max`` of the values at every position of the arrays ``columns``, end to end.

    Each source (a file, an export) has moments of its own, so that it can be replaced.  Nulls and NaN are skipped; a position
    without any other value has no row.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, Moments] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for name, found in kept.items():
                at = np.flatnonzero(found[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), *(pa.array(x[at]) for x in found)],
                    ["source", "pos", "n", "mean", "m2", "min", "max"])
            kept.clear()

        for batch in (b.slice(i, STEP) for b in batches for i in range(0, b.num_rows, STEP)):
            values = np.hstack([c.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
                                for c in batch.columns[1:]])
            names = batch.column(0).dictionary_encode()
            which = np.asarray(names.indices)
            for k, name in enumerate(names.dictionary.to_pylist()):
                new = moments_of(values[which == k])
                kept[name] = add_moments(kept[name], new) if name in kept else new
            if len(kept) > KEPT_SOURCES:
                yield from flush()
        yield from flush()

    parts = rows.select(source.cast("string").alias("source"), *columns).mapInArrow(gather, MOMENTS)
    # Merged in two steps, so that no task gets what all others found.
    some = merge_moments(parts.withColumn("some", F.spark_partition_id() % 256), ["source", "pos", "some"])
    return merge_moments(some, ["source", "pos"])


def merge_moments(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The moments of all rows behind the parts that share ``keys``, whatever order the parts come in."""
    found = parts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("n", "mean", "m2"))).alias("_parts"), F.sum("n").alias("n"),
                                     F.min("min").alias("min"), F.max("max").alias("max"))
    total = lambda value: F.aggregate("_parts", F.lit(0.0), lambda a, p: a + value(p))
    # Means are summed as distances from the first one, which keeps digits where the spread is small.
    first = F.col("_parts")[0]["mean"]
    mean = F.when(F.size("_parts") == 1, first).when(
        F.abs(first) < float("inf"), first + total(lambda p: p["n"] * (p["mean"] - first)) / F.col("n")).otherwise(
        total(lambda p: p["n"] * p["mean"]) / F.col("n"))
    return found.withColumn("mean", mean).select(
        *keys, "n", "mean", total(lambda p: p["m2"] + p["n"] * F.pow(p["mean"] - F.col("mean"), F.lit(2))).alias("m2"), "min", "max")
