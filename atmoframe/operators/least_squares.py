"""Least squares over any number of rows by a tree of QR factorisations.

The triangular factor R of the rows ``[1 x y]`` has the same inner products as the rows themselves, so it answers every
least-squares question about them: the best linear map for any penalty, and the error of any map.  A factor of some rows,
stacked on further rows, is factored again.  So each task reduces its rows to at most 925, and a few tasks reduce what those
found.  Unlike sums of products this keeps all digits where inputs are nearly equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that are factored at a time.
STEP = 2048


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The factor of each group's rows: its number, the index of each row of the factor, and the row."""
    kept: dict[int, np.ndarray] = {}
    for batch in (b.slice(i, STEP) for b in batches for i in range(0, b.num_rows, STEP)):
        groups = np.asarray(batch.column(0))
        rows = np.hstack([c.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(groups), -1) for c in batch.columns[1:]])
        for g in np.unique(groups).tolist():
            own = rows[groups == g]
            kept[g] = np.linalg.qr(np.vstack((kept[g], own)) if g in kept else own, mode="r")
    for g, r in kept.items():
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(r), g)), pa.ListArray.from_arrays(
                pa.array(np.arange(0, r.size + 1, r.shape[1], dtype=np.int32)), pa.array(r.ravel()))], ["part", "line"])


@dataclass(frozen=True)
class Factor:
    """R of the rows ``[1 x y]`` with ``n_in`` inputs; ``r`` has no rows where there were none."""

    r: np.ndarray
    n_in: int

    @property
    def rows(self) -> int:
        """The number of rows behind the factor: the squared length of the column of ones."""
        return int(round(float(np.square(self.r[:, 0]).sum())))

    def error(self, weights: np.ndarray) -> float | None:
        """Mean squared error over rows and targets of a map with ``n_in`` rows of weights and a last one of intercepts."""
        if not self.rows:
            return None
        k = self.n_in + 1
        # einsum's own loops rather than threaded BLAS: this may run in the driver's process.
        left = np.einsum("ij,jk->ik", self.r[:, 1:k], weights[:-1]) + self.r[:, :1] * weights[-1] - self.r[:, k:]
        return float(np.square(left).sum() / (self.rows * weights.shape[1]))


def stack(factors: list[Factor]) -> Factor:
    """The factor of all rows behind some factors; its rows are not reduced."""
    return Factor(np.vstack([f.r for f in factors]), factors[0].n_in)


def factors(rows: DataFrame, n_in: int, n_out: int, part: Column | None = None) -> dict[int, Factor]:
    """A factor for each number in ``part`` (0 without one) over the rows' ``x`` and ``y``; each has at most 1 + n_in + n_out rows."""
    width = 1 + n_in + n_out
    found = rows.select((F.lit(0) if part is None else part).cast("long").alias("part"), F.array(F.lit(1.0)).alias("one"), "x", "y")
    tasks = found.rdd.getNumPartitions()
    found = found.mapInArrow(_reduce, "part bigint, line array<double>")
    while tasks > 1:  # each task of a level reduces the factors of about 32 others
        tasks = math.ceil(tasks / 32)
        found = found.repartition(tasks).mapInArrow(_reduce, "part bigint, line array<double>")
    lines: dict[int, list[np.ndarray]] = {}
    for row in found.toLocalIterator():
        lines.setdefault(row["part"], []).append(np.array(row["line"]))
    return {g: Factor(np.array(r).reshape(-1, width), n_in) for g, r in lines.items()}


def solve(factor: Factor, penalty: float) -> np.ndarray:
    """Weights and a last row of intercepts that minimise the squared error and ``penalty`` times the squared weights.

    Intercepts are not penalised.  Inputs that are 0 in every row get weight 0.
    """
    k = factor.n_in + 1
    used = np.flatnonzero(np.append(True, (factor.r[:, 1:k] != 0).any(0)))
    wall = math.sqrt(penalty) * np.eye(k)[1:][:, used]
    q, r = np.linalg.qr(np.vstack((factor.r[:, used], wall)))
    out = np.zeros((k, factor.r.shape[1] - k))
    out[used] = np.linalg.solve(r, q.T @ np.vstack((factor.r[:, k:], np.zeros((len(wall), out.shape[1])))))
    return np.vstack((out[1:], out[:1]))


def solve_all(spark: SparkSession, systems: list[tuple[Factor, float]], valid: Factor | None = None) -> DataFrame:
    """For each factor and penalty its number ``system``, the ``error`` over the rows of ``valid``, and the weights as ``lines``.

    Each system is solved by a task of its own: LAPACK's threads can deadlock in a process that hosts Spark's driver.
    """
    shared = spark.sparkContext.broadcast((systems, valid))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in (i for b in batches for i in b.column(0).to_pylist()):
            (factor, penalty), judge = shared.value[0][i], shared.value[1]
            weights = solve(factor, penalty)
            yield pa.RecordBatch.from_arrays([
                pa.array([i]), pa.array([judge.error(weights) if judge else None], pa.float64()),
                pa.array([weights.tolist()], pa.list_(pa.list_(pa.float64())))], ["system", "error", "lines"])

    numbers = spark.range(0, len(systems), 1, max(1, len(systems)))
    return numbers.mapInArrow(run, "system bigint, error double, lines array<array<double>>")
