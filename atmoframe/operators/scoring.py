"""Batch scoring, error metrics and a distributed ridge fit.

Scoring crosses to Python once per Arrow batch: the model's weight matrix is
broadcast once, and a batch is scored by matrix products over a thousand rows each.

The fit never moves rows to the driver.  Tasks reduce their rows to triangular
factors (see ``atmoframe.operators.least_squares``); only one factor, whose size
is fixed by the layout (925 x 925 numbers), passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.operators.least_squares import factors, solve_all

LINEAR_MODEL_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
])


@dataclass(frozen=True)
class LinearModel:
    """Targets ``j`` = ``intercept[j] + coef[j] . x``, in standardised space."""

    targets: list[str]
    intercept: np.ndarray  # (T,)
    coef: np.ndarray  # (T, D)

    @classmethod
    def from_table(cls, table: DataFrame, n_inputs: int) -> LinearModel:
        """Load a model table (one row per target; its size is fixed by the layout)."""
        rows = sorted(table.select("target", "pos", "intercept", "coef").collect(), key=lambda r: r["pos"])
        coef = np.zeros((len(rows), n_inputs))
        for k, r in enumerate(rows):
            if len(r["coef"]) != n_inputs:
                raise ValueError(f"model row {r['target']} has {len(r['coef'])} coefficients, expected {n_inputs}")
            coef[k] = np.asarray(r["coef"], dtype=np.float64)
        intercept = np.array([0.0 if r["intercept"] is None else float(r["intercept"]) for r in rows])
        return cls([r["target"] for r in rows], intercept, coef)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(t, k, float(self.intercept[k]), [float(v) for v in self.coef[k]])
                for k, t in enumerate(self.targets)]
        return spark.createDataFrame(rows, LINEAR_MODEL_SCHEMA)


def linear_forward(x: np.ndarray, coef: np.ndarray, intercept: np.ndarray) -> np.ndarray:
    """``x @ coef.T + intercept`` where a NaN or infinite input multiplies every coefficient.

    IEEE says ``0 * NaN`` and ``0 * inf`` are NaN, which a BLAS product may skip.  So a row with a NaN is NaN;
    infinities are counted by the sign of what they add, and those that meet a zero, or each other with both
    signs, give NaN.
    """
    finite = np.isfinite(x)
    out = np.where(finite, x, 0.0) @ coef.T + intercept
    rows = np.flatnonzero(np.isinf(x).any(axis=1))
    if len(rows):
        up, down = (x[rows] == np.inf).astype(float), (x[rows] == -np.inf).astype(float)
        plus, minus, zero = (c.astype(float).T for c in (coef > 0, coef < 0, coef == 0))
        high, low = up @ plus + down @ minus > 0, up @ minus + down @ plus > 0
        neither = (high & low) | ((up + down) @ zero > 0)
        out[rows] = np.select([neither, high, low], [np.nan, np.inf, -np.inf], out[rows])
    out[np.isnan(x).any(axis=1)] = np.nan
    return out


def score_rows(x: pa.Array, coef: np.ndarray, intercept: np.ndarray, step: int) -> pa.Array:
    """The predictions for each list of inputs in ``x``, of which ``step`` at a time are held in double precision."""
    out = np.empty((len(x), len(coef)))
    for i in range(0, len(x), step):
        rows = x.slice(i, step)
        values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        out[i:i + step] = linear_forward(values.reshape(len(rows), coef.shape[1]), coef, intercept)
    ends = np.arange(len(x) + 1, dtype=np.int32) * np.int32(len(coef))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))


def linear_scores(df: DataFrame, model: LinearModel, x_col: str = "x", out_col: str = "pred",
                  batch_size: int = 1024) -> DataFrame:
    """Add ``out_col``: the model's predictions for every row, as ``array<double>``.

    Inputs travel as they are stored and are widened ``batch_size`` rows at a time.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast((model.coef, model.intercept))

    def score(x: pa.Array) -> pa.Array:
        return score_rows(x, *shared.value, batch_size)

    return df.withColumn(out_col, F.arrow_udf(score, T.ArrayType(T.DoubleType()))(F.col(x_col)))


def squared_errors(pred: Column, y: Column) -> Column:
    return F.zip_with(pred, y.cast("array<double>"), lambda p, t: (p - t) * (p - t))


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def mse_by(scored: DataFrame, group: str, n_targets: int) -> DataFrame:
    """``group, rows, mse``: mean over rows and targets of the squared error."""
    return (scored.select(group, array_sum(squared_errors(F.col("pred"), F.col("y"))).alias("_se"))
            .groupBy(group)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("_se").alias("_sum"))
            .select(group, "rows", (F.col("_sum") / (F.col("rows") * F.lit(n_targets))).alias("mse")))


def per_target_mse(scored: DataFrame, targets: list[str]) -> DataFrame:
    """``pos, target, rows, mse`` per target (partial aggregation over at most 368 keys per task)."""
    names = scored.sparkSession.createDataFrame(list(enumerate(targets)), "pos int, target string")
    found = (scored.select(F.posexplode(squared_errors(F.col("pred"), F.col("y"))).alias("pos", "se"))
             .groupBy("pos")
             .agg(F.count(F.lit(1)).alias("rows"), F.avg("se").alias("mse")))
    return names.join(found, "pos", "left").select("pos", "target", F.coalesce("rows", F.lit(0)).alias("rows"), "mse")


# ---- ridge fit ----------------------------------------------------------------------------

def model_of(lines: list[list[float]], layout: Layout = DEFAULT_LAYOUT) -> LinearModel:
    """The model behind rows of weights, one for each input, and a last row of intercepts."""
    weights = np.array(lines, dtype=np.float64)
    return LinearModel(list(layout.target_names), weights[-1].copy(), weights[:-1].T.copy())


def fit_linear(df: DataFrame, layout: Layout = DEFAULT_LAYOUT, lam: float | None = None,
               lam_per_row: float = 0.001) -> LinearModel:
    """Ridge fit of ``y`` on ``x`` over all rows of ``df``; lambda defaults to 0.001 per row."""
    found = factors(df, layout.n_inputs, layout.n_targets)
    if not found:
        raise ValueError("no training rows to fit")
    penalty = lam if lam is not None else lam_per_row * found[0].rows
    if penalty <= 0:
        raise ValueError("lambda must be positive")
    return model_of(solve_all(df.sparkSession, [(found[0], penalty)]).first()["lines"], layout)
