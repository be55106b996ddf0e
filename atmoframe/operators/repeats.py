"""Find input states that occur more than once, whichever table they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmoframe.functions.arrays import NAN, is_missing


def state_digest(x: Column) -> Column:
    """128 bits that are equal for inputs equal as float32, where null is NaN and -0 is 0."""
    plain = F.transform(x, lambda v: F.when(is_missing(v), F.lit(NAN)).otherwise(v + F.lit(0.0)).cast("float") + F.lit(0.0).cast("float"))
    return F.struct(F.xxhash64(plain).alias("a"), F.xxhash64(F.lit(1), plain).alias("b"))


def repeated_inputs(rows: DataFrame) -> DataFrame:
    """``train_row_no, score_row_no, n_train, n_valid, n_score, n_snapshot, leak`` of each state that occurs twice or more.

    ``rows`` has ``split`` (train, valid, score or snapshot), ``row_no`` and the raw inputs ``x``.  Only digests are shuffled, and
    tasks count before that, so a state that very many rows share is one row of each task.
    """
    of = lambda *splits: F.col("split").isin(*splits)
    found = rows.select("split", "row_no", state_digest(F.col("x")).alias("state")).groupBy("state").agg(
        F.min(F.when(of("train", "valid"), F.col("row_no"))).alias("train_row_no"),
        F.min(F.when(of("score"), F.col("row_no"))).alias("score_row_no"),
        *[F.count_if(of(s)).alias(f"n_{s}") for s in ("train", "valid", "score", "snapshot")])
    return found.where("n_train + n_valid + n_score + n_snapshot > 1").select(
        "train_row_no", "score_row_no", "n_train", "n_valid", "n_score", "n_snapshot",
        F.expr("n_valid + n_score > 0 AND n_train + n_snapshot > 0").alias("leak"))
