"""Statistics, scale rule and standardisation of the measure vector.

The statistics come from moments that every task gathers over its rows a batch
at a time (see ``atmoframe.operators.moments``), so the shuffle carries at most
924 partial rows per task whatever the table size, and the result has one row
per position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmoframe.functions.arrays import (
    destandardize_array,
    int_array_lit,
    multiply_array,
    nan_lit,
    nullable_double_array_lit,
    sanitize_to_float,
    standardize_array,
    string_array_lit,
)
from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.operators.moments import merge_moments

# Rows ranked below this position in export order are held out of the statistics.
DEFAULT_HOLDOUT = 1_009_152

STATS_COLUMNS = ["pos", "name", "role", "grp", "level", "n", "mean", "std", "scale"]


def _str_array_lit(values: list[str]) -> Column:
    return string_array_lit(values)


def _int_array_lit(values: list[int | None]) -> Column:
    return int_array_lit(values)


def column_stats(moments: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``pos, name, n, mean, std, min, max`` of every position, from stored moments.

    Nulls and NaN are skipped; infinities are used (they make the mean infinite
    or NaN and the std NaN).  ``std`` is the sample deviation, NaN when fewer
    than two values are used.  When at least two values are used and all are
    equal and finite, the mean is that value and the std exactly 0, so that a
    constant column does not pick up rounding noise.
    """
    # Every position gets a row, also when no row is used at all.
    positions = moments.sparkSession.range(layout.width).select(F.col("id").cast("int").alias("pos"))
    agg = (positions.join(F.broadcast(merge_moments(moments, ["pos"])), "pos", "left")
           .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    n, low, high = F.col("n"), F.col("min"), F.col("max")
    finite = (low > float("-inf")) & (high < float("inf"))
    constant = (n >= 2) & (low == high) & finite
    mean = F.when(n == 0, nan_lit()).when(constant, low).otherwise(F.col("mean"))
    std = (F.when((n < 2) | ~finite, nan_lit())
           .when(constant, F.lit(0.0))
           .otherwise(F.sqrt(F.col("m2") / F.greatest(n - 1, F.lit(1)))))
    names = _str_array_lit(layout.names)
    return agg.select("pos", F.get(names, F.col("pos")).alias("name"), "n",
                      mean.alias("mean"), std.alias("std"), "min", "max")


def scale_expr(pos: Column, std: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """The divisor of a position: its std, floored for some groups, fixed at the override positions."""
    floors = dict(layout.group_floors)
    floor_by_pos = [floors.get(info["grp"]) for info in layout.position_info]
    floor = F.get(nullable_double_array_lit(floor_by_pos), pos)
    override = pos.isin(layout.scale_override_positions)
    return (F.when(override, F.lit(layout.scale_override_value))
            .when(F.isnan(std) | std.isNull(), nan_lit())
            .when(floor.isNotNull(), F.greatest(std, floor))
            .otherwise(std))


def scale_policy(stats: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``pos, grp, std, scale`` from column statistics."""
    grp = F.get(_int_array_lit([i["grp"] for i in layout.position_info]), F.col("pos"))
    return stats.select("pos", grp.alias("grp"), "std", scale_expr(F.col("pos"), F.col("std"), layout).alias("scale"))


def stats_table(stats: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The saved statistics: one row per position with its name, role, group, level, mean and scale."""
    info = layout.position_info
    pos = F.col("pos")
    return stats.select(
        pos,
        "name",
        F.get(_str_array_lit([i["role"] for i in info]), pos).alias("role"),
        F.get(_int_array_lit([i["grp"] for i in info]), pos).alias("grp"),
        F.get(_int_array_lit([i["level"] for i in info]), pos).alias("level"),
        "n", "mean", "std",
        scale_expr(pos, F.col("std"), layout).alias("scale"),
    )


@dataclass(frozen=True)
class Statistics:
    """Mean and scale per position, held as two lists of the layout's width.

    Their size is fixed by the layout (924 numbers each), so they travel to the
    executors inside the plan as literal arrays.
    """

    mean: list[float]
    scale: list[float]
    n_inputs: int

    @property
    def input_mean(self) -> list[float]:
        return self.mean[: self.n_inputs]

    @property
    def input_scale(self) -> list[float]:
        return self.scale[: self.n_inputs]

    @property
    def target_mean(self) -> list[float]:
        return self.mean[self.n_inputs:]

    @property
    def target_scale(self) -> list[float]:
        return self.scale[self.n_inputs:]

    @classmethod
    def from_table(cls, table: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> Statistics:
        rows = table.select("pos", "mean", "scale").collect()
        if len(rows) != layout.width:
            raise ValueError(f"statistics table has {len(rows)} rows, the layout {layout.width}")
        by_pos = sorted(rows, key=lambda r: r["pos"])
        mean = [float("nan") if r["mean"] is None else float(r["mean"]) for r in by_pos]
        scale = [float("nan") if r["scale"] is None else float(r["scale"]) for r in by_pos]
        return cls(mean, scale, layout.n_inputs)


def input_half(table: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Statistics rows of the inputs (``pos < 556``)."""
    return table.where(F.col("pos") < layout.n_inputs)


def target_half(table: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Statistics rows of the targets, renumbered from 0."""
    return (table.where(F.col("pos") >= layout.n_inputs)
            .withColumn("pos", F.col("pos") - layout.n_inputs))


def weight_targets(df: DataFrame, weights: list[float], col: str = "y") -> DataFrame:
    """Multiply each target by its weight (IEEE: null as NaN, inf * 0 is NaN)."""
    return df.withColumn(col, multiply_array(F.col(col), weights))


def holdout_rows(df: DataFrame, n_holdout: int, ordinal: str = "ordinal") -> DataFrame:
    """Rows at or after position ``n_holdout`` in export order: the rows the statistics use."""
    return df.where(F.col(ordinal) >= F.lit(n_holdout))


def standardize(df: DataFrame, stats: Statistics) -> DataFrame:
    """``(v - mean) / scale`` for x and y, in IEEE arithmetic, no value replaced."""
    return (df.withColumn("x", standardize_array(F.col("x"), stats.input_mean, stats.input_scale))
            .withColumn("y", standardize_array(F.col("y"), stats.target_mean, stats.target_scale)))


def standardize_inputs(df: DataFrame, stats: Statistics, col: str = "x") -> DataFrame:
    return df.withColumn(col, standardize_array(F.col(col), stats.input_mean, stats.input_scale))


def sanitize_float32(df: DataFrame, cols: tuple[str, ...] = ("x", "y")) -> DataFrame:
    """Missing values become 0 and every value is narrowed to float32."""
    for c in cols:
        df = df.withColumn(c, sanitize_to_float(F.col(c)))
    return df


def destandardize(df: DataFrame, stats: Statistics, col: str = "p") -> DataFrame:
    """Map standardised target predictions back to physical units: ``v * scale + mean``."""
    return df.withColumn(col, destandardize_array(F.col(col), stats.target_mean, stats.target_scale))
