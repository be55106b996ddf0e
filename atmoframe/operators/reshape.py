"""Reshaping the measure vector: column groups, level sequences and long form.

All reshapes are higher-order array functions inside one projection; only
``stitch_groups`` shuffles, because its input arrives as separate group rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmoframe.functions.arrays import int_array_lit, string_array_lit
from atmoframe.layout import DEFAULT_LAYOUT, Layout


def group_arrays(v: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """The column groups of a measure vector as an array of arrays, in group order."""
    return F.array(*[F.slice(v, start + 1, end - start) for start, end in layout.groups])


def column_groups(df: DataFrame, v: str = "v", layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, grp, group_values``: one row per row and column group."""
    return (df.select("row_no", F.posexplode(group_arrays(F.col(v), layout)).alias("grp", "group_values"))
            .withColumn("grp", F.col("grp").cast("int")))


def stitch_groups(groups: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, v``: group rows reassembled in group order; a missing or repeated group fails the job.

    Each ``row_no`` collects exactly one small struct per group (17), so no
    group of the shuffle grows with the data.
    """
    n_groups = len(layout.groups)
    gathered = groups.groupBy("row_no").agg(
        F.array_sort(F.collect_list(F.struct("grp", "group_values"))).alias("_g"))
    grps = F.transform("_g", lambda e: e["grp"])
    ok = (F.size("_g") == n_groups) & (grps == F.sequence(F.lit(0), F.lit(n_groups - 1)))
    v = F.flatten(F.transform("_g", lambda e: e["group_values"]))
    return gathered.select(
        "row_no",
        F.when(ok, v).otherwise(F.raise_error(F.concat(F.lit("row_no "), F.col("row_no").cast("string"),
                                                       F.lit(" does not hold each column group once")))
                                ).alias("v"))


def split_xy(df: DataFrame, v: str = "v", layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, x, y``: a whole measure vector cut into inputs and targets; another length fails."""
    checked = F.when(F.size(v) == layout.width, F.col(v)).otherwise(
        F.raise_error(F.concat(F.lit("measure vector of length "), F.size(v).cast("string"),
                               F.lit(f", expected {layout.width}"))))
    return (df.select("row_no", checked.alias("_v"))
            .select("row_no", F.slice("_v", 1, layout.n_inputs).alias("x"),
                    F.slice("_v", layout.n_inputs + 1, layout.n_targets).alias("y")))


def level_sequence(x: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Inputs as ``levels`` rows of channels: every profile at the level, then all scalars."""
    starts = []
    for var in layout.level_sequence_channels:
        starts.append(layout.input_position(var, 0))
    scalar_start = layout.n_inputs - len(layout.input_profiles_tail) * layout.levels - len(layout.input_scalars)
    scalars = F.slice(x, scalar_start + 1, len(layout.input_scalars))
    return F.transform(F.sequence(F.lit(0), F.lit(layout.levels - 1)),
                       lambda lvl: F.concat(F.array(*[F.get(x, lvl + s) for s in starts]), scalars))


def fold_outputs(a: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Fold ``levels`` x (profiles + scalars) channels into the target vector.

    Channels of the profile targets are laid out variable by variable, levels
    ascending; the scalar channels are averaged over the levels.
    """
    n_prof, n_scal, levels = len(layout.target_profiles), len(layout.target_scalars), layout.levels
    profiles = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(n_prof - 1)),
                                     lambda c: F.transform(a, lambda lv: F.get(lv, c))))
    means = F.transform(F.sequence(F.lit(0), F.lit(n_scal - 1)),
                        lambda k: F.aggregate(a, F.lit(0.0), lambda acc, lv: acc + F.get(lv, k + n_prof)) / levels)
    return F.concat(profiles, means)


def unpack_levels(df: DataFrame, y: str = "y", layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, name, variable, level, value``: one row per row and target position."""
    info = layout.position_info[layout.n_inputs:]
    names = string_array_lit([i["name"] for i in info])
    variables = string_array_lit([i["variable"] for i in info])
    levels = int_array_lit([i["level"] for i in info])
    return (df.select("row_no", F.posexplode(y).alias("_pos", "value"))
            .select("row_no", F.get(names, F.col("_pos")).alias("name"),
                    F.get(variables, F.col("_pos")).alias("variable"),
                    F.get(levels, F.col("_pos")).alias("level"), "value"))


def long_targets(df: DataFrame, arr: str, targets: list[str], keys: list[str], value: str = "value") -> DataFrame:
    """One row per row and target of an array column, with the target's name."""
    names = string_array_lit(targets)
    return (df.select(*keys, F.posexplode(arr).alias("_pos", value))
            .select(*keys, F.get(names, F.col("_pos")).alias("target"), value))
