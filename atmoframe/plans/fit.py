"""Model fitting jobs: a ridge-regularised linear map and one training run.

The linear map stands in for the column network when training: it has
the same inputs, outputs and loss (mean squared error in standardised space)
and is fitted exactly from distributed sufficient statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.operators.least_squares import factors, solve_all, stack
from atmoframe.operators.scoring import fit_linear, linear_scores, model_of, mse_by
from atmoframe.operators.shards import PRESET_NAMES, VALIDATION_SHARDS, preset_training_shards
from atmoframe.workspace import join_path, new_folder

RUN_SCHEMA = T.StructType([
    T.StructField("preset", T.StringType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("valid_rows", T.LongType()),
    T.StructField("train_mse", T.DoubleType()),
    T.StructField("valid_mse", T.DoubleType()),
])


def fit_regressor(spark: SparkSession, examples: DataFrame, out_dir: str, layout: Layout = DEFAULT_LAYOUT,
                  lam: float | None = None, preset: str = "kaggle") -> DataFrame:
    """Fit on the preset's training shards, save the model table and return it."""
    train = examples.where(F.col("shard").isin(preset_training_shards(preset)))
    model = fit_linear(train, layout, lam)
    path = join_path(out_dir, "linear_model")
    model.to_table(spark).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def preset_rows(table: DataFrame, snapshots: DataFrame | None, preset: str) -> DataFrame:
    """``shard, x, y`` of the training examples a preset takes (snapshots only for ``additional``)."""
    train = preset_training_shards(preset)
    rows = table.where(F.col("shard").isin(train)).select("shard", "x", "y")
    if preset == "additional" and snapshots is not None:
        rows = rows.unionByName(snapshots.where(F.col("shard").isin(train)).select("shard", "x", "y"))
    return rows


def fit_and_validate(spark: SparkSession, table: DataFrame, snapshots: DataFrame | None, preset: str,
                     layout: Layout = DEFAULT_LAYOUT, lam: float | None = None) -> DataFrame:
    """``preset, train_rows, valid_rows, train_mse, valid_mse`` of one fitted run."""
    train = preset_rows(table, snapshots, preset)
    valid = table.where(F.col("shard").isin(list(VALIDATION_SHARDS))).select("shard", "x", "y")
    model = fit_linear(train, layout, lam)
    both = (train.withColumn("split", F.lit("train"))
            .unionByName(valid.withColumn("split", F.lit("valid"))))
    errors = {r["split"]: r for r in mse_by(linear_scores(both, model), "split", layout.n_targets).collect()}

    def get(split: str, field: str):
        r = errors.get(split)
        return None if r is None else r[field]

    row = (preset, get("train", "rows") or 0, get("valid", "rows") or 0, get("train", "mse"), get("valid", "mse"))
    return spark.createDataFrame([row], RUN_SCHEMA)


#: Powers of ten that a search multiplies with the number of training rows, to get its penalties.
POWERS = (-3, -2, -1, 0, 1)


def model_search(spark: SparkSession, table: DataFrame, snapshots: DataFrame, out_dir: str, presets: tuple[str, ...] = PRESET_NAMES,
                 powers: tuple[int, ...] = POWERS, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``preset, power, train_rows, valid_mse, best``: the linear model fitted on every preset with every penalty.

    The examples are read once.  Shards that the same presets take are reduced together to one triangular factor, so a
    preset's factor is a stack of a few, and each candidate is fitted and judged without looking at the rows again.  The best
    candidate, of the lowest error on the validation shards, is saved with the schema of the model table; of equal ones the
    greater penalty wins, then the preset named first.
    """
    takers = {p: set(preset_training_shards(p)) for p in presets}
    members = lambda source: sum(
        (F.when(F.col("shard").isin(sorted(shards)), 1 << i).otherwise(0)
         for i, (p, shards) in enumerate(takers.items()) if source == "table" or p == "additional"), F.lit(0))
    judged = F.when(F.col("shard").isin(list(VALIDATION_SHARDS)), -1)
    rows = table.select(judged.otherwise(members("table")).alias("part"), "x", "y").unionByName(
        snapshots.select(members("snapshot").alias("part"), "x", "y"))
    found = factors(rows.where("part <> 0"), layout.n_inputs, layout.n_targets, F.col("part"))
    valid, candidates, systems = found.get(-1), [], []
    for i, preset in enumerate(presets):
        parts = [f for part, f in found.items() if part > 0 and part >> i & 1]
        n = sum(f.rows for f in parts)
        for power in powers:
            candidates.append((preset, power, n, len(systems) if parts else None))
            if parts:
                systems.append((stack(parts), 10.0 ** power * n))
    folder = new_folder(spark, "candidates")
    solve_all(spark, systems, valid).write.parquet(folder)
    solved = spark.read.parquet(folder)
    errors = {r["system"]: r["error"] for r in solved.select("system", "error").collect()}
    errors = {k: None if v is None or v != v else v for k, v in errors.items()}
    order = [(errors[s], -power, presets.index(preset), s) for preset, power, _, s in candidates if errors.get(s) is not None]
    best = min(order)[-1] if order else None
    if best is not None:
        model = model_of(solved.where(F.col("system") == best).first()["lines"], layout)
        model.to_table(spark).write.mode("overwrite").parquet(join_path(out_dir, "linear_model"))
    return spark.createDataFrame([(preset, power, n, errors.get(s), s is not None and s == best) for preset, power, n, s in candidates],
                                 "preset string, power int, train_rows bigint, valid_mse double, best boolean")
