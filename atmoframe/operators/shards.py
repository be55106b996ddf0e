"""Chunks, shards and the training presets.

Table rows are cut into consecutive chunks of ``N`` rows in export order and
the rows of each chunk are dealt into ten shards in turn.  Shards are the unit
of the train/validation split; snapshot examples add shards numbered by year
and month.  All shard arithmetic is closed-form on the row's export position,
so it needs no window and no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmoframe.functions.permutation import quotient

SHARDS_PER_CHUNK = 10
BATCH_SIZE = 4096
VALIDATION_SHARDS = tuple(range(8))


def chunk_of(ordinal: Column, n: int) -> Column:
    """``i div N``: the chunk of the row at export position ``i``."""
    return quotient(ordinal, n).cast("int")


def table_shard(ordinal: Column, n: int) -> Column:
    """``10 * (i div N) + (i mod N) mod 10``: the shard of the row at export position ``i``."""
    return (F.lit(SHARDS_PER_CHUNK) * quotient(ordinal, n)
            + F.pmod(F.pmod(ordinal, F.lit(n)), F.lit(SHARDS_PER_CHUNK))).cast("int")


def table_shard_position(ordinal: Column, n: int) -> Column:
    """0-based rank of the row within its shard: rows of a shard are every tenth row of a chunk."""
    return quotient(F.pmod(ordinal, F.lit(n)), SHARDS_PER_CHUNK)


def snapshot_shard(year: Column, month: Column, day: Column, second: Column, cell: Column,
                   cells: int = 384) -> Column:
    """``100 * year + 2 * (month - 1) + (r mod 2) + 1`` with ``r`` the row's place in its month file."""
    r = ((day - 1) * 24 + quotient(second.cast("long"), 3600)) * cells + cell
    return (F.lit(100) * year + F.lit(2) * (month - 1) + F.pmod(r, F.lit(2)) + 1).cast("int")


# Training shards of each preset; validation is always shards 0..7.
PRESET_NAMES = ("kaggle", "additional", "12files")


def preset_training_shards(preset: str) -> list[int]:
    """Training shards of a named preset; other names (case matters) are an error."""
    if preset == "kaggle":
        return list(range(8, 100))
    if preset == "12files":
        return list(range(8, 20))
    if preset == "additional":
        shards = list(range(8, 28))
        shards += [100 * year + k for year in range(3, 9) for k in range(1, 25)]
        shards += [901, 902]
        return shards
    raise ValueError(f"unknown preset {preset!r}; expected one of {PRESET_NAMES}")


def split_label(shard: Column, preset: str) -> Column:
    """``train``, ``valid`` or ``unused`` for a shard under a preset."""
    train = preset_training_shards(preset)
    return (F.when(shard.isin(list(VALIDATION_SHARDS)), F.lit("valid"))
            .when(shard.isin(train), F.lit("train"))
            .otherwise(F.lit("unused")))


def shard_counts(examples: DataFrame) -> DataFrame:
    """``shard, rows``: examples per shard (partial aggregation; one row per shard)."""
    return examples.groupBy("shard").agg(F.count(F.lit(1)).alias("rows"))


def dataset_split(shard_rows: DataFrame, presets: tuple[str, ...] = PRESET_NAMES) -> DataFrame:
    """``preset, shard, split, rows``: every shard present labelled for every preset."""
    for p in presets:
        preset_training_shards(p)
    frames = [shard_rows.select(F.lit(p).alias("preset"), F.col("shard").cast("int").alias("shard"),
                                split_label(F.col("shard"), p).alias("split"), F.col("rows").cast("long"))
              for p in presets]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def exclude_validation(examples: DataFrame) -> DataFrame:
    """Drop the validation shards 0..7 (a filter the Parquet reader prunes by partition)."""
    return examples.where(~F.col("shard").isin(list(VALIDATION_SHARDS)))


def steps(rows: Column, batch_size: int = BATCH_SIZE) -> Column:
    return F.ceil(rows / F.lit(batch_size)).cast("long")


def steps_per_epoch(shard_rows: DataFrame, presets: tuple[str, ...] = PRESET_NAMES,
                    batch_size: int = BATCH_SIZE) -> DataFrame:
    """``preset, train_rows, valid_rows, steps, valid_steps`` from the example counts per shard."""
    labelled = dataset_split(shard_rows, presets)
    agg = (labelled.groupBy("preset")
           .agg(F.sum(F.when(F.col("split") == "train", F.col("rows")).otherwise(0)).cast("long").alias("train_rows"),
                F.sum(F.when(F.col("split") == "valid", F.col("rows")).otherwise(0)).cast("long").alias("valid_rows")))
    every = shard_rows.sparkSession.createDataFrame([(p,) for p in presets], "preset string")
    return every.join(agg, "preset", "left").na.fill(0).select("preset", "train_rows", "valid_rows",
                      steps(F.col("train_rows"), batch_size).alias("steps"),
                      steps(F.col("valid_rows"), batch_size).alias("valid_steps"))
