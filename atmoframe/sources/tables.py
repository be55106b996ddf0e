"""Readers for the wide exports and the target template.

The exports are very wide (927 columns).  Right after the scan the measures
are packed into two arrays, ``x`` (inputs) and ``y`` (targets), found by
column name so that the stored column order never matters.  Packing straight
away keeps plans narrow: later operators work on two array columns instead of
hundreds of scalar columns, and Parquet column pruning still applies to the
scan because only named columns are selected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoframe.functions.arrays import pack
from atmoframe.layout import DEFAULT_LAYOUT, Layout

TABLE_NAMES = ("column_train", "column_score", "target_template", "snapshot_vars", "linear_model", "epoch_log")


def table_path(folder: str, name: str) -> str:
    if "://" in folder:
        return folder.rstrip("/") + f"/{name}.parquet"
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, names: list[str], table: str) -> None:
    """Fail early, with the missing names, when a layout column is absent."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{table}: {len(missing)} layout column(s) missing, e.g. {missing[:5]}")


def pack_inputs(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, sample_id, x``: the inputs of a wide export in layout order, null as NaN."""
    require_columns(df, layout.input_names, "inputs")
    return df.select("row_no", "sample_id", pack(layout.input_names).alias("x"))


def pack_measures(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, sample_id, x, y``: inputs and targets of the training export, null as NaN."""
    require_columns(df, layout.names, "measures")
    return df.select("row_no", "sample_id",
                     pack(layout.input_names).alias("x"),
                     pack(layout.target_names).alias("y"))


def weight_row(template: DataFrame) -> DataFrame:
    """The template row with the smallest ``row_no``: its values are the target weights.

    ``orderBy().limit(1)`` runs as a per-partition top-1 followed by a merge of
    one row per partition, so no task sees the whole template.
    """
    return template.orderBy(F.col("row_no").asc()).limit(1)


def weight_vector(template: DataFrame) -> DataFrame:
    """``pos, name, weight``: one row per target column of the template, in stored order."""
    targets = [c for c in template.columns if c not in ("row_no", "sample_id")]
    entries = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("double").alias("weight"))
                        for c in targets])
    return (weight_row(template)
            .select(F.posexplode(entries).alias("pos", "e"))
            .select(F.col("pos").cast("int").alias("pos"), "e.name", "e.weight"))


def target_weights(template: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> list[float]:
    """The weight of every layout target, matched by column name.

    The result has one number per target of the layout (368 by default); its
    size is fixed by the layout, not by the data.
    """
    require_columns(template, layout.target_names, "target_template")
    row = weight_row(template).select(*[F.col(f"`{c}`").cast("double") for c in layout.target_names]).first()
    if row is None:
        raise ValueError("target_template is empty: no weight row")
    return [float("nan") if v is None else float(v) for v in row]
