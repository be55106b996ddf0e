"""Examples stored as Parquet pieces addressed by column group and row chunk.

A piece holds one column group (a profile, or a block of scalars) of the rows
of one chunk.  Pieces are Parquet partitions ``grp=/chunk=``, so reading a
set of pieces is a partition-pruned scan that opens only those folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.operators.reshape import group_arrays
from atmoframe.operators.shards import SHARDS_PER_CHUNK


def write_pieces(examples: DataFrame, out_dir: str, layout: Layout = DEFAULT_LAYOUT,
                 chunk_limit: int | None = None) -> None:
    """Write ``row_no, group_values`` partitioned by ``grp`` and ``chunk``.

    The chunk of a table example is its shard divided by ten, so no row
    position is recomputed here.
    """
    chunk = ((F.col("shard") - F.pmod(F.col("shard"), F.lit(SHARDS_PER_CHUNK))) / SHARDS_PER_CHUNK).cast("int")
    rows = examples.select("row_no", chunk.alias("chunk"),
                           F.posexplode(group_arrays(F.concat("x", "y"), layout)).alias("grp", "group_values"))
    if chunk_limit is not None:
        rows = rows.where(F.col("chunk") < chunk_limit)
    (rows.withColumn("grp", F.col("grp").cast("int"))
     .repartition("grp", "chunk")
     .write.mode("overwrite").partitionBy("grp", "chunk").parquet(out_dir))


def read_pieces(spark: SparkSession, out_dir: str, groups: Iterable[int] | None = None,
                chunks: Iterable[int] | None = None) -> DataFrame:
    """``grp, chunk, row_no, group_values`` of the chosen pieces (all when not given)."""
    df = spark.read.parquet(out_dir)
    if groups is not None:
        df = df.where(F.col("grp").isin(list(groups)))
    if chunks is not None:
        df = df.where(F.col("chunk").isin(list(chunks)))
    return df.select(F.col("grp").cast("int"), F.col("chunk").cast("int"), "row_no", "group_values")
