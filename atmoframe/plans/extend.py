"""Add archived snapshots to the saved statistics of the training export.

The state is a table of moments for each snapshot, named by its time and by when its two files were downloaded.  A run looks
only at snapshots whose name is not in the state yet; those downloaded again replace what the state held for their time.  The
export itself is never read again: its own moments were saved when it was prepared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.operators.moments import MOMENTS, gather_moments
from atmoframe.operators.scaling import column_stats, stats_table, weight_targets
from atmoframe.operators.snapshots import TIME_KEYS, file_pairs, files, latest_downloads, pair_cells
from atmoframe.workspace import join_path


def extend_statistics(spark: SparkSession, export: DataFrame, sv: DataFrame, weights: list[float], out_dir: str,
                      state_path: str | None = None, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The statistics table over the rows behind the moments ``export`` and all cells of the complete snapshots of ``sv``.

    ``state_path`` names the state that an earlier run left in its ``out_dir``, where this run writes its own as ``state``,
    beside the table ``stats``.
    """
    time = F.concat_ws("-", *TIME_KEYS)
    fetched = lambda kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.unix_micros("fetched_at"))), F.lit(0))
    versions = sv.groupBy(*TIME_KEYS).agg(F.concat_ws("/", time, fetched("mli"), fetched("mlo")).alias("version"))
    stored = (spark.read.schema(MOMENTS + ", time string").parquet(state_path) if state_path
              else spark.createDataFrame([], MOMENTS + ", time string"))
    new = versions.join(stored.select(F.col("source").alias("version")).distinct(), "version", "left_anti")
    pairs = file_pairs(files(latest_downloads(sv.join(new, TIME_KEYS, "left_semi"))), layout)
    found = gather_moments(weight_targets(pair_cells(pairs, layout), weights), time)
    named = new.select(time.alias("time"), "version")
    added = found.withColumnRenamed("source", "time").join(named, "time").withColumnRenamed("version", "source")
    kept = stored.join(named.select("time"), "time", "left_anti")
    state = join_path(out_dir, "state")
    kept.unionByName(added).write.parquet(state)
    both = export.select("pos", "n", "mean", "m2", "min", "max").unionByName(
        spark.read.parquet(state).select("pos", "n", "mean", "m2", "min", "max"))
    path = join_path(out_dir, "stats")
    stats_table(column_stats(both, layout), layout).write.parquet(path)
    return spark.read.parquet(path)
