"""Preparation job: raw training export to statistics and sharded float32 examples.

Plan, and where the data moves:

1. Export positions come from a scan of ``row_no`` alone: a small table of the
   numbers that occur, sent to all tasks.  The wide rows are never shuffled.
2. Scan ``column_train`` by column name and pack the measures into ``x`` and
   ``y`` (Parquet prunes to the layout columns).  Targets are multiplied by the
   template weights in the same projection.
3. Statistics over positions ``>= N``: every task gathers the moments of its
   rows a batch at a time, and 924 rows a task reach the shuffle.  The moments
   are saved, so that later rows can be added to them, and with them the column
   statistics (with min and max) and the statistics table (with the scale rule).
4. Standardise, clean and narrow in one projection with the statistics as
   literal arrays, number the shards in closed form and write the examples
   partitioned by shard.  An export lies in the order of its positions, so a
   task writes into the shards of the few chunks that its part spans.

A rerun overwrites both outputs, so a stopped run leaves nothing behind that
a later run would add to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.operators.moments import gather_moments
from atmoframe.operators.ordinal import with_position
from atmoframe.operators.scaling import (
    DEFAULT_HOLDOUT,
    Statistics,
    column_stats,
    holdout_rows,
    sanitize_float32,
    standardize,
    stats_table,
    weight_targets,
)
from atmoframe.operators.shards import table_shard, table_shard_position
from atmoframe.operators.validation import require_layout
from atmoframe.sources.tables import pack_measures, read_table, table_path, target_weights
from atmoframe.workspace import join_path, list_folder, new_folder


#: Columns of the stored examples, named so that a run without any reads back as well.
EXAMPLES = "row_no bigint, position bigint, x array<float>, y array<float>, shard int"


@dataclass(frozen=True)
class PreparedTable:
    """Where a preparation run put its two tables."""

    stats_path: str
    examples_path: str
    column_stats_path: str
    moments_path: str

    def moments(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.moments_path)

    def stats(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.stats_path)

    def column_stats(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.column_stats_path)

    def examples(self, spark: SparkSession, with_position: bool = False) -> DataFrame:
        cols = ["row_no", "shard"] + (["position"] if with_position else []) + ["x", "y"]
        return spark.read.schema(EXAMPLES).parquet(self.examples_path).select(*cols)


def weighted_measures(train: DataFrame, template: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """``row_no, x, y`` with the targets multiplied by their template weights."""
    packed = pack_measures(train, layout).drop("sample_id")
    return weight_targets(packed, target_weights(template, layout))


def prepare_table(spark: SparkSession, train: DataFrame, template: DataFrame, out_dir: str,
                  n_holdout: int = DEFAULT_HOLDOUT, layout: Layout = DEFAULT_LAYOUT,
                  chunk_limit: int | None = None) -> PreparedTable:
    """Run the preparation job and return where its outputs are."""
    require_layout({"column_train": train}, layout)
    out = PreparedTable(join_path(out_dir, "stats"), join_path(out_dir, "examples"),
                        join_path(out_dir, "column_stats"), join_path(out_dir, "moments"))
    ordered = with_position(weighted_measures(train, template, layout), "row_no")

    gather_moments(holdout_rows(ordered, n_holdout), F.lit("export")).write.mode("overwrite").parquet(out.moments_path)
    column_stats(out.moments(spark), layout).write.mode("overwrite").parquet(out.column_stats_path)
    stats_table(spark.read.parquet(out.column_stats_path), layout).write.mode("overwrite").parquet(out.stats_path)
    stats = Statistics.from_table(spark.read.parquet(out.stats_path), layout)

    examples = sanitize_float32(standardize(ordered, stats))
    if chunk_limit is not None:
        examples = examples.where(F.col("ordinal") < F.lit(chunk_limit * n_holdout))
    ordinal = F.col("ordinal")
    (examples.select("row_no", table_shard(ordinal, n_holdout).alias("shard"),
                     table_shard_position(ordinal, n_holdout).alias("position"), "x", "y")
     .write.mode("overwrite").partitionBy("shard").parquet(out.examples_path))
    return out


# Runs already done in this Spark application, keyed by input folder, hold-out
# and the size and time of the input files, so that jobs reading the prepared
# tables reuse them instead of preparing again.
_PREPARED: dict[tuple, PreparedTable] = {}


def _fingerprint(spark: SparkSession, folder: str, names: tuple[str, ...]) -> tuple:
    """Changes whenever a file of the named tables does."""
    paths = [table_path(folder, name) for name in names]
    return tuple((path, tuple(sorted(list_folder(spark, path).items()))) for path in paths)


def prepared(spark: SparkSession, folder: str, n_holdout: int = DEFAULT_HOLDOUT,
             layout: Layout = DEFAULT_LAYOUT) -> PreparedTable:
    """The preparation outputs for the tables of ``folder``, made once per application."""
    key = (spark.sparkContext.applicationId, _fingerprint(spark, folder, ("column_train", "target_template")),
           n_holdout, layout)
    if key not in _PREPARED:
        train = read_table(spark, folder, "column_train")
        template = read_table(spark, folder, "target_template")
        _PREPARED[key] = prepare_table(spark, train, template, new_folder(spark, "prepared"), n_holdout, layout)
    return _PREPARED[key]
