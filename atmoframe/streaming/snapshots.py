"""Continuous snapshot ingest: keep the example table current as downloads land.

Downloads land as Parquet files of ``snapshot_vars`` rows.  Each micro-batch:

1. appends its rows to a raw store partitioned by ``year, month`` and batch
   (rewriting only its own batch folder, so a replayed batch is idempotent);
2. takes the snapshot times it touched and re-derives exactly those snapshots
   from every raw row stored for them (latest download per file, complete
   pairs only, the batch statistics and weights) — a month partition is the
   most that is read;
3. replaces those snapshots in the example table, which is partitioned by
   snapshot time and overwritten partition by partition.  Every touched
   snapshot also gets a status row (``cell`` null): ``paired``, or why it is
   quarantined, so an output file that arrives late is paired when it lands
   and a later download replaces the rows of the earlier one.

Statistics and weights are computed once, as a batch, before the stream runs.

:func:`run_prediction_stream` keeps a table of predictions in the same way.  It
needs input files only, so they stand before the output files arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmoframe.layout import DEFAULT_LAYOUT, Layout
from atmoframe.operators.scaling import Statistics, standardize_inputs
from atmoframe.operators.scoring import LinearModel, linear_scores
from atmoframe.operators.snapshots import TIME_KEYS, files, input_file_cells, latest_downloads, pair_problems, usable_files
from atmoframe.plans.ingest import snapshot_examples
from atmoframe.plans.predict import corrected_scores
from atmoframe.streaming.versions import FILES_PER_BATCH
from atmoframe.workspace import join_path

SNAPSHOT_VARS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()), T.StructField("second", T.IntegerType()),
    T.StructField("var_name", T.StringType()), T.StructField("units", T.StringType()),
    T.StructField("dims", T.ArrayType(T.IntegerType())), T.StructField("field_values", T.ArrayType(T.FloatType())),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("history", T.StringType()),
])

EXAMPLE_COLUMNS = ["year", "month", "day", "second", "cell", "shard", "x", "y"]


def _snapshot_status(sv: DataFrame, layout: Layout) -> DataFrame:
    """``year, month, day, second, status``: ``paired`` or the first reason a snapshot is quarantined."""
    file_rows = files(latest_downloads(sv))
    times = sv.select(*TIME_KEYS).distinct()
    problems = (pair_problems(file_rows, layout)
                .groupBy(*TIME_KEYS)
                .agg(F.min(F.concat_ws(":", "problem", "var_name")).alias("status")))
    return (times.join(problems, TIME_KEYS, "left")
            .select(*TIME_KEYS, F.coalesce("status", F.lit("paired")).alias("status")))


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, raw_dir: str, table_dir: str,
                  derive: Callable[[DataFrame], DataFrame]) -> None:
    """Store one micro-batch of downloads and replace the rows that ``derive`` makes of the snapshots it touched."""
    (batch.withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "batch").parquet(raw_dir))
    touched = batch.select(*TIME_KEYS).distinct().cache()
    months = [(r["year"], r["month"]) for r in touched.select("year", "month").distinct().collect()]
    if not months:
        touched.unpersist()
        return
    month_filter = F.lit(False)
    for y, m in months:
        month_filter = month_filter | ((F.col("year") == y) & (F.col("month") == m))
    raw_schema = T.StructType(SNAPSHOT_VARS_SCHEMA.fields + [T.StructField("batch", T.IntegerType())])
    raw = (spark.read.schema(raw_schema).parquet(raw_dir)
           .where(month_filter & (F.col("batch") <= batch_id))
           .join(touched, TIME_KEYS, "left_semi")
           .drop("batch"))
    (derive(raw).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*TIME_KEYS).parquet(table_dir))
    touched.unpersist()


def example_rows(raw: DataFrame, stats: Statistics, weights: list[float], layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """The examples of some snapshots, and a status row for each of them."""
    examples = snapshot_examples(raw, stats, weights, layout).select(
        *EXAMPLE_COLUMNS, F.lit("example").alias("status"))
    status = _snapshot_status(raw, layout).select(
        *TIME_KEYS, F.lit(None).cast("int").alias("cell"), F.lit(None).cast("int").alias("shard"),
        F.lit(None).cast("array<float>").alias("x"), F.lit(None).cast("array<float>").alias("y"), "status")
    return examples.unionByName(status)


def prediction_rows(raw: DataFrame, stats: Statistics, model: LinearModel, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Corrected predictions for the cells of whole input files, and a status row for each file."""
    inputs = files(latest_downloads(raw.where(F.col("kind") == "mli")))
    cells = input_file_cells(inputs, layout).withColumn("raw", F.col("x"))
    scored = corrected_scores(linear_scores(standardize_inputs(cells, stats), model), stats, layout)
    whole = usable_files(inputs, layout).select(*TIME_KEYS, F.lit("predicted").alias("found"))
    status = inputs.select(*TIME_KEYS).join(whole, TIME_KEYS, "left").select(
        *TIME_KEYS, F.lit(None).cast("int").alias("cell"), F.lit(None).cast("array<double>").alias("p"),
        F.coalesce("found", F.lit("incomplete_input")).alias("status"))
    return scored.select(*TIME_KEYS, "cell", F.col("value").alias("p"), F.lit("prediction").alias("status")).unionByName(status)


def _run(spark: SparkSession, landing: str, work_dir: str, table: str, checkpoint: str,
         derive: Callable[[DataFrame], DataFrame], files_per_batch: int) -> str:
    raw_dir, table_dir = join_path(work_dir, "raw"), join_path(work_dir, table)
    stream = (spark.readStream.schema(SNAPSHOT_VARS_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: refresh_batch(spark, df, bid, raw_dir, table_dir, derive))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table_dir


def run_snapshot_stream(spark: SparkSession, landing: str, work_dir: str, checkpoint: str,
                        stats: Statistics, weights: list[float], layout: Layout = DEFAULT_LAYOUT,
                        files_per_batch: int = FILES_PER_BATCH) -> str:
    """Process everything landed so far; returns the example table folder."""
    return _run(spark, landing, work_dir, "examples", checkpoint, lambda raw: example_rows(raw, stats, weights, layout), files_per_batch)


def run_prediction_stream(spark: SparkSession, landing: str, work_dir: str, checkpoint: str, stats: Statistics,
                          model: LinearModel, layout: Layout = DEFAULT_LAYOUT, files_per_batch: int = FILES_PER_BATCH) -> str:
    """Score the input files among everything landed so far; returns the prediction table folder."""
    return _run(spark, landing, work_dir, "predictions", checkpoint, lambda raw: prediction_rows(raw, stats, model, layout), files_per_batch)


PREDICTIONS = "cell int, p array<double>, status string, year int, month int, day int, second int"


def current_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """``year, month, day, second, cell, p`` of every input file whose latest download is whole."""
    return spark.read.schema(PREDICTIONS).parquet(table_dir).where(F.col("cell").isNotNull()).select(*TIME_KEYS, "cell", "p")


def current_examples(spark: SparkSession, table_dir: str) -> DataFrame:
    """The example rows of the table (status rows left out)."""
    return spark.read.parquet(table_dir).where(F.col("cell").isNotNull()).select(*EXAMPLE_COLUMNS)


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    """Snapshots of either table that are still unpaired, incomplete or malformed, with the reason."""
    return (spark.read.parquet(table_dir).where(F.col("cell").isNull() & ~F.col("status").isin("paired", "predicted"))
            .select(*TIME_KEYS, "status"))
