"""The submission CSV: sample id and the 368 targets, in template row and column order.

Values are written with Spark's shortest round-trip spelling of a double, so
reading them back gives the same numbers; NaN is ``NaN`` and infinities are
``Infinity`` and ``-Infinity``.  The file is written in parallel, one part per
range of ``row_no``; part names sort in row order.

Reading back numbers every data line across the parts: a split of a file is
read in order by one task, so the line of a row is the number of rows in the
earlier splits (ordered by file name and offset) plus its place in its split.
The per-split counts have one row per split and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmoframe.sources.csv_export import CSV_OPTIONS
from atmoframe.workspace import join_path



def csv_path(out_dir: str) -> str:
    return join_path(out_dir, "submission_csv")


def materialise(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write ``row_no, sample_id, value`` once and read it back, so the CSV and the result share rows."""
    path = join_path(out_dir, "predictions")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_csv(wide: DataFrame, value_targets: list[str], template_targets: list[str], out_dir: str) -> str:
    """Write ``sample_id`` and one column per template target, rows by ascending ``row_no``."""
    index = {t: k for k, t in enumerate(value_targets)}
    missing = [t for t in template_targets if t not in index]
    if missing:
        raise ValueError(f"no prediction for template targets {missing[:5]}")
    cols = [F.get("value", index[t]).alias(t) for t in template_targets]
    path = csv_path(out_dir)
    (wide.orderBy("row_no").select("sample_id", *cols)
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path, header=True))
    return path


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """``line, sample_id, target, value``: the CSV read back, line numbers 1-based in file order."""
    header = spark.read.options(**CSV_OPTIONS).csv(path, header=True).columns
    schema = T.StructType([T.StructField("sample_id", T.StringType())]
                          + [T.StructField(c, T.DoubleType()) for c in header[1:]])
    raw = (spark.read.options(**CSV_OPTIONS).schema(schema).option("enforceSchema", "false")
           .csv(path, header=True)
           .select("*", F.col("_metadata.file_name").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mid")))
    splits = raw.groupBy("_file", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(F.broadcast(splits), ["_file", "_block"]).withColumn(
        "line", F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
    values = F.array(*[F.struct(F.lit(c).alias("target"), F.col(f"`{c}`").alias("value")) for c in header[1:]])
    return (numbered.select("line", "sample_id", F.explode(values).alias("e"))
            .select("line", "sample_id", "e.target", "e.value"))
