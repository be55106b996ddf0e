"""Following the training log as a stream: the best validation epoch of every run so far.

The stream is a folder of Parquet files that training jobs append to.  The
running best per run is a streaming aggregate (``min`` of the struct
``(val_loss, logged_at, epoch, preset)``), kept by Spark in its state store,
so a run's row changes only on a strict improvement (or an equal loss logged
earlier).  Each micro-batch's changed runs are merged into a versioned table:
version ``k`` is written from version ``k - 1`` and the batch, so a batch
replayed after a restart rewrites the same version and nothing is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmoframe.operators.training_log import candidates
from atmoframe.streaming.versions import FILES_PER_BATCH, latest_version, version_path, write_version

EPOCH_LOG_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("preset", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

BEST_COLUMNS = ["run", "preset", "epoch", "val_loss", "logged_at"]


def running_best(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per run, the best candidate epoch seen so far."""
    best = F.min(F.struct("val_loss", "logged_at", "epoch", "preset")).alias("b")
    return (candidates(stream).groupBy("run").agg(best)
            .select("run", "b.preset", "b.epoch", "b.val_loss", "b.logged_at"))


def follow_best_epochs(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the stream over everything landed so far and return the current best-epoch table."""
    stream = (spark.readStream.schema(EPOCH_LOG_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))

    def merge(updates: DataFrame, batch_id: int) -> None:
        base = latest_version(spark, out_dir, below=batch_id)
        if base is None:
            merged = updates
        else:
            merged = base.join(updates.select("run"), "run", "left_anti").unionByName(updates)
        write_version(merged.select(*BEST_COLUMNS), out_dir, batch_id)

    query = (running_best(stream).writeStream.outputMode("update")
             .foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    current = latest_version(spark, out_dir)
    if current is None:
        return spark.createDataFrame([], T.StructType([f for f in EPOCH_LOG_SCHEMA.fields
                                                       if f.name in BEST_COLUMNS])).select(*BEST_COLUMNS)
    return current


__all__ = ["EPOCH_LOG_SCHEMA", "follow_best_epochs", "running_best", "version_path"]
