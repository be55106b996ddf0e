"""Cleaning and reading the per-epoch training log.

A run that stops logs its last epoch without validation loss, then resumes
from an earlier epoch and logs those epochs again.  Some rows are written
twice.  Every question here is a per-run (or per-run-and-epoch) aggregate of
structs, which Spark combines partially in every task: a run with very many
rows never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONFIGURED_EPOCHS = 50


def distinct_log(log: DataFrame) -> DataFrame:
    """Exact copies count once (rows equal in run, epoch and logged_at are copies)."""
    return log.dropDuplicates(["run", "epoch", "logged_at"])


def candidates(log: DataFrame) -> DataFrame:
    """Epochs with a usable validation loss (neither null nor NaN)."""
    return log.where(F.col("val_loss").isNotNull() & ~F.isnan("val_loss"))


def best_model(log: DataFrame) -> DataFrame:
    """``run, preset, epoch, val_loss, logged_at``: the lowest validation loss per run, earliest on a tie.

    Duplicates cannot change a minimum, so no de-duplication shuffle is needed.
    """
    best = F.min(F.struct("val_loss", "logged_at", "epoch", "preset")).alias("b")
    return (candidates(log).groupBy("run").agg(best)
            .select("run", "b.preset", "b.epoch", "b.val_loss", "b.logged_at"))


def epoch_loss_curve(log: DataFrame) -> DataFrame:
    """One row per run and epoch from its latest logging, with how many times it was logged."""
    latest = F.max(F.struct("logged_at", "preset", "loss", "val_loss", "learning_rate")).alias("l")
    return (distinct_log(log).groupBy("run", "epoch")
            .agg(latest, F.count(F.lit(1)).cast("int").alias("times"))
            .select("run", "epoch", "l.preset", "l.loss", "l.val_loss", "l.learning_rate", "l.logged_at", "times"))


def resume_state(log: DataFrame, epochs: int = CONFIGURED_EPOCHS) -> DataFrame:
    """Per run: epochs completed by its last logging and the schedule progress to resume from."""
    last = F.max(F.struct("logged_at", "epoch", F.col("val_loss").isNull().alias("open"), "preset")).alias("l")
    trained = F.when(F.col("l.open"), F.col("l.epoch") - 1).otherwise(F.col("l.epoch")).cast("int")
    return (log.groupBy("run").agg(last)
            .select("run", F.col("l.preset").alias("preset"), trained.alias("trained_epochs"))
            .withColumn("remaining", (F.lit(epochs) - F.col("trained_epochs")).cast("int"))
            .withColumn("progress", F.col("trained_epochs") / F.lit(float(epochs))))
