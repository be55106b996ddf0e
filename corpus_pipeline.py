"""From raw documents to training sequences: drop poor texts, near copies and benchmark leaks, hide secrets, pack.

``run(spark, folder)`` applies the stages to the folder's ``documents``; each works on all that the stage before kept.
The stages set the session's limit for Arrow batches to ``BATCH_BYTES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmoframe.llm import near, overlap, packing, ranking, secrets
from atmoframe.llm.jobs import table, vocabulary
from atmoframe.llm.joins import number_rows
from atmoframe.workspace import new_folder

#: Numbers of contaminated documents that may be sent to all tasks; more are joined by a shuffle.
SMALL = 1_000_000

#: Bytes of rows that Spark hands to Python at a time.  The stages work on 1 MB of text at a time anyway, and executors
#: hold on to the memory of larger batches.
BATCH_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Applies to all that the session runs from now on, for a stage's result is computed when it is written."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality ranking rejects."""
    use_small_batches(spark)
    model = ranking.learn(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.where(model.score(F.col("text")) >= ranking.CUT)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With one document of each group of near copies."""
    use_small_batches(spark)
    return near.keep_one(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold a passage of the benchmark, or a short answer together with its question."""
    use_small_batches(spark)
    out, rows = new_folder(spark, "leaks"), number_rows(docs)
    found = overlap.find_leaks(rows.select(F.col("row").alias("doc_id"), "doc.text"), table(spark, folder, "benchmark"))
    found.withColumnRenamed("doc_id", "row").write.parquet(out)
    leaks = spark.read.parquet(out)
    small = leaks.count() <= SMALL
    return rows.join(F.broadcast(leaks) if small else leaks, "row", "left_anti").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With a mark in place of each secret."""
    return secrets.redact(docs, secrets.train(secrets.starter_findings(spark)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As token sequences of power-of-two length, at most 1,024."""
    use_small_batches(spark)
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality ranking", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents; each stage's result is written to the shared folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        out = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
