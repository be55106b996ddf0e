"""Show how filters overlap: what each one removes, and what it would have removed, in every order of application."""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmoframe.llm.joins import join_by_key
from atmoframe.workspace import new_folder

#: Columns of the tables of failing rows, one folder for each filter.
FAILURES = "row bigint, part string, good boolean, toxic boolean, filter string"


def failing_rows(docs: DataFrame, labels: DataFrame, conditions: dict[str, str], repeats: str | None = None,
                 part: str = "lang") -> tuple[DataFrame, DataFrame]:
    """The rows that fail each filter, stored as one table for each, and the number of rows in each part.

    ``conditions`` maps a filter's name to a SQL condition over ``text`` (null: empty) and ``words``, its runs of anything but
    ASCII white space.  A text fails where the condition is true.  The filter named by ``repeats`` fails a text that a row with
    a smaller doc_id has too.  Texts are compared by a 128-bit digest.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "filter-facts")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.array_remove(F.split("text", "[\\x20\\x09-\\x0D]+"), ""))
    failed = [F.when(F.expr(condition), F.lit(name)) for name, condition in conditions.items()]
    texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "part", F.unhex(F.md5("text")).alias("digest"),
                 F.array_compact(F.array(*failed)).alias("failed")).write.parquet(folder)
    facts = spark.read.parquet(folder)
    parts = facts.groupBy("part").agg(F.count("*").alias("total"))
    if repeats is not None:
        folder = new_folder(spark, "repeated-texts")
        facts.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")).where(
            "copies > 1 AND first IS NOT NULL").write.parquet(folder)
        facts = join_by_key(facts, spark.read.parquet(folder), "digest", "copies").withColumn(
            "failed", F.when(F.col("doc_id") > F.col("first"), F.array_append("failed", repeats)).otherwise(F.col("failed")))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    folder = new_folder(spark, "failing-rows")
    (facts.where(F.size("failed") > 0).join(known, "doc_id", "left")
          .select("row", "part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
                  F.explode("failed").alias("filter"))
          .write.partitionBy("filter").parquet(folder))
    return spark.read.schema(FAILURES).parquet(folder), parts


def removals(failing: DataFrame, names: list[str]) -> DataFrame:
    """What each filter removes after each set of others: part, filter, before, removed, good_lost and toxic_lost.

    ``before`` has a bit for each filter of ``names`` applied earlier.  For each filter in turn, every failing row goes on once
    without that filter before its own, and once with it; an anti-join with the ids that fail it then takes the second away.
    All joins are on the row's id, so each table is shuffled by it once.
    """
    left = failing.withColumn("before", F.lit(0))
    for i, name in enumerate(names):
        ids = failing.where(F.col("filter") == name).select(F.col("row").alias("failing"))
        ways = F.when(F.col("filter") == name, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1 << i)))
        left = left.withColumn("way", F.explode(ways)).join(
            ids, (F.col("row") == F.col("failing")) & (F.col("way") > 0), "left_anti").withColumn(
            "before", F.col("before") + F.col("way")).drop("way")
    return left.groupBy("part", "filter", "before").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))


def audit_filters(docs: DataFrame, labels: DataFrame, conditions: dict[str, str], repeats: str | None = None,
                  part: str = "lang") -> DataFrame:
    """Every order of the filters of :func:`failing_rows`, step by step, for each part of the documents.

    Returns part, filter_order, step (from 1), filter, kept (rows left after the step), removed, redundant (rows that fail the
    filter but were gone before), unique_fails (rows that fail only this filter), good_lost and toxic_lost (labelled rows among
    those removed) and shapley (the filter's removed rows, summed over all orders).  Steps that remove nothing have their row
    too.  The orders are all permutations, so five filters have 120 and each further one multiplies their number.

    A null or empty text has no words; rows without a part are in part ''.  Repeated rows each count; one without a doc_id
    repeats no other and has no labels.  An empty table has no parts, and so an empty result.
    """
    names = [*conditions, *([repeats] if repeats is not None else [])]
    failing, parts = failing_rows(docs, labels, conditions, repeats, part)
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [{"filter_order": "".join(order), "step": k + 1, "filter": name, "before": sum(bit[x] for x in order[:k])}
             for order in permutations(names) for k, name in enumerate(order)]
    folder = new_folder(docs.sparkSession, "removals")
    removals(failing, names).write.parquet(folder)
    every = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,filter:string,before:int>>")
    counts = parts.select("part", "total", F.inline(every)).join(
        docs.sparkSession.read.parquet(folder), ["part", "filter", "before"], "left").na.fill(0)
    # Every set of other filters comes before a filter in some order: none where it removes most, all where it removes least.
    same, so_far = Window.partitionBy("part", "filter"), Window.partitionBy("part", "filter_order").orderBy("step")
    return counts.select(
        "part", "filter_order", "step", "filter", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.max("removed").over(same) - F.col("removed")).alias("redundant"), F.min("removed").over(same).alias("unique_fails"),
        "good_lost", "toxic_lost", F.sum("removed").over(same).alias("shapley"))
