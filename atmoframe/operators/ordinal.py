"""Dense row positions without a single-partition window.

``row_number()`` over an unpartitioned window would pull every row into one
task.  Instead the rows are range-partitioned on the ordering key and sorted
within each partition; a row's position is then the number of rows in earlier
partitions plus its place in its own partition.  The per-partition counts form
a table with one row per partition, whose size is bounded by the partition
count and not by the data, so it is broadcast.

The range-partitioned rows are written once to the shared checkpoint folder:
the counts and the positions are read from that table, which cuts the lineage
and makes a lost executor cost a re-read instead of a re-shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmoframe.workspace import new_folder

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def with_ordinal(df: DataFrame, order: Sequence[str | Column], name: str = "ordinal",
                 purpose: str = "ordered") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the order of ``order``.

    ``order`` must be a total order (a unique key, or a key with a unique
    tie-breaker last); the result then does not depend on partitioning.
    """
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    path = new_folder(spark, purpose)
    tagged.write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)

    part = F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_part")
    counts = staged.select(part).groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    return (staged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + (F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))))
            .drop("_part", "_offset", "_mid"))


#: Key numbers that share one row of the table of :func:`with_position`, and the bytes of that table that tasks may get.
_BLOCK_BITS, _TABLE_BYTES = 15, 64 << 20


def with_position(df: DataFrame, key: str, name: str = "ordinal") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending order of the whole-number column ``key``.

    Only the keys are read for it, and the rows stay where they are.  A small table says for each 32,768 key numbers
    how many rows come before them and, where some are missing in between, which ones there are as a bitmap.  A row's position
    is what comes before, plus the keys below its own in the bitmap.

    Keys so sparse that the table would be large, and keys that repeat or are null, are sorted by :func:`with_ordinal` instead.
    """
    spark, number = df.sparkSession, F.col(key).cast("long")
    path = new_folder(spark, "positions")
    (df.select(F.shiftright(number, _BLOCK_BITS).alias("_block"), number.bitwiseAND((1 << _BLOCK_BITS) - 1).alias("_bit"))
       .groupBy("_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_bit").alias("_low"), F.max("_bit").alias("_high"),
                              F.bitmap_construct_agg("_bit").alias("_bits"))
       .select("_block", "_n", "_low", (F.bitmap_count("_bits") == F.col("_n")).alias("_unique"),
               F.when(F.col("_high") - F.col("_low") + 1 > F.col("_n"), F.col("_bits")).alias("_bits"))
       .write.parquet(path))
    blocks = spark.read.parquet(path)
    size, unique = blocks.agg(F.sum(F.lit(32) + F.coalesce(F.octet_length("_bits"), F.lit(0))),
                              F.min(F.coalesce("_unique", F.lit(False)) & F.col("_block").isNotNull())).first()
    if (size or 0) > _TABLE_BYTES or unique is False:
        return with_ordinal(df, [key], name)
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    table = blocks.select("_block", "_low", "_bits", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    below = F.expr("""bitmap_count(substring(_bits, 1, CAST(_bit DIV 8 AS INT)))
        + bit_count(CAST(conv(hex(substring(_bits, CAST(_bit DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)
                    & (shiftleft(1, CAST(_bit % 8 AS INT)) - 1))""")
    place = F.when(F.col("_bits").isNull(), F.col("_bit") - F.col("_low")).otherwise(below)
    return (df.withColumns({"_block": F.shiftright(number, _BLOCK_BITS), "_bit": number.bitwiseAND((1 << _BLOCK_BITS) - 1)})
              .join(F.broadcast(table), "_block").withColumn(name, F.col("_before") + place)
              .drop("_block", "_bit", "_low", "_bits", "_before"))


def offsets_by_group(df: DataFrame, group: str) -> DataFrame:
    """``group, rows, offset``: row counts per group and the rows of all smaller groups.

    Use only where the number of groups is bounded (shards, batches of a
    preset), since the cumulative sum runs over the group table in one task.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("offset", F.coalesce(F.sum("rows").over(before), F.lit(0)))
