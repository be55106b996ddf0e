"""Order documents along a Hilbert curve through their metadata and cut the order into shards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmoframe.workspace import new_folder


def curve_index(cell: list[int], bits: int) -> int:
    """Position on the Hilbert curve of a cell with ``bits`` binary digits in each dimension."""
    at, n = list(cell), len(cell)
    high = 1 << (bits - 1)
    q = high
    while q > 1:  # undo the turns and reflections of the larger cubes, from the largest down
        for i in range(n):
            if at[i] & q:
                at[0] ^= q - 1
            else:
                swap = (at[0] ^ at[i]) & (q - 1)
                at[0] ^= swap
                at[i] ^= swap
        q >>= 1
    for i in range(1, n):
        at[i] ^= at[i - 1]
    turn, q = 0, high
    while q > 1:
        if at[n - 1] & q:
            turn ^= q - 1
        q >>= 1
    index = 0
    for b in range(bits - 1, -1, -1):
        for x in at:
            index = index << 1 | (x ^ turn) >> b & 1
    return index


def string_quantiles(docs: DataFrame, column: str, shares: list[float]) -> list[str]:
    """The different values at ``shares`` of all rows in ascending order of ``column``, without nulls.

    Rows are counted by value first, so a value that most rows have is one row in the order.  The counts are stored in
    order; those of whole parts tell which parts hold the quantiles, and only these are added up row by row.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "values")
    (docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
         .repartitionByRange("value").select("value", "n", F.spark_partition_id().alias("part")).write.parquet(folder))
    counts = spark.read.schema("value string, n bigint, part int").parquet(folder)
    sizes = sorted(counts.groupBy("part").agg(F.sum("n")).collect())  # one row for each part
    total, before, ranks = sum(n for _, n in sizes), 0, []
    for part, n in sizes:
        ranks += [(part, r - before) for r in {math.ceil(s * total) for s in shares} if before < r <= before + n]
        before += n
    if not ranks:
        return []
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    found = (counts.where(F.col("part").isin([p for p, _ in ranks])).withColumn("upto", upto)
             .join(F.broadcast(spark.createDataFrame(ranks, "part int, rank bigint")), "part")
             .where("rank > upto - n AND rank <= upto").select("value").distinct().collect())
    return sorted((r["value"] for r in found), key=str.encode)  # UTF-8 keeps the order by which Spark compares strings


def level_edges(docs: DataFrame, dimensions: list[str], levels: int) -> list[list]:
    """For each dimension the values that cut its documents into about equal ``levels``, in ascending order.

    Every document counts, and strings are compared whole.
    """
    kinds, shares = dict(docs.dtypes), [i / levels for i in range(1, levels)]
    edges: dict[str, list] = {}
    if numbers := [d for d in dimensions if kinds[d] != "string"]:
        found = docs.agg(*[F.percentile_approx(F.col(d).cast("double"), shares, 1000).alias(f"e{i}") for i, d in enumerate(numbers)]).first()
        edges |= {d: sorted(set(cuts or [])) for d, cuts in zip(numbers, found, strict=True)}
    edges |= {d: string_quantiles(docs, d, shares) for d in dimensions if kinds[d] == "string"}
    return [edges[d] for d in dimensions]


def order_documents(docs: DataFrame, dimensions: list[str], keep: list[Column], bits: int = 4) -> DataFrame:
    """Every document as a struct ``doc`` of ``keep``, and its ``position`` from 0 on the curve through ``dimensions``.

    Each dimension is quantised into 2**``bits`` levels with about as many documents in each, nulls in the
    lowest.  Documents in one cell follow one another in an order by hash, so a cell with a large part of
    all documents is still spread over many tasks.  The order is written once to the shared folder; a
    position is a row's place in its part plus the rows of the parts before.
    """
    spark = docs.sparkSession
    levels, cell = 1 << bits, F.lit(0)
    for d, cuts in zip(dimensions, level_edges(docs, dimensions, levels), strict=True):
        level = sum((F.when(F.col(d) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
        cell = cell * levels + level
    table = [curve_index([c >> bits * (len(dimensions) - 1 - i) & (levels - 1) for i in range(len(dimensions))], bits)
             for c in range(levels ** len(dimensions))]
    along = F.split(F.lit(",".join(map(str, table))), ",").cast("array<int>")
    folder = new_folder(spark, "curve")
    (docs.select(F.struct(*keep).alias("doc"), F.get(along, cell).alias("curve"))
         .withColumn("tie", F.xxhash64("doc"))
         .repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie")
         .select("doc", "curve", F.monotonically_increasing_id().alias("row"))
         .write.parquet(folder))
    ordered = spark.read.parquet(folder).withColumns(
        {"part": F.shiftright("row", 33), "row": F.col("row").bitwiseAND((1 << 33) - 1)})
    sizes = {r["part"]: r["count"] for r in ordered.groupBy("part").count().collect()}  # one row for each part
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    starts = spark.createDataFrame(list(before.items()) or [(0, 0)], "part bigint, before bigint")
    return ordered.join(F.broadcast(starts), "part").select(
        "doc", "curve", (F.col("before") + F.col("row")).alias("position"), F.lit(total).cast("long").alias("total"))


def cut_shards(ordered: DataFrame, shards: int) -> DataFrame:
    """Cut the order into ``shards`` runs whose counts differ by one at most, with each row's place in its run."""
    shard = F.expr(f"position * {shards} div total")
    return (ordered.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"position - (shard * total + {shards - 1}) div {shards}")))


def shard_documents(docs: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"),
                    bits: int = 4) -> DataFrame:
    """Deal every document into a shard along the curve, so that a shard's files span few values of each dimension.

    Returns doc_id, size (UTF-8 bytes of the text and 16), text_crc32, curve, shard and slot.  A null text
    counts as empty, nulls in a dimension as its lowest level; repeated rows each get a place of their own.
    An empty table gives an empty result.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    keep = [F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32")]
    ordered = order_documents(docs, list(dimensions), keep, bits)
    return cut_shards(ordered, shards).select("doc.*", "curve", "shard", "slot")


def write_shards(docs: DataFrame, folder: str, shards: int = 40, dimensions: tuple[str, ...] = ("lang", "source", "n_chars"),
                 bits: int = 4) -> None:
    """Write whole documents in curve order as Parquet, one folder for each shard; replaces a column named shard.

    Each task writes a run of positions, so a shard has as many files as its size needs.
    """
    keep = [F.col(c) for c in docs.columns if c != "shard"]
    ordered = cut_shards(order_documents(docs, list(dimensions), keep, bits), shards)
    (ordered.repartitionByRange("position").sortWithinPartitions("position")
            .select("doc.*", "shard").write.partitionBy("shard").parquet(folder))
