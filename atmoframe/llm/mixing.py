"""Mix sources to target weights: exact quotas of blocks are split among shards, and each shard draws its own blocks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmoframe.llm.joins import number_rows
from atmoframe.workspace import new_folder

#: Documents of a source that are put in order together.
GROUP = 5_000


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` by weight, but nobody gets over ``most`` times its size; the excess is shared anew among the others."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            out[i] = most * float(sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def split_quotas(quotas: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row), as if all blocks were dealt out at random.

    Half of the shards get as many blocks as are due to them, drawn from all sources by the multivariate hypergeometric
    distribution; the other half gets the rest.  Each half is split in the same way.
    """
    if shards == 1:
        return quotas[None]
    half = shards // 2
    part = draw.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate((split_quotas(part, half, draw), split_quotas(quotas - part, shards - half, draw)))


def draw_blocks(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """The shard of every block, source after source: each shard draws its quota from the source's permuted blocks."""
    draw = np.random.default_rng(seed)
    quotas = np.asarray(quotas, np.int64)
    shares = split_quotas(quotas, shards, draw)
    return np.concatenate([np.zeros(0, np.int64), *(
        draw.permutation(np.repeat(np.arange(shards), shares[:, i])) for i in range(len(quotas)))])


def draw_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, shards: int = 40, blocks: int = 256,
             seed: int = 11, most: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """Which documents a mix of ``share`` times all words takes, how often, and into which shards.

    Sources, in the order of their names' code points and the missing one last, weigh ``weights`` in turn.  None gives more
    than ``most`` times its words.  A source's documents are put in random order, end to end and over again, and cut into
    blocks of equal length, about ``blocks`` for each shard in all.  A document belongs to the block that its middle lies in,
    so a source gives its target but for half a document.

    Returns the columns ``keep`` of each document, doc_id, source, size (words), source_size, target (words that its source
    gives) and copies: the shard of each copy taken, and its place in the shard's random order.  The list of sources goes
    through the driver; the same seed gives the same mix however the table is partitioned.

    A text without words, like a null one, is never taken.  Repeated rows are each taken for themselves.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "document-sizes")
    text = F.coalesce("text", F.lit(""))
    docs.select(F.struct(*keep).alias("kept") if keep else F.lit(None).cast("string").alias("kept"),
                F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("size"),
                F.xxhash64(F.lit(seed), "doc_id", text).alias("draw")).write.parquet(folder)
    sized = spark.read.parquet(folder)
    found = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    names, sizes, counts = zip(*found, strict=True) if found else ((), (), ())
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), most)
    quotas = [max(1, round(t / sum(targets) * shards * blocks)) if t else 0 for t in targets]
    shard_of = F.split(F.lit(",".join(map(str, draw_blocks(quotas, shards, seed).tolist()))), ",").cast("array<int>")
    starts = np.cumsum([0, *quotas]).tolist()
    sources = spark.createDataFrame(
        [(i, *x, n // GROUP + 1) for i, (*x, n) in enumerate(zip(names, sizes, targets, quotas, starts, counts))],
        "number int, name string, source_size bigint, target double, quota int, start int, groups bigint")
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("group", F.expr("pmod(draw, groups)"))
    group = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)  # one row for each group
    before = placed.groupBy("number", "group").agg(F.sum("size").alias("words")).select(
        "number", "group", F.coalesce(F.sum("words").over(group), F.lit(0)).alias("before"))
    row = Window.partitionBy("number", "group").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("end", F.sum("size").over(row)).join(before, ["number", "group"])
    middle = F.col("before") + F.col("end") - F.col("size") / 2
    block = lambda turn: F.floor((middle + turn * F.col("source_size")) * F.col("quota") / F.nullif("target", F.lit(0.0))).cast("int")
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda turn: F.struct(
        F.when((F.col("size") > 0) & (block(turn) < F.col("quota")), F.get(shard_of, F.col("start") + block(turn))).alias("shard"),
        F.xxhash64("draw", turn).alias("place"))), lambda x: x["shard"].isNotNull())
    return placed.select(*[f"kept.{c}" for c in keep], "doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def write_mix(docs: DataFrame, folder: str, **options: object) -> None:
    """Write the mix of :func:`draw_mix` as Parquet with all columns of ``docs``: a folder for each shard, in random order.

    A column named shard is replaced.  Tasks write runs of a shard's order, so a shard has as many files as its size needs.
    """
    rows = number_rows(docs)
    drawn = draw_mix(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), keep=["row"], **options)
    placed = rows.join(drawn.select("row", F.explode("copies").alias("copy")), "row")
    (placed.repartitionByRange("copy").sortWithinPartitions("copy")
           .select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"], "copy.shard")
           .write.partitionBy("shard").parquet(folder))
