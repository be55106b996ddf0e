"""Joins for keys that a large part of all rows may share, and for rows without a key of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoframe.workspace import new_folder

#: A key is frequent if at least one in so many rows has it, so there are no more frequent keys than this.
SHARE = 10_000


def join_by_key(rows: DataFrame, keyed: DataFrame, key: str, uses: str) -> DataFrame:
    """Left join with a stored table that has one row for each ``key``, and in ``uses`` how many of ``rows`` have it.

    Frequent keys, which are 10,000 at most, are sent to the tasks, and their rows stay where they are.  The rows of
    all others are shuffled, where no key has more than a ten-thousandth.  Rows with a null key match nothing, and
    are not shuffled either.
    """
    total = keyed.agg(F.sum(uses)).first()[0] or 0
    frequent = F.col(uses) * SHARE >= total
    often = F.broadcast(keyed.where(frequent))
    rest = rows.where(F.col(key).isNotNull()).join(often.select(key), key, "left_anti")
    return (rows.join(often, key)
            .unionByName(rest.join(keyed.where(~frequent), key, "left"))
            .unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True))


def number_rows(rows: DataFrame) -> DataFrame:
    """The rows, stored as structs ``doc`` beside a unique number ``row``, by which what is found out about a row is joined back.

    Within the struct, columns of any name clash with nothing.
    """
    folder = new_folder(rows.sparkSession, "numbered-rows")
    rows.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)
