"""Versioned result tables written by streaming micro-batches.

Version ``k`` lives in ``v=<k>`` under the table folder and is written whole
by micro-batch ``k``.  A replayed batch overwrites its own version, and
readers take the highest complete version (one with Spark's ``_SUCCESS``
marker), so a batch that stopped half-way is never read.  Versions are
listed through Spark's own file systems, so the folder can be on any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atmoframe.workspace import join_path, list_folder

#: Landed files that a micro-batch takes at most.  Every batch has a fixed cost for the caller, however small its files are.
FILES_PER_BATCH = 1000


def version_path(table: str, version: int) -> str:
    return join_path(table, f"v={version:010d}")


def write_version(df: DataFrame, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(table, version))


def _versions(spark: SparkSession, table: str) -> list[int]:
    found = [int(name[2:]) for name in list_folder(spark, table) if name.startswith("v=")]
    return sorted(v for v in found if "_SUCCESS" in list_folder(spark, version_path(table, v)))


def latest_version(spark: SparkSession, table: str, below: int | None = None) -> DataFrame | None:
    """The newest complete version (older than ``below`` when given), or None."""
    versions = [v for v in _versions(spark, table) if below is None or v < below]
    if not versions:
        return None
    return spark.read.parquet(version_path(table, versions[-1]))
