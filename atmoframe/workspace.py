"""Where jobs put the tables they materialise.

Intermediate and output tables live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so every executor can read them and a lost
executor costs a re-read rather than a recomputation of the whole lineage.
A session without that setting only gets a private folder when it runs in
local mode (tests, a laptop); on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="atmoframe-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run of one job."""
    base = checkpoint_dir(spark)
    return _join(base, f"atmoframe-{purpose}-{uuid.uuid4().hex[:12]}")


def _join(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + "/" + name
    return os.path.join(base, name)


def join_path(base: str, *names: str) -> str:
    out = base
    for n in names:
        out = _join(out, n)
    return out


def list_folder(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Size and time of change of each entry of a folder (or of a file itself), by name, on any storage Spark reads.

    A path that does not exist has no entries; any other failure is raised.
    """
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(where):
        return {}
    return {x.getPath().getName(): (x.getLen(), x.getModificationTime()) for x in store.listStatus(where)}
