"""Shared scratch space for jobs that write intermediate or output data.

Jobs never use a machine-local temporary folder on a cluster: they write under
the shared checkpoint folder the session names (``spark.checkpoint.dir``, or
the SparkContext checkpoint directory).  Only when neither is set - a local
session in a test, for example - does :func:`ensure_checkpoint_dir` create a
local one and register it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only if none is set."""
    root = checkpoint_root(spark)
    if root:
        try:
            if spark.sparkContext.getCheckpointDir() is None:
                spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
        return root
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[[^]]*\])?", master):
        raise RuntimeError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
    root = tempfile.mkdtemp(prefix="eventide-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    sc_root = spark.sparkContext.getCheckpointDir() or root
    base = sc_root if "://" in sc_root or os.path.isabs(sc_root) else root
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` as Parquet in a fresh shared folder, computed once and read back.

    Unlike a checkpoint it takes a single job, and later plans read only the columns they need.
    """
    target = scratch_dir(df.sparkSession, "stored")
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where a plan reads the same intermediate table in several branches
    (a detail pass plus a summary of it): without it Catalyst re-derives the
    intermediate from the source scan once per branch.  The checkpoint also
    lets a lost executor's work be re-read instead of recomputed.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    # Persist first: writing a reliable checkpoint otherwise recomputes the
    # input once for the count and once more for the checkpoint files.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
