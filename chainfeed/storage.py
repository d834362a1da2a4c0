"""Where jobs keep intermediate and output tables.

Jobs that cut lineage or write outputs without an explicit path use a fresh
folder under the session's ``spark.checkpoint.dir``, which on a cluster names
shared storage that survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster must name shared storage in ``spark.checkpoint.dir``.  A
    ``local[...]`` session runs on one machine, so when it has none a folder
    under the system temporary directory is set for it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chainfeed-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Numbers N of the folders ``batch_id=N`` under ``path``, from one directory listing."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [int(n[len("batch_id="):]) for n in names if n.startswith("batch_id=") and n[len("batch_id="):].isdigit()]


def recorded_once(df, path: str):
    """``df`` as the first attempt at a piece of work wrote it to ``path``.

    A repeated attempt thus decides as the first one did, and its outputs
    replace all that the first one left, even if settings changed since.
    """
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


def cut_lineage(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where several outputs read one intermediate: it is computed once, and
    a lost executor costs a re-read rather than a recomputation of the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_for_reuse(df):
    """Cache ``df`` (memory, spilling to disk) for the several outputs that read it.

    Unlike a checkpoint, a cached table keeps its partitioning visible to
    Catalyst, so an output that needs the same clustering adds no shuffle.  Its
    lineage is short (a scan, one shuffle, decoding), so a block lost with an
    executor is recomputed rather than re-read.  The table stays cached for the
    DataFrames a job returns; ``unpersist`` it, or clear the session's cache,
    once they are consumed.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def build_from_cached(df, build):
    """``build(df)`` computed with ``df`` cached, checkpointed, and ``df`` released.

    For results that read one input several times (a summary joined back to
    its rows, a self-join): the input is computed once and keeps its
    partitioning while the result is built; the result is written to the
    checkpoint folder, so nothing stays cached once it is returned.
    """
    cached = keep_for_reuse(df)
    try:
        return cut_lineage(build(cached))
    finally:
        cached.unpersist()
