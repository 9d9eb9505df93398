"""Session settings shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: The most bytes of files that one task scans.
SCAN_BYTES = 16 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on.

    * The session zone is UTC: stored timestamps are UTC instants and local calendar fields are
      always derived with an explicit zone, so the session zone must not leak into any result.
    * Constraint propagation is off: feature plans carry around a hundred derived columns, and
      propagating not-null constraints through their aliases grows combinatorially in the
      optimizer. Filters are written explicitly where they matter.
    * Scans are cut into pieces of at most ``SCAN_BYTES``, unless the session names a size: landed
      lines unfold to ten times their size in files, and a task sorts all lines of its piece.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(SCAN_BYTES))
    return spark


def spread_shuffles(spark: SparkSession, path: str) -> None:
    """Let shuffles start with one partition for each ``SCAN_BYTES`` of the table in ``path``.

    With a fixed number of partitions, the rows that a task sorts would grow with the table. Adaptive
    execution merges partitions that turn out small. A session that starts with more keeps its number.
    """
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    pieces = -(-fs.getContentSummary(file).getLength() // SCAN_BYTES) if fs.exists(file) else 0
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if pieces > int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(key, str(pieces))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, models and stream checkpoints below it. When the setting is
    missing and the master is local (a laptop or a test), a per-user folder in the system
    temporary directory is registered; on a cluster a missing setting is an error, because
    executor-local folders do not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    # Local runs share one folder per user, so stored models survive between sessions.
    root = os.path.join(tempfile.gettempdir(), f"thermocast-checkpoints-{os.getuid()}")
    os.makedirs(root, exist_ok=True)
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "thermocast", f"{name}-{uuid.uuid4().hex[:12]}")


def shared(df):
    """Persist an intermediate that several branches of one plan read.

    Without it Spark recomputes the intermediate, and everything below it, once per branch
    (the parse and dedup of the hourly lines, for example). Memory-and-disk storage spills
    instead of failing, and a lost executor's blocks are recomputed from lineage. Identical
    plans share one cache entry, so repeated calls do not pile up copies.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
