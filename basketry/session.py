"""Session construction and shared scratch locations.

Jobs that cut lineage (global ranking, K-Means input) need a reliable
checkpoint folder.  On a cluster it is configured by the operator through
``spark.checkpoint.dir``; this module reads it from the session and only
sets one itself when the session runs in local mode and none is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketry.paths import join_path


def build_session(master: str = "local[*]", app_name: str = "basketry",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Landed files travel to the decoders in Arrow batches; bound a batch
        # by bytes as well as rows, since one file can be large.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        # Checkpoint files of a job are removed by Spark once nothing refers
        # to them, so long sessions do not accumulate them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Bytes of table files that one task reads.  A few bytes of a compressed file
#: become an invoice line of some 200 bytes in memory.
READ_BYTES = 16 * 1024 * 1024


def read_in_small_parts(spark: SparkSession) -> None:
    """Has a task read at most ``READ_BYTES``, unless the session sets a size of its own.

    Spark's own size grows with the input, and so does what a task holds to
    collapse repeated lines before they are shuffled.
    """
    size = "spark.sql.files.maxPartitionBytes"
    if size not in spark.conf.getAll:
        spark.conf.set(size, str(READ_BYTES))


def shuffle_in_small_parts(table: DataFrame) -> None:
    """Has Spark shuffle into as many parts as ``table`` is read in, or more.

    With a fixed number of parts, what a task holds to collapse repeated lines
    after a shuffle grows with the table.  Spark merges parts that turn out small.
    """
    conf, parts = table.sparkSession.conf, table.rdd.getNumPartitions()
    number = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if parts > int(conf.get(number, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(number, str(parts))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the configured folder when there is one.  A local-mode session
    without one gets a fresh folder of its own; a cluster session without
    one is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")


# Paths handed out within the innermost open block of ``temporary_scratch``.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    path = join_path(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    if (paths := _temporary.get()) is not None:
        paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Deletes the folders that :func:`scratch_path` hands out within the block when it ends.

    What is to outlast the block is written to a path taken before it.
    """
    paths: list[str] = []
    token = _temporary.set(paths)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in paths:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
