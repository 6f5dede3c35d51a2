"""Result tables and the shared folder jobs write into.

Jobs write their results as Parquet tables. When the caller names no output
path, a fresh folder is made under the session's ``spark.checkpoint.dir``, the
shared location the cluster provides for lineage cuts and job outputs. Only
a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new private folder; a cluster session
    without one is an error, because a machine-local folder is not visible to
    the executors.
    """
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="basketlink-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique table location under the shared folder."""
    return os.path.join(shared_dir(spark), "basketlink", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What is written within the block leaves no shuffle files behind.

    Spark otherwise removes them only when the driver happens to collect garbage, so the
    shuffles of all steps of a job can pile up on disk.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table as read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_result(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a job's result to ``path`` (or a fresh shared location) and read it back."""
    target = path or new_output_path(df.sparkSession, name)
    return write_table(df, target)


# Where stages are written while a job cleans up after itself.
_temporary: ContextVar[str | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Stages kept within the block are removed when it ends.

    What is still needed then must be written elsewhere before.
    """
    folder = new_output_path(spark, "stages")
    token = _temporary.set(folder)
    try:
        yield
    finally:
        _temporary.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stage_path(spark: SparkSession, name: str) -> str:
    """A fresh location for a stage, which goes at the end of ``temporary_tables``."""
    folder = _temporary.get()
    return f"{folder}/{name}-{uuid.uuid4().hex}" if folder else new_output_path(spark, name)


def keep(df: DataFrame) -> DataFrame:
    """Materialise a stage that later stages read several times.

    The stage is written as a table into the session's shared folder, where it takes a
    fraction of the disk that a checkpoint of the same rows does; within
    ``temporary_tables`` it goes when the job ends. Later stages read it back instead of
    recomputing it, their plans stay small, and a lost executor costs no recomputation of
    earlier passes.
    """
    return write_table(df, stage_path(df.sparkSession, "stage"))


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job ``(spark, source, ...)`` write its result and leave nothing else on disk.

    A result that is still to be computed needs the job's stages for as long as somebody may
    read it, and every reading shuffles again.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        with temporary_tables(spark):
            return write_result(job(spark, *args, **options), job.__name__)

    return run
