"""Binary files that tasks write into, and read from, the cluster's shared folder.

A task may be retried or run twice, so each attempt writes files under names of
its own and reports them in rows. Those rows, saved as a Parquet table, are the
manifest: only files of attempts that Spark committed are listed in it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from basketlink.sources.sinks import new_output_path, stage_path, write_table

BATCH_ROWS = 1000


def open_new(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` (a path or URI), as its location and open stream."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, local = fs.FileSystem.from_uri(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local)


def open_existing(path: str) -> pa.NativeFile:
    system, local = fs.FileSystem.from_uri(path)
    return system.open_input_stream(local)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh location under the cluster's shared folder."""
    return new_output_path(spark, name)


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Hand rows to Python a thousand at a time, since whole texts can be long.

    Holds for what runs within the block; afterwards the session's own setting is back.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet to the shared folder and read back.

    What follows starts from the files, so neither a lost executor nor a second
    use of the rows runs the work before them again. Within ``temporary_tables`` the files
    go when the block ends.
    """
    with small_batches(rows.sparkSession):
        return write_table(rows, stage_path(rows.sparkSession, name))


def one_task_each(manifest: DataFrame) -> DataFrame:
    """The manifest's rows spread out, so that each file is read by a task of its own."""
    return manifest.repartition(max(1, manifest.count()))
