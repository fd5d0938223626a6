"""Intermediate results that outlive a lost executor. They go to the folder named by `spark.checkpoint.dir`."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedwright.execution import is_broadcastable
from feedwright.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to a temporary folder only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedwright-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that its contents and partitioning stay fixed."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Write `rows` as Parquet and read them back.

    Iterative jobs use this instead of `checkpoint_eagerly`: a checkpoint inherits the optimizer's size estimate,
    which multiplies with every join, whereas files give Spark an actual size for choosing the next join strategy.
    """
    return SnapshotManager().take(rows)


class SnapshotManager:
    """Tracks an iterative job's snapshots so that obsolete ones can be deleted to reclaim storage."""

    def __init__(self) -> None:
        self._folders: list[ManagedFolder] = []

    def take(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = ManagedFolder(spark, new_folder(spark, "snapshot"))
        self._folders.append(folder)
        rows.write.mode("append").parquet(folder.path)
        return spark.read.schema(rows.schema).parquet(folder.path)

    def supersede(self, rows: DataFrame) -> DataFrame:
        """Take a new snapshot, then delete this manager's earlier ones. They must not be read afterwards."""
        latest = self.take(rows)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return latest


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor memory and disk within the context. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows`, unless already broadcastable, so joins within the context get accurate size statistics.

    Spark's size estimate ignores filters, so it would not otherwise plan to broadcast a small subset of a large input.
    """
    if is_broadcastable(rows):
        yield rows
        return
    with cached(rows):
        rows.write.format("noop").mode("append").save()
        yield rows
