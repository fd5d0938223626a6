"""A harness that replays archived input as files or streams into an isolated warehouse."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from feedwright.filesystem import Folder
from feedwright.plans.load import DEFAULT_ERROR_TABLE, DEFAULT_TABLE
from feedwright.scratch import new_folder, get_shared_folder
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.archive import LINE_SCHEMA, Archive
from feedwright.sources.files import restore_files, write_lines
from feedwright.sources.topics import FolderTopic, read_messages, stream_parquet
from feedwright.specs import RecordSpec
from feedwright.streaming.ingest import DEFAULT_STREAM_TABLE
from feedwright.streaming.runner import StreamRun

REVIEW_TABLE = "test.review"
BUSINESS_TABLE = DEFAULT_TABLE
COVID_TABLE = DEFAULT_STREAM_TABLE
ERROR_TABLE = DEFAULT_ERROR_TABLE

_MIN_LINES_PER_PART = 4000


@dataclass(frozen=True)
class ReplayHarness:
    """Replays an archive as files or streams without adding, dropping or modifying any rows."""

    archive: Archive
    warehouse: Warehouse
    staging: str

    @property
    def run(self) -> StreamRun:
        """Settings for a stream that processes all available input, using the harness's single checkpoint."""
        return StreamRun(f"{self.staging}/checkpoint", first_pause_seconds=0.05)

    def files(self, spec: RecordSpec) -> str:
        """Write a feed's lines as text files, and return their folder."""
        folder = f"{self.staging}/{spec.name}"
        write_lines(self.archive.table(f"{spec.name}_lines"), folder)
        return folder

    def land(self, lines: DataFrame) -> str:
        """Write lines to the landing folder under their original paths, and return the folder.

        Spark packs whole part files into tasks, so part size scales with the archive and large files still use all cores.
        """
        task_waves = math.ceil(
            self.archive.tasks_for("review_lines")
            / self.archive.spark.sparkContext.defaultParallelism
        )
        restore_files(
            lines, f"{self.staging}/landing", task_waves * _MIN_LINES_PER_PART
        )
        return f"{self.staging}/landing"

    def messages(self, batches: int = 1, where: Column | str = "true") -> DataFrame:
        """Publish the messages matching `where` to the harness's topic, and subscribe to it."""
        return read_messages(
            self.archive.spark,
            FolderTopic(*self._play("covid_messages", batches, where)),
        )

    def line_stream(self, spec: RecordSpec, batches: int = 1) -> DataFrame:
        folder, files_per_batch = self._play(f"{spec.name}_lines", batches)
        return stream_parquet(self.archive.spark, folder, LINE_SCHEMA, files_per_batch)

    def _play(
        self, table: str, batches: int, where: Column | str = "true"
    ) -> tuple[str, int | None]:
        """Stage a table as Parquet for streaming in id order. Return the folder and the file limit per micro-batch."""
        folder = f"{self.staging}/{table}"
        num_tasks = self.archive.tasks_for(table, share=1 / batches)
        if batches == 1:
            self.archive.spread(table).where(where).write.mode("append").parquet(folder)
            return folder, None
        df = self.archive.table(table).where(where)
        df.repartitionByRange(batches * num_tasks, df.columns[0]).write.mode(
            "append"
        ).parquet(folder)
        Folder(self.archive.spark, folder).stamp_in_name_order()
        return folder, num_tasks


@contextmanager
def trial_on(spark: SparkSession, data_dir: str) -> Iterator[ReplayHarness]:
    """Yield a replay harness. Staged input is deleted on exit, but tables are kept so results remain readable."""
    warehouse = Warehouse(
        spark, new_folder(spark, "tables"), prefix=f"trial_{uuid.uuid4().hex}_"
    )
    with Folder(spark, get_shared_folder(spark)).temporary_child("input") as staging:
        yield ReplayHarness(Archive(spark, data_dir), warehouse, staging.path)
