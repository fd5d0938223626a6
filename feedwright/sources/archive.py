"""Reader for the archive: Parquet tables holding a period's raw input and table snapshots from before that period."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedwright.filesystem import Folder
from feedwright.operators.records import accepted, classify
from feedwright.sources.topics import MESSAGE_SCHEMA
from feedwright.specs import BUSINESS, COVID, REVIEW, RecordSpec

LINE_SCHEMA = "line_id BIGINT, file_path STRING, landed_at TIMESTAMP, line STRING"

SCHEMAS = {
    "review_lines": LINE_SCHEMA,
    "business_lines": LINE_SCHEMA,
    "covid_lines": LINE_SCHEMA,
    "covid_messages": MESSAGE_SCHEMA,
    "stored_reviews": REVIEW.schema,
    "stored_businesses": BUSINESS.schema,
    "stored_covid": COVID.schema,
    "load_requests": "request_id BIGINT, input_path STRING, target_table STRING, error_table STRING",
    "erasure_requests": "erasure_id BIGINT, user_id STRING",
}

# Minimum Parquet bytes to justify a task, and bytes per core above which the scan already has enough parallelism.
_MIN_TASK_BYTES = 128 << 10
_WIDE_SCAN_BYTES = 32 << 20


class Archive:
    """Reads `NAME.parquet` under `folder` for each name in `SCHEMAS`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def tasks_for(self, name: str, share: float = 1.0) -> int:
        """Return the task count for expensive per-row processing of a fraction (`share`) of the table."""
        size_bytes = Folder(self.spark, self._path(name)).size() * share
        usable_cores = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(size_bytes / _MIN_TASK_BYTES),
        )
        return max(1, usable_cores, math.ceil(size_bytes / _WIDE_SCAN_BYTES))

    def spread(self, name: str) -> DataFrame:
        """Read the table with enough partitions for parsing or tokenizing.

        A small table has too few row groups to use all cores, so it is repartitioned first. A large table is
        read as is, without a shuffle.
        """
        df = self.table(name)
        num_tasks = self.tasks_for(name)
        return (
            df.repartition(num_tasks)
            if 1 < num_tasks <= self.spark.sparkContext.defaultParallelism
            else df
        )

    def lines(self, spec: RecordSpec) -> DataFrame:
        return self.spread(f"{spec.name}_lines")

    def messages(self) -> DataFrame:
        return self.spread("covid_messages")

    def classified_lines(self, spec: RecordSpec, keep: Sequence[str] = ()) -> DataFrame:
        return classify(self.lines(spec), spec, keep=keep)

    def classified_messages(self, keep: Sequence[str] = ()) -> DataFrame:
        return classify(self.messages(), COVID, "payload", keep)

    def accepted_lines(self, spec: RecordSpec) -> DataFrame:
        return accepted(self.classified_lines(spec))

    def accepted_messages(self) -> DataFrame:
        return accepted(self.classified_messages())
