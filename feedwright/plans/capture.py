"""Ingest landing files as archived lines, for jobs that need each line's position and landing time."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.lookup import lookup_join
from feedwright.operators.ordered import OrderedGroups, sum_preceding
from feedwright.scratch import snapshot
from feedwright.sources.files import read_landing

# The low bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_BITS = 33


def ingest_raw_lines(
    spark: SparkSession, landing_dir: str, first_id: int = 0
) -> DataFrame:
    """Return `line_id`, `file_path`, `landed_at` and `line` for every line under `landing_dir`.

    `landed_at` is the file's modification time. IDs start at or above `first_id` and increase with landing time and
    position in the file, but are not consecutive. Only file splits are sorted: each ID combines the split's rank
    (high bits) with the row index within the task (low bits), so even a very large file is numbered in parallel.
    """
    split_columns = ["landed_at", "url", "split_start"]
    lines = read_landing(spark, landing_dir, with_origin=True)
    split_ranks = (
        OrderedGroups.of(
            lines.select(*split_columns).distinct(), keys=[], order=split_columns
        )
        .scan(rank=sum_preceding("1"))
        .rows
    )
    indexed_lines = lines.selectExpr(
        "*", f"monotonically_increasing_id() % {1 << _ROW_BITS} AS row_in_task"
    )
    return lookup_join(
        indexed_lines, snapshot(split_ranks), split_columns, by=["row_in_task"]
    ).selectExpr(
        f"{first_id} + shiftleft(rank, {_ROW_BITS}) + row_in_task AS line_id",
        "file_path",
        "landed_at",
        "line",
    )
