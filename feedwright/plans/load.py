"""Batch load JSON Lines files into a table, writing an error row for each rejected line."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.execution import run_with_metrics
from feedwright.functions.sql import identifier, literal
from feedwright.operators.records import (
    accepted,
    classify,
    error_rows,
    list_possible_errors,
    filter_rejected,
)
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.files import read_lines
from feedwright.specs import ERROR_SCHEMA, RecordSpec, resolve_spec_for_table

DEFAULT_TABLE = "test.business"
DEFAULT_ERROR_TABLE = "test.error"

_ERROR_ROWS_PER_TASK = 10_000_000


@dataclass(frozen=True)
class LoadReport:
    """The number of rows a load added, and its error counts by message."""

    rows_added: int
    errors: dict[str, int]

    @property
    def errors_added(self) -> int:
        return sum(self.errors.values())


def ingest_batch(
    warehouse: Warehouse,
    input_path: str,
    table: str = DEFAULT_TABLE,
    error_table: str = DEFAULT_ERROR_TABLE,
    spec: RecordSpec | None = None,
    detailed_errors: bool = False,
) -> LoadReport:
    """Load a file, directory or glob. Every run appends; nothing is deduplicated.

    If `spec` is omitted it is inferred from the table name; an ambiguous name raises before any input is read. With
    `detailed_errors`, each error is also written to `<error_table>_details` with its `error_kind` and the line's
    `raw` bytes, at the cost of a second pass.
    """
    spec = spec or resolve_spec_for_table(table)
    classified = classify(
        read_lines(warehouse.spark, input_path),
        spec,
        keep=["line"] if detailed_errors else [],
    )
    if detailed_errors:
        error_details = filter_rejected(classified).selectExpr(
            "error", "error_kind", "binary(line) AS raw"
        )
        warehouse.append(
            error_details.hint("rebalance"), f"{error_table}_details", shared=True
        )
    return load_records(warehouse, classified, spec, table, error_table)


def load_records(
    warehouse: Warehouse,
    classified: DataFrame,
    spec: RecordSpec,
    table: str,
    error_table: str,
    metadata: Mapping[str, Column] | None = None,
) -> LoadReport:
    """Append to the target and error tables in one pass over the classified records, with no shuffle or cache.

    An error row holds only one of a few dozen messages, so the job that writes the accepted rows also counts each
    message, and error rows are generated from those counts without rereading the input. The counts are collected in
    the write stage, where Spark applies each task's metrics exactly once, even after retries. `metadata` defines
    constant columns added to both tables.
    """
    metadata_columns = [value.alias(name) for name, value in (metadata or {}).items()]
    warehouse.create(
        error_table,
        (
            classified.select("error", *metadata_columns).schema
            if metadata_columns
            else ERROR_SCHEMA
        ),
    )
    messages_by_metric = {
        f"text_{index}": message
        for index, (_, message) in enumerate(list_possible_errors(spec))
    }
    count_exprs = [
        F.expr(f"count_if(error = {literal(message)}) AS {name}")
        for name, message in messages_by_metric.items()
    ]
    metrics = run_with_metrics(
        classified.select(*map(identifier, spec.columns), *metadata_columns, "error"),
        [F.expr("count_if(error IS NULL) AS rows"), *count_exprs],
        lambda records: warehouse.append(accepted(records), table),
    )
    error_counts = {
        message: metrics[name]
        for name, message in messages_by_metric.items()
        if metrics[name]
    }
    if error_counts:
        warehouse.append(
            _expand_error_counts(warehouse.spark, error_counts).select(
                "error", *metadata_columns
            ),
            error_table,
            shared=True,
        )
    return LoadReport(metrics["rows"], error_counts)


def append_errors(
    warehouse: Warehouse, classified: DataFrame, error_table: str
) -> None:
    """Append one row per rejected record, rebalancing to avoid small files. Other jobs may append concurrently."""
    warehouse.append(error_rows(classified).hint("rebalance"), error_table, shared=True)


def _expand_error_counts(
    spark: SparkSession, error_counts: dict[str, int]
) -> DataFrame:
    """Generate one row per error occurrence, evenly partitioned even if the counts are skewed."""
    cases, total = [], 0
    for message, count in error_counts.items():
        total += count
        cases.append(f"WHEN id < {total} THEN {literal(message)}")
    row_ids = spark.range(total, numPartitions=math.ceil(total / _ERROR_ROWS_PER_TASK))
    return row_ids.selectExpr(f"CASE {' '.join(cases)} END AS error")
