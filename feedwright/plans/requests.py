"""Run and roll back batch loads defined in a table of requests."""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.execution import run_concurrently
from feedwright.operators.records import classify
from feedwright.plans.load import DEFAULT_ERROR_TABLE, DEFAULT_TABLE, load_records
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.files import list_landing, matches_glob, read_landing
from feedwright.sources.inline import inline_rows
from feedwright.specs import (
    ERROR_SCHEMA,
    FILE_SPECS,
    RecordSpec,
    AmbiguousTableNameError,
    resolve_spec_for_table,
)

_OUTCOME_SCHEMA = """
    request_id BIGINT, target_table STRING, error_table STRING, record_type STRING, status STRING,
    files BIGINT, rows_added BIGINT, errors_added BIGINT"""

_LEDGER_SCHEMA = "request_id BIGINT, table_name STRING"

_logger = logging.getLogger(__name__)


def run_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    landing_dir: str,
    ledger: str | None = None,
) -> DataFrame:
    """Run one load per request, in `request_id` order, and return the outcome of each.

    Each request has an `input_path` glob relative to `landing_dir`, and an optional `target_table` and `error_table`.
    Its status is "refused" if the table name is ambiguous, "no_input" if no files match, "failed" if a table exists
    with a different schema, and "loaded" otherwise. None of these outcomes stops later requests.

    With a `ledger` table, loads can be undone with `roll_back`. The output tables are then partitioned by
    `request_id`, and a request fails if its ID is already in the ledger.
    """
    spark = warehouse.spark
    sorted_requests = sorted(requests.collect(), key=lambda request: request.request_id)
    globs = {request.input_path for request in sorted_requests} - {None}
    file_counts, classified_by_type = run_concurrently(
        spark,
        [
            lambda: _count_glob_matches(list_landing(spark, landing_dir), globs),
            lambda: _classify_by_record_type(read_landing(spark, landing_dir)),
        ],
    )
    outcomes = [
        _run_request(
            warehouse,
            request,
            classified_by_type,
            file_counts.get(request.input_path, 0),
            ledger,
        )
        for request in sorted_requests
    ]
    return inline_rows(spark, outcomes, _OUTCOME_SCHEMA)


def roll_back(warehouse: Warehouse, ledger: str, request_id: int) -> None:
    """Remove a request's data and error rows without reading or rewriting any other rows.

    This is a no-op if the request is unknown, loaded nothing or was already rolled back.
    """
    for table in _get_request_tables(warehouse, ledger, request_id):
        if warehouse.exists(table):
            warehouse.withdraw(table, "request_id", request_id)


def _get_request_tables(
    warehouse: Warehouse, ledger: str, request_id: int
) -> list[str]:
    if not warehouse.exists(ledger):
        return []
    return [
        entry.table_name
        for entry in warehouse.read(ledger)
        .where(F.col("request_id") == request_id)
        .collect()
    ]


def _write_ledger_entry(
    warehouse: Warehouse,
    ledger: str,
    request_id: int,
    spec: RecordSpec,
    table: str,
    error_table: str,
) -> None:
    """Create the request's tables and record them in the ledger before loading, so a partial load can be rolled back."""
    if _get_request_tables(warehouse, ledger, request_id):
        raise ValueError(f"request {request_id} has already run")
    for name, schema in ((table, spec.schema), (error_table, ERROR_SCHEMA)):
        warehouse.create(
            name,
            StructType(list(schema)).add("request_id", "long"),
            partition_by=["request_id"],
        )
    entries = inline_rows(
        warehouse.spark,
        [(request_id, table), (request_id, error_table)],
        _LEDGER_SCHEMA,
    )
    warehouse.append(entries.coalesce(1), ledger)


def _count_glob_matches(files: DataFrame, globs: set[str]) -> dict[str, int]:
    counts = files.agg(
        F.array(*(F.count_if(matches_glob(glob)) for glob in globs))
    ).collect()[0][0]
    return dict(zip(globs, counts, strict=True))


def _classify_by_record_type(lines: DataFrame) -> dict[str, DataFrame]:
    """Build one classification plan per record type. Spark pushes each request's glob filter down to the file listing."""
    return {spec.name: classify(lines, spec) for spec in FILE_SPECS}


def _run_request(
    warehouse: Warehouse,
    request: Row,
    classified_by_type: dict[str, DataFrame],
    file_count: int,
    ledger: str | None,
) -> tuple:
    table = DEFAULT_TABLE if request.target_table is None else request.target_table
    error_table = (
        DEFAULT_ERROR_TABLE if request.error_table is None else request.error_table
    )
    request_fields = (request.request_id, table, error_table)
    try:
        spec = resolve_spec_for_table(table)
    except AmbiguousTableNameError:
        return *request_fields, None, "refused", 0, 0, 0
    if not file_count:
        return *request_fields, spec.name, "no_input", 0, 0, 0
    matching_records = classified_by_type[spec.name].where(
        matches_glob(request.input_path)
    )
    try:
        if ledger:
            _write_ledger_entry(
                warehouse, ledger, request.request_id, spec, table, error_table
            )
        metadata = (
            {"request_id": F.lit(request.request_id).cast("long")} if ledger else {}
        )
        report = load_records(
            warehouse, matching_records, spec, table, error_table, metadata
        )
    except (AnalysisException, ValueError):
        _logger.exception("request %d failed", request.request_id)
        return *request_fields, spec.name, "failed", file_count, None, None
    return (
        *request_fields,
        spec.name,
        "loaded",
        file_count,
        report.rows_added,
        report.errors_added,
    )
