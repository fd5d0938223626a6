"""Compare a query's result with the result of its reference SQL in DuckDB."""

import math
import os

import duckdb
import pyarrow as pa

from feedwright.queries import expected
from feedwright.sources.archive import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = f"{data_dir}/{table}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table)
    return connection


def assert_matches_reference_sql(
    result: pa.Table, query_name: str, data_dir: str
) -> None:
    expected_result = (
        connect(data_dir).sql(expected.build_reference_sql(query_name)).to_arrow_table()
    )
    assert result.column_names == expected_result.column_names
    actual_rows = _sorted_rows(result)
    expected_rows = _sorted_rows(expected_result)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with floating-point columns as the last keys, so rounding cannot reorder otherwise distinct rows."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
