"""Builders for small test inputs. All records, names and places are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright import Warehouse
from feedwright.sources.archive import LINE_SCHEMA
from feedwright.specs import COVID

START = datetime(2020, 8, 1, tzinfo=UTC)

# Disable partition coalescing and automatic broadcast joins so that small inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def with_fresh_catalog(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under another catalog prefix, simulating a new session with no persistent catalog."""
    return Warehouse(
        warehouse.spark,
        warehouse.location,
        f"again_{warehouse.prefix}",
        warehouse.stores,
    )


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_review(**overrides) -> dict:
    return {
        "review_id": "r1",
        "user_id": "u1",
        "business_id": "b1",
        "stars": 4.0,
        "date": "2020-08-01 09:30:00",
        "text": "Good soup.",
        "useful": 2,
        "funny": 0,
        "cool": 1,
    } | overrides


def make_business(**overrides) -> dict:
    return {
        "business_id": "b1",
        "name": "Corner Cafe",
        "address": "1 Main St",
        "city": "Springfield",
        "state": "XA",
        "postal_code": "01101",
        "latitude": 42.1,
        "longitude": -72.5,
        "stars": 4.5,
        "review_count": 12,
        "is_open": 1,
        "categories": "Cafes, Food",
        "hours": {"Monday": "9:0-17:0"},
    } | overrides


def make_notice(**overrides) -> dict:
    """Build a COVID notice with the source JSON keys. Overrides are passed by column name."""
    by_column = (
        dict.fromkeys(COVID.columns, "FALSE") | {"business_id": "b1"} | overrides
    )
    return {field.key: by_column[field.column] for field in COVID.fields}


def drop_keys(record: dict, *keys: str) -> dict:
    return {key: value for key, value in record.items() if key not in keys}


def to_json_line(record: dict | str) -> str:
    return record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)


def as_payload(record: dict | str | bytes | None) -> bytes | None:
    return (
        record
        if record is None or isinstance(record, bytes)
        else to_json_line(record).encode()
    )


def make_arrow_table(
    rows: list[dict] | list[tuple], schema: StructType | str
) -> pa.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(
    spark: SparkSession, rows: list[dict] | list[tuple], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame, repartitioned so that Spark evaluates it in tasks instead of folding it into the plan."""
    return spark.createDataFrame(make_arrow_table(rows, schema)).repartition(3)


def make_lines_df(
    spark: SparkSession,
    records: list[dict | str],
    first_id: int = 1,
    file_path: str = "f",
) -> DataFrame:
    """Build a DataFrame of archived lines with landing timestamps one minute apart."""
    rows = [
        (n, file_path, timestamp_at(minutes=n), to_json_line(record))
        for n, record in enumerate(records, first_id)
    ]
    return make_df(spark, rows, LINE_SCHEMA)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()
