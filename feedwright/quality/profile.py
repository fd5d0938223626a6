"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import LeafField, leaves
from feedwright.functions.sql import literal
from feedwright.operators.stack import union_by_name
from feedwright.sources.inline import inline_rows

_DIGEST_LENGTH = 64


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, numeric range and maximum length per column, including nested ones.

    The table is scanned once. Values are pre-aggregated before the shuffle, with long ones replaced by their SHA-256.
    """
    columns = leaves(table.schema)
    unpivoted = table.selectExpr(
        f"inline(array({', '.join(map(_cell_struct_sql, columns))}))"
    ).selectExpr(
        "column_name",
        f"if(octet_length(value) < {_DIGEST_LENGTH}, value, sha2(value, 256)) AS value",
        "nanvl(number, NULL) AS number",
        "length",
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(
        F.expr("count(*) AS cells")
    )
    zero_counts = [(column.name, 0) for column in columns]
    empty_input_defaults = inline_rows(
        table.sparkSession, zero_counts, "column_name STRING, cells BIGINT"
    )
    return (
        union_by_name([value_counts, empty_input_defaults])
        .groupBy("column_name")
        .agg(
            F.expr("sum(cells) AS row_count"),
            F.expr("sum(if(value IS NULL, cells, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(number) AS min_number"),
            F.expr("max(number) AS max_number"),
            F.expr("bigint(max(length)) AS max_length"),
        )
    )


def _cell_struct_sql(column: LeafField) -> str:
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    value_sql = f"{column.value()} + 0" if column.is_numeric else column.value()
    return (
        f"struct({literal(column.name)} AS column_name, string({value_sql}) AS value, "
        f"{column.number()} AS number, length({column.text()}) AS length)"
    )
