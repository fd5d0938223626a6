"""Select the top N rows per group.

Spark also applies a `row_number` limit in each task before the shuffle, so even a heavily skewed group shuffles
only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, identifiers

LINE_VERSION_COLUMNS = ("landed_at", "line_id")
MESSAGE_VERSION_COLUMNS = ("published_at", "message_id")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    top_n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first `top_n` rows per group by the SQL ordering `order_by`, numbered from 1 in `rank_column`."""
    row_number_sql = f"row_number() OVER (PARTITION BY {identifiers(keys)} ORDER BY {order_by}) AS {rank_column}"
    return df.selectExpr("*", row_number_sql).where(f"{rank_column} <= {top_n}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `version_columns`. Null versions are treated as oldest."""
    order_by = ", ".join(
        f"{identifier(column)} DESC NULLS LAST" for column in version_columns
    )
    return top_n_per_group(df, keys, order_by, 1, "_recency").drop("_recency")
