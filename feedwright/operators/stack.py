"""Union DataFrames by column name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, prepending a `label_column` that holds each DataFrame's key in `dfs`."""
    return union_by_name(
        df.selectExpr(f"{literal(label)} AS {identifier(label_column)}", "*")
        for label, df in dfs.items()
    )
