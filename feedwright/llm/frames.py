"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.llm.batches import SLICE_BYTES, slice_batches
from feedwright.operators.lookup import lookup_join
from feedwright.scratch import snapshot

BROADCAST_BYTES = 32 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_CORE = 4 << 20
_ROW_OVERHEAD = 48


def prepare_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` (empty if null), repartitioning small inputs for expensive per-row processing."""
    return spread(docs_df.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))


def map_texts(
    docs_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply the Python function `func` to `prepare_texts(docs_df)` in Arrow batches of a few megabytes.

    Spark keeps several off-heap copies of each Arrow batch, so this lowers the session's batch size limit
    unless the user has already set it.
    """
    conf = docs_df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES)))
    return prepare_texts(docs_df).mapInArrow(
        lambda batches: func(slice_batches(batches)), schema
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Spark would otherwise assign its single row group to one task."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    plan_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(plan_leaves.apply(index).stats().sizeInBytes()))
        for index in range(plan_leaves.size())
    )
    return (
        rows.repartition(num_cores)
        if size_bytes < num_cores * _BYTES_PER_CORE
        else rows
    )


def join_narrow(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a wide `df` to a narrow `lookup_df` with one row per join key, avoiding a shuffle of `df` if possible.

    `lookup_df` is materialized and broadcast if its estimated size is at most `BROADCAST_BYTES`. Otherwise both
    sides are shuffled, with hot keys salted by the `by` columns.
    """
    lookup_df = snapshot(lookup_df)
    size_bytes = (
        lookup_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD)
        ).first()[0]
        or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return lookup_join(df, lookup_df, keys, by, how)
