"""Spark execution helpers: size estimates, partitioning, metrics, concurrency and serialization."""

import json
import math
import sys
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated sizes of `df` and each of its sources are within Spark's broadcast threshold.

    Data this small fits in a single task, so skew mitigation would only add overhead.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaf_nodes = plan.collectLeaves()
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    nodes = [plan, *map(leaf_nodes.apply, range(leaf_nodes.size()))]
    return all(int(str(node.stats().sizeInBytes())) <= threshold for node in nodes)


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`. It accounts for column pruning, but not for filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_shuffle_tasks(df: DataFrame) -> int:
    """Estimate the number of post-shuffle tasks for `df`, after AQE has coalesced small partitions."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    bytes_per_task = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimated_bytes(df) / bytes_per_task),
    )
    return min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input before an expensive stage, whose parallelism Spark would otherwise base on input size."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_broadcastable(df)
        else df
    )


def run_with_metrics(
    df: DataFrame, metrics: Sequence[Column], action: Callable[[DataFrame], None]
) -> dict[str, int]:
    """Run `action` on `df` and return the named aggregates `metrics`, computed over the rows it processed.

    `Observation` would do this, but it leaves the session unserializable, which breaks MLlib models in that session.
    Instead, `action` receives the already compiled observed plan, and the metrics are read from that plan afterwards.
    """
    spark = df.sparkSession
    execution = df.observe("tally", *metrics)._jdf.queryExecution()
    action(
        DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                execution.toRdd(), df._jdf.schema(), False
            ),
            spark,
        )
    )
    return json.loads(execution.observedMetrics().apply("tally").json())


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all of them, then returns their results or raises the first failure. They inherit the caller's job
    group, so cancelling it or stopping a stream also cancels them.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
