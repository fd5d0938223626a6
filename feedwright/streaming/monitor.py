"""Monitor the health of the message stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.operators.records import classify
from feedwright.session import setting
from feedwright.sinks.keyed import KeyedTable
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import COVID
from feedwright.streaming.runner import StreamRun

_STATE_PARTITIONS = 4


def monitor_error_rate(
    warehouse: Warehouse,
    messages: DataFrame,
    run: StreamRun,
    table: str,
    window_duration: str = "1 hour",
    slide_duration: str = "30 minutes",
) -> StreamingQuery:
    """Maintain delivery, rejection and byte counts in `table` for each sliding window of publish time.

    There is no watermark, so late deliveries are always counted. The state holds three counters per window,
    so it grows with the time range covered rather than with message volume.
    """
    messages_with_size = messages.selectExpr(
        "published_at", "payload", "coalesce(octet_length(payload), 0) AS size"
    )
    metrics = (
        classify(messages_with_size, COVID, "payload")
        .groupBy(F.window("published_at", window_duration, slide_duration))
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("count(error) AS rejected"),
            F.expr("sum(size) AS payload_bytes"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "deliveries",
            "rejected",
            "payload_bytes",
            "rejected / deliveries AS error_rate",
        )
    )
    metrics_table = KeyedTable(
        warehouse, table, metrics.schema.toDDL(), keys=["window_start"]
    ).create()
    # A query keeps one state store per shuffle partition, fixed when it first starts, and commits all of them
    # in every batch. With so little state, the thousands of partitions on a cluster would be pure overhead.
    with setting(
        messages.sparkSession, "spark.sql.shuffle.partitions", str(_STATE_PARTITIONS)
    ):
        return run.start(
            metrics, {"windows": metrics_table.merge}, output_mode="update"
        )
