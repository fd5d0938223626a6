"""Sessionize notices: aggregate each burst of updates from a business into one row.

Spark's session windows need a watermark, which would drop late notices and delay the most recent sessions. Instead,
sessions are stored in a table, and each batch merges its notices into the sessions that are close in event time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.times import MICROS_PER_MINUTE, units_since_epoch
from feedwright.operators.ranking import MESSAGE_VERSION_COLUMNS
from feedwright.operators.records import classify
from feedwright.operators.spans import TimeSpan
from feedwright.sinks.keyed import KeyedTable
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import COVID
from feedwright.streaming.notices import filter_notices_with_business_id
from feedwright.streaming.runner import StreamRun


def track_update_sessions(
    warehouse: Warehouse,
    messages: DataFrame,
    run: StreamRun,
    table: str,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Maintain one row in `table` per session: a sequence of a business's notices with no gap over `gap_minutes`.

    A late message may extend a session or merge two sessions. Each message is counted once.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    sessions_table = KeyedTable(
        warehouse,
        table,
        "business_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, messages BIGINT, last_message_id BIGINT",
        keys=["business_id", "session_start"],
        visible="messages > 0",
        dated_by="session_end",
    ).create()
    counted_table = KeyedTable(
        warehouse,
        f"{table}_counted",
        "message_id BIGINT, published_at TIMESTAMP",
        keys=["message_id"],
        dated_by="published_at",
    ).create()

    def write_sessions(notices: DataFrame, batch_id: int) -> None:
        (span,) = TimeSpan.of(notices, "published_at")
        if span:
            new_notices = notices.distinct().join(
                counted_table.written(batch_id, span), "message_id", "left_anti"
            )
            # A session's end never decreases, so if any of its versions is in range, its latest version is too.
            candidate_sessions = sessions_table.state(
                batch_id,
                span.widened(before=gap_micros).onwards(),
                notices.select("business_id"),
            )
            sessions_table.merge(
                _compute_session_changes(
                    candidate_sessions.where("messages > 0"),
                    _build_partial_sessions(new_notices, gap_micros),
                    gap_micros,
                ),
                batch_id,
            )

    def write_counted(notices: DataFrame, batch_id: int) -> None:
        counted_table.merge(
            notices.select(*MESSAGE_VERSION_COLUMNS).distinct(), batch_id
        )

    stream = filter_notices_with_business_id(
        classify(messages, COVID, "payload")
    ).select("business_id", *MESSAGE_VERSION_COLUMNS)
    return run.start(
        stream,
        {"sessions": write_sessions, "counted": write_counted},
        concurrently=True,
    )


def _build_partial_sessions(notices: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate notices into one partial session per business and time bucket of width `gap_micros`."""
    return (
        notices.groupBy(
            "business_id", units_since_epoch("published_at", gap_micros).alias("slot")
        )
        .agg(
            F.expr("min(published_at) AS session_start"),
            F.expr("max(published_at) AS session_end"),
            F.expr("count(*) AS messages"),
            F.expr(
                "max(struct(published_at, message_id)).message_id AS last_message_id"
            ),
        )
        .drop("slot")
    )


def _compute_session_changes(
    existing_sessions: DataFrame, partial_sessions: DataFrame, gap_micros: int
) -> DataFrame:
    """Return new and extended sessions, plus tombstones (zero messages) for sessions merged into another.

    At most one existing and one partial session start per business and time bucket, so the size of each window
    partition is bounded by the time range covered.
    """
    combined = existing_sessions.withColumn("is_new", F.lit(False)).unionByName(
        partial_sessions.withColumn("is_new", F.lit(True))
    )
    business_window = "PARTITION BY business_id ORDER BY session_start, is_new"
    max_previous_end_sql = f"max(unix_micros(session_end)) OVER ({business_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    over_session = "OVER (PARTITION BY business_id, session)"
    return (
        combined.selectExpr(
            "*",
            f"coalesce(unix_micros(session_start) > {max_previous_end_sql} + {gap_micros}, true) AS opens",
        )
        .selectExpr(
            "*",
            f"max(if(opens, session_start, NULL)) OVER ({business_window}) AS session",
        )
        .selectExpr(
            "*",
            f"sum(messages) {over_session} AS total",
            f"max(struct(session_end, last_message_id)) {over_session} AS last",
            f"bool_or(is_new) {over_session} AS grew",
        )
        .where("grew AND (opens OR NOT is_new)")
        .selectExpr(
            "business_id", "session_start", "if(opens, total, 0) AS messages", "last.*"
        )
    )
