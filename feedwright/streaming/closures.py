"""Join the review stream with the closure notice stream.

Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state for both, and would pair
each review with every notice for its business. Instead, each side is persisted to its own history table, sorted by
day. Each micro-batch reads only the neighboring days from the other side and matches them with an as-of join.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedwright.execution import estimated_bytes
from feedwright.functions.times import (
    MICROS_PER_HOUR,
    closed_until,
    may_have_closed_until,
    review_timestamp,
)
from feedwright.operators.asof import asof_join
from feedwright.operators.lookup import lookup_join
from feedwright.operators.ranking import MESSAGE_VERSION_COLUMNS
from feedwright.operators.records import accepted, classify
from feedwright.operators.spans import Days
from feedwright.operators.stack import union_by_name
from feedwright.scratch import measured
from feedwright.sinks.keyed import KeyedTable
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import COVID, REVIEW
from feedwright.streaming.runner import StreamRun

_REVIEW_COLUMNS = ["line_id", "review_id", "business_id", "stars", "written_at"]
_NOTICE_COLUMNS = ["business_id", "message_id", "published_at", "closed_until"]


def flag_reviews_after_closure(
    warehouse: Warehouse,
    lines_df: DataFrame,
    messages: DataFrame,
    run: StreamRun,
    table: str,
    hours: int = 48,
) -> StreamingQuery:
    """Upsert into `table` the review lines written within `hours` after their business announced a temporary closure.

    Each flagged line appears once, with the latest matching notice.
    """
    window_micros = hours * MICROS_PER_HOUR
    reviews_df = accepted(classify(lines_df, REVIEW)).withColumn(
        "written_at", review_timestamp()
    )
    candidates_df = messages.where(may_have_closed_until("payload"))
    notices_df = accepted(classify(candidates_df, COVID, "payload")).withColumn(
        "closed_until", closed_until()
    )
    events_df = union_by_name(
        [_select_reviews(reviews_df), _select_closure_notices(notices_df)]
    )

    output_columns = [*_REVIEW_COLUMNS, "message_id", "closed_until"]
    flagged_table = KeyedTable(
        warehouse,
        table,
        events_df.schema.toDDL(),
        ["line_id"],
        MESSAGE_VERSION_COLUMNS,
        shown=output_columns,
    ).create()
    review_history = KeyedTable(
        warehouse,
        f"{table}_reviews",
        _select_reviews(events_df).schema.toDDL(),
        ["line_id"],
        dated_by="written_at",
    ).create()
    notice_history = KeyedTable(
        warehouse,
        f"{table}_notices",
        _select_closure_notices(events_df).schema.toDDL(),
        ["message_id"],
        dated_by="published_at",
    ).create()

    def write_flagged(batch_df: DataFrame, batch_id: int) -> None:
        # The first batch has no history to look up.
        review_days, notice_days = (
            Days.of(batch_df, "written_at", "published_at")
            if batch_id
            else (Days(), Days())
        )
        review_dfs, notice_dfs = [batch_df], [batch_df]
        with ExitStack() as caches:
            if notice_days:
                closed_ids_df = caches.enter_context(
                    measured(_select_closure_notices(batch_df).select("business_id"))
                )
                review_dfs.append(
                    _read_prior_batches(
                        review_history,
                        batch_id,
                        notice_days.widened(after=window_micros),
                        closed_ids_df,
                    )
                )
            if review_days:
                reviewed_ids_df = _select_reviews(batch_df).select("business_id")
                notice_dfs.append(
                    _read_prior_batches(
                        notice_history,
                        batch_id,
                        review_days.widened(before=window_micros),
                        reviewed_ids_df,
                    )
                )
            matched_df = asof_join(
                _select_reviews(union_by_name(review_dfs)),
                _select_closure_notices(union_by_name(notice_dfs)),
                "business_id",
                ("written_at", "line_id"),
                MESSAGE_VERSION_COLUMNS,
            )
            flagged_table.merge(
                matched_df.where(
                    f"unix_micros(written_at) - unix_micros(published_at) <= {window_micros}"
                ),
                batch_id,
            )

    writers = {
        "flagged": write_flagged,
        "reviews": lambda batch_df, batch_id: review_history.merge(
            _select_reviews(batch_df), batch_id
        ),
        "notices": lambda batch_df, batch_id: notice_history.merge(
            _select_closure_notices(batch_df), batch_id
        ),
    }
    return run.start(events_df, writers, concurrently=True)


def _read_prior_batches(
    history: KeyedTable, batch_id: int, days: Days, business_ids_df: DataFrame
) -> DataFrame:
    """Return a superset of the rows that earlier batches wrote for the given businesses and `days`.

    The as-of join already matches on business, so the semi join runs only if the history is larger than the ID set.
    """
    history_df = history.written(batch_id, days)
    distinct_ids_df = business_ids_df.distinct()
    if estimated_bytes(history_df) <= estimated_bytes(distinct_ids_df):
        return history_df
    return lookup_join(
        history_df, distinct_ids_df, ["business_id"], by=history.keys, how="left_semi"
    )


def _select_reviews(df: DataFrame) -> DataFrame:
    return df.select(*_REVIEW_COLUMNS).where("written_at IS NOT NULL")


def _select_closure_notices(df: DataFrame) -> DataFrame:
    return df.select(*_NOTICE_COLUMNS).where(
        "closed_until IS NOT NULL AND business_id IS NOT NULL"
    )
