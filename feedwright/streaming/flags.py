"""Build a change log of business service flags from notices that each hold a full snapshot of a business's state.

Notices may be duplicated or arrive arbitrarily late. A watermark would drop late data, and without one streaming
state could never be evicted, so the history is stored in a table. For every flag, each notice references the
previous notice that reported it. A batch recomputes these references only from its earliest notice onwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.values import parse_boolean
from feedwright.operators.ordered import OrderedGroups, previous_non_null
from feedwright.operators.ranking import MESSAGE_VERSION_COLUMNS, latest_per_key
from feedwright.operators.records import classify
from feedwright.operators.spans import TimeSpan
from feedwright.operators.stack import union_by_name
from feedwright.sinks.keyed import KeyedTable
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import COVID, COVID_FLAGS
from feedwright.streaming.notices import filter_notices_with_business_id
from feedwright.streaming.runner import StreamRun


def _format_per_flag(template: str) -> list[str]:
    return [template.format(flag=name) for name in COVID_FLAGS]


_NOTICE_COLUMNS = (*MESSAGE_VERSION_COLUMNS, *COVID_FLAGS)
_NOTICE_SCHEMA = ", ".join(
    ["published_at TIMESTAMP", "message_id BIGINT", *_format_per_flag("{flag} BOOLEAN")]
)
_PREVIOUS_FLAGS_SQL = f"array({', '.join(_format_per_flag('before_{flag}'))})"
_CHANGE_SQL_TEMPLATE = """struct(
    message_id, '{flag}' AS flag, business_id, published_at AS changed_at,
    if({flag} != before_{flag}.{flag}, {flag}, NULL) AS switched_on, before_{flag}.message_id AS previous_message_id)"""


def log_flag_changes(
    warehouse: Warehouse, messages: DataFrame, run: StreamRun, table: str
) -> StreamingQuery:
    """Maintain one row in `table` for each reported `flag` value that differs from the business's previous value.

    Late notices are inserted in event-time order, which can add one change and retract another.
    """
    schema = f"business_id STRING, {_NOTICE_SCHEMA}"
    history_table = KeyedTable(
        warehouse,
        table,
        ", ".join(
            [schema, *_format_per_flag(f"before_{{flag}} STRUCT<{_NOTICE_SCHEMA}>")]
        ),
        keys=["message_id"],
        shown=[
            f"inline(filter(array({', '.join(_format_per_flag(_CHANGE_SQL_TEMPLATE))}), change -> change.switched_on IS NOT NULL))"
        ],
        dated_by="published_at",
    ).create()
    latest_table = KeyedTable(
        warehouse,
        f"{table}_latest",
        f"{schema}, flag STRING",
        keys=["business_id", "flag"],
        version=MESSAGE_VERSION_COLUMNS,
    ).create()

    def write_history(notices: DataFrame, batch_id: int) -> None:
        (span,) = TimeSpan.of(notices, "published_at")
        if span:
            recompute_span = span.onwards()
            business_ids = notices.select("business_id")
            linked = history_table.state(batch_id, recompute_span, business_ids)
            latest_reports = latest_table.written(batch_id, touched=business_ids)
            history_table.merge(
                _recompute_previous_flags(
                    linked, union_by_name([latest_reports, notices]), recompute_span
                ),
                batch_id,
            )

    def write_latest(notices: DataFrame, batch_id: int) -> None:
        reported_flags_sql = ", ".join(
            _format_per_flag("if({flag} IS NULL, NULL, '{flag}')")
        )
        reports = notices.selectExpr(
            "*", f"explode(array({reported_flags_sql})) AS flag"
        ).where("flag IS NOT NULL")
        latest_table.merge(
            latest_per_key(reports, latest_table.keys, MESSAGE_VERSION_COLUMNS),
            batch_id,
        )

    stream = filter_notices_with_business_id(
        classify(messages, COVID, "payload")
    ).select(
        "business_id",
        *MESSAGE_VERSION_COLUMNS,
        *(parse_boolean(name).alias(name) for name in COVID_FLAGS),
    )
    return run.start(
        stream, {"history": write_history, "latest": write_latest}, concurrently=True
    )


def _recompute_previous_flags(
    linked: DataFrame, unlinked: DataFrame, span: TimeSpan
) -> DataFrame:
    """Return the notices in `span` that are new or whose links to previous notices have changed.

    The last report of a flag before `span` is either the business's latest, which is included in `unlinked`, or is
    referenced by a notice in `linked`.
    """
    predecessors = linked.selectExpr(
        "business_id", f"inline({_PREVIOUS_FLAGS_SQL})"
    ).where(f"NOT {span.holds('published_at')}")
    deduplicated = (
        union_by_name(
            [linked.withColumn("was_linked", F.lit(True)), predecessors, unlinked]
        )
        .groupBy("business_id", *_NOTICE_COLUMNS)
        .agg(
            F.expr("count(was_linked) = 0 AS is_new"),
            *map(
                F.expr, _format_per_flag("max(before_{flag}.message_id) AS old_{flag}")
            ),
        )
    )
    notice_sql = f"struct({', '.join(_NOTICE_COLUMNS)})"
    links = {
        f"before_{name}": previous_non_null(f"if({name} IS NULL, NULL, {notice_sql})")
        for name in COVID_FLAGS
    }
    is_changed_sql = " OR ".join(
        ["is_new", *_format_per_flag("NOT old_{flag} <=> before_{flag}.message_id")]
    )
    relinked = (
        OrderedGroups.of(deduplicated, ["business_id"], MESSAGE_VERSION_COLUMNS)
        .scan(**links)
        .rows
    )
    return (
        relinked.where(span.holds("published_at"))
        .where(is_changed_sql)
        .select("business_id", *_NOTICE_COLUMNS, *links)
    )
