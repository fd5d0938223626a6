"""Backfill a table from files, then cut over to the live stream, deduplicating the overlap.

A message duplicates a line if its payload, minus one trailing line feed, equals it. Each line cancels one such message.
`NAME_lines` stores the line count per digest, and `NAME_cancelled` lists the messages cancelled as duplicates.
Writes are idempotent: they skip messages already in the target table, so redeliveries and replays have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.times import utc_day
from feedwright.operators.lookup import lookup_join
from feedwright.operators.ordered import OrderedGroups, sum_preceding
from feedwright.operators.records import accepted, classify, filter_rejected
from feedwright.scratch import cached, checkpoint_eagerly
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.files import read_lines
from feedwright.specs import COVID, RecordSpec
from feedwright.streaming.ingest import append_new_messages, filter_new_messages
from feedwright.streaming.runner import StreamRun

_LINEAGE_COLUMNS = ("source", "message_id", "publish_day")
_PAYLOAD_TO_LINE_SQL = (
    "if(endswith(payload, X'0A'), substring(payload, 1, length(payload) - 1), payload)"
)


def backfill(
    warehouse: Warehouse,
    input_path: str,
    table: str,
    error_table: str,
    spec: RecordSpec = COVID,
) -> None:
    """Load the files into new tables with `source` set to "file", and record line counts for `cut_over_to_stream`."""
    if warehouse.exists(f"{table}_lines"):
        raise ValueError(f"table {table} has already been backfilled")
    lines = read_lines(warehouse.spark, input_path).selectExpr(
        "line",
        "unhex(sha2(line, 256)) AS digest",
        "'file' AS source",
        "bigint(NULL) AS message_id",
        "date(NULL) AS publish_day",
    )
    with cached(classify(lines, spec)) as classified:
        warehouse.append(
            _select_accepted_rows(classified), table, partition_by=["publish_day"]
        )
        warehouse.append(
            _select_error_rows(classified), error_table, partition_by=["publish_day"]
        )
        line_counts = classified.groupBy("digest").agg(F.expr("count(*) AS lines"))
        warehouse.replace(line_counts, f"{table}_lines", bucket_by="digest")


def cut_over_to_stream(
    warehouse: Warehouse,
    messages: DataFrame,
    run: StreamRun,
    table: str,
    error_table: str,
    spec: RecordSpec = COVID,
) -> StreamingQuery:
    """After `backfill`, store each message not cancelled by a file line exactly once, with `source` set to "stream"."""
    tagged_messages = messages.select(
        "message_id",
        "payload",
        F.expr(f"unhex(sha2({_PAYLOAD_TO_LINE_SQL}, 256)) AS digest"),
        F.lit("stream").alias("source"),
        utc_day("published_at").alias("publish_day"),
    )
    cancelled_table = f"{table}_cancelled"
    cancelled_columns = ["message_id", "digest", "publish_day"]
    warehouse.create(
        cancelled_table,
        tagged_messages.select(*cancelled_columns).schema,
        partition_by=["publish_day"],
    )

    def write_cancelled(batch: DataFrame, _: int) -> None:
        digests = batch.select("digest").distinct()
        line_counts = warehouse.read_buckets(f"{table}_lines", digests).join(
            digests, "digest", "left_semi"
        )
        matched_counts = (
            warehouse.read(cancelled_table)
            .groupBy("digest")
            .agg(F.expr("count(*) AS spent"))
        )
        unmatched_counts = line_counts.join(
            matched_counts, "digest", "left"
        ).selectExpr("digest", "lines - coalesce(spent, 0) AS unspent")
        unmatched_counts = checkpoint_eagerly(unmatched_counts.where("unspent > 0"))
        if not unmatched_counts.isEmpty():
            new_messages = filter_new_messages(
                warehouse, batch.select(*cancelled_columns), cancelled_table
            ).distinct()
            duplicates = lookup_join(
                new_messages,
                unmatched_counts,
                ["digest"],
                by=["message_id"],
                how="inner",
            )
            ranked = (
                OrderedGroups.of(duplicates, ["digest"], ["message_id"])
                .scan(ahead=sum_preceding("1"))
                .rows
            )
            warehouse.append(
                ranked.where("ahead < unspent")
                .select(*cancelled_columns)
                .hint("rebalance", "publish_day"),
                cancelled_table,
            )

    writers = {
        "cancelled": write_cancelled,
        "rows": lambda batch, _: append_new_messages(
            warehouse, _select_accepted_rows(batch), table, cancelled_table
        ),
        "errors": lambda batch, _: append_new_messages(
            warehouse, _select_error_rows(batch), error_table, cancelled_table
        ),
    }
    return run.start(classify(tagged_messages, spec, "payload"), writers)


def _select_accepted_rows(classified: DataFrame) -> DataFrame:
    return accepted(classified).drop("digest")


def _select_error_rows(classified: DataFrame) -> DataFrame:
    return filter_rejected(classified).select("error", *_LINEAGE_COLUMNS)
