"""Streaming ingestion of COVID notices. `messages` is a subscription from `sources.topics.read_messages`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.functions.sql import identifier
from feedwright.functions.times import utc_day
from feedwright.operators.current import deduplicate
from feedwright.operators.lookup import lookup_join
from feedwright.operators.records import accepted, classify, filter_rejected
from feedwright.operators.stack import union_by_name
from feedwright.plans.load import DEFAULT_ERROR_TABLE, append_errors
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import COVID, ERROR_SCHEMA, RecordSpec
from feedwright.streaming.runner import BatchWriter, StreamRun

DEFAULT_STREAM_TABLE = "test.covid"


def make_row_writer(warehouse: Warehouse, spec: RecordSpec, table: str) -> BatchWriter:
    """Create `table` if it does not exist and return a writer that appends a classified batch's accepted records."""
    warehouse.create(table, spec.schema)
    return lambda batch, _: warehouse.append(
        accepted(batch).select(*map(identifier, spec.columns)), table
    )


def make_error_writer(warehouse: Warehouse, error_table: str) -> BatchWriter:
    """Create `error_table` if it does not exist and return a writer that appends one row per rejected record.

    Uses plain appends because Spark's streaming file sink would hide the rows written by every other job
    that shares the table.
    """
    warehouse.create(error_table, ERROR_SCHEMA)
    return lambda batch, _: append_errors(warehouse, batch, error_table)


def ingest_stream(
    warehouse: Warehouse,
    messages: DataFrame,
    run: StreamRun,
    table: str = DEFAULT_STREAM_TABLE,
    error_table: str = DEFAULT_ERROR_TABLE,
    spec: RecordSpec = COVID,
) -> StreamingQuery:
    """Append every delivery to `table` or `error_table` at least once. Malformed payloads never fail the stream.

    Each batch's counts are reported in the query progress under the observed metrics name "ingest".
    """
    metrics = [
        F.expr("count_if(error IS NULL) AS accepted"),
        F.expr("count(error) AS rejected"),
    ]
    writers = {
        "rows": make_row_writer(warehouse, spec, table),
        "errors": make_error_writer(warehouse, error_table),
    }
    return run.start(
        classify(messages.select("payload"), spec, "payload").observe(
            "ingest", *metrics
        ),
        writers,
    )


def write_dead_letters(
    warehouse: Warehouse, messages: DataFrame, run: StreamRun, table: str
) -> StreamingQuery:
    """Append each rejected delivery to `table`, with its raw payload and the rejection reason."""
    dead_letters = filter_rejected(
        classify(messages, COVID, "payload", keep=["payload"])
    ).select("message_id", "published_at", "error_kind", "error", "payload")
    warehouse.create(table, dead_letters.schema)
    return run.start(
        dead_letters, {"letters": lambda batch, _: warehouse.append(batch, table)}
    )


def ingest_stream_once(
    warehouse: Warehouse,
    messages: DataFrame,
    run: StreamRun,
    table: str,
    error_table: str,
) -> StreamingQuery:
    """Store each message exactly once in `table` or `error_table`, with its ID and publish time.

    Deduplicating against the target tables handles both redeliveries and replayed batches without a watermark
    or unbounded streaming state. The tables are partitioned by publish day. A redelivery keeps its original
    timestamp, so a batch only needs to read the IDs in the partitions it touches.
    """
    classified = classify(messages, COVID, "payload").withColumn(
        "publish_day", utc_day("published_at")
    )

    def select_errors(batch: DataFrame) -> DataFrame:
        return filter_rejected(batch).select(
            "message_id", "published_at", "error", "publish_day"
        )

    def make_idempotent_writer(select_rows, target_table: str) -> BatchWriter:
        warehouse.create(
            target_table, select_rows(classified).schema, partition_by=["publish_day"]
        )
        return lambda batch, _: append_new_messages(
            warehouse, select_rows(batch), target_table
        )

    writers = {
        "rows": make_idempotent_writer(accepted, table),
        "errors": make_idempotent_writer(select_errors, error_table),
    }
    return run.start(classified, writers, concurrently=True)


def filter_new_messages(warehouse: Warehouse, df: DataFrame, *tables: str) -> DataFrame:
    """Return rows whose `message_id` is not in any of `tables`, reading only the matching `publish_day` partitions."""
    days_sql = (
        ", ".join(
            f"DATE '{day}'" for day in df.agg(F.collect_set("publish_day")).first()[0]
        )
        or "NULL"
    )
    existing_ids = union_by_name(
        warehouse.read(table).where(f"publish_day IN ({days_sql})").select("message_id")
        for table in tables
    )
    return df.join(existing_ids, "message_id", "left_anti")


def append_new_messages(
    warehouse: Warehouse, df: DataFrame, table: str, *other_tables: str
) -> None:
    """Append the distinct messages that are not already in `table` or any of `other_tables`."""
    warehouse.append(
        filter_new_messages(warehouse, df, table, *other_tables)
        .distinct()
        .hint("rebalance", "publish_day"),
        table,
    )


def enrich_notices(
    warehouse: Warehouse,
    messages: DataFrame,
    businesses: DataFrame,
    run: StreamRun,
    table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
) -> StreamingQuery:
    """Append each accepted delivery with its business's name and location, and a `listed` flag for known businesses.

    On startup, the job writes the lookup data to the bucketed table `NAME_places`. Each batch reads only the buckets
    for its own businesses and never shuffles them.
    """
    locations = deduplicate(
        businesses, "business_id", "name", "city", "state"
    ).withColumn("listed", F.lit(True))
    warehouse.replace(locations, f"{table}_places", bucket_by="business_id")
    classified = classify(messages, COVID, "payload")

    def write_enriched(batch: DataFrame, _: int) -> None:
        business_ids = batch.select("business_id").distinct()
        batch_locations = warehouse.read_buckets(f"{table}_places", business_ids).join(
            business_ids, "business_id", "left_semi"
        )
        enriched = lookup_join(
            accepted(batch), batch_locations, ["business_id"], by=["message_id"]
        )
        warehouse.append(enriched.fillna({"listed": False}), table)

    warehouse.create(
        table, accepted(classified).join(locations, "business_id", "left").schema
    )
    return run.start(
        classified,
        {"rows": write_enriched, "errors": make_error_writer(warehouse, error_table)},
    )
