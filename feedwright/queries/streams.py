"""Queries that run the streaming jobs on a replayed archive. Some inject faults to exercise recovery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.times import utc
from feedwright.operators.stack import union_with_labels, union_by_name
from feedwright.plans.publish import publish_lines
from feedwright.queries.drills import FaultInjectingWarehouse, crash_and_resume
from feedwright.queries.trial import COVID_TABLE, ERROR_TABLE, trial_on
from feedwright.sources.inline import inline_rows
from feedwright.sources.topics import FolderTopic, read_messages
from feedwright.specs import COVID, REVIEW
from feedwright.streaming import (
    closures,
    flags,
    ingest,
    monitor,
    notices,
    ratings,
    sessions,
)

# Run stateful jobs over several micro-batches to exercise the state carried between them.
_NUM_BATCHES = 3


def ingest_covid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream into a new table, and return that table."""
    with trial_on(spark, data_dir) as harness:
        messages = harness.messages()
        ingest.ingest_stream(
            harness.warehouse, messages, harness.run, COVID_TABLE, ERROR_TABLE
        ).awaitTermination()
        return harness.warehouse.read(COVID_TABLE)


def publish_then_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the COVID files to a topic, ingest the topic as a stream, and return the table."""
    with trial_on(spark, data_dir) as harness:
        topic = FolderTopic(f"{harness.staging}/topic")
        publish_lines(spark, harness.files(COVID), topic)
        ingest.ingest_stream(
            harness.warehouse, read_messages(spark, topic), harness.run
        ).awaitTermination()
        return harness.warehouse.read(COVID_TABLE)


def ingest_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages from before 15 August, then the rest, then rerun with no new input. Return each run's totals."""
    before_cutoff = F.col("published_at") < utc(2020, 8, 15)
    with trial_on(spark, data_dir) as harness:

        def run_and_count(messages: DataFrame) -> tuple[int, ...]:
            ingest.ingest_stream(
                harness.warehouse, messages, harness.run
            ).awaitTermination()
            stored = union_by_name(
                map(harness.warehouse.read, (COVID_TABLE, ERROR_TABLE))
            )
            counts = stored.selectExpr(
                "count_if(error IS NULL)", "count(error)", "count(DISTINCT business_id)"
            )
            return counts.collect()[0]

        first_run_counts = run_and_count(harness.messages(where=before_cutoff))
        all_messages = harness.messages(where=~before_cutoff)
        totals = [
            (1, *first_run_counts),
            (2, *run_and_count(all_messages)),
            (3, *run_and_count(all_messages)),
        ]
        return inline_rows(
            spark,
            totals,
            "run INT, table_rows BIGINT, error_rows BIGINT, businesses BIGINT",
        )


def ingest_stream_failed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a connection failure between a micro-batch's two writes, and return row counts by sink and business."""
    with trial_on(spark, data_dir) as harness:
        flaky_warehouse = FaultInjectingWarehouse(
            harness.warehouse, ERROR_TABLE, ConnectionError("drill: connection lost")
        )
        ingest.ingest_stream(
            flaky_warehouse, harness.messages(batches=2), harness.run
        ).awaitTermination()
        sinks = {"data": COVID_TABLE, "error": ERROR_TABLE}
        stored = union_with_labels(
            "sink",
            {sink: harness.warehouse.read(table) for sink, table in sinks.items()},
        )
        return stored.groupBy("sink", "business_id").agg(
            F.expr("count(*) AS stored_rows")
        )


def stream_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash exactly-once ingestion between a write and its checkpoint commit, resume it, and return the table."""
    with trial_on(spark, data_dir) as harness:
        messages = harness.messages(_NUM_BATCHES)
        job = partial(
            ingest.ingest_stream_once,
            messages=messages,
            run=harness.run,
            table=COVID_TABLE,
            error_table=ERROR_TABLE,
        )
        crash_and_resume(harness.warehouse, COVID_TABLE, job)
        return harness.warehouse.read(COVID_TABLE).drop("publish_day")


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages to a dead-letter table. Return it with payloads as hex and, if valid UTF-8, as text."""
    with trial_on(spark, data_dir) as harness:
        ingest.write_dead_letters(
            harness.warehouse, harness.messages(), harness.run, "test.dead"
        ).awaitTermination()
        return harness.warehouse.read("test.dead").selectExpr(
            "* EXCEPT (payload)",
            "hex(payload) AS payload_hex",
            "try_validate_utf8(string(payload)) AS payload_text",
        )


def stream_enrich_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the notice stream with each stored business's name and location, and return the table."""
    with trial_on(spark, data_dir) as harness:
        messages = harness.messages()
        businesses = harness.archive.table("stored_businesses")
        ingest.enrich_notices(
            harness.warehouse, messages, businesses, harness.run, COVID_TABLE
        ).awaitTermination()
        return harness.warehouse.read(COVID_TABLE).select(
            "message_id",
            "business_id",
            "delivery_or_takeout",
            "Covid_Banner",
            "listed",
            "name",
            "city",
            "state",
        )


def stream_upsert_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each business's latest notice, recover from a crash in the second micro-batch, and return the table."""
    with trial_on(spark, data_dir) as harness:
        messages = harness.messages(_NUM_BATCHES)
        job = partial(
            notices.keep_current_state,
            messages=messages,
            run=harness.run,
            table="test.covid_state",
        )
        crash_and_resume(harness.warehouse, "test.covid_state_log", job)
        return harness.warehouse.read("test.covid_state")


def stream_error_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute message volume and error rate over one-hour windows that slide every 30 minutes."""
    with trial_on(spark, data_dir) as harness:
        messages = harness.messages(_NUM_BATCHES)
        monitor.monitor_error_rate(
            harness.warehouse, messages, harness.run, "test.error_rate"
        ).awaitTermination()
        return harness.warehouse.read("test.error_rate")


def stream_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build a change log of service flags being enabled and disabled."""
    with trial_on(spark, data_dir) as harness:
        messages = harness.messages(_NUM_BATCHES)
        flags.log_flag_changes(
            harness.warehouse, messages, harness.run, "test.flag_changes"
        ).awaitTermination()
        return harness.warehouse.read("test.flag_changes")


def stream_update_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize each business's updates."""
    with trial_on(spark, data_dir) as harness:
        messages = harness.messages(_NUM_BATCHES)
        sessions.track_update_sessions(
            harness.warehouse, messages, harness.run, "test.sessions"
        ).awaitTermination()
        return harness.warehouse.read("test.sessions")


def stream_running_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each business's running review count and mean rating as review lines arrive."""
    with trial_on(spark, data_dir) as harness:
        lines = harness.line_stream(REVIEW, _NUM_BATCHES)
        ratings.maintain_running_ratings(
            harness.warehouse, lines, harness.run, "test.ratings"
        ).awaitTermination()
        return harness.warehouse.read("test.ratings")


def stream_reviews_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the review and notice streams to find reviews written within 48 hours after a closure notice."""
    with trial_on(spark, data_dir) as harness:
        lines = harness.line_stream(REVIEW, _NUM_BATCHES)
        messages = harness.messages(_NUM_BATCHES)
        query = closures.flag_reviews_after_closure(
            harness.warehouse, lines, messages, harness.run, "test.flagged"
        )
        query.awaitTermination()
        return harness.warehouse.read("test.flagged")
