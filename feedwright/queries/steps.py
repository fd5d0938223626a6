"""Queries that run each ingestion step in isolation on an archive, to inspect its effect on real input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright import specs
from feedwright.functions.values import flatten_hours, flatten_listing
from feedwright.operators import records
from feedwright.operators.stack import union_with_labels, union_by_name
from feedwright.plans import load, publish
from feedwright.queries.trial import (
    BUSINESS_TABLE,
    COVID_TABLE,
    ERROR_TABLE,
    REVIEW_TABLE,
    trial_on,
)
from feedwright.scratch import new_folder
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources import files, topics
from feedwright.sources.archive import Archive
from feedwright.sources.inline import inline_rows
from feedwright.specs import BUSINESS, COVID, REVIEW
from feedwright.streaming import ingest


def _count_table_rows(warehouse: Warehouse, *tables: str) -> DataFrame:
    row_counts = {
        table: warehouse.read(table).selectExpr("count(*) AS table_rows")
        for table in tables
    }
    return union_with_labels("table_name", row_counts)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the business files line by line."""
    folder = new_folder(spark, "lines")
    files.write_lines(Archive(spark, data_dir).table("business_lines"), folder)
    return files.read_lines(spark, folder)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message delivered to a topic subscriber, with a hex-encoded payload."""
    with trial_on(spark, data_dir) as harness:
        received = harness.messages().selectExpr(
            "message_id", "published_at", "hex(payload) AS payload_hex"
        )
        harness.warehouse.create("test.received", received.schema)
        writers = {
            "received": lambda batch_df, _: harness.warehouse.append(
                batch_df, "test.received"
            )
        }
        harness.run.start(received, writers).awaitTermination()
        return harness.warehouse.read("test.received")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload as UTF-8 and return the text or the decoding error."""
    decoded = records.decode_messages(
        Archive(spark, data_dir).table("covid_messages"), "payload"
    )
    return decoded.selectExpr("message_id", "raw AS payload_text", "fault.error")


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review line's distinct key count, or the error if it is not a single JSON object."""
    parsed = records.parse_records(
        records.decode_messages(Archive(spark, data_dir).lines(REVIEW), "line")
    )
    return parsed.selectExpr(
        "line_id",
        "array_size(array_distinct(json_keys)) AS distinct_keys",
        "fault.error",
    )


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the COVID lines that lack a required key, reporting the first missing key."""
    parsed = records.parse_records(
        records.decode_messages(Archive(spark, data_dir).lines(COVID), "line")
    )
    validated = records.validate_required_keys(
        records.project_fields(parsed, COVID), COVID
    )
    return validated.where("fault.error_kind = 'missing_key'").select(
        "line_id", "fault.error"
    )


def project_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine fields of each accepted review line."""
    return (
        Archive(spark, data_dir)
        .accepted_lines(REVIEW)
        .select("line_id", *REVIEW.columns)
    )


def project_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the thirteen fields of each accepted business line, with the hours flattened."""
    return (
        Archive(spark, data_dir)
        .accepted_lines(BUSINESS)
        .select("line_id", *flatten_listing())
    )


def project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted business line's nested hours into seven day-of-week columns."""
    return (
        Archive(spark, data_dir)
        .accepted_lines(BUSINESS)
        .select("line_id", "business_id", *flatten_hours())
    )


def project_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine fields of each accepted COVID line, with spaces in key names replaced by underscores."""
    return (
        Archive(spark, data_dir).accepted_lines(COVID).select("line_id", *COVID.columns)
    )


def route_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines by target table and feed. The table name alone determines the spec."""
    archive = Archive(spark, data_dir)
    lines = union_with_labels(
        "feed", {spec.name: archive.lines(spec) for spec in (REVIEW, BUSINESS)}
    )
    classified = {
        table: records.classify(lines, specs.resolve_spec_for_table(table))
        for table in (REVIEW_TABLE, BUSINESS_TABLE)
    }
    return (
        union_with_labels("target_table", classified)
        .groupBy("target_table", "feed")
        .agg(
            F.expr("count_if(error IS NULL) AS accepted"),
            F.expr("count(error) AS rejected"),
        )
    )


def conform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed numeric fields and any null-id or type mismatch error for review lines that have all keys."""
    classified = Archive(spark, data_dir).classified_lines(REVIEW)
    with_all_keys = classified.where(
        "error IS NULL OR error_kind IN ('required_null', 'type_mismatch')"
    )
    return with_all_keys.select("line_id", "stars", "useful", "funny", "cool", "error")


def split_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the business lines into accepted ids and errors, and return a labelled union of both outputs."""
    accepted, errors = records.split_errors(
        Archive(spark, data_dir).classified_lines(BUSINESS)
    )
    return union_with_labels(
        "output", {"rows": accepted.select("business_id"), "errors": errors}
    )


def error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an error row for each rejected review line and message."""
    archive = Archive(spark, data_dir)
    return union_by_name(
        map(
            records.error_rows,
            (archive.classified_lines(REVIEW), archive.classified_messages()),
        )
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review load's metrics: record counts by error message, with null for accepted records."""
    with trial_on(spark, data_dir) as harness:
        classified = harness.archive.classified_lines(REVIEW)
        report = load.load_records(
            harness.warehouse, classified, REVIEW, REVIEW_TABLE, ERROR_TABLE
        )
    return inline_rows(
        spark,
        [(None, report.rows_added), *report.errors.items()],
        "error STRING, records BIGINT",
    )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored notices and then the incoming ones to a new table, and return it."""
    with trial_on(spark, data_dir) as harness:
        harness.warehouse.append(harness.archive.table("stored_covid"), COVID_TABLE)
        harness.warehouse.append(
            harness.archive.accepted_lines(COVID).select(*COVID.columns), COVID_TABLE
        )
        return harness.warehouse.read(COVID_TABLE)


def append_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the business feed's errors and then the COVID feed's to a shared error table, and return it."""
    with trial_on(spark, data_dir) as harness:
        for spec in (BUSINESS, COVID):
            load.append_errors(
                harness.warehouse, harness.archive.classified_lines(spec), ERROR_TABLE
            )
        return harness.warehouse.read(ERROR_TABLE)


def stream_append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the accepted messages to a table in micro-batches, and return it."""
    with trial_on(spark, data_dir) as harness:
        classified = records.classify(harness.messages(batches=2), COVID, "payload")
        harness.run.start(
            classified,
            {"rows": ingest.make_row_writer(harness.warehouse, COVID, COVID_TABLE)},
        ).awaitTermination()
        return harness.warehouse.read(COVID_TABLE)


def stream_append_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the errors for rejected messages to an error table in micro-batches, and return it."""
    with trial_on(spark, data_dir) as harness:
        classified = records.classify(harness.messages(batches=2), COVID, "payload")
        harness.run.start(
            classified,
            {"errors": ingest.make_error_writer(harness.warehouse, ERROR_TABLE)},
        ).awaitTermination()
        return harness.warehouse.read(ERROR_TABLE)


def publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the business files and return each message's hex-encoded payload."""
    with trial_on(spark, data_dir) as harness:
        topic = topics.FolderTopic(f"{harness.warehouse.location}/topic")
        publish.publish_lines(spark, harness.files(BUSINESS), topic)
        return topic.backlog(spark).selectExpr("hex(payload) AS payload_hex")


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-load the COVID files with an explicit spec, and return the data and error table row counts."""
    with trial_on(spark, data_dir) as harness:
        load.ingest_batch(
            harness.warehouse,
            harness.files(COVID),
            COVID_TABLE,
            ERROR_TABLE,
            spec=COVID,
        )
        return _count_table_rows(harness.warehouse, COVID_TABLE, ERROR_TABLE)


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion into the default data and error tables, and return their row counts."""
    with trial_on(spark, data_dir) as harness:
        ingest.ingest_stream(
            harness.warehouse, harness.messages(batches=2), harness.run
        ).awaitTermination()
        return _count_table_rows(
            harness.warehouse, ingest.DEFAULT_STREAM_TABLE, load.DEFAULT_ERROR_TABLE
        )
