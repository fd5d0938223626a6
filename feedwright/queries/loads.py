"""Batch load and publishing jobs run on an archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.times import utc
from feedwright.functions.values import flatten_listing
from feedwright.operators.stack import union_with_labels, union_by_name
from feedwright.plans import gate, recovery, requests
from feedwright.plans.capture import ingest_raw_lines
from feedwright.plans.load import ingest_batch
from feedwright.plans.publish import publish_lines
from feedwright.plans.salvage import salvage_lines
from feedwright.queries.trial import (
    BUSINESS_TABLE,
    COVID_TABLE,
    ERROR_TABLE,
    REVIEW_TABLE,
    trial_on,
)
from feedwright.scratch import snapshot
from feedwright.sources.archive import Archive
from feedwright.sources.topics import FolderTopic
from feedwright.specs import BUSINESS, COVID, REVIEW
from feedwright.streaming.ingest import ingest_stream
from feedwright.streaming.landing import load_new_files


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review files into a new table, and return that table."""
    with trial_on(spark, data_dir) as trial:
        ingest_batch(trial.warehouse, trial.files(REVIEW), REVIEW_TABLE, ERROR_TABLE)
        return trial.warehouse.read(REVIEW_TABLE)


def ingest_business_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business files into the default tables, and return the listings with their hours flattened."""
    with trial_on(spark, data_dir) as trial:
        ingest_batch(trial.warehouse, trial.files(BUSINESS))
        return trial.warehouse.read(BUSINESS_TABLE).select(*flatten_listing())


def ingest_shared_error_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two batch loads and a streaming load with a shared error table, and count its rows by error text."""
    with trial_on(spark, data_dir) as trial:
        ingest_batch(trial.warehouse, trial.files(REVIEW), REVIEW_TABLE, ERROR_TABLE)
        messages = trial.messages()
        ingest_stream(
            trial.warehouse, messages, trial.run, COVID_TABLE, ERROR_TABLE
        ).awaitTermination()
        ingest_batch(
            trial.warehouse, trial.files(BUSINESS), BUSINESS_TABLE, ERROR_TABLE
        )
        return (
            trial.warehouse.read(ERROR_TABLE)
            .groupBy("error")
            .agg(F.expr("count(*) AS error_rows"))
        )


def ingest_rerun_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the review files to the stored reviews twice, and count total and distinct rows per review id."""
    with trial_on(spark, data_dir) as trial:
        trial.warehouse.append(trial.archive.table("stored_reviews"), REVIEW_TABLE)
        files = trial.files(REVIEW)
        for _ in range(2):
            ingest_batch(trial.warehouse, files, REVIEW_TABLE, ERROR_TABLE)
        return (
            trial.warehouse.read(REVIEW_TABLE)
            .withColumn("text", F.sha2("text", 256))
            .groupBy(*REVIEW.columns)
            .agg(F.expr("count(*) AS copies"))
            .groupBy("review_id")
            .agg(F.expr("sum(copies) AS copies"), F.expr("count(*) AS versions"))
        )


def run_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every archived load request against a landing directory with all three feeds, and report each outcome."""
    with trial_on(spark, data_dir) as trial:
        landing_dir = trial.land(
            union_by_name(
                trial.archive.table(f"{spec.name}_lines")
                for spec in (REVIEW, BUSINESS, COVID)
            )
        )
        return requests.run_requests(
            trial.warehouse, trial.archive.table("load_requests"), landing_dir
        )


def load_with_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load review files with at most 20% rejected lines, quarantine the others, and return the file audit table."""
    with trial_on(spark, data_dir) as trial:
        gate.load_audited_files(
            trial.warehouse,
            trial.archive.lines(REVIEW),
            REVIEW_TABLE,
            "test.held",
            "test.audit",
        )
        return trial.warehouse.read("test.audit")


def load_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load on 10 and 20 August and twice after all files have landed, and return its ledger."""
    run_times = [utc(2020, 8, 10), utc(2020, 8, 20)]
    with trial_on(spark, data_dir) as trial:
        lines = trial.archive.table("review_lines")
        runs_before_arrival = sum(
            (F.min("landed_at") >= run_time).cast("int") for run_time in run_times
        )
        arrivals = snapshot(
            lines.groupBy("file_path").agg(
                (runs_before_arrival + 1).alias("first_seen_by")
            )
        )
        for run_number in (1, 2, 3, 4):
            if run_number < 4:
                new_files = arrivals.where(f"first_seen_by = {run_number}")
                landing_dir = trial.land(
                    lines.join(new_files, "file_path", "left_semi")
                )
            load_new_files(
                trial.warehouse,
                landing_dir,
                trial.run,
                REVIEW_TABLE,
                "test.ledger",
                run_number=run_number,
            ).awaitTermination()
        return trial.warehouse.read("test.ledger")


def capture_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw business lines from a landing directory, and count lines, distinct line ids and bytes per file."""
    with trial_on(spark, data_dir) as trial:
        landing_dir = trial.land(trial.archive.table("business_lines"))
        trial.warehouse.append(ingest_raw_lines(spark, landing_dir), "test.captured")
        return (
            trial.warehouse.read("test.captured")
            .groupBy("file_path")
            .agg(
                F.expr("count(*) AS lines"),
                F.expr("count(DISTINCT line_id) AS line_ids"),
                F.expr("sum(octet_length(line)) AS bytes"),
            )
        )


def publish_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the COVID files to a new topic, and count its messages by payload."""
    with trial_on(spark, data_dir) as trial:
        topic = FolderTopic(f"{trial.warehouse.location}/topic")
        publish_lines(spark, trial.files(COVID), topic)
        return (
            topic.backlog(spark)
            .groupBy(F.expr("CAST(payload AS STRING) AS payload_text"))
            .agg(F.expr("count(*) AS messages"))
            .selectExpr(
                "payload_text",
                "bigint(octet_length(payload_text)) AS payload_bytes",
                "messages",
            )
        )


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected review and business lines, and return the quarantine table."""
    with trial_on(spark, data_dir) as trial:
        feeds = {spec: trial.archive.lines(spec) for spec in (REVIEW, BUSINESS)}
        recovery.quarantine_lines(trial.warehouse, feeds, "test.quarantine")
        return trial.warehouse.read("test.quarantine")


def rescue_extra_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save keys not declared in the review and business specs to a side table, and return that table."""
    with trial_on(spark, data_dir) as trial:
        feeds = {spec: trial.archive.lines(spec) for spec in (REVIEW, BUSINESS)}
        recovery.append_extra_keys(trial.warehouse, feeds, "test.extra_keys")
        return trial.warehouse.read("test.extra_keys")


def replay_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages rejected for a missing key with normalized key names, and return the outcome of each."""
    with trial_on(spark, data_dir) as trial:
        return recovery.replay_with_normalized_keys(
            trial.warehouse, trial.archive.messages(), COVID_TABLE, "test.quarantine"
        )


def salvage_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what can be recovered from review and business lines that are not a single valid JSON object."""
    archive = Archive(spark, data_dir)
    return union_with_labels(
        "feed",
        {
            spec.name: salvage_lines(archive.lines(spec), spec)
            for spec in (REVIEW, BUSINESS)
        },
    )
