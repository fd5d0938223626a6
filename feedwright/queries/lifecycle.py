"""Table lifecycle jobs run on an archive: custom storage, cutover, deferred loads, migration, rollback and erasure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.sql import identifier
from feedwright.functions.times import utc
from feedwright.operators.records import accepted, classify, filter_rejected
from feedwright.operators.stack import union_with_labels, union_by_name
from feedwright.plans import erasure, requests
from feedwright.plans.load import ingest_batch, load_records
from feedwright.plans.merge import upsert_lines
from feedwright.plans.migration import promote_keys_to_columns
from feedwright.plans.waiting import load_with_deferred_reviews
from feedwright.queries.trial import (
    BUSINESS_TABLE,
    COVID_TABLE,
    ERROR_TABLE,
    REVIEW_TABLE,
    trial_on,
)
from feedwright.scratch import cached, snapshot
from feedwright.sinks.layout import Store
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.inline import inline_rows
from feedwright.specs import BUSINESS, COVID, REVIEW, WHOLE_NUMBER, Field
from feedwright.streaming import handover
from feedwright.streaming.ingest import ingest_stream


def load_into_own_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, upsert and stream into ORC tables and a JSON error table at custom paths, then count rows and nulls."""
    columns_by_table = {
        REVIEW_TABLE: REVIEW.columns,
        BUSINESS_TABLE: BUSINESS.columns,
        COVID_TABLE: COVID.columns,
    }
    with trial_on(spark, data_dir) as trial:
        location = trial.warehouse.location
        prefix = trial.warehouse.prefix
        stores = {
            table: Store("orc", {"compression": "zlib"}, f"{location}/own/{table}")
            for table in columns_by_table
        }
        stores[ERROR_TABLE] = Store(
            "json", {"compression": "gzip"}, f"{location}/own/errors"
        )
        warehouse = Warehouse(spark, location, prefix, stores)
        ingest_batch(warehouse, trial.files(REVIEW), REVIEW_TABLE, ERROR_TABLE)
        warehouse.append(trial.archive.table("stored_businesses"), BUSINESS_TABLE)
        upsert_lines(
            warehouse, trial.archive.lines(BUSINESS), BUSINESS_TABLE, ERROR_TABLE
        )
        ingest_stream(
            warehouse, trial.messages(), trial.run, COVID_TABLE, ERROR_TABLE
        ).awaitTermination()

    def read_row_stats(table: str, columns: list[str]) -> DataFrame:
        return (
            Warehouse(spark, location, f"later_{prefix}", stores)
            .read(table)
            .selectExpr(
                (
                    "business_id"
                    if "business_id" in columns
                    else "string(NULL) AS business_id"
                ),
                "regexp_extract(_metadata.file_name, '[.](orc|json|parquet)', 1) AS file_format",
                f"{' + '.join(f'int({identifier(column)} IS NULL)' for column in columns)} AS nulls",
            )
        )

    tables = {**columns_by_table, ERROR_TABLE: ["error"]}
    row_stats = union_with_labels(
        "sink",
        {
            table.rpartition(".")[2]: read_row_stats(table, columns)
            for table, columns in tables.items()
        },
    )
    return row_stats.groupBy("sink", "business_id", "file_format").agg(
        F.expr("count(*) AS stored_rows"), F.expr("sum(nulls) AS null_values")
    )


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from the COVID files, cut over to the stream without duplicating the overlap, and return the table."""
    with trial_on(spark, data_dir) as trial:
        handover.backfill(trial.warehouse, trial.files(COVID), COVID_TABLE, ERROR_TABLE)
        messages = trial.messages(batches=3)
        handover.cut_over_to_stream(
            trial.warehouse, messages, trial.run, COVID_TABLE, ERROR_TABLE
        ).awaitTermination()
        return trial.warehouse.read(COVID_TABLE).select("source", *COVID.columns)


def hold_reviews_until_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load August data in four runs, deferring reviews of unlisted businesses, and report when each was loaded."""
    arrival_run = 1 + sum(
        (F.col("landed_at") >= utc(2020, 8, day)).cast("int") for day in (8, 15, 22)
    )
    with trial_on(spark, data_dir) as trial:
        trial.warehouse.append(trial.archive.table("stored_businesses"), BUSINESS_TABLE)
        for run_number in (1, 2, 3, 4):
            new_lines = (
                trial.archive.lines(spec).where(arrival_run == run_number)
                for spec in (BUSINESS, REVIEW)
            )
            load_with_deferred_reviews(
                trial.warehouse,
                *new_lines,
                run_number,
                BUSINESS_TABLE,
                REVIEW_TABLE,
                "test.waiting",
            )
        reviews = union_by_name(
            map(trial.warehouse.read, (REVIEW_TABLE, "test.waiting"))
        )
        return reviews.select(
            "line_id", "review_id", "business_id", "arrived_run", "loaded_run"
        )


def migrate_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote two extra review keys to columns on 24 August, load later lines with them, and return the table."""
    before_migration = F.col("landed_at") < utc(2020, 8, 24)
    new_fields = [Field("client"), Field("batch no.", WHOLE_NUMBER, column="batch_no")]
    with trial_on(spark, data_dir) as trial:
        warehouse = trial.warehouse
        lines = trial.archive.lines(REVIEW)
        warehouse.append(trial.archive.table("stored_reviews"), REVIEW_TABLE)
        load_records(
            warehouse,
            classify(lines.where(before_migration), REVIEW),
            REVIEW,
            REVIEW_TABLE,
            ERROR_TABLE,
        )
        new_spec = promote_keys_to_columns(
            warehouse, REVIEW_TABLE, lines.where(before_migration), REVIEW, new_fields
        )
        load_records(
            warehouse,
            classify(lines.where(~before_migration), new_spec),
            new_spec,
            REVIEW_TABLE,
            ERROR_TABLE,
        )
        return warehouse.read(REVIEW_TABLE)


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all load requests, roll back the second, the fourth and the second again, and count rows before and after."""
    with trial_on(spark, data_dir) as trial:
        warehouse = trial.warehouse
        load_requests = trial.archive.table("load_requests")
        landing_dir = trial.land(
            union_by_name(
                trial.archive.table(f"{spec.name}_lines")
                for spec in (REVIEW, BUSINESS, COVID)
            )
        )
        outcomes = sorted(
            requests.run_requests(
                warehouse, load_requests, landing_dir, ledger="loads.ledger"
            ).collect()
        )

    successful_loads = [outcome for outcome in outcomes if outcome.status == "loaded"]
    id_columns = {outcome.error_table: "string(NULL)" for outcome in successful_loads}
    id_columns |= {
        outcome.target_table: f"{outcome.record_type}_id"
        for outcome in successful_loads
    }

    def read_record_ids() -> DataFrame:
        ids_by_table = {
            table: warehouse.read(table).selectExpr(f"{key} AS record_id")
            for table, key in id_columns.items()
        }
        return union_with_labels(
            "table_name",
            ids_by_table or {"": inline_rows(spark, [], "record_id STRING")},
        )

    ids_before = snapshot(read_record_ids())
    for outcome in outcomes[1:2] + outcomes[3:4] + outcomes[1:2]:
        requests.roll_back(warehouse, "loads.ledger", outcome.request_id)
    return (
        union_with_labels("time", {"before": ids_before, "after": read_record_ids()})
        .groupBy("table_name", "record_id")
        .agg(
            F.expr("count_if(time = 'before') AS rows_before"),
            F.expr("count_if(time = 'after') AS rows_after"),
        )
    )


def erase_user_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review, quarantine and ratings tables, apply user erasure requests, and report what was deleted."""
    with trial_on(spark, data_dir) as trial:
        warehouse = trial.warehouse
        archive = trial.archive
        with cached(archive.classified_lines(REVIEW, keep=["line"])) as classified:
            accepted_reviews = accepted(classified).select(*REVIEW.columns)
            warehouse.append(
                archive.table("stored_reviews").union(accepted_reviews), "reviews"
            )
            warehouse.append(
                filter_rejected(classified).selectExpr(
                    "line_id", "error", "line AS raw"
                ),
                "quarantine",
            )
        warehouse.append(
            erasure.compute_business_ratings(warehouse.read("reviews")), "ratings"
        )
        erasure_requests = archive.table("erasure_requests")
        return erasure.erase_users(
            warehouse, erasure_requests, "reviews", "quarantine", "ratings"
        ).report
