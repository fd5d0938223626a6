"""Queries that run upserts, table maintenance and derived table builds on an archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.times import utc
from feedwright.functions.values import flatten_listing
from feedwright.plans import marts, merge, upkeep
from feedwright.plans.load import load_records
from feedwright.queries.trial import BUSINESS_TABLE, ERROR_TABLE, REVIEW_TABLE, trial_on
from feedwright.scratch import checkpoint_eagerly, new_folder
from feedwright.sources.archive import Archive
from feedwright.specs import BUSINESS, COVID, REVIEW


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming reviews into the stored ones, and return the table with each row's merge action."""
    with trial_on(spark, data_dir) as harness:
        harness.warehouse.append(harness.archive.table("stored_reviews"), REVIEW_TABLE)
        merge.upsert_lines(
            harness.warehouse, harness.archive.lines(REVIEW), REVIEW_TABLE
        )
        return harness.warehouse.read(REVIEW_TABLE).select(*REVIEW.columns, "action")


def upsert_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listings that landed on or after 15 August, then the older ones, and return the table."""
    is_recent = F.col("landed_at") >= utc(2020, 8, 15)
    with trial_on(spark, data_dir) as harness:
        harness.warehouse.append(
            harness.archive.table("stored_businesses"), BUSINESS_TABLE
        )
        for predicate in (is_recent, ~is_recent):
            merge.upsert_lines(
                harness.warehouse,
                harness.archive.lines(BUSINESS).where(predicate),
                BUSINESS_TABLE,
            )
        return harness.warehouse.read(BUSINESS_TABLE).select(
            *flatten_listing(), "source_line_id"
        )


def business_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every listing version to an SCD Type 2 history table, and return its main columns."""
    with trial_on(spark, data_dir) as harness:
        stored = harness.archive.table("stored_businesses")
        incoming = harness.archive.accepted_lines(BUSINESS)
        harness.warehouse.replace(
            merge.build_version_history(stored, incoming, BUSINESS),
            "test.business_history",
        )
        version_columns = [
            "version",
            "source_line_id",
            "valid_from",
            "valid_to",
            "is_current",
        ]
        return harness.warehouse.read("test.business_history").select(
            "business_id",
            *version_columns,
            "name",
            "address",
            "stars",
            "review_count",
            "is_open"
        )


def business_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the incoming files would make to the stored listings."""
    archive = Archive(spark, data_dir)
    return merge.find_field_changes(
        archive.table("stored_businesses"), archive.accepted_lines(BUSINESS), BUSINESS
    )


def compact_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming reviews to the stored ones, compact the table to drop exact duplicates, and return it."""
    with trial_on(spark, data_dir) as harness:
        harness.warehouse.append(harness.archive.table("stored_reviews"), REVIEW_TABLE)
        load_records(
            harness.warehouse,
            harness.archive.classified_lines(REVIEW),
            REVIEW,
            REVIEW_TABLE,
            ERROR_TABLE,
        )
        upkeep.compact_table(harness.warehouse, REVIEW_TABLE)
        return harness.warehouse.read(REVIEW_TABLE)


def append_reviews_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming reviews to a month-partitioned table, and return monthly row counts before and after."""
    with trial_on(spark, data_dir) as harness:
        warehouse = harness.warehouse
        upkeep.append_by_month(
            warehouse, harness.archive.table("stored_reviews"), REVIEW_TABLE
        )
        stored_by_month = warehouse.read(REVIEW_TABLE).groupBy("review_month")
        counts_before = checkpoint_eagerly(
            stored_by_month.agg(F.expr("count(*) AS rows_before"))
        )
        upkeep.load_by_month(warehouse, harness.archive.lines(REVIEW), REVIEW_TABLE)
        return (
            warehouse.read(REVIEW_TABLE)
            .groupBy("review_month")
            .agg(
                F.expr("count(*) AS rows_after"),
                F.expr("min(written_at) AS first_written"),
                F.expr("max(written_at) AS last_written"),
            )
            .join(counts_before, "review_month", "left")
            .fillna({"rows_before": 0})
            .withColumn("rows_added", F.expr("rows_after - rows_before"))
            .select(
                "review_month",
                "rows_before",
                "rows_added",
                "rows_after",
                "first_written",
                "last_written",
            )
        )


def export_businesses_as_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored listings as JSON Lines files, and return the lines read back from them."""
    listings = Archive(spark, data_dir).table("stored_businesses")
    lines = upkeep.export_json_lines(listings, BUSINESS, new_folder(spark, "export"))
    return lines.selectExpr(
        "business_id",
        "size(filter(json_values, value -> value IS NULL)) AS null_keys",
        "line",
    )


def load_enriched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews into a wide table with their business's current listing, and return its main columns."""
    with trial_on(spark, data_dir) as harness:
        reviews = harness.archive.lines(REVIEW)
        businesses = harness.archive.lines(BUSINESS)
        stored = harness.archive.table("stored_businesses")
        marts.load_reviews_with_listings(
            harness.warehouse, reviews, businesses, stored, "test.wide"
        )
        listing_columns = [
            "listing_source",
            "business_name",
            "city",
            "state",
            "categories",
            "is_open",
        ]
        review_columns = ["line_id", "review_id", "user_id", "business_id", "stars"]
        return harness.warehouse.read("test.wide").select(
            *review_columns, *listing_columns
        )


def build_business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the business overview table from all three feeds, and return it."""
    with trial_on(spark, data_dir) as harness:
        marts.rebuild_overview(
            harness.warehouse,
            stored_businesses=harness.archive.table("stored_businesses"),
            business_lines=harness.archive.lines(BUSINESS),
            stored_reviews=harness.archive.table("stored_reviews"),
            review_lines=harness.archive.lines(REVIEW),
            messages=harness.archive.messages(),
            table="test.overview",
        )
        return harness.warehouse.read("test.overview")


def covid_typed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the COVID lines into a table with typed boolean and timestamp columns, and return it."""
    with trial_on(spark, data_dir) as harness:
        marts.load_typed_notices(
            harness.warehouse, harness.archive.lines(COVID), "test.covid_features"
        )
        return harness.warehouse.read("test.covid_features")


def reviews_with_covid_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each incoming review to the notice in effect for its business at review time."""
    archive = Archive(spark, data_dir)
    return marts.join_notices_as_of(
        archive.accepted_lines(REVIEW), archive.accepted_messages()
    )
