"""Data quality audits of an archive's feeds and tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.stack import union_with_labels, union_by_name
from feedwright.quality import delivery, drift, outcomes, profile, sketches
from feedwright.queries.trial import trial_on
from feedwright.scratch import checkpoint_eagerly, new_folder
from feedwright.sources.archive import Archive
from feedwright.sources.files import write_lines
from feedwright.specs import BUSINESS, COVID, REVIEW

_FEEDS = [REVIEW, BUSINESS, COVID]
_RAW_TABLES = {
    "review_lines": (REVIEW, "line"),
    "business_lines": (BUSINESS, "line"),
    "covid_lines": (COVID, "line"),
    "covid_messages": (COVID, "payload"),
}


def ingest_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each raw table by outcome: accepted, or the rejection reason."""
    archive = Archive(spark, data_dir)
    counts = {
        name: outcomes.count_outcomes(archive.spread(name), *spec_and_column)
        for name, spec_and_column in _RAW_TABLES.items()
    }
    return union_with_labels("source", counts)


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted reviews and listings with invalid stars, dates, counts, coordinates or hours."""
    archive = Archive(spark, data_dir)
    rules = {REVIEW: outcomes.review_rules(), BUSINESS: outcomes.business_rules()}
    violations = {
        spec.name: outcomes.count_rule_violations(
            archive.accepted_lines(spec), rules[spec]
        )
        for spec in rules
    }
    return union_with_labels("feed", violations)


def find_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business ids referenced by reviews or COVID notices that have no stored or incoming listing."""
    archive = Archive(spark, data_dir)
    return outcomes.find_orphan_business_ids(
        listings=union_by_name(
            [archive.table("stored_businesses"), archive.accepted_lines(BUSINESS)]
        ),
        reviews=union_by_name(
            [archive.table("stored_reviews"), archive.accepted_lines(REVIEW)]
        ),
        notices=archive.accepted_messages(),
    )


def sample_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of the review lines per outcome, write them as loadable files, and return the sample."""
    sample = checkpoint_eagerly(
        outcomes.sample_by_outcome(Archive(spark, data_dir).lines(REVIEW), REVIEW)
    )
    write_lines(sample, new_folder(spark, "sample"))
    return sample


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file in the same feed under a different name."""
    archive = Archive(spark, data_dir)
    return delivery.find_duplicate_files(
        union_with_labels(
            "feed", {spec.name: archive.table(f"{spec.name}_lines") for spec in _FEEDS}
        )
    )


def reconcile_published_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each distinct line in the COVID files reached the topic as many times as it was sent."""
    archive = Archive(spark, data_dir)
    return delivery.reconcile_lines_with_messages(
        archive.table("covid_lines"), archive.table("covid_messages")
    )


def review_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between review event time and arrival time per landing day."""
    return delivery.compute_arrival_lag(Archive(spark, data_dir).accepted_lines(REVIEW))


def message_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lateness of out-of-order messages per publish day."""
    return delivery.compute_message_lateness(
        Archive(spark, data_dir).table("covid_messages")
    )


def key_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which top-level keys in each feed are new, absent or null, and when they were first and last seen."""
    archive = Archive(spark, data_dir)
    return drift.detect_key_drift(
        union_with_labels("feed", {spec.name: archive.lines(spec) for spec in _FEEDS}),
        _FEEDS,
    )


def discover_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type that occurs in the business feed."""
    return drift.discover_schema(Archive(spark, data_dir).lines(BUSINESS))


def profile_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and lengths for every column of the three stored tables."""
    archive = Archive(spark, data_dir)
    table_names = ("stored_reviews", "stored_businesses", "stored_covid")
    return union_with_labels(
        "table_name",
        {name: profile.profile_columns(archive.table(name)) for name in table_names},
    )


def approx_record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record size quantiles for each raw table."""
    archive = Archive(spark, data_dir)
    sizes = {
        name: archive.table(name).select(outcomes.record_size(column).alias("size"))
        for name, (_, column) in _RAW_TABLES.items()
    }
    return sketches.estimate_size_quantiles(union_with_labels("source", sizes))


def approx_hot_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which businesses account for at least 0.2% of the accepted review lines or messages."""
    archive = Archive(spark, data_dir)
    sources = {
        "review_lines": archive.accepted_lines(REVIEW),
        "covid_messages": archive.accepted_messages(),
    }
    return sketches.find_hot_businesses(union_with_labels("source", sources))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save user sketches by state and year, and use them to estimate distinct users at every aggregation level."""
    with trial_on(spark, data_dir) as trial:
        reviews = trial.archive.table("stored_reviews")
        businesses = trial.archive.table("stored_businesses")
        sketches.append_reviewer_sketches(
            trial.warehouse, reviews, businesses, "test.user_sketches"
        )
        return sketches.estimate_distinct_reviewers(
            trial.warehouse.read("test.user_sketches")
        )


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored review ids, and use it to flag incoming reviews that may already be loaded."""
    with trial_on(spark, data_dir) as trial:
        sketches.save_id_bloom_filter(
            trial.warehouse, trial.archive.table("stored_reviews"), "test.loaded_ids"
        )
        return sketches.probe_id_bloom_filter(
            trial.archive.accepted_lines(REVIEW),
            trial.warehouse.read("test.loaded_ids"),
        )
