"""Analytical reports over an archive's stored tables."""

from pyspark.sql import DataFrame, SparkSession

from feedwright.analytics import covid, hours, network, places, ratings, users
from feedwright.sources.archive import Archive


def _read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("stored_businesses")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("stored_reviews")


def _notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("stored_covid")


def opening_hours_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed opening interval per business and weekday."""
    return hours.opening_intervals(_read_businesses(spark, data_dir))


def open_businesses_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open businesses by state and hour of the week."""
    return hours.count_open_by_hour(_read_businesses(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business count, review count and mean rating per category."""
    return ratings.summarize_by_category(
        _read_businesses(spark, data_dir), _reviews(spark, data_dir)
    )


def business_rating_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing's reported review statistics with the loaded reviews."""
    return ratings.reconcile_listing_ratings(
        _read_businesses(spark, data_dir), _reviews(spark, data_dir)
    )


def top_businesses_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated open businesses in each city."""
    return ratings.top_rated_by_city(
        _read_businesses(spark, data_dir), _reviews(spark, data_dir)
    )


def most_useful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top three reviews by useful votes."""
    return ratings.most_useful(_reviews(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by business and month, with a twelve-month moving average rating."""
    return ratings.monthly_trend(_reviews(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with unusually high review volume for each business."""
    return ratings.detect_review_bursts(_reviews(spark, data_dir))


def review_word_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings for each word in the review text."""
    return ratings.by_word(_reviews(spark, data_dir))


def covid_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses that announce each highlight and virtual service."""
    return covid.count_offerings(_notices(spark, data_dir))


def covid_adoption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of businesses that offer delivery or takeout, by city, by state and in all."""
    return covid.delivery_adoption(
        _read_businesses(spark, data_dir), _notices(spark, data_dir)
    )


def covid_daily_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count temporarily closed, newly closed and reopened businesses by state and day."""
    archive = Archive(spark, data_dir)
    return covid.daily_closures(
        archive.accepted_messages(), archive.table("stored_businesses")
    )


def covid_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reviews from mid-March to July 2020 year over year, for businesses with and without delivery."""
    return covid.review_impact(
        _read_businesses(spark, data_dir),
        _notices(spark, data_dir),
        _reviews(spark, data_dir),
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity, ratings and home state."""
    return users.build_user_profiles(
        _reviews(spark, data_dir), _read_businesses(spark, data_dir)
    )


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention by first-review cohort."""
    return users.cohort_retention(_reviews(spark, data_dir))


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's competitor count within 500 metres and the distance to the nearest one."""
    return places.count_competitors(_read_businesses(spark, data_dir))


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate listings that describe the same place under different ids."""
    return places.find_duplicate_groups(_read_businesses(spark, data_dir))


def business_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify commercial districts as dense clusters of businesses."""
    return places.cluster_districts(_read_businesses(spark, data_dir))


def co_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, return the five others that share the most reviewers with it."""
    return network.top_co_reviewed(network.visits(_reviews(spark, data_dir)))


def business_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's PageRank in the user-business graph."""
    return network.compute_pagerank(network.visits(_reviews(spark, data_dir)))


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's star rating, adjusted for reviewer bias."""
    return network.adjusted_ratings(_reviews(spark, data_dir))
