"""User analytics, derived from reviews because the feeds have no user records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import review_timestamp, review_date
from feedwright.functions.values import rating
from feedwright.operators.current import deduplicate
from feedwright.operators.lookup import lookup_join


def build_user_profiles(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Summarize each user's activity and ratings. `home_state` is the state in which they wrote the most reviews."""
    measures = [
        "useful",
        rating().alias("rating"),
        review_timestamp().alias("written_at"),
    ]
    unique_reviews = deduplicate(
        reviews, "review_id", "user_id", "business_id", *measures
    )
    business_states = deduplicate(businesses, "business_id", "state")
    reviews_with_state = lookup_join(
        unique_reviews,
        business_states,
        ["business_id"],
        by=["review_id"],
        skewed_like=reviews,
    )
    user_state_stats = reviews_with_state.groupBy("user_id", "state").agg(
        F.expr("count(*) AS reviews"),
        F.expr("count(DISTINCT business_id) AS businesses"),
        F.expr("count(rating) AS rated"),
        F.expr("sum(rating) AS star_total"),
        F.expr("sum(CAST(greatest(useful, 0) AS DECIMAL(20))) AS useful_votes"),
        F.expr("min(written_at) AS first_review_at"),
        F.expr("max(written_at) AS last_review_at"),
    )
    return user_state_stats.groupBy("user_id").agg(
        F.expr("sum(reviews) AS reviews"),
        F.expr("sum(businesses) AS businesses"),
        F.expr("try_divide(sum(star_total), sum(rated)) AS avg_stars"),
        F.expr("try_cast(sum(useful_votes) AS BIGINT) AS useful_votes"),
        F.expr("min(first_review_at) AS first_review_at"),
        F.expr("max(last_review_at) AS last_review_at"),
        F.expr(
            "min_by(state, struct(-reviews, state)) FILTER (WHERE state IS NOT NULL) AS home_state"
        ),
    )


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first review.

    Each user is aggregated to a set of active months, so its size is bounded by the date range, not by review volume.
    """
    active_months = reviews.groupBy("user_id").agg(
        F.collect_set(F.trunc(review_date(), "month")).alias("months")
    )
    return (
        active_months.selectExpr(
            "array_min(months) AS cohort_month", "explode(months) AS month"
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.expr("count(*) AS active_users"))
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_month) AS cohort_users"
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )
