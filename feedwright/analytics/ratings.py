"""Ratings by business, category and city, and over time.

Reviews are pre-aggregated to one row per business, or per business and period, before any join or window. This
avoids skew in those steps when one business has most of the reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import category_list, folded, words
from feedwright.functions.times import review_date
from feedwright.functions.values import is_rated, rating
from feedwright.operators.current import deduplicate, deduplicate_by_id
from feedwright.operators.ranking import top_n_per_group


def _review_totals(reviews: DataFrame) -> DataFrame:
    return (
        deduplicate(reviews, "review_id", "business_id", rating().alias("rating"))
        .groupBy("business_id")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("count(rating) AS rated"),
            F.expr("sum(rating) AS star_total"),
            F.expr("avg(rating) AS avg_stars"),
        )
    )


def summarize_by_category(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the business count, open business count, review count and average stars per category."""
    return (
        deduplicate_by_id(businesses, "business_id", "is_open", "categories")
        .join(_review_totals(reviews), "business_id", "left")
        .withColumn("category", F.explode(category_list()))
        .groupBy("category")
        .agg(
            F.expr("count(*) AS businesses"),
            F.expr("count_if(is_open = 1) AS open_businesses"),
            F.expr("coalesce(sum(reviews), 0) AS reviews"),
            F.expr("try_divide(sum(star_total), sum(rated)) AS avg_stars"),
        )
    )


def reconcile_listing_ratings(
    businesses: DataFrame, reviews: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Compare each listing's reported stars and review count with those computed from its loaded reviews."""
    return (
        deduplicate_by_id(businesses, "business_id", "stars", "review_count")
        .join(_review_totals(reviews), "business_id", "left")
        .fillna({"reviews": 0})
        .select(
            "business_id",
            F.expr("stars AS listed_stars"),
            F.expr("review_count AS listed_reviews"),
            F.expr("reviews AS loaded_reviews"),
            F.expr("avg_stars AS loaded_stars"),
            F.expr(
                "if(review_count >= 0, review_count - reviews, NULL) AS missing_reviews"
            ),
            (F.abs(rating() - F.col("avg_stars")) > tolerance).alias("stars_disagree"),
        )
    )


def top_rated_by_city(
    businesses: DataFrame, reviews: DataFrame, top_n: int = 10, min_rated: int = 5
) -> DataFrame:
    """Return the top-rated open businesses per state and city, among those with at least `min_rated` rated reviews."""
    listings = deduplicate_by_id(
        businesses.where("is_open = 1"),
        "business_id",
        "name",
        "state",
        folded("city").alias("city"),
    )
    candidates = listings.join(
        _review_totals(reviews).where(f"rated >= {min_rated}"), "business_id"
    )
    ranked = top_n_per_group(
        candidates, ["state", "city"], "avg_stars DESC, rated DESC, business_id", top_n
    )
    return ranked.select(
        "state", "city", "position", "business_id", "name", "rated", "avg_stars"
    )


def most_useful(reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each business's `top_n` reviews by useful votes, including their full text."""
    output_cols = ["review_id", "user_id", "stars", "useful", "text"]
    useful_reviews = deduplicate(
        reviews.where("useful >= 1"), *output_cols, "business_id"
    )
    ranked = top_n_per_group(
        useful_reviews, ["business_id"], "useful DESC, review_id", top_n
    )
    return ranked.select("business_id", "position", *output_cols)


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Aggregate rated reviews per business and month: count, average, running count and rolling 12-month average."""
    month_start = F.trunc(review_date(), "month").alias("month_start")
    rated_reviews = deduplicate(
        reviews.where(is_rated()), "review_id", "business_id", "stars", month_start
    )
    monthly_totals = (
        rated_reviews.where("month_start IS NOT NULL")
        .groupBy("business_id", "month_start")
        .agg(F.expr("count(*) AS reviews"), F.expr("sum(stars) AS star_total"))
    )
    window_spec = (
        "PARTITION BY business_id ORDER BY year(month_start) * 12 + month(month_start)"
    )
    rolling_window = f"OVER ({window_spec} RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)"
    return monthly_totals.selectExpr(
        "business_id",
        "month_start",
        "reviews",
        "star_total / reviews AS avg_stars",
        f"sum(reviews) OVER ({window_spec}) AS reviews_to_date",
        f"sum(star_total) {rolling_window} / sum(reviews) {rolling_window} AS avg_stars_12m",
    )


def detect_review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 5, lookback_days: int = 30
) -> DataFrame:
    """Find days when a business got at least `min_reviews` and `factor` times its daily average over `lookback_days`."""
    review_day = review_date().alias("review_day")
    dated_reviews = deduplicate(
        reviews,
        "review_id",
        "business_id",
        "user_id",
        rating().alias("rating"),
        review_day,
    )
    daily_stats = (
        dated_reviews.where("review_day IS NOT NULL")
        .groupBy("business_id", "review_day")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("count(DISTINCT user_id) AS users"),
            F.expr("avg(rating) AS avg_stars"),
        )
    )
    lookback_window = f"PARTITION BY business_id ORDER BY unix_date(review_day) RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    return daily_stats.selectExpr(
        "business_id",
        "review_day",
        "reviews",
        f"coalesce(sum(reviews) OVER ({lookback_window}), 0) AS prior_reviews",
        "users",
        "avg_stars",
    ).where(
        f"reviews >= {min_reviews} AND reviews * {lookback_days} >= prior_reviews * {factor}"
    )


def by_word(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Return the review count, average stars and share rated 2 or less per word in at least `min_reviews` rated reviews."""
    return (
        deduplicate(reviews.where(is_rated()), "review_id", "stars", "text")
        .select("stars", F.explode(F.array_distinct(words("text"))).alias("word"))
        .groupBy("word")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("avg(stars) AS avg_stars"),
            F.expr("count_if(stars <= 2) / count(*) AS low_share"),
        )
        .where(f"reviews >= {min_reviews}")
    )
