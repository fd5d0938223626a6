"""Query-ready data marts built directly from the raw feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import closed_until, review_timestamp
from feedwright.functions.values import parse_boolean, rating, says_something
from feedwright.operators.asof import asof_join
from feedwright.operators.current import current_records
from feedwright.operators.lookup import lookup_join
from feedwright.operators.ranking import (
    LINE_VERSION_COLUMNS,
    MESSAGE_VERSION_COLUMNS,
    latest_per_key,
)
from feedwright.operators.records import accepted, classify
from feedwright.operators.stack import union_by_name
from feedwright.plans.load import DEFAULT_ERROR_TABLE, append_errors
from feedwright.scratch import cached
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import BUSINESS, COVID, COVID_FLAGS, REVIEW

_FEATURE_NAMES = ("delivery", "delivery_partner", "call_to_action", "request_quote")


def load_reviews_with_listings(
    warehouse: Warehouse,
    review_lines: DataFrame,
    business_lines: DataFrame,
    stored_businesses: DataFrame,
    table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
) -> None:
    """Enrich each accepted review with its current business listing and append it to `table`.

    `listing_source` is "incoming" or "stored" depending on the listing's origin, or "none" if there is no match.
    """
    listing_columns = ["business_id", "name", "city", "state", "categories", "is_open"]
    with (
        cached(classify(review_lines.select("line_id", "line"), REVIEW)) as reviews,
        cached(
            classify(business_lines, BUSINESS).select(
                *listing_columns, *LINE_VERSION_COLUMNS, "error"
            )
        ) as businesses,
    ):
        listings = current_records(
            stored_businesses.select(*listing_columns),
            accepted(businesses),
            "business_id",
        ).selectExpr(
            "if(line_id IS NULL, 'stored', 'incoming') AS listing_source",
            *listing_columns,
        )
        enriched_reviews = lookup_join(
            accepted(reviews), listings, ["business_id"], by=["line_id"]
        )
        warehouse.append(
            enriched_reviews.withColumnRenamed("name", "business_name").fillna(
                {"listing_source": "none"}
            ),
            table,
        )
        append_errors(
            warehouse,
            union_by_name(feed.select("error") for feed in (reviews, businesses)),
            error_table,
        )


def rebuild_overview(
    warehouse: Warehouse,
    *,
    stored_businesses: DataFrame,
    business_lines: DataFrame,
    stored_reviews: DataFrame,
    review_lines: DataFrame,
    messages: DataFrame,
    table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
) -> None:
    """Overwrite `table` with one row per current business: its listing, review statistics and latest notice."""
    listing_columns = ["business_id", "name", "city", "state", "is_open"]
    review_columns = [
        "review_id",
        "business_id",
        rating().alias("rating"),
        review_timestamp().alias("written_at"),
    ]
    notice_columns = ["business_id", "delivery_or_takeout", "Covid_Banner"]
    with (
        cached(
            classify(business_lines, BUSINESS).select(
                *listing_columns, *LINE_VERSION_COLUMNS, "error"
            )
        ) as businesses,
        cached(
            classify(review_lines, REVIEW).select(
                *review_columns, *LINE_VERSION_COLUMNS, "error"
            )
        ) as reviews,
        cached(
            classify(messages, COVID, "payload").select(
                *notice_columns, *MESSAGE_VERSION_COLUMNS, "error"
            )
        ) as notices,
    ):
        review_stats = (
            current_records(
                stored_reviews.select(*review_columns), accepted(reviews), "review_id"
            )
            .groupBy("business_id")
            .agg(
                F.expr("count(*) AS reviews"),
                F.expr("avg(rating) AS avg_stars"),
                F.expr("max(written_at) AS last_review_at"),
            )
        )
        latest_notices = latest_per_key(
            accepted(notices), ["business_id"], MESSAGE_VERSION_COLUMNS
        )
        overview = (
            current_records(
                stored_businesses.select(*listing_columns),
                accepted(businesses),
                "business_id",
            )
            .select(*listing_columns)
            .join(review_stats, "business_id", "left")
            .join(
                latest_notices.selectExpr(*notice_columns, "published_at AS notice_at"),
                "business_id",
                "left",
            )
        )
        warehouse.replace(overview.fillna({"reviews": 0}), table)
        append_errors(
            warehouse,
            union_by_name(
                feed.select("error") for feed in (businesses, reviews, notices)
            ),
            error_table,
        )


def load_typed_notices(
    warehouse: Warehouse,
    lines: DataFrame,
    table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
) -> None:
    """Append COVID lines to `table` with parsed booleans, timestamps and nulls. Rows with unparseable values are kept."""
    typed_notices = classify(lines, COVID).select(
        "line_id",
        "business_id",
        *(
            parse_boolean(column).alias(name)
            for column, name in zip(COVID_FLAGS, _FEATURE_NAMES, strict=True)
        ),
        F.when(says_something("Covid_Banner"), F.col("Covid_Banner")).alias("banner"),
        says_something("Temporary_Closed_Until").alias("closure_announced"),
        closed_until().alias("closed_until"),
        "error",
    )
    with cached(typed_notices):
        warehouse.append(accepted(typed_notices), table)
        append_errors(warehouse, typed_notices, error_table)


def join_notices_as_of(reviews: DataFrame, notices: DataFrame) -> DataFrame:
    """Join each accepted review to its business's latest notice as of the review timestamp."""
    return asof_join(
        reviews.select(
            "line_id",
            "review_id",
            "business_id",
            review_timestamp().alias("written_at"),
        ),
        notices.select(
            "business_id",
            *MESSAGE_VERSION_COLUMNS,
            "delivery_or_takeout",
            "Temporary_Closed_Until",
        ),
        "business_id",
        ("written_at", "line_id"),
        MESSAGE_VERSION_COLUMNS,
    ).drop("published_at")
