"""Erase user data from reviews, quarantined lines and derived ratings."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.execution import run_concurrently
from feedwright.functions.values import rating
from feedwright.operators.lookup import lookup_join
from feedwright.operators.stack import union_with_labels
from feedwright.scratch import snapshot
from feedwright.sinks.warehouse import Warehouse

_ID_TOKEN_PATTERN = "[A-Za-z0-9_-]+"

_logger = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """The result of an erasure. `report` has `table_name`, `subject_id`, `removed`, `remaining` and `avg_stars`.

    `leftovers` lists the paths of superseded table generations from other runs. They may still contain erased rows,
    so the erasure is not complete until their owner deletes them.
    """

    report: DataFrame
    leftovers: list[str]


def compute_business_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the review count (`reviews`) and average rating (`avg_stars`) for each business."""
    return reviews.groupBy("business_id").agg(
        F.expr("count(*) AS reviews"), F.avg(rating()).alias("avg_stars")
    )


def erase_users(
    warehouse: Warehouse,
    requests: DataFrame,
    review_table: str,
    quarantine_table: str,
    ratings_table: str,
) -> ErasureResult:
    """Erase each non-empty `user_id` in `requests` from the three tables, matching IDs exactly.

    A quarantined line (`line_id`, `raw`) is deleted if it contains the ID as a whole token. Ratings are recomputed
    before reviews are deleted, so a rerun completes an erasure that failed partway. The report covers every
    requested user for "reviews" and "quarantine", and every business with deleted reviews for "ratings".
    """
    users = snapshot(requests.select("user_id").where("user_id != ''").distinct())

    def filter_reviews_by_users(join_type: str) -> DataFrame:
        reviews = warehouse.read(review_table)
        return lookup_join(
            reviews, users, ["user_id"], by=["review_id"], how=join_type
        ).select(reviews.columns)

    def find_user_mentions() -> DataFrame:
        token = F.explode(
            F.array_distinct(F.regexp_extract_all("raw", F.lit(_ID_TOKEN_PATTERN), 0))
        )
        line_tokens = warehouse.read(quarantine_table).select(
            F.sha2("raw", 256).alias("digest"), token.alias("user_id")
        )
        return lookup_join(
            line_tokens, users, ["user_id"], by=["digest"], how="left_semi"
        )

    def count_user_records(
        reviews: DataFrame, mentions: DataFrame, count_column: str
    ) -> DataFrame:
        records = union_with_labels(
            "table_name",
            {
                "reviews": reviews.select("user_id"),
                "quarantine": mentions.select("user_id"),
            },
        )
        return records.groupBy("table_name", F.col("user_id").alias("subject_id")).agg(
            F.count("*").alias(count_column)
        )

    reviews_to_delete = snapshot(
        filter_reviews_by_users("left_semi").select("user_id", "business_id")
    )
    user_mentions = snapshot(find_user_mentions())
    removed_counts = snapshot(
        reviews_to_delete.groupBy("business_id").agg(F.expr("count(*) AS removed"))
    )
    retained_reviews = filter_reviews_by_users("left_anti")
    quarantined_lines = warehouse.read(quarantine_table)
    updated_ratings = compute_business_ratings(retained_reviews).join(
        removed_counts, "business_id", "left_semi"
    )
    warehouse.replace(
        warehouse.read(ratings_table)
        .join(removed_counts, "business_id", "left_anti")
        .unionByName(updated_ratings),
        ratings_table,
    )
    hashed_lines = quarantined_lines.withColumn("digest", F.sha2("raw", 256))
    retained_lines = lookup_join(
        hashed_lines,
        user_mentions.select("digest").distinct(),
        ["digest"],
        by=["line_id"],
        how="left_anti",
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(retained_reviews, review_table),
            lambda: warehouse.replace(retained_lines.drop("digest"), quarantine_table),
        ],
    )
    leftover_paths = [
        path
        for table in (review_table, quarantine_table, ratings_table)
        for path in warehouse.discard_superseded(table)
    ]
    if leftover_paths:
        _logger.warning(
            "erased rows may remain until these folders are deleted: %s",
            ", ".join(leftover_paths),
        )

    join_keys = ["table_name", "subject_id"]
    user_report = (
        users.selectExpr(
            "explode(array('reviews', 'quarantine')) AS table_name",
            "user_id AS subject_id",
        )
        .join(
            count_user_records(reviews_to_delete, user_mentions, "removed"),
            join_keys,
            "left",
        )
        .join(
            count_user_records(
                filter_reviews_by_users("left_semi"), find_user_mentions(), "remaining"
            ),
            join_keys,
            "left",
        )
    )
    business_report = removed_counts.join(
        warehouse.read(ratings_table), "business_id", "left"
    ).selectExpr(
        "'ratings' AS table_name",
        "business_id AS subject_id",
        "removed",
        "reviews AS remaining",
        "avg_stars",
    )
    report = user_report.unionByName(business_report, allowMissingColumns=True).fillna(
        {"removed": 0, "remaining": 0}
    )
    return ErasureResult(snapshot(report), leftover_paths)
