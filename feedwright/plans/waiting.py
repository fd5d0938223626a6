"""Defer loading reviews until their business listing arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.execution import run_concurrently
from feedwright.operators.current import deduplicate
from feedwright.operators.lookup import lookup_join
from feedwright.operators.records import accepted, classify
from feedwright.plans.load import DEFAULT_ERROR_TABLE, append_errors, load_records
from feedwright.scratch import cached
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import BUSINESS, REVIEW


def load_with_deferred_reviews(
    warehouse: Warehouse,
    business_lines: DataFrame,
    review_lines: DataFrame,
    run_number: int,
    business_table: str,
    review_table: str,
    deferred_table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
) -> None:
    """Incrementally load the lines (`line_id`, `line`) that have landed since the previous run.

    Business listings are appended first. New and deferred reviews with a matching business are then appended with
    their `arrived_run` and `loaded_run`. Unmatched reviews stay in `deferred_table` with no expiry. That table is
    overwritten last, so a failed run can duplicate a review but never lose one.
    """
    load_records(
        warehouse,
        classify(business_lines.select("line"), BUSINESS),
        BUSINESS,
        business_table,
        error_table,
    )
    known_businesses = deduplicate(
        warehouse.read(business_table), "business_id"
    ).withColumn("loaded_run", F.lit(run_number))
    with cached(classify(review_lines.select("line_id", "line"), REVIEW)) as classified:
        new_reviews = accepted(classified).withColumn("arrived_run", F.lit(run_number))
        warehouse.create(deferred_table, new_reviews.schema)
        pending_reviews = new_reviews.unionByName(warehouse.read(deferred_table))
        with cached(
            lookup_join(
                pending_reviews, known_businesses, ["business_id"], by=["line_id"]
            )
        ) as joined:
            matched_reviews = joined.where("loaded_run IS NOT NULL").select(
                *new_reviews.columns, "loaded_run"
            )
            run_concurrently(
                warehouse.spark,
                [
                    lambda: warehouse.append(matched_reviews, review_table),
                    lambda: append_errors(warehouse, classified, error_table),
                ],
            )
            warehouse.replace(
                joined.where("loaded_run IS NULL").select(new_reviews.columns),
                deferred_table,
            )
