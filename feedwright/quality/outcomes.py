"""Validation outcome metrics for raw records and data quality checks for accepted records."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import review_timestamp
from feedwright.functions.values import (
    has_valid_coordinates,
    is_opening_interval,
    is_rated,
)
from feedwright.operators.ordered import (
    OrderedGroups,
    sum_preceding,
    sum_excluding_current,
)
from feedwright.operators.records import classify, outcome
from feedwright.operators.stack import union_by_name
from feedwright.specs import WEEKDAYS, RecordSpec


def record_size(column: str) -> Column:
    """Return the size of a line or payload in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")


def count_outcomes(
    records: DataFrame, spec: RecordSpec, column: str = "line"
) -> DataFrame:
    """Return the record count, total bytes and share of all records per outcome ("accepted" or an error kind)."""
    classified = classify(
        records.select(column, record_size(column).alias("size")), spec, column
    )
    counts = classified.groupBy(outcome()).agg(
        F.expr("count(*) AS records"), F.expr("sum(size) AS bytes")
    )
    # There are at most seven outcomes, so it is safe to collect them into a single row with their total.
    summary = counts.agg(
        F.expr("collect_list(struct(*)) AS outcomes"), F.expr("sum(records) AS total")
    )
    return summary.selectExpr("inline(outcomes)", "total").selectExpr(
        "* EXCEPT (total)", "records / total AS share"
    )


def review_rules() -> dict[str, list[Column]]:
    return {
        "stars": [is_rated()],
        "date": [F.when(F.isnotnull("date"), review_timestamp().isNotNull())],
        "votes": [
            F.col(vote_column) >= 0 for vote_column in ("useful", "funny", "cool")
        ],
    }


def business_rules() -> dict[str, list[Column]]:
    return {
        "stars": [is_rated()],
        "review_count": [F.col("review_count") >= 0],
        "is_open": [F.col("is_open").isin(0, 1)],
        "coordinates": [
            F.when(
                F.coalesce("latitude", "longitude").isNotNull(),
                F.coalesce(has_valid_coordinates(), F.lit(True)),
            )
        ],
        "hours": [is_opening_interval(F.col("hours")[day]) for day in WEEKDAYS],
    }


def count_rule_violations(
    records: DataFrame, rules: Mapping[str, list[Column]]
) -> DataFrame:
    """Return the number of lines checked, the number of violations and the first violating line id per rule.

    A rule is a list of checks, each of which is null for null input. A line violates the rule if any check is false.
    """
    rule_results = records.select(
        "line_id",
        *(F.array_min(F.array(*checks)).alias(name) for name, checks in rules.items()),
    )
    metrics_sql = ", ".join(
        f"struct('{name}' AS rule, count({name}) AS checked, count_if(NOT {name}) AS violations, "
        f"min(if(NOT {name}, line_id, NULL)) AS first_line_id)"
        for name in rules
    )
    return rule_results.selectExpr(f"array({metrics_sql}) AS figures").selectExpr(
        "inline(figures)"
    )


def find_orphan_business_ids(
    listings: DataFrame, reviews: DataFrame, notices: DataFrame
) -> DataFrame:
    """Find business ids that have no listing, and count the distinct reviews and messages referencing each."""
    references = union_by_name(
        [
            listings.selectExpr("business_id", "true AS listed"),
            reviews.select("business_id", "review_id"),
            notices.select("business_id", "message_id").where(
                "business_id IS NOT NULL"
            ),
        ]
    )
    return (
        references.distinct()
        .groupBy("business_id")
        .agg(
            F.expr("count(review_id) AS reviews"),
            F.expr("count(message_id) AS messages"),
            F.expr("count(listed) AS listings"),
        )
        .where("listings = 0")
        .drop("listings")
    )


def sample_by_outcome(
    lines: DataFrame, spec: RecordSpec, one_in_n: int = 20, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of exactly one in `one_in_n` lines per outcome, rounded up to include rare errors.

    Each line's sort key is a one-to-one hash of its id, and the lowest hashes per outcome are sampled. Only the hashes
    are sorted, to find a threshold for each of the few outcomes. A filter then selects the lines without a shuffle.
    """
    hashed_lines = lines.selectExpr(
        "line_id", "line", f"xxhash64(line_id, {seed}) AS ticket"
    )
    hashes = classify(hashed_lines, spec).select(outcome(), "ticket")
    ranked = OrderedGroups.of(hashes, ["outcome"], ["ticket"]).scan(
        lower=sum_preceding("1"), others=sum_excluding_current("1")
    )
    thresholds = ranked.rows.where(f"lower = others DIV {one_in_n}").collect()

    line_hash = F.col("ticket")
    predicates = [
        (F.col("outcome") == row.outcome) & (line_hash <= row.ticket)
        for row in thresholds
    ]
    candidates = hashed_lines.where(
        line_hash <= max((row.ticket for row in thresholds), default=0)
    )
    classified = classify(candidates, spec, keep=["line"]).select(
        "line_id", outcome(), "line", "ticket"
    )
    return classified.where(reduce(operator.or_, predicates, F.lit(False))).drop(
        "ticket"
    )
