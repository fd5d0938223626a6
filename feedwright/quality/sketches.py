"""Approximate quantiles, frequent items, distinct counts and membership tests using compact sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import review_date
from feedwright.operators.bloom import build_filter, probe_filter
from feedwright.operators.current import deduplicate
from feedwright.operators.lookup import lookup_join
from feedwright.operators.stack import union_by_name
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.inline import inline_rows

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 20_000


def estimate_size_quantiles(
    sizes: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate the `size` quantile for each `source` and `permille`, with a relative rank error of at most 1/20,000."""
    probabilities = [permille / 1000 for permille in permilles]
    summary = sizes.groupBy("source").agg(
        F.percentile_approx("size", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.expr("count(*) AS records"),
        F.expr("max(size) AS max_bytes"),
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(permilles)), "quantiles")
    ).alias("permille", "size_bytes")
    return summary.select("source", exploded_quantiles, "records", "max_bytes")


def find_hot_businesses(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find every business with at least `min_share` of a source's records, and none with less than half that.

    A frequent-items sketch with 20 / `min_share` counters has an error below a quarter of `min_share`, so a threshold
    halfway between the two bounds satisfies both.
    """
    top_k_sql = f"approx_top_k(business_id, {math.ceil(2 / min_share)}, {math.ceil(20 / min_share)})"
    summary = (
        records.where("business_id IS NOT NULL")
        .groupBy("source")
        .agg(F.expr(f"{top_k_sql} AS top"), F.expr("count(*) AS total"))
    )
    estimates = summary.selectExpr(
        "source", "inline(top) AS (business_id, estimate)", "total"
    )
    return estimates.where(F.col("estimate") >= F.col("total") * (0.75 * min_share))


def append_reviewer_sketches(
    warehouse: Warehouse, reviews: DataFrame, businesses: DataFrame, table: str
) -> None:
    """Append a HyperLogLog sketch of user ids per state and year. Sketches are mergeable, so later loads can append."""
    reviewers = reviews.select(
        "business_id", "user_id", F.year(review_date()).alias("review_year")
    )
    with_state = lookup_join(
        reviewers.withColumn("task", F.spark_partition_id()),
        deduplicate(businesses, "business_id", "state"),
        ["business_id"],
        by=["user_id", "task"],
    )
    grouped = with_state.where("review_year IS NOT NULL").groupBy(
        "state", "review_year"
    )
    warehouse.append(
        grouped.agg(F.hll_sketch_agg("user_id", _HLL_PRECISION).alias("users")), table
    )


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Merge the stored sketches to estimate distinct users by state and year, by state, by year and overall."""
    empty_input_default = inline_rows(sketches.sparkSession, [(None,)], "users BINARY")
    return (
        union_by_name([sketches, empty_input_default])
        .cube("state", "review_year")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'state_year', 'state', 'year', 'all') AS level"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(users, true)) AS reviewers"),
            F.expr("count(users) AS merged"),
        )
        .where("merged > 0 OR level = 'all'")
        .select("level", "state", "review_year", "reviewers")
    )


def save_id_bloom_filter(warehouse: Warehouse, reviews: DataFrame, table: str) -> None:
    """Overwrite `table` with a Bloom filter of the review ids, using a few bytes per id."""
    warehouse.replace(build_filter(reviews, "review_id"), table)


def probe_id_bloom_filter(incoming: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count `lines` per incoming `review_id`. Ids where `maybe_loaded` is false can be appended without a merge."""
    id_counts = incoming.groupBy("review_id").agg(F.expr("count(*) AS lines"))
    return probe_filter(id_counts, "review_id", bloom_filter, "maybe_loaded")
