"""Analytics on the bipartite graph of users and the businesses they review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.values import is_rated
from feedwright.operators.bipartite import solve_for_businesses
from feedwright.operators.current import deduplicate
from feedwright.operators.lookup import lookup_join
from feedwright.operators.overlap import find_top_overlaps
from feedwright.scratch import checkpoint_eagerly, snapshot


def visits(reviews: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `business_id`) edges, materialized for reuse."""
    return snapshot(reviews.select("user_id", "business_id").distinct())


def count_reviewers(edges: DataFrame) -> DataFrame:
    """Count `reviewers` per business, given the edges from `visits`."""
    return edges.groupBy("business_id").agg(F.expr("count(*) AS reviewers"))


def top_co_reviewed(edges: DataFrame, top_n: int = 5) -> DataFrame:
    """For each business in the `visits` edges, return the `top_n` others by shared users, with the Jaccard index."""
    top_pairs = checkpoint_eagerly(
        find_top_overlaps(
            edges.selectExpr("business_id AS item", "user_id AS member"), top_n
        )
    )
    reviewer_counts = count_reviewers(edges)
    # The join key is skewed: a very popular business appears in the top pairs of most others.
    pairs_with_counts = lookup_join(
        top_pairs,
        reviewer_counts.selectExpr("business_id AS other", "reviewers AS others"),
        ["other"],
        by=["item"],
    )
    return pairs_with_counts.join(
        reviewer_counts.withColumnRenamed("business_id", "item"), "item"
    ).selectExpr(
        "item AS business_id",
        "position",
        "other AS other_business_id",
        "shared AS shared_users",
        "shared / (reviewers + others - shared) AS jaccard",
    )


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, relative_error: float = 0.005
) -> DataFrame:
    """Compute each business's PageRank `score` from the `visits` edges, scaled to average 1 over users and businesses.

    Solves for each node's per-edge contribution (rank / degree), which makes the linear system symmetric.
    """
    target = (1 - damping) / damping
    equation_terms = [
        F.expr(f"count(*) / {damping}D AS diagonal"),
        F.expr(f"{target}D AS target"),
    ]
    solution = solve_for_businesses(
        edges.withColumn("weight", F.lit(1.0)),
        users=edges.groupBy("user_id").agg(*equation_terms),
        businesses=edges.groupBy("business_id").agg(
            F.expr("count(*) AS reviewers"), *equation_terms
        ),
        tolerance=relative_error * target,
    )
    return solution.selectExpr("business_id", "reviewers", "value * reviewers AS score")


def adjusted_ratings(
    reviews: DataFrame, shrinkage: float = 10.0, max_error_stars: float = 0.0005
) -> DataFrame:
    """Return each business's star rating adjusted for reviewer bias.

    Stars are modelled as the global mean plus a user bias and a business bias, fitted by ridge regression with
    the penalty `shrinkage`. The solver's variable for a user is the negated user bias.
    """
    edges = snapshot(
        deduplicate(
            reviews.where(is_rated()), "review_id", "user_id", "business_id", "stars"
        )
        .groupBy("user_id", "business_id")
        .agg(F.expr("count(*) AS weight"), F.expr("sum(stars) AS star_total"))
    )
    global_mean = edges.selectExpr(
        "coalesce(sum(star_total) / sum(weight), 0)"
    ).collect()[0][0]
    diagonal = F.expr(f"sum(weight) + {shrinkage}D AS diagonal")
    residual_sum = F.expr(f"sum(star_total - weight * {global_mean}D)")
    solution = solve_for_businesses(
        edges,
        users=edges.groupBy("user_id").agg(diagonal, (-residual_sum).alias("target")),
        businesses=edges.groupBy("business_id").agg(
            F.expr("sum(weight) AS rated"), diagonal, residual_sum.alias("target")
        ),
        tolerance=max_error_stars * shrinkage,
    )
    return solution.selectExpr(
        "business_id", "rated", f"{global_mean}D + value AS adjusted_stars"
    )
