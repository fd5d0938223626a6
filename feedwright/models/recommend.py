"""Recommend businesses using collaborative filtering on users' review history."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.analytics.network import count_reviewers, visits
from feedwright.execution import register_pickle_by_value
from feedwright.operators.ranking import top_n_per_group
from feedwright.operators.stack import union_by_name
from feedwright.scratch import snapshot

register_pickle_by_value(__name__)

_PAIR_KEY = ["user_id", "business_id"]
_TILE_KEY = ["user_block", "business_block"]
_RANK_ORDER = "score DESC, reviewers DESC, business_id"
_USER_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12


def recommend(
    reviews: DataFrame,
    k: int = 10,
    rank: int = 32,
    steps: int = 5,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the top `k` businesses that each user has not reviewed, or all of them if there are fewer than `k`.

    The user-business matrix is factorised into `rank` non-negative latent factors with `steps` iterations of implicit
    ALS, whose cost scales with the number of interactions regardless of user skew. Every user is then scored against
    every business in tiles of up to roughly `block_rows` per side, and each tile emits only its top `k` per user. Ties
    are broken by higher reviewer count, then by lower business ID.
    """
    edges = visits(reviews)
    if edges.isEmpty():
        return edges.selectExpr(
            "user_id", "0 AS position", "business_id", "0D AS score"
        )
    users, businesses = _fit_factors(edges, rank, steps)
    ranked = top_n_per_group(
        _top_k_per_tile(users, businesses, edges, k, block_rows),
        ["user_id"],
        _RANK_ORDER,
        k,
    )
    return ranked.select("user_id", "position", "business_id", "score")


def _fit_factors(
    edges: DataFrame, rank: int, steps: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS factors for users and businesses. IDs are hashed, so the few that collide share the same factors."""
    num_blocks = edges.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=rank,
        maxIter=steps,
        implicitPrefs=True,
        nonnegative=True,
        alpha=10,
        regParam=0.5,
        seed=7,
    )
    ratings = edges.selectExpr(
        "hash(user_id) AS user", "hash(business_id) AS item", "1F AS rating"
    )
    model = als.setNumBlocks(num_blocks).fit(ratings)

    def with_factors(df: DataFrame, id_column: str, factors: DataFrame) -> DataFrame:
        return snapshot(
            df.withColumn("id", F.hash(id_column)).join(factors, "id").drop("id")
        )

    users = with_factors(
        edges.select("user_id").distinct(), "user_id", model.userFactors
    )
    return users, with_factors(count_reviewers(edges), "business_id", model.itemFactors)


def _top_k_per_tile(
    users: DataFrame, businesses: DataFrame, edges: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each user's top `k` businesses in every (user block, business block) tile.

    Each interaction in `edges` is routed to the one tile that contains both its user and its business.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism
    business_blocks = -(-businesses.count() // block_rows)
    blocks = {
        "user": max(-(-users.count() // block_rows), -(-cores // business_blocks)),
        "business": business_blocks,
    }
    block_id = {
        side: f"pmod(xxhash64({side}_id), {count}L) AS {side}_block"
        for side, count in blocks.items()
    }
    all_blocks = {
        side: f"explode(sequence(0L, {count - 1}L)) AS {side}_block"
        for side, count in blocks.items()
    }
    sides = [
        union_by_name(
            [
                users.selectExpr("*", block_id["user"], all_blocks["business"]),
                edges.selectExpr("*", *block_id.values()),
            ]
        ),
        businesses.selectExpr("*", all_blocks["user"], block_id["business"]),
    ]

    def score_tile(users_and_edges: pa.Table, candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(users_and_edges, candidates, k)

    # Repartition explicitly: tiles are small but expensive to score, so Spark would otherwise use too few tasks.
    left, right = (
        side.repartition(blocks["user"] * business_blocks, *_TILE_KEY).groupBy(
            *_TILE_KEY
        )
        for side in sides
    )
    schema = f"{edges.schema.toNullable().toDDL()}, reviewers long, score double"
    return left.cogroup(right).applyInArrow(score_tile, schema)


def _top_k_in_tile(users_and_edges: pa.Table, businesses: pa.Table, k: int) -> pa.Table:
    """Return each user's top `k` unreviewed `businesses`. Input rows with null `features` are interactions.

    Rounding in a matrix product varies by position, so all candidates within rounding tolerance of a user's top `k`
    are rescored pairwise. This ensures that identical factors produce exact ties, regardless of tile.
    """
    is_edge = pc.field("features").is_null()
    users = users_and_edges.filter(~is_edge)
    edges = users_and_edges.filter(is_edge)
    businesses = businesses.sort_by(
        [("reviewers", "descending"), ("business_id", "ascending")]
    )
    user_indices = []
    business_indices = []
    scores = []
    if len(users) and len(businesses):
        user_factors = _to_matrix(users)
        item_factors = _to_matrix(businesses)
        reviewed = _reviewed_indices(users, businesses, edges)
        for start in range(0, len(users), _USER_BATCH_SIZE):
            for user, approx_scores in enumerate(
                user_factors[start : start + _USER_BATCH_SIZE] @ item_factors.T, start
            ):
                approx_scores[reviewed[user]] = -np.inf
                # Scores are non-negative, so a cutoff of zero selects exactly the unreviewed businesses.
                cutoff = (
                    max(np.partition(approx_scores, -k)[-k], 0)
                    if len(approx_scores) > k
                    else 0
                )
                candidates = np.flatnonzero(
                    approx_scores >= cutoff * (1 - _ROUNDING_TOLERANCE)
                )
                exact_scores = (item_factors[candidates] * user_factors[user]).sum(
                    axis=1
                )
                top_k = np.argsort(-exact_scores, kind="stable")[:k]
                user_indices += [user] * len(top_k)
                business_indices += candidates[top_k].tolist()
                scores += exact_scores[top_k].tolist()
    selected = businesses.select(["business_id", "reviewers"]).take(
        np.array(business_indices, np.int64)
    )
    columns = (
        users["user_id"].take(np.array(user_indices, np.int64)),
        *selected.columns,
        pa.array(scores, pa.float64()),
    )
    return pa.table(list(columns), [*_PAIR_KEY, "reviewers", "score"])


def _reviewed_indices(
    users: pa.Table, businesses: pa.Table, edges: pa.Table
) -> list[np.ndarray]:
    """Return the row indices of the `businesses` that each user has reviewed."""
    user_indices = pc.index_in(edges["user_id"], users["user_id"]).to_numpy()
    business_indices = pc.index_in(
        edges["business_id"], businesses["business_id"]
    ).to_numpy()
    return np.split(
        business_indices[np.argsort(user_indices)],
        np.cumsum(np.bincount(user_indices, minlength=len(users)))[:-1],
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["features"]), np.float64).reshape(
        len(table), -1
    )


def mark_hits(recommendations: DataFrame, later_reviews: DataFrame) -> DataFrame:
    """Add a `hit` column to `recommendations` indicating whether the user later reviewed the business."""
    hits = later_reviews.select(*_PAIR_KEY).distinct().withColumn("hit", F.lit(True))
    return (
        recommendations.join(hits, _PAIR_KEY, "left")
        .select(*recommendations.columns, "hit")
        .fillna({"hit": False})
    )
