"""Solve linear systems on the bipartite graph of users and businesses.

Every node has one unknown and one equation:

    diagonal(node) * value(node) - sum(weight(edge) * value(neighbour)) = target(node)

PageRank and additive rating models both take this form. The user unknowns are eliminated by substitution, and the
conjugate gradient method solves for the businesses in a few iterations, where fixed-point iteration would take
dozens. This is the Chronopoulos-Gear variant, which needs only one reduction per iteration.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.lookup import HotKeys, lookup_join
from feedwright.scratch import SnapshotManager, cached

_MAX_STEPS = 500


def solve_for_businesses(
    edges: DataFrame, users: DataFrame, businesses: DataFrame, tolerance: float
) -> DataFrame:
    """Solve the system and return `businesses` with the solution in a `value` column.

    `edges` must be materialised, with one row per (`user_id`, `business_id`) pair and a positive `weight`. `users`
    and `businesses` give each node's `diagonal`, which must exceed the sum of its weights, and its `target`. The
    error in each value is at most what perturbing every target by `tolerance` would cause.
    """
    hot_users = HotKeys.of(edges, ["user_id"])
    hot_businesses = HotKeys.of(edges, ["business_id"])
    edges = edges.select("user_id", "business_id", "weight")
    normalised_edges = lookup_join(
        edges, users, ["user_id"], by=["business_id"], how="inner"
    ).selectExpr("user_id", "business_id", "weight / diagonal AS weight", "target")
    with (
        cached(
            _PartitionedEdges.lay_out(edges, hot_businesses, "user_id")
        ) as edges_by_business,
        cached(
            _PartitionedEdges.lay_out(normalised_edges, hot_users, "business_id")
        ) as edges_by_user,
    ):
        user_contributions = edges_by_user.groupBy("business_id").agg(
            F.expr("sum(weight * target) AS inherited"),
            F.expr("1 + sum(weight) AS slack"),
        )
        state = businesses.join(user_contributions, "business_id").selectExpr(
            "* EXCEPT (inherited)",
            "0D AS value",
            "target + inherited AS residual",
            "0D AS direction",
            "0D AS effect",
        )
        to_users = _PartitionedEdges(edges_by_business, hot_businesses, "user_id")
        to_businesses = _PartitionedEdges(edges_by_user, hot_users, "business_id")
        return _iterate_until_converged(
            state, to_users, to_businesses, tolerance
        ).select(*businesses.columns, "value")


@dataclass(frozen=True)
class _PartitionedEdges:
    """Edges pre-partitioned by source node, with hot keys salted, so that only node values are shuffled."""

    rows: DataFrame
    senders: HotKeys
    receiver: str

    @staticmethod
    def lay_out(edges: DataFrame, senders: HotKeys, receiver: str) -> DataFrame:
        salted = senders.scatter(edges, by=[receiver])
        return salted.repartition(*senders.join_columns).sortWithinPartitions(
            *senders.join_columns
        )

    def send(self, node_values: DataFrame) -> DataFrame:
        """Return the weighted sum of the senders' `amount` for each receiver."""
        messages = self.rows.join(
            self.senders.replicate(node_values), self.senders.join_columns
        )
        return messages.groupBy(self.receiver).agg(
            F.expr("sum(weight * amount) AS amount")
        )


def _iterate_until_converged(
    state: DataFrame,
    to_users: _PartitionedEdges,
    to_businesses: _PartitionedEdges,
    tolerance: float,
) -> DataFrame:
    prev_squared_norm = float("inf")
    step_size = 1.0
    snapshots = SnapshotManager()
    state = snapshots.take(state)
    for _ in range(_MAX_STEPS):
        propagated = to_businesses.send(
            to_users.send(
                state.selectExpr("business_id", "residual / diagonal AS amount")
            )
        )
        state = snapshots.supersede(state.join(propagated, "business_id"))
        max_residual, squared_norm, curvature = state.selectExpr(
            "coalesce(max(abs(residual) / slack), 0)",
            "sum(residual * residual / diagonal)",
            "sum((residual - amount) * residual / diagonal)",
        ).collect()[0]
        if max_residual <= tolerance:
            return state
        momentum = squared_norm / prev_squared_norm
        prev_squared_norm = squared_norm
        step_size = squared_norm / (curvature - momentum * squared_norm / step_size)
        direction_sql = f"(residual / diagonal + {momentum}D * direction)"
        matvec_sql = f"(residual - amount + {momentum}D * effect)"
        state = state.selectExpr(
            "* EXCEPT (value, residual, direction, effect, amount)",
            f"value + {step_size}D * {direction_sql} AS value",
            f"residual - {step_size}D * {matvec_sql} AS residual",
            f"{direction_sql} AS direction",
            f"{matvec_sql} AS effect",
        )
    raise RuntimeError(f"no solution within {tolerance} after {_MAX_STEPS} steps")
