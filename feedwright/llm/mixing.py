"""Resample sources to target weights by choosing an integer number of copies of each document.

A source's target determines the expected number of copies of each of its documents. The fractional parts are rounded
by pivotal sampling: mass is randomly transferred between two undecided documents until one is fully included or
excluded. Each transfer preserves both expected values and their sum, so a source misses its target by at most half of
one document. Sampling is hierarchical: each tree node processes a bounded number of documents and passes its one
undecided document to its parent.
"""

import random
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.execution import register_pickle_by_value
from feedwright.llm.expressions import WORD
from feedwright.llm.frames import join_narrow, spread
from feedwright.operators.ordered import OrderedGroups, sum_preceding
from feedwright.scratch import snapshot

register_pickle_by_value(__name__)

Weights = Mapping[str | None, float] | Sequence[float]

# Mass is a fixed-point word count, so that transfers introduce no rounding error.
_FIXED_POINT_SCALE = 1 << 24


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 2048,
) -> DataFrame:
    """Return each document's `doc_id`, `size` in words, `source_size`, `target`, `taken`, `copies` and `source`.

    A budget of `share` times the total word count is split by weight to give each source's `target`. `weights` is
    either a mapping from source to weight, defaulting to 0, or a sequence cycled over the sources in code point order,
    nulls last. A target is capped at `max_copies` times the source size, and the excess is redistributed. `taken` is
    `copies` times `size`. The plan is deterministic for the same rows and `seed`, regardless of partitioning. A task
    holds about `fan_in` documents at a time, regardless of source size.

    A null source is treated as a separate source. A text that is null or has no words has size 0 and no copies. Rows
    with the same `doc_id` and `source`, including nulls, count as one document with their sizes summed. Ties in size
    are broken by a hash of the id. Other columns are ignored, and empty input returns an empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    rows = spread(docs.select("doc_id", "source", "text"))
    doc_sizes = snapshot(
        rows.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )
    sources = _with_targets(_weighted_sources(doc_sizes, weights), share, max_copies)
    n_leaves = F.ceil(F.col("n_docs") / fan_in)
    sources = sources.select(
        F.struct("source").alias("key"),
        "source_size",
        "target",
        n_leaves.alias("leaves"),
    )

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    undecided = join_narrow(
        doc_sizes.withColumn("key", F.struct("source")), sources, ["key"], by=["doc_id"]
    ).select(
        *("doc_id", "source", "size", "source_size", "target"),
        F.floor(rate).alias("sure_copies"),
        F.round((rate - F.floor(rate)) * F.col("size") * _FIXED_POINT_SCALE)
        .cast("long")
        .alias("mass"),
        (F.col("size") * _FIXED_POINT_SCALE).alias("capacity"),
        doc_hash.alias("lot"),
        F.pmod(doc_hash, "leaves").alias("node"),
    )
    rounded = _sample_hierarchically(
        undecided, sources.agg(F.max("leaves")).first()[0] or 1, fan_in, seed
    )
    copies = F.col("sure_copies") + (2 * F.col("mass") > F.col("capacity")).cast("long")
    plan = rounded.withColumns({"taken": copies * F.col("size"), "copies": copies})
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs`, with all its columns, according to its document's `copies` in `plan`."""
    join_key = F.struct("doc_id", "source").alias("key")
    counts = plan.where("copies > 0").select(join_key, "copies")
    selected = join_narrow(
        docs.select(join_key, F.struct("*").alias("row")),
        counts,
        ["key"],
        by=["row"],
        how="inner",
    )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _weighted_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return snapshot(sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0))))
    ordered = OrderedGroups.of(
        sources.withColumn("unnamed", F.isnull("source")), [], ["unnamed", "source"]
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return snapshot(
        ordered.scan(rank=sum_preceding("1")).rows.withColumn("weight", weight)
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's `target`, raising the words per unit of weight until uncapped sources absorb the excess."""
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_words = share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        new_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if new_words_per_weight is None or new_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = new_words_per_weight


def _sample_hierarchically(
    undecided: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Run pivotal sampling level by level, leaving at most one document per source with 0 < mass < capacity."""
    is_fractional = (F.col("mass") > 0) & (F.col("mass") < F.col("capacity"))
    decided = []
    while n_nodes > 1:
        sampled = snapshot(_sample_within_nodes(undecided, f"{seed}/{n_nodes}"))
        decided.append(sampled.where(~is_fractional))
        undecided = sampled.where(is_fractional).withColumn(
            "node", F.expr(f"node DIV {fan_in}")
        )
        n_nodes = -(-n_nodes // fan_in)
    return reduce(
        DataFrame.unionByName, decided, _sample_within_nodes(undecided, f"{seed}/root")
    )


def _sample_within_nodes(undecided: DataFrame, seed: str) -> DataFrame:
    def sample_node(node: pa.Table) -> pa.Table:
        # Process large documents first, so the one left undecided tends to be small.
        node = node.sort_by([("size", "descending"), ("lot", "ascending")])
        rng = random.Random(f"{seed}/{node['source'][0]}/{node['node'][0]}")
        masses = pivotal_sample(
            node["mass"].to_pylist(), node["capacity"].to_pylist(), rng
        )
        return node.set_column(
            node.column_names.index("mass"), "mass", pa.array(masses, pa.int64())
        )

    return undecided.groupBy("source", "node").applyInArrow(
        sample_node, undecided.schema.toNullable()
    )


def pivotal_sample(
    masses: Sequence[int], capacities: Sequence[int], rng: random.Random
) -> list[int]:
    """Randomly round all but at most one mass to 0 or its capacity, preserving the sum and each expected value."""
    masses, pivot = list(masses), 0
    for i in range(1, len(masses)):
        gain = min(capacities[pivot] - masses[pivot], masses[i])
        loss = min(capacities[i] - masses[i], masses[pivot])
        delta = gain if rng.random() * (gain + loss) < loss else -loss
        masses[pivot] += delta
        masses[i] -= delta
        if masses[pivot] in (0, capacities[pivot]):
            pivot = i
    return masses
