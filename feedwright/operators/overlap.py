"""Exact top-N set overlap: for each set (item), find the other sets with which it shares the most members.

The cost of a self-join on a member is quadratic in the number of sets that contain it. Hot members, for which that
costs more than adding a bit to every set, are therefore excluded from the join and tracked in a bitmask per set. Sets
with equal masks are interchangeable with respect to hot members, so only the first few per mask are candidates.
These are compared as bit matrices, block by block, and each task emits only its top matches. The remaining members
are joined in tiles of bounded size that feed directly into a partial aggregation.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.execution import repartition_small_input, register_pickle_by_value
from feedwright.operators.lookup import lookup_join
from feedwright.operators.ranking import top_n_per_group
from feedwright.scratch import snapshot
from feedwright.sources.inline import inline_rows

register_pickle_by_value(__name__)

TILE_SIZE = 256

_RANK_ORDER = "shared DESC, other"
_MASK_MATCH_SCHEMA = "mask ARRAY<BIGINT>, other STRING, shared BIGINT"
# The cost of one extra mask bit per shuffled membership and per counted pair, relative to the cost of one pair.
_BIT_COST_PER_MEMBERSHIP = 1 / 256
_BIT_COST_PER_PAIR = 1 / 8192
_MAX_MASK_BITS = 1 << 16
_TILES_PER_BLOCK = 8


def find_top_overlaps(
    memberships: DataFrame, top_n: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return the `top_n` items that share the most members with each `item`.

    `memberships` must be distinct and materialised, with the string columns `item` and `member`.
    The result has `item`, `other`, `shared` and `position`. Ties are broken by ascending `other`.
    """
    hot_members = find_hot_members(memberships, tile)
    if not hot_members:
        unmasked = memberships.withColumn("mask", F.lit(0))
        return top_n_per_group(
            _count_shared_members(unmasked, tile, words=0), ["item"], _RANK_ORDER, top_n
        )

    words = math.ceil(len(hot_members) / 64)
    bit_positions = F.broadcast(
        inline_rows(
            memberships.sparkSession, enumerate(hot_members), "bit INT, member STRING"
        )
    )
    masks = snapshot(
        memberships.join(bit_positions, "member")
        .groupBy("item", F.expr("int(bit DIV 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .groupBy("item")
        .agg(F.expr("map_from_entries(collect_list((word, bits))) AS filled"))
        .selectExpr(
            "item",
            f"transform(sequence(0, {words - 1}), word -> coalesce(filled[word], 0L)) AS mask",
        )
    )
    cold_memberships = lookup_join(
        memberships.join(bit_positions, "member", "left_anti"),
        masks,
        ["item"],
        by=["member"],
    )
    join_candidates = top_n_per_group(
        _count_shared_members(cold_memberships, tile, words),
        ["item"],
        _RANK_ORDER,
        top_n,
    ).drop("position")
    mask_candidates = _top_overlaps_by_bitmask(masks, top_n, tile * _TILES_PER_BLOCK)
    grouped_pairs = join_candidates.unionByName(mask_candidates).groupBy(
        "item", "other"
    )
    return top_n_per_group(
        grouped_pairs.agg(F.expr("max(shared) AS shared")), ["item"], _RANK_ORDER, top_n
    )


def find_hot_members(memberships: DataFrame, tile: int = TILE_SIZE) -> list[str]:
    """Return the members to track in bitmasks, most frequent first.

    Only members of more than `tile` items qualify. The cutoff minimises the total cost of bits and remaining pairs.
    """
    member_counts = memberships.groupBy("member").agg(
        F.expr("double(count(*)) AS items")
    )
    candidates = (
        member_counts.where(f"items > {tile}")
        .orderBy(F.desc("items"), "member")
        .limit(_MAX_MASK_BITS)
        .collect()
    )
    if not candidates:
        return []
    total_rows, total_pairs = member_counts.selectExpr(
        "sum(items)", "sum(items * items)"
    ).first()
    remaining_pairs = accumulate(
        (-(row.items**2) for row in candidates), initial=total_pairs
    )
    costs = [
        num_pairs
        + num_bits
        * (num_pairs * _BIT_COST_PER_PAIR + total_rows * _BIT_COST_PER_MEMBERSHIP)
        for num_bits, num_pairs in enumerate(remaining_pairs)
    ]
    return [row.member for row in candidates[: np.argmin(costs)]]


def _count_shared_members(memberships: DataFrame, tile: int, words: int) -> DataFrame:
    """Count the `shared` members, including hot ones, of each item pair with a common member in `memberships`.

    The self-join is salted so that no join key has many more than `tile` rows on the right side.
    """
    tile_counts = (
        memberships.groupBy("member")
        .agg(F.expr(f"ceil(count(*) / {tile}) AS tiles"))
        .where("tiles > 1")
    )

    def select_with_tiles(df: DataFrame, *columns: str) -> DataFrame:
        return (
            df.join(tile_counts, "member", "left")
            .fillna({"tiles": 1})
            .selectExpr("member", *columns)
        )

    replicated = select_with_tiles(
        repartition_small_input(memberships),
        "item",
        "mask",
        "explode(sequence(0, tiles - 1)) AS tile",
    )
    salted = select_with_tiles(
        memberships,
        "item AS other",
        "mask AS other_mask",
        "pmod(xxhash64(item), tiles) AS tile",
    )
    pairs = (
        replicated.join(salted, ["member", "tile"])
        .where("item != other")
        .groupBy("item", "other")
    )
    return pairs.agg(
        F.expr(
            f"count(*) + coalesce(max({_shared_bit_count_sql(range(words))}), 0) AS shared"
        )
    )


def _shared_bit_count_sql(words: range) -> str:
    """Build SQL counting the bits set in both masks. A balanced sum keeps the expression shallow for wide masks."""
    if len(words) > 1:
        return f"({_shared_bit_count_sql(words[::2])} + {_shared_bit_count_sql(words[1::2])})"
    return f"bit_count(mask[{words[0]}] & other_mask[{words[0]}])" if words else "0"


def _top_overlaps_by_bitmask(
    masks: DataFrame, top_n: int, block_size: int
) -> DataFrame:
    """Return each item's top matches by hot members only. Keep one extra per mask, as self-matches are dropped."""
    representatives = snapshot(top_n_per_group(masks, ["mask"], "item", top_n + 1))
    sizes = representatives.selectExpr("count_if(position = 1)", "count(*)").first()
    num_query_blocks, num_candidate_blocks = (
        math.ceil(size / block_size) for size in sizes
    )
    queries = representatives.where("position = 1").selectExpr(
        "mask",
        f"pmod(hash(item), {num_query_blocks}) AS x",
        f"explode(sequence(0, {num_candidate_blocks - 1})) AS y",
    )
    candidates = representatives.selectExpr(
        "item",
        "mask",
        f"explode(sequence(0, {num_query_blocks - 1})) AS x",
        f"pmod(hash(item), {num_candidate_blocks}) AS y",
    )
    blocks = queries.groupBy("x", "y").cogroup(candidates.groupBy("x", "y"))
    matches = blocks.applyInArrow(
        lambda query_block, candidate_block: _top_overlaps_in_block(
            query_block, candidate_block, top_n + 1
        ),
        _MASK_MATCH_SCHEMA,
    )
    top_matches = top_n_per_group(matches, ["mask"], _RANK_ORDER, top_n + 1).drop(
        "position"
    )
    return (
        lookup_join(masks, top_matches, ["mask"], by=["item"], how="inner")
        .where("item != other")
        .drop("mask")
    )


def _top_overlaps_in_block(
    queries: pa.Table, candidates: pa.Table, top_n: int
) -> pa.Table:
    def unpack_masks(table: pa.Table) -> np.ndarray:
        packed = pc.list_flatten(table["mask"]).to_numpy().view(np.uint8)
        return np.unpackbits(packed).reshape(len(table), -1).astype(np.float32)

    candidates = candidates.sort_by("item")
    overlaps = (
        unpack_masks(queries) @ unpack_masks(candidates).T
        if len(queries) and len(candidates)
        else np.zeros((0, 0))
    )
    top_indices = np.argsort(-overlaps, axis=1, kind="stable")[:, :top_n]
    query_indices, ranks = np.nonzero(np.take_along_axis(overlaps, top_indices, axis=1))
    candidate_indices = top_indices[query_indices, ranks]
    columns = (
        queries["mask"].take(query_indices),
        candidates["item"].take(candidate_indices),
        overlaps[query_indices, candidate_indices].astype(np.int64),
    )
    return pa.table(list(columns), ["mask", "other", "shared"])
