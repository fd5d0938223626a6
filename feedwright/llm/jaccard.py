"""An exact Jaccard self-join of documents on word shingles, using prefix trees. Pairs are never materialized as rows.

1. Sort shingles by corpus frequency and deduplicate identical sets.
2. Group the sets into families using prefix filtering. Matching sets must share one of their rarest shingles, and a
   family is a connected component of sets that do.
3. Index each family in a trie and probe it with its own sets to get link counts and connected components.

A family too large for one task is split into chunks, and each pair of chunks (a tile) is joined separately. Its sets
are first delta-encoded against its core, the shingles present in most of them. This preserves all distances and makes
near-duplicates very small. Sets close to the core are known to match each other from their lengths alone and are never
compared with each other in a tile, so a large cluster of near-duplicates takes linear work.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.execution import register_pickle_by_value
from feedwright.llm.batches import lengths_to_offsets
from feedwright.llm.frames import join_narrow
from feedwright.llm.prefix_tree import PrefixTree, ProbeIndex
from feedwright.llm.shingles import ordered_sets
from feedwright.operators.components import connected_components
from feedwright.operators.lookup import lookup_join
from feedwright.scratch import SnapshotManager

register_pickle_by_value(__name__)

_NO_ID = 2**63 - 1
_RESULT_SCHEMA = "fingerprint binary, first_id long, root long, links long"
_MEMBER_COLUMNS = ("family", "fingerprint", "first_id", "copies", "allowance", "shared")
# Fixed cost per set, added to its shingle count so that the number of sets in a chunk is also bounded.
_SET_OVERHEAD = 256


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = 6 << 20,
    chunk_shingles: int = 1 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Each document is represented as its set of `width`-word shingles, with A to Z lower-cased; a shorter text is a
    single shingle. Two rows are linked if their Jaccard similarity is greater than or equal to `threshold`. `n_links`
    counts a row's matches, and `component_id` is the smallest id in its connected component. Shingles are compared by
    hashes of at least 56 bits. `block_bytes` and `chunk_shingles` limit the data per task and do not affect the result.

    A text that is null or has no words has an empty set and no links. Texts are never truncated. Duplicate rows each
    produce an output row and are linked to each other. Rows with a null id are matched normally, and a component with
    only such rows has a null id. Other columns are ignored, and empty input returns an empty result.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width at least 1"
        )
    snapshots = SnapshotManager()
    sets = snapshots.take(ordered_sets(docs, width, ratio, block_bytes))
    candidates = sets.where("fingerprint IS NOT NULL")
    distinct = snapshots.take(
        candidates.groupBy("fingerprint").agg(
            F.coalesce(F.min("doc_id"), F.lit(_NO_ID)).alias("first_id"),
            F.count("*").alias("copies"),
            F.min("block").alias("block"),
        )
    )
    members = join_narrow(
        candidates.where("shared IS NOT NULL"),
        distinct,
        ["fingerprint", "block"],
        ["doc_id"],
        "inner",
    )
    link_stats = _join_families(
        _assign_families(members, snapshots), ratio, chunk_shingles, snapshots
    )

    set_stats = distinct.join(link_stats, "fingerprint", "left").select(
        "fingerprint",
        F.nullif(F.least("first_id", "root"), F.lit(_NO_ID)).alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    linkable = join_narrow(
        candidates.select("fingerprint", "doc_id", "size"),
        set_stats,
        ["fingerprint"],
        ["doc_id"],
    )
    isolated = sets.where("fingerprint IS NULL").selectExpr(
        "doc_id", "size", "doc_id AS component_id", "0L AS n_links"
    )
    return snapshots.supersede(
        isolated.unionByName(linkable.drop("fingerprint")).withColumnRenamed(
            "size", "n_shingles"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping the document with the smallest id in each component, with all its columns.

    Rows with the same retained id and text are collapsed to one. An id shared by several texts is retained if it is
    the smallest in the component of any of them. Rows with a null id are retained, as are null or empty texts.
    """
    by_id = (
        jaccard_join(docs, width, threshold)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_flags = by_id.agg(
        F.expr("bool_or(doc_id = component_id) AS kept"),
        F.expr("count(*) > 1 AS repeated"),
    )

    def filter_docs(condition: str, how: str) -> DataFrame:
        return join_narrow(
            docs,
            id_flags.where(condition).select("doc_id"),
            ["doc_id"],
            by=["text"],
            how=how,
        )

    unique_docs = filter_docs("repeated OR NOT kept", "left_anti")
    if id_flags.where("repeated AND kept").isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        filter_docs("repeated AND kept", "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _assign_families(members: DataFrame, snapshots: SnapshotManager) -> DataFrame:
    """Return the sets that share a prefix shingle with another set, with their connected component as `family`."""
    members = members.withColumn("node", F.xxhash64("fingerprint"))
    postings = snapshots.take(
        members.select(
            "node", F.explode(F.slice("shared", 1, "prefix_size")).alias("shingle")
        )
    )
    hubs = postings.groupBy("shingle").agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        postings,
        hubs.where("holders > 1").drop("holders"),
        ["shingle"],
        by=["node"],
        how="inner",
    )
    families = connected_components(edges.select("node", "other")).withColumnRenamed(
        "component", "family"
    )
    return join_narrow(members, families, ["node"], by=["fingerprint"], how="inner")


def _join_families(
    members: DataFrame, ratio: Fraction, chunk_shingles: int, snapshots: SnapshotManager
) -> DataFrame:
    """Return each fingerprint's component `root` id and its number of `links` to rows with a different set.

    Two sets match if `cost` times the size of their symmetric difference is at most the sum of their allowances.
    Shingles that occur nowhere else are always in the difference, so their cost is subtracted up front.
    """
    cost = ratio.denominator + ratio.numerator
    n_unshared = F.col("size") - F.size("shared")
    allowance = (ratio.denominator - ratio.numerator) * F.col(
        "size"
    ) - cost * n_unshared
    members = members.withColumn("allowance", allowance)
    load = F.sum(F.col("size") + _SET_OVERHEAD)
    family_loads = members.groupBy("family").agg(
        F.count("*").alias("sets"), load.alias("load")
    )
    large_families = snapshots.take(
        family_loads.where(F.col("load") > chunk_shingles).drop("load")
    )
    if large_families.isEmpty():
        return _join_untiled(members, cost)
    members = join_narrow(
        members.select(*_MEMBER_COLUMNS), large_families, ["family"], by=["fingerprint"]
    )
    delta_encoded = snapshots.take(_relative_to_core(members.where("sets IS NOT NULL")))
    tiled_results = _join_in_tiles(delta_encoded, cost, chunk_shingles, snapshots)
    return _join_untiled(members.where("sets IS NULL"), cost).unionByName(tiled_results)


def _join_untiled(members: DataFrame, cost: int) -> DataFrame:
    families = members.select(*_MEMBER_COLUMNS, F.lit(0).alias("chunk")).groupBy(
        "family"
    )
    return families.applyInArrow(
        lambda tile: _join_tile(tile, cost), _RESULT_SCHEMA
    ).drop("first_id")


def _relative_to_core(members: DataFrame) -> DataFrame:
    """Replace each set with its symmetric difference from the family's core.

    A core is smaller than twice the family's mean set size, so it fits in a single row.
    """
    grouped = members.withColumn("shingle", F.explode("shared")).groupBy(
        "family", "sets", "shingle"
    )
    cores = (
        grouped.count()
        .where("2 * count > sets")
        .groupBy("family")
        .agg(F.collect_list("shingle").alias("core"))
    )
    difference = F.concat(
        F.array_except("shared", "core"), F.array_except("core", "shared")
    )
    with_core = join_narrow(members, cores, ["family"], by=["fingerprint"])
    return with_core.withColumn("shared", F.coalesce(difference, "shared")).select(
        *_MEMBER_COLUMNS
    )


def _join_in_tiles(
    members: DataFrame, cost: int, chunk_shingles: int, snapshots: SnapshotManager
) -> DataFrame:
    is_close = cost * F.size("shared").cast("long") <= F.col("allowance")

    def count_chunks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.size("shared") + _SET_OVERHEAD).otherwise(0))
            / chunk_shingles
        )

    layouts = members.groupBy("family").agg(
        count_chunks(~is_close).alias("far_chunks"),
        count_chunks(is_close).alias("close_chunks"),
        F.sum(F.when(is_close, F.col("copies"))).alias("close_copies"),
        F.min(F.when(is_close, F.col("first_id"))).alias("close_root"),
    )
    members = join_narrow(members, layouts, ["family"], by=["fingerprint"])
    n_far = F.col("far_chunks")
    set_hash = F.xxhash64("fingerprint")
    chunked = members.select(
        *_MEMBER_COLUMNS,
        F.when(is_close, n_far + F.pmod(set_hash, "close_chunks"))
        .otherwise(F.pmod(set_hash, n_far))
        .alias("chunk"),
        F.when(is_close, n_far)
        .otherwise(n_far + F.col("close_chunks"))
        .alias("partners"),
    )
    tiles = (
        chunked.where("partners > 0")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .groupBy("family", "low", "high")
    )
    close_links = members.where(is_close).selectExpr(
        "fingerprint", "first_id", "close_root", "close_copies - copies"
    )
    results = snapshots.take(
        tiles.applyInArrow(lambda tile: _join_tile(tile, cost), _RESULT_SCHEMA).union(
            close_links
        )
    )

    roots = connected_components(
        results.selectExpr("first_id AS node", "root AS other")
    )
    totals = results.groupBy("fingerprint", F.col("first_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    return totals.join(roots, "node", "left").selectExpr(
        "fingerprint", "component AS root", "links"
    )


def _join_tile(tile: pa.Table, cost: int) -> pa.Table:
    """Join the tile's `low` chunk (build side) with its `high` chunk (probe side), which may be the same chunk."""
    tile = tile.sort_by("first_id")
    ids, copies, chunk = (
        tile[name].to_numpy() for name in ("first_id", "copies", "chunk")
    )
    low, high = (
        tile[name][0].as_py() if name in tile.column_names else 0
        for name in ("low", "high")
    )
    build_rows = np.flatnonzero(chunk == low)
    probe_rows = np.flatnonzero(chunk == high)
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    if len(build_rows) and len(probe_rows):
        sets, lengths, n_tokens = _encode_sets(tile["shared"])
        required = cost * lengths - tile["allowance"].to_numpy()
        tree = PrefixTree(
            [sets[row] for row in build_rows], required[build_rows], gain=2 * cost
        )
        for probes, matches in tree.links(
            ProbeIndex(
                [sets[row] for row in probe_rows], required[probe_rows], n_tokens
            )
        ):
            probes = probe_rows[probes]
            matches = build_rows[matches]
            links[probes] += copies[matches].sum()
            if low == high:
                self_matches = np.intersect1d(probes, matches, assume_unique=True)
                links[self_matches] -= copies[self_matches]
            else:
                links[matches] += copies[probes].sum()
            linked_roots = roots[np.concatenate([probes, matches])]
            if linked_roots.min() < linked_roots.max():
                roots[np.isin(roots, linked_roots, kind="table")] = linked_roots.min()
    return pa.table(
        {
            "fingerprint": tile["fingerprint"],
            "first_id": ids,
            "root": ids[roots],
            "links": links,
        }
    )


def _encode_sets(shared: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray, int]:
    """Return the sets as sorted token ids, along with their lengths and the vocabulary size.

    Membership is inverted for tokens present in most sets, which preserves all symmetric differences. A token that
    then appears in only one set counts towards its length but is dropped, since it cannot contribute to any overlap.
    """
    _, token_ids, counts = np.unique(
        pc.list_flatten(shared).to_numpy(), return_inverse=True, return_counts=True
    )
    core = np.flatnonzero(2 * counts > len(shared))
    counts[core] = len(shared) - counts[core]
    split_offsets = lengths_to_offsets(pc.list_value_length(shared).to_numpy())[1:-1]
    sets = [
        np.setxor1d(tokens, core, assume_unique=True)
        for tokens in np.split(token_ids, split_offsets)
    ]
    return (
        [tokens[counts[tokens] > 1] for tokens in sets],
        np.array([len(tokens) for tokens in sets]),
        len(counts),
    )
