"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a sample, and every row is assigned to a leaf. A query probes leaves in best-bin-first order, and
the number of probes is calibrated against exact neighbours. Leaves are packed into partitions of bounded size (cells),
with oversized leaves split across several. Each query is routed only to the cells that contain its leaves.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.execution import register_pickle_by_value
from feedwright.llm.batches import expand_ranges
from feedwright.llm.kmeans_tree import KMeansTree
from feedwright.operators.ranking import top_n_per_group
from feedwright.scratch import snapshot

register_pickle_by_value(__name__)

_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_QUERY_BATCH_SIZE = 256
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index. `rows` holds the `vec_id`, `embedding` and `leaf` of every indexed vector."""

    tree: KMeansTree
    dimensions: int
    rows: DataFrame
    leaf_sizes: np.ndarray


@dataclass(frozen=True)
class Calibration:
    visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    sample_size: int = 32_768,
    branching: int = 16,
    leaf_points: int = 32,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid row of `vectors` (`vec_id`, `embedding`) with a tree fitted on at most `sample_size` of them.

    A row is skipped if its id is null, or if its vector is null, is all zeros, has a null or non-finite component, or
    does not have the most common length. Other columns are ignored.
    """
    valid = _filter_valid_vectors(vectors)
    size_mode = (
        valid.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    dimensions, n_rows = size_mode or (1, 0)
    valid = valid.where(F.size("embedding") == dimensions)
    sample = _sample(valid, n_rows, sample_size, seed)
    tree = KMeansTree.fit(
        _l2_normalize(_to_matrix(sample, dimensions)), branching, leaf_points, seed
    )

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf",
                pa.array(tree.assign(_l2_normalize(_to_matrix(batch, dimensions)))),
            )

    rows = snapshot(
        valid.mapInArrow(
            assign_leaves, f"{valid.schema.toNullable().toDDL()}, leaf int"
        )
    )
    counts = rows.groupBy("leaf").count().toArrow()
    leaf_sizes = np.zeros(tree.leaves, np.int64)
    leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(tree, dimensions, rows, leaf_sizes)


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    sample_size: int = 256,
) -> Calibration:
    """Find the fewest leaf probes that reach `target_recall` against exact search on a sample of `queries`."""
    queries = _prepare_queries(queries, index)
    dimensions = index.dimensions
    sample = _sample(queries, queries.count(), sample_size, seed=1)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_matches(
                sample, pa.table(batch), dimensions, k
            ).to_batches()

    exact = (
        _rank_matches(index.rows.mapInArrow(search_exact, _MATCH_SCHEMA), k)
        .select("query_id", "leaf")
        .collect()
    )
    neighbour_leaves = defaultdict(list)
    for query_id, leaf in exact:
        neighbour_leaves[query_id].append(leaf)
    hits_by_probe = np.zeros(index.tree.leaves, np.int64)
    for query_id, point in zip(
        sample["vec_id"].to_pylist(), _l2_normalize(_to_matrix(sample, dimensions))
    ):
        np.add.at(
            hits_by_probe,
            np.argsort(list(index.tree.best_bins(point)))[neighbour_leaves[query_id]],
            1,
        )
    if not hits_by_probe.any():
        return Calibration(index.tree.leaves, 1.0)
    recalls = np.cumsum(hits_by_probe) / hits_by_probe.sum()
    last_probe = int(np.searchsorted(recalls, target_recall))
    return Calibration(last_probe + 1, float(recalls[last_probe]))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    cell_rows: int = 4096,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours: `query_id`, `rank`, `vec_id` and exact cosine `score`.

    Each query probes `visits` leaves, or more if they contain too few rows. Rows with the query's own id are excluded.
    Ties are broken by the smaller id. Duplicate rows are separate candidates, and queries with the same id share one
    result list. Invalid queries (see `build_index`) return no rows, and the result is empty if either input is empty.
    A task holds about `cell_rows` rows and at most about `block_queries` queries.
    """
    queries = _prepare_queries(queries, index)
    tree = index.tree
    dimensions = index.dimensions
    leaf_sizes = index.leaf_sizes
    first_cells, cell_counts = _assign_cells(leaf_sizes, cell_rows)
    n_blocks = max(1, -(-queries.count() // block_queries))

    def select_leaves(point: np.ndarray) -> np.ndarray:
        bins = tree.best_bins(point)
        leaves = list(islice(bins, visits))
        while leaf_sizes[leaves].sum() <= k and len(leaves) < tree.leaves:
            leaves.append(next(bins))
        return np.sort(leaves)

    def replicate_to_cells(query: pa.RecordBatch, point: np.ndarray) -> pa.RecordBatch:
        leaves = select_leaves(point)
        leaf_cells = expand_ranges(first_cells[leaves], cell_counts[leaves])
        cells, starts = np.unique(leaf_cells, return_index=True)
        by_cell = pa.ListArray.from_arrays(
            [*starts, len(leaf_cells)], np.repeat(leaves, cell_counts[leaves])
        )
        return (
            query.take(np.zeros_like(cells))
            .append_column("cell", pa.array(cells))
            .append_column("leaves", by_cell)
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE)
        ):
            points = _l2_normalize(_to_matrix(chunk, dimensions))
            yield pa.concat_batches(
                [
                    replicate_to_cells(chunk.slice(i, 1), point)
                    for i, point in enumerate(points)
                ]
            )

    def search_cell(cell_queries: pa.Table, cell_vectors: pa.Table) -> pa.Table:
        return _top_k_matches(cell_queries, cell_vectors, dimensions, k)

    # Queries are small but expensive to process, so Spark would otherwise use too few tasks for the tree traversal.
    partitioned = queries.repartition(
        max(n_blocks, queries.sparkSession.sparkContext.defaultParallelism)
    )
    routed = partitioned.mapInArrow(
        route_queries,
        f"{queries.schema.toNullable().toDDL()}, cell long, leaves array<long>",
    )
    query_side = routed.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(n_blocks)))
    cell = F.lit(first_cells)[F.col("leaf")] + F.pmod(
        F.xxhash64("vec_id"), F.lit(cell_counts)[F.col("leaf")]
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    index_side = index.rows.select("*", cell.alias("cell"), all_blocks.alias("block"))
    cogrouped = query_side.groupBy("cell", "block").cogroup(
        index_side.groupBy("cell", "block")
    )
    return _rank_matches(cogrouped.applyInArrow(search_cell, _MATCH_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _prepare_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .where(F.size("embedding") == index.dimensions)
        .distinct()
    )


def _sample(df: DataFrame, n_rows: int, sample_size: int, seed: int) -> pa.Table:
    """Return the `sample_size` rows with the smallest id hashes.

    Pre-filtering to about twice that many rows limits the data each task sends.
    """
    id_hash = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 52)) / (1 << 52)
    return (
        df.where(id_hash * n_rows < 2 * sample_size)
        .orderBy(id_hash, "embedding")
        .limit(sample_size)
        .toArrow()
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, ["query_id"], "score DESC, vec_id", k, "rank")


def _assign_cells(
    leaf_sizes: np.ndarray, cell_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first cell and number of cells. Consecutive small leaves are packed into one cell."""
    cell_counts = np.maximum(1, -(-leaf_sizes // cell_rows))
    first_cells = np.zeros_like(cell_counts)
    cell = 0
    rows_in_cell = 0
    for leaf, size in enumerate(leaf_sizes):
        if rows_in_cell and rows_in_cell + size > cell_rows:
            cell, rows_in_cell = cell + 1, 0
        first_cells[leaf] = cell
        cell = cell + cell_counts[leaf] - 1
        rows_in_cell = rows_in_cell + size
    return first_cells, cell_counts


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert the embeddings to a float64 matrix.

    Each row is scaled by a power of two, which prevents overflow without affecting cosine similarity.
    """
    values = np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        -1, dimensions
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _top_k_matches(
    queries: pa.Table, rows: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's `k` nearest `rows`, restricted to its `leaves` if that column is present.

    Rounding in a matrix product varies by position, so the product is only used to select candidates. These are then
    rescored pair by pair, so that identical vectors tie exactly.
    """
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    points = _to_matrix(rows, dimensions)
    norms = np.linalg.norm(points, axis=1)
    unit_vectors = _l2_normalize(points)
    query_ids, row_indices, scores = [], [], []
    for batch in queries.to_batches(_QUERY_BATCH_SIZE):
        query_vectors = _to_matrix(batch, dimensions)
        if "leaves" in batch.column_names:
            cosines = _cosines_in_leaves(
                _l2_normalize(query_vectors), batch["leaves"], unit_vectors, leaves
            )
        else:
            cosines = _l2_normalize(query_vectors) @ unit_vectors.T
        for query_id, query, approx in zip(
            batch["vec_id"].to_pylist(), query_vectors, cosines
        ):
            candidates = np.flatnonzero((ids != query_id) & np.isfinite(approx))
            if len(candidates) > k:
                candidates = candidates[
                    approx[candidates]
                    >= np.partition(approx[candidates], -k)[-k] - _ROUNDING_TOLERANCE
                ]
            exact = (points[candidates] * query).sum(axis=1) / (
                norms[candidates] * np.sqrt((query * query).sum())
            )
            top_k = np.lexsort((ids[candidates], -exact))[:k]
            query_ids += [query_id] * len(top_k)
            row_indices += candidates[top_k].tolist()
            scores += exact[top_k].tolist()
    columns = (
        pa.array(query_ids, pa.int64()),
        ids[row_indices],
        leaves[row_indices],
        pa.array(scores, pa.float64()),
    )
    return pa.table(list(columns), ["query_id", "vec_id", "leaf", "score"])


def _cosines_in_leaves(
    queries: np.ndarray, probes: pa.ListArray, points: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities with one matrix product per leaf, against the queries that probe it.

    All vectors must be normalized and `points` must be sorted by leaf. Points in unprobed leaves are left at -inf.
    """
    cosines = np.full((len(queries), len(points)), -np.inf)
    probed_leaves = probes.flatten().to_numpy()
    query_indices = np.repeat(
        np.arange(len(queries)), probes.value_lengths().to_numpy()
    )
    for leaf in np.unique(probed_leaves):
        (start, end), query_rows = (
            np.searchsorted(leaves, [leaf, leaf + 1]),
            query_indices[probed_leaves == leaf],
        )
        cosines[query_rows, start:end] = queries[query_rows] @ points[start:end].T
    return cosines
