from collections import defaultdict

import numpy as np
import pytest

from feedwright.llm import neighbours, queries
from tests.llm.corpus import read_parquet_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    result, vectors: dict[int, list[float]], query_ids: list[int]
) -> float:
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == query_ids
    for query_id, rows in rows_by_query.items():
        cosines = dict(
            zip(
                ids[ids != query_id],
                (points * points[ids == query_id]).sum(axis=1)[ids != query_id],
            )
        )
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [cosines[row.vec_id] for row in rows], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(sorted(cosines, key=lambda id_: (-cosines[id_], id_))[:5])
        )
    return hits / (5 * len(rows_by_query))


def test_clustered_vectors_need_few_leaf_visits_and_skewed_leaf_is_split(spark):
    rng = np.random.default_rng(14)
    points = rng.normal(size=(40, 12))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.1, (3000, 12)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df, sample_size=1500, leaf_points=16)
    query_df = vectors_df.where("vec_id % 20 = 0")
    calibration = neighbours.calibrate(index, query_df, 5, sample_size=80)
    assert index.leaf_sizes.sum() == 3000
    assert calibration.recall >= 0.95 and calibration.visits < index.tree.leaves / 5
    result = neighbours.search(
        index, query_df, 5, calibration.visits, cell_rows=200, block_queries=60
    )
    assert compute_recall(result, vectors, list(range(0, 3000, 20))) >= 0.9


def test_search_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (4, [-1e-300, 0.0]),
        (4, [-1e-300, 0.0]),
    ]
    vectors_df = table(
        spark,
        [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)],
        VECTORS_SCHEMA,
    )
    matches = sorted(
        neighbours.search(
            neighbours.build_index(vectors_df, leaf_points=1), vectors_df, 5, visits=1
        ).collect()
    )
    ids_by_query = {
        query_id: [row.vec_id for row in matches if row.query_id == query_id]
        for query_id, *_ in matches
    }
    assert ids_by_query == {
        1: [2, 3, 4, 4],
        2: [3, 1, 4, 4],
        3: [2, 1, 4, 4],
        4: [2, 3, 1],
    }
    assert [row.score for row in matches[:3]] == pytest.approx([0.5**0.5, 0.5**0.5, -1])


def test_empty_table(spark):
    vectors_df = table(spark, [], VECTORS_SCHEMA)
    index = neighbours.build_index(vectors_df)
    assert (
        neighbours.search(
            index, vectors_df, 5, neighbours.calibrate(index, vectors_df, 5).visits
        ).collect()
        == []
    )


def test_corpus_recall(spark, data_root):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(data_root, "embeddings", "sf0.1")
    }
    result = queries.nearest_vectors(spark, f"{data_root}/sf0.1")
    assert (
        compute_recall(
            result, vectors, sorted(vec_id for vec_id in vectors if vec_id % 50 == 0)
        )
        >= 0.9
    )
