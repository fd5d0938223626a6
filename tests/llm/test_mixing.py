import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedwright.llm import frames, mixing, queries
from tests.llm.corpus import read_parquet_rows, table, words

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * budget_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    sizes, by_source = Counter(), defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(words(text))
    for row in plan:
        by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert sum(row.size for row in source_rows) == sizes[source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.001
        )
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size and (
                not row.size or abs(row.copies - target / sizes[source]) < 1
            )


def test_pivotal_sampling_preserves_total_and_expected_values():
    masses = [10, 0, 45, 3, 70, 9]
    capacities = [100, 5, 50, 3, 200, 10]
    rng = random.Random(10)
    draws = np.array(
        [mixing.pivotal_sample(masses, capacities, rng) for _ in range(20_000)]
    )
    assert (draws.sum(axis=1) == sum(masses)).all()
    assert ((draws > 0) & (draws < capacities)).sum(axis=1).max() == 1
    assert draws.mean(axis=0) == pytest.approx(masses, rel=0.06)


def test_deep_sampling_tree_handles_edge_cases_and_source_skew(
    spark, monkeypatch, as_on_a_cluster
):
    rng = random.Random(11)
    sources = ["hot"] * 8 + ["B", "a", "\uffff", "😀", "", None]
    rows = [
        (doc_id, "w " * rng.randint(1, 30), rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [
        rows[0],
        (None, "no id", "a"),
        (300, None, "void"),
        (301, "", "a"),
        (302, "one", "tiny"),
    ]
    rows += [(303, "w " * 50_000, "long")]
    docs = table(spark, rows, DOCS_SCHEMA)
    plan = mixing.plan_mix(docs, (5, 2, 1), fan_in=8).collect()
    assert_meets_targets(plan, rows)

    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    repartitioned_plan = mixing.plan_mix(docs.repartition(3), (5, 2, 1), fan_in=8)
    assert Counter(repartitioned_plan.collect()) == Counter(plan)
    mixed = mixing.apply_mix(docs, repartitioned_plan)
    copies = {row.doc_id: row.copies for row in plan}
    assert mixed.columns == docs.columns
    assert Counter(row[:3] for row in mixed.collect()) == Counter(
        row for row in rows for _ in range(copies[row[0]])
    )


def test_named_weights_with_unreachable_budget(spark):
    docs = table(
        spark, [(1, "a b", "x"), (2, "a b", None), (3, "a b", "unlisted")], DOCS_SCHEMA
    )
    plan = mixing.plan_mix(docs, {"x": 9, None: 1}, share=10)
    assert [row.copies for row in sorted(plan.collect())] == [3, 3, 0]


def test_corpus_report_meets_targets(spark, data_root):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_parquet_rows(data_root, "documents")
    ]
    assert_meets_targets(
        queries.source_mix(spark, f"{data_root}/sf0.001").collect(), rows
    )


def test_empty_table(spark):
    assert mixing.plan_mix(table(spark, [], DOCS_SCHEMA), (1,)).collect() == []
