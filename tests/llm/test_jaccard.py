import random
from collections import Counter

import numpy as np

from feedwright.llm import frames, jaccard, queries
from feedwright.llm.prefix_tree import PrefixTree, ProbeIndex
from tests.llm.corpus import generate_text, read_parquet_rows, table, words


def brute_force(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> Counter:
    shingle_sets = []
    for _, text in rows:
        tokens = words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(tokens[start : start + shingle_size])
                for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            left is not right
            and overlap > 0
            and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
        )

    neighbors = [
        [other for other, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    result = Counter()
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = {
                other for node in frontier for other in neighbors[node]
            } - visited
        component_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result[
            doc_id,
            len(shingle_sets[index]),
            min(component_ids, default=None),
            len(neighbors[index]),
        ] += 1
    return result


def build_edge_case_corpus() -> list[tuple]:
    """Build tight and loose near-duplicate clusters, an edit chain, exact duplicates, a shared passage and edge cases."""
    rng = random.Random(15)

    def apply_edits(text: str, edit_count: int) -> str:
        tokens = text.split()
        for _ in range(edit_count):
            position = rng.randrange(len(tokens))
            tokens[position : position + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 1)
            ).split()
        return " ".join(tokens)

    tight_base = generate_text(rng, 150)
    loose_base = generate_text(rng, 100)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(40):
        chain.append(apply_edits(chain[-1], 1))
    texts = [apply_edits(tight_base, rng.randint(0, 2)) for _ in range(120)]
    texts += [apply_edits(loose_base, rng.randint(0, 5)) for _ in range(80)]
    texts += (
        [f"{passage} {generate_text(rng, rng.randint(0, 30))}" for _ in range(50)]
        + chain
        + [generate_text(rng, 30)] * 30
    )
    texts += [generate_text(rng, rng.randint(1, 8), "a") for _ in range(60)] + [
        generate_text(rng, 40) for _ in range(30)
    ]
    numbered_words = [f"w{number}" for number in range(14)]
    long_text = generate_text(rng, 20_000)
    texts += [" ".join(numbered_words[:length]) for length in (11, 12, 14)] + [
        long_text,
        apply_edits(long_text, 50),
    ]
    texts += [None, None, "", " \n", "A b", "a\tB", "É", "é", "a\u00a0b"]
    texts += ["x" * 99 + "a", "x" * 99 + "b", "a\0", "a\0\0"]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, tight_base),
        (None, "only null ids"),
        (None, "only null ids"),
    ]


def test_trie_reports_each_pair_once():
    rng = np.random.default_rng(16)
    for _ in range(100):
        indexed_sets, probe_sets = (
            [np.flatnonzero(rng.random(7) < 0.5) for _ in range(25)] for _ in range(2)
        )
        thresholds, probe_thresholds = rng.integers(-3, 10, (2, 25))
        groups = PrefixTree(indexed_sets, thresholds, gain=4).links(
            ProbeIndex(probe_sets, probe_thresholds, 7)
        )
        assert sorted(
            (probe, member)
            for probes, members in groups
            for probe in probes
            for member in members
        ) == [
            (probe, member)
            for probe, member in np.ndindex(25, 25)
            if 4 * len(set(probe_sets[probe]) & set(indexed_sets[member]))
            >= probe_thresholds[probe] + thresholds[member]
        ]


def test_join_equals_brute_force(spark):
    rows = build_edge_case_corpus()
    assert Counter(jaccard.jaccard_join(table(spark, rows)).collect()) == brute_force(
        rows, 5, 80
    )


def test_join_with_small_blocks_and_no_broadcast_equals_brute_force(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    rows = build_edge_case_corpus()
    joined = jaccard.jaccard_join(
        table(spark, rows), 3, 0.9, block_bytes=20_000, chunk_shingles=6000
    )
    assert Counter(joined.collect()) == brute_force(rows, 3, 90)


def test_empty_table(spark):
    assert jaccard.jaccard_join(table(spark, [])).collect() == []


def test_similar_documents_query_equals_brute_force(spark, data_root):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(data_root, "documents")
    ]
    assert Counter(
        queries.similar_documents(spark, f"{data_root}/sf0.001").collect()
    ) == brute_force(rows, 3, 90)
