"""Test approximate sketches and samples against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from feedwright import BUSINESS, REVIEW
from feedwright.functions.times import review_timestamp
from feedwright.quality import outcomes, sketches
from feedwright.queries import audits
from feedwright.sources.archive import Archive
from tests.samples import (
    to_json_line,
    make_business,
    make_df,
    make_lines_df,
    make_review,
    collect_sorted_tuples,
    values,
)


def test_size_quantiles_are_within_rank_tolerance(spark):
    rng = random.Random(1)
    sizes = {
        "many": sorted(int(rng.paretovariate(1) * 999) for _ in range(200_000)),
        "one": [0],
    }
    sizes_df = make_df(
        spark,
        [(source, size) for source in sizes for size in sizes[source]],
        "source STRING, size BIGINT",
    )

    actual = collect_sorted_tuples(sketches.estimate_size_quantiles(sizes_df))

    assert [row[:2] for row in actual] == [
        (source, permille) for source in sizes for permille in (500, 900, 990, 999)
    ]
    for source, permille, size, record_count, max_bytes in actual:
        sorted_sizes = sizes[source]
        tolerance = record_count / 2000 + 1
        assert (record_count, max_bytes) == (len(sorted_sizes), sorted_sizes[-1])
        min_rank = bisect_left(sorted_sizes, size) + 1
        max_rank = bisect_right(sorted_sizes, size)
        assert (
            min_rank - tolerance
            <= record_count * permille / 1000
            <= max_rank + tolerance
        )


def test_finds_hot_businesses_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {"giant": 100_000, "just in": 600, "just out": 299} | {
        f"rare{n}": 1 for n in range(199_101)
    }
    rows = [("feed", name) for name, count in counts.items() for _ in range(count)] + [
        ("feed", None)
    ] * 999

    actual = collect_sorted_tuples(
        sketches.find_hot_businesses(
            make_df(spark, rows, "source STRING, business_id STRING")
        )
    )

    assert actual == [
        ("feed", name, pytest.approx(counts[name], abs=300), 300_000)
        for name in ("giant", "just in")
    ]


def test_reviewer_sketches_merge_across_overlapping_batches(spark, warehouse):
    rng = random.Random(2)
    states = {"b1": "XA", "b2": "XA", "b3": "XB", "b4": None}
    businesses = [
        make_business(business_id=key, state=state) for key, state in states.items()
    ]
    businesses_df = make_df(spark, businesses * 2, BUSINESS.schema)
    dates = ["2018-12-31 23:59:59", "2019-01-01 00:00:00", "2020-01-01", None]
    reviews = [
        make_review(
            user_id=f"u{rng.randrange(20_000)}",
            business_id=rng.choice([*states, "b9"]),
            date=rng.choice(dates),
        )
        for _ in range(40_000)
    ]
    users_by_group = defaultdict(set)
    for row in (row for row in reviews if row["date"] in dates[:2]):
        state, year = states.get(row["business_id"]), int(row["date"][:4])
        for group in (
            ("state_year", state, year),
            ("state", state, None),
            ("year", None, year),
            ("all", None, None),
        ):
            users_by_group[group].add(row["user_id"])

    for batch in (reviews[:30_000], reviews[20_000:]):
        sketches.append_reviewer_sketches(
            warehouse,
            make_df(spark, batch, REVIEW.schema),
            businesses_df,
            "test.sketches",
        )

    actual = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            sketches.estimate_distinct_reviewers(warehouse.read("test.sketches"))
        )
    }
    assert actual == {
        group: pytest.approx(len(users), rel=0.05, abs=2)
        for group, users in users_by_group.items()
    }


@pytest.mark.parametrize("stored", [0, 50_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, warehouse, stored
):
    ids_df = spark.range(100_000).selectExpr("id", "string(id) AS review_id")
    sketches.save_id_bloom_filter(warehouse, ids_df.where(f"id < {stored}"), "test.ids")

    actual = collect_sorted_tuples(
        sketches.probe_id_bloom_filter(ids_df.union(ids_df), warehouse.read("test.ids"))
    )

    positives = Counter(
        int(review_id) < stored for review_id, _, maybe_loaded in actual if maybe_loaded
    )
    assert [line_count for _, line_count, _ in actual] == [2] * 100_000
    assert positives[True] == stored and positives[False] <= (100_000 - stored) / 100
    assert warehouse.read("test.ids").count() <= stored / 3


def test_stratified_sample_is_proportional_deterministic_and_uniform(
    spark, as_on_a_cluster
):
    texts = {
        "accepted": to_json_line(make_review()),
        "malformed_json": "",
        "not_object": "[]",
        "missing_key": "{}",
    }
    counts = {
        "accepted": 20_000,
        "malformed_json": 21,
        "not_object": 20,
        "missing_key": 1,
    }
    lines_df = make_lines_df(
        spark,
        [texts[outcome] for outcome, count in counts.items() for _ in range(count)],
    )

    sample = collect_sorted_tuples(outcomes.sample_by_outcome(lines_df, REVIEW))

    assert Counter(row[1:] for row in sample) == {
        (name, texts[name]): math.ceil(n / 20) for name, n in counts.items()
    }
    assert sample == collect_sorted_tuples(
        outcomes.sample_by_outcome(lines_df.repartition(7), REVIEW)
    )
    sampled_ids = [line_id for line_id, outcome, _ in sample if outcome == "accepted"]
    assert max(
        abs(rank / 1000 - line_id / 20_000)
        for rank, line_id in enumerate(sampled_ids, 1)
    ) <= 2.5 / math.sqrt(1000)


def test_estimates_are_within_tolerance_on_shared_archive(spark, data_root):
    archive = Archive(spark, f"{data_root}/sf0.1")
    stored_df = archive.table("stored_reviews")
    incoming_df = archive.accepted_lines(REVIEW)
    stored_ids = set(values(stored_df, "review_id"))
    incoming_ids = collect_sorted_tuples(incoming_df, "review_id", "business_id")

    probe_results = collect_sorted_tuples(
        audits.approx_already_loaded(spark, archive.folder)
    )
    assert {
        review_id: line_count for review_id, line_count, _ in probe_results
    } == Counter(review_id for review_id, _ in incoming_ids)
    confusion_matrix = Counter(
        (review_id in stored_ids, maybe_loaded)
        for review_id, _, maybe_loaded in probe_results
    )
    assert (
        confusion_matrix[True, False] == 0
        and confusion_matrix[False, True] <= confusion_matrix[False, False] / 100
    )

    counts = Counter(business_id for _, business_id in incoming_ids)
    tolerance = len(incoming_ids) / 1000
    hot_businesses_df = audits.approx_hot_businesses(spark, archive.folder).where(
        "source = 'review_lines'"
    )
    estimates = dict(
        collect_sorted_tuples(hot_businesses_df, "business_id", "estimate")
    )
    assert {key for key in counts if counts[key] >= 2 * tolerance} <= set(estimates)
    assert all(
        counts[key] >= tolerance >= abs(estimate - counts[key])
        for key, estimate in estimates.items()
    )

    grand_total_df = audits.approx_distinct_reviewers(spark, archive.folder).where(
        "level = 'all'"
    )
    users = set(values(stored_df.where(review_timestamp().isNotNull()), "user_id"))
    assert values(grand_total_df, "reviewers") == [pytest.approx(len(users), rel=0.05)]
