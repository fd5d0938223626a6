"""Test distributed operators against brute-force results, using hot keys that span several partitions."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedwright.analytics import network, places
from feedwright.operators.asof import asof_join
from feedwright.operators.components import connected_components
from feedwright.operators.lookup import SHARD, HotKeys, lookup_join
from feedwright.operators.ordered import (
    OrderedGroups,
    next_non_null,
    max_preceding,
    previous_non_null,
    sum_preceding,
    sum_excluding_current,
)
from feedwright.operators.overlap import find_hot_members, find_top_overlaps
from feedwright.operators.proximity import compute_neighbourhoods
from feedwright.operators.ranking import latest_per_key
from feedwright.session import setting
from feedwright.specs import BUSINESS, REVIEW
from tests.samples import (
    make_business,
    collect_dicts,
    get_executed_plan,
    make_df,
    make_review,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SITE_SCHEMA = "site STRING, latitude DOUBLE, longitude DOUBLE, weight BIGINT, labels ARRAY<STRING>"


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def test_sliced_windows_match_native_windows(spark, chance):
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [
        (chance.choice(keys), n, chance.randrange(99) if n % 170 == 0 else None, n % 7)
        for n in range(600)
    ]
    df = make_df(spark, rows, "key STRING, n INT, rare INT, amount INT")
    window_spec = "PARTITION BY key ORDER BY n"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(amount) {over_preceding}, 0) AS a",
        "sum(amount) OVER (PARTITION BY key) - amount AS b",
        f"max(rare) {over_preceding} AS c",
        f"last(rare, true) {over_preceding} AS d",
        f"first(rare, true) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS e",
    )

    groups = OrderedGroups.of(df, ["key"], ["n"])
    scanned = groups.scan(
        a=sum_preceding("amount"),
        b=sum_excluding_current("amount"),
        c=max_preceding("rare"),
        d=previous_non_null("rare"),
        e=next_non_null("rare"),
    )

    assert collect_sorted_tuples(scanned.rows) == collect_sorted_tuples(expected_df)
    assert max(Counter(collect_sorted_tuples(groups.sliced, "_slice")).values()) < 200


def test_groups_that_fit_a_partition_are_read_and_shuffled_once(spark):
    rows = [(None if n % 50 == 0 else str(n % 50), n) for n in range(500)]

    groups = OrderedGroups.of(make_df(spark, rows, "key STRING, n INT"), ["key"], ["n"])
    numbered_df = groups.scan(earlier=sum_preceding("1")).rows

    plan = get_executed_plan(numbered_df).toString()
    assert (plan.count("Scan"), plan.count("Exchange")) == (1, 1)
    assert collect_sorted_tuples(numbered_df, "n", "earlier") == [
        (n, n // 50) for n in range(500)
    ]


@pytest.mark.parametrize("hot", ["hot", None])
def test_only_skewed_groups_are_split(spark, hot):
    rows = [(hot if n % 3 == 0 else str(n), n) for n in range(900)]

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "true"):
        groups = OrderedGroups.of(
            make_df(spark, rows, "key STRING, n INT"), ["key"], ["n"]
        )
    numbered_df = groups.scan(earlier=sum_preceding("1")).rows

    plan = get_executed_plan(numbered_df).toString()
    assert plan.count("Scan") == 2 and "Coalesce" not in plan
    slice_sizes = Counter(
        collect_sorted_tuples(groups.sliced.where("_slice >= 0"), "key", "_slice")
    )
    assert {key for key, _ in slice_sizes} == {hot} and max(slice_sizes.values()) < 150
    assert collect_sorted_tuples(numbered_df, "n", "earlier") == [
        (n, 0 if n % 3 else n // 3) for n in range(900)
    ]


@pytest.mark.parametrize(("task_size", "is_cut"), [("64m", False), ("16b", True)])
def test_group_is_split_when_it_exceeds_advisory_partition_size(
    spark, task_size, is_cut
):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(200 * cores).selectExpr(
        f"if(id % {2 * cores} = 0, 0, id) AS key", "id AS n"
    )

    with (
        setting(spark, "spark.sql.shuffle.partitions", str(4 * cores)),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", task_size),
    ):
        assert OrderedGroups.of(df, ["key"], ["n"]).has_borders == is_cut


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_handle_empty_input(spark, keys):
    groups = OrderedGroups.of(make_df(spark, [], "key STRING, n INT"), keys, ["n"])
    assert collect_sorted_tuples(groups.scan(earlier=sum_preceding("1")).rows) == []


def test_asof_join(spark, chance):
    keys = ["hot", "hot", "hot", "a", None]
    times = [*range(20), None]
    events = [
        (chance.choice([*keys, "unknown"]), chance.choice(times), n) for n in range(300)
    ]
    states = [
        (chance.choice(keys), chance.choice(times), n, chance.choice(["x", None]))
        for n in range(40)
    ]

    def get_state_as_of(key, time) -> tuple:
        candidates = [
            s[1:]
            for s in states
            if None not in (key, time, s[1]) and s[0] == key and s[1] <= time
        ]
        return max(candidates, default=(None, None, None))

    joined_df = asof_join(
        make_df(spark, events, "k STRING, t INT, event INT"),
        make_df(spark, states * 2, "k STRING, since INT, state INT, note STRING"),
        "k",
        ("t", "event"),
        ("since", "state"),
    )

    assert Counter(collect_sorted_tuples(joined_df)) == Counter(
        (*event, *get_state_as_of(*event[:2])) for event in events
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_native_join(spark, how):
    fact_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )
    dimension_df = (
        spark.range(0, 900, 1)
        .where("id % 2 = 1")
        .selectExpr("id AS key", "-id AS detail")
    )
    assert collect_sorted_tuples(
        lookup_join(fact_df, dimension_df, ["key"], ["id"], how)
    ) == collect_sorted_tuples(fact_df.join(dimension_df, "key", how))


def test_hot_keys_including_null_are_salted(spark):
    fact_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )
    shard_sizes = Counter(
        collect_sorted_tuples(
            HotKeys.of(fact_df, ["key"]).scatter(fact_df, by=["id"]), "key", SHARD
        )
    )
    assert max(shard_sizes.values()) < 110


def test_latest_per_key_reduces_rows_before_shuffle(spark):
    latest_df = latest_per_key(
        spark.range(99).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
    )
    assert collect_sorted_tuples(latest_df) == [(0, 98), (1, 97)]
    assert (
        "Partial"
        in latest_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange")[-1]
    )


def test_connected_components_of_long_chain_star_and_cycle(spark, chance):
    chain = [f"c{n:04d}" for n in chance.sample(range(3000), 3000)]
    star = [("s500", f"s{n:03d}") for n in range(1000)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star,
        ("alone", "alone"),
        ("x", "y"),
        ("y", "x"),
    ]

    actual = collect_sorted_tuples(
        connected_components(make_df(spark, edges, "node STRING, other STRING")),
        "node",
        "component",
    )

    expected = (
        dict.fromkeys(chain, "c0000")
        | {leaf: "s000" for _, leaf in star}
        | {"x": "x", "y": "x"}
    )
    assert actual == sorted(expected.items())


def test_neighbourhoods_handle_dense_clusters_pole_and_antimeridian(spark, chance):
    def sample_nearby_point(
        latitude: float, longitude: float, degrees: float
    ) -> tuple[float, float]:
        lat_offset = chance.uniform(-degrees, degrees)
        lon_offset = chance.uniform(-degrees, degrees)
        return latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180

    points = (
        [sample_nearby_point(40, -70, 0.004) for _ in range(300)]
        + [sample_nearby_point(40, -70, 1e-6) for _ in range(80)]
        + [(40, -70)] * 20
    )
    points += [sample_nearby_point(-10, 180, 0.002) for _ in range(60)]
    points += [(chance.choice([90, 89.999]), n * 9.0) for n in range(-20, 20)]
    sites = [
        (f"s{n:03d}", *point, n % 3 + 1, chance.sample("abc", n % 4))
        for n, point in enumerate(points)
    ]

    blocks_by_site = defaultdict(list)
    for row in collect_dicts(
        compute_neighbourhoods(
            make_df(spark, sites, SITE_SCHEMA), 200, with_nearest=True, crowd=12
        )
    ):
        blocks_by_site[row["site"]].append(row)

    for name, *point, _, labels in sites:
        neighbours = [
            (s[0], s[3], d)
            for s in sites
            if set(labels) & set(s[4]) and (d := haversine_metres(point, s[1:3])) <= 200
        ]
        nearest_distance = min(
            (row["distance_m"] for row in blocks_by_site[name] if row["other"] != name),
            default=None,
        )
        assert sum(row["weight"] for row in blocks_by_site[name]) == sum(
            weight for _, weight, _ in neighbours
        )
        assert nearest_distance == pytest.approx(
            min((d for other, _, d in neighbours if other != name), default=None),
            abs=1e-6,
        )


def test_dense_cluster_avoids_quadratic_pair_explosion(spark, chance):
    sites = [
        (f"s{n}", 5 + chance.random() / 1e4, 5 + chance.random() / 1e4, 1, [""])
        for n in range(5000)
    ]
    blocks_df = compute_neighbourhoods(make_df(spark, sites, SITE_SCHEMA), 150)
    ((row_count, total_weight),) = collect_sorted_tuples(
        blocks_df.selectExpr("count(*) AS rows", "sum(weight) AS weight")
    )
    assert total_weight == 5000**2 and row_count <= 8 * 5000


def test_border_point_does_not_merge_two_districts(spark):
    north_offsets_m = {
        "a1": 0,
        "a2": 0,
        "a3": 0,
        "a4": 100,
        "between": 240,
        "z4": 380,
        "z1": 480,
        "z2": 480,
        "far": 900,
    }
    businesses = [
        make_business(business_id=name, latitude=m / 111_195, longitude=0.0)
        for name, m in north_offsets_m.items()
    ]

    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            places.cluster_districts(make_df(spark, businesses, BUSINESS.schema))
        )
    }

    assert actual["a4"] == (5, "core", "a1")
    assert actual["between"] == (3, "border", "a1")
    assert actual["z4"] == (4, "core", "z4")
    assert actual["z1"] == (3, "border", "z4")
    assert actual["far"] == (1, "alone", None)


@pytest.mark.parametrize("giants", [0, 3, 70])
def test_top_overlaps_are_exact_with_hot_members(spark, chance, giants):
    items = [f"i{n:03d}" for n in range(150)]
    sizes = [chance.choice([1, 2, 5, 14]) for _ in range(60)] + [
        chance.randrange(110, 140) for _ in range(giants)
    ]
    memberships = [
        (item, f"m{member}")
        for member, size in enumerate(sizes)
        for item in chance.sample(items, size)
    ]
    members_by_item = {
        item: {member for other, member in memberships if other == item}
        for item in items
    }
    expected = []
    for item in items:
        ranked = sorted(
            (-len(members_by_item[item] & members_by_item[other]), other)
            for other in items
            if other != item
        )
        expected += [
            (item, position, other, -neg_overlap)
            for position, (neg_overlap, other) in enumerate(ranked[:5], 1)
            if neg_overlap
        ]

    memberships_df = make_df(spark, memberships, "item STRING, member STRING")
    overlaps_df = find_top_overlaps(memberships_df, 5, tile=8 if giants else 16)

    assert {f"m{60 + n}" for n in range(giants)} <= set(
        find_hot_members(memberships_df, tile=8)
    )
    assert (
        collect_sorted_tuples(overlaps_df, "item", "position", "other", "shared")
        == expected
    )


@pytest.fixture
def reviews(chance) -> list[dict]:
    """Return reviews with a high-degree business and user, an isolated pair, and overlapping user and business IDs."""
    pairs = [
        (
            chance.choice([0, chance.randrange(80)]),
            chance.choice([0, chance.randrange(50)]),
        )
        for _ in range(900)
    ]
    stars = [1.0, 2.0, 3.5, 5.0, 5.0, 0.0, None, math.nan]
    return [
        make_review(
            review_id=f"r{n}",
            user_id=str(user),
            business_id=str(business),
            stars=chance.choice(stars),
        )
        for n, (user, business) in enumerate([*pairs, (99, 99)])
    ]


def build_incidence_matrix(reviews: list[dict]) -> tuple[np.ndarray, dict[str, int]]:
    """Return the incidence matrix (reviews by user and business nodes) and each business's column index."""
    nodes = sorted(
        {
            (node_type, row[node_type])
            for row in reviews
            for node_type in ("user_id", "business_id")
        }
    )
    matrix = np.array(
        [
            [row[node_type] == node_id for node_type, node_id in nodes]
            for row in reviews
        ],
        float,
    )
    return matrix, {
        node_id: column
        for column, (node_type, node_id) in enumerate(nodes)
        if node_type == "business_id"
    }


def test_pagerank_is_within_tolerance_of_exact_solution(spark, reviews):
    matrix, columns = build_incidence_matrix(reviews)
    identity = np.eye(matrix.shape[1])
    adjacency = (matrix.T @ matrix > 0) - identity
    exact_ranks = np.linalg.solve(
        identity - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(identity), 0.15),
    )

    actual = collect_sorted_tuples(
        network.compute_pagerank(
            network.visits(make_df(spark, reviews * 2, REVIEW.schema))
        )
    )

    assert actual == [
        (business_id, adjacency[n].sum(), pytest.approx(exact_ranks[n], rel=0.005))
        for business_id, n in columns.items()
    ]


def test_adjusted_ratings_are_within_tolerance_of_exact_solution(spark, reviews):
    rated_reviews = [
        row for row in reviews if row["stars"] is not None and 1 <= row["stars"] <= 5
    ]
    (matrix, columns), stars = build_incidence_matrix(rated_reviews), np.array(
        [row["stars"] for row in rated_reviews]
    )
    biases = np.linalg.solve(
        matrix.T @ matrix + 10 * np.eye(matrix.shape[1]),
        matrix.T @ (stars - stars.mean()),
    )
    exact_ratings = stars.mean() + biases

    actual = collect_sorted_tuples(
        network.adjusted_ratings(make_df(spark, reviews + reviews[:99], REVIEW.schema))
    )

    assert actual == [
        (business_id, matrix[:, n].sum(), pytest.approx(exact_ratings[n], abs=0.0005))
        for business_id, n in columns.items()
    ]
