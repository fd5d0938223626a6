"""Test model predictions on unseen records."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS, ALSModel

from feedwright import BUSINESS, REVIEW
from feedwright.models import category, closure, recommend, stars
from feedwright.sources.archive import Archive
from tests.samples import (
    make_business,
    make_df,
    make_review,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def archive(spark, data_root) -> Archive:
    return Archive(spark, f"{data_root}/sf0.01")


def make_reviews_df(spark, row_overrides: list[dict]):
    return make_df(
        spark,
        [
            make_review(review_id=f"r{n}", **overrides)
            for n, overrides in enumerate(row_overrides)
        ],
        REVIEW.schema,
    )


def make_businesses_df(spark, row_overrides: list[dict]):
    return make_df(
        spark,
        [
            make_business(business_id=f"b{n}", **overrides)
            for n, overrides in enumerate(row_overrides)
        ],
        BUSINESS.schema,
    )


def test_predicted_stars_depend_only_on_full_review_text(spark):
    train_rows = [
        {"text": text, "stars": rating}
        for text, rating in [("lovely", 5), ("awful", 1), ("awful", 99)]
    ] * 30
    test_rows = [
        {"text": "LOVELY!"},
        {"text": "zzz " * 20_000 + "awful"},
        {"text": None},
        {"text": "", "stars": 1.0},
    ]

    predictions_df = stars.predict_stars(
        make_reviews_df(spark, train_rows), make_reviews_df(spark, test_rows)
    )

    positive_score, negative_score, null_score, empty_score = (
        score
        for _, score in collect_sorted_tuples(
            predictions_df, "review_id", "predicted_stars"
        )
    )
    assert (
        5 >= positive_score > 4.5
        and 1 <= negative_score < 1.5
        and null_score == empty_score == pytest.approx(3, abs=0.1)
    )


def test_closure_score_ignores_is_open_and_handles_missing_and_extreme_values(spark):
    train_rows = [
        {"is_open": 0, "hours": None},
        {"is_open": 1},
        {"is_open": 1, "stars": math.nan},
        {"is_open": 7},
    ] * 9
    null_fields = dict.fromkeys(BUSINESS.columns[1:])
    test_rows = [
        {"is_open": 0},
        {"is_open": 1},
        null_fields,
        {"stars": math.inf, "review_count": -(2**63)},
    ]

    predictions_df = closure.predict_closed(
        make_businesses_df(spark, train_rows), make_businesses_df(spark, test_rows)
    )

    closed_score, open_score, null_score, outlier_score = dict(
        collect_sorted_tuples(predictions_df, "business_id", "closed_probability")
    ).values()
    assert closed_score == open_score < 0.5 < null_score and 0 <= outlier_score <= 1


def test_unknown_names_fall_back_to_most_frequent_category(spark):
    train_rows = [{"name": "Al's Grill", "categories": "Food"}] * 9 + [
        {"name": "Bo Motors", "categories": " CARS,"}
    ] * 5
    train_rows += [
        {"name": "Motors", "categories": None},
        {"name": None, "categories": "Food"},
    ]
    test_rows = [{"name": "MOTORS r us"}, {"name": "Zzz"}, {"name": None}]

    predictions_df = category.suggest_categories(
        make_businesses_df(spark, train_rows), make_businesses_df(spark, test_rows)
    )

    assert collect_sorted_tuples(
        predictions_df, "business_id", "suggested_category"
    ) == [("b0", "cars"), ("b1", "food"), ("b2", "food")]


def assert_complete_recommendations(
    recommendations: list[tuple], interactions: set[tuple[str, str]]
) -> None:
    businesses = {business for _, business in interactions}
    recs_by_user = defaultdict(list)
    for user, *entry in recommendations:
        recs_by_user[user].append(entry)
    for user, reviewed_count in Counter(user for user, _ in interactions).items():
        positions, recommended_ids, scores = (
            [entry[index] for entry in recs_by_user[user]] for index in range(3)
        )
        assert positions == list(
            range(1, min(10, len(businesses) - reviewed_count) + 1)
        )
        assert len(set(recommended_ids)) == len(recommended_ids) and all(
            b in businesses and (user, b) not in interactions for b in recommended_ids
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_are_complete_for_isolated_and_highly_active_users(spark):
    interactions = {("everywhere", f"b{n}") for n in range(2500)} | {
        (f"loner{n}", f"own{n}") for n in range(3)
    }
    reviews_df = make_reviews_df(
        spark,
        [
            {"user_id": user, "business_id": business}
            for user, business in sorted(interactions)
        ],
    )
    assert_complete_recommendations(
        collect_sorted_tuples(recommend.recommend(reviews_df)), interactions
    )


@pytest.fixture
def fitted_models(monkeypatch) -> list[ALSModel]:
    models, original_fit = [], ALS.fit

    def fit_spy(estimator, df):
        models.append(original_fit(estimator, df))
        return models[-1]

    monkeypatch.setattr(ALS, "fit", fit_spy)
    return models


@pytest.mark.parametrize(
    "tiling", [{}, {"block_rows": 70}], ids=["default_blocks", "small_blocks"]
)
def test_recommendations_match_exact_top_k_of_unreviewed_businesses(
    spark, fitted_models, tiling
):
    rng = random.Random(1)
    interactions = {
        (f"u{user}", f"b{business}")
        for user in range(150)
        for business in rng.sample(range(250), 8)
    }
    interactions |= (
        {("busy", f"b{n}") for n in range(246)}
        | {("busy", f"twin{n}") for n in range(30)}
        | {("loner", "own")}
    )
    reviews_df = make_df(
        spark, sorted(interactions), "user_id STRING, business_id STRING"
    )

    actual = collect_sorted_tuples(recommend.recommend(reviews_df, **tiling))

    def collect_factors(column: str, factors_df) -> dict[str, np.ndarray]:
        joined_df = (
            reviews_df.selectExpr(column, f"hash({column}) AS id")
            .distinct()
            .join(factors_df, "id")
        )
        return {
            name: np.array(features)
            for name, features in collect_sorted_tuples(joined_df, column, "features")
        }

    (model,), reviewer_counts, expected = (
        fitted_models,
        Counter(business for _, business in interactions),
        [],
    )
    item_factors = collect_factors("business_id", model.itemFactors)
    for user, user_vector in collect_factors("user_id", model.userFactors).items():
        scores = {
            business: math.fsum(user_vector * item_vector)
            for business, item_vector in item_factors.items()
            if (user, business) not in interactions
        }
        top_k = sorted(
            (-score, -reviewer_counts[business], business)
            for business, score in scores.items()
        )[:10]
        expected += [
            (user, position, business, scores[business])
            for position, (*_, business) in enumerate(top_k, 1)
        ]
    assert len({row[:3] for row in actual} ^ {row[:3] for row in expected}) == 0
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )
