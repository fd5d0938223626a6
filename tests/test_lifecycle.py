"""Test rollback, user erasure, schema migration, deferred loads and the side outputs of queries."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from feedwright import BUSINESS, COVID, REVIEW, Field, classify, ingest_batch
from feedwright.operators.ordered import OrderedGroups
from feedwright.operators.records import filter_rejected
from feedwright.plans import migration
from feedwright.plans.erasure import compute_business_ratings, erase_users
from feedwright.plans.load import load_records
from feedwright.plans.migration import promote_keys_to_columns
from feedwright.plans.requests import roll_back, run_requests
from feedwright.plans.waiting import load_with_deferred_reviews
from feedwright.queries import audits, streams, tables, trial
from feedwright.sources.archive import SCHEMAS, Archive
from feedwright.specs import WHOLE_NUMBER
from tests.samples import (
    to_json_line,
    make_business,
    collect_dicts,
    with_fresh_catalog,
    make_df,
    make_lines_df,
    make_review,
    collect_sorted_tuples,
    values,
)


def test_rollback_from_new_session_is_persistent(spark, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a").write_text(f"{to_json_line(make_review())}\n\n")
    warehouse.append(spark.range(1), "other.review")
    load_requests = [
        (0, "a", "other.review", None),
        *((request_id, "a", "review", None) for request_id in (1, 2, 2, 3)),
    ]
    report = run_requests(
        warehouse,
        make_df(spark, load_requests, SCHEMAS["load_requests"]),
        f"{tmp_path}/in",
        "ledger",
    )
    assert [row["status"] for row in collect_dicts(report)] == [
        "failed",
        "loaded",
        "loaded",
        "failed",
        "loaded",
    ]

    reopened_warehouse = with_fresh_catalog(warehouse)
    for request_id in (2, 2, 9):
        roll_back(reopened_warehouse, "ledger", request_id)

    for current_warehouse in (
        reopened_warehouse,
        with_fresh_catalog(reopened_warehouse),
    ):
        assert (
            values(current_warehouse.read("review"), "request_id")
            == values(current_warehouse.read("error"), "request_id")
            == [1, 3]
        )


def test_erasure_purges_own_files_and_reports_leftovers_from_other_runs(
    spark, warehouse, tmp_path
):
    def erase_user(target_warehouse, user_id: str):
        return erase_users(
            target_warehouse,
            make_df(spark, [(user_id,)], "user_id STRING"),
            "reviews",
            "held",
            "ratings",
        )

    rows = [
        make_review(user_id="gone", stars=1.0),
        make_review(user_id="gone", business_id="b2"),
        make_review(user_id="Gone"),
    ]
    warehouse.append(make_df(spark, rows, REVIEW.schema), "reviews")
    warehouse.append(
        make_df(
            spark, [(1, '{"u": "gone'), (2, "x Gone")], "line_id BIGINT, raw STRING"
        ),
        "held",
    )
    warehouse.append(compute_business_ratings(warehouse.read("reviews")), "ratings")

    assert erase_user(warehouse, "gone").leftovers == []
    assert collect_dicts(warehouse.read("reviews")) == rows[
        2:
    ] and collect_sorted_tuples(warehouse.read("held")) == [(2, "x Gone")]
    assert collect_sorted_tuples(warehouse.read("ratings")) == [("b1", 1, 4.0)]
    assert not any(
        "gone" in str(pq.read_table(file).to_pylist())
        for file in tmp_path.rglob("*.parquet")
    )

    rerun_result = erase_user(with_fresh_catalog(warehouse), "gone")
    assert values(rerun_result.report, "removed") == [0, 0]
    assert [
        Path(folder.removeprefix("file:")).exists() for folder in rerun_result.leftovers
    ] == [True] * 3


def test_migration_matches_rows_to_source_lines_and_is_idempotent(spark, warehouse):
    archived_records = [
        make_review(app="a", n=1),
        make_review(app="b", n="x"),
        make_review(),
        make_review(text="edit", n="2"),
        "",
    ]
    load_records(
        warehouse,
        classify(make_lines_df(spark, archived_records), REVIEW),
        REVIEW,
        "review",
        "error",
    )
    archive_df = make_lines_df(
        spark, [*archived_records, make_review(text="erased since", app="c")]
    )
    spec = REVIEW

    for field in (Field("app"), Field("n", WHOLE_NUMBER)):
        promote_keys_to_columns(warehouse, "review", archive_df, spec, [field])
        spec = promote_keys_to_columns(warehouse, "review", archive_df, spec, [field])

    assert collect_sorted_tuples(
        with_fresh_catalog(warehouse).read("review"), "text", "app", "n", "misfit"
    ) == [
        ("Good soup.", None, None, False),
        ("Good soup.", "a", 1, False),
        ("Good soup.", "b", None, True),
        ("edit", None, 2, False),
    ]
    assert warehouse.read("error").count() == 1


def test_migration_parses_only_lines_with_new_keys_and_ranks_without_payload_columns(
    spark, warehouse, monkeypatch
):
    archive_df = make_lines_df(
        spark,
        [
            make_review(app="a"),
            make_review(text="My app\nbroke."),
            make_review(review_id="r2"),
        ],
    )
    load_records(warehouse, classify(archive_df, REVIEW), REVIEW, "review", "error")
    classify_spy = Mock(wraps=classify)
    ordered_groups_spy = Mock(wraps=OrderedGroups.of)
    monkeypatch.setattr(migration, "classify", classify_spy)
    monkeypatch.setattr(OrderedGroups, "of", ordered_groups_spy)

    promote_keys_to_columns(warehouse, "review", archive_df, REVIEW, [Field("app")])

    assert values(warehouse.read("review"), "app") == [None, None, "a"]
    assert values(classify_spy.call_args.args[0], "line_id") == [1]
    assert ordered_groups_spy.call_count == 1 and set(
        ordered_groups_spy.call_args.args[0].columns
    ).isdisjoint(REVIEW.columns)


@pytest.mark.parametrize("large", [False, True])
def test_migration_handles_escaped_keys_nulls_and_duplicates(
    spark, warehouse, request, large
):
    if large:
        request.getfixturevalue("as_on_a_cluster")
    row_counts = {"escaped": 1, "slash": 1, "fewer": 1, "lineless": 2, "hot": 60}
    stored_reviews = [
        make_review(review_id=review_id)
        for review_id, count in row_counts.items()
        for _ in range(count)
    ]
    warehouse.append(
        make_df(
            spark,
            [*stored_reviews, make_review(text=None), dict.fromkeys(REVIEW.columns)],
            REVIEW.schema,
        ),
        "review",
    )
    # The escaped keys and malformed lines are synthetic test data.
    archived_lines = [
        (
            1,
            to_json_line(make_review(review_id="escaped", app="a")).replace(
                '"app"', r'"\u0061pp"'
            ),
        ),
        (
            2,
            to_json_line(make_review(review_id="slash") | {"a/b": 7}).replace(
                "/", r"\/"
            ),
        ),
        (4, to_json_line(make_review(review_id="fewer", app="later"))),
        (3, to_json_line(make_review(review_id="fewer", app="earlier"))),
        (None, to_json_line(make_review(text=None, app="b"))),
        *[(5, to_json_line(make_review(review_id="hot", app="twice")))] * 2,
        *(
            (line_id, to_json_line(make_review(review_id="hot", app=str(line_id))))
            for line_id in range(10, 50)
        ),
        *enumerate([None, "", '{"app": "cut'], 50),
    ]
    archive_df = make_df(spark, archived_lines, "line_id BIGINT, line STRING")

    spec = promote_keys_to_columns(
        warehouse, "review", archive_df, REVIEW, [Field("app")]
    )
    promote_keys_to_columns(
        warehouse, "review", archive_df, spec, [Field("a/b", WHOLE_NUMBER, column="ab")]
    )

    assert collect_sorted_tuples(
        warehouse.read("review"), "review_id", "app", "ab"
    ) == [
        (None, None, None),
        ("escaped", "a", None),
        ("fewer", "earlier", None),
        *(
            ("hot", app, None)
            for app in [*[None] * 18, *map(str, range(10, 50)), "twice", "twice"]
        ),
        *[("lineless", None, None)] * 2,
        ("r1", "b", None),
        ("slash", None, 7),
    ]


def test_review_is_deferred_intact_until_later_session_loads_its_business(
    spark, warehouse
):
    runs = [
        ([make_business(is_open="x")], [make_review(), ""]),
        ([make_business()], []),
    ]
    for run_number, feeds in enumerate(runs, 1):
        warehouse = with_fresh_catalog(warehouse)
        load_with_deferred_reviews(
            warehouse,
            *(make_lines_df(spark, feed) for feed in feeds),
            run_number,
            "business",
            "review",
            "wait",
        )
        assert (warehouse.read("wait").count(), warehouse.read("error").count()) == (
            2 - run_number,
            2,
        )
    assert collect_dicts(warehouse.read("review")) == [
        make_review(line_id=1, arrived_run=1, loaded_run=2)
    ]


@pytest.mark.parametrize(
    ("module", "query", "feeds"),
    [
        (tables, "build_business_overview", [REVIEW, BUSINESS, None]),
        (tables, "load_enriched_reviews", [REVIEW, BUSINESS]),
        (tables, "covid_typed_features", [COVID]),
        (streams, "stream_enrich_covid", [None]),
        (streams, "stream_running_ratings", [REVIEW]),
    ],
)
def test_queries_populate_error_tables(
    spark, data_root, monkeypatch, module, query, feeds
):
    @contextmanager
    def capture_trial_errors(*args):
        with trial.trial_on(*args) as active_trial:
            yield active_trial
            errors.extend(
                values(active_trial.warehouse.read(trial.ERROR_TABLE), "error")
            )

    errors = []
    archive = Archive(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(module, "trial_on", capture_trial_errors)
    getattr(module, query)(spark, archive.folder)

    classified_dfs = [
        archive.classified_lines(spec) if spec else archive.classified_messages()
        for spec in feeds
    ]
    assert (
        errors
        == sorted(
            error
            for df in classified_dfs
            for error in values(filter_rejected(df), "error")
        )
        != []
    )


def test_injected_write_failure_is_triggered(spark, data_root, caplog):
    streams.ingest_stream_failed_write(spark, f"{data_root}/sf0.001")
    assert "drill: connection lost" in caplog.text


def test_sample_files_load_with_sampled_outcomes(
    spark, warehouse, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(audits, "new_folder", lambda *_: f"{tmp_path}/sample")
    outcomes = values(audits.sample_feed_lines(spark, f"{data_root}/sf0.01"), "outcome")
    report = ingest_batch(warehouse, f"{tmp_path}/sample", "review")
    assert (
        report.rows_added
        == outcomes.count("accepted")
        == len(outcomes) - report.errors_added
        > 0
    )


def test_record_size_quantiles_are_within_rank_tolerance(spark, data_root):
    lines = pq.read_table(f"{data_root}/sf0.01/review_lines.parquet")[
        "line"
    ].to_pylist()
    sizes = sorted(len(line.encode()) for line in lines)
    quantiles_df = audits.approx_record_size_quantiles(
        spark, f"{data_root}/sf0.01"
    ).where("source = 'review_lines'")
    assert values(quantiles_df, "permille") == [500, 900, 990, 999]
    for _, permille, size, record_count, max_bytes in collect_sorted_tuples(
        quantiles_df
    ):
        rank = len(sizes) * permille // 1000 - 1
        tolerance = len(sizes) // 2000 + 1
        assert size in sizes[rank - tolerance : rank + tolerance + 1] and (
            record_count,
            max_bytes,
        ) == (len(sizes), sizes[-1])
