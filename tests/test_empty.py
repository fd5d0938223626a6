"""Tests that reports return their guaranteed rows even when the input is empty."""

import pytest

from feedwright.queries import audits, reports, streams
from tests.odd_archive import write_archive
from tests.samples import collect_sorted_tuples, values


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"), {})


def test_totals_are_zero(spark, empty):
    assert collect_sorted_tuples(reports.covid_adoption_rollup(spark, empty)) == [
        ("all", None, None, 0, 0, 0, None)
    ]
    assert collect_sorted_tuples(audits.approx_distinct_reviewers(spark, empty)) == [
        ("all", None, None, 0)
    ]


def test_audits_return_one_row_per_rule_column_and_declared_key(spark, empty):
    assert values(audits.check_value_rules(spark, empty), "checked") == [0] * 8
    assert values(audits.profile_stored_columns(spark, empty), "row_count") == [0] * 37
    assert values(audits.key_drift_report(spark, empty), "present") == [0] * 31


def test_empty_stream_produces_empty_tables(spark, empty):
    assert collect_sorted_tuples(streams.ingest_stream_restart(spark, empty)) == [
        (run, 0, 0, 0) for run in (1, 2, 3)
    ]
