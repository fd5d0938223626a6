"""Test every query against its reference SQL on the shared archive and an edge-case archive."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from feedwright.queries import (
    audits,
    expected,
    lifecycle,
    loads,
    reports,
    steps,
    streams,
    tables,
)
from tests.compare import assert_matches_reference_sql
from tests.odd_archive import EdgeCaseTables, write_archive
from tests.samples import LARGE_DATA_CONF

QUERIES = {
    name: function
    for module in (loads, streams, tables, lifecycle, audits, reports, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def archives(spark, data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "shared": f"{data_root}/sf0.01",
        "odd": write_archive(tmp_path_factory.mktemp("odd"), EdgeCaseTables(1).all()),
    }


@pytest.fixture(scope="module")
def results(request, spark, archives):
    """Run the selected test cases concurrently, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    sessions = {"shared": spark, "odd": spark.newSession()}
    for key, value in LARGE_DATA_CONF.items():
        sessions["odd"].conf.set(key, value)
    pool = ThreadPoolExecutor(max_workers=5)

    def run_query(archive: str, name: str):
        return QUERIES[name](sessions[archive], archives[archive]).toArrow()

    yield {
        (case["archive"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", expected.names())
@pytest.mark.parametrize("archive", ["shared", "odd"])
def test_query_matches_reference_sql(results, archives, archive, name):
    result = results[archive, name].result()
    assert result.num_rows > 0
    assert_matches_reference_sql(result, name, archives[archive])
