"""Compare each deterministic query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from burstlens.plans.catalog import all_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield (actual, expected) futures for the selected cases.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_case(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            data_dir, get_reference_sql(name)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_case, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, name, data):
    actual, expected = results.pop((name, data)).result()
    assert_same_rows(actual, expected)
    if data == "odd_dir":
        assert actual.num_rows > 0
