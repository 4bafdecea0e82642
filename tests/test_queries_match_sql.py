"""Check that each query matches its reference SQL, if it has any, and handles empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_table, sql_to_arrow
from tipscope.plans.catalog import get_all_queries


def get_reference_sql(query):
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES = get_all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := get_reference_sql(query))
}
ANSI_MODE = {"typical": "false", "awkward": "true", "empty": "true"}


@pytest.fixture(scope="module")
def folders(typical_folder, awkward_folder, empty_folder):
    return {"typical": typical_folder, "awkward": awkward_folder, "empty": empty_folder}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected test case. Small queries are latency-bound, so several run concurrently."""

    def run_query(data, name):
        session = spark.newSession()
        session.conf.set("spark.sql.ansi.enabled", ANSI_MODE[data])
        return QUERIES[name](session, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["data"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["typical", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, folders, data, name):
    assert_same_table(
        results[data, name].result(), sql_to_arrow(folders[data], STATEMENTS[name])
    )


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(results, data, name):
    assert results[data, name].result().num_rows == 0
