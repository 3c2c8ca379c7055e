"""Test that every query with a DuckDB SQL equivalent returns the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from assaymill.queries.catalog import QUERIES, get_duckdb_sql
from tests.compare import assert_matches_sql

# Names of the session fixture and dataset fixture for each scenario.
SCENARIOS = {
    "given": ("spark", "small_data"),
    "odd": ("spark", "odd_data"),
    "odd_at_scale": ("at_scale", "odd_data"),
    "degenerate": ("spark", "degenerate_data"),
    "empty": ("spark", "empty_data"),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request):
    """Yield the data directory and a future for each selected query.

    Queries run concurrently because planning dominates their runtime on small inputs.
    """
    session, data_dir = map(request.getfixturevalue, SCENARIOS[request.param])
    selected = request.session.items
    cases = [item.callspec.params for item in selected if item.module is request.module]
    query_names = [case["name"] for case in cases if case["scenario"] == request.param]

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_duckdb_sql(name)])
def test_query_matches_reference_sql(scenario, name):
    data_dir, futures = scenario
    assert_matches_sql(futures[name].result(), get_duckdb_sql(name), data_dir)
