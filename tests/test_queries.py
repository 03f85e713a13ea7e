"""Test every built-in query against three datasets: sample, edge-case and empty.

The edge-case dataset exercises the code paths intended for large-scale data.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from assaylake.queries.catalogue import discover_queries
from tests.awkward_tables import make_edge_case_tables
from tests.expectations import assert_expected_result
from tests.helpers import collect_dicts, get_query_plan, write_tables

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def setups(spark, crowded_spark, data_dir, tmp_path_factory):
    return {
        "sample": (spark, data_dir),
        "awkward": (
            crowded_spark,
            write_tables(tmp_path_factory.mktemp("data"), make_edge_case_tables()),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("data"), {})),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Submit the selected queries up front to run concurrently, as each leaves most cores idle."""

    def run_query(name, tables):
        result_df = QUERIES[name](*setups[tables])
        return result_df, collect_dicts(result_df)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(name, tables, setups, results):
    _, data_dir = setups[tables]
    result_df, rows = results[name, tables].result()
    assert_expected_result(name, rows, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
