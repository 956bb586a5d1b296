"""Test that queries with reference SQL return the same rows and types in Spark and DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from fulfil.catalog import QUERIES
from tests.builders import LARGE_DATA_SETTINGS, write_inputs
from tests.comparison import assert_same_rows, run_sql

# Session config for each dataset. The edge-case dataset also runs in a time zone far from UTC.
SCENARIOS = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_SETTINGS
    | {"spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(query_name, scenario, data_dir):
        session = spark.newSession()
        for key, value in SCENARIOS[scenario].items():
            session.conf.set(key, value)
        return QUERIES[query_name].run(session, data_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SCENARIOS)
@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_sql(QUERIES[name].sql, request.getfixturevalue(folder))
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "x": [1.0, 2.001]},
        {"key": ["a", "b"], "x": [1.0, None]},
        {"key": ["a", "c"], "x": [1.0, 2.0]},
        {"key": ["a", "b"], "x": [1, 2]},
        {"key": ["a"], "x": [1.0]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["a", "b"], "x": [1.0, 2.0]}), pa.table(other)
        )
