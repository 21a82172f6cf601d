"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import QUERY_CASES, Case, assert_matches_sql

_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(case: Case, data_dir: str) -> None:
        assert_matches_sql(
            case.query(spark, data_dir).drop(*case.open_columns), case.sql, data_dir
        )

    tests = (item for item in request.session.items if item.parent is request.node)
    selected_params = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(_CONCURRENT_QUERIES)
    yield {
        (params["case"], params["dataset"]): pool.submit(
            compare, params["case"], request.getfixturevalue(f"{params['dataset']}_dir")
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", QUERY_CASES, ids=lambda case: case.query.__name__)
@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_query_matches_sql(comparisons, case, dataset):
    comparisons[case, dataset].result()
