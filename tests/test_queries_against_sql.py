"""Compare each query that has an exact SQL equivalent against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import write_awkward_inputs
from tests.building import write_inputs
from tests.comparing import FREE_TEXT_COLUMNS, assert_same_rows, collect_dicts, run_sql
from trendweave.queries import catalog
from trendweave.queries.expected import expected_sql

INPUT_WRITERS = {"awkward": write_awkward_inputs, "empty": write_inputs}
ORDERED_QUERIES = {
    "coins_by_rank",
    "daily_sentiment",
    "language_popularity",
    "weekly_trends",
}
QUERIES_WITH_SQL = [name for name in catalog() if expected_sql(name)]


def pytest_generate_tests(metafunc):
    metafunc.parametrize(
        "folder",
        metafunc.config.getoption("datasets").split(","),
        indirect=True,
        scope="module",
    )


@pytest.fixture(scope="module")
def folder(request, data_root, tmp_path_factory):
    if request.param in INPUT_WRITERS:
        return INPUT_WRITERS[request.param](tmp_path_factory.mktemp(request.param))
    return data_root / request.param


@pytest.fixture(scope="module")
def answers(request, spark, folder):
    """Yield futures for the selected queries' rows. Queries run concurrently because small tables leave cores idle."""

    def run_query(name):
        return collect_dicts(
            catalog()[name](spark, str(folder)).drop(*FREE_TEXT_COLUMNS)
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in dict.fromkeys(selected_queries)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(folder, answers, name):
    assert_same_rows(
        answers[name].result(),
        run_sql(expected_sql(name), folder),
        ordered=name in ORDERED_QUERIES,
    )
