"""Test that every query with an exact SQL equivalent returns the same rows as its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from minutemill.plans.catalog import all_queries
from minutemill.plans.statements import all_statements
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

STATEMENTS = all_statements()


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return all_queries()[name](spark.newSession(), data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["archive"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, archive): pool.submit(run_query, name, request.getfixturevalue(archive))
        for name, archive in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, request, name, archive):
    expected = run_sql(request.getfixturevalue(archive), STATEMENTS[name])

    actual = results[name, archive].result()

    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
