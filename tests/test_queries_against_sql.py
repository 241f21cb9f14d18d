"""Check that each query with a ``<QUERY>_SQL`` reference matches DuckDB's result for that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from changeweir.errors import DataValidationError
from changeweir.queries import discover_queries
from tests.support import assert_matches_sql, get_reference_sql

QUERIES = discover_queries()
QUERIES_REJECTING_EMPTY_INPUT = [name for name in QUERIES if name.startswith("curate_")]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Yield comparison futures for each selected query, run concurrently to avoid idle cores."""

    def compare_with_reference(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
        )

    def get_data_dirs(name: str) -> list[str]:
        return [sample_dir, odd_dir] + (
            [] if name in QUERIES_REJECTING_EMPTY_INPUT else [empty_dir]
        )

    selected_tests = [
        test
        for test in request.session.items
        if test.function is test_query_matches_its_sql
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(8)
    yield {
        name: [
            pool.submit(compare_with_reference, name, data_dir)
            for data_dir in get_data_dirs(name)
        ]
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_its_sql(comparisons, name):
    for future in comparisons[name]:
        future.result()


@pytest.mark.parametrize("name", QUERIES_REJECTING_EMPTY_INPUT)
def test_curation_query_rejects_empty_input(spark, empty_dir, name):
    with pytest.raises(DataValidationError):
        QUERIES[name](spark, empty_dir)
