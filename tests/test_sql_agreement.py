"""Tests that every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import functools
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from imagelens.queries import catalog, sql
from tests.support import assert_same_rows, collect_rows, run_duckdb_query


def spark_rows(session, data_dir: str, name: str) -> tuple[list[str], list[dict]]:
    result_df = catalog.all_queries()[name](session, data_dir)
    return result_df.columns, collect_rows(result_df)


@pytest.fixture(
    scope="module",
    params=[
        ("spark", "sample_dir"),
        ("spark", "awkward_dir"),
        ("crowded_spark", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
    ids="-".join,
)
def run(request):
    """Yield the data directory, a future for each query, and whether the input is empty.

    Small queries spend most of their time waiting, so several run concurrently.
    """
    session, data_dir = map(request.getfixturevalue, request.param)
    run_query = inheritable_thread_target(session)(
        functools.partial(spark_rows, session, data_dir)
    )
    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(run_query, name) for name in sql.names()
    }, request.param[1] == "empty_dir"
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_duckdb(run, name):
    data_dir, futures, is_empty = run
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_duckdb_query(data_dir, name)
    assert columns == expected_columns
    assert expected_rows or is_empty
    assert_same_rows(rows, expected_rows)
