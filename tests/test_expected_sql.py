"""Every batch job with expected-rows SQL returns exactly the rows DuckDB computes."""

import pytest

from hackney.plans import airport, places, quality, expected_sql, expected_sql_names, search, taxis, trips, words
from tests.compare import assert_same_rows, duck_connection, duck_rows, rows_of_spark

JOBS = {}
for module in (airport, places, quality, search, taxis, trips, words):
    for name in expected_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.fixture(scope="module")
def duck(data_dir):
    return duck_connection(data_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(spark, data_dir, duck, name):
    result = JOBS[name](spark, data_dir)
    columns, expected = duck_rows(duck, expected_sql(name))
    assert list(result.columns) == columns
    assert_same_rows(rows_of_spark(result), expected, name)


@pytest.fixture(scope="module")
def odd_dir():
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    result = JOBS[name](spark, odd_dir)
    columns, expected = duck_rows(duck_connection(odd_dir), expected_sql(name))
    assert list(result.columns) == columns
    assert_same_rows(rows_of_spark(result), expected, name)
