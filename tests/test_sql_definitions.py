"""Test that every job with a reference SQL definition returns the same rows as that query."""

import pytest

from boretrace.catalog import JOBS, SQL_FILES
from tests.support import (
    assert_same_rows,
    run_cases_concurrently,
    override_skew_threshold,
    run_reference_sql,
)

JOBS_WITH_SQL = [name for name in JOBS if name in SQL_FILES]
BATCH_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if JOBS[name].__module__.startswith("boretrace.plans")
]


@pytest.fixture(scope="module")
def on_supplied(request, spark, data_root):
    return run_cases_concurrently(
        request, lambda name: JOBS[name](spark, f"{data_root}/sf0.01").toArrow()
    )


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    return run_cases_concurrently(
        request, lambda name: JOBS[name](spark, odd_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_split_groups(request, spark, odd_dir):
    with override_skew_threshold(spark, rows=25):
        return run_cases_concurrently(
            request, lambda name: JOBS[name](spark, odd_dir).toArrow()
        )


@pytest.fixture(scope="module")
def on_nothing(request, spark, empty_dir):
    return run_cases_concurrently(
        request, lambda name: JOBS[name](spark, empty_dir).count()
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_reference_sql_on_supplied_data(name, on_supplied, data_root):
    assert_same_rows(
        on_supplied[name].result(), run_reference_sql(data_root / "sf0.01", name)
    )


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_reference_sql_on_edge_case_data(name, on_odd, odd_dir):
    expected = run_reference_sql(odd_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(on_odd[name].result(), expected)
