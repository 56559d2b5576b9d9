"""Every job with an SQL statement of its result returns exactly that statement's rows."""

import pytest
from conftest import data_root

from compare import assert_same_rows, duckdb_rows
from stewardry.plans import forest_jobs, hr_jobs
from stewardry.plans.oracle import oracle_queries

STATEMENTS = oracle_queries()


def _job(name):
    for module in (hr_jobs, forest_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name):
    base = f"{data_root()}/sf0.01"
    result = _job(name)(spark, base)
    rows = result.collect()
    cols, expected = duckdb_rows(STATEMENTS[name], base)
    assert_same_rows(result.columns, rows, cols, expected, name)
    if name not in {"hr_experience_smallint_check"}:
        assert rows, f"{name} returned no rows"
