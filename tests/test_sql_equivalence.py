"""Check that each job with an equivalent SQL query matches that query's schema and rows."""

import pytest

from tests.support import assert_same_rows, run_sql
from weirhouse.jobs import all_jobs, get_equivalent_sql

STATEMENTS = {
    name: sql for name, job in all_jobs().items() if (sql := get_equivalent_sql(job))
}


@pytest.mark.parametrize("job_name", STATEMENTS)
def test_job_matches_equivalent_sql(job_name, any_shop, job_result):
    expected = run_sql(STATEMENTS[job_name], any_shop)
    assert job_result.schema.names == expected.schema.names
    assert job_result.schema.types == expected.schema.types
    assert_same_rows(job_result, expected)
