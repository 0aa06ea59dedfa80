"""Check jobs against hand-computed results to catch bugs shared with their equivalent SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_shop import TABLE_SCHEMAS, write_tables
from tests.support import assert_same_rows, plan_of
from tests.worked.plans import PLAN_EXAMPLES
from tests.worked.quality import QUALITY_EXAMPLES
from tests.worked.reports import REPORT_EXAMPLES
from weirhouse.jobs import all_jobs

EXAMPLES = PLAN_EXAMPLES | QUALITY_EXAMPLES | REPORT_EXAMPLES


def run_example(spark, name, folder):
    tables = {
        table: [
            (*row, *[None] * (len(TABLE_SCHEMAS[table]) - len(row))) for row in rows
        ]
        for table, rows in EXAMPLES[name].tables.items()
    }
    return all_jobs()[name](spark, str(write_tables(folder, tables))).filter(
        EXAMPLES[name].where
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all examples concurrently, returning futures so each test gets its own result or error."""
    folder = tmp_path_factory.mktemp("worked")

    def run(name):
        return run_example(spark, name, folder / name).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)


@pytest.mark.parametrize("name", ["monthly_state_revenue", "buyer_lifetime_value"])
def test_distinct_counts_avoid_expand_operator(spark, tmp_path, name):
    assert "Expand" not in plan_of(run_example(spark, name, tmp_path))
