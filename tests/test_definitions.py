"""Tests that every job with a SQL definition returns exactly the same rows as that definition."""

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from wardbook.definitions import load_definition, has_definition
from wardbook.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if has_definition(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_extracts(spark, data_dir, name):
    folder = str(data_dir / "sf0.001")
    assert_matches_sql(JOBS[name](spark, folder), load_definition(name), folder)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_extracts_at_scale(spark, awkward, at_scale, name):
    result_df = JOBS[name](spark, awkward)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result_df, load_definition(name), awkward)


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError):
        load_definition("no_such_job")
