"""Tests that compare each job's output with its reference SQL query, where one exists."""

import re

import pytest

from staycast.catalog import discover_jobs
from staycast.expected import get_expected_sql
from tests.support import (
    assert_same_rows,
    expected_result,
    physical_plan,
    recorded_writes,
    setting,
)

JOBS = discover_jobs()
JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if get_expected_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_matches_expected_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = expected_result(JOBS[name], awkward_dir)
    with recorded_writes() as writes:
        result_df = JOBS[name](spark, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    for plan in (physical_plan(result_df), *(write.plan for write in writes)):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|ArrowEvalPython (?!._split_batch)",
            plan,
        )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_matches_expected_sql_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        JOBS[name](spark, sample_dir), expected_result(JOBS[name], sample_dir)
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_matches_expected_sql_in_non_utc_time_zone_without_ansi_mode(
    spark, awkward_dir, name
):
    with (
        setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"),
        setting(spark, "spark.sql.ansi.enabled", "false"),
    ):
        assert_same_rows(
            JOBS[name](spark, awkward_dir), expected_result(JOBS[name], awkward_dir)
        )
