"""Test that every job with a reference SQL statement matches its columns, types and rows exactly."""

import pytest

from tests.expected import STATEMENTS, assert_matches_sql
from tillworks.cli import JOBS


@pytest.mark.parametrize("shop", ["small", "odd", "empty"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, shops, shop, job):
    assert_matches_sql(JOBS[job](spark, shops[shop]), job, shops[shop])
