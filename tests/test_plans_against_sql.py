"""Check that each plan with an equivalent SQL query returns the same rows as that query."""

import pytest

from segmentry.plans import catalogue, sql
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        catalogue()[name](spark, data_dir), sql.load_statement(name), data_dir
    )
