"""Tests that each plan with a reference SQL query returns exactly the same rows as that query."""

import pytest

from tallyweir.plans import (
    consumers_sql,
    formats_sql,
    reports_sql,
    streams_sql,
    tallies_sql,
)
from tallyweir.plans.catalog import discover_plans
from tests.compare import assert_matches_sql

PLANS = discover_plans()


def get_sql_definitions(*modules) -> dict[str, str]:
    return {
        name: getattr(module, name.upper())
        for name in PLANS
        for module in modules
        if hasattr(module, name.upper())
    }


BATCH_QUERIES = get_sql_definitions(
    tallies_sql, formats_sql, consumers_sql, reports_sql
)
ALL_QUERIES = BATCH_QUERIES | get_sql_definitions(streams_sql)


@pytest.mark.parametrize("name", [*BATCH_QUERIES, "tally_service"])
def test_plan_matches_sql_on_typical_data(spark, medium_data, name):
    assert_matches_sql(PLANS[name](spark, medium_data), medium_data, ALL_QUERIES[name])


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_plan_matches_sql_on_edge_cases_with_skewed_groups_split(
    spark, hostile_data, tight_limits, name
):
    assert_matches_sql(
        PLANS[name](spark, hostile_data), hostile_data, ALL_QUERIES[name]
    )
