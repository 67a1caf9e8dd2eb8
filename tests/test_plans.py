"""Test each plan against its reference SQL."""

from __future__ import annotations

import pytest

from telemere.plans.catalog import PLANS, get_reference_sql
from tests.comparing import assert_matches_sql

PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        PLANS[name](spark, data_dir), get_reference_sql(PLANS[name]), data_dir
    )


@pytest.mark.parametrize("name", [name for name in PLANS if name != "schema_report"])
def test_plan_returns_no_rows_for_empty_tables(spark, empty_site, name):
    assert PLANS[name](spark, empty_site).collect() == []
