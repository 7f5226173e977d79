"""Each query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows
from puddlecast.plans import catalog
from puddlecast.plans.oracle import oracle_queries

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    cols, rows = duck_rows(sf001, oracle_queries()[name])
    assert_same_rows(getattr(catalog, name)(spark, sf001), cols, rows, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    cols, rows = duck_rows(odd, oracle_queries()[name])
    assert_same_rows(getattr(catalog, name)(spark, odd), cols, rows, name)
