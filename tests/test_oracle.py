"""Every query with reference SQL returns the same rows as that SQL, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from netprism.plans.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql

WITH_SQL = sorted(name for name, (_, sql) in QUERIES.items() if sql)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(name, spark, sf_dir, duck):
    fn, sql = QUERIES[name]
    rows, cols = run_sql(duck, sql)
    assert_same_rows(fn(spark, sf_dir), rows, cols)
