"""Every query that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from paymart.sqltext import sql_names, sql_text
from tests.compare import assert_same, duck
from tests.registry import QUERIES


@pytest.mark.parametrize("name", [n for n in sql_names() if n in QUERIES])
def test_query_matches_sql(spark, sf_mid, name):
    df = QUERIES[name](spark, sf_mid)
    assert_same(df, duck(sf_mid), sql_text(name))


@pytest.mark.parametrize("name", [n for n in sql_names() if n in QUERIES])
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    odd = data_root.rstrip("/") + "/odd"
    df = QUERIES[name](spark, odd)
    assert_same(df, duck(odd), sql_text(name))
