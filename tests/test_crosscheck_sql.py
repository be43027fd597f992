"""Each query against its DuckDB cross-check statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

import compare
from layerkit.plans import crosscheck_sql

STATEMENTS = crosscheck_sql.all_queries()
FUNCTIONS = {name: getattr(module, name) for module, names in crosscheck_sql._SOURCES.items() for name in names}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, compare.duck(path)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_crosscheck(spark, tables, name):
    path, con = tables
    problem = compare.diff(FUNCTIONS[name](spark, path), con, STATEMENTS[name])
    assert problem is None, problem
