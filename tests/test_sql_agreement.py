"""Check every query that has a SQL equivalent against DuckDB's result for that SQL."""

import importlib

import pytest

from tabforest.queries.listing import all_queries
from tests.duck import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            name.upper()
        )
    )
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark, start_ahead):
    data_dir = request.getfixturevalue(request.param)
    return start_ahead(
        lambda name: assert_matches_sql(
            QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir
        )
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_sql_statement_has_matching_query():
    shared = vars(importlib.import_module("tabforest.queries.inputs_sql"))
    for module in {query.__module__ for query in QUERIES.values()}:
        for constant, value in vars(importlib.import_module(f"{module}_sql")).items():
            if (
                isinstance(value, str)
                and not constant.startswith("_")
                and constant not in shared
            ):
                assert constant.lower() in STATEMENTS
