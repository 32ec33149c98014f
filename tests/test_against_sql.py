"""Check every query that has a reference SQL implementation against DuckDB."""

import importlib

import pytest

from polyloom.jobs.registry import AREAS, get_area_queries
from tests.support import assert_matches_sql, data_dir

CASES = [
    pytest.param(query, sql, id=name)
    for area in AREAS
    for name, query in get_area_queries(area).items()
    if (
        sql := getattr(
            importlib.import_module(f"polyloom.jobs.{area}.check_sql"),
            name.upper(),
            None,
        )
    )
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_sample_tables(spark, query, sql):
    folder = data_dir("sf0.01")
    assert assert_matches_sql(query(spark, folder), sql, folder) > 0


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_edge_case_tables(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
