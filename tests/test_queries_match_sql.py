"""Compare each deterministic query with its independent DuckDB SQL reference."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from logweave.catalog import QUERIES
from tests.support import assert_matches_sql, check_all, get_physical_plan, settings


def _get_query_package(name: str) -> str:
    return QUERIES[name].__module__.split(".")[1]


def _get_query_sql(name: str) -> str | None:
    module = f"logweave.{_get_query_package(name)}.sql"
    return find_spec(module) and getattr(import_module(module), name.upper(), None)


SQL_BY_QUERY = {name: sql for name in QUERIES if (sql := _get_query_sql(name))}


def assert_queries_match_sql(spark, data_dir, query_names):
    def check_query(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, SQL_BY_QUERY[name], data_dir)
        for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
            assert forbidden_operator not in get_physical_plan(result_df)

    check_all(check_query, query_names)


@pytest.mark.parametrize("package", sorted(set(map(_get_query_package, SQL_BY_QUERY))))
def test_queries_match_reference_sql(spark, data_dir, package):
    assert_queries_match_sql(
        spark,
        data_dir,
        [name for name in SQL_BY_QUERY if _get_query_package(name) == package],
    )


def test_results_are_independent_of_session_config(spark, odd_dir):
    conf_overrides = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": 3,
    }
    sensitive_queries = [
        "marking_turnaround",
        "snapshot_as_of",
        "takes_edges",
        "users_papers_snapshot",
    ]
    with settings(spark, conf_overrides):
        assert_queries_match_sql(spark, odd_dir, sensitive_queries)
