"""Test that each query with reference SQL returns exactly the same rows as DuckDB."""

import importlib
import inspect
import pkgutil
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from ebbwatch import queries
from tests.compare import assert_same_rows, run_sql
from tests.large_paths import large_input_paths


def queries_with_sql() -> Iterator:
    """Yield test cases pairing each ``module.query`` with its reference SQL, ``module_sql.QUERY``."""
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for module_name in sorted(
        name for name in module_names if f"{name}_sql" in module_names
    ):
        module = importlib.import_module(f"{queries.__name__}.{module_name}")
        sql_module = importlib.import_module(f"{module.__name__}_sql")
        for query_name, query in inspect.getmembers(module, inspect.isfunction):
            is_query = (
                query.__module__ == module.__name__ and not query_name.startswith("_")
            )
            if is_query and hasattr(sql_module, query_name.upper()):
                yield pytest.param(
                    query, getattr(sql_module, query_name.upper()), id=query_name
                )


@pytest.fixture(scope="module", params=["sample", "odd_rows_sharded_and_salted"])
def outcomes(request, spark, data_root, odd_dir):
    """Run the selected queries and return the data directory and a completed future per query.

    Query planning dominates the runtime on tables this small, so the queries run concurrently.
    """
    is_sample = request.param == "sample"
    data_dir = str(data_root / "sf0.001") if is_sample else odd_dir
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected_queries = [
        case["query"] for case in cases if case["outcomes"] == request.param
    ]

    def run_query(query):
        result_df = query(spark, data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with nullcontext() if is_sample else large_input_paths(spark), ThreadPoolExecutor(
        5
    ) as pool:
        return data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(outcomes, query, sql):
    data_dir, futures = outcomes
    actual, plan = futures[query].result()
    assert_same_rows(actual, run_sql(sql, data_dir))
    for slow_operator in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow_operator not in plan
