"""Check that every query with reference SQL returns exactly the same result as that SQL on three datasets."""

from __future__ import annotations

import pkgutil
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from importlib import import_module

import pytest

import tablesync.queries
from tests.support import (
    as_if_large,
    assert_matches_sql,
    data_dir,
    get_physical_plan,
    settings,
)


def _discover_reference_queries() -> dict:
    """Pair each SQL constant in ``<module>_sql`` with the function of the same lowercased name in ``<module>``."""
    reference_queries = {}
    for module in pkgutil.iter_modules(
        tablesync.queries.__path__, "tablesync.queries."
    ):
        if module.name.endswith("_sql"):
            query_module = import_module(module.name.removesuffix("_sql"))
            for name, reference_sql in vars(import_module(module.name)).items():
                if (
                    name.isupper()
                    and not name.startswith("_")
                    and "SELECT" in reference_sql
                ):
                    reference_queries[name.lower()] = (
                        getattr(query_module, name.lower()),
                        reference_sql,
                    )
    return reference_queries


QUERIES = _discover_reference_queries()


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query would leave most cores idle.

    The edge-case (``awkward``) dataset also uses a non-UTC session time zone and the query plans for large inputs,
    with only some join sides small enough to broadcast.
    """
    input_dir = (
        data_dir("sf0.01")
        if request.param == "realistic"
        else request.getfixturevalue(f"{request.param}_dir")
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def check_query(name: str) -> None:
        query, reference_sql = QUERIES[name]
        result_df = query(spark, input_dir)
        assert_matches_sql(result_df, input_dir, reference_sql)
        plan = get_physical_plan(result_df)
        assert not any(
            operator in plan
            for operator in (
                "CartesianProduct",
                "BroadcastNestedLoopJoin",
                "BatchEvalPython",
            )
        )

    with ExitStack() as stack:
        if request.param == "awkward":
            stack.enter_context(as_if_large(spark, broadcast_limit="1k"))
            stack.enter_context(
                settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"})
            )
        pool = stack.enter_context(ThreadPoolExecutor(6))
        names = [case["name"] for case in cases if case["comparisons"] == request.param]
        return {name: pool.submit(check_query, name) for name in names}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
