"""Check that every plan with an exact, deterministic result matches its DuckDB reference query.

Each plan runs on the sample tables, on empty tables, and on edge-case rows with hot keys and
broadcast joins disabled.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import STRESS_SETTINGS, assert_matches_sql, physical_plan, settings

PLAN_MODULES = [
    "audits",
    "documents",
    "loading",
    "questions",
    "streams",
    "traffic",
    "upkeep",
    "visitors",
]
SETTINGS_BY_DATASET = {"small_dir": {}, "odd_dir": STRESS_SETTINGS, "empty_dir": {}}


def _iter_plan_sql_pairs():
    for module_name in PLAN_MODULES:
        plan_module = import_module(f"swipeworks.plans.{module_name}")
        sql_module = import_module(f"swipeworks.plans.{module_name}_sql")
        for name, plan in vars(plan_module).items():
            is_defined_in_module = (
                getattr(plan, "__module__", None) == plan_module.__name__
            )
            if is_defined_in_module and hasattr(sql_module, name.upper()):
                yield pytest.param(plan, getattr(sql_module, name.upper()), id=name)


def _compare(session, data_dir, values, plan, statement):
    with settings(session, values):
        result = plan(session, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
        )
        assert_matches_sql(result, data_dir, statement)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""

    def submit_comparison(plan, statement, folder):
        dataset_args = request.getfixturevalue(folder), SETTINGS_BY_DATASET[folder]
        return pool.submit(_compare, spark.newSession(), *dataset_args, plan, statement)

    pool = ThreadPoolExecutor(max_workers=5)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item.nodeid: submit_comparison(**item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("plan", "statement"), list(_iter_plan_sql_pairs()))
@pytest.mark.parametrize("folder", SETTINGS_BY_DATASET)
def test_plan_matches_reference_sql(comparisons, request, folder, plan, statement):
    comparisons[request.node.nodeid].result()
