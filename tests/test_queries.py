"""Tests that compare each query with its SQL spec, where one exists."""

import threading
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ridetrace import catalog, specs
from tests.building import LARGE_SCALE_SETTINGS, settings, write_tables
from tests.comparing import assert_matches_spec, get_physical_plan, stored_plans

QUERIES = catalog.queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if name in specs.names()]

CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def compare_selected_queries(
    request, spark, data_dir: str, **options
) -> dict[str, Future]:
    """Check the queries selected for this test run against their specs, concurrently as each is small."""

    def check_query(name: str) -> str:
        df = QUERIES[name](spark, data_dir)
        assert_matches_spec(df, name, data_dir, **options)
        return "".join([*plans.pop(threading.get_ident(), []), get_physical_plan(df)])

    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with stored_plans(spark) as plans, ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_query, name) for name in names}


@pytest.fixture(scope="module")
def on_sample_data(request, spark, small_dir):
    with settings(spark, CODEGEN_SETTINGS):
        return compare_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    with settings(spark, LARGE_SCALE_SETTINGS):
        return compare_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_no_rows(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return compare_selected_queries(request, spark, data_dir, may_be_empty=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_matches_spec_on_sample_data(on_sample_data, name):
    plan = on_sample_data[name].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_matches_spec_on_edge_cases_with_skewed_groups(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_matches_spec_on_empty_tables(on_no_rows, name):
    on_no_rows[name].result()
