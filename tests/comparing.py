"""Helpers for comparing DataFrames with DuckDB reference results and inspecting query plans."""

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ridetrace import specs
from ridetrace.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return pa.table(conn.sql(sql))


def run_sql_on(tables: dict[str, pa.Table], sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against in-memory Arrow tables."""
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_matches_spec(
    rows: DataFrame, name: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that ``rows`` matches the result of the reference SQL query called ``name``."""
    expected = run_sql(data_dir, specs.build_query(name))
    assert expected.num_rows or may_be_empty
    assert_same_rows(rows.toArrow(), expected)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan of ``rows`` as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def find_operators(rows: DataFrame, operator_type: str) -> Iterator:
    """Yield the physical plan operators of ``rows`` whose class name contains ``operator_type``."""
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.getClass().getSimpleName()
        children = node.children()
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif operator_type in name:
            yield node
        stack += map(children.apply, range(children.size()))


def collect_operator_metrics(
    rows: DataFrame, operator_type: str, metric: str = "numOutputRows"
) -> list[int]:
    """Execute ``rows`` and return ``metric`` for each operator that matches ``operator_type``."""
    rows.collect()
    return [
        node.metrics().apply(metric).value()
        for node in find_operators(rows, operator_type)
    ]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes that the session has written so far."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def _intercept_writes(
    spark: SparkSession, note: Callable[[DataFrame], None]
) -> Iterator[None]:
    df_class = type(spark.range(0))

    def with_callback(method):
        def wrapper(rows, *args):
            note(rows)
            return method(rows, *args)

        return wrapper

    patched_write = property(with_callback(df_class.write.fget))
    with patch.multiple(
        df_class, checkpoint=with_callback(df_class.checkpoint), write=patched_write
    ):
        yield


@contextmanager
def stored_frames(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that is checkpointed or written inside the block."""
    captured_dfs = []
    with _intercept_writes(spark, captured_dfs.append):
        yield captured_dfs


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[dict[int, list[str]]]:
    """Capture, per thread, the physical plan of every DataFrame checkpointed or written inside the block."""
    plans_by_thread = defaultdict(list)
    with _intercept_writes(
        spark,
        lambda rows: plans_by_thread[threading.get_ident()].append(
            get_physical_plan(rows)
        ),
    ):
        yield plans_by_thread
