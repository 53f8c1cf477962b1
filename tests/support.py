"""Helpers shared by the tests."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hoopline import TreeSettings
from hoopline.stores import keyed_table


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in in-process DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"columns {actual.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"types {actual.schema.types}, not {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(f"{name} differs: {first_mismatch}")


def assert_partition_invariant(
    job: Callable[..., DataFrame], *args: object, **kwargs: object
) -> None:
    """Assert that a tree-training job's output is independent of partition count, so it can safely use all cores."""
    single_partition, multi_partition = (
        job(*args, settings=TreeSettings(trees=2, partitions=n), **kwargs).toArrow()
        for n in (1, 11)
    )
    assert single_partition.num_rows > 0
    assert_same_rows(single_partition, multi_partition)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_cols = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    non_float_cols = [
        column for column in scalar_cols if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.round(column, 6)
        for column in scalar_cols
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(non_float_cols + rounded_cols)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values as a list, sorted by the ``order_by`` columns if given."""
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_commit(number: int, recorded: bool = False) -> Iterator[None]:
    """Interrupt a job after it writes its ``number``-th commit's data, publishing that commit only if ``recorded``."""
    commit_counter = itertools.count(1)
    original_publish = keyed_table.publish

    def publish_with_interrupt(spark: SparkSession, location: str, text: str) -> None:
        should_interrupt = next(commit_counter) == number
        if recorded or not should_interrupt:
            original_publish(spark, location, text)
        if should_interrupt:
            raise InterruptedError("stopped for the test")

    with patch.object(keyed_table, "publish", publish_with_interrupt):
        yield


def mean(values: Iterable[float | None]) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return (
        math.fsum(non_null_values) / len(non_null_values) if non_null_values else None
    )


def poisson_at_most(count: float, rate: float) -> float:
    """Compute the Poisson CDF at ``count`` by summing the PMF term by term."""
    if count < 0 or rate <= 0:
        return float(count >= 0)
    return math.fsum(
        math.exp(n * math.log(rate) - rate - math.lgamma(n + 1))
        for n in range(int(count) + 1)
    )


def outcome_probabilities(rate: float, line: float) -> Sequence[float]:
    """Return the Poisson probabilities of under, push and over for ``line``."""
    prob_under = poisson_at_most(math.ceil(line) - 1, rate)
    prob_under_or_push = poisson_at_most(math.floor(line), rate)
    return prob_under, prob_under_or_push - prob_under, 1 - prob_under_or_push
