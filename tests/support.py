"""Helpers shared by the tests."""

from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.frames import inline_table


def column(spark, values, type_name="string", name="value"):
    return inline_table(spark, [(value,) for value in values], f"{name} {type_name}")


def make_shop_df(spark, schema, rows):
    """Build a DataFrame from partial rows, padding missing trailing columns with nulls."""
    padded = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    return inline_table(spark, padded, schema.toNullable())


def with_failing_column(rows):
    """Replace the first column with an expression that fails the task when evaluated."""
    first_field = rows.schema[0]
    return rows.withColumn(
        first_field.name, F.raise_error(F.lit("lost")).cast(first_field.dataType)
    )


def stop(*arguments, **options):
    """Raise KeyboardInterrupt. Patch this over any step to simulate the job being killed there."""
    raise KeyboardInterrupt


def local_path(path):
    return Path(path.uri.removeprefix("file:"))


def _sort_key(row):
    """Sort by non-float values first, so rounding error cannot change which rows are compared."""
    exact = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact, [float(f"{value:.10g}") for value in floats], floats


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(values.to_pylist() for values in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def collect_first_column(result):
    """Return the values of the first column in a deterministic order."""
    return [row[0] for row in collect_sorted_rows(result)]


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            raise AssertionError(f"found {actual_row}, wanted {expected_row}")
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def read_dicts(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def plan_of(rows):
    """Execute the DataFrame and return its final physical plan (after AQE) as text."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
