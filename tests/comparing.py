"""Compare Spark results with DuckDB results or plain Python rows."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from streamtable.sources.datasets import DATASETS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASETS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def read_dataset(data_dir: str, name: str) -> list[dict]:
    """Read an input dataset as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def list_data_files(location: str) -> set[Path]:
    """List the Parquet files under a local table or topic directory."""
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect sorted rows as dicts, with timestamps in UTC."""
    return [dict(zip(df.columns, row)) for row in collect_tuples(df)]


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect sorted rows as tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return sort_rows(zip(*[column.to_pylist() for column in columns]))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, using floating-point values only to break ties."""

    def value_sort_key(value):
        if isinstance(value, datetime):
            value = value.astimezone(timezone.utc)
        return (value is not None, 0 if isinstance(value, float) else value)

    def row_sort_key(row):
        return [value_sort_key(value) for value in row], [
            value for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=row_sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding errors."""
    actual_rows = collect_tuples(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        values_match = actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        )
        assert values_match and len(actual_row) == len(
            expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(actual, collect_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
