"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelbook.sources.folders import Folder

day = date.fromisoformat


class SimulatedInterruption(Exception):
    """Raised by tests to simulate an interrupted job."""


@contextmanager
def stopping(after: int = 0) -> Iterator[None]:
    """Let ``after`` table updates finish, then interrupt the next between writing and publishing."""
    original_publish = Folder.publish_text
    call_counter = count()

    def publish_or_interrupt(*args) -> None:
        if next(call_counter) >= after:
            raise SimulatedInterruption
        original_publish(*args)

    with patch.object(Folder, "publish_text", publish_or_interrupt):
        yield


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_sql(sql: str, input_dir: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in ``input_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaN values.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection.execute(sql)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-6,
) -> None:
    """Assert that the rows match in any order, comparing numbers with a floating-point tolerance."""
    actual_rows = _normalize_and_sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _normalize_and_sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the result of ``sql`` on ``input_dir``."""
    expected = run_sql(sql, input_dir)
    assert actual.columns == [column[0] for column in expected.description]
    assert_same_rows(actual, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_and_sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 4) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _normalize_value(value: object) -> object:
    is_number = isinstance(value, int | float | Decimal) and not isinstance(value, bool)
    return float(value) if is_number else value


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
    return a == b
