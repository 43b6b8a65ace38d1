"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from waystation.plans import with_shared_ctes
from waystation.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with null."""
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in TABLE_SCHEMAS[table_name].columns.items()
    ]
    return pa.Table.from_pylist(list(records), pa.schema(fields))


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), TABLE_SCHEMAS[table_name].ddl
    )


def make_df(spark: SparkSession, ddl: str, values: Iterable[tuple]) -> DataFrame:
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    ]
    schema = pa.schema(fields)
    records = [dict(zip(schema.names, row)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for table_name, records in tables.items():
        pq.write_table(
            make_arrow_table(table_name, records), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def undo_last_commit(log_dir: Path) -> None:
    """Delete the latest entry of a streaming log to simulate a crash just before it was written."""
    latest_entry = max(log_dir.glob("[0-9]*"), key=lambda entry: int(entry.stem))
    for entry in log_dir.iterdir():
        if entry.name.lstrip(".").partition(".")[0] == latest_entry.stem:
            entry.unlink()


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{table_name}.parquet").exists():
                conn.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{path}'")
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Return the rows of a statement that may reference the shared CTEs, such as ``calls``."""
    return run_sql(data_dir, with_shared_ctes(statement))[1]


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Compare as multisets, allowing for rounding in floating-point columns."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_non_float_sort_key,
    )
    expected = sorted(expected, key=_non_float_sort_key)
    assert list(map(_non_float_sort_key, actual)) == list(
        map(_non_float_sort_key, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert _float_values(actual_row) == pytest.approx(
                _float_values(expected_row), rel=1e-9, abs=1e-6
            ), actual_row


def _non_float_sort_key(row: tuple) -> str:
    return repr([float if isinstance(value, float) else value for value in row])


def _float_values(row: tuple) -> list[float]:
    return [value for value in row if isinstance(value, float)]
