"""Helpers for writing test datasets and comparing query results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeroledger import schemas
from aeroledger.plain_sql import load_sql


class DataSet:
    """A folder with one Parquet file per input table."""

    def __init__(self, folder: Path):
        self.dir = str(folder)

    def path(self, table: str) -> str:
        return f"{self.dir}/{table}.parquet"

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self.path(table)).to_pylist()

    def sql(self, name: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in schemas.TABLES:
                connection.register(table, pq.read_table(self.path(table)))
            return pa.table(connection.sql(load_sql(name)))


def write_rows(path: Path | str, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the input table's schema. Missing columns and fields are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(schemas.TABLES[table]))
        ),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> DataSet:
    """Write a dataset with the given tables. All other input tables are written empty."""
    for table in schemas.TABLES:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return DataSet(folder)


def to_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows and column order, ignoring row order."""
    actual, expected = (
        sorted(to_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> str:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    floats = [f"{value:.6g}" for value in row.values() if isinstance(value, float)]
    return repr(
        [
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in non_floats
        ]
        + floats
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
