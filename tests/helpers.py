"""Helpers for building small input tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.sources.inputs import SCHEMAS

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "float": "FLOAT",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def at(text: str) -> int:
    """Convert an ISO timestamp in UTC to Unix epoch seconds."""
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())


def append_input_file(
    data_dir: Path | str, table: str, rows: Iterable[Sequence]
) -> None:
    """Append one Parquet file to an input table to simulate an incoming batch."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point summation error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``df`` matches a DuckDB query's column names, types and rows. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        columns = [row[:2] for row in connection.sql(f"DESCRIBE {sql}").fetchall()]
        expected = connection.sql(sql).fetchall()
    assert [
        (name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(df.collect(), expected)
    return len(expected)


def collect_user_lists(slots_df: DataFrame) -> dict[int, list[str | None]]:
    """Return each user's product IDs in slot order."""
    products_by_user: dict[int, list[str | None]] = {}
    for user_id, _, product_id in collect_sorted_rows(
        slots_df.select("user_id", "slot", "product_id")
    ):
        products_by_user.setdefault(user_id, []).append(product_id)
    return products_by_user


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, value) for value in row if not isinstance(value, list)
    ), repr(row)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
