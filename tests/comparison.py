"""Helpers to run the reference SQL in DuckDB and compare its results with Spark's."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise import plain_sql

SOURCE_TABLES = (
    "export_files",
    "export_requests",
    "ingestion_batches",
    "raw_records",
    "site_versions",
    "site_positions",
    "corridor_hours",
)


class PlainSql:
    """Run the reference SQL against a dataset folder, materializing each statement once."""

    def __init__(self, folder: str):
        self.connection = duckdb.connect()
        self.connection.execute("SET TimeZone = 'UTC'")
        for table in SOURCE_TABLES:
            path = Path(folder, f"{table}.parquet")
            self.connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(table)

    def query(self, sql: str) -> pa.Table:
        for name in plain_sql.inputs(sql):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS {plain_sql.statements()[name]}"
            )
        return self.connection.sql(sql).to_arrow_table()

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        n
        for n, data_type in enumerate(table.schema.types)
        if not pa.types.is_floating(data_type)
    ]
    columns = [
        (
            column.cast(pa.string())
            if pa.types.is_decimal(column.type) or pa.types.is_temporal(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: (repr([row[n] for n in non_float_indices]), repr(row))
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
