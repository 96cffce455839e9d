"""Test helpers for comparing job output with a DuckDB reference query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from featureworks.sources.tables import SCHEMAS, table_path


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(input_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by scalar columns, with floating-point columns last so rounding errors do not reorder rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            f"lengths of {name}", actual.value_lengths(), expected.value_lengths()
        )
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    elif actual != expected:
        np.testing.assert_array_equal(actual, expected, name)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def assert_matches_sql(actual: pa.Table, sql: str, input_dir: str) -> None:
    assert_tables_equal(actual, connect(input_dir).sql(sql).to_arrow_table())
