"""Comparing a query's result with its plain SQL statement."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbstone.model.schemas import TABLE_DDLS

# Columns that hold JSON, whose spelling is open.
JSON_COLUMNS = {"payload"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables of a data folder under their names."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_DDLS:
            path = Path(data_dir, f"{name}.parquet")
            if path.is_file() or any(path.glob("*.parquet")):
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Check names, types and rows, in any row order, and return the number of rows.

    A statement leaves out columns whose values are the job's own choice, such as new ids.
    """
    expected = _strip_timezones(run_sql(sql, data_dir))
    assert [name for name in result.columns if name in expected.column_names] == (
        expected.column_names
    )
    actual = _strip_timezones(result.toArrow().select(expected.column_names))
    assert [_normalize_type_name(t) for t in actual.schema.types] == [
        _normalize_type_name(t) for t in expected.schema.types
    ]

    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _strip_timezones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Rows sorted by their exact columns; those make up the key of every result."""
    exact = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    columns = [
        (
            [_canonical_json(text) for text in column.to_pylist()]
            if name in JSON_COLUMNS
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns)
    ]
    return sorted(
        zip(*columns), key=lambda row: [(row[i] is None, row[i]) for i in exact]
    )


def _canonical_json(text: str) -> str:
    return json.dumps(json.loads(text), sort_keys=True)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
