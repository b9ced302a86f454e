"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import glob
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spotrisk.schemas import INPUT_SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return its schema (as Spark dtypes) and rows."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        if table_path.exists():
            file_pattern = glob.escape(str(table_path)) + (
                "/*.parquet" if table_path.is_dir() else ""
            )
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
    result = connection.sql(sql)
    return (
        list(zip(result.columns, map(_to_spark_type, result.types))),
        result.fetchall(),
    )


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert result.dtypes == expected_dtypes
    try:
        assert_rows_equal(result, expected_rows, ordered)
    except AssertionError as error:
        error.add_note(f"with the tables in {data_dir}")
        raise


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, ordered: bool = False
) -> None:
    """Assert that the rows are equal, ignoring order unless ``ordered``. Floats are compared with a tolerance."""
    actual, expected = (_normalize_rows(rows, ordered) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def _to_spark_type(duckdb_type: object) -> str:
    name = str(duckdb_type).lower().replace(" ", "")
    return (
        f"array<{_to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else SPARK_TYPE_NAMES.get(name, name)
    )


def _normalize_rows(rows: DataFrame | Iterable, ordered: bool) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return rows if ordered else sorted(rows, key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 1, [_sort_key(element) for element in value]
    return (0,) if value is None else (1, value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list | tuple) and isinstance(wanted, Sequence):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
