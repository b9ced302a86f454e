"""Helpers for building small input tables and DataFrames from inline test rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spotrisk.schemas import INPUT_SCHEMAS

PRICE_SCHEMA = "region string, settlement_date timestamp_ntz, total_demand decimal(10,2), rrp decimal(10,2)"
STEP = timedelta(minutes=5)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table. Timestamps may be ISO strings and decimals plain numbers; short rows are null-padded."""
    fields = [
        (name, ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    ]
    records = [
        {name: _coerce_value(value, dtype) for (name, dtype), value in zip(fields, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = PRICE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_price_series(
    prices: Iterable,
    region: str = "A",
    start: str = "2025-07-01",
    step: timedelta = STEP,
) -> list[tuple]:
    """Return evenly spaced price rows for one region with constant demand."""
    return [
        (region, at(start) + index * step, 5000, price)
        for index, price in enumerate(prices)
    ]


def with_price_ids(prices: Iterable[Sequence]) -> list[tuple]:
    """Prepend to each price row the sequential ID required by ``spot_prices``."""
    return [(price_id, *row) for price_id, row in enumerate(prices, 1)]


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a directory and return its path. Unspecified tables are written empty."""
    for name in INPUT_SCHEMAS:
        add_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, name: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet file to a table atomically, so that a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, INPUT_SCHEMAS[name]), table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def _coerce_value(value: object, dtype: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(dtype):
        return Decimal(str(value))
    return (
        at(value) if isinstance(value, str) and pa.types.is_timestamp(dtype) else value
    )
