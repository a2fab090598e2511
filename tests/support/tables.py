"""Helpers for building and writing small source tables in tests."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import tables
from cartlake.sources.tables import MONEY, TIME, Table

SOURCE_TABLES = {t.name: t for t in vars(tables).values() if isinstance(t, Table)}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY: pa.decimal128(18, 2),
    TIME: pa.timestamp("us"),
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert dict rows to Arrow. Omitted columns are null; timestamps and decimals may be strings."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    typed_rows = [
        {name: _cast_value(row[name], table.columns[name]) for name in row}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from the rows, using the table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every source table to ``folder`` and return its path; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES | rows_by_table:
        table = make_arrow_table(SOURCE_TABLES[name], rows_by_table.get(name, ()))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _cast_value(value: object, data_type: str) -> object:
    if data_type == TIME and isinstance(value, str):
        return datetime.fromisoformat(value)
    if data_type == MONEY and value is not None:
        return Decimal(str(value))
    return value
