"""Helpers for reading, writing and comparing small test tables."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartloom import TableStore
from chartloom.sources.extract import SCHEMAS

NOW = datetime(2026, 1, 1, tzinfo=UTC)

# JSON columns, which are compared by parsed value rather than raw text.
_JSON_COLUMNS = ("raw", "resource")


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(ddl: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def create_dataframe(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(ddl, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def append_rows(extract_dir: Path, **tables: Iterable[dict]) -> str:
    """Append rows to each named extract table as a new Parquet file. Omitted columns default to null."""
    for name, rows in tables.items():
        table_dir = Path(extract_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(extract_dir)


def write_extract(extract_dir: Path, **tables: Iterable[dict]) -> str:
    """Write an extract with the given rows. Unspecified tables are created empty."""
    return append_rows(extract_dir, **{name: tables.get(name, ()) for name in SCHEMAS})


def read_rows(extract_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{extract_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(extract_dir: str, sql: str) -> list[dict]:
    """Run an in-process DuckDB query against views of the extract tables."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            path = Path(extract_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _normalize_row(row: dict) -> tuple:
    def normalize_value(column, value):
        if column in _JSON_COLUMNS and value is not None:
            return json.dumps(
                json.loads(
                    value, parse_int=float, parse_float=lambda text: float(text) + 0.0
                ),
                sort_keys=True,
            )
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        return "NaN" if value != value else value

    return tuple(normalize_value(column, row[column]) for column in sorted(row))


def _sort_key(values: tuple) -> tuple:
    non_float_values = [str(value) for value in values if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, including duplicates and ignoring order."""
    actual, expected = (
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    ), list(expected)
    if actual and expected:
        assert sorted(actual[0]) == sorted(expected[0])
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
            if both_floats
            else left == right
        )

    for left, right in zip(actual_rows, expected_rows):
        assert all(
            map(values_match, left, right)
        ), f"{sorted(actual[0])}, {len(actual_rows)} rows for {len(expected_rows)}:\n{left}\n{right}"
    assert len(actual_rows) == len(expected_rows)


def read_output_table(spark: SparkSession, output_dir: str, table: str) -> list[dict]:
    """Return the rows of a job's output table."""
    return collect_rows(TableStore(spark, output_dir).read(table))


def read_output_ndjson(spark: SparkSession, output_dir: str, table: str) -> list:
    """Return the parsed documents from a job's NDJSON output."""
    return [
        json.loads(row["value"]) for row in read_output_table(spark, output_dir, table)
    ]
