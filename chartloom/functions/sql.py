"""Helpers for building column expressions as Spark SQL strings.

Wide JSON projections contain hundreds of function calls. SQL strings need only one JVM call
per column, whereas the Column API would make several calls per function.
"""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of values to collect for `is_in_for_scan`, and the size of each IN list.
MAX_LISTED, VALUES_PER_LIST = 10_000, 100


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def cols(**expressions: str) -> list[Column]:
    """Build aliased columns for `select`, `groupBy` or `agg`, e.g. `cols(total="sum(cost)")`."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Strings are escaped and naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
        case Decimal():
            return f"{value}BD"
        case str():
            escaped = (
                value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "\\u0024{")
            )
            return f"'{escaped}'"
        case datetime():
            return f"TIMESTAMP '{(value if value.tzinfo else value.replace(tzinfo=UTC)).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build a `value IN (...)` predicate, or `false` if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def is_in_for_scan(column: str, values: Iterable[int | str]) -> str:
    """Build a batched `is_in` predicate for pushdown. Parquet skips pages between values only for short IN lists."""
    return f"({' OR '.join(is_in(column, batch) for batch in batched(sorted(values), VALUES_PER_LIST)) or 'false'})"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def recode(
    value: str, mapping: Mapping[object, object], otherwise: object = None
) -> str:
    """Build a CASE expression that looks up a value in a small mapping of constants."""
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return f"CASE {value} {when_clauses} ELSE {literal(otherwise)} END"


def record(**fields: str) -> str:
    """Build a `named_struct` expression from the given fields."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that they are evaluated once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. It does
    not inline generator output, so each column is produced by a single-row generator.
    """
    for name, sql in expressions.items():
        rows = rows.selectExpr("*", f"explode(array({sql})) AS {quoted(name)}")
    return rows
