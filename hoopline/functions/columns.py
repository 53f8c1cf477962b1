"""Helpers for naming, validating and building columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double; a bare ``6.0`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def aliased_exprs(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Build columns from SQL expressions, each aliased to its key."""
    return [
        F.expr(f"{sql} AS {quoted(name)}")
        for name, sql in {**(expressions or {}), **named_exprs}.items()
    ]


def with_sql_columns(
    df: DataFrame, expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns(
        {
            name: F.expr(sql)
            for name, sql in {**(expressions or {}), **named_exprs}.items()
        }
    )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select each named column once. Names are quoted, so dots are not parsed as struct field access."""
    return df.selectExpr(*map(quoted, dict.fromkeys(names)))


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Fail fast if ``df`` is missing required columns, listing all of them in sorted order."""
    missing = {name for name in required if name not in df.columns}
    if missing:
        raise ValueError(
            f"{table} lacks required columns: {', '.join(sorted(missing))}"
        )
