"""Helpers for user-supplied column names, such as CSV headers and series names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` with backticks so that Spark does not parse dots as field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with exactly these names."""
    return [column(name) for name in names]


def as_name_list(names: str | Sequence[str]) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``KeyError`` if any of the named columns is missing from ``df`` (case-sensitive)."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise KeyError(f"unknown columns {missing}; the table has {available}")


def require_no_name_conflicts(existing: Iterable[str], added: Iterable[str]) -> None:
    """Raise ``ValueError`` if an added column name matches an existing one (case-insensitive)."""
    existing_lower = {name.lower() for name in existing}
    conflicts = [name for name in added if name.lower() in existing_lower]
    if conflicts:
        raise ValueError(
            f"the result needs the column names {conflicts}; rename them in the input"
        )
