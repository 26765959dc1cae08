"""Column projections and row filters. None shuffles, and the filters support predicate pushdown."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.columns import column, columns, as_name_list, require_columns
from hitparade.functions.missing import is_missing


def project_columns(df: DataFrame, col_names: str | Sequence[str]) -> DataFrame:
    """Select columns in the given order, keeping duplicate rows. Raise on an unknown column."""
    col_names = as_name_list(col_names)
    require_columns(df, col_names)
    return df.select(*columns(col_names))


def filter_above(df: DataFrame, col_name: str, threshold: float) -> DataFrame:
    """Keep rows where ``col_name`` is strictly above ``threshold``. Null and NaN never match."""
    return df.where((column(col_name) > threshold) & ~is_missing(df, col_name))


def filter_equals(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Keep rows where ``col_name`` equals ``value``. Null and NaN never match."""
    return df.where((column(col_name) == F.lit(value)) & ~is_missing(df, col_name))


def drop_missing(df: DataFrame, subset: str | Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in ``subset``, which defaults to all columns."""
    col_names = df.columns if subset is None else as_name_list(subset)
    return df.where(
        reduce(and_, (~is_missing(df, name) for name in col_names), F.lit(True))
    )


def missing_mask(df: DataFrame, keep: str | Sequence[str] = ()) -> DataFrame:
    """Return a boolean mask of missing values in ``df``; ``keep`` columns pass through."""
    keep = as_name_list(keep)
    require_columns(df, keep)
    return df.select(
        *(
            column(name) if name in keep else is_missing(df, name).alias(name)
            for name in df.columns
        )
    )
