"""Column expressions for handling missing values.

Spark orders NaN above every other number. This library treats it as missing, like null.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from hitparade.functions.columns import column


def _can_hold_nan(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FloatType | DoubleType)


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the named column is null or NaN. The result is never null."""
    value = column(name)
    return (
        value.isNull() | F.isnan(value) if _can_hold_nan(df, name) else value.isNull()
    )


def not_null(*names: str) -> Column:
    """True where all named columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(and_, (column(name).isNotNull() for name in names))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null in the named column, so that aggregates skip it."""
    value = column(name)
    return F.when(~F.isnan(value), value) if _can_hold_nan(df, name) else value


def finite_or_null(value: Column) -> Column:
    """Cast a number to double, returning null if it is null, NaN or infinite."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)
