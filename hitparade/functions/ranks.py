"""Column expressions for chart ranks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_rank(name: str = "chart_rank") -> Column:
    """Return the rank if it is at least 1, otherwise null."""
    return F.when(F.col(name) >= 1, F.col(name))
