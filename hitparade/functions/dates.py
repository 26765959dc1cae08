"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MONTH = "unknown"

_SECONDS_PER_DAY = 86_400


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` for null."""
    date_str = F.to_date(date).cast("string")
    return F.coalesce(
        F.left(date_str, F.length(date_str) - len("-dd")), F.lit(UNKNOWN_MONTH)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
