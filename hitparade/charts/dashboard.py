"""Dashboard that serves four KPI tiles from a single cached load of the chart table."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions.missing import nan_to_null
from hitparade.sources.cache import CacheUsage, Lease, Loader, TableCache
from hitparade.sources.csv_loader import load_charts

PRO_ROLE = "pro"


def kpi_aggregates(entries: DataFrame) -> list[Column]:
    """Return the aggregate expressions for the KPI tiles.

    Distinct counts are exact and independent of each other. ``songs`` counts distinct titles, so
    songs with the same title count once. A multi-artist credit counts as one artist.
    """
    return [
        F.count_distinct(nan_to_null(entries, "title")).alias("songs"),
        F.count_distinct(nan_to_null(entries, "artist")).alias("artists"),
        F.count_distinct(nan_to_null(entries, "region")).alias("regions"),
        F.sum(nan_to_null(entries, "streams")).alias("total_streams"),
    ]


def kpi_overview(entries: DataFrame) -> DataFrame:
    """Compute the four KPIs as one row, in a single table scan."""
    return entries.agg(*kpi_aggregates(entries))


def _load_chart_rows(spark: SparkSession, folder: str) -> DataFrame:
    return load_charts(spark, folder).rows()


def _view_for_role(role: str, entries: DataFrame) -> DataFrame:
    return entries if role == PRO_ROLE else kpi_overview(entries)


class Session:
    """A user session, pinned to the table snapshot it opened with and isolated from other users.

    Results are evaluated lazily and must be read before the session is closed.
    """

    def __init__(self, lease: Lease, role: str, on_logout: Callable[[], None]) -> None:
        self._lease = lease
        self._role = role
        self._on_logout = on_logout

    @property
    def table(self) -> DataFrame:
        """The chart table backing this session."""
        return self._lease.table

    def page(self) -> DataFrame:
        """Return the full table for the ``pro`` role, or the KPIs for any other role."""
        return _view_for_role(self._role, self.table)

    def close(self) -> None:
        """Close the session without clearing the cache."""
        self._lease.close()

    def log_out(self) -> None:
        """Close the session and clear the cache, so that later sessions load the current files."""
        if self._lease.is_open:
            self._on_logout()
            self.close()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


class Dashboard:
    """Serves any number of users from one cached table per directory. Loads CSV by default."""

    def __init__(self, spark: SparkSession, loader: Loader = _load_chart_rows) -> None:
        self._cache = TableCache(spark, loader)

    def open(self, folder: str, role: str = "user") -> Session:
        """Open a session. New sessions share one cached load until the next refresh or logout."""
        return Session(self._cache.lease(folder), role, self._cache.clear)

    def page(self, folder: str, role: str) -> DataFrame:
        """Return a role's page without a session. Results are stable while the caller holds it."""
        return self._cache.get(folder, lambda entries: _view_for_role(role, entries))

    def refresh(self, folder: str) -> None:
        """Invalidate the cache for ``folder``, so that later requests load the current files."""
        self._cache.refresh(folder)

    def usage(self, folder: str) -> CacheUsage:
        """Return the load count for ``folder`` and the number of tables and pages still open."""
        return self._cache.usage(folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._cache.close()
