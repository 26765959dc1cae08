"""Load a table once, share it among readers, and refresh it without affecting active reads.

Each load is a snapshot with its own files in scratch space, so it is unaffected by source changes
or executor loss, and Spark never matches two loads of one path to the same cached plan. Readers
hold leases on a snapshot. A refresh only retires the snapshot: later readers get a new load, and
the retired snapshot is released when its last lease closes.
"""

import copy
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Lock
from typing import Self
from weakref import WeakKeyDictionary, WeakSet

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hitparade.sources.scratch import ScratchTableManager, materialize

Loader = Callable[[SparkSession, str], DataFrame]


class LeaseEndedError(RuntimeError):
    """Raised when a table is accessed after its lease or cache has been closed."""


@dataclass(eq=False)
class _Snapshot:
    """A single load of a path. The first reader populates ``table`` while the others block."""

    path: str
    scratch: ScratchTableManager
    table: DataFrame | None = None
    leases: WeakSet["Lease"] = field(default_factory=WeakSet)
    loading: Lock = field(default_factory=Lock)


class Lease:
    """A handle that keeps one snapshot readable across refreshes until ``close`` is called.

    A lease also ends when it is garbage collected; the cache detects this on its next use.
    """

    def __init__(
        self, snapshot: _Snapshot, end: Callable[[_Snapshot, "Lease"], None]
    ) -> None:
        self._snapshot, self._end = snapshot, end

    @property
    def is_open(self) -> bool:
        """Whether the table can still be read."""
        return self in self._snapshot.leases

    @property
    def table(self) -> DataFrame:
        """The snapshot's table. Use it and any derived DataFrames before closing the lease."""
        if not self.is_open:
            raise LeaseEndedError(f"the lease on {self._snapshot.path} has ended")
        return self._snapshot.table

    def close(self) -> None:
        """Release the lease. This method is idempotent."""
        self._end(self._snapshot, self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


@dataclass(frozen=True)
class CacheUsage:
    """Cache statistics for one path: total loads, retained snapshots and open leases."""

    n_loads: int
    n_snapshots: int
    n_leases: int


class TableCache:
    """A thread-safe cache of persisted tables, keyed by path and shared by all requests.

    Tables never expire, and new files are only visible after a refresh. Concurrent readers share
    an in-progress load, which does not block readers of other snapshots. A failed load is retried
    by the next reader. Exiting a ``with`` block closes the cache.
    """

    def __init__(self, spark: SparkSession, loader: Loader) -> None:
        self._spark = spark
        self._loader = loader
        self._current: dict[str, _Snapshot] = {}
        self._retired: list[_Snapshot] = []
        self._lent: WeakKeyDictionary[SparkSession, Lease] = WeakKeyDictionary()
        self._n_loads: dict[str, int] = defaultdict(int)
        self._lock = Lock()

    def lease(self, path: str) -> Lease:
        """Lease the current snapshot of ``path``, loaded on first access since the last refresh."""
        with self._lock:
            if path not in self._current:
                self._current[path] = _Snapshot(path, ScratchTableManager(self._spark))
            snapshot = self._current[path]
            snapshot.leases.add(lease := Lease(snapshot, self._end))
        self._release_unread()
        try:
            with snapshot.loading:
                if snapshot.table is None and lease.is_open:
                    self._load(snapshot)
        except BaseException:
            lease.close()
            raise
        return lease

    def get(
        self, path: str, query: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the table at ``path``, or a ``query`` over it, leased while it is referenced.

        DataFrames derived through the result's own methods also keep the lease alive. SQL views and
        DataFrames that only take it as an argument, as in ``other.join(result)``, need a ``lease``.
        """
        lease = self.lease(path)
        result = query(lease.table) if query else lease.table

        # Derived DataFrames inherit their parent's session object, so tie the lease's lifetime to
        # a new Python wrapper around the same Spark session.
        session_copy = copy.copy(self._spark)
        with self._lock:
            self._lent[session_copy] = lease
        return DataFrame(result.select("*")._jdf, session_copy)

    def refresh(self, path: str) -> None:
        """Invalidate ``path`` so the next reader reloads it. Open leases keep their snapshot."""
        with self._lock:
            if path in self._current:
                self._retired.append(self._current.pop(path))
        self._release_unread()

    def clear(self) -> None:
        """Invalidate every path."""
        with self._lock:
            self._retired += self._current.values()
            self._current.clear()
        self._release_unread()

    def close(self) -> None:
        """Close all leases and release every table."""
        with self._lock:
            for snapshot in (*self._current.values(), *self._retired):
                snapshot.leases.clear()
        self.clear()

    def usage(self, path: str) -> CacheUsage:
        """Return the load, snapshot and lease counts for ``path``."""
        self._release_unread()
        with self._lock:
            snapshots = [
                s for s in (*self._current.values(), *self._retired) if s.path == path
            ]
            n_snapshots = sum(snapshot.table is not None for snapshot in snapshots)
            n_leases = sum(len(snapshot.leases) for snapshot in snapshots)
            return CacheUsage(self._n_loads[path], n_snapshots, n_leases)

    def _load(self, snapshot: _Snapshot) -> None:
        # Invalidate Spark's own cache for the path, which could otherwise serve stale data.
        self._spark.catalog.refreshByPath(snapshot.path)
        with snapshot.scratch.collecting():
            table = self._loader(self._spark, snapshot.path)
            if not snapshot.scratch.holds(table):
                table = materialize(table, "snapshot")
        snapshot.table = table.persist(StorageLevel.MEMORY_AND_DISK)
        with self._lock:
            self._n_loads[snapshot.path] += 1

    def _end(self, snapshot: _Snapshot, lease: Lease) -> None:
        with self._lock:
            snapshot.leases.discard(lease)
        self._release_unread()

    def _release_unread(self) -> None:
        with self._lock:
            unleased = [snapshot for snapshot in self._retired if not snapshot.leases]
            self._retired = [
                snapshot for snapshot in self._retired if snapshot not in unleased
            ]
        for snapshot in unleased:
            with snapshot.loading:
                if snapshot.table is not None:
                    snapshot.table.unpersist()
                snapshot.scratch.release()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()
