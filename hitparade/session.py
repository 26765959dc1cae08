"""Spark session creation and temporary, job-scoped configuration."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Chart data compresses to a few bytes per row, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM does not JIT-compile methods above this size, so have Spark generate smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs run many distinct plans, and iterative jobs often reuse the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A task holds several off-heap copies of each Arrow batch sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(5 * 2**20),
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active contexts, across all threads, using each session's temporary setting.
_config_ref_counts: Counter[tuple[str, str]] = Counter()
_config_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the jobs' Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("hitparade").config(
        map=_DEFAULT_CONFIG | dict(settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    # Several Python objects can wrap the same JVM session and share its configuration.
    session_id = spark._jsparkSession.sessionUUID()
    with _config_ref_counts_lock:
        acquired_keys = [
            key
            for key in settings
            if _config_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _config_ref_counts[session_id, key]:
                spark.conf.set(key, settings[key])
            _config_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _config_ref_counts_lock:
            for key in acquired_keys:
                _config_ref_counts[session_id, key] -= 1
                if not _config_ref_counts[session_id, key]:
                    del _config_ref_counts[session_id, key]
                    spark.conf.unset(key)
