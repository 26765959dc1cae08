"""Shared SparkSession fixture and factories for small test DataFrames."""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitparade.schema import CHART_ENTRIES_SCHEMA, CHART_UPDATES_SCHEMA
from hitparade.session import build_session
from tests.support import day

_DEFAULT_ENTRY = {
    "title": "Song",
    "chart_rank": 1,
    "chart_date": day(0),
    "artist": "Ann",
    "track_id": 1,
    "region": "North",
    "chart": "top",
    "is_explicit": False,
    "streams": 100,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and tuples or dicts."""

    def create_df(schema: StructType | str, rows: Iterable = ()) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture(scope="session")
def entries(table: Callable[..., DataFrame]) -> Callable[[Iterable[dict]], DataFrame]:
    """Return a factory for chart entries, where each row overrides the default values."""
    return lambda rows: table(
        CHART_ENTRIES_SCHEMA,
        ({"entry_id": n, **_DEFAULT_ENTRY, **row} for n, row in enumerate(rows)),
    )


@pytest.fixture(scope="session")
def messages(table: Callable[..., DataFrame]) -> Callable[[Iterable[dict]], DataFrame]:
    """Return a factory for feed messages; rows override the defaults and must set ``update_id``."""
    defaults = {"sent_at": datetime(2024, 1, 2, tzinfo=UTC), **_DEFAULT_ENTRY}
    return lambda rows: table(CHART_UPDATES_SCHEMA, (defaults | row for row in rows))
