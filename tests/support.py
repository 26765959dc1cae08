"""Helpers for building small tables and comparing results."""

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hitparade.schema import DATA_COLUMNS
from hitparade.sources.filesystem import FileSystem
from hitparade.sources.scratch import new_scratch_path

TABLES = (
    "chart_entries",
    "chart_updates",
    "chart_csv",
    "chart_uploads",
    "user_series",
    "series_points",
)


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def write_chart_csv(path: Path, *titles: str) -> None:
    """Write a chart CSV file with one synthetic entry per title."""
    records = [f"{title},1,2024-01-01,Ann,1,North,top,False,10" for title in titles]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(DATA_COLUMNS), *records]))


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def pandas_to_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Convert a pandas DataFrame to row tuples, with None for missing values."""
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            # Parquet statistics exclude NaN, and DuckDB relies on them unless can_have_nan is set.
            source = f"read_parquet('{input_dir}/{name}.parquet', can_have_nan = true)"
            connection.sql(f"CREATE VIEW {name} AS FROM {source}")
        return connection.sql(sql).to_arrow_table()


def _stringify_list_columns(table: pa.Table) -> pa.Table:
    """Convert list columns to strings so that Arrow can sort the table."""
    for index, field in enumerate(table.schema):
        if pa.types.is_list(field.type):
            string_column = pa.array(map(repr, table[index].to_pylist()), pa.string())
            table = table.set_column(index, field.name, string_column)
    return table


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows (in any order), with a tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _stringify_list_columns(actual)
    expected = _stringify_list_columns(expected)
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            first_diff = next(
                i for i, (left, right) in enumerate(pairs) if left != right
            )
            assert (
                actual.slice(first_diff, 1).to_pylist()
                == expected.slice(first_diff, 1).to_pylist()
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle in the plan of a query that has not run yet."""
    return re.findall(r"\bExchange (\w+\(?\w*)", get_physical_plan(df))


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, filled on exit with the shuffle write row count of each stage in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    counts = []
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stages = {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stages = (stage for stage in stages if tracker.getStageInfo(stage))
    counts += [
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    ]


def make_constant_rank_entries(n_days: int, n_ranks: int) -> list[dict]:
    """Build rows for the ``entries`` fixture: one chart where every song has a constant rank."""
    return [
        {
            "chart_date": day(n),
            "chart_rank": rank,
            "title": f"Song {rank}",
            "track_id": rank,
        }
        for n in range(n_days)
        for rank in range(1, n_ranks + 1)
    ]


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the directories currently in the session's scratch space."""
    return {
        table_dir.name
        for table_dir in Path(new_scratch_path(spark, "any")).parent.glob("*")
    }


class Outage(Exception):
    """A failure injected by a test."""


@contextmanager
def outage_at(table_name: str) -> Iterator[None]:
    """Fail commits to the table in directory ``table_name`` after its data files are written."""
    original_create_text = FileSystem.create_text

    def failing_create_text(fs: FileSystem, path: str, text: str) -> None:
        if f"/{table_name}/versions/" in path:
            raise Outage(path)
        original_create_text(fs, path, text)

    with patch.object(FileSystem, "create_text", failing_create_text):
        yield
