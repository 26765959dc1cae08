"""Every catalog job runs on realistic, edge-case and empty tables and matches its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hitparade.plans.catalog import JOBS, get_reference_sql
from hitparade.sources.csv_records import MalformedCsvError
from tests.awkward import generate_edge_case_rows, write_tables
from tests.support import assert_same_table, data_dir, run_sql, settings

# Force large-table query plans on small inputs: shuffle joins, multiple partitions and file splits.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.files.openCostInBytes": 1,
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty"])
def runs(request, spark, tmp_path_factory) -> Iterator[tuple[str, dict[str, Future]]]:
    """Run the selected jobs concurrently and yield the input directory and futures by job name."""
    if request.param == "realistic":
        input_dir = data_dir("sf0.001")
    else:
        rows_by_table = generate_edge_case_rows() if request.param == "awkward" else {}
        input_dir = write_tables(tmp_path_factory.mktemp(request.param), rows_by_table)
    tests = (item for item in request.session.items if "runs" in item.fixturenames)
    selected_jobs = {test.callspec.params["name"] for test in tests}
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "awkward" else {}):
        pool = ThreadPoolExecutor(4)
        futures = {
            name: pool.submit(lambda job: job(spark, input_dir).toArrow(), job)
            for name, job in JOBS.items()
            if name in selected_jobs
        }
        yield input_dir, futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(runs, name):
    input_dir, futures = runs
    assert_same_table(
        futures[name].result(), run_sql(input_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_job_without_reference_sql_returns_finite_values(runs, name):
    input_dir, futures = runs
    if name == "csv_scan" and not run_sql(input_dir, "FROM chart_csv"):
        # The schema cannot be inferred without a header.
        assert isinstance(futures[name].exception(), MalformedCsvError)
        return
    for row in futures[name].result().to_pylist():
        assert all(
            abs(value) < float("inf")
            for value in row.values()
            if isinstance(value, float)
        )
