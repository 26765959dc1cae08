"""Tests for the dashboard and its table cache. The chart files are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event
from unittest.mock import Mock, patch

import pytest

from hitparade.charts.dashboard import Dashboard, kpi_overview
from hitparade.plans import dashboard as jobs
from hitparade.schema import DATA_COLUMNS
from hitparade.sources.cache import CacheUsage, LeaseEndedError, TableCache
from tests.support import (
    Outage,
    data_dir,
    get_physical_plan,
    list_scratch_tables,
    write_chart_csv,
)


def read_text(session, path):
    return session.read.text(path)


def evict_cached_blocks(spark):
    jsc = spark.sparkContext._jsc
    for rdd_id in jsc.getPersistentRDDs():
        jsc.env().blockManager().master().removeRdd(rdd_id, True)


def test_kpi_overview_computes_exact_per_column_metrics_in_one_scan(table):
    rows = [
        ("Go", "A, B", None, 5.0),
        ("go", None, "N", float("nan")),
        (None, "A", "N", -1.0),
    ]
    charts_df = table(
        "title string, artist string, region string, streams double", rows
    )
    assert kpi_overview(charts_df).first() == (2, 2, 1, 4)
    assert get_physical_plan(kpi_overview(charts_df)).count("Scan") == 1


def test_all_roles_share_cached_table_until_refresh(spark, tmp_path):
    write_chart_csv(tmp_path / "1.csv", "First", "NA")
    with Dashboard(spark) as dashboard:
        assert dashboard.page(str(tmp_path), "pro").columns == list(DATA_COLUMNS)
        write_chart_csv(tmp_path / "2.csv", "Second")
        for role in ("user", "guest"):
            kpi_df = dashboard.page(str(tmp_path), role)
            assert kpi_df.first() == (1, 1, 1, 20)
            assert "InMemoryTableScan" in get_physical_plan(kpi_df)
        dashboard.refresh(str(tmp_path))
        assert dashboard.page(str(tmp_path), "user").first() == (2, 1, 1, 30)


def test_refresh_keeps_one_snapshot_and_close_deletes_it(spark, tmp_path):
    write_chart_csv(tmp_path / "1.csv", "First")
    scratch_before = list_scratch_tables(spark)
    with Dashboard(spark) as dashboard:
        for _ in range(3):
            dashboard.refresh(str(tmp_path))
            assert dashboard.page(str(tmp_path), "user").first().songs == 1
        assert len(list_scratch_tables(spark) - scratch_before) == 1
    assert (
        list_scratch_tables(spark) == scratch_before and (tmp_path / "1.csv").exists()
    )


def test_evicted_blocks_are_recomputed_from_original_snapshot(spark, tmp_path):
    (tmp_path / "first.txt").write_text("one line")
    with TableCache(spark, read_text) as cache:
        assert cache.get(str(tmp_path)).count() == 1
        (tmp_path / "second.txt").write_text("another")
        evict_cached_blocks(spark)
        assert cache.get(str(tmp_path)).count() == 1
        cache.refresh(str(tmp_path))
        assert cache.get(str(tmp_path)).count() == 2


def test_refresh_unpersists_only_its_table_and_exit_unpersists_all(spark, tmp_path):
    refreshed_path = str(tmp_path / "one")
    other_path = str(tmp_path / "other")
    loader = Mock(side_effect=lambda session, path: session.range(len(path)))
    with TableCache(spark, loader) as cache:
        refreshed_df = cache.lease(refreshed_path).table
        other_df = cache.lease(other_path).table
        cache.refresh(refreshed_path)
        assert cache.lease(other_path).table is other_df and loader.call_count == 2
        assert (
            other_df.storageLevel.useMemory and not refreshed_df.storageLevel.useMemory
        )
    assert not other_df.storageLevel.useMemory


def test_page_retains_snapshot_across_refresh_until_garbage_collected(spark, tmp_path):
    input_dir = str(tmp_path)
    scratch_before = list_scratch_tables(spark)
    write_chart_csv(tmp_path / "1.csv", "First")
    with Dashboard(spark) as dashboard:
        old_page = dashboard.page(input_dir, "user")
        write_chart_csv(tmp_path / "1.csv", "Other", "Titles")
        dashboard.refresh(input_dir)
        assert dashboard.page(input_dir, "user").first() == (2, 1, 1, 20)
        assert old_page.first() == (1, 1, 1, 10)
        assert dashboard.usage(input_dir) == CacheUsage(
            n_loads=2, n_snapshots=2, n_leases=1
        )
        del old_page
        assert dashboard.usage(input_dir) == CacheUsage(
            n_loads=2, n_snapshots=1, n_leases=0
        )
        assert len(list_scratch_tables(spark) - scratch_before) == 1


def test_derived_dataframe_retains_snapshot_across_refresh(spark, tmp_path):
    input_dir = str(tmp_path)
    scratch_before = list_scratch_tables(spark)
    write_chart_csv(tmp_path / "1.csv", "First")
    with Dashboard(spark) as dashboard:
        grouped_by_title = (
            dashboard.page(input_dir, "pro").where("streams > 0").groupBy("title")
        )
        write_chart_csv(tmp_path / "1.csv", "Other", "Titles")
        dashboard.refresh(input_dir)
        counts_df = grouped_by_title.count().orderBy("title")
        del grouped_by_title
        assert dashboard.page(input_dir, "pro").count() == 2
        evict_cached_blocks(spark)
        assert counts_df.collect() == [("First", 1)]
        del counts_df
        assert dashboard.usage(input_dir) == CacheUsage(
            n_loads=2, n_snapshots=1, n_leases=0
        )
        assert len(list_scratch_tables(spark) - scratch_before) == 1


def test_logout_does_not_affect_other_open_sessions(spark, tmp_path):
    input_dir = str(tmp_path)
    scratch_before = list_scratch_tables(spark)
    write_chart_csv(tmp_path / "1.csv", "First")
    with Dashboard(spark) as dashboard:
        logout_session = dashboard.open(input_dir)
        active_session = dashboard.open(input_dir, "pro")
        first_load_tables = list_scratch_tables(spark) - scratch_before
        titles_df = active_session.page().select("title")
        write_chart_csv(tmp_path / "2.csv", "Second")
        logout_session.log_out()
        with dashboard.open(input_dir) as new_session:
            assert new_session.page().first().songs == 2
        logout_session.log_out()
        assert titles_df.collect() == [
            ("First",)
        ] and first_load_tables <= list_scratch_tables(spark)
        active_session.close()
        assert first_load_tables.isdisjoint(list_scratch_tables(spark))
        assert dashboard.usage(input_dir) == CacheUsage(
            n_loads=2, n_snapshots=1, n_leases=0
        )
        with pytest.raises(LeaseEndedError):
            active_session.page()


def test_lease_survives_source_overwrite_and_block_eviction(spark, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(3).write.parquet(source_path)
    with TableCache(spark, lambda session, path: session.read.parquet(path)) as cache:
        old_lease = cache.lease(source_path)
        spark.range(5).write.mode("overwrite").parquet(source_path)
        assert cache.get(source_path).count() == 3
        cache.clear()
        new_lease = cache.lease(source_path)
        assert (old_lease.table.count(), new_lease.table.count()) == (3, 5)
        evict_cached_blocks(spark)
        assert (old_lease.table.count(), new_lease.table.count()) == (3, 5)
        old_lease.close()
        assert new_lease.table.storageLevel.useMemory
    assert not new_lease.is_open


def test_concurrent_readers_share_one_load_without_blocking_other_paths(spark):
    load_started, load_unblocked = Event(), Event()

    def load(session, path):
        if path == "slow":
            load_started.set()
            assert load_unblocked.wait(60)
        return session.range(len(path))

    with TableCache(spark, load) as cache, ThreadPoolExecutor(4) as pool:
        futures = [pool.submit(cache.lease, "slow") for _ in range(4)]
        assert load_started.wait(60) and cache.get("quicker").count() == 7
        load_unblocked.set()
        assert len({id(future.result().table) for future in futures}) == 1
        assert cache.usage("slow") == CacheUsage(n_loads=1, n_snapshots=1, n_leases=4)


def test_concurrent_reads_and_refreshes_do_not_leak_snapshots(spark):
    def is_stable_across_refresh(_):
        with cache.lease("numbers") as lease:
            rows_before = lease.table.collect()
            cache.refresh("numbers")
            return rows_before == lease.table.where("id >= 0").collect()

    scratch_before = list_scratch_tables(spark)
    start_ids = iter(range(100))
    with TableCache(
        spark, lambda session, _: session.range(next(start_ids), 100, 1, 1)
    ) as cache:
        with ThreadPoolExecutor(6) as pool:
            assert all(pool.map(is_stable_across_refresh, range(18)))
        assert (
            cache.usage("numbers").n_snapshots == 0
            and list_scratch_tables(spark) == scratch_before
        )


def test_failed_load_is_not_cached_and_is_retried_on_next_access(spark):
    with TableCache(spark, Mock(side_effect=[Outage(), spark.range(2)])) as cache:
        with pytest.raises(Outage):
            cache.lease("flaky")
        assert cache.usage("flaky") == CacheUsage(n_loads=0, n_snapshots=0, n_leases=0)
        assert cache.get("flaky").count() == 2


def test_four_sessions_share_two_loads(spark):
    with patch.object(
        jobs, "_read_tile_columns", wraps=jobs._read_tile_columns
    ) as loader:
        sessions_df = jobs.dashboard_sessions(spark, data_dir("sf0.001"))
    n_rows = dict(sessions_df.select("session", "n_rows").collect())
    assert (
        loader.call_count == 2
        and n_rows["a"] == n_rows["b"] < n_rows["c"] == n_rows["d"]
    )
