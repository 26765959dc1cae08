"""Tests for stored tables and the publish, merge and count jobs that write to them."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from hitparade.charts.exploration import write_report
from hitparade.charts.publishing import (
    deduplicate_entries,
    month_summary,
    publish_months,
)
from hitparade.charts.slots import ChartStore, TitleCounts
from hitparade.sources.stored_table import StoredTable
from tests.support import Outage, bag, day, outage_at


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(spark.range(3))
    failing_df = spark.range(100).where(
        F.assert_true(F.col("id") < 99, "bad row").isNull()
    )
    with pytest.raises(Exception, match="bad row"):
        stored_table.replace(failing_df)

    def fail_verification(written_df):
        raise OSError(f"{written_df.count()} rows are too few")

    with pytest.raises(OSError, match="5 rows are too few"):
        stored_table.replace(spark.range(5), verify=fail_verification)
    with pytest.raises(ValueError, match="holds"):
        stored_table.append(spark.range(1).toDF("other"))
    assert StoredTable(spark, str(tmp_path)).read().count() == 3


def test_readers_keep_their_snapshot_and_replayed_batches_are_skipped(spark, tmp_path):
    writer, reader = (
        StoredTable(spark, str(tmp_path), columns="id bigint") for _ in range(2)
    )
    assert reader.read().collect() == []
    for batch_id in (0, 1, 1, 0, 2, 3, 4):
        writer.append(spark.range(batch_id, batch_id + 1), batch=batch_id)
    writer.compact()
    assert len(reader.current_folders()) == 1
    snapshot_df = reader.read()
    writer.replace(spark.range(9, 10))
    assert sorted(row.id for row in snapshot_df.collect()) == [0, 1, 2, 3, 4]
    assert reader.read().collect() == [(9,)]
    assert reader.has_batch(4) and not reader.has_batch(5)


def test_tiered_compaction_merges_appends_without_rewriting_base(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), compact_every=3)
    stored_table.replace(spark.range(100, 200))
    (base_folder,), folder_counts = stored_table.current_folders(), []
    for batch_id in range(10):
        stored_table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch=batch_id)
        folder_counts.append(len(stored_table.current_folders()) - 1)
    assert (
        folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
        and base_folder in stored_table.current_folders()
    )
    assert bag(stored_table.read()) == bag((n,) for n in [*range(10), *range(100, 200)])


def test_rerunning_deduplication_overwrites_table(entries, tmp_path):
    deduplicate_entries(entries([{"title": "Earlier"}]), str(tmp_path))
    entries_df = entries([{"streams": None}, {"streams": 5}, {"streams": None}])
    stored_df = deduplicate_entries(entries_df, str(tmp_path)).select(
        "entry_id", "streams", "n_copies"
    )
    assert bag(stored_df) == bag([(0, None, 2), (1, 5, 1)])


def test_write_report_overwrites_existing_report(spark, tmp_path):
    write_report({"a": spark.range(5), "b": spark.range(1)}, str(tmp_path))
    row_counts_df = write_report(
        {"a": spark.range(2), "b": spark.range(0)}, str(tmp_path)
    )
    assert dict(row_counts_df.collect()) == {"a": 2, "b": 0}


def test_republishing_month_overwrites_only_its_partition(spark, entries, tmp_path):
    def get_streams_by_month():
        summary_df = month_summary(spark.read.parquet(str(tmp_path)))
        assert bag(summary_df) == bag(
            month_summary(recursive_reader.parquet(str(tmp_path)))
        )
        return dict(summary_df.select("chart_month", "total_streams").collect())

    recursive_reader = spark.read.option("recursiveFileLookup", True)
    dates = [day(0), day(1), day(40), None]
    export_df = entries({"chart_date": date} for date in dates)
    published_df = publish_months(export_df, str(tmp_path))
    assert published_df.dtypes == export_df.dtypes and bag(published_df) == bag(
        export_df
    )
    assert spark.read.parquet(f"{tmp_path}/month=2024-01").count() == 2
    files = set(published_df.inputFiles())

    recounted_df = entries({"chart_date": date, "streams": 1} for date in dates)
    published_df = publish_months(recounted_df, str(tmp_path), months=["2024-01"])
    assert get_streams_by_month() == {"2024-01": 2, "2024-02": 100, "unknown": 100}
    assert files & set(published_df.inputFiles()) == {
        file for file in files if "2024-01" not in file
    }

    publish_months(entries([{"chart_date": day(41), "streams": 7}]), str(tmp_path))
    publish_months(entries([]), str(tmp_path), months=["unknown"])
    assert get_streams_by_month() == {"2024-01": 2, "2024-02": 7}
    folder_names = {folder.name for folder in tmp_path.iterdir()}
    assert folder_names == {"month=2024-01", "month=2024-02", "_superseded"}


def test_merge_recovers_from_outage_and_is_idempotent(
    spark, entries, messages, tmp_path
):
    store = ChartStore(spark, str(tmp_path))
    export_rows = [
        {"streams": 1},
        {"streams": 2},
        {"chart_rank": 2, "title": None},
        {"chart_rank": 3},
    ]
    store.store(
        entries(
            [*export_rows, {"chart_rank": 4, "chart_date": day(40)}, {"region": None}]
        )
    )
    rows_before = bag(store.read())
    files_before = set(store.read().inputFiles())
    later_sent_at = datetime(2024, 1, 9, tzinfo=UTC)
    feed_df = messages(
        [
            {"update_id": 1, "chart_rank": 2, "title": None},
            {"update_id": 2, "chart_rank": 3, "streams": 20, "sent_at": later_sent_at},
            {
                "update_id": 3,
                "chart_rank": 3,
                "streams": None,
                "sent_at": later_sent_at,
            },
            {"update_id": 4, "chart_rank": 3, "streams": 40},
            {"update_id": 5, "chart_rank": None},
            {"update_id": 5, "chart_rank": None},
            {"update_id": 6, "chart_rank": 5},
        ]
    )
    with outage_at("slots"), pytest.raises(Outage):
        store.merge(feed_df)
    assert bag(store.read()) == rows_before

    for batch_df in (feed_df, feed_df.where("update_id >= 4")):
        store.merge(batch_df)
        assert sorted(
            store.read().select("chart_rank", "streams", "outcome").collect()
        ) == [
            (1, 2, "kept"),
            (2, 100, "unchanged"),
            (3, None, "updated"),
            (4, 100, "kept"),
            (5, 100, "inserted"),
        ]
        assert store.quarantine().count() == 2
    (unchanged_file,) = files_before & set(store.read().inputFiles())
    assert "month=2024-02" in unchanged_file


@pytest.mark.parametrize("deliveries", [[[1, 2, 3]], [[1], [2], [3]], [[3], [2], [1]]])
def test_merge_outcomes_are_independent_of_batching_and_arrival_order(
    spark, entries, messages, tmp_path, deliveries
):
    # Rank 1 is updated and then reverted, rank 2 gets the same update twice, and rank 4 is new.
    streams_by_rank = {1: [7, 8, 100], 2: [100, 5, 5], 4: [1, 2, 2]}
    store = ChartStore(spark, str(tmp_path))
    store.store(entries({"chart_rank": rank} for rank in (1, 2, 3)))
    for versions in deliveries:
        store.merge(
            messages(
                {
                    "update_id": 10 * version + rank,
                    "chart_rank": rank,
                    "streams": streams[version - 1],
                }
                for version in versions
                for rank, streams in streams_by_rank.items()
            )
        )
    expected = {
        1: (100, "unchanged"),
        2: (5, "updated"),
        3: (100, "kept"),
        4: (2, "inserted"),
    }
    assert bag(store.read()) == bag(
        ("Song", rank, day(0), "Ann", 1, "North", "top", False, *streams_and_outcome)
        for rank, streams_and_outcome in expected.items()
    )


def test_batch_writes_only_changed_counts(spark, entries, messages, tmp_path):
    counts = TitleCounts(spark, str(tmp_path))
    counts.store(
        entries({"title": f"Song {rank}", "chart_rank": rank} for rank in range(500))
    )
    files_before = set(counts.read().inputFiles())
    counts.apply(messages([{"update_id": 1, "title": "New"}]), 0)
    assert (
        spark.read.parquet(*set(counts.read().inputFiles()) - files_before).count() == 2
    )
    assert counts.read().count() == 500


@pytest.mark.parametrize("failing_table", ["counts", "slots"])
def test_recount_batch_is_applied_exactly_once(
    spark, entries, messages, tmp_path, failing_table
):
    export_df = entries([{"title": "Gone"}, {"title": "Stays", "chart_rank": 2}])
    batch_df = messages(
        [
            {"update_id": 1, "title": "New", "streams": 7},
            {"update_id": 2, "title": "Stays", "chart_rank": 2, "streams": None},
        ]
    )
    counts = TitleCounts(spark, str(tmp_path))
    counts.store(export_df)
    with outage_at(failing_table), pytest.raises(Outage):
        counts.apply(batch_df, 0)

    restarted_counts = TitleCounts(spark, str(tmp_path))
    restarted_counts.store(export_df)
    for batch_id in (0, 0, 1):
        restarted_counts.apply(batch_df, batch_id)
        assert bag(restarted_counts.read()) == bag(
            [("top", "New", 1, 7), ("top", "Stays", 1, None)]
        )
