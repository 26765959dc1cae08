"""Tests that streaming jobs publish after every batch and recover without data loss or duplicates."""

from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from hitparade.sources.csv_lines import stream_file_paths
from hitparade.sources.csv_loader import CsvFormat
from hitparade.streaming.feed import CurrentCharts, HitFeed
from hitparade.streaming.ingest import CsvIngest
from hitparade.streaming.rolling import LiveRollingMean
from hitparade.streaming.totals import (
    DailyTotals,
    LiveTiles,
    MissingValueMonitor,
    WeeklyTitleCounts,
)
from tests.support import Outage, bag, day, outage_at


def append_input_rows(job, df):
    """Append rows to the job's input folder and return a streaming DataFrame that reads it."""
    df.coalesce(1).write.parquet(f"{job.folder}/input", mode="append")
    return job.spark.readStream.schema(df.schema).parquet(f"{job.folder}/input")


def ingest_rows(job, df):
    job.catch_up(append_input_rows(job, df))
    return job.result()


def fail_before_checkpoint_commit(job, stream_df):
    original_store = job.store

    def store_then_fail(df, batch):
        original_store(df, batch)
        raise Outage

    with patch.object(job, "store", store_then_fail):
        with pytest.raises(StreamingQueryException, match="Outage"):
            job.catch_up(stream_df)


def test_tiles_stay_exact_when_stored_batch_is_replayed(spark, messages, tmp_path):
    first = {"update_id": 1}
    second = {"update_id": 2, "title": "Other", "region": None}
    job = LiveTiles(spark, str(tmp_path))
    assert job.result().first() == (0, 0, 0, 0, None)
    assert ingest_rows(job, messages([first, first])).first() == (1, 1, 1, 1, 100)
    fail_before_checkpoint_commit(
        job, append_input_rows(job, messages([first, second]))
    )

    restarted_job = LiveTiles(spark, str(tmp_path))
    redelivered_df = messages(
        [second, {**second, "update_id": 3, "artist": "", "streams": None}]
    )
    assert ingest_rows(restarted_job, redelivered_df).first() == (3, 2, 2, 1, 200)


def test_running_hit_feed_emits_each_hit_in_its_arrival_batch(
    spark, messages, tmp_path
):
    hit = {"update_id": 1, "streams": 2_000_001}
    non_hits = [
        {"update_id": 2, "streams": 2_000_000},
        {"update_id": 3, "streams": None},
    ]
    job = HitFeed(spark, str(tmp_path))
    query = job.start(append_input_rows(job, messages([hit, hit, *non_hits])))
    try:
        query.processAllAvailable()
        assert bag(job.result().select("update_id")) == bag([(1,)])
        append_input_rows(job, messages([hit, {**hit, "update_id": 0}]))
        query.processAllAvailable()
        assert bag(job.result().select("update_id")) == bag([(0,), (1,)])
    finally:
        query.stop()


def test_outage_between_table_writes_does_not_duplicate_late_messages(
    spark, messages, tmp_path
):
    feed_rows = [
        {"update_id": 1, "sent_at": datetime(2024, 1, 8, 23, 59, 59, tzinfo=UTC)},
        {"update_id": 2, "sent_at": datetime(2024, 1, 9, tzinfo=UTC)},
        {"update_id": 3, "chart_date": None},
    ]
    job = DailyTotals(spark, str(tmp_path))
    with outage_at("totals"), pytest.raises(StreamingQueryException, match="Outage"):
        ingest_rows(job, messages(feed_rows))
    assert ingest_rows(job, messages(feed_rows)).collect() == [
        ("North", day(0), 1, 1, 100)
    ]
    assert job.late_messages().select("update_id").collect() == [(2,)]


def test_missing_value_monitor_deduplicates_redelivered_messages(
    spark, messages, tmp_path
):
    job = MissingValueMonitor(spark, str(tmp_path))
    null_title_message = {"update_id": 1, "title": None}
    ingest_rows(job, messages([null_title_message]))
    report_df = ingest_rows(
        job, messages([null_title_message, {"update_id": 2, "title": ""}])
    )
    assert report_df.count() == 9
    assert report_df.where("n_missing > 0").collect() == [(day(1), "title", 2, 1)]


def test_late_entry_rewrites_only_its_month_partition(spark, entries, tmp_path):
    job = WeeklyTitleCounts(spark, str(tmp_path))
    ingest_rows(job, entries([{"chart_date": day(0)}, {"chart_date": day(70)}]))
    folders_before = set(job.table.current_folders())
    counts_df = ingest_rows(job, entries([{"chart_date": day(6)}])).select(
        "week_start", "n"
    )
    assert dict(counts_df.collect()) == {day(0): 2, day(70): 1}
    assert len(folders_before & set(job.table.current_folders())) == 1


def test_keeps_only_latest_edition_regardless_of_arrival_order(
    spark, messages, tmp_path
):
    job = CurrentCharts(spark, str(tmp_path))
    ingest_rows(job, messages([{"update_id": 1}, {"update_id": 2, "chart_rank": 2}]))
    ingest_rows(job, messages([{"update_id": 4, "chart_date": day(1)}]))
    late_df = messages(
        [{"update_id": 5, "chart_rank": 3}, {"update_id": 3, "chart_date": day(1)}]
    )
    assert ingest_rows(job, late_df).select("chart_rank", "update_id").collect() == [
        (1, 4)
    ]


def test_late_point_recomputes_only_affected_rolling_means(spark, table, tmp_path):
    job = LiveRollingMean(spark, str(tmp_path), window=3, compact_every=3)
    readings = {}

    def ingest_and_verify(points):
        rows = [(step, "Al", value) for step, value in points.items()]
        result_df = ingest_rows(
            job, table("step bigint, user_name string, reading double", rows)
        )
        readings.update(
            {step: readings.get(step, 0) + value for step, value in points.items()}
        )
        steps, values = zip(*sorted(readings.items()))
        means = [
            sum(values[i - 2 : i + 1]) / 3 if i >= 2 else None
            for i in range(len(values))
        ]
        assert sorted(result_df.drop("user_name").collect()) == list(
            zip(steps, values, means)
        )

    ingest_and_verify({10**power: float(power) for power in range(18)})
    ingest_and_verify({5000: 0.5, 10**12: 100.0})
    assert job.table.read().where("revision = 1").count() == 6
    ingest_and_verify({10**18: 1.0, 10**13 + 1: 2.0})
    assert (
        job.table.read().where(f"step = {10**14}").count() == 1
    ), "older revisions are dropped"
    ingest_and_verify({-1: 4.0})


def test_rows_scanned_per_batch_stay_bounded_as_history_grows(spark, tmp_path):
    def estimate_rows_scanned(stored_df):
        scan_node = stored_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        return scan_node.executeColumnar().count() * batch_size

    def make_points(start, end):
        return spark.range(start, end).selectExpr(
            "id AS step", "'Al' user_name", "1d reading"
        )

    batch_size = int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize"))
    rows_scanned = []
    for history_size in (50_000, 500_000):
        job = LiveRollingMean(spark, f"{tmp_path}/{history_size}")
        ingest_rows(job, make_points(0, history_size))
        original_revised = job._revised

        def record_scan_and_revise(stored_df, new_df):
            rows_scanned.append(estimate_rows_scanned(stored_df))
            return original_revised(stored_df, new_df)

        with patch.object(job, "_revised", record_scan_and_revise):
            assert (
                ingest_rows(job, make_points(history_size, history_size + 10)).count()
                == history_size + 10
            )
        assert job.table.read().where("revision = 1").count() == 10
    assert max(rows_scanned) < 40_000


def test_late_message_rewrites_only_its_month_partition_of_totals(
    spark, messages, tmp_path
):
    job = DailyTotals(spark, str(tmp_path))
    ingest_rows(
        job, messages({"update_id": n, "chart_date": day(31 * n)} for n in range(10))
    )
    folders_before = set(job.table.current_folders())
    ingest_rows(job, messages([{"update_id": 10}]))
    assert (
        len(folders_before - set(job.table.current_folders()))
        == 1
        < len(folders_before)
    )


def test_malformed_file_does_not_block_other_files(spark, tmp_path, caplog):
    # Synthetic test files, two of which are malformed.
    files = {
        "cut.csv": 'name,n\na,1\n"cut off',
        "old.csv": 'name,n\r"b,\r',
        "ok.csv": "x\rok,3",
    }
    (tmp_path / "landing").mkdir()
    for name, text in files.items():
        (tmp_path / "landing" / name).write_text(text)
    job = CsvIngest(
        spark, f"{tmp_path}/job", CsvFormat(StructType.fromDDL("name string, n int"))
    )
    job.catch_up(stream_file_paths(spark, f"{tmp_path}/landing"))
    assert job.result().collect() == [("ok.csv", "ok", 3)]
    assert {row.file_name for row in job.table.broken_files().collect()} == {
        "cut.csv",
        "old.csv",
    }
    assert "2 broken file(s)" in caplog.text and "ok.csv has the header" in caplog.text


def test_files_are_ingested_exactly_once_after_failure(spark, tmp_path):
    # Synthetic test files, including a record with too many fields.
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    csv_format = CsvFormat(StructType.fromDDL("name string, n bigint"))
    job = CsvIngest(spark, str(tmp_path / "job"), csv_format)
    stream_df = stream_file_paths(spark, str(landing_dir))
    (landing_dir / "a.csv").write_text("name,n\nsame,1\nsame,1\n")
    job.catch_up(stream_df)
    (landing_dir / "b c.csv").write_text('name,n\n"x\ny\nz",2\nlong,3,4\n')
    fail_before_checkpoint_commit(job, stream_df)
    job.catch_up(stream_df)
    assert bag(job.result()) == bag(
        [("a.csv", "same", 1)] * 2 + [("b c.csv", "x\ny\nz", 2)]
    )
    assert job.table.quarantine().collect() == [
        ("b c.csv", "long,3,4", "has too many fields")
    ]
    with pytest.raises(ValueError, match="declared schema"):
        CsvIngest(spark, str(tmp_path), CsvFormat())


def test_ingest_handles_empty_files_and_glob_characters_in_file_names(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    job = CsvIngest(
        spark, f"{tmp_path}/job", CsvFormat(StructType.fromDDL("name string, n int"))
    )
    for name, text in {
        "empty.csv": "",
        "[a]*{b} 5%.csv": "name,n\r" + "a,1\r" * 30_000,
    }.items():
        (tmp_path / "landing" / name).write_text(text)
        job.catch_up(stream_file_paths(spark, f"{tmp_path}/landing"))
    assert bag(job.result()) == {("[a]*{b} 5%.csv", "a", 1): 30_000}
