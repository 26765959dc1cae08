"""Tests for the shuffle volume of jobs on the full chart table, with auto-broadcast disabled."""

import pytest

from hitparade.charts import publishing, repairs, slots, songs
from hitparade.operators import groups
from tests.support import (
    NO_BROADCASTS,
    bag,
    day,
    settings,
    shuffled_rows,
    make_constant_rank_entries,
)

N_DAYS, N_PLACES = 40, 100
N_ROWS = N_DAYS * N_PLACES

RECOUNTS = [
    {"update_id": n, "chart_date": day(n), "title": "New"} for n in (0, N_DAYS - 1)
]


@pytest.fixture
def chart(spark, entries):
    with settings(spark, NO_BROADCASTS):
        yield entries(make_constant_rank_entries(N_DAYS, N_PLACES))


def test_title_counts_shuffle_full_table_only_on_initial_load(
    spark, chart, messages, tmp_path
):
    title_counts = slots.TitleCounts(spark, str(tmp_path))
    with shuffled_rows(spark) as load_shuffle_counts:
        title_counts.store(chart)
    with shuffled_rows(spark) as batch_shuffle_counts:
        title_counts.apply(messages(RECOUNTS), 0)
    assert (
        sum(load_shuffle_counts) < 1.5 * N_ROWS
        and 0 < sum(batch_shuffle_counts) < N_ROWS / 10
    )
    assert bag(title_counts.read().where(f"n != {N_DAYS}")) == bag(
        [("top", "New", 2, 200), ("top", "Song 1", 38, 3800)]
    )


def test_repair_shuffles_valid_rows_only_to_find_fill_values(
    spark, chart, entries, tmp_path
):
    invalid_df = entries(
        [{"entry_id": -1, "title": "SONG 1"}, {"entry_id": N_ROWS, "title": None}]
    )
    with shuffled_rows(spark) as shuffle_counts:
        repaired_df = repairs.repair_entries(chart.union(invalid_df), str(tmp_path))
    assert 0 < sum(shuffle_counts) < 1.5 * N_ROWS and repaired_df.count() == N_ROWS + 2
    changed_df = repaired_df.where("n_changes > 0").select("entry_id", "title")
    assert bag(changed_df) == bag([(-1, "Song 1"), (N_ROWS, "Song 1")])


def test_merge_does_not_shuffle_unchanged_rows(spark, chart, messages, tmp_path):
    store = slots.ChartStore(spark, str(tmp_path))
    with shuffled_rows(spark) as load_shuffle_counts:
        store.store(chart)
    with shuffled_rows(spark) as merge_shuffle_counts:
        store.merge(messages(RECOUNTS))
    assert (
        sum(load_shuffle_counts) < 1.5 * N_ROWS
        and 0 < sum(merge_shuffle_counts) < N_ROWS / 10
    )
    assert bag(store.read().select("outcome")) == {
        ("kept",): N_ROWS - 2,
        ("updated",): 2,
    }


def test_deduplication_task_count_scales_with_row_count(chart, monkeypatch, tmp_path):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 200)
    deduplicated_df = publishing.deduplicate_entries(chart.union(chart), str(tmp_path))
    assert bag(deduplicated_df.select("n_copies")) == {(2,): N_ROWS}
    assert (
        max(bag(deduplicated_df.selectExpr("input_file_name()")).values())
        <= N_ROWS / 10
    )


def test_chart_runs_shuffles_entries_once(spark, chart):
    with shuffled_rows(spark) as shuffle_counts:
        runs = bag(
            songs.chart_runs(chart).select("start_date", "end_date", "n_editions")
        )
    assert runs == {(day(0), day(N_DAYS - 1), N_DAYS): N_PLACES}
    assert 0 < sum(shuffle_counts) < 1.5 * N_ROWS


def test_chart_run_spans_date_gaps_and_ends_only_when_an_edition_omits_the_song(
    entries,
):
    day_offsets = [-30_000, *range(-19_800, -19_650), *range(0, 200, 3), 900]
    rows = [
        {"chart_date": day(n), "title": "Other" if n == 99 else "Song"}
        for n in day_offsets
    ]
    runs_df = songs.chart_runs(entries(rows)).where("title = 'Song'")
    assert bag(runs_df.select("start_date", "end_date", "n_editions")) == bag(
        [(day(-30_000), day(96), 184), (day(102), day(900), 34)]
    )


def test_chart_movements_shuffles_entries_once(spark, chart):
    with shuffled_rows(spark) as shuffle_counts:
        movements = bag(songs.chart_movements(chart).select("movement"))
    assert movements == {("new",): N_PLACES, ("same",): N_ROWS - N_PLACES}
    assert 0 < sum(shuffle_counts) < 1.5 * N_ROWS
