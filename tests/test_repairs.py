"""Tests for chart table repairs and their audit log."""

from hitparade.charts.repairs import repair_entries
from hitparade.sources.stored_table import StoredTable
from tests.support import bag, day


def test_repair_logs_every_change_and_is_idempotent(spark, entries, tmp_path):
    rows = [
        {"chart_date": day(0), "title": " song", "artist": "Earlier"},
        {"chart_date": day(0), "artist": "Higher id", "region": "NORTH"},
        {"chart_date": day(2), "title": None, "artist": None, "is_explicit": None},
        {"chart_date": day(3), "artist": None, "is_explicit": True, "chart_rank": 0},
        {"chart_date": day(4), "artist": "", "streams": -1},
        {"chart_date": None, "title": None},
        {"track_id": 2, "title": None, "streams": 0},
    ]
    repaired_df = repair_entries(entries(rows), str(tmp_path))
    audit_log = StoredTable(spark, f"{tmp_path}/log")
    assert bag(audit_log.read()) == bag(
        [
            (0, "title", " song", "Song"),
            (1, "region", "NORTH", "North"),
            (2, "title", None, "Song"),
            (2, "artist", None, "Earlier"),
            (2, "is_explicit", None, "true"),
            (3, "artist", None, ""),
            (3, "chart_rank", "0", None),
            (4, "streams", "-1", None),
        ]
    )
    assert [row.n_changes for row in sorted(repaired_df.collect())] == [
        1,
        1,
        3,
        2,
        1,
        0,
        0,
    ]

    rerun_df = repair_entries(repaired_df.drop("n_changes"), str(tmp_path))
    assert bag(rerun_df.drop("n_changes")) == bag(repaired_df.drop("n_changes"))
    assert audit_log.read().isEmpty()
