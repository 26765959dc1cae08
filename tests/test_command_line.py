"""End-to-end tests for CLI commands, invoked as a scheduler would run them."""

from hitparade.__main__ import main
from hitparade.charts.slots import ChartStore
from hitparade.plans.catalog import JOBS
from hitparade.sources.csv_loader import CsvTable
from hitparade.sources.stored_table import StoredTable
from hitparade.streaming.totals import LiveTiles
from tests.support import bag, data_dir, day, write_chart_csv


def test_list_and_run_commands(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["run", "head_rows", data_dir("sf0.001"), "--output", f"{tmp_path}/head"])
    assert spark.read.parquet(f"{tmp_path}/head").count() == 5


def test_load_dashboard_and_explore_commands(spark, tmp_path, capsys):
    write_chart_csv(tmp_path / "in" / "a.csv", "Fine", "Too,long")
    main(["load", f"{tmp_path}/in", f"{tmp_path}/table"])
    assert "records quarantined: 1" in capsys.readouterr().out
    assert CsvTable(spark, f"{tmp_path}/table").rows().first().title == "Fine"
    main(["dashboard", f"{tmp_path}/in"])
    assert "|1|1|1|10|" in capsys.readouterr().out.replace(" ", "")
    main(["explore", f"{tmp_path}/in", f"{tmp_path}/report"])
    assert StoredTable(spark, f"{tmp_path}/report/shape").read().first() == (1, 9)


def test_by_header_flag_resolves_columns_by_name(spark, tmp_path, capsys):
    # Synthetic file with reordered columns and one extra column.
    text = "streams,url,region,artist,title,chart\n5,x,North,Ann,One,top\n6,y,North,Ann,Two,top\n"
    (tmp_path / "charts.csv").write_text(text)
    main(["dashboard", f"{tmp_path}/charts.csv", "--by-header"])
    assert "|2|1|1|11|" in capsys.readouterr().out.replace(" ", "")


def test_ingest_loads_only_new_files(spark, tmp_path, capsys):
    for run_number in (1, 2):
        write_chart_csv(tmp_path / "in" / f"{run_number}.csv", "Same")
        main(["ingest", f"{tmp_path}/in", f"{tmp_path}/table"])
        assert f"rows loaded so far: {run_number}" in capsys.readouterr().out


def test_publish_merge_and_follow_commands(spark, entries, messages, tmp_path):
    export_path = f"{tmp_path}/export"
    feed_path = f"{tmp_path}/feed"
    entries([{}, {"chart_date": day(40)}]).write.parquet(export_path)
    messages([{"update_id": 1, "streams": 7}]).write.parquet(feed_path)

    main(["publish", export_path, f"{tmp_path}/months", "--month", "2024-02"])
    assert spark.read.parquet(f"{tmp_path}/months").select("entry_id").collect() == [
        (1,)
    ]
    main(["merge", feed_path, f"{tmp_path}/slots", "--start-from", export_path])
    merged_df = (
        ChartStore(spark, f"{tmp_path}/slots").read().select("streams", "outcome")
    )
    assert bag(merged_df) == bag([(7, "updated"), (100, "kept")])
    for _ in range(2):
        main(["follow", "tiles", feed_path, f"{tmp_path}/live"])
        assert LiveTiles(spark, f"{tmp_path}/live").result().first() == (1, 1, 1, 1, 7)


def test_load_uploads_and_profile_commands(spark, tmp_path, capsys):
    # Synthetic truncated file with an extra column.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('plays,title\r5,One\r6,"Tw')
    main(["load-uploads", f"{tmp_path}/in", f"{tmp_path}/table"])
    assert "files cut off or without a header: 1" in capsys.readouterr().out
    assert CsvTable(spark, f"{tmp_path}/table").rows().first().extras == [
        ("plays", "5")
    ]
    main(["profile", f"{tmp_path}/in"])
    assert "|plays|0|bigint|1|1|0|1|" in capsys.readouterr().out.replace(" ", "")
