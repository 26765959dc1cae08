"""The persisted exploration report matches pandas results on the same synthetic CSV file."""

import io

import pandas as pd
import pytest

from hitparade.charts.exploration import build_report_sections, write_report
from hitparade.sources.csv_loader import load_csv
from hitparade.sources.stored_table import StoredTable
from tests.support import bag, pandas_to_rows

CSV_TEXT = """title,artist,region,chart,streams
Starboy,A,North,top,2000001
Starboy,A,North,top,2000001
Starboy,"A, B",South,top,2000000
starboy,B,South,top,5
Starboy,A,North,viral,
NA,C,East,top,3000000000
"Say ""Hi"", Again",,East,top,7
Été,B,,,1
"""
PANDAS_DF = pd.read_csv(io.StringIO(CSV_TEXT))


@pytest.fixture(scope="module")
def section(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("exploration")
    (tmp_dir / "entries.csv").write_text(CSV_TEXT, encoding="utf-8")
    write_report(
        build_report_sections(load_csv(spark, f"{tmp_dir}/entries.csv")),
        f"{tmp_dir}/report",
    )
    return lambda name: StoredTable(spark, f"{tmp_dir}/report/{name}").read()


def test_summary_sections_match_pandas(section):
    assert section("shape").collect() == [PANDAS_DF.shape]
    non_null_counts_df = section("profile").select("column_name", "non_null")
    assert dict(non_null_counts_df.collect()) == PANDAS_DF.count().to_dict()
    assert (
        dict(section("missing").collect())
        == (len(PANDAS_DF) - PANDAS_DF.count()).to_dict()
    )


@pytest.mark.parametrize(
    ("name", "labels"),
    [
        ("above", [0, 1, 5]),
        ("lookup", [0, 1, 2, 4]),
        ("head", range(5)),
        ("tail", range(3, 8)),
    ],
)
def test_row_sections_preserve_order_and_index_labels(section, name, labels):
    expected = pandas_to_rows(PANDAS_DF.loc[labels].reset_index())
    assert bag(section(name)) == bag((pos, *row) for pos, row in enumerate(expected, 1))


def test_value_counts_are_ranked_by_descending_frequency(section):
    for name, group_col, counts in (
        ("title_counts", "chart", PANDAS_DF.groupby("chart")["title"].value_counts()),
        ("row_counts", "title", PANDAS_DF.groupby("title").value_counts()),
    ):
        expected = counts.reset_index()
        expected["pos"] = expected.groupby(group_col).cumcount() + 1
        assert bag(section(name)) == bag(pandas_to_rows(expected))
