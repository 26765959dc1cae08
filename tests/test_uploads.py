"""Tests for uploads with varying columns and line endings. All files, valid or not, are synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import pandas as pd
import pytest

from hitparade.functions.csv_fields import MISSING_TOKENS
from hitparade.plans import uploads
from hitparade.schema import DATA_COLUMNS
from hitparade.sources import csv_records
from hitparade.sources.csv_headers import NoHeaderError
from hitparade.sources.csv_lines import CR, CRLF, LF, scan_lines
from hitparade.sources.csv_loader import (
    TOO_MANY_FIELDS,
    CsvFormat,
    CsvTable,
    load_csv,
    load_uploads,
)
from hitparade.sources.csv_records import ENDS_IN_QUOTES, NO_HEADER, assemble_records
from tests.awkward import write_tables
from tests.support import bag, data_dir, settings
from tests.test_csv_loader import (
    DECLARED_FORMAT,
    NAME_COUNT_SCHEMA,
    collect_in_file_order,
    write_files,
)

BY_NAME_FORMAT = CsvFormat(NAME_COUNT_SCHEMA, by_name=True)


@pytest.fixture(scope="module")
def uploaded_files():
    records = pd.read_parquet(f"{data_dir('sf0.01')}/chart_uploads.parquet")
    return (
        records.sort_values("record_id")
        .groupby("file_name")["raw_text"]
        .agg("".join)
        .to_dict()
    )


def test_large_files_are_split_across_tasks_for_any_line_ending(spark, tmp_path):
    records = ["name,n", *(['"a\nb",1', *["c,2"] * 999] * 40)]
    files = {
        f"{n} é%.csv": line_end.join(records)
        for n, line_end in enumerate([LF, CRLF, CR])
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 16_000}):
        records_df = assemble_records(scan_lines(spark, write_files(tmp_path, files)))
        partition_sizes = bag(
            records_df.selectExpr("file_name", "spark_partition_id()")
        )
    assert partition_sizes.total() == 3 * len(records)
    assert max(partition_sizes.values()) < len(records) / 9


def test_gzip_file_is_split_on_its_line_endings_during_decompression(spark, tmp_path):
    rng = random.Random(1)
    text = CR.join(["name,n", *(f"{rng.random()},{n}" for n in range(9000))])
    lines_df = scan_lines(
        spark, write_files(tmp_path, {"a.csv.gz": gzip.compress(text.encode())})
    )
    assert bag(lines_df.select("line_feed")) == {("",): 9001}


@pytest.mark.parametrize("split_bytes", [23, 2**20])
def test_records_are_independent_of_file_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    names = [
        "plain",
        " ",
        '"a\r\nb"',
        '"\r\n\r\n"',
        '"c\n\rd"',
        '"\n"',
        '"e\r\r\nf"',
        '"g""\r"h',
    ]
    texts = ["", "name", *rng.choices(names, k=120)]
    content = (
        LF
        + "".join(record + rng.choice([LF, CRLF, CR]) for record in texts[1:-1])
        + texts[-1]
    )
    folder = write_files(tmp_path, {"a.csv": content})
    for line_end in (LF, CR):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            records = sorted(
                assemble_records(scan_lines(spark, folder, line_end)).collect()
            )
        assert [record.text for record in records] == texts


@pytest.mark.parametrize("line_end", [LF, CRLF, CR])
def test_truncated_file_loses_only_its_last_record(spark, tmp_path, caplog, line_end):
    truncated_record = f'"cut{line_end}name,n{line_end}{line_end}off,2'
    files = {
        "1/a.csv": line_end.join(["name,n", '"a\nb",1', "too,long,", truncated_record]),
        "2/a.csv": line_end.join(["name,n", '"c\nd",3', "e,4"]),
        "header.csv": '"name,n',
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 12}):
        csv_table = load_csv(spark, write_files(tmp_path, files), DECLARED_FORMAT)
    assert collect_in_file_order(csv_table) == [("a\nb", 1), ("c\nd", 3), ("e", 4)]
    assert bag(csv_table.quarantine()) == bag(
        [
            ("a.csv", "too,long,", TOO_MANY_FIELDS),
            ("a.csv", truncated_record, ENDS_IN_QUOTES),
            ("header.csv", '"name,n', ENDS_IN_QUOTES),
        ]
    )
    assert dict(csv_table.broken_files().collect()).keys() == {"a.csv", "header.csv"}
    assert "a.csv ends inside a quoted field" in caplog.text


def test_lines_after_unclosed_quote_are_quarantined_in_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_PART_BITS", 4)
    quoted_lines = ['"open', *(f"row,{n}" for n in range(100))]
    folder = write_files(
        tmp_path, {"a.csv": LF.join(["name,n", "fine,1", *quoted_lines])}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        csv_table = load_csv(spark, folder, DECLARED_FORMAT)
    chunks = [row.raw_text.split(LF) for row in csv_table.quarantine().collect()]
    assert max(map(len, chunks)) == 16 and sorted(sum(chunks, [])) == sorted(
        quoted_lines
    )
    assert csv_table.rows().collect() == [("fine", 1)]


def test_files_without_a_header_are_reported(spark, tmp_path):
    files = {
        "a b.csv": "name\nx",
        "empty é.csv": "",
        "blank.csv": " \r\n\r\n",
        "bom.csv": "\ufeff",
    }
    csv_table = load_csv(spark, write_files(tmp_path, files), BY_NAME_FORMAT)
    assert bag(csv_table.broken_files()) == bag(
        (name, NO_HEADER) for name in list(files)[1:]
    )
    assert csv_table.rows().collect() == [("x", None, [])]


def test_declared_columns_match_by_exact_name_and_extra_fields_are_preserved(
    spark, tmp_path
):
    files = {
        "a.csv": '\ufeff\r\nn,é,"name",Name,a.b\r\n+07, padded ,"x, y" - Demo,other,NA\r\n3D\r\n',
        "b.csv": "name,name\rfirst,second\rtoo,long,\r",
    }
    table_path = str(tmp_path / "table")
    load_csv(spark, write_files(tmp_path / "in", files), BY_NAME_FORMAT, table_path)
    csv_table = CsvTable(spark, table_path)
    assert [row[1:] for row in sorted(csv_table.indexed_rows().collect())] == [
        ("x, y - Demo", 7, [("Name", "other"), ("é", " padded ")]),
        (None, None, []),
        ("first", None, [("name", "second")]),
    ]
    assert csv_table.quarantine().collect() == [("b.csv", "too,long,", TOO_MANY_FIELDS)]
    assert {tuple(row.expected) for row in csv_table.header_mismatches().collect()} == {
        ("name", "n")
    }


def test_restored_uploads_preserve_line_endings(spark, uploaded_files):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        folder = Path(uploads.restore_uploads(spark, data_dir("sf0.01")))
    for name, text in uploaded_files.items():
        part_files = sorted(folder.glob(f"*/file_name={name}/part-*"))
        restored_text = b"".join(
            part_file.read_bytes() for part_file in part_files
        ).decode()
        assert restored_text.startswith(text) and restored_text[len(text) :] in (
            "",
            LF,
            CRLF,
            CR,
        )


def test_loaded_uploads_match_stdlib_csv_reader(spark, tmp_path, uploaded_files):
    columns = ["title", "chart_date", "artist", "region", "chart"]
    expected = []
    n_rejected = 0
    for file_name, text in uploaded_files.items():
        records = list(csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")))
        if text.count('"') % 2:
            n_rejected += bool(records.pop())
        header, *data_rows = [
            fields for fields in records if ",".join(fields).strip(" ")
        ] or [[]]
        n_rejected += sum(len(fields) > len(header) for fields in data_rows)
        for fields in (fields for fields in data_rows if len(fields) <= len(header)):
            row = {
                name: cell
                for name, cell in zip(header, fields)
                if cell not in MISSING_TOKENS
            }
            extras = tuple(
                sorted(item for item in row.items() if item[0] not in DATA_COLUMNS)
            )
            expected.append((file_name, *map(row.get, columns), extras))
    csv_table = load_uploads(spark, write_files(tmp_path, uploaded_files))
    rows = (
        csv_table.rows_with_file_name()
        .select("file_name", *columns, "extras")
        .collect()
    )
    assert bag((*row[:-1], tuple(map(tuple, row.extras))) for row in rows) == bag(
        expected
    )
    assert csv_table.quarantine().count() == n_rejected > 0


def test_profile_counts_values_using_type_inferred_across_files(spark, tmp_path):
    files = {
        "a.csv": "real,flag,code,whole\n12,true,0042,+7\n12.0,TRUE,42, 7\n",
        "b.csv": 'code,real,mixed\rA1,inf,true\rNA,-0.0,1\r"cut off,word,',
        "c.csv": "unused,real",
    }
    profile_df = load_csv(spark, write_files(tmp_path, files)).column_profile()
    assert sorted(profile_df.collect(), key=lambda row: row.ordinal) == [
        ("real", 0, "double", 3, 4, 0, 3),
        ("flag", 1, "boolean", 1, 2, 2, 1),
        ("code", 2, "string", 2, 3, 1, 3),
        ("whole", 3, "bigint", 1, 2, 2, 1),
        ("mixed", 4, "string", 1, 2, 2, 2),
        ("unused", 5, "double", 1, 0, 4, 0),
    ]


def test_loader_raises_and_job_logs_when_no_file_has_a_header(spark, tmp_path, caplog):
    with pytest.raises(NoHeaderError):
        load_csv(spark, write_files(tmp_path / "in", {"blank.csv": "\r\n"}))
    folder = write_tables(tmp_path, {"chart_uploads": [(1, "blank.csv", "\r\n")]})
    assert (
        uploads.upload_profile(spark, folder).isEmpty()
        and "no file has a header" in caplog.text
    )
