"""Tests for the CSV loader. All file contents, including malformed records, are synthetic."""

import csv
import gzip
import io
import random

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from hitparade.operators import joins
from hitparade.plans import loading
from hitparade.schema import CSV_ARCHIVE_SCHEMA
from hitparade.sources.csv_checks import audit_records, infer_types
from hitparade.sources.csv_files import export_csv, restore_files
from hitparade.sources.csv_lines import scan_lines
from hitparade.sources.csv_loader import (
    TOO_MANY_FIELDS,
    CsvFormat,
    CsvTable,
    load_csv,
    read_records,
)
from hitparade.sources.csv_records import MalformedCsvError, assemble_records
from tests.awkward import format_csv_record
from tests.support import (
    NO_BROADCASTS,
    bag,
    data_dir,
    pandas_to_rows,
    run_sql,
    settings,
    get_shuffle_partitionings,
)

NAME_COUNT_SCHEMA = StructType().add("name", "string").add("n", "long")
DECLARED_FORMAT = CsvFormat(NAME_COUNT_SCHEMA)


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def collect_in_file_order(csv_table):
    rows = sorted(csv_table.indexed_rows().collect())
    assert [row.row_idx for row in rows] == list(range(len(rows)))
    return [row[1:] for row in rows]


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_bytes"), [(40, 2**20), (333, 0), (2**20, 2**20)]
)
def test_parses_multiline_records_across_split_boundaries(
    spark, tmp_path, monkeypatch, split_bytes, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(split_bytes)
    fragments = [
        "plain",
        "\n",
        "\n",
        '"',
        ",",
        "\nlooks like a row,1\n",
        "\nname,n\n",
        "wide " * 20,
    ]
    rows = [
        ("x" + "".join(rng.choices(fragments, k=rng.randrange(5))), n)
        for n in range(60)
    ]
    rows[30] = ("line\n" * 100, 30)

    def to_csv(file_rows):
        return "name,n\n" + "".join(
            format_csv_record([name, str(n)]) + "\n" for name, n in file_rows
        )

    files = {"a.csv": "\n" * 90 + to_csv(rows[:50]), "b.csv": to_csv(rows[50:])}
    input_dir = write_files(tmp_path, files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        csv_table = load_csv(spark, input_dir, DECLARED_FORMAT)
    assert collect_in_file_order(csv_table) == rows


def test_large_file_is_read_in_multiple_partitions(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"big.csv": "name,n\n" + ('"a\nb",1\n' + "c,2\n" * 99) * 100}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        records_df = assemble_records(scan_lines(spark, input_dir))
        partition_sizes = bag(records_df.selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 10_001
    assert max(partition_sizes.values()) < 1100


def test_raises_instead_of_losing_rows_when_splits_change_between_scans(
    spark, tmp_path
):
    input_dir = write_files(tmp_path, {"a.csv": "name,n\n" + "a,1\n" * 100})
    records_df = assemble_records(scan_lines(spark, input_dir))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        with pytest.raises(Exception, match="split differently"):
            records_df.collect()


def test_handles_blank_lines_and_missing_or_extra_fields(spark, tmp_path):
    text = 'name,n\n\n  \nshort\n""\nok,1\nok,1\nempty extra,2,\nlong,3,"a\nb"\nodd,3D\nname,n\n'
    input_dir = write_files(
        tmp_path, {"a.csv": text, "header only.csv": "name,n", "empty.csv": ""}
    )
    csv_table = load_csv(spark, input_dir, DECLARED_FORMAT)
    assert collect_in_file_order(csv_table) == [
        ("short", None),
        (None, None),
        ("ok", 1),
        ("ok", 1),
        ("odd", None),
        ("name", None),
    ]
    quarantined = [("a.csv", "empty extra,2,"), ("a.csv", 'long,3,"a\nb"')]
    assert bag(csv_table.quarantine()) == bag(
        (*record, TOO_MANY_FIELDS) for record in quarantined
    )
    assert bag(audit_records(read_records(spark, input_dir), NAME_COUNT_SCHEMA)) == bag(
        [("a.csv", 11, 2, 2, 6, 2, 2), ("header only.csv", 1, 0, 0, 0, 0, 0)]
    )


def test_strict_load_fails_on_extra_fields_and_preserves_existing_table(
    spark, tmp_path
):
    strict_format = CsvFormat(NAME_COUNT_SCHEMA, strict=True)
    table_path = str(tmp_path / "table")
    input_dir = write_files(tmp_path / "in", {"a.csv": "name,n\nok,1\nshort\n"})
    load_csv(spark, input_dir, strict_format, table_path)
    write_files(tmp_path / "in", {"b.csv": "name,n\nlong,1,\n"})
    with pytest.raises(MalformedCsvError, match="b.csv has an over-long record"):
        load_csv(spark, input_dir, strict_format, table_path)
    assert bag(CsvTable(spark, table_path).rows()) == bag([("ok", 1), ("short", None)])


def test_reports_header_mismatches_and_loads_by_position(spark, tmp_path, caplog):
    files = {"a.csv": '"name",n\na,1\n', "b.csv": "n,name\nb,2\n", "c.csv": "name\nc\n"}
    csv_table = load_csv(spark, write_files(tmp_path, files), DECLARED_FORMAT)
    mismatches = dict(
        csv_table.header_mismatches().select("file_name", "header").collect()
    )
    assert mismatches == {"b.csv": ["n", "name"], "c.csv": ["name"]}
    assert "b.csv has the header" in caplog.text and "2 such file(s)" in caplog.text
    assert collect_in_file_order(csv_table) == [("a", 1), ("b", 2), ("c", None)]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_schema_inference_uses_per_file_headers(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    files = {
        "1/a.csv": "name,n\n" + "first,1\n" * 20,
        "2/a.csv": '\n"n",name\r\n' + '2,"two\nlines"\r\n' * 20,
        "b.csv": "sent.by,n,n,\nme,3.5,7,x\nshort\n",
        "c.csv": "name\nonly\n",
    }
    expected = pd.concat(pd.read_csv(io.StringIO(text)) for text in files.values())
    files["c.csv"] = "NAME\nonly\ntoo,long\n"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 64}):
        csv_table = load_csv(spark, write_files(tmp_path, files))
    assert csv_table.rows().columns == list(expected.columns)
    assert collect_in_file_order(csv_table) == pandas_to_rows(expected)
    assert bag(csv_table.quarantine()) == bag([("c.csv", "too,long", TOO_MANY_FIELDS)])


def test_missing_tokens_are_configurable(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": 'name,n\n"NA",1\n-,-\n'})
    assert collect_in_file_order(load_csv(spark, input_dir, DECLARED_FORMAT)) == [
        (None, 1),
        ("-", None),
    ]
    custom_format = CsvFormat(NAME_COUNT_SCHEMA, missing_tokens=["-"])
    assert collect_in_file_order(load_csv(spark, input_dir, custom_format)) == [
        ("NA", 1),
        (None, None),
    ]


def test_handles_bom_crlf_gzip_and_duplicate_file_names(spark, tmp_path):
    files = {
        "1/a.csv": '\ufeffname,n\r\n\r\n"x\r\ny",1\r\nz,2\r\n',
        "2/a.csv": 'name,n\n"p\nq",3',
        "b.csv.gz": gzip.compress(b"name,n\npacked,4\n"),
    }
    csv_table = load_csv(spark, write_files(tmp_path, files), DECLARED_FORMAT)
    assert collect_in_file_order(csv_table) == [
        ("x\r\ny", 1),
        ("z", 2),
        ("p\nq", 3),
        ("packed", 4),
    ]
    assert csv_table.header_mismatches().isEmpty()


@pytest.mark.parametrize("split_bytes", [17, 64, 2**20])
def test_quote_in_unquoted_field_is_literal(spark, tmp_path, split_bytes):
    names = [
        '12" single',
        "plain",
        '"a,b"',
        '"two\nlines"',
        '"x\n\ny"',
        '"ends,\n"',
        '"\n,"',
    ]
    rng = random.Random(split_bytes)
    text = "name,n\n" + "".join(f"{rng.choice(names)},{n}\n" for n in range(150))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        csv_table = load_csv(
            spark, write_files(tmp_path, {"a.csv": text}), DECLARED_FORMAT
        )
    assert collect_in_file_order(csv_table) == pandas_to_rows(
        pd.read_csv(io.StringIO(text))
    )


def test_strict_load_fails_on_unterminated_quote(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": 'name,n\n"a\nb",1\n"cut off,2\nmore,3\n'}
    )
    with pytest.raises(MalformedCsvError, match="a.csv ends inside a quoted field"):
        load_csv(spark, input_dir, CsvFormat(NAME_COUNT_SCHEMA, strict=True))


@pytest.mark.parametrize("line_end", ["\r", "\r\n", "\n"])
def test_line_endings_and_text_after_closing_quote_match_pandas(
    spark, tmp_path, line_end
):
    names = [
        "plain",
        '"a\rb"',
        '"a\r\rb\nc\r\nd"',
        '"\r"',
        '"a,b"c',
        '"d" ',
        '"e,"f',
        '"g""\r"h',
    ]
    rng = random.Random(line_end)
    text = line_end.join(["name,n", *(f"{rng.choice(names)},{n}" for n in range(80))])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        csv_table = load_csv(
            spark, write_files(tmp_path, {"a.csv": text}), DECLARED_FORMAT
        )
    assert collect_in_file_order(csv_table) == pandas_to_rows(
        pd.read_csv(io.BytesIO(text.encode()))
    )


def test_heterogeneous_uploads_match_stdlib_csv_reader(spark, tmp_path):
    uploads = pd.read_parquet(f"{data_dir('sf0.01')}/chart_uploads.parquet")
    files = (
        uploads.sort_values("record_id")
        .groupby("file_name")["raw_text"]
        .agg("".join)
        .to_dict()
    )
    csv_table = CsvTable(spark, str(tmp_path / "table"), CsvFormat(missing_tokens=[""]))
    csv_table.load_more(scan_lines(spark, write_files(tmp_path / "in", files)))

    truncated_files = {name for name, text in files.items() if text.count('"') % 2}
    columns = ["title", "artist", "region"]
    expected = []
    for name in files.keys() - truncated_files:
        records = csv.reader(
            io.StringIO(files[name].removeprefix("\ufeff"), newline="")
        )
        records = [fields for fields in records if ",".join(fields).strip(" ")]
        rows = (
            dict(zip(records[0], row))
            for row in records[1:]
            if len(row) <= len(records[0])
        )
        expected += [
            (name, *(row.get(column) or None for column in columns)) for row in rows
        ]
    assert bag(csv_table.rows_with_file_name().select("file_name", *columns)) == bag(
        expected
    )
    blank_files = {
        name for name, text in files.items() if not text.strip("\ufeff \r\n")
    }
    assert {
        row.file_name for row in csv_table.broken_files().collect()
    } == truncated_files | blank_files


def test_infers_double_for_column_with_infinities(spark, tmp_path):
    csv_table = load_csv(
        spark, write_files(tmp_path, {"a.csv": "x\n1.5\ninf\n-Infinity\n"})
    )
    assert collect_in_file_order(csv_table) == [
        (1.5,),
        (float("inf"),),
        (float("-inf"),),
    ]


def test_indexing_handles_skipped_lines_without_shuffling_data_rows(spark, tmp_path):
    rng = random.Random(0)
    lines = [
        rng.choice([f"row,{n}"] * 5 + ["", "too,long,", "\n" * 130]) for n in range(900)
    ]
    lines += [f"row,{n}" for n in range(900, 1200)]
    input_dir = write_files(tmp_path, {"a.csv": "\n".join(["name,n", *lines])})
    with settings(spark, NO_BROADCASTS | {"spark.sql.files.maxPartitionBytes": 9000}):
        csv_table = load_csv(spark, input_dir, DECLARED_FORMAT)
        assert get_shuffle_partitionings(csv_table.indexed_rows()) == [
            "hashpartitioning(_slice"
        ]
    assert collect_in_file_order(csv_table) == [
        ("row", int(line[4:])) for line in lines if "row" in line
    ]


def test_splits_without_multiline_records_are_not_repartitioned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    files = {
        "plain.csv": "name,n\n" + "a,1\n" * 500,
        "tall.csv": "name,n\n" + '"a\nb\nc",2\n' * 99,
    }
    no_coalesce_conf = NO_BROADCASTS | {
        "spark.sql.adaptive.coalescePartitions.enabled": False
    }
    with settings(spark, no_coalesce_conf):
        records_df = assemble_records(scan_lines(spark, write_files(tmp_path, files)))
        partition_sizes = bag(
            records_df.selectExpr("file_name", "spark_partition_id()")
        )
    assert [n for (name, _), n in partition_sizes.items() if name == "plain.csv"] == [
        501
    ]
    assert partition_sizes.total() == 601


def test_restore_files_preserves_bom_at_start_of_record(spark, table, tmp_path):
    rows = [("\ufeffmarked", n) for n in range(40)]
    records = ["name,n", *(f"{name},{n}" for name, n in rows)]
    archive_df = table(
        CSV_ARCHIVE_SCHEMA, [(n, "a.csv", text) for n, text in enumerate(records)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        restore_files(archive_df, str(tmp_path / "files"))
    assert len(list(tmp_path.glob("files/*/part-*"))) > 1
    assert (
        collect_in_file_order(load_csv(spark, str(tmp_path / "files"), DECLARED_FORMAT))
        == rows
    )


def test_load_with_inferred_schema_matches_pandas(spark, tmp_path):
    text = (
        "a.b,n,gappy,real,flag,date,word,code,nothing,,n\n"
        '"Say ""Hi"", Again",1,5,2000001.0,True,2024-01-01,yes,3D,,x,7\n'
        "NA,3000000000,,1,false,2024-01-02,no,1f,NULL,y,8\n"
    )
    csv_table = load_csv(spark, write_files(tmp_path, {"a.csv": text}) + "/a.csv")
    expected = pd.read_csv(io.StringIO(text))
    assert csv_table.rows().columns == list(expected.columns)
    assert collect_in_file_order(csv_table) == pandas_to_rows(expected)
    expected_types = (
        "string bigint bigint double boolean string string string double string bigint"
    )
    assert [dtype for _, dtype in csv_table.rows().dtypes] == expected_types.split()


def test_single_decimal_value_widens_inferred_type_for_its_file(spark, tmp_path):
    files = {
        "clean.csv": "n\n" + "1\n" * 999,
        "spoilt.csv": "n\n" + "1\n" * 999 + "1.0\n",
    }
    inferred_types = infer_types(
        read_records(spark, write_files(tmp_path, files)), ["n"]
    )
    assert bag(inferred_types) == bag(
        [("clean.csv", 0, "n", "bigint", 999), ("spoilt.csv", 0, "n", "double", 1000)]
    )


def test_chart_csv_scan_with_inferred_schema_matches_pandas(spark):
    input_dir = data_dir("sf0.01")
    records = run_sql(
        input_dir, f"{loading.LOADED_SQL} FROM records WHERE status = 'loaded'"
    )
    scanned_df = loading.csv_scan(spark, input_dir)
    text = "\n".join([",".join(scanned_df.columns), *records["raw_text"].to_pylist()])
    assert bag(scanned_df) == bag(
        pandas_to_rows(pd.read_csv(io.StringIO(text), low_memory=False))
    )


def test_loaded_table_reads_parquet_instead_of_source_csv(spark, tmp_path):
    df = load_csv(
        spark, write_files(tmp_path, {"a.csv": "name,n\na,1\n"}), DECLARED_FORMAT
    ).rows()
    assert all(path.endswith(".parquet") for path in df.inputFiles())


@pytest.mark.parametrize(
    ("columns", "rows"),
    [
        ("a string", [("x",), (None,), ("  ",), ("\r",), ("#",)]),
        (
            '`a,"b` double, c boolean',
            [(0.1, True), (1e300, None), (float("-inf"), False)],
        ),
    ],
)
def test_export_csv_round_trips(spark, table, tmp_path, columns, rows):
    source_df = table(columns, rows)
    export_csv(source_df, str(tmp_path / "out"))
    csv_table = load_csv(spark, str(tmp_path / "out"), CsvFormat(source_df.schema))
    assert bag(csv_table.rows()) == bag(rows)
    assert csv_table.header_mismatches().isEmpty()
