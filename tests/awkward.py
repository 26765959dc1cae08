"""Small edge-case input tables with many nulls, ties, duplicates and hard-to-parse strings.

All values are synthetic, including the deliberately malformed CSV records.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hitparade import schema
from tests.support import day

TEXTS = [
    "Starboy",
    "starboy",
    "Starboy ",
    " STAR\tBOY",
    "star  boy",
    "Été",
    "e\u0301te\u0301",
    "",
    " ",
    "NA",
    "None",
    "#1",
    'Say "Hi", Again',
    '"',
    '""',
    '",',
    "back\\slash\\",
    "two\nlines",
    'a,b\n\n"c",d\n,e\n',
    "windows\r\nbreak",
    "ends in\r",
    "～",
    "🌙",
    "long " * 400,
]
ARTIST_CREDITS = [
    "Ann",
    "ann",
    "Ann, Bo",
    "Bo,Ann",
    "Bo, Cy, Bo",
    "Cy & Di",
    " Di ,, Ed",
    ",",
    "",
    "NA",
]
NUMERIC_STRINGS = [
    "12",
    " 12 ",
    "+7",
    "-0",
    "007",
    "12.0",
    "12.",
    "1.2e6",
    "1200E-2",
    ".5",
    "3D",
    "1,234",
]
BOOLEAN_STRINGS = ["True", "false", "TRUE", "yes", " true", "1"]
READINGS = [0.5, -1.25, 3.0, 0.0, 8.0] * 8 + [float("nan"), float("inf"), float("-inf")]
FILE_NAMES = [
    "b.csv",
    "B.csv",
    "a b+c%20.csv",
    "é=1:2.csv",
    "_hidden",
    "10",
    "9",
    "x/y.csv",
    "",
]

SCHEMAS = {
    "chart_entries": schema.CHART_ENTRIES_SCHEMA,
    "chart_updates": schema.CHART_UPDATES_SCHEMA,
    "chart_csv": schema.CSV_ARCHIVE_SCHEMA,
    "chart_uploads": schema.CSV_ARCHIVE_SCHEMA,
    "user_series": schema.USER_SERIES_SCHEMA,
    "series_points": schema.SERIES_POINTS_SCHEMA,
}


def format_csv_record(fields: list[str], quote_all: bool = False) -> str:
    """Format ``fields`` as a well-formed CSV record."""
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"\r\n')
            else field
        )
        for field in fields
    )


def write_tables(data_dir: Path, table_rows: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir``. Tables missing from ``table_rows`` are empty."""
    for name, table_schema in SCHEMAS.items():
        rows = [
            dict(zip(table_schema.names, row, strict=True))
            for row in table_rows.get(name, [])
        ]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table_schema))
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_upload_records(rng: random.Random) -> list[tuple[str, str]]:
    """Generate (file name, raw record) pairs with inconsistent schemas and line endings."""
    values = {
        "title": TEXTS + ["\ufeffmarked", "old\rmac"],
        "artist": ARTIST_CREDITS,
        "streams": NUMERIC_STRINGS,
        "is_explicit": BOOLEAN_STRINGS,
        "plays": ["12", " +12", "-0", "9223372036854775807"],
        "sent.by": TEXTS,
        "Score, raw": [
            "1.5",
            "1.50",
            "inf",
            "-Infinity",
            "+INF",
            "0.0",
            "-0.0",
            "1e999",
        ],
        "é `ok`": BOOLEAN_STRINGS[:3],
        "unused": ["", "NA"],
    }
    records = [
        ("blank.csv", " \r\n"),
        ("empty.csv", ""),
        ("only header.csv", "lonely,title"),
    ]
    for i, file_name in enumerate(FILE_NAMES):
        columns, line_ending = (
            rng.sample(list(values), 1 + i),
            ["\n", "\r\n", "\r"][i % 3],
        )
        rows = [*[""] * (i % 2), format_csv_record(columns, quote_all=i % 4 == 0)]
        for _ in range(50):
            fields = [rng.choice(values[name]) for name in columns] + [""]
            rows.append(
                format_csv_record(
                    fields[: rng.choice([len(columns)] * 8 + [0, 1, len(fields)])]
                )
            )
        if columns[0] == "title":
            rows.append('"a, b" - Demo')
        lines = [row + line_ending for row in rows] + ['"cut\n\r,off\r'] * (i % 4 == 1)
        lines[0] = "\ufeff" * (i > 4) + lines[0]
        records += [(file_name, line) for line in lines]
    return records


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def choose_or_null(values: list) -> object:
        return None if rng.random() < 0.04 else rng.choice(values)

    def make_entry() -> tuple:
        return (
            choose_or_null(TEXTS + ["Starboy"] * 12),
            choose_or_null([-1, 0, 1, 1, 2, 2, 3, 7]),
            choose_or_null(
                [day(n) for n in (*range(40, 64), -20_000, -25, -24, -18, 70, 120)]
            ),
            choose_or_null(ARTIST_CREDITS + ["Ann"] * 10),
            choose_or_null([None] * 300 + list(range(60))),
            choose_or_null(
                ["North"] * 6 + ["north", "North ", "South, Upper", "", "🌙", "～"]
            ),
            choose_or_null(["top", "top", "top", "viral", "Top"]),
            choose_or_null([True, False]),
            choose_or_null([-1, 0, 5, 5, 900, 2_000_000, 2_000_001, 3_000_000_000]),
        )

    def make_update(update_id: int, entry: tuple) -> tuple:
        sent_at = datetime(2024, 2, 25, 23, 30, tzinfo=UTC) + timedelta(
            hours=rng.choice([0, 1, 99])
        )
        return (update_id, sent_at, *entry)

    def make_csv_record(numbers: list[str], flags: list[str]) -> str:
        domains = [
            TEXTS,
            numbers,
            ["2024-01-05"],
            ARTIST_CREDITS,
            numbers,
            TEXTS,
            ["top"],
            flags,
            numbers,
        ]
        fields = [
            choose_or_null(values) or rng.choice(["", "n/a"]) for values in domains
        ] + ["", "extra"]
        n_fields = rng.choice([9] * 10 + [0, 1, 4, 10, 11])
        return format_csv_record(fields[:n_fields], quote_all=rng.random() < 0.2)

    entries = [make_entry() for _ in range(2500)]
    entries += rng.sample(entries, 200) + [(None,) * 9] * 2
    updates = [
        make_update(n, row)
        for n, row in enumerate([make_entry() for _ in range(400)] + entries[-100:])
    ]
    header = ",".join(schema.DATA_COLUMNS)
    records = [("only blank.csv", "  "), ("only header.csv", header)]
    for i, file_name in enumerate(FILE_NAMES):
        body = [
            make_csv_record(NUMERIC_STRINGS[: i + 4], BOOLEAN_STRINGS[: i + 1])
            for _ in range(60)
        ]
        records += [
            (file_name, text) for text in [""] * (i % 3) + [header, *body, *body[:3]]
        ]
    records.append((FILE_NAMES[-1], header))
    steps = [*range(-20, 1100), -(2**63), 2**62, 2**63 - 1]
    users = ["Alice", "Bob", "Charly"] * 5 + ["alice", "Bob "]
    table_rows = {
        "chart_entries": [(3 * n - 50, *row) for n, row in enumerate(entries)],
        "chart_updates": updates + rng.sample(updates, 80),
        "chart_csv": [(2 * n, *row) for n, row in enumerate(records)],
        "user_series": [
            (
                step,
                choose_or_null(READINGS),
                choose_or_null(READINGS),
                choose_or_null(READINGS),
            )
            for step in steps
        ],
        "series_points": [
            (
                choose_or_null(steps[-80:]),
                choose_or_null(users),
                choose_or_null(READINGS),
            )
            for _ in range(1200)
        ],
        "chart_uploads": [
            (5 * n, *row) for n, row in enumerate(generate_upload_records(rng))
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in table_rows.items()}
