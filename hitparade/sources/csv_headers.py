"""Resolve CSV columns by name across headers with reordered, missing or extra columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.functions.csv_fields import split_fields
from hitparade.operators.joins import broadcast_if_small
from hitparade.sources.csv_records import FILE, MalformedCsvError
from hitparade.sources.scratch import materialize

# Exceeding this limit indicates that data rows from headerless files were parsed as headers.
MAX_COLUMNS = 10_000


class NoHeaderError(MalformedCsvError):
    """Raised when columns must be inferred from headers but no file has one."""


@dataclass(frozen=True)
class HeaderColumn:
    """A column that appears in ``n_files`` headers, identified by a case-insensitive ``key``."""

    key: str
    name: str
    n_files: int


def resolve_header_layouts(records: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the records joined to their file's layout, and all column names in first-seen order.

    ``places`` holds each column's field index, if any, and ``width`` is the header's field count.
    Names are matched case-insensitively, as in Spark. A duplicate name within a header is treated
    as a separate column.
    """
    fields = materialize(_header_fields(records.where("is_header")), "csv-headers")
    columns = _collect_header_columns(fields)
    if not columns:
        raise NoHeaderError("no file has a header to take the columns from")
    position_by_key = F.map_from_entries(F.collect_list(F.struct("key", "place")))
    positions = F.transform(
        F.lit([column.key for column in columns]), lambda key: F.col("place_of")[key]
    )
    layouts = (
        fields.groupBy(*FILE)
        .agg(position_by_key.alias("place_of"), F.count("*").alias("width"))
        .select(*FILE, "width", positions.alias("places"))
    )
    return _with_layouts(records, layouts), [column.name for column in columns]


def resolve_declared_layouts(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Join records to their file's layout, matching the declared column names exactly.

    The layout has ``width``, ``places`` and ``others``, which lists the ``name`` and ``place`` of
    each unmatched field, sorted by name. For duplicate names, the first field maps to the column
    and the rest go to ``others``.
    """
    header = F.col("header")
    positions = F.array(
        *(F.array_position(header, name).cast("int") - 1 for name in names)
    )
    fields = F.transform(
        header, lambda name, i: F.struct(name.alias("name"), i.alias("place"))
    )
    extra_fields = F.filter(
        fields, lambda field: ~F.array_contains("places", field["place"])
    )
    layouts = (
        records.where("is_header")
        .select(*FILE, split_fields(F.col("text")).alias("header"))
        .withColumns({"width": F.size(header), "places": positions})
        .select(*FILE, "width", "places", F.sort_array(extra_fields).alias("others"))
    )
    return _with_layouts(records, layouts)


def header_columns(headers: DataFrame) -> list[HeaderColumn]:
    """Return the columns ``resolve_header_layouts`` finds in headers (``FILE`` and ``text``)."""
    return _collect_header_columns(_header_fields(headers))


def _with_layouts(records: DataFrame, layouts: DataFrame) -> DataFrame:
    layouts = materialize(layouts, "csv-layouts")
    n_bytes = layouts.agg(F.sum(2 * F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    return records.join(broadcast_if_small(layouts, n_bytes or 0), list(FILE), "left")


def _collect_header_columns(fields: DataFrame) -> list[HeaderColumn]:
    first_seen = F.min(F.struct(*FILE, "place", "name")).alias("first")
    columns = fields.groupBy("key").agg(first_seen, F.count("*").alias("n_files"))
    rows = columns.orderBy("first").take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise MalformedCsvError(
            f"the headers name more than {MAX_COLUMNS} different columns"
        )
    names = _deduplicate_names([row["first"].name for row in rows])
    return [HeaderColumn(row.key, name, row.n_files) for row, name in zip(rows, names)]


def _header_fields(headers: DataFrame) -> DataFrame:
    """Explode headers into one row per field, with its ``place``, ``name`` and column ``key``."""
    name, position = F.col("name"), F.col("place")
    fields = F.posexplode(split_fields(F.col("text"))).alias("place", "name")
    occurrence = F.row_number().over(
        Window.partitionBy(*FILE, F.lower(name)).orderBy(position)
    )
    return (
        headers.select(*FILE, fields)
        .withColumn(
            "name",
            F.when(name == "", F.concat(F.lit("Unnamed: "), position)).otherwise(name),
        )
        .withColumn("key", F.concat_ws(":", occurrence, F.lower(name)))
    )


def _deduplicate_names(base_names: Sequence[str]) -> list[str]:
    """Make names unique with a numeric suffix, e.g. a second ``a`` becomes ``a.1``."""
    names: dict[str, str] = {}
    for base_name in base_names:
        name, suffix = base_name, 0
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        names[name.lower()] = name
    return list(names.values())
