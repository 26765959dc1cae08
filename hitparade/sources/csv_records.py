"""Assemble CSV records from lines, reading even a single large file in parallel.

Quoted fields may contain line breaks. Spark's ``multiLine`` mode handles this by reading each file
in one task. This module reads files as splittable lines instead. A multiline record starts and ends
with a line that has an odd number of quotes (a boundary line, or ``edge`` in column names), so the
preceding boundaries determine whether a line is inside such a record. A first scan finds the
boundaries. Only boundary lines and the inner lines between them are shuffled; every other line is
already a complete record and stays in the task that reads it.

A logical file is either a regular file or a ``file_name=<name>`` directory of ordered part files,
which is how Spark writes one file with multiple tasks.
"""

from contextlib import AbstractContextManager
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hitparade.functions.csv_fields import has_odd_quotes, is_blank, has_unclosed_quote
from hitparade.operators.joins import broadcast_if_small, fits_broadcast
from hitparade.session import default_settings
from hitparade.sources.csv_lines import SPLIT_KEYS
from hitparade.sources.scratch import checkpoint

# Sort keys that put records in file order across all files.
POSITION = ("file_name", "split_no", "line_id")

# Identifies a record's source file; file_no distinguishes same-named files in other directories.
FILE = ("file_name", "file_no")

# Values of the fault column: a truncated record, or a synthetic record reporting a file error.
CUT_OFF = "cut_off"
NOTICE = "broken"

ENDS_IN_QUOTES = "ends inside a quoted field"
NO_HEADER = "has no header"

_LINE = (*POSITION, "file_no", "header_line", "text")
_PART_OF_FILE = r"/file_name=([^/]*)/part-(\d+)[^/]*\z"
_EMPTY_FOLDER_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Estimated size of a broadcast row, excluding its text.
_ROW_BYTES = 64

# The range join between lines and inner-line ranges uses bins of 2**6 lines.
_BLOCK_BITS = 6

# An unclosed quote consumes the rest of its file, which is stored in chunks of 2**12 lines.
_PART_BITS = 12


class MalformedCsvError(ValueError):
    """Raised when malformed CSV files cannot be loaded."""


class TruncationPolicy(Enum):
    """What is left out when a file ends inside a quoted field."""

    RECORD = auto()
    FILE = auto()
    LOAD = auto()


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across scans in this context, even if executors come or go."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(spark, {"spark.sql.files.minPartitionNum": parallelism})


def assemble_records(
    lines: DataFrame, truncation_policy: TruncationPolicy = TruncationPolicy.RECORD
) -> DataFrame:
    """Assemble ``scan_lines`` output into records; call and consume within ``pin_file_splits``.

    Returns the ``POSITION`` and ``FILE`` columns, ``text`` without its line ending, ``is_header``,
    which flags each file's first non-blank record, and ``fault``, which is normally null.

    A record with an unclosed quote at end of file is flagged ``CUT_OFF`` and, if very long, split
    into chunks. Truncated and headerless files also get a ``NOTICE`` record.
    """
    files = lines.inputFiles()
    lines = lines.withColumns(
        {
            "line_id": F.monotonically_increasing_id(),
            "is_edge": has_odd_quotes(F.col("text")),
        }
    )
    split_markers = checkpoint(_build_split_markers(lines))
    all_splits = checkpoint(_resolve_split_states(_summarize_splits(split_markers)))
    is_complete = F.col("cut_record").isNull()
    should_read = (
        is_complete if truncation_policy is TruncationPolicy.FILE else F.lit(True)
    )
    n_inner_lines = F.when(should_read, F.col("n_inner_lines")).otherwise(0)
    max_ranges = F.least(n_inner_lines, F.col("n_edges") + 1)
    split_bytes, range_bytes, first_truncated_file, n_file_errors, n_files_seen = (
        all_splits.agg(
            F.zeroifnull(F.sum(2 * F.octet_length("path") + _ROW_BYTES)),
            F.sum(2 * max_ranges + F.shiftright(n_inner_lines, _BLOCK_BITS))
            * _ROW_BYTES,
            F.min(F.when(~is_complete, F.col("file_name"))),
            F.count("problem"),
            F.count_if(F.col("split_start") == 0),
        ).first()
    )
    if first_truncated_file is not None and truncation_policy is TruncationPolicy.LOAD:
        raise MalformedCsvError(f"{first_truncated_file} {ENDS_IN_QUOTES}")
    splits = broadcast_if_small(all_splits, split_bytes)

    # A multiline record is identified by the sequence number of its opening boundary.
    record_id = F.col("edges_before") + F.col("edge_no")
    markers = (
        split_markers.join(splits, SPLIT_KEYS)
        .where(should_read)
        .withColumn("record", record_id)
    )
    boundaries = markers.where(F.col("edge_no") > 0)
    fragments = _to_record_fragments(
        boundaries.withColumn(
            "record", record_id - _closes_record(F.col("starts_inside"))
        )
    )
    other_lines = _with_line_positions(lines.where(~F.col("is_edge")), splits).where(
        should_read
    )
    if range_bytes:
        inner_lines, other_lines = _separate_inner_lines(
            other_lines, markers, range_bytes
        )
        inner_lines = inner_lines.withColumn("text", F.concat("text", "line_feed"))
        fragments = fragments.unionByName(_to_record_fragments(inner_lines))
    line_id, fault = F.col("line_id"), F.col("fault")
    is_first_line = (F.col("split_start") == 0) & line_id.eqNullSafe(
        F.col("first_line")
    )
    records = (
        other_lines.where(~F.col("follows_return") | is_first_line)
        .select(*_LINE, F.lit(None).cast("string").alias("fault"))
        .unionByName(_concat_fragments(fragments))
        .select(
            *POSITION,
            "file_no",
            _strip_suffix("\r", F.col("text")).alias("text"),
            (line_id.eqNullSafe(F.col("header_line")) & fault.isNull()).alias(
                "is_header"
            ),
            fault,
        )
    )
    if not n_file_errors and n_files_seen == len(files):
        return records
    return records.unionByName(
        _build_file_error_records(all_splits, files), allowMissingColumns=True
    )


def _build_file_error_records(splits: DataFrame, paths: list[str]) -> DataFrame:
    """Build one error record per malformed file. Empty files appear only in ``paths``."""
    path = F.col("path")
    file = _source_file(F.col("path")).alias("file")
    listed_files = splits.sparkSession.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    empty_files = (
        listed_files.select(file, _file_name(path).alias("file_name"))
        .distinct()
        .join(splits.select(file), "file", "left_anti")
        .select("file_name", F.lit(NO_HEADER))
    )
    errors = (
        splits.select("file_name", F.col("problem").alias("text"))
        .dropna()
        .union(empty_files)
    )
    return errors.withColumns({"is_header": F.lit(False), "fault": F.lit(NOTICE)})


def _strip_suffix(character: str, text: Column) -> Column:
    return F.when(text.endswith(character), F.left(text, F.length(text) - 1)).otherwise(
        text
    )


def _build_split_markers(lines: DataFrame) -> DataFrame:
    """Build markers for each split's start (``edge_no`` 0) and boundary lines (numbered from 1).

    Each marker holds the range of non-boundary lines that follow it. Those lines are aggregated
    into the start marker before the shuffle. A boundary that cannot open a record is a ``reset``:
    it either closes one or has a stray quote, so the lines after it are outside any earlier record.
    """
    line_id = F.col("line_id")
    text = F.col("text")
    is_boundary = F.col("is_edge")
    nonblank_line_id = F.when(~is_blank(_strip_suffix("\r", text)), line_id)
    split_window = Window.partitionBy(*SPLIT_KEYS).orderBy(line_id.asc_nulls_first())
    full_split_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_end = F.max("last").over(full_split_window) + 1
    return (
        lines.groupBy(
            *SPLIT_KEYS,
            F.when(is_boundary, line_id),
            F.when(is_boundary, F.concat(text, "line_feed")),
        )
        .agg(F.min(line_id), F.max(line_id), F.min(nonblank_line_id))
        .toDF(*SPLIT_KEYS, "line_id", "text", "first", "last", "first_filled")
        .withColumns(
            {
                "edge_no": F.count(line_id).over(split_window),
                "from_line": F.coalesce(
                    line_id + 1, F.min("first").over(full_split_window)
                ),
                "until_line": F.coalesce(F.lead(line_id).over(split_window), split_end),
            }
        )
        .withColumn("reset", F.when(~has_unclosed_quote(text), F.col("edge_no")))
        .withColumn(
            "last_reset", F.max("reset").over(_preceding_rows_window(split_window))
        )
    )


def _preceding_rows_window(order: WindowSpec) -> WindowSpec:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def _closes_record(starts_inside: Column) -> Column:
    """Return 1 for a closing boundary, else 0. After a reset, boundaries alternate open/close."""
    return F.pmod(
        F.col("edge_no") - F.coalesce("last_reset", -starts_inside) - 1, F.lit(2)
    )


def _count_inner_lines(starts_inside: Column) -> Column:
    """Return the length of the line range after a marker if it is inside a record, else 0."""
    is_inside = F.col("reset").isNull() & (_closes_record(starts_inside) == 0)
    return F.when(is_inside, F.col("until_line") - F.col("from_line")).otherwise(0)


def _summarize_splits(markers: DataFrame) -> DataFrame:
    """Aggregate per split, counting inner lines for both start states (outside/inside a record)."""
    path = F.col("path")
    return markers.groupBy(*SPLIT_KEYS).agg(
        _file_name(path).alias("file_name"),
        _source_file(path).alias("file"),
        F.regexp_extract(path, _PART_OF_FILE, 2).try_cast("bigint").alias("part"),
        F.min("first").alias("first_line"),
        F.max("last").alias("last_line"),
        F.min("first_filled").alias("first_filled"),
        F.max("edge_no").alias("n_edges"),
        F.max("reset").alias("reset"),
        F.array(*(F.sum(_count_inner_lines(F.lit(state))) for state in (0, 1))).alias(
            "inner_by_start"
        ),
    )


def _resolve_split_states(splits: DataFrame) -> DataFrame:
    """Order each file's splits and determine which start inside a record or contain the header.

    ``cut_record`` identifies a file's truncated record; ``problem`` is set only on its first split.
    """
    # Files in different directories may share a name; these are ordered by path.
    name_window = Window.partitionBy("file_name").orderBy("file", "part", *SPLIT_KEYS)
    file_window = name_window.partitionBy("file_name", "file")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_offset = F.col("edges_before")
    n_lines = F.col("last_line") - F.col("first_line") + 1

    def is_inside_record(n_boundaries: Column, window: WindowSpec) -> Column:
        last_reset = F.max(boundary_offset + F.col("reset")).over(window)
        return (
            n_boundaries
            - F.coalesce(last_reset, F.min(boundary_offset).over(full_file_window))
        ) % 2

    last_boundary = F.max(boundary_offset + F.col("n_edges")).over(full_file_window)
    is_truncated = is_inside_record(last_boundary, full_file_window) == 1
    starts_inside = is_inside_record(
        boundary_offset, _preceding_rows_window(file_window)
    )
    all_preceding_blank = (
        F.count("first_filled").over(_preceding_rows_window(file_window)) == 0
    )
    is_blank_file = F.count("first_filled").over(full_file_window) == 0
    file_error = F.when(is_truncated, ENDS_IN_QUOTES).when(is_blank_file, NO_HEADER)
    n_preceding_boundaries = F.zeroifnull(
        F.sum("n_edges").over(_preceding_rows_window(name_window))
    )
    return splits.withColumn("edges_before", n_preceding_boundaries).select(
        *SPLIT_KEYS,
        "file_name",
        "first_line",
        "last_line",
        "edges_before",
        "n_edges",
        F.row_number().over(name_window).alias("split_no"),
        F.dense_rank().over(name_window.orderBy("file")).alias("file_no"),
        starts_inside.alias("starts_inside"),
        F.col("inner_by_start")[starts_inside].alias("n_inner_lines"),
        F.when(all_preceding_blank, F.col("first_filled")).alias("header_line"),
        F.when(is_truncated, last_boundary).alias("cut_record"),
        (
            F.sum(n_lines).over(full_file_window) - F.sum(n_lines).over(file_window)
        ).alias("lines_after"),
        F.when(F.row_number().over(file_window) == 1, file_error).alias("problem"),
    )


def _source_file(path: Column) -> Column:
    """Return the URI of the logical file that ``path`` belongs to.

    Normalizes an empty host, which file listings and scans format differently.
    """
    logical_path = F.regexp_replace(path, _PART_OF_FILE, "/file_name=$1")
    return F.regexp_replace(logical_path, r"\A([^/]*:)///", "$1/")


def _file_name(path: Column) -> Column:
    """Return the base name of the logical file that ``path`` belongs to."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    partition_value = F.regexp_extract(path, _PART_OF_FILE, 1)
    return (
        F.when(partition_value == "", percent_decode(F.substring_index(path, "/", -1)))
        .when(partition_value == _EMPTY_FOLDER_VALUE, "")
        .otherwise(percent_decode(percent_decode(partition_value)))
    )


def _with_line_positions(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each line's position, failing if it is outside its split's range from the first scan."""
    in_expected_range = F.col("line_id").between(
        F.col("first_line"), F.col("last_line")
    )
    mismatch_error = F.raise_error(
        "the CSV files were split differently in two scans of one load"
    )
    joined = lines.join(splits, SPLIT_KEYS, "left")
    return joined.withColumn(
        "file_name",
        F.when(in_expected_range, F.col("file_name")).otherwise(mismatch_error),
    )


def _separate_inner_lines(
    lines: DataFrame, markers: DataFrame, n_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the inner lines of multiline records with their ``record`` ID, and all other lines.

    If the inner-line ranges are too large to broadcast, only the splits that contain inner lines
    are shuffled for the join.
    """

    def to_bin(line_id: Column) -> Column:
        return F.shiftright(line_id, _BLOCK_BITS)

    line_id = F.col("line_id")
    first = F.col("from_line")
    last = F.col("until_line") - 1
    bins = F.explode(F.sequence(to_bin(first), to_bin(last))).alias("block")
    inner_markers = markers.where(_count_inner_lines(F.col("starts_inside")) > 0)
    ranges = inner_markers.select("record", "from_line", "until_line", bins)
    ranges = broadcast_if_small(ranges, n_bytes)
    in_range = (to_bin(line_id) == F.col("block")) & line_id.between(first, last)

    has_inner_lines = F.col("n_inner_lines") > 0
    inner_lines = lines.where(has_inner_lines).join(ranges, in_range)
    if fits_broadcast(n_bytes):
        return inner_lines, lines.join(ranges, in_range, "left_anti")
    passthrough = lines.where(~has_inner_lines.eqNullSafe(True))
    return inner_lines, passthrough.union(
        lines.where(has_inner_lines).join(ranges, in_range, "left_anti")
    )


def _to_record_fragments(lines: DataFrame) -> DataFrame:
    """Select positioned lines with their ``record`` ID and, if truncated, their chunk number."""
    lines_to_end = F.col("lines_after") + F.col("last_line") - F.col("line_id")
    is_truncated = F.col("record") == F.col("cut_record")
    chunk_no = F.when(is_truncated, F.shiftright(lines_to_end, _PART_BITS))
    return lines.select(*_LINE, "record", chunk_no.alias("cut_part"))


def _concat_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate the lines of each record, keeping the position of its first line."""
    position_cols = ("split_no", "line_id", "file_no", "header_line")
    return (
        fragments.groupBy("file_name", "record", "cut_part")
        .agg(
            F.sort_array(F.collect_list(F.struct(*position_cols, "text"))).alias(
                "lines"
            )
        )
        .select(
            "file_name",
            *(F.col("lines")[0][name].alias(name) for name in position_cols),
            _strip_suffix("\n", F.array_join("lines.text", "")).alias("text"),
            F.when(F.col("cut_part").isNotNull(), CUT_OFF).alias("fault"),
        )
    )
