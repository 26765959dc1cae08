"""Write CSV files by exporting typed tables or restoring files from an archive of raw records.

An archive is a table of ``file_name``, ``raw_text`` and a unique ``record_id`` that orders each
file's records. Its records either have no line endings, or all include their file's line ending.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.csv_fields import is_blank
from hitparade.operators.joins import lookup_join
from hitparade.sources.csv_lines import CR, CRLF, LF
from hitparade.sources.scratch import materialize, temporary_tables

# Spark's defaults escape quotes with a backslash and trim whitespace; the loader expects neither.
_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as CSV files with headers that round-trip through the loader.

    Nulls are written as empty fields. Empty strings and missing-value tokens are read back as null.
    """
    # With a single column, an empty or all-space field would be read as a blank line unless quoted.
    df.write.options(**_EXPORT_OPTIONS).csv(output_dir, quoteAll=len(df.columns) == 1)


def restore_files(
    archive: DataFrame, output_dir: str, subfolders: Sequence[str] = ()
) -> None:
    """Restore an archive to CSV files in a new directory, partitioned by ``subfolders`` columns.

    Each file becomes a ``file_name=<name>`` directory of ordered part files, so that large files
    are written in parallel. The loader reads such a directory as a single file.
    """
    _write_records(
        archive, output_dir, [*subfolders, "file_name"], LF, is_first=F.lit(False)
    )


def restore_with_line_endings(archive: DataFrame, output_dir: str) -> None:
    """Restore an archive whose records end in LF, CRLF or CR, using the ``restore_files`` layout.

    Each file's line ending is detected from its first record, and added to the last record if
    missing. Spark supports one line separator per write, so each gets its own subdirectory.
    """
    text = F.col("raw_text")
    record_ending = (
        F.when(text.endswith(CRLF), CRLF).when(text.endswith(CR), CR).otherwise(LF)
    )
    with temporary_tables(archive.sparkSession):
        files = archive.groupBy("file_name").agg(
            F.min("record_id").alias("first_id"),
            F.min_by(record_ending, "record_id").alias("line_end"),
        )
        files, is_first = materialize(files, "line-ends"), F.col("record_id") == F.col(
            "first_id"
        )
        for subdir, line_end in {"lf": LF, "crlf": CRLF, "cr": CR}.items():
            matching_files = files.where(F.col("line_end") == line_end)
            suffix_length = F.when(text.endswith(line_end), len(line_end)).otherwise(0)
            stripped = archive.withColumn(
                "raw_text", F.left(text, F.length(text) - suffix_length)
            )
            records = lookup_join(stripped, matching_files, "file_name", "inner")
            _write_records(
                records, f"{output_dir}/{subdir}", ["file_name"], line_end, is_first
            )


def _write_records(
    records: DataFrame,
    output_dir: str,
    partition_cols: list[str],
    line_end: str,
    is_first: Column,
) -> None:
    sort_cols = [*partition_cols, "record_id"]
    sorted_records = records.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )

    # Readers strip a byte order mark at the start of a part file; prepend a blank line to keep it.
    text = F.col("raw_text")
    needs_bom_guard = text.startswith("\ufeff") & ~is_first
    text = (
        F.when(needs_bom_guard, F.concat(F.lit(line_end), text))
        .otherwise(text)
        .alias("text")
    )
    sorted_records.select(*partition_cols, text).write.partitionBy(
        *partition_cols
    ).text(output_dir, lineSep=line_end)


def archive_to_records(archive: DataFrame) -> DataFrame:
    """Convert an archive to the record schema used by the load audit and type inference."""
    headers = (
        archive.where(~is_blank(F.col("raw_text")))
        .groupBy("file_name")
        .agg(F.min("record_id").alias("record_id"))
        .select("record_id", F.lit(True).alias("is_header"))
    )
    return archive.join(headers, "record_id", "left").select(
        "file_name",
        F.col("raw_text").alias("text"),
        F.col("is_header").isNotNull().alias("is_header"),
        F.lit(None).cast("string").alias("fault"),
    )
