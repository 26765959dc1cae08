"""Read text files as lines in parallel, supporting LF, CRLF and CR line endings.

Spark can split a file on any line ending, but does not report which one it found, and line breaks
within quoted fields must be preserved. Each file is therefore read with one separator (LF or CR),
detected from its first bytes, and the resulting chunks are split on the other. The choice only
affects read parallelism; the lines are the same either way.
"""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hitparade.sources.filesystem import read_first_bytes

LF, CRLF, CR = "\n", "\r\n", "\r"

# Columns that identify a file split, the part of a file read by one task.
SPLIT_KEYS = ["path", "split_start"]

# Files up to this size are not sampled, since a single task can read them whole.
SAMPLE_BYTES = 2**16

_SAMPLING_THREADS = 32
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def scan_lines(
    spark: SparkSession, paths: str | Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read lines from files, or recursively from directories, along with their ``SPLIT_KEYS``.

    ``text`` includes any trailing CR, and ``line_feed`` holds the following LF, if any. When a file
    is split within a CRLF, the LF is returned as a separate empty line flagged ``follows_return``.

    If all files have the same line ending, pass ``line_end`` to skip sampling each file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if line_end is not None:
        return _read_lines(spark, paths, CR if line_end == CR else LF)
    cr_files = _find_cr_delimited_files(spark, paths)
    if not cr_files:
        return _read_lines(spark, paths, LF)

    # Spark pushes the path filter down to the file listing, so each file is read by only one scan.
    is_cr_file = _file_path().isin(cr_files)
    return _read_lines(spark, paths, LF, ~is_cr_file).union(
        _read_lines(spark, paths, CR, is_cr_file)
    )


def stream_file_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``path`` of each file that arrives under ``input_dir``, without opening it."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _list_files(reader, input_dir).select("path")


def scan_file_batch(files: DataFrame, line_end: str | None = None) -> DataFrame:
    """Read the lines of the files in one micro-batch from ``stream_file_paths``."""
    escaped_paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", row.path) for row in files.collect()
    ]
    return scan_lines(files.sparkSession, escaped_paths, line_end)


def _file_path() -> Column:
    return F.col("_metadata.file_path")


def _list_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    return reader.load(
        paths, format="binaryFile", schema=_BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )


def _find_cr_delimited_files(spark: SparkSession, paths: list[str]) -> list[str]:
    def is_cr_delimited(uri: str) -> bool:
        sample = read_first_bytes(spark, uri, SAMPLE_BYTES)
        return sample.count(CR.encode()) > 2 * sample.count(LF.encode())

    large_files = (
        _list_files(spark.read, paths)
        .where(F.col("length") > SAMPLE_BYTES)
        .select(_file_path())
    )
    uris = [row[0] for row in large_files.collect()]
    with ThreadPoolExecutor(_SAMPLING_THREADS) as pool:
        return [
            uri
            for uri, uses_cr in zip(uris, pool.map(is_cr_delimited, uris))
            if uses_cr
        ]


def _read_lines(
    spark: SparkSession,
    paths: list[str],
    separator: str,
    file_filter: Column | None = None,
) -> DataFrame:
    reader = spark.read.schema("value string")
    chunks = reader.text(paths, lineSep=separator, recursiveFileLookup=True)
    if file_filter is not None:
        chunks = chunks.where(file_filter)
    chunk = F.col("value")
    is_last = F.col("nth") == F.col("last")
    if separator == LF:
        has_embedded_cr = chunk.contains(CR) & (F.instr(chunk, CR) < F.length(chunk))
        lines = F.when(has_embedded_cr, F.split(chunk, r"(?<=\r)(?!\z)")).otherwise(
            F.array(chunk)
        )
        has_line_feed, follows_cr = is_last, F.lit(False)
    else:
        lines = F.split(F.concat(chunk, F.lit(CR)), LF)
        has_line_feed = ~is_last
        follows_cr = (F.col("nth") == 0) & (F.col("text") == "")
    return (
        chunks.select(_file_path(), "_metadata.file_block_start", lines)
        .toDF(*SPLIT_KEYS, "lines")
        .withColumn("last", F.size("lines") - 1)
        .select(*SPLIT_KEYS, "last", F.posexplode_outer("lines").alias("nth", "text"))
        .select(
            *SPLIT_KEYS,
            "text",
            F.when(has_line_feed, LF).otherwise("").alias("line_feed"),
            follows_cr.alias("follows_return"),
        )
    )
