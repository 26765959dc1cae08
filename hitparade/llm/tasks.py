"""Helpers for running vectorized code over a DataFrame's texts in chunks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from typing import Concatenate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitparade.functions.columns import column
from hitparade.llm.kernels.ragged import lengths_to_offsets, run_offsets

BATCH_BYTES = 5 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Vectorized code uses dozens of times a chunk's size in memory, and is fastest if it fits in cache.
CHUNK_BYTES = 2**19

# Per-row overhead added to the text size, which also bounds the number of rows in a chunk.
_ROW_BYTES = 512


def in_small_batches[**P, R](
    job: Callable[Concatenate[SparkSession, P], R],
) -> Callable[Concatenate[SparkSession, P], R]:
    """Decorate a job to cap Arrow batches at ``BATCH_BYTES``, unless its session sets a limit.

    A task holds several off-heap copies of a batch, which total hundreds of megabytes at Spark's
    default size. The setting is read at execution time, so it cannot be restored on return.
    Sessions from ``build_session`` already have it, and the operators themselves never modify the
    session config.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: P.args, **kwargs: P.kwargs) -> R:
        if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
            spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into chunks with at most ``max_bytes`` of text before the last row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(sizes + _ROW_BYTES)
        chunk_ids = offsets[:-1] * math.ceil(offsets[-1] / max_bytes) // offsets[-1]
        bounds = run_offsets(chunk_ids)
        yield from map(batch.slice, bounds[:-1], np.diff(bounds))
        pa.default_memory_pool().release_unused()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df``, which must have a ``text`` column, to rows of ``schema``."""
    return df.mapInArrow(
        lambda batches: map(func, split_batches(batches, max_bytes)), schema
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries, and yield each with its group offsets.

    ``keys`` must name non-null integer columns. Each group must fit in memory.
    """
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        pending = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def sum_batch_arrays(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the per-batch arrays from ``func`` element-wise, within tasks and then across them.

    The sums are rounded to single precision, making them nearly independent of summation order.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "term": total[total != 0]}
        )

    partials = df.mapInArrow(sum_partition, "place bigint, term double")
    indices, sums = (
        partials.groupBy("place").agg(F.sum("term").cast("float")).toArrow().columns
    )
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = sums.to_numpy()
    return total


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``func``, which returns one value per text, in chunks."""

    def apply_chunked(texts: pa.Array) -> pa.Array:
        inputs = [pa.record_batch({"text": texts})]
        return pa.concat_arrays(
            [func(chunk["text"]) for chunk in split_batches(inputs, max_bytes)]
        )

    return make_arrow_udf(apply_chunked, data_type)


def make_arrow_udf(
    func: Callable[..., pa.Array], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so that it is evaluated only once per row.

    Spark would evaluate a deterministic UDF a second time for a filter on its result.
    """
    return F.arrow_udf(func, data_type).asNondeterministic()


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))
