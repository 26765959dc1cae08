"""Exact substring deduplication: remove all repeated passages using prefix-free parsing.

A window is a substring of ``min_bytes`` bytes within one document.

1. Parse all texts into phrases and count them across the corpus. A window containing a unique
   phrase cannot repeat, so only the remaining regions are candidates.
2. Split the candidate regions into segments whose windows share a minimizer (the anchor with the
   lowest hash). Identical windows have the same minimizer, so they go to the same shard. To limit
   skew, hot anchors are avoided when a window has an alternative, and identical segments are
   deduplicated. Shards that are still oversized are split again using wider anchors, up to the
   full window, which only identical windows share.
3. Sort each shard's windows by combining the suffix arrays of its dictionary and its parse
   (``kernels.prefix_free``), so that identical windows are adjacent.

Hashes only determine partitioning. Window equality is checked on the actual bytes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.functions.columns import column
from hitparade.llm.corpus import (
    ROW_COLUMN,
    deduplicate_by_key,
    unpack_row,
    broadcast_if_small,
    total_text_bytes,
    select_texts,
    pack_row,
)
from hitparade.llm.exchange import (
    VARINT,
    Packets,
    repartition_for_shards,
    detect_hot_keys,
    shard_count,
    store,
)
from hitparade.llm.kernels.hashing import (
    GOLDEN_GAMMA,
    bucketize,
    sliding_uint64,
    hash_spans,
    mix64,
)
from hitparade.llm.kernels.prefix_free import parse_phrases, sorted_windows
from hitparade.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
    sliding_minima,
    expand_spans,
)
from hitparade.llm.tasks import CHUNK_BYTES, make_arrow_udf, map_chunks
from hitparade.sources.scratch import materialize, release, releases_intermediates

MIN_BYTES = 400

_ANCHOR_BYTES = 32
_PHRASES_PER_WINDOW = 10
_MAX_SEGMENT_WINDOWS = 512
_PARSE_BYTES = 2**22

_PHRASES = Packets(
    phrase=np.uint64,
    repeats=np.bool_,
    doc=np.int64,
    start=VARINT,
    length=VARINT,
    after=VARINT,
)
_UNIQUE = Packets(doc=np.int64, start=VARINT, length=VARINT, after=VARINT)

_SPANS = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which affect performance but never the results.

    ``shard_bytes`` is the target size of a shard's distinct segments; shards over twice that size
    are split again. Anchors found in about ``hot_regions`` regions or more are avoided as hot keys.
    Each task sorts up to about ``task_shards`` shards, regardless of the shuffle partition count.
    """

    shard_bytes: int = 400_000
    hot_regions: int = 1024
    task_shards: int = 256


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    division: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Occurrences may be in the same text and may overlap. Repeats are detected on the original input,
    and all occurrences are removed. The following columns are added or replaced:

    ``removed_spans``  maximal removed UTF-8 byte ranges, as ``start`` and exclusive ``end``
    ``kept_bytes``     the remaining bytes
    ``kept_text``      the remaining text, without partial characters left at span boundaries

    Null text is treated as empty and stays null in ``kept_text``. Rows with a null ``doc_id`` are
    dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum text. Texts may have
    any length. Empty input gives an empty result.
    """
    return remove_spans(documents, find_repeats(documents, min_bytes, division))


@releases_intermediates
def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    division: PartitionConfig = PartitionConfig(),
    within: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id`` and the repeated ``spans`` for each document that contains repeats.

    Long repeats are covered by shorter ones, so the result for a smaller ``min_bytes`` can be
    passed as ``within`` to supply the candidate regions and avoid parsing the corpus again.
    """
    if min_bytes < _ANCHOR_BYTES:
        raise ValueError(
            f"repeats must be at least {_ANCHOR_BYTES} bytes long, not {min_bytes}"
        )
    texts = select_texts(deduplicate_by_key(documents.select("doc_id", "text")))
    regions = (
        _candidate_regions(texts, min_bytes)
        if within is None
        else _spans_to_regions(texts, within)
    )
    regions = store(regions.where(F.octet_length("text") >= min_bytes), "regions")
    fallback_widths = {
        min_bytes - min_bytes // 4,
        min_bytes - min_bytes // 32,
        min_bytes,
    }
    anchor_widths = [
        _ANCHOR_BYTES,
        *sorted(width for width in fallback_widths if width > _ANCHOR_BYTES),
    ]
    runs = _repeated_runs(regions, min_bytes, anchor_widths, division)
    spans = runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end")))
    )
    return materialize(
        spans.toDF("doc_id", "spans").withColumn("spans", _merge_spans()), "spans"
    )


def remove_spans(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the spans found by ``find_repeats``, and attach any extra columns from ``repeats``."""
    documents = deduplicate_by_key(documents)
    spans = F.col("spans")
    text = F.col(ROW_COLUMN)["text"].cast("string")
    stripped = F.col("cut")
    strip_udf = make_arrow_udf(_strip_spans, "struct<bytes: binary, text: string>")
    repeats = broadcast_if_small(repeats, F.octet_length(F.to_json(F.struct("*"))) * 2)
    joined = (
        documents.select(pack_row(documents))
        .join(repeats, F.col(ROW_COLUMN)["doc_id"] == F.col("doc_id"), "left")
        .withColumn(
            "cut", strip_udf(F.when(spans.isNotNull(), text.cast("binary")), spans)
        )
    )
    result_cols = {
        "removed_spans": F.coalesce(spans, F.array().cast(_SPANS)),
        "kept_bytes": F.coalesce(stripped["bytes"], text.cast("binary"), F.lit(b"")),
        "kept_text": F.coalesce(stripped["text"], text),
    }
    extra_cols = {
        name: column(name) for name in repeats.drop("doc_id", "spans").columns
    }
    return unpack_row(joined, result_cols | extra_cols)


def spanned_bytes(spans: Column) -> Column:
    """Return the total length of ``spans`` in bytes, or 0 for null."""
    zero = F.lit(0).cast("bigint")
    return F.zeroifnull(
        F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
    )


def _merge_spans() -> Column:
    """Merge adjacent or overlapping ``spans``. Both starts and ends must be in ascending order."""
    spans = F.col("spans")

    def has_gap_before(index: Column) -> Column:
        has_gap = F.get(spans, index)["start"] > F.get(spans, index - 1)["end"]
        return F.coalesce(has_gap, F.lit(True))

    first_spans = F.filter(spans, lambda _, index: has_gap_before(index))
    last_spans = F.filter(spans, lambda _, index: has_gap_before(index + 1))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _spans_to_regions(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Explode spans into one region per row, with its offset and bytes."""

    def to_region(span: Column) -> Column:
        position = span["start"] + 1
        n_bytes = span["end"] - span["start"]
        text = F.substring("bytes", position.cast("int"), n_bytes.cast("int"))
        return F.struct(span["start"].alias("offset"), text.alias("text"))

    binary_texts = texts.select("doc_id", F.col("text").cast("binary").alias("bytes"))
    return binary_texts.join(repeats, "doc_id").select(
        "doc_id", F.inline(F.transform("spans", to_region))
    )


def _repeated_runs(
    regions: DataFrame,
    length: int,
    anchor_widths: Sequence[int],
    division: PartitionConfig,
) -> DataFrame:
    """Return the ``start`` and ``end`` of each run of repeated windows, and release ``regions``.

    ``regions`` must be materialized. Its first column identifies the parent: a document, or a
    segment that is being split again.
    """
    parent_col = regions.columns[0]
    segments, n_shards = _build_segments(regions, length, anchor_widths[0], division)
    release(regions)
    sizes = segments.select("shard", "digest", "n_bytes").distinct().groupBy("shard")
    shard_flags = sizes.agg(
        (F.sum("n_bytes") > 2 * division.shard_bytes).alias("is_large")
    )
    large_shards = materialize(
        shard_flags.where("is_large").select("shard"), "large-shards"
    )

    def deduplicate_segments(df: DataFrame) -> DataFrame:
        merged = df.groupBy("shard", "digest", "text").agg(
            F.sum("copies").alias("copies")
        )
        return repartition_for_shards(merged, n_shards, division.task_shards, "shard")

    if len(anchor_widths) == 1 or large_shards.isEmpty():
        runs = _sort_shards(deduplicate_segments(segments), length)
    else:
        skewed_regions = deduplicate_segments(
            segments.join(large_shards, "shard", "left_semi")
        ).select(
            F.col("digest").alias("parent"), F.lit(0).alias("offset"), "text", "copies"
        )
        runs = _sort_shards(
            deduplicate_segments(segments.join(large_shards, "shard", "left_anti")),
            length,
        ).union(
            _repeated_runs(
                store(skewed_regions, "regions"), length, anchor_widths[1:], division
            )
        )
    bounds = ((F.col("offset") + F.col(name)).alias(name) for name in ("start", "end"))
    return segments.join(runs, "digest").select(parent_col, *bounds)


def _sort_shards(segments: DataFrame, length: int) -> DataFrame:
    """Find runs of repeated windows in deduplicated segments, keyed by segment ``digest``."""

    def sort_shard(shard):
        texts = Ragged.from_arrow(shard["text"])
        windows, equals_next = sorted_windows(
            texts, length, length // _PHRASES_PER_WINDOW
        )
        is_repeated = np.zeros(len(texts.values), bool)
        is_repeated[windows] = texts.each(shard["copies"].to_numpy() > 1)[windows]
        is_repeated[windows[1:][equals_next]] = is_repeated[
            windows[:-1][equals_next]
        ] = True
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        rows = texts.row_at(run_starts)
        start = run_starts - texts.starts[rows]
        end = run_ends - 1 + length - texts.starts[rows]
        return pa.table(
            {"digest": shard["digest"].take(rows), "start": start, "end": end}
        )

    shards = segments.groupBy("shard")
    return shards.applyInArrow(sort_shard, "digest binary, start bigint, end bigint")


def _candidate_regions(texts: DataFrame, length: int) -> DataFrame:
    """Return regions in which every window without a unique phrase is included exactly once."""
    spacing = length // _PHRASES_PER_WINDOW
    texts = texts.where(F.octet_length("text") >= length)
    n_shards = shard_count(texts.sparkSession, total_text_bytes(texts) // spacing)
    phrase_exchange = _PHRASES.between(n_shards)
    doc_exchange = _UNIQUE.between(n_shards)

    def extract_phrases(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data = Ragged.from_arrow(chunk["text"])
        phrases, ends = parse_phrases(data, spacing)
        hashes = hash_spans(data.values, phrases.values, ends)
        hashes, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        rows = phrases.rows()[first_indices]
        starts = phrases.values[first_indices]
        ends = ends[first_indices]
        bytes_before = starts - data.starts[rows]
        bytes_after = data.ends[rows] - ends

        # A phrase truncated at a text boundary may recur as part of a longer phrase.
        return phrase_exchange.pack(
            bucketize(hashes, n_shards),
            phrase=hashes,
            repeats=(counts > 1) | (bytes_before == 0) | (bytes_after == 0),
            doc=chunk["doc_id"].to_numpy()[rows],
            start=bytes_before,
            length=ends - starts,
            after=bytes_after,
        )

    def filter_unique_phrases(_: int, phrases: SimpleNamespace) -> pa.RecordBatch:
        _, first_indices, counts = np.unique(
            phrases.phrase, return_index=True, return_counts=True
        )
        unique_indices = first_indices[(counts == 1) & ~phrases.repeats[first_indices]]
        fields = {
            name: getattr(phrases, name)[unique_indices]
            for name in ("doc", "start", "length", "after")
        }
        return doc_exchange.pack(bucketize(mix64(fields["doc"]), n_shards), **fields)

    def find_gaps(_: int, phrases: SimpleNamespace) -> pa.RecordBatch:
        order = np.lexsort((phrases.start, phrases.doc))
        docs = Ragged(order, run_offsets(phrases.doc[order]))
        starts = phrases.start[order]
        ends = (phrases.start + phrases.length)[order]
        text_ends = (ends + phrases.after[order])[docs.starts]

        # Assign windows inside a very long phrase to the preceding gap only, not to both gaps.
        gap_starts = np.insert(np.maximum(starts + 1, ends - length), docs.starts, 0)
        gap_ends = np.insert(ends - 1, docs.ends, text_ends)
        gaps = Ragged(
            np.column_stack([gap_starts, gap_ends]).ravel(),
            2 * lengths_to_offsets(docs.lengths + 1),
        )
        valid_gaps = gaps.where(np.repeat(gap_ends - gap_starts >= length, 2))
        return pa.record_batch(
            {"doc_id": phrases.doc[order[docs.starts]], "gaps": valid_gaps.to_arrow()}
        )

    def extract_regions(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data = Ragged.from_arrow(chunk["text"])
        gaps = Ragged.from_arrow(chunk["gaps"], np.int64)
        full_text_rows = np.flatnonzero(gaps.lengths == 0)
        bounds = np.column_stack(
            [np.zeros_like(full_text_rows), data.lengths[full_text_rows]]
        ).ravel()
        gaps = gaps.replaced(
            full_text_rows, Ragged(bounds, 2 * np.arange(len(full_text_rows) + 1))
        )
        rows = gaps.rows()[::2]
        gap_starts = gaps.values[::2]
        gap_ends = gaps.values[1::2]
        regions = Ragged.from_spans(
            data.values, data.starts[rows] + gap_starts, data.starts[rows] + gap_ends
        )
        doc_ids = chunk["doc_id"].take(rows)
        return pa.record_batch(
            {"doc_id": doc_ids, "offset": gap_starts, "text": regions.to_arrow()}
        )

    phrases = map_chunks(texts, extract_phrases, phrase_exchange.schema, _PARSE_BYTES)
    unique_phrases = phrase_exchange.reduce(
        phrases, filter_unique_phrases, doc_exchange.schema
    )
    gaps = materialize(
        doc_exchange.reduce(unique_phrases, find_gaps, "doc_id bigint, gaps binary"),
        "gaps",
    )

    # A text with no unique phrases has no row in ``gaps``, so the full text becomes one region.
    candidates = texts.join(gaps, "doc_id", "left").where(
        ~F.col("gaps").eqNullSafe(F.lit(b""))
    )
    return map_chunks(
        candidates, extract_regions, "doc_id bigint, offset bigint, text binary"
    )


def _anchor_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width``-byte substring of ``data``."""
    hashes = mix64(sliding_uint64(data)[:-8])
    hashed_bytes = 8
    while hashed_bytes < width:
        step = min(hashed_bytes, width - hashed_bytes)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * GOLDEN_GAMMA + hashes[
            step:
        ]
        hashed_bytes += step
    return hashes


def _build_segments(
    regions: DataFrame, length: int, width: int, division: PartitionConfig
) -> tuple[DataFrame, int]:
    """Split regions into overlapping segments, with each window in exactly one segment.

    Returns the materialized segments, each with its ``shard``, and the number of shards. Segments
    inherit the ``copies`` count of their region.
    """
    (parent_col, parent_type), anchors_per_window = (
        regions.dtypes[0],
        length - width + 1,
    )

    def build_anchor_sets(texts: pa.Array) -> Ragged:
        data = Ragged.from_arrow(texts)
        anchors = _anchor_hashes(data.values, width)
        return Ragged.from_spans(anchors, data.starts, data.ends - width + 1).distinct()

    # The minimizer changes about twice every ``anchors_per_window`` positions.
    bytes_per_window = 2 * length / (anchors_per_window + 1)
    n_bytes = F.octet_length("text")
    estimated_bytes = regions.agg(
        F.sum(n_bytes + (n_bytes - length) * bytes_per_window)
    ).first()[0]
    n_shards = shard_count(
        regions.sparkSession, estimated_bytes or 0, division.shard_bytes
    )
    hot_keys = None
    if "copies" not in regions.columns:
        hot_keys = detect_hot_keys(regions, build_anchor_sets, division.hot_regions)
        regions = regions.withColumn("copies", F.lit(1).cast("bigint"))

    def split_into_segments(chunk: pa.RecordBatch) -> pa.RecordBatch:
        data = Ragged.from_arrow(chunk["text"])
        anchors = _anchor_hashes(data.values, width)
        if hot_keys is not None:
            positions, key_indices = hot_keys.find(anchors)
            anchors >>= 6
            anchors[positions] |= (
                np.log2(2 * hot_keys.n_texts[key_indices]).astype(np.uint64) << 58
            )
        windows = expand_spans(data.starts, data.lengths - length + 1)
        minimizers = sliding_minima(anchors, anchors_per_window)[windows]

        indices = np.arange(len(windows))
        run_starts = np.maximum.accumulate(
            indices * run_start_mask(minimizers, windows - indices)
        )
        first_indices = np.flatnonzero(
            (indices - run_starts) % _MAX_SEGMENT_WINDOWS == 0
        )
        starts = windows[first_indices]
        ends = windows[np.roll(first_indices, -1) - 1] + length
        rows = data.row_at(starts)
        return pa.record_batch(
            {
                parent_col: chunk[parent_col].take(rows),
                "offset": chunk["offset"].to_numpy()[rows] + starts - data.starts[rows],
                "copies": chunk["copies"].take(rows),
                "shard": bucketize(mix64(minimizers[first_indices]), n_shards),
                "text": Ragged.from_spans(data.values, starts, ends).to_arrow(),
            }
        )

    schema = f"{parent_col} {parent_type}, offset bigint, copies bigint, shard bigint, text binary"
    chunk_bytes = math.ceil(2 * CHUNK_BYTES / bytes_per_window)
    segments = map_chunks(regions, split_into_segments, schema, chunk_bytes)
    segments = segments.withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "n_bytes": n_bytes}
    )
    return store(segments, "segments"), n_shards


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's spans, returning raw bytes and valid text, or null if it has no spans."""
    starts, ends = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    offsets = lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    results = [None] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)):
        text, row_slice = texts[row].as_py(), slice(offsets[row], offsets[row + 1])
        parts = [
            text[start:end]
            for start, end in zip(
                [0, *ends[row_slice]], [*starts[row_slice], len(text)]
            )
        ]
        results[row] = b"".join(parts), "".join(
            part.decode(errors="ignore") for part in parts
        )
    return pa.array(results, pa.struct({"bytes": pa.binary(), "text": pa.string()}))
