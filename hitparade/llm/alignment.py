"""Align the tokens of two tokenizers for distillation and vocabulary transfer.

An A token and a B token are linked if their byte ranges in a text overlap. Shared token boundaries
split a text into groups, the smallest spans that both tokenizers can represent. Counting links over
a corpus gives the best-matching B token for each A token.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.corpus import ROW_COLUMN, unpack_row, select_texts, pack_row
from hitparade.llm.kernels.merge_path import CHUNK_STEPS, align
from hitparade.llm.kernels.ragged import Ragged, lengths_to_offsets, run_offsets
from hitparade.llm.lookups import (
    PART_BYTES,
    SUMS_COLUMN,
    LookupPartition,
    with_lookup_sums,
)
from hitparade.llm.tasks import BATCH_BYTES, map_chunks, sanitize_text
from hitparade.llm.tokenizer_pair import ID_BITS, TokenizerPair, Tokens
from hitparade.sources.scratch import materialize, releases_intermediates

DETAIL_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "id_pairs": "binary",
}

# An ``id_pairs`` record: a key with the A id in the high bits and the B id in the low bits, and
# the number of links between the two in the text.
ID_PAIR_DTYPE = np.dtype([("key", "<i8"), ("n_links", "<i4")])

_LINK_DTYPE = np.dtype([("a", "<i4"), ("b", "<i4")])

# Separator after an id in a serialized group: within a side, between sides, or between groups.
_WITHIN, _BETWEEN_SIDES, _BETWEEN_GROUPS = range(3)
_SEPARATORS = (",", "|", ";")


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    details: Sequence[str] = tuple(DETAIL_TYPES),
    piece_steps: int = CHUNK_STEPS,
) -> DataFrame:
    """Align each text and return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and details.

    ``a_ids``, ``b_ids``  the token ids
    ``links``             the zero-based positions of each overlapping pair of A and B tokens
    ``groups``            the ids of all groups, serialized as ``a1,a2|b1;a3|b2,b3``
    ``id_pairs``          the distinct linked ids, as ``ID_PAIR_DTYPE`` for the functions below

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Other
    columns are dropped and there is no shuffle. A text that is null, empty or not encoded
    losslessly by both tokenizers has no tokens. Very long texts are aligned in chunks, so only
    their words and details are held in memory in full. Empty input gives empty output.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_ids = max(map(len, tokenizers.spellings))
        id_strings = pa.array(
            [f"{n}{separator}" for n in range(n_ids) for separator in _SEPARATORS]
        )
        for batch, stretches in tokenizers.encode(batches):
            totals, detail_chunks = Counter(), {name: [] for name in details}
            for a, b in stretches:
                aligned = _AlignedChunk(a, b, totals, id_strings, piece_steps)
                totals.update(aligned.counts())
                for name in detail_chunks:
                    detail_chunks[name].append(getattr(aligned, name)())
            detail_columns = {
                name: _COLUMN_BUILDERS[name](detail_chunks.pop(name))
                for name in details
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **totals, **detail_columns}
            )

    base_fields = [
        f"{name} bigint" for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    ]
    schema = ", ".join(
        [*base_fields, *(f"{name} {DETAIL_TYPES[name]}" for name in details)]
    )
    return (
        select_texts(documents)
        .withColumn("text", sanitize_text())
        .mapInArrow(align_batches, schema)
    )


class _AlignedChunk:
    """Alignment of concatenated texts. Each ends on a shared token boundary, so no group spans two.

    ``prior_counts`` holds each text's cumulative ``counts`` from the preceding chunks.
    """

    def __init__(
        self,
        a: Tokens,
        b: Tokens,
        prior_counts: Mapping,
        id_strings: pa.Array,
        piece_steps: int,
    ) -> None:
        self._origins = (
            a.ids.starts - prior_counts["n_a"],
            b.ids.starts - prior_counts["n_b"],
        )
        alignment = align(np.cumsum(a.n_bytes), np.cumsum(b.n_bytes), piece_steps)
        self._a = a.ids
        self._b = b.ids
        self._numerals = id_strings
        link_offsets = np.searchsorted(alignment.links[0], a.ids.offsets)
        self._a_links, self._b_links = (
            Ragged(side, link_offsets) for side in alignment.links
        )
        self._a_groups = Ragged(a.ids.values, lengths_to_offsets(alignment.groups[0]))
        self._b_groups = Ragged(b.ids.values, lengths_to_offsets(alignment.groups[1]))

    def counts(self) -> dict[str, np.ndarray]:
        return {
            "n_a": self._a.lengths,
            "n_b": self._b.lengths,
            "n_groups": np.diff(
                np.searchsorted(self._a_groups.offsets, self._a.offsets)
            ),
            "n_links": self._a_links.lengths,
        }

    def a_ids(self) -> Ragged:
        return self._a

    def b_ids(self) -> Ragged:
        return self._b

    def links(self) -> Ragged:
        sides = zip((self._a_links, self._b_links), self._origins)
        positions = [links.values - links.each(origins) for links, origins in sides]
        return self._a_links.with_values(
            np.rec.fromarrays(positions, dtype=_LINK_DTYPE)
        )

    def groups(self) -> Ragged:
        a, b = self._a_groups, self._b_groups
        text_offsets = self._a.offsets + self._b.offsets
        ids = np.empty(text_offsets[-1], np.int32)
        ids[np.arange(len(a.values)) + a.each(b.starts)] = a.values
        ids[np.arange(len(b.values)) + b.each(a.ends)] = b.values
        separators = np.full(len(ids), _WITHIN, np.int8)
        separators[a.ends + b.starts - 1] = _BETWEEN_SIDES
        separators[a.ends + b.ends - 1] = _BETWEEN_GROUPS
        serialized = Ragged.from_arrow(
            self._numerals.take(ids * len(_SEPARATORS) + separators)
        )
        return Ragged(serialized.values, serialized.offsets[text_offsets])

    def id_pairs(self) -> Ragged:
        keys = self._a_links.rows() << ID_BITS | self._a.values[self._a_links.values]
        keys = np.sort(keys << ID_BITS | self._b.values[self._b_links.values])
        runs = run_offsets(keys)
        return _pair_records(keys[runs[:-1]], np.diff(runs), len(self._a))


def _pair_records(keys: np.ndarray, n_links: np.ndarray, n_texts: int) -> Ragged:
    """Build per-text ``ID_PAIR_DTYPE`` records from sorted keys whose high bits hold the row index."""
    records = np.empty(len(keys), ID_PAIR_DTYPE)
    records["key"], records["n_links"] = keys & (4**ID_BITS - 1), n_links
    return Ragged(records, np.searchsorted(keys, np.arange(n_texts + 1) * 4**ID_BITS))


def _ids_column(stretches: list[Ragged]) -> pa.Array:
    ids = Ragged.from_stretches(stretches)
    return pa.ListArray.from_arrays(ids.offsets, ids.values)


def _links_column(stretches: list[Ragged]) -> pa.Array:
    links = Ragged.from_stretches(stretches)
    structs = pa.StructArray.from_arrays(
        [links.values[side] for side in _LINK_DTYPE.names], _LINK_DTYPE.names
    )
    return pa.ListArray.from_arrays(links.offsets, structs)


def _groups_column(stretches: list[Ragged]) -> pa.Array:
    serialized = Ragged.from_stretches(stretches).to_arrow().view(pa.string())
    stretches.clear()
    return pc.ascii_rtrim(serialized, _SEPARATORS[_BETWEEN_GROUPS])


def _id_pairs_column(stretches: list[Ragged]) -> pa.Array:
    """Merge duplicate pairs across a text's chunks, so each text is counted once per pair."""
    records = Ragged.from_stretches(stretches)
    if len(stretches) > 1:
        keys = records.rows() * 4**ID_BITS + records.values["key"]
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        records = _pair_records(
            unique_keys, np.bincount(inverse, records.values["n_links"]), len(records)
        )
    return records.to_arrow()


_COLUMN_BUILDERS = {
    "a_ids": _ids_column,
    "b_ids": _ids_column,
    "links": _links_column,
    "groups": _groups_column,
    "id_pairs": _id_pairs_column,
}


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Count the aligned rows that link each ``a_id`` and ``b_id`` pair, as ``n_documents``.

    ``is_best`` flags the pairs with the highest count for their A id, including ties.
    """

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys = Ragged.from_arrow(chunk["text"], ID_PAIR_DTYPE).values["key"]
        return pa.record_batch([*np.unique(keys, return_counts=True)], ["key", "n"])

    packed = aligned.select(F.col("id_pairs").alias("text"))
    key = F.col("key")

    # Each window partition is bounded by the size of B's vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return (
        map_chunks(packed, count_chunk, "key bigint, n bigint", BATCH_BYTES)
        .groupBy(key)
        .agg(F.sum("n").alias("n_documents"))
        .select(F.shiftright(key, ID_BITS), key % 2**ID_BITS, "n_documents")
        .toDF("a_id", "b_id", "n_documents")
        .withColumn("is_best", F.col("n_documents") == max_count)
    )


@releases_intermediates
def with_link_support(
    aligned: DataFrame, counts: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Add or replace per-row link statistics, using the output of ``count_id_pairs``.

    ``n_best`` is the number of links whose pair is flagged ``is_best``, and ``count_sum`` sums the
    pair counts over all links. Pairs missing from ``counts``, e.g. because it was computed on
    another corpus, count as 0.
    """

    def sum_link_support(
        partition: LookupPartition, packed_pairs: pa.Array
    ) -> np.ndarray:
        pairs = Ragged.from_arrow(packed_pairs, ID_PAIR_DTYPE)
        weighted = partition[pairs.values["key"]] * pairs.values["n_links"][:, None]
        return np.column_stack([pairs.sums(terms) for terms in weighted.T])

    key = F.shiftleft(F.col("a_id").cast("bigint"), ID_BITS) + F.col("b_id")
    lookup = counts.select(
        key.alias("key"), F.col("is_best").cast("bigint"), "n_documents"
    )
    rows = aligned.select(pack_row(aligned))
    lookup = materialize(lookup, "id-pairs")
    summed = with_lookup_sums(
        rows,
        F.col(ROW_COLUMN)["id_pairs"],
        lookup,
        sum_link_support,
        "bigint",
        part_bytes,
    )
    return unpack_row(
        summed, {"n_best": F.col(SUMS_COLUMN)[0], "count_sum": F.col(SUMS_COLUMN)[1]}
    )
