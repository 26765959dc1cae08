"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, SIGIR 2008).

Stopwords are frequent in running text but rare in menus and banners. A spot signature combines such
an anchor word with the chain of content words after it, so signatures capture a page's main content
rather than its boilerplate. Sets of very different lengths cannot match, so they are partitioned by
length, and a comparison exits early once the Jaccard threshold can no longer be met.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitparade.functions.columns import column
from hitparade.llm.corpus import ROW_COLUMN, unpack_row, pack_row
from hitparade.llm.kernels.hashing import GOLDEN_GAMMA, combine_hashes, hash_spans
from hitparade.llm.kernels.prefix_join import PrefixRule
from hitparade.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    run_offsets,
    sliding_minima,
)
from hitparade.llm.kernels.words import normalise_words, word_hashes, word_spans
from hitparade.llm.set_join import SetJoin, linked_components, linked_pairs
from hitparade.llm.tasks import map_chunks, make_text_udf, sanitize_text

# A word is common in a text if it repeats and its relative frequency is at least 1 / this value.
COMMON_WORD_INVERSE_FREQUENCY = 100

# Minimum fraction of texts in which a word must be common to be an anchor.
MIN_DOCUMENT_FRACTION = 0.01

_BYTES_PER_SIGNATURE = 20
_CHUNK_BYTES = 2**18


def learn_anchors(
    documents: DataFrame, min_fraction: float = MIN_DOCUMENT_FRACTION
) -> list[str]:
    """Return the words that are common in at least ``min_fraction`` of all texts, in any language.

    Menu words appear on every page but do not repeat within one, so they are excluded. A text has
    at most ``COMMON_WORD_INVERSE_FREQUENCY`` common words, so there are at most
    ``COMMON_WORD_INVERSE_FREQUENCY / min_fraction`` anchors. Duplicate and empty rows are counted
    too; an empty table has no anchors.
    """

    def count_common_words(chunk: pa.RecordBatch) -> pa.RecordBatch:
        texts = normalise_words(chunk["text"], keep_digits=True)
        starts, ends = word_spans(texts)
        hashes = hash_spans(texts.values, starts.values, ends)
        codes, _ = pd.factorize(combine_hashes(starts.rows().view(np.uint64), hashes))
        first_idx = run_offsets(np.maximum.accumulate(codes))[:-1]
        counts = np.bincount(codes)
        n_words = starts.lengths[starts.row_at(first_idx)]
        common = first_idx[
            (counts > 1) & (counts * COMMON_WORD_INVERSE_FREQUENCY >= n_words)
        ]
        words = Ragged.from_spans(
            texts.values, starts.values[common], ends[common]
        ).to_arrow()
        return pa.record_batch(
            words.view(pa.string()).value_counts().flatten(), ["word", "n"]
        )

    texts = documents.select(sanitize_text().alias("text"))
    freqs = (
        map_chunks(texts, count_common_words, "word string, n bigint")
        .groupBy("word")
        .sum("n")
    )
    anchors = freqs.where(F.col("sum(n)") >= min_fraction * documents.count())
    return sorted(row.word for row in anchors.collect())


@dataclass(frozen=True)
class SpotSigs:
    """Fingerprinting scheme using chains of ``chain_words`` content words, ``distance`` apart.

    A chain starts at the beginning of a text and after the lowest-ranked words of every window of
    ``max_gap`` words. The ``anchors`` all rank lowest and other words rank by hash, so those act as
    fallback anchors only in spans without a real one, such as a long list. Case and ASCII
    punctuation are ignored. Two texts match if the Jaccard similarity of their signatures is at
    least ``threshold``.

    A fingerprint is a text's distinct 64-bit signatures, sorted ascending and hex-encoded. It is
    empty for a text that is null, empty or has no words. Long texts are processed in full, using
    about twenty times their size in memory.
    """

    anchors: Sequence[str]
    chain_words: int = 2
    distance: int = 1
    max_gap: int = 32
    threshold: float = 0.75

    @cached_property
    def _anchor_hashes(self) -> pd.Index:
        anchors = normalise_words(pa.array(self.anchors, pa.string()), keep_digits=True)
        return pd.Index(word_hashes(anchors).values).unique()

    @cached_property
    def rule(self) -> PrefixRule:
        """The length and overlap bounds derived from the threshold."""
        return PrefixRule.of(self.threshold)

    def signatures(self, texts: pa.Array) -> Ragged:
        """Return the distinct signatures of each text in ascending order."""
        words = word_hashes(normalise_words(texts, keep_digits=True))
        is_anchor = self._anchor_hashes.get_indexer(words.values) >= 0
        is_spot = is_anchor | self._stand_ins(words, is_anchor)
        content = words.where(~is_anchor)
        spots = words.where(is_spot)

        # Represent each spot by its word hash and the number of content words before its chain.
        has_words = words.lengths > 0
        hashes = np.insert(spots.values, spots.starts[has_words], GOLDEN_GAMMA)
        chain_starts = np.cumsum(~is_anchor)[is_spot]
        chain_starts = np.insert(
            chain_starts, spots.starts[has_words], content.starts[has_words]
        )
        spots = Ragged(hashes, lengths_to_offsets(spots.lengths + has_words))

        ends = spots.each(content.ends)
        padded = np.append(content.values, np.uint64(0))
        for step in range(1, self.chain_words + 1):
            positions = chain_starts + step * self.distance - 1
            hashes = combine_hashes(
                hashes, padded[np.where(positions < ends, positions, -1)]
            )
        return spots.with_values(hashes).distinct()

    def _stand_ins(self, words: Ragged, is_anchor: np.ndarray) -> np.ndarray:
        """Flag fallback anchors: words with the lowest hash in an anchorless ``max_gap`` window."""
        positions = np.arange(len(words.values)) + words.rows() + self.max_gap
        ranks = np.zeros(len(words.values) + len(words) + 2 * self.max_gap, np.uint64)
        ranks[positions] = words.values * ~is_anchor
        highest_minima = ~sliding_minima(
            ~sliding_minima(ranks, self.max_gap), self.max_gap
        )
        return highest_minima[positions - self.max_gap + 1] == words.values

    def matching(self, left: Ragged, right: Ragged) -> np.ndarray:
        """Check whether each pair of signature sets matches, with length filters and early exit."""
        partitions = [
            self.rule.length_partitions(sets.lengths) for sets in (left, right)
        ]
        min_overlap = self.rule.needed_overlap(left.lengths, right.lengths)
        matches = np.abs(partitions[0] - partitions[1]) <= 1
        matches &= np.minimum(left.lengths, right.lengths) >= min_overlap
        for row in np.flatnonzero(matches):
            allowed_misses = left.lengths[row] - min_overlap[row]
            for segment in np.split(left[row], [2 * allowed_misses + 1]):
                allowed_misses -= len(segment) - _intersection_size(segment, right[row])
                if allowed_misses < 0:
                    matches[row] = False
                    break
        return matches


def fingerprint_texts(documents: DataFrame, scheme: SpotSigs) -> DataFrame:
    """Add or replace the ``fingerprint`` of each row's full text, without a shuffle.

    Returns one row per input row, including duplicates. Empty input gives an empty result.
    """
    udf = make_text_udf(
        lambda texts: _serialize_signatures(scheme.signatures(texts)), "string"
    )
    return documents.withColumn("fingerprint", udf(sanitize_text()))


def compare_texts(
    documents: DataFrame, other_cols: Sequence[str], scheme: SpotSigs
) -> DataFrame:
    """Compare each row's full ``text`` with the texts in its ``other_cols``, without a shuffle.

    Drops all of these text columns. Adds or replaces ``fingerprint`` and, for each other column,
    ``<name>_fingerprint``, the exact similarity ``near_<name>`` and the flag ``matches_<name>``.
    Two empty fingerprints have a similarity of 1. Returns one row per input row regardless of its
    other values, so empty input gives an empty result.
    """
    output_types = {"fingerprint": "string"}
    for name in other_cols:
        output_types[f"{name}_fingerprint"] = "string"
        output_types |= {f"near_{name}": "double", f"matches_{name}": "boolean"}

    def compare_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        encoded = pa.concat_arrays(chunk.columns[1:]).dictionary_encode()
        signatures = scheme.signatures(encoded.dictionary)
        base, *others = map(
            signatures.take, encoded.indices.to_numpy().reshape(-1, len(chunk))
        )
        results = [chunk[ROW_COLUMN], _serialize_signatures(base)]
        for other in others:
            results += [
                _serialize_signatures(other),
                _jaccard_similarities(base, other),
                scheme.matching(base, other),
            ]
        return pa.record_batch(results, [ROW_COLUMN, *output_types])

    texts = [
        sanitize_text(name).alias(f"text_{i}") for i, name in enumerate(other_cols)
    ]
    passthrough = pack_row(documents.drop("text", *other_cols))
    packed = documents.select(passthrough, sanitize_text().alias("text"), *texts)
    schema = StructType([packed.schema[ROW_COLUMN]])
    for name, data_type in output_types.items():
        schema.add(name, data_type)
    compared = map_chunks(packed, compare_chunk, schema, _CHUNK_BYTES)
    return unpack_row(compared, {name: column(name) for name in output_types})


def find_duplicate_groups(documents: DataFrame, scheme: SpotSigs) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``component_id``.

    ``component_id`` is the group's minimum id. Empty fingerprints match nothing here. Rows with a
    null ``doc_id`` are dropped, and rows with the same id are deduplicated, keeping the greatest
    text. An empty table has no groups.
    """
    groups = linked_components(
        documents.withColumn("text", sanitize_text()), _build_set_join(scheme)
    )
    return groups.withColumnRenamed("size", "n_signatures")


def find_duplicate_pairs(documents: DataFrame, scheme: SpotSigs) -> DataFrame:
    """Return the pairs behind ``find_duplicate_groups``, in ``set_join.linked_pairs`` format."""
    return linked_pairs(
        documents.withColumn("text", sanitize_text()), _build_set_join(scheme)
    )


def _build_set_join(scheme: SpotSigs) -> SetJoin:
    return SetJoin(scheme.signatures, _BYTES_PER_SIGNATURE, scheme.rule, by_length=True)


def _intersection_size(keys: np.ndarray, sorted_keys: np.ndarray) -> int:
    if not len(sorted_keys):
        return 0
    return np.count_nonzero(
        sorted_keys.take(sorted_keys.searchsorted(keys), mode="clip") == keys
    )


def _jaccard_similarities(left: Ragged, right: Ragged) -> np.ndarray:
    overlaps = np.array(
        [_intersection_size(left[row], right[row]) for row in range(len(left))]
    )
    unions = left.lengths + right.lengths - overlaps
    return np.divide(overlaps, unions, out=np.ones(len(left)), where=unions > 0)


def _serialize_signatures(signatures: Ragged) -> pa.Array:
    hex_digits = signatures.values.astype(">u8").tobytes().hex().encode()
    encoded = Ragged(np.frombuffer(hex_digits, np.uint8), 16 * signatures.offsets)
    return encoded.to_arrow().view(pa.string())
