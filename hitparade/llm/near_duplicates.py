"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Each document is represented by the set of ``shingle_words``-word shingles in its full text, with
ASCII letters lowercased. A shorter text has a single shingle containing all its words. Null, empty
and blank texts have an empty set and never match. Two documents match if the exact similarity of
their sets is at least ``threshold``.

Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the
maximum text. Other columns do not affect matching. Empty input gives an empty result.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.corpus import deduplicate_by_key
from hitparade.llm.kernels.hashing import shingles
from hitparade.llm.kernels.prefix_join import PrefixRule
from hitparade.llm.kernels.ragged import Ragged
from hitparade.llm.kernels.words import lower_ascii, word_hashes
from hitparade.llm.set_join import SetJoin, linked_components, linked_pairs
from hitparade.sources.scratch import materialize, releases_intermediates

SHINGLE_WORDS = 5
THRESHOLD = 0.75
MAX_PREFIX_MATCHES = 8

_BYTES_PER_WORD = 6


def shingle_join(
    shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SetJoin:
    """Build a set similarity join over shingles, with an adaptive prefix length per document."""

    def build_shingle_sets(texts: pa.Array) -> Ragged:
        words = word_hashes(lower_ascii(Ragged.from_arrow(texts)))
        return shingles(words, shingle_words).distinct()

    return SetJoin(
        build_shingle_sets,
        _BYTES_PER_WORD,
        PrefixRule.of(threshold, MAX_PREFIX_MATCHES),
    )


def near_duplicate_groups(
    documents: DataFrame, join: SetJoin | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's lowest id)."""
    groups = linked_components(documents, join or shingle_join())
    return groups.withColumnRenamed("size", "n_shingles")


def near_duplicate_pairs(
    documents: DataFrame, join: SetJoin | None = None
) -> DataFrame:
    """Return all matches between distinct sets, and pair each duplicate set with its first document.

    The columns are ``a``, ``b`` and ``similarity``, with ``a`` < ``b``. The pair count is quadratic
    in group size, so prefer ``near_duplicate_groups`` when large groups are expected.
    """
    return linked_pairs(documents, join or shingle_join())


@releases_intermediates
def drop_near_duplicates(
    documents: DataFrame, join: SetJoin | None = None
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns."""
    documents = deduplicate_by_key(documents)
    duplicates = near_duplicate_groups(documents, join).where(
        F.col("doc_id") != F.col("component_id")
    )
    duplicates = materialize(duplicates.select("doc_id"), "duplicates")
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )
