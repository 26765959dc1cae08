"""Bloom filter for selecting a large table's few join candidates without shuffling the rest."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.functions.columns import columns, as_name_list
from hitparade.sources.scratch import materialize

_BLOCK = "_filter_block"
_WORDS = tuple(f"_filter_word{i}" for i in range(8))

# This many keys per 512-bit block give a false positive rate of about 1%.
_KEYS_PER_BLOCK = 48

# A block uses about 100 bytes when broadcast. Excess keys only raise the false positive rate.
_MAX_BLOCKS = 2**20


class KeyFilter:
    """A Bloom filter over the ``keys`` in ``keys_df``, materialized in scratch space.

    The broadcast costs about two bytes per key, regardless of key length. There are no false
    negatives but a few false positives, so follow it with an exact join or aggregate. Probed
    DataFrames must have key columns with the same names and types.
    """

    def __init__(self, keys_df: DataFrame, keys: str | Sequence[str]) -> None:
        key_hash = F.xxhash64(*columns(as_name_list(keys)))
        n_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        self._place = {
            _BLOCK: F.pmod(key_hash, n_blocks),
            "_filter_bits": F.xxhash64(key_hash),
        }
        self._bits = {
            word: F.expr(f"shiftleft(1L, int(shiftright(_filter_bits, {6 * i}) & 63))")
            for i, word in enumerate(_WORDS)
        }
        word_aggs = (F.bit_or(mask).alias(word) for word, mask in self._bits.items())
        blocks = keys_df.withColumns(self._place).groupBy(_BLOCK).agg(*word_aggs)
        self._blocks = materialize(blocks, "key-filter")

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a non-null boolean column indicating whether each row passes the filter."""
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0 for word, mask in self._bits.items()
        )
        return (
            df.withColumns(self._place)
            .join(F.broadcast(self._blocks), _BLOCK, "left")
            .select(
                *columns(df.columns),
                reduce(and_, bit_checks).eqNullSafe(True).alias(name),
            )
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        marked = self.mark(df, "_passes")
        is_candidate = F.col("_passes")
        return marked.where(is_candidate).drop("_passes"), marked.where(
            ~is_candidate
        ).drop("_passes")
