"""Exact membership tests using a Bloom filter cascade, built with DataFrame functions only.

If the universe of lookup keys is known, a Bloom filter's false positives can be enumerated. A second
filter stores those, a third stores the second's false positives among the members, and so on until
a level has none (Larisch et al., "CRLite: A scalable system for pushing all TLS revocations to all
browsers", IEEE S&P 2017). The first level that rejects a key determines its membership.

The cascade is a column expression, so lookups need no join. It uses under 100 bits per member,
regardless of key length, with up to a trillion times as many non-members as members.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.operators.ranges import array_literal
from hitparade.sources.scratch import materialize, temporary_tables

# Each hash function halves a level's false positive rate.
LEVEL_HASHES = 6

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, with ``n_hashes`` bits set per key."""

    seed: int
    n_hashes: int
    words: list[int]

    @staticmethod
    def of(keys: DataFrame, n_keys: int, n_hashes: int, seed: int) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized so that about half of its bits are set."""
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / _WORD_BITS)
        empty = BloomFilter(seed, n_hashes, [0] * n_words)
        bit = F.col("bit")
        bits = F.transform(
            empty._hash_numbers(), lambda hash_id: empty._bit(F.col("key"), hash_id)
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit_offset(bit))
        words_df = (
            keys.select(F.explode(bits).alias("bit"))
            .groupBy(_word_index(bit))
            .agg(F.bit_or(mask))
        )
        words = dict(words_df.collect())
        return BloomFilter(
            seed, n_hashes, [words.get(index, 0) for index in range(n_words)]
        )

    def may_hold(self, key: Column) -> Column:
        """Return true for inserted keys and false positives. Short-circuits on an unset bit."""

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(
                    F.get(array_literal(self.words), _word_index(bit)), _bit_offset(bit)
                )
                == 1
            )

        return F.forall(
            self._hash_numbers(), lambda hash_id: is_set(self._bit(key, hash_id))
        )

    def _hash_numbers(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.n_hashes))

    def _bit(self, key: Column, hash_id: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), hash_id, key),
            F.lit(len(self.words) * _WORD_BITS),
        )


def _word_index(bit: Column) -> Column:
    return F.call_function("div", bit, F.lit(_WORD_BITS)).cast("int")


def _bit_offset(bit: Column) -> Column:
    return (bit % _WORD_BITS).cast("int")


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternately store members and non-member false positives."""

    levels: tuple[BloomFilter, ...]

    @staticmethod
    def of(
        members: DataFrame, universe: DataFrame, n_hashes: int = LEVEL_HASHES
    ) -> "BloomCascade":
        """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

        Both tables need a ``key`` column of the same type; nulls and duplicates are ignored. The
        universe is scanned twice, and only its keys that pass the first level are shuffled.
        """
        key = F.col("key")
        with temporary_tables(members.sparkSession):
            level_keys = materialize(members.select(key).dropna().distinct(), "listed")
            if not (n_members := level_keys.count()):
                return BloomCascade(())

            # Size the first level so that it yields no more false positives than it has members.
            first_level_hashes = max(
                (universe.count() // n_members).bit_length(), n_hashes
            )
            levels = [BloomFilter.of(level_keys, n_members, first_level_hashes, seed=0)]
            matches = universe.select(key).dropna().where(levels[0].may_hold(key))
            false_positives = materialize(
                _subtract_keys(matches, level_keys), "mistaken"
            )
            while n_false_positives := false_positives.count():
                levels.append(
                    BloomFilter.of(
                        false_positives, n_false_positives, n_hashes, seed=len(levels)
                    )
                )
                matches = level_keys.where(levels[-1].may_hold(key))
                level_keys, false_positives = false_positives, materialize(
                    matches, "mistaken"
                )
        return BloomCascade(tuple(levels))

    @property
    def n_bits(self) -> int:
        """Total size of all levels, in bits."""
        return sum(len(level.words) for level in self.levels) * _WORD_BITS

    def contains(self, key: Column) -> Column:
        """Test membership. The result is exact for members, keys in the universe, and null."""
        is_member = F.when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.may_hold(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _subtract_keys(keys: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``excluded``. Hot keys are aggregated before the shuffle."""
    flagged = keys.withColumn("is_wanted", F.lit(True)).union(
        excluded.select("key", F.lit(False))
    )
    flags_by_key = flagged.groupBy("key").agg(
        F.bool_and("is_wanted").alias("is_wanted")
    )
    return flags_by_key.where("is_wanted").select("key")
