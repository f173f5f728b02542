"""Exact set membership within a known universe of keys, as a column expression.

The first Bloom filter encodes the member keys. The second encodes the first filter's false
positives, the third encodes the members that are false positives of the second, and so on until no
false positives remain (Larisch et al., "CRLite", 2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.llm.columns import let
from tabforest.sources.scratch import materialize

MAX_LEVEL_BITS = 2**28
_ERROR_RATE = 1 / 8


def _bit_index(key: Column, seed: int, hash_idx: Column, n_bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), hash_idx, key), F.lit(n_bits)).cast("int")


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words, with ``n_hashes`` bits set per key."""

    words: tuple[int, ...]
    n_hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter from the ``count`` values in ``key``, capped at ``MAX_LEVEL_BITS``."""
        if 2 * count > MAX_LEVEL_BITS:
            raise ValueError(f"{count} keys are too many for one Bloom filter")
        optimal_bits = -count * math.log(error_rate) / math.log(2) ** 2
        n_words = math.ceil(min(optimal_bits, MAX_LEVEL_BITS) / 64)
        n_hashes = max(
            1, round(min(-math.log2(error_rate), 64 * n_words / count * math.log(2)))
        )

        exploded_df = keys.withColumn(
            "hash_no", F.explode(F.sequence(F.lit(1), F.lit(n_hashes)))
        )
        bit_idx = _bit_index(F.col("key"), seed, F.col("hash_no"), 64 * n_words)
        bits_by_word = exploded_df.select(bit_idx.alias("bit")).groupBy(
            F.expr("bit DIV 64")
        )
        words = dict(
            bits_by_word.agg(F.expr("bit_or(shiftleft(1L, bit % 64))")).collect()
        )
        return cls(tuple(words.get(i, 0) for i in range(n_words)), n_hashes, seed)

    def may_contain(self, key: Column) -> Column:
        """Test membership, with possible false positives but no false negatives."""
        # Send a single string to the JVM, where Catalyst constant-folds it into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(hash_idx: Column) -> Column:
            bit_idx = _bit_index(key, self.seed, hash_idx, 64 * len(self.words))
            return let(
                bit_idx,
                lambda bit: F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1,
            )

        return F.forall(F.sequence(F.lit(1), F.lit(self.n_hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A filter cascade whose size is linear in member count and logarithmic in universe size."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members_df: DataFrame, universe_df: DataFrame) -> "BloomCascade":
        """Build a cascade separating members from non-members. Both inputs need a ``key`` column.

        The universe may contain duplicates. It is scanned twice, and only keys that pass the first
        filter are shuffled. That filter is sized to yield fewer false positives than members.
        """
        members_df = materialize(members_df.select("key").distinct())
        if not (count := members_df.count()):
            return cls(())
        key = F.col("key")
        first_error_rate = _ERROR_RATE * count / max(universe_df.count(), count)
        levels = [BloomFilter.of(members_df, count, first_error_rate, seed=0)]
        candidates_df = (
            universe_df.select("key").filter(levels[0].may_contain(key)).distinct()
        )
        false_positives_df = materialize(candidates_df.subtract(members_df))
        prev_level_df = members_df
        while count := false_positives_df.count():
            levels.append(
                BloomFilter.of(false_positives_df, count, _ERROR_RATE, seed=len(levels))
            )
            false_positives_df, prev_level_df = (
                materialize(prev_level_df.filter(levels[-1].may_contain(key))),
                false_positives_df,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership for a key in the universe, based on the first level that rejects it."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = F.when(level.may_contain(key), is_member).otherwise(
                depth % 2 == 1
            )
        return is_member
