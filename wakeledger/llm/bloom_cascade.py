"""Exact set membership as a column expression, using a cascade of Bloom filters.

See Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers"
(IEEE S&P 2017). The first filter contains the listed keys, the second the false positives of the
first (unlisted keys), the third the false positives of the second (listed keys), and so on until
a filter has no false positives. The whole cascade takes a few bytes per listed key.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from wakeledger.functions.values import array_literal
from wakeledger.sources.scratch import materialize

# The filters are embedded in the query plan as literals. This limit caps them at about 30 MB.
MAX_LISTED_KEYS = 5_000_000


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words, with ``probes`` hash functions."""

    words: list[int]
    probes: int
    salt: int

    @classmethod
    def of(cls, keys: DataFrame, count: int, error_rate: float, salt: int) -> Self:
        """Build a filter from the ``key`` column, which has ``count`` distinct values."""
        probes = max(1, round(-math.log2(error_rate)))
        bloom = cls([0] * (int(count * probes / math.log(2)) // 64 + 1), probes, salt)
        bits = keys.select(explode(bloom._bits(col("key"))).alias("bit"))
        words = bits.groupBy(expr("bit div 64")).agg(
            expr("bit_or(shiftleft(1L, bit % 64))")
        )
        for index, word in words.collect():
            bloom.words[index] = word
        return bloom

    def may_hold(self, key: Column) -> Column:
        """Test membership, with no false negatives and false positives at the error rate."""
        words = array_literal(self.words, "bigint")

        def is_set(probe: Column) -> Column:
            bit = self._bit(key, probe)
            word = words[shiftright(bit, 6).cast("int")]
            return getbit(word, (bit % 64).cast("int")) == 1

        return forall(sequence(lit(1), lit(self.probes)), is_set)

    def _bits(self, key: Column) -> Column:
        return transform(
            sequence(lit(1), lit(self.probes)), lambda n: self._bit(key, n)
        )

    def _bit(self, key: Column, probe: Column) -> Column:
        return pmod(xxhash64(lit(self.salt), probe, key), lit(64 * len(self.words)))


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between listed and unlisted keys."""

    levels: list[BloomFilter]

    @classmethod
    def of(
        cls, listed: DataFrame, universe: DataFrame, error_rate: float = 1 / 64
    ) -> Self:
        """Build a cascade that is exact for the ``listed`` keys and every key in ``universe``.

        Both inputs need a non-null ``key`` column, which may contain duplicates. The universe is
        scanned twice, and only keys that pass the first filter are shuffled. That filter is sized
        to give about as many false positives as there are listed keys, whatever the universe size.
        """
        count = listed.count()
        if count > MAX_LISTED_KEYS:
            raise ValueError(
                f"a cascade holds at most {MAX_LISTED_KEYS} keys, not {count}"
            )
        first_error_rate = min(error_rate, (count + 1) / (universe.count() + 1))
        levels = [BloomFilter.of(listed, count, first_error_rate, salt=0)]
        positives = universe.filter(levels[0].may_hold(col("key")))
        candidates = materialize(
            listed.selectExpr("key", "true AS listed")
            .union(positives.selectExpr("key", "false"))
            .groupBy("key")
            .agg(bool_or("listed").alias("listed"))
        )
        while count := (
            false_positives := candidates.filter(f"listed = {len(levels) % 2 == 0}")
        ).count():
            levels.append(
                BloomFilter.of(false_positives, count, error_rate, salt=len(levels))
            )
            candidates = materialize(candidates.filter(levels[-1].may_hold(col("key"))))
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Test whether a key is listed. Keys outside the universe may give false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return is_member
