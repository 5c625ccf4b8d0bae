"""Bloom filters, and cascades of them, that are built and queried with SQL functions alone."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import array_literal
from shelfcast.sources.storage import materialise

# Each level then passes a sixteenth of the wrong keys at most, which keeps a cascade shallow.
_MIN_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A set that may claim keys it does not hold, but never denies one that it does."""

    words: Sequence[int]
    n_hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, capacity: int, n_hashes: int, seed: int = 0
    ) -> "BloomFilter":
        """A filter of the column ``key``, which errs once in ``2 ** n_hashes`` at ``capacity``.

        Its size depends on those two numbers alone. More keys fit, at the price of more errors.
        """
        words = [0] * (1 + int(capacity * n_hashes / math.log(2) / 64))
        bits = keys.select(
            F.explode(_bits(F.col("key"), len(words), n_hashes, seed)).alias("bit")
        )
        mask = F.bit_or(F.expr("shiftleft(1L, int(bit % 64))"))
        for index, word in bits.groupBy(F.shiftright("bit", 6)).agg(mask).collect():
            words[index] = word
        return cls(words, n_hashes, seed)

    def may_hold(self, key: Column) -> Column:
        """Whether all bits of ``key`` are set."""
        words = array_literal(self.words, "array<bigint>")
        return F.forall(
            _bits(key, len(self.words), self.n_hashes, self.seed),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], (bit % 64).cast("int"))
            == 1,
        )


@dataclass(frozen=True)
class Cascade:
    """Exact membership for every key of a known universe (Larisch et al., "CRLite", 2017).

    The first level holds the listed keys. Each further level holds the keys that the level before
    it claims wrongly, so levels of listed and of other keys alternate until no error is left.
    """

    levels: Sequence[BloomFilter]

    @classmethod
    def of(cls, listed: DataFrame, others: DataFrame) -> "Cascade":
        """The cascade that tells two disjoint tables of ``key`` apart.

        It takes about ``1.44 * log2(others / listed) + 12`` bits for each listed key, which is
        under 14 bytes however many others there are.
        """
        levels = []
        held = listed
        n_held = listed.count()
        rest = others
        n_rest = others.count()
        while n_held:
            n_hashes = max(_MIN_HASHES, (n_rest // n_held).bit_length())
            levels.append(BloomFilter.of(held, n_held, n_hashes, seed=len(levels)))
            mistaken = materialise(rest.filter(levels[-1].may_hold(F.col("key"))))
            held, n_held, rest, n_rest = mistaken, mistaken.count(), held, n_held
        return cls(levels)

    def holds(self, key: Column) -> Column:
        """Whether ``key``, which must be of the universe, is listed."""
        denials = (
            F.when(~level.may_hold(key), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        )
        return F.coalesce(*denials, F.lit(len(self.levels) % 2 == 1))


def _bits(key: Column, n_words: int, n_hashes: int, seed: int) -> Column:
    hashes = (F.xxhash64(F.lit(seed), F.lit(number), key) for number in range(n_hashes))
    return F.array(*(F.pmod(value, F.lit(64 * n_words)) for value in hashes))
