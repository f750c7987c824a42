"""Bloom filter cascades: exact membership in a list, for keys of a known universe, without a join.

The first filter holds the listed keys and lets some others through; the next
holds exactly those, the third the listed keys that the second holds by
mistake, and so on until no mistake is left.  The first filter that rejects a
key decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

BITS_PER_KEY = 10
PROBES = 5
#: Largest filter to send to every task (16 MB); longer lists should be joined.
MAX_FILTER_BITS = 1 << 27


@dataclass(frozen=True)
class Level:
    """One Bloom filter: a single row with its bits as an array of longs."""

    words: DataFrame
    bits: int
    seed: int

    def holds(self, key: Column) -> Column:
        words = self.words.scalar()
        found = F.lit(True)
        for place in _places(key, self.bits, self.seed):
            word = F.element_at(words, (F.shiftright(place, 6) + 1).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


def _places(key: Column, bits: int, seed: int) -> list[Column]:
    first, step = (F.pmod(F.xxhash64(*parts), F.lit(bits)) for parts in ((F.lit(seed), key), (key, F.lit(seed))))
    return [(first + step * i) % bits for i in range(PROBES)]


def bloom_filter(keys: DataFrame, count: int, seed: int) -> Level:
    """A filter over the ``count`` rows of column ``key``."""
    n_words = max(1, -(-count * BITS_PER_KEY // 64))
    bits = n_words * 64
    place = F.explode(F.array(*_places(F.col("key"), bits, seed)))
    set_words = (keys.select(place.alias("place"))
                 .groupBy(F.shiftright("place", 6).alias("id"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("word")))
    words = (keys.sparkSession.range(n_words).join(set_words, "id", "left")
             .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word")))).alias("w"))
             .select(F.col("w.word").alias("words")))
    return Level(cut_lineage(words), bits, seed)


def build_cascade(listed: DataFrame, others: DataFrame) -> list[Level]:
    """Filters that tell the keys of ``listed`` from those of ``others``; each has distinct ``key`` values."""
    levels: list[Level] = []
    inside, outside = cut_lineage(listed.select("key")), others.select("key")
    while count := inside.count():
        levels.append(bloom_filter(inside, count, seed=len(levels)))
        mistaken = cut_lineage(outside.where(levels[-1].holds(F.col("key"))))
        inside, outside = mistaken, inside
    return levels


def in_cascade(levels: list[Level], key: Column) -> Column:
    """Whether a key is listed: the first filter that rejects it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for number, level in reversed(list(enumerate(levels))):
        answer = F.when(~level.holds(key), F.lit(number % 2 == 1)).otherwise(answer)
    return answer
