"""Groups of documents whose sets of word shingles are nearly the same, by shared keys.

Two sets that are similar share some of their keys.  Near copies (``PARTED`` percent
or more) get theirs by the ranges of hashes that sets are cut into.  Each member that
only one of two sets has spoils one part, so if there are more parts than such
members, some parts are equal.  A key stands for all shingles of a part; texts that
merely have a passage or usual phrases in common seldom share one.

Lower percentages would leave a part hardly any shingles.  There, keys are the
shingles of adaptive prefixes.  All sets are sorted by one order, rare shingles first.  If two sets overlap so much
that at most ``m`` members of the larger one are missing from the other, then the
first ``m + k`` members of both share at least ``k``.  One match (k = 1) keeps the
prefixes short but lets many pairs through; asking for more matches takes longer
prefixes and lets fewer through.  Each document takes the k that its estimated
number of candidates makes cheapest, and two documents are candidates if they
share as many prefix shingles as the less demanding one asks for.

The order comes from counters that all shingles of the corpus share by their hash.
Shared counters make it coarse but never wrong: any order finds all pairs.

Equal sets are one node.  Rounds first compare each node with a few others that
share a key; they join large groups of near copies by few comparisons.
Then all candidates that are still in different groups are compared.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tessera.llm.components import connected_components
from tessera.session import cut_lineage

# workers get this module's functions with the tasks and need no installed library
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: From this percentage on, sets are cut into parts; their number follows the sizes up to the next of these.
PARTED, SIZES = 88, [1]
while SIZES[-1] < 1 << 40:
    SIZES.append(max(SIZES[-1] + 1, SIZES[-1] * 3 // 2))
#: Counters that order the shingles (16 MB sent to every task), and the parts in which tasks hand them on.
COUNTER_BITS, PART_BITS = 24, 16
#: Summed counters keep their logarithm, in so many steps per doubling.
STEPS = 7
#: Most ends of pairs that are sent to every task to pick out texts (24 MB).
SENT_ROWS = 1 << 20
#: Others that even the rarest shingle is expected to bring.
CHANCE = 0.01
#: Bits of a set's parities, which tell most different sets apart before their shingles are compared.
PARITIES = 1024
#: Orders in which a round lets nodes lead, and others that each node is compared with.
PARTNERS, COMPARED = 16, 2
#: Another round follows while this share of the nodes finds a similar one.
WORTHWHILE = 0.1
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_SHIFT = np.uint64(32)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted hashes of a UTF-8 text's distinct shingles: A-Z lower-cased, words split at ASCII white space."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = min(shingle_words, len(words))
    if not count:
        return hashes
    mixed = np.full(len(words) - count + 1, count, np.uint64)
    for place in range(count):
        mixed = (mixed ^ hashes[place:place + len(mixed)]) * _FACTORS[0]
        mixed = (mixed ^ mixed >> _SHIFT) * _FACTORS[1]
    return np.unique(mixed ^ mixed >> _SHIFT)


def _node(shingles: np.ndarray) -> int:
    """The number that stands for a set and all equal ones."""
    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _sets(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    return (shingle_set(text.as_py() or b"", shingle_words) for text in batch["text"].cast(pa.binary()))


def _count(shingle_words: int) -> Callable:
    """Arrow step: the counters of all texts of a task, in parts; a task counts up to 255."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for shingles in _sets(batch, shingle_words):
                np.add.at(counters, _slots(shingles), np.uint32(1))
        for part, counts in enumerate(counters.reshape(-1, 1 << PART_BITS)):
            if counts.any():
                counts = np.minimum(counts, 255).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([counts.tobytes()])], ["part", "counts"])
    return step


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow step: the logarithm of each part's summed counters."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
            sums[part] = sums.get(part, np.int64(0)) + np.frombuffer(counts.as_py(), np.uint8)
    steps = [np.round(STEPS * np.log2(total + 1.0)).astype(np.uint8).tobytes() for total in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(steps, pa.binary())],
                                     ["part", "counts"])


def shingle_counters(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """About how many documents have a shingle of each counter, as ``STEPS`` times the binary logarithm."""
    parts = (texts.select("text").mapInArrow(_count(shingle_words), "part long, counts binary")
             .repartition("part").mapInArrow(_add_up, "part long, counts binary")).collect()
    counters = np.zeros((1 << COUNTER_BITS - PART_BITS, 1 << PART_BITS), np.uint8)
    for part, counts in parts:
        counters[part] = np.frombuffer(counts, np.uint8)
    return counters.ravel()


def choose_prefix(shingles: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[int, np.ndarray]:
    """How many matches a set asks of its candidates, and the prefix that this takes.

    ``counts`` has each shingle's counter; ``usual`` is what counters hold by
    chance.  A pair costs a row for each shared list, and its sets once it passes.
    """
    order = np.lexsort((shingles, counts))
    missing = len(shingles) - -(-percent * len(shingles) // 100)
    others = np.cumsum(np.maximum(counts[order] - usual, CHANCE))[missing:]
    matches = np.arange(1, len(others) + 1)
    cost = others * (1 + len(shingles) / 2 / matches) + missing + matches
    asked = int(cost.argmin()) + 1
    return asked, shingles[order[:missing + asked]]


def part_keys(shingles: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """How many keys a set shares with any similar one at least, and its keys.

    Both sets of a pair are cut as the larger one's size asks, so a set that may
    be similar to sets of the next sizes is also cut as those are.  Parts of few
    shingles say little and are left out as long as enough others must be equal.
    """
    asked, keys = [], []
    for place in range(bisect_right(SIZES, len(shingles)), bisect_right(SIZES, len(shingles) * 100 // percent) + 1):
        spoilt = 2 * (SIZES[place] - 1) * (100 - percent) // (100 + percent)
        if not spoilt:  # only equal sets are similar
            continue
        count = spoilt + spoilt // 8 + 2
        part = ((shingles >> _SHIFT) * np.uint64(count) >> _SHIFT).astype(np.int64)
        members = np.bincount(part, minlength=count)
        filled = np.flatnonzero(members)
        sums = np.arange(count, dtype=np.uint64)
        sums[filled] += np.add.reduceat(shingles, np.cumsum(members)[filled] - members[filled])
        least = next(least for least in (2, 1, 0) if not least or np.sum(members < least) < count - spoilt)
        asked.append(count - spoilt - int(np.sum(members < least)))
        mixed = (sums[members >= least] ^ np.uint64(place)) * _FACTORS[0]
        keys.append(mixed ^ mixed >> _SHIFT)
    return min(asked, default=1), np.concatenate(keys) if keys else shingles[:0]


def _prefixes(percent: int, sent) -> Callable:
    """``choose_prefix`` by the counters of the corpus."""
    counters, counts = sent.value, np.exp2(np.arange(256) / STEPS) - 1
    usual = counts[int(np.median(counters))] + 1
    return lambda shingles: choose_prefix(shingles, counts[counters[_slots(shingles)]], usual, percent)


def _describe(shingle_words: int, percent: int, sent) -> Callable:
    """Arrow step: each text's set as a digest, its size and parities, the matches it asks for and its keys.

    A task gives the keys of equal sets once.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = _prefixes(percent, sent) if sent else lambda shingles: part_keys(shingles, percent)
        given = set()
        for batch in batches:
            rows = []
            for shingles in _sets(batch, shingle_words):
                node = _node(shingles)
                asked, keys = (0, shingles[:0]) if node in given or not len(shingles) else keys_of(shingles)
                given.add(node)
                odd = np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) % 2 == 1
                rows.append((node, len(shingles), np.packbits(odd).view(np.int64), asked, keys.view(np.int64)))
            nodes, sizes, parities, asked, keys = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(parities, pa.list_(pa.int64())), pa.array(asked, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "row", "node", "size", "parities", "asked", "keys"])
    return step


def _list_sets(shingle_words: int) -> Callable:
    """Arrow step: each text's set."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles.view(np.int64) for shingles in _sets(batch, shingle_words)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["row"], sets], ["row", "shingles"])
    return step


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parities let two sets (structs ``a`` and ``b``) be similar.

    Each parity in which they differ stands for a member that only one of them has.
    """
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.parities")[i].bitwiseXOR(F.col(f"{b}.parities")[i]))
                                        for i in range(PARITIES // 64)])
    return differing * (100 + percent) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - percent)


def _similar(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets' intersection is at least ``percent`` of their union.

    Only texts of nodes that may be similar are read again for their sets.
    """
    known = nodes.select("node", F.struct("row", "size", "parities").alias("known"))
    close = cut_lineage(pairs.join(known.toDF("a", "of_a"), "a").join(known.toDF("b", "of_b"), "b")
                        .where(_may_be_similar("of_a", "of_b", percent))
                        .select("a", "b", F.explode(F.array("of_a.row", "of_b.row")).alias("row")))
    rows = close.select("row").distinct()
    if close.count() <= SENT_ROWS:  # otherwise both sides are shuffled, texts included
        rows, close = F.broadcast(rows), F.broadcast(close)
    sets = (texts.join(rows, "row", "left_semi").select("row", "text")
            .mapInArrow(_list_sets(shingle_words), "row long, shingles array<long>"))
    # repeated rows bring equal sets
    both = sets.join(close, "row").groupBy("a", "b").agg(F.collect_set("shingles").alias("sets"))
    one, other = F.get("sets", F.lit(0)), F.get("sets", F.lit(1))
    shared = F.size(F.array_intersect(one, other))
    return cut_lineage(both.where((100 + percent) * shared >= percent * (F.size(one) + F.size(other))).select("a", "b"))


def _grouped(lists: DataFrame, links: DataFrame) -> DataFrame:
    """The lists with the group that links have put each node in."""
    return (lists.join(connected_components(links), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _few_comparisons(lists: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """Each node with up to ``COMPARED`` others in other groups, most likely similar ones.

    The lists fall into ``PARTNERS`` kinds.  Each kind puts the nodes in an order of
    its own, in which the first node of a list leads it, so a group of copies has
    few leaders and they lead many of its lists.  A node that shares too few of
    them is left to the comparison of all candidates.
    """
    kind = F.pmod("key", F.lit(PARTNERS))
    leaders = lists.groupBy("key").agg(
        F.min_by(F.struct("node", "component"), F.xxhash64("node", kind, F.lit(turn))).alias("leader"))
    together = (lists.join(leaders, "key").where("component <> leader.component")
                .groupBy(F.col("node").alias("a"), F.col("leader.node").alias("b")).count()
                .join(nodes.select(F.col("node").alias("a"), "asked"), "a")
                .where(2 * PARTNERS * F.col("count") >= F.col("asked")))
    first = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    return together.withColumn("place", F.row_number().over(first)).where(F.col("place") <= COMPARED).select("a", "b")


def _all_comparisons(lists: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All candidates in different groups.

    In each list, the largest group is only paired with the others, never with itself.
    """
    largest = (lists.groupBy("key", "component").count().groupBy("key")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    mixed = cut_lineage(lists.join(largest, "key").withColumn("in_largest", F.col("component") == F.col("largest"))
                        .drop("largest").join(nodes.select("node", "size", "asked", "parities"), "node"))
    a, b = mixed.where("not in_largest").alias("a"), mixed.toDF(*mixed.columns).alias("b")
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
                   & (F.col("b.in_largest") | (F.col("a.node") < F.col("b.node")))
                   & _may_be_similar("a", "b", percent))
            .groupBy(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
            .agg(F.count("*").alias("matches"), F.first(F.least("a.asked", "b.asked")).alias("asked"))
            .where("matches >= asked").select("a", "b"))


def jaccard_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, *, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    Two documents link when their shingle sets' intersection is at least
    ``percent`` of the union.  A text with fewer words than a shingle has one
    shingle; null and blank texts have none and link with nothing.  Repeated rows
    come back each; a null doc_id names a group only if it has no other.
    An empty table gives no rows.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    sent = None
    if percent < PARTED:
        sent = docs.sparkSession.sparkContext.broadcast(shingle_counters(texts, shingle_words))
    schema = T.StructType([texts.schema["doc_id"], *T.StructType.fromDDL(
        "row long, node long, size long, parities array<long>, asked long, keys array<long>")])
    described = cut_lineage(texts.mapInArrow(_describe(shingle_words, percent, sent), schema))

    listed = Window.partitionBy("key")
    lists = cut_lineage(described.select("node", F.explode("keys").alias("key"))
                        .withColumn("shared", F.min("node").over(listed) < F.max("node").over(listed))
                        .where("shared").select("node", "key").dropDuplicates(["key", "node"]))
    nodes = cut_lineage(described.where("asked > 0").drop("doc_id", "keys")
                        .join(lists.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]))
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    grouped, turn, share = lists.withColumn("component", F.col("node")), 0, 1.0
    while share > WORTHWHILE:
        pairs = cut_lineage(_few_comparisons(grouped, nodes, turn))
        found = _similar(pairs, nodes, texts, shingle_words, percent)
        links, turn = links.union(found), turn + 1
        grouped = cut_lineage(_grouped(lists, links))
        share = found.select("a").distinct().count() / max(1, pairs.select("a").distinct().count())
    links = links.union(_similar(_all_comparisons(grouped, nodes, percent), nodes, texts, shingle_words, percent))

    placed = described.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("smallest")).join(
        connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return (described.join(placed.join(smallest, "component").select("node", "component_id"), "node", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
