"""Scoring documents by cross-entropy difference between two language models.

A target model learns from documents known to be good, a background model from
the whole corpus.  Both are bigram models over all words of the corpus with the
same smoothing, so their losses on a word can be subtracted: the mean difference
per word says how much more a document is like the target than like the corpus.

No document is scored by counts it took part in: texts fall into two halves by
their hash, copies into the same one, and each half is scored with the other's
counts.

Every word and word pair is counted, under a 63-bit number of its own.  Documents
are dealt into chunks.  A chunk lists each of its words and pairs once, with its
counts; the lists are cut into ranges of numbers, each range is totalled over all
chunks, and every chunk gets the totals back in the order of its list.  A frequent
pair is thus one entry per chunk, however many documents have it, and neither
the driver nor a task holds the counts of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tessera.llm.cascade import BITS_PER_KEY, MAX_FILTER_BITS, build_cascade, in_cascade
from tessera.session import cut_lineage

#: Text that one task counts or scores at once; more text makes more chunks.
CHUNK_BYTES = 1 << 23
HALVES = 2
#: How many observations the single-word distribution weighs against a word pair's counts.
BACKOFF = 8.0
WORD_FLOOR = 0.5
MODELS = ("target", "background")
_PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.uint64(1)


def half_of(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(HALVES))


def _packed(numbers: np.ndarray) -> bytes:
    """Eight-byte integers, first bytes first: sorted or small ones compress well in a shuffle."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(value.as_py(), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel() for value in column]


class Chunk:
    """The words and word pairs of some texts; each text that has words begins with an empty word."""

    def __init__(self, texts: pa.ChunkedArray):
        found, lengths = [np.empty(0, np.uint64)], []
        for value in texts.cast(pa.binary()):
            words = (value.as_py() or b"").lower().split()
            lengths.append(len(words))
            if words:
                found.append(np.fromiter(map(xxh3_64_intdigest, [b"", *words]), np.uint64, len(words) + 1))
        self.lengths = np.array(lengths, np.int64)
        self.filled = self.lengths > 0
        words = np.concatenate(found)
        follows = np.ones(len(words), bool)
        sizes = self.lengths[self.filled]
        follows[np.cumsum(sizes + 1) - sizes - 1] = False
        self.after = np.flatnonzero(follows)
        pairs = words[self.after - 1] * _PAIR_FACTOR + words[self.after]
        # the last bit tells words from pairs
        self.known, places = np.unique(np.concatenate([words | _WORD, pairs & ~_WORD]), return_inverse=True)
        self.words, self.pairs = places[:len(words)], places[len(words):]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often the chosen texts have each known word and pair."""
        chosen, sizes = chosen[self.filled], self.lengths[self.filled]
        return (np.bincount(self.words[np.repeat(chosen, sizes + 1)], minlength=len(self.known))
                + np.bincount(self.pairs[np.repeat(chosen, sizes)], minlength=len(self.known)))

    def losses(self, counts: np.ndarray, n_words: int, n_types: int) -> np.ndarray:
        """Mean negative log-probability per word of each text, in nats; NaN without words."""
        losses = np.full(len(self.lengths), np.nan)
        if len(self.pairs):
            alone = (counts[self.words[self.after]] + WORD_FLOOR) / (n_words + WORD_FLOOR * n_types)
            each = (np.log(counts[self.words[self.after - 1]] + BACKOFF)
                    - np.log(counts[self.pairs] + BACKOFF * alone))
            sizes = self.lengths[self.filled]
            losses[self.filled] = np.add.reduceat(each, np.cumsum(sizes) - sizes) / sizes
        return losses


def _count(ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Arrow step: a chunk's words and pairs with their counts, a row per range of numbers."""
    bounds = np.array([(number << 64) // ranges for number in range(1, ranges)], np.uint64)

    def step(rows: pa.Table) -> pa.Table:
        chunk = Chunk(rows["text"])
        target = chunk.counts(rows["in_target"].to_numpy())
        background = chunk.counts(np.ones(rows.num_rows, bool))
        cuts = np.searchsorted(chunk.known, bounds)
        lists = [pa.array(map(_packed, np.split(numbers, cuts)), pa.binary())
                 for numbers in (chunk.known, target, background)]
        return pa.table([pa.array(range(ranges), pa.int64()),
                         pa.array([rows["chunk"][0].as_py()] * ranges, pa.int64()), *lists],
                        ["range", "chunk", "known", *MODELS])
    return step


def _total(rows: pa.Table) -> pa.Table:
    """Arrow step: for each chunk's list in a range, the totals of the half that the chunk is not in."""
    lists = _unpacked(rows["known"])
    sizes = [len(numbers) for numbers in lists]
    known, places = np.unique(np.concatenate(lists), return_inverse=True)
    is_word = (known & _WORD).astype(bool)
    halves = rows["chunk"].to_numpy() % HALVES
    of_entry, columns = np.repeat(halves, sizes), {"range": rows["range"], "chunk": rows["chunk"]}
    for model in MODELS:
        counts = np.concatenate(_unpacked(rows[model]))
        others = [np.bincount(places, counts * (of_entry != half), len(known)) for half in range(HALVES)]
        parts = np.split(places, np.cumsum(sizes)[:-1])
        columns[model] = pa.array((_packed(others[half][part]) for half, part in zip(halves, parts)), pa.binary())
        columns[f"{model}_words"] = pa.array([int(others[half][is_word].sum()) for half in halves], pa.int64())
    columns["types"] = pa.array([int(is_word.sum())] * rows.num_rows, pa.int64())
    return pa.table(columns)


def _score(rows: pa.Table, totals: pa.Table) -> pa.Table:
    """Arrow step: the losses of a chunk's documents."""
    chunk, totals = Chunk(rows["text"]), totals.sort_by("range")
    n_types = sum(totals["types"].to_pylist())
    losses = [chunk.losses(np.concatenate(_unpacked(totals[model])), sum(totals[f"{model}_words"].to_pylist()), n_types)
              for model in MODELS]
    return pa.table([rows["doc_id"], pa.array(chunk.lengths), *(pa.array(x, from_pandas=True) for x in losses)],
                    ["doc_id", "n_words", "target_loss", "background_loss"])


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with ``in_target``: whether their doc_id is listed; only ids are joined, so texts are not shuffled."""
    wanted = ids.select(F.col(ids.columns[0]).alias("key")).dropna().distinct().withColumn("listed", F.lit(True))
    known = cut_lineage(rows.select(F.col("doc_id").alias("key")).dropna().distinct().join(wanted, "key", "left"))
    if known.where("listed").count() * BITS_PER_KEY > MAX_FILTER_BITS:
        return (rows.join(wanted, rows["doc_id"] == wanted["key"], "left")
                .select(*rows.columns, F.col("listed").isNotNull().alias("in_target")))
    levels = build_cascade(known.where("listed"), known.where("listed is null"))
    listed = F.col("doc_id").isNotNull() & in_cascade(levels, F.col("doc_id"))
    return rows.withColumn("in_target", F.coalesce(listed, F.lit(False)))


def score_documents(docs: DataFrame, target_ids: DataFrame, *, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, target_loss, background_loss and difference.

    ``target_ids`` has the ids of the documents that form the target in its
    first column.  A low ``difference`` (target less background) marks documents
    like the target.  Null and blank texts have no words and null losses;
    without target documents the target model knows no word, and all
    differences say little but exist; repeated rows are counted and scored each.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // (HALVES * CHUNK_BYTES) + 1
    # a chunk's number tells its half; copies are in one half but not in one chunk
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(HALVES * chunks))
    place = F.floor(place / HALVES) * HALVES + half_of(F.col("text"))
    dealt = _marked(rows, target_ids).withColumn("chunk", place.cast("long"))

    lists = "range long, chunk long, known binary, target binary, background binary"
    totals = ("range long, chunk long, target binary, target_words long, background binary, background_words long, "
              "types long")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("target_loss", T.DoubleType()),
                           T.StructField("background_loss", T.DoubleType())])
    counted = (dealt.groupBy("chunk").applyInArrow(_count(HALVES * chunks), lists)
               .groupBy("range").applyInArrow(_total, totals))
    return (dealt.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(_score, schema)
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")))
