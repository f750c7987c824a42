"""Best-fit packing of token sequences, planned over a histogram of lengths.

Documents become pieces of at most ``capacity`` tokens.  How pieces share
sequences depends on their lengths only, so best-fit (longest first, each into
the fullest sequence that still has room) is planned over the counts per
length: one step moves whole runs of equal sequences, and the plan stays small
however many pieces there are.  Every piece is then numbered within its length
and takes the planned slot of that number.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tokens import tokenizer_at
from tessera.session import cut_lineage

CAPACITY = 2048
END_OF_DOCUMENT = 0
TOKEN_BYTES = 4


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, *,
                     token_bytes: int = TOKEN_BYTES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length and ``ids``.

    ``ids`` are the tokens as little-endian unsigned integers of four bytes (or
    of two, for vocabularies below 65,536); each document ends with token 0.  Only documents above ``capacity`` are cut.  A
    null text counts as empty: one piece that holds the end token alone.
    """
    end = END_OF_DOCUMENT.to_bytes(TOKEN_BYTES, "little")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_at(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # ids take more room than text
                rows = batch.slice(at, 500)
                found, row, start = [], [], []
                for i, value in enumerate(rows["text"].cast(pa.binary())):
                    ids = encoder.ids(value.as_py() or b"") + end
                    if token_bytes != TOKEN_BYTES:
                        ids = np.frombuffer(ids, "<u4").astype(f"<u{token_bytes}").tobytes()
                    for cut in range(0, len(ids), capacity * token_bytes):
                        found.append(ids[cut:cut + capacity * token_bytes])
                        row.append(i)
                        start.append(cut // token_bytes)
                starts = np.array(start, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(row, pa.int64())),
                     pa.array((starts // capacity).astype(np.int32)), pa.array(starts),
                     pa.array([len(x) // token_bytes for x in found], pa.int64()),
                     pa.array(found, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(step, T.StructType([
        rows.schema["doc_id"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]))


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Best-fit decreasing over counts per length.

    Returns runs (length, first, last, sequence, each, offset): pieces number
    ``first`` to ``last`` of that length lie ``each`` to a sequence, from
    ``sequence`` on, the first of them at ``offset``.
    """
    runs: list[tuple[int, ...]] = []
    room: dict[int, deque] = defaultdict(deque)  # free tokens -> runs of (sequence, how many)
    rooms: list[int] = []  # its keys, in order
    opened = 0

    def leave(free: int, sequence: int, count: int) -> None:
        if not free:
            return
        if not room[free]:
            rooms.insert(bisect_left(rooms, free), free)
        room[free].append((sequence, count))

    for length in sorted(histogram, reverse=True):
        placed, total = 0, histogram[length]
        while placed < total:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                free = rooms[at]
                sequence, count = room[free].popleft()
                if not room[free]:
                    del rooms[at]
            else:
                each = capacity // length
                free, sequence, count = capacity, opened, -(-(total - placed) // each)
                opened += count
            each, left = free // length, total - placed
            full = min(count, left // each)
            if full:
                runs.append((length, placed, placed + full * each - 1, sequence, each, capacity - free))
                leave(free - each * length, sequence, full)
                placed += full * each
            if full < count:
                rest = min(each, total - placed)  # fewer than a whole sequence takes
                if rest:
                    runs.append((length, placed, placed + rest - 1, sequence + full, each, capacity - free))
                    leave(free - rest * length, sequence + full, 1)
                    placed, full = placed + rest, full + 1
                if full < count:
                    leave(free, sequence + full, count - full)
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (column ``length``, 1 to ``capacity``).

    All other columns stay: keep ``ids`` to write the sequences, or drop it
    first where only the places matter.  Repeated rows get places of their own;
    no pieces give no rows.
    """
    numbered = cut_lineage(pieces.withColumn("__part", F.spark_partition_id()))
    counts = numbered.groupBy("length", "__part").count()
    histogram = {row["length"]: row["total"]  # at most ``capacity`` rows
                 for row in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    if histogram and not 0 < min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, capacity),
        "length long, __first long, __last long, __sequence long, __each long, __offset long")
    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "__part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__base"))
    within = Window.partitionBy("length", "__part").orderBy("length")
    number = F.col("__number") - F.col("__first")
    return (numbered.withColumn("__row", F.row_number().over(within) - 1)
            .join(bases, ["length", "__part"]).withColumn("__number", F.col("__base") + F.col("__row"))
            .join(F.broadcast(plan), "length")  # a few runs per length
            .where(F.col("__number").between(F.col("__first"), F.col("__last")))
            .select(*pieces.columns,
                    (F.col("__sequence") + F.floor(number / F.col("__each"))).alias("sequence_id"),
                    (F.col("__offset") + number % F.col("__each") * F.col("length")).alias("offset")))
