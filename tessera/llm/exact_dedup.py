"""Exact deduplication by composable polynomial fingerprints.

A text's fingerprint is its UTF-8 bytes read as the digits of a number, modulo
two primes.  Such fingerprints compose: the fingerprint of a text is the sum of
its chunks' fingerprints, each shifted by the number of bytes that follow it.
So a huge text is cut into chunks that are hashed in parallel and added up,
while a short one is its own single chunk.  Texts with equal fingerprints are
then compared chunk by chunk with the group's first text, so a collision can
never merge different texts.

White space does not count: every run of ASCII white space is one space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import cut_lineage

CHUNK_BYTES = 1 << 18
#: Modulus and base of both halves of a fingerprint; products fit 64 bits.
MODULI = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_664_525)


def _powers(base: int, modulus: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1), by doubling."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        step = np.uint64(pow(base, len(powers), modulus))
        powers = np.concatenate([powers, powers * step % np.uint64(modulus)])
    return powers[:count]


def chunk_fingerprint(chunk: bytes, following: int, powers: list[np.ndarray],
                      moduli: tuple[int, int] = MODULI) -> list[int]:
    """Both halves of a chunk's share in the fingerprint of a text that goes on for ``following`` bytes."""
    digits = np.frombuffer(chunk, np.uint8)[::-1].astype(np.uint64) + np.uint64(1)
    return [int(digits @ table[:len(digits)] % np.uint64(modulus))
            * pow(base, following, modulus) % modulus
            for table, base, modulus in zip(powers, BASES, moduli)]


def _hash_chunks(moduli: tuple[int, int]) -> Callable:
    """Arrow step: replaces ``chunk`` and ``following`` by the chunk's two shares."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [_powers(base, modulus, CHUNK_BYTES) for base, modulus in zip(BASES, moduli)]
        for batch in batches:
            shares = [chunk_fingerprint(chunk.as_py(), following, powers, moduli)
                      for chunk, following in zip(batch["chunk"], batch["following"].to_pylist())]
            keep = [name for name in batch.schema.names if name not in ("chunk", "following")]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in keep),
                 *(pa.array([share[half] for share in shares], pa.int64()) for half in (0, 1))],
                [*keep, "high", "low"])
    return step


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _chunks(body: Column, chunk_bytes: int) -> Column:
    """The chunks of a binary column with the number of bytes after each."""
    size = F.length(body)
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(chunk_bytes))
    return F.transform(starts, lambda at: F.struct(
        at.alias("start"), F.substring(body, at + 1, F.lit(chunk_bytes)).alias("chunk"),
        F.greatest(size - at - chunk_bytes, F.lit(0)).alias("following")))


def text_fingerprints(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, moduli: tuple[int, int] = MODULI, *,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, version, size, text_sha256 and the fingerprint (high, low).

    ``version`` is a hash of the text as given; it tells rows apart that share a doc_id.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    plain = [F.col("doc_id"), F.xxhash64("text").alias("version"), normalised(F.col("text")).alias("text")]
    known = [F.col("doc_id"), F.col("version"), F.octet_length("text").cast("long").alias("size"),
             F.sha2("text", 256).alias("text_sha256")]
    fields = [rows.schema["doc_id"], T.StructField("version", T.LongType()),
              T.StructField("size", T.LongType()), T.StructField("text_sha256", T.StringType())]
    shares = [T.StructField("high", T.LongType()), T.StructField("low", T.LongType())]
    long_text = F.coalesce(F.octet_length("text") > chunk_bytes, F.lit(False))

    short = (rows.where(~long_text).select(*plain)
             .select(*known, F.col("text").cast("binary").alias("chunk"), F.lit(0).alias("following"))
             .mapInArrow(_hash_chunks(moduli), T.StructType(fields + shares)))
    cut = (rows.where(long_text).select(F.monotonically_increasing_id().alias("row"), *plain)
           .select("row", *known, F.explode(_chunks(F.col("text").cast("binary"), chunk_bytes)).alias("part"))
           .select("row", "doc_id", "version", "size", "text_sha256", "part.*")
           .repartition("row", "start").drop("start"))
    long = (cut.mapInArrow(_hash_chunks(moduli), T.StructType([T.StructField("row", T.LongType()), *fields, *shares]))
            .groupBy("row", "doc_id", "version", "size", "text_sha256")
            .agg(*((F.sum(half) % modulus).alias(half) for half, modulus in zip(("high", "low"), moduli)))
            .drop("row"))
    return short.union(long)


def _differing(docs: DataFrame, members: DataFrame, chunk_bytes: int) -> DataFrame:
    """Members whose text is not that of their group's first member, compared chunk by chunk."""
    same = F.col("t.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("t.version") == F.col("m.version"))
    chunks = (docs.withColumn("version", F.xxhash64("text")).alias("t")
              .join(members.dropDuplicates(["doc_id", "version"]).alias("m"), same)
              .select("m.*", F.explode(_chunks(normalised(F.col("t.text")).cast("binary"), chunk_bytes)).alias("part"))
              .select("doc_id", "version", "high", "low", "size", "is_first", "part.start", "part.chunk"))
    place = ["high", "low", "size", "start"]
    first = chunks.where("is_first").select(*place, F.col("chunk").alias("first_chunk"))
    return (chunks.where("not is_first").join(first, place)
            .where("chunk <> first_chunk").select("doc_id", "version").distinct())


def exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, moduli: tuple[int, int] = MODULI, *,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, version, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest doc_id stays (a null doc_id only
    where no other has the text).  A null text counts as empty.  Rows repeated
    with the same doc_id and text come back each, and one of them is kept.
    Chunks have at most ``CHUNK_BYTES``; an empty table gives no rows.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = cut_lineage(text_fingerprints(docs, chunk_bytes, moduli, doc_id=doc_id, text=text)
                         .withColumn("attempt", F.lit(0)))
    key = ["high", "low", "size", "attempt"]
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "version")
    while True:
        groups = prints.groupBy(*key).agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
        members = (prints.join(groups.where("group_size > 1"), key)
                   .withColumn("is_first", order == F.col("first"))
                   .where(F.col("attempt") == prints.agg(F.max("attempt")).scalar()))
        differing = cut_lineage(_differing(source, members, chunk_bytes))
        if differing.isEmpty():
            break
        # a collision: these texts form groups of their own, compared among themselves
        again = differing.select(F.col("doc_id").alias("d"), F.col("version").alias("v"))
        prints = cut_lineage(
            prints.join(again, prints["doc_id"].eqNullSafe(again["d"]) & (prints["version"] == again["v"]), "left")
            .withColumn("attempt", F.col("attempt") + F.col("v").isNotNull().cast("int")).drop("d", "v"))
    copies = F.row_number().over(Window.partitionBy("doc_id", "version").orderBy("size"))
    return (prints.join(groups, key).select(
        "doc_id", "version", F.col("first.doc_id").alias("keep_id"), "group_size",
        ((order == F.col("first")) & (copies == 1)).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all columns as they are."""
    stays = (exact_duplicates(docs, doc_id=doc_id, text=text).where("kept")
             .select(F.col("doc_id").alias("__id"), F.col("version").alias("__version")))
    marked = docs.withColumn("__text", F.xxhash64(text))
    return (marked.join(stays, marked[doc_id].eqNullSafe(stays["__id"])
                        & (marked["__text"] == stays["__version"]), "left_semi")
            .dropDuplicates([doc_id, "__text"]).drop("__text"))
