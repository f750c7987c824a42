"""Near-duplicates by SimHash, with pigeonring filtering of candidate pairs.

A fingerprint has 64 bits, one majority vote per bit over the hashes of a
text's word shingles.  Fingerprints that differ in few bits are linked, and
linked documents form groups.

Cut the 64 bits into four segments on a ring.  If two fingerprints differ in
at most three bits, some segment starts a chain in which the first segment is
equal and the differences summed over the first two, three and four segments
are at most one, two and three.  So every fingerprint is filed under
(start, equal segment, next segment with one quarter blanked): a single
differing bit leaves three quarters of the next segment alike.  Only
fingerprints filed together are compared, the chain's budgets are checked
first, and the full distance last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.session import cut_lineage

HASH_SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 16
QUARTERS = 4
MAX_DISTANCE = 3
#: Files with more fingerprints than this are searched link by link, not pair by pair.
DENSE_FILE = 32


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space."""
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    else:
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
        starts = [0, *(gaps[:len(gaps) - shingle_words + 1] + 1).tolist()]
        ends = [*gaps[shingle_words - 1:].tolist(), len(joined)]
        shingles = map(joined.__getitem__, map(slice, starts, ends))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, shingle_words: int = 3, *, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """(doc_id, bits): one row per document, the 64 bits as a long."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(value.as_py() or b"", shingle_words)
                             for value in batch["text"].cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))],
                                             ["doc_id", "bits"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(step, T.StructType([rows.schema["doc_id"],
                                               T.StructField("bits", T.LongType())]))


def _rotated(bits, start: int):
    """The fingerprint turned so that segment ``start`` is lowest."""
    turn = start * SEGMENT_BITS
    return F.shiftrightunsigned(bits, turn).bitwiseOR(F.shiftleft(bits, 64 - turn)) if turn else bits


def _files(fingerprints: DataFrame) -> DataFrame:
    """(file, ring): each distinct fingerprint once per start and blanked quarter."""
    quarter = SEGMENT_BITS // QUARTERS
    entries = []
    for start in range(SEGMENTS):
        ring = _rotated(F.col("bits"), start)
        for blank in range(QUARTERS):
            mask = 0xFFFFFFFF & ~(((1 << quarter) - 1) << (SEGMENT_BITS + blank * quarter))
            number = start * QUARTERS + blank
            entries.append(F.struct(ring.bitwiseAND(F.lit(mask)).bitwiseOR(F.lit(number << 32)).alias("file"),
                                    ring.alias("ring")))
    return fingerprints.select(F.explode(F.array(*entries)).alias("entry")).select("entry.*")


def _within(a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Which pairs keep the budgets along the chain from the lowest segment on."""
    apart = a ^ b
    fits = np.ones(len(apart), bool)
    for length in range(2, SEGMENTS + 1):  # the first segments are equal by their file
        part = apart if length == SEGMENTS else apart & np.uint64((1 << length * SEGMENT_BITS) - 1)
        fits &= np.bitwise_count(part) <= length * limit // SEGMENTS
    return fits


def _links_of_file(rings: np.ndarray, limit: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one large file: at most one per fingerprint."""
    rest, found = rings, []
    while len(rest):
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            one, reached = reached[0], reached[1:]
            near = _within(np.full(len(rest), one), rest, limit)
            if near.any():
                found.append((np.full(int(near.sum()), one), rest[near]))
                reached, rest = np.concatenate([reached, rest[near]]), rest[~near]
    return found


def _links(files: np.ndarray, rings: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``files`` (sorted), as fingerprints turned back."""
    pairs = []
    bounds = np.flatnonzero(np.diff(files, prepend=files[:1] - 1, append=files[-1:] + 1))
    sizes = np.diff(bounds)
    small = np.repeat(sizes <= DENSE_FILE, sizes)
    for gap in range(1, int(min(DENSE_FILE, sizes.max(initial=1)))):
        together = np.flatnonzero((files[gap:] == files[:-gap]) & small[gap:])
        if not len(together):
            break
        near = together[_within(rings[together], rings[together + gap], limit)]
        pairs.append((files[near], rings[near], rings[near + gap]))
    for at in np.flatnonzero(sizes > DENSE_FILE):
        for one, others in _links_of_file(rings[bounds[at]:bounds[at + 1]], limit):
            pairs.append((np.full(len(one), files[bounds[at]]), one, others))
    if not pairs:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    where, a, b = (np.concatenate(x) for x in zip(*pairs))
    turn = ((where >> 32) // QUARTERS * SEGMENT_BITS).astype(np.uint64)
    back = (np.uint64(64) - turn) % np.uint64(64)
    return tuple((x << turn) | np.where(turn > 0, x >> back, np.uint64(0)) for x in (a, b))


def _linking(limit: int):
    """Arrow step over rows sorted by file; a file may span batches."""
    def out(files: np.ndarray, rings: np.ndarray) -> pa.RecordBatch:
        a, b = _links(files, rings.view(np.uint64), limit)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                          ["a", "b"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            files, rings = batch["file"].to_numpy(), batch["ring"].to_numpy()
            cut = int(np.searchsorted(files, files[-1]))  # the last file may go on
            if cut or (held and held[-1][0][-1] != files[0]):
                held.append((files[:cut], rings[:cut]))
                yield out(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((files[cut:], rings[cut:]))
        if held:
            yield out(*(np.concatenate(x) for x in zip(*held)))
    return step


def near_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all ``bits`` within ``max_distance`` bits of each other.

    Fingerprints must be distinct.  Not every close pair appears, but any two
    close fingerprints are joined by a path of links.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}: the files hold no wider links")
    return (_files(fingerprints).repartition("file").sortWithinPartitions("file", "ring")
            .mapInArrow(_linking(max_distance), "a long, b long").distinct())


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE, *,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included.  Texts without words (null ones too) share fingerprint zero.
    Repeated rows come back as often as given; a null doc_id is never a
    group's id unless the group has no other.  An empty table gives no rows.
    """
    prints = cut_lineage(document_fingerprints(docs, shingle_words, doc_id=doc_id, text=text))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("smallest"))
    components = connected_components(near_fingerprints(distinct.select("bits"), max_distance))
    placed = distinct.join(components.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "smallest", F.coalesce("component", "bits").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = placed.join(smallest, "component").select("bits", "component_id")
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE, *,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate group."""
    groups = simhash_groups(docs, shingle_words, max_distance, doc_id=doc_id, text=text)
    stays = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("__stays")).distinct()
    return docs.join(stays, docs[doc_id].eqNullSafe(stays["__stays"]), "left_semi")
