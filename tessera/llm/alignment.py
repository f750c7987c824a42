"""Alignment of two tokenizers over a corpus: which of their tokens cover the same text.

A byte-level tokenizer (A) and a sentence-piece model (B) cut the same bytes
differently.  Where tokens of both end at one place, they close a group; two
tokens whose byte ranges overlap are linked.  How many documents link a pair of
ids tells which B token usually stands for an A token.

Documents are shuffled by their full text, each distinct text is tokenized and
aligned once, and its pairs count as often as the text occurs.  The measures then
join back to the documents by the text's digest.

Both tokenizers always cut before a single space between two visible characters.
So texts are aligned piece by piece between such spaces, and a piece that many
texts share is aligned once for all of them.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.session import cut_lineage

# workers get this module's functions with the tasks and need no installed library
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
#: Ends of a written id: within a side, before the B side, before the next group, after a piece.
SEPARATORS = ",|;\n"
#: Texts that a task aligns together: each distinct piece of them is tokenized once.
TEXTS_AT_ONCE = 300
#: Pieces that go to the tokenizers as one text.
RUN = 256
#: Id pairs that a task counts before it hands them on, and pairs sent to every task at once (about 70 MB).
COUNTED_PAIRS = 1 << 21
SENT_PAIRS = 1 << 22
#: A pair of ids is one number: the A id in the upper half, the B id in the lower half.
ID_BITS = 32

ALIGNED = "text_id string, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


def _byte_characters() -> dict[str, int]:
    """The bytes that the characters of byte-level vocabularies stand for.

    Printable Latin-1 characters stand for themselves, the characters from
    U+0100 on for the other bytes in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    """The text of a sentence piece: ``<0x0A>`` is one byte, U+2581 a space."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(SPACE, " ").encode()


def _spans(counts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the chosen spans' members, where spans of ``counts`` members lie end to end; and their bounds."""
    sizes = counts[chosen]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = (np.cumsum(counts) - counts)[chosen]
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1]), bounds


class Aligner:
    """Aligns texts by two tokenizers."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        # Spark runs a task per core already; the tokenizer's own threads would each keep memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        byte_of = _byte_characters()
        known = {i: bytes(map(byte_of.__getitem__, token)) for token, i in
                 self.a.get_vocab(with_added_tokens=False).items() if all(c in byte_of for c in token)}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = [known.get(i, b"") for i in range(max(known) + 1)]
        self.bytes_b = list(map(_piece_bytes, pieces))
        self.sizes = [np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b)]
        self.ids = max(map(len, self.sizes))
        self.written = [f"{i}{end}" for end in SEPARATORS for i in range(self.ids)]
        settings = json.loads(self.a.to_str())
        splits = settings["pre_tokenizer"] or {}
        separate = (splits.get("type") == "ByteLevel" and splits.get("use_regex") and not settings["normalizer"]
                    and not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces))
        self.cut = re.compile(r"(?<=\S) (?=\S)").split if separate else lambda text: [text]

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All A ids and all B ids of the texts that both tokenizers give back, and which texts those are."""
        in_a = [found.ids for found in self.a.encode_batch_fast([f" {text}" for text in texts],
                                                                add_special_tokens=False)]
        in_b = self.b.encode(texts, num_threads=1)
        of_a, of_b = self.bytes_a.__getitem__, self.bytes_b.__getitem__
        whole = [b"".join(map(of_a, a)) == f" {text}".encode() == b"".join(map(of_b, b))
                 for text, a, b in zip(texts, in_a, in_b)]
        a, b = (np.array(list(chain.from_iterable(compress(ids, whole))), np.int64) for ids in (in_a, in_b))
        return a, b, np.array(whole, bool)

    def align(self, pieces: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Per piece: A tokens, B tokens, groups and links; the groups as text; and all links in order.

        Pieces that are empty or have white space at an end come last; they can't be joined to others.
        A piece that either tokenizer can't give back has -1 A tokens, and no groups or links.
        Between two neighbouring token ends lies exactly one A token and one B
        token, and two tokens that overlap do so between one such pair of ends.
        """
        joined = sum(piece == piece.strip() != "" for piece in pieces)
        runs = [" ".join(pieces[at:min(at + RUN, joined)]) for at in range(0, joined, RUN)]
        a, b, whole = self._tokens(runs + pieces[joined:])
        if not whole.all():  # tell the pieces at fault from the others
            a, b, whole = self._tokens(pieces)
        else:
            whole = np.ones(len(pieces), bool)
        kept = list(compress(pieces, whole))
        ends_a, ends_b = (np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b)))
        bounds = np.cumsum([len(piece.encode()) + 1 for piece in kept], dtype=np.int64)
        marks = np.zeros(1 + (bounds[-1] if kept else 0), np.uint8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        ends = np.flatnonzero(marks)
        last_a, last_b = marks[ends_a] == 3, marks[ends_b] == 3  # the last tokens of their groups
        marked = marks[ends]
        links = (a[np.cumsum(marked != 2) - (marked != 2)] << ID_BITS | b[np.cumsum(marked > 1) - (marked > 1)])
        # every group writes its A tokens, then its B tokens
        until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.concatenate([[0], until_b])[group_a]] = a + self.ids * last_a
        counts = np.array([np.searchsorted(places, bounds, "right")
                           for places in (ends_a, ends_b, ends[marked == 3], ends)])
        kind = 2 * last_b
        kind[counts[1] - 1] = 3
        written[np.arange(len(b)) + until_a[group_b]] = b + self.ids * kind
        groups = iter("".join(map(self.written.__getitem__, written.tolist())).split(SEPARATORS[3]))
        measures = np.zeros((len(pieces), 4), np.int64)
        measures[~whole, 0] = -1
        measures[whole] = np.diff(counts, prepend=0).T
        return measures, [next(groups) if good else "" for good in whole], links

    def texts(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, bytes]]:
        """n_a, n_b, n_groups, n_links, groups and the sorted links of each text."""
        cut = [self.cut(text) for text in texts]
        distinct = sorted(dict.fromkeys(chain.from_iterable(cut)),
                          key=lambda piece: piece == "" or piece != piece.strip())
        number = {piece: i for i, piece in enumerate(distinct)}
        measures, groups, links = self.align(distinct)
        order = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64)
        places, bounds = _spans(measures[:, 3], order)
        links, start = links[places], 0
        for text, pieces in zip(texts, cut):
            end = start + len(pieces)
            chosen, found = order[start:end], np.sort(links[bounds[start]:bounds[end]])
            start, sizes = end, measures[chosen]
            if text and sizes[:, 0].min() >= 0:
                yield *sizes.sum(0).tolist(), ";".join(map(groups.__getitem__, chosen.tolist())), found.tobytes()
            else:
                yield 0, 0, 0, 0, "", b""


def _align_texts(byte_tokenizer: str, piece_model: str):
    """Arrow step: the alignment of each text."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(byte_tokenizer, piece_model)
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                columns = list(zip(*aligner.texts(part["text"].to_pylist())))
                yield pa.RecordBatch.from_arrays(
                    [part["text_id"], part["copies"], *(pa.array(column, pa.int64()) for column in columns[:4]),
                     pa.array(columns[4], pa.string()), pa.array(columns[5], pa.binary())],
                    ["text_id", "copies", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
    return step


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: str, *, text: str = "text") -> DataFrame:
    """One row per distinct text: its digest, copies, counts, groups and links.

    Null texts have no row.  An empty text, and one that either tokenizer can't
    give back byte by byte, has no tokens: zeros, no groups and no links.
    """
    texts = docs.select(F.col(text).alias("text")).dropna().groupBy("text").agg(F.count("*").alias("copies"))
    return (texts.select(F.sha2("text", 256).alias("text_id"), "copies", "text")
            .mapInArrow(_align_texts(byte_tokenizer, piece_model), ALIGNED))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs with the sum of their counts."""
    pairs, counts = (np.concatenate(column) for column in zip(*parts))
    known, places = np.unique(pairs, return_inverse=True)
    totals = np.zeros(len(known), np.int64)
    np.add.at(totals, places, counts)
    return known, totals


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow step: in how many documents of the task each pair is linked."""
    held = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    waiting = 0
    for batch in batches:
        for links, copies in zip(batch["links"], batch["copies"].to_pylist()):
            pairs = np.frombuffer(links.as_py(), np.int64)
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            held.append((pairs, np.full(len(pairs), copies)))
            waiting += len(pairs)
            if waiting > COUNTED_PAIRS:
                held, waiting = [_merged(held)], 0
                if len(held[0][0]) > COUNTED_PAIRS:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, held.pop())), ["pair", "documents"])
                    held = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    yield pa.RecordBatch.from_arrays(list(map(pa.array, _merged(held))), ["pair", "documents"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents, is_best): documents that link each pair, and whether no B token does better for the A id."""
    counts = (aligned.select("links", "copies").mapInArrow(_count_pairs, "pair long, documents long")
              .groupBy("pair").agg(F.sum("documents").alias("documents")))
    of_a = Window.partitionBy(F.shiftright("pair", ID_BITS))  # at most one row per B id
    return counts.withColumn("is_best", F.col("documents") == F.max("documents").over(of_a))


def _add_measures(table):
    """Arrow step: adds the counts of the pairs in a broadcast table to the texts' measures."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, is_best = table.value
        for batch in batches:
            sums = []
            for links in batch["links"]:
                found = np.frombuffer(links.as_py(), np.int64)
                places = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
                places = places[pairs[places] == found] if len(pairs) else places[:0]
                sums.append((int(is_best[places].sum()), int(documents[places].sum())))
            for name, added in zip(("n_best", "count_sum"), np.array(sums, np.int64).reshape(-1, 2).T):
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, name, pa.array(batch[name].to_numpy() + added))
            yield batch
    return step


def measure_texts(aligned: DataFrame) -> DataFrame:
    """The aligned texts (each read twice: pass a written table) with ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is its A id's most common one, ties
    included; ``count_sum`` adds the documents of every link's pair.  The pair
    counts are sent to all tasks in tables of about ``SENT_PAIRS`` pairs, one
    after the other; both measures are sums over pairs.
    """
    counts = cut_lineage(pair_counts(aligned))
    tables = counts.count() // SENT_PAIRS + 1
    measured = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in range(tables):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(tables)) == number).toArrow().sort_by("pair")
        table = aligned.sparkSession.sparkContext.broadcast(
            tuple(rows[name].to_numpy() for name in ("pair", "documents", "is_best")))
        if number:
            measured = cut_lineage(measured)
        measured = measured.mapInArrow(_add_measures(table), measured.schema)
    return measured.drop("links")


def measures_of_documents(docs: DataFrame, measured: DataFrame, *, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Every document, repeated rows included, with the measures of its text; a null text has zeros."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.sha2(text, 256).alias("text_id"))
    counts = {name: 0 for name, kind in measured.drop("copies").dtypes if kind == "bigint"}
    texts = {name: "" for name, kind in measured.drop("text_id").dtypes if kind == "string"}
    return rows.join(measured.drop("copies"), "text_id", "left").drop("text_id").fillna(counts | texts)
