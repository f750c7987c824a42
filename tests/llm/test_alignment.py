"""Tokenizer alignment against a direct version that compares every pair of tokens."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["", " ", "  two  spaces ", "\n\nline\n next\t tab \n", "<|endoftext|> </s><s>", "can't WON'T 12345 ::: --", "ünï 漢字 🎉🎉",
       "nul\x00 \x1c fs\x1f", "a  b　c   d", "a ▁ piece ▁▁mark", "é ﬁ ½", "x" * 300, "the cat sat"]


def direct(texts):
    """Per text (n_a, n_b, groups, links), tokenized whole, with links found by comparing all tokens."""
    a_tokenizer, b_tokenizer = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_tokenizer.encode_special_tokens = True
    byte_of = alignment._byte_characters()
    for text in texts:
        a = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_tokenizer.encode(text) if text else []
        parts = [[bytes(byte_of[c] for c in a_tokenizer.id_to_token(i)) for i in a],
                 [alignment._piece_bytes(b_tokenizer.id_to_piece(i)) for i in b]]
        if not text or any(b"".join(part) != f" {text}".encode() for part in parts):
            yield 0, 0, "", []
            continue
        spans = [[(sum(map(len, part[:i])), sum(map(len, part[:i + 1]))) for i in range(len(part))] for part in parts]
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1])
                 if s < f and t < e]
        shared, groups = {e for _, e in spans[0]} & {e for _, e in spans[1]}, []
        for end in sorted(shared):
            start = max((e for e in shared if e < end), default=0)
            groups.append("|".join(",".join(str(i) for i, (s, _) in zip(ids, span) if start <= s < end)
                                   for ids, span in zip((a, b), spans)))
        yield len(a), len(b), ";".join(groups), links


def odd_texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choices(["the", " ", "  ", "\n", "Straße", "▁", "12", ",", "'s", "漢", "\t", "wörld"], k=40))
             for _ in range(60)]
    return ODD + mixed


@pytest.mark.parametrize("run", [1, 256])
def test_every_text_equals_the_direct_version(monkeypatch, run):
    monkeypatch.setattr(alignment, "RUN", run)
    texts = odd_texts()
    found = list(alignment.Aligner(*FILES).texts(texts))
    for text, (n_a, n_b, n_groups, n_links, groups, links), expected in zip(texts, found, direct(texts), strict=True):
        assert (n_a, n_b, groups, n_links) == (*expected[:3], len(expected[3])), text
        assert n_groups == (groups.count(";") + 1 if groups else 0)
        assert links == alignment.np.array(sorted(a << 32 | b for a, b in expected[3]), "q").tobytes()


@pytest.mark.parametrize("sent_pairs", [1 << 22, 40])
def test_measures_of_documents(spark, monkeypatch, sent_pairs):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent_pairs)
    texts = [None, *ODD, "the cat sat", "the cat", "the cat sat on the mat"]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(1, "", "x", 1), (None, "the cat", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_id string, copies int")
    aligned = alignment.cut_lineage(alignment.align_texts(docs, *FILES))
    found = alignment.measures_of_documents(docs, alignment.measure_texts(aligned)).collect()

    links = [expected[3] for expected in direct([row[1] for row in rows])]
    documents = Counter(pair for pairs in links for pair in set(pairs))
    best = {a: max(n for (x, _), n in documents.items() if x == a) for a, _ in documents}
    expected = [(row[0], len(pairs), sum(documents[pair] == best[pair[0]] for pair in pairs),
                 sum(documents[pair] for pair in pairs)) for row, pairs in zip(rows, links)]
    assert sorted(map(str, expected)) == sorted(
        str((r.doc_id, r.n_links, r.n_best, r.count_sum)) for r in found)


def test_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_texts(docs, *FILES)
    assert alignment.measures_of_documents(docs, alignment.measure_texts(aligned)).count() == 0
