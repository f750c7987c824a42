"""Exact and near duplicates against brute-force versions on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm import exact_dedup, simhash
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string"


def odd_documents():
    """Nulls, blanks, copies that differ in white space, a text of several chunks, a repeated row."""
    long_text = "".join(random.Random(5).choices("ab \n", k=3000))
    texts = ["a b", "a  b", "a\tb", "a b ", None, "", " ", "b a", long_text, long_text.replace("\n", " "),
             long_text[:-1] + "c", "ünï cödé", "ünï\n\ncödé"]
    rows = [(number, text, None) for number, text in enumerate(texts)]
    return [*rows, (7, "b a", None), (None, "a b", "x"), (None, "only here", None)]


def expected_groups(rows):
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {(doc_id, hashlib.sha256(text.encode()).hexdigest()):
            (min((i for i in ids if i is not None), default=None), len(ids))
            for text, ids in groups.items() for doc_id in ids}


@pytest.mark.parametrize(("chunk_bytes", "moduli"), [
    (1 << 18, exact_dedup.MODULI), (100, exact_dedup.MODULI),
    (100, (1, 1)),  # every fingerprint is equal, so only the comparison tells texts apart
])
def test_exact_groups_equal_brute_force(spark, chunk_bytes, moduli):
    rows = [*odd_documents(), (20, "xyz", None), (21, "xyy", None), (22, "xyz", None), (23, "xyy", None)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA), chunk_bytes, moduli).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in found} == expected_groups(rows)
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_fingerprints_compose():
    data = bytes(range(256)) * 3
    powers = [exact_dedup._powers(base, m, len(data)) for base, m in zip(exact_dedup.BASES, exact_dedup.MODULI)]
    whole = exact_dedup.chunk_fingerprint(data, 0, powers)
    parts = [exact_dedup.chunk_fingerprint(data[a:b], len(data) - b, powers) for a, b in ((0, 100), (100, 768))]
    assert whole == [(x + y) % m for x, y, m in zip(*parts, exact_dedup.MODULI)]


def test_dropping_exact_duplicates_keeps_one_row_each(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    normal = kept.select(exact_dedup.normalised(F.col("text")).alias("t"))
    assert kept.count() == normal.distinct().count() == docs.select(
        exact_dedup.normalised(F.col("text")).alias("t")).distinct().count()
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def plain_fingerprint(text, shingle_words=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b c", "a b c d e f g", "É É\x85x y z a"])
def test_fingerprint_of_texts(text):
    assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)


def components_of(values, limit):
    groups = {v: {v} for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= limit and groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                for v in merged:
                    groups[v] = merged
    return {frozenset(g) for g in groups.values() if len(g) > 1}


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_links_connect_exactly_the_close_fingerprints(spark, limit):
    rng = random.Random(limit)
    centres = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(8)}
    # one file with more fingerprints than are compared pair by pair
    values |= {(rng.getrandbits(12) << 36) | 7 for _ in range(120)}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"), limit)
    found = {}
    for node, component in connected_components(links).collect():
        found.setdefault(component, set()).add(node % 2**64)
    assert {frozenset(g) for g in found.values()} == components_of(sorted(values), limit)


def test_simhash_groups_and_stage(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base + " end", "x"), (4, "other words here", None), (9, None, None), (8, " ", None),
            (5, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = simhash.simhash_groups(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (4, 4), (5, 3), (5, 3), (8, 8), (9, 8)]
    assert {r.fingerprint for r in found if r.doc_id in (8, 9)} == {"0" * 16}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 8]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id as x", "id + 1 as y").union(
        spark.createDataFrame([(900, 901), (901, 900), (950, 950), (None, 1)], "x long, y long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}
