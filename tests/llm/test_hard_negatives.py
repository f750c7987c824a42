"""Hard negatives against a version that scores all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, length int"


def made_rows(seed, n=400):
    """Close copies, ties, zeros, different lengths, and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(n):
        kind = i % 5
        vector = (centres[i % 12] + rng.normal(size=8) * (0.02 if kind < 3 else 1)) * (3 if kind == 4 else 1)
        rows.append((i, (vector if i % 37 else vector * 0).tolist(), int(rng.integers(0, 4)), None, None))
    rows += [(n + i, rows[3][1], i % 3, "x", 1) for i in range(20)]
    rows += [(900, None, 1, None, None), (901, [1.0, None], 1, None, None), (902, [math.nan] * 8, 1, None, None),
             (903, [math.inf] * 8, 2, None, None), (904, [1.0] * 8, None, None, None), (905, [0.5, 2.0], 1, None, None),
             (906, [], 1, None, None), (None, [1.0] * 8, 1, None, None)]
    random.Random(seed).shuffle(rows)
    return rows


def expected(rows, every):
    known = {i: (label, [math.floor(256 * float(np.float32(x))) for x in vector]) for i, vector, label, *_ in rows
             if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)}
    found = []
    for anchor, (label, vector) in known.items():
        if anchor % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i) for i, (_, other) in known.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in scores if known[i][0] == label][:5]:
            fits = [(-s, i) for s, i in scores if known[i][0] != label and 50 * score <= -100 * s <= 95 * score][:3]
            found += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize(("bucket_rows", "dense"), [(1 << 14, 1 / 16), (64, 1.0), (50, 0.0)])
def test_equals_all_pairs(spark, monkeypatch, bucket_rows, dense):
    monkeypatch.setattr(hn, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(hn, "DENSE", dense)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 30)
    monkeypatch.setattr(hn, "FIRST_ROWS", 40)
    rows = made_rows(bucket_rows)
    vectors = hn.scaled_vectors(spark.createDataFrame(rows + rows[:30], SCHEMA))
    found = hn.hard_negatives(vectors, F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_feasible_ranges_hold_every_close_direction():
    rng = np.random.default_rng(1)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in rng.normal(size=(2, 2000, 3)))
    low, high = hn.feasible(a, (a * b).sum(1)[:, None])
    assert ((b >= low) & (b <= high)).all()


def test_no_rows_without_vectors(spark):
    vectors = hn.scaled_vectors(spark.createDataFrame([], SCHEMA))
    assert hn.hard_negatives(vectors, F.col("id") >= 0).count() == 0
