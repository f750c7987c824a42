"""Near copies by shingle sets against a version that compares all pairs."""

import random
import re

import numpy as np
import pytest

from tessera.llm import jaccard_join as jj

SCHEMA = "doc_id long, text string, node string, size int"


def made_texts(seed):
    """Groups of edited copies, chains, texts around one long passage, short and blank texts."""
    rng = random.Random(seed)

    def words(n):
        return [f"w{rng.randrange(4000)}" for _ in range(n)]

    passage = words(150)
    texts = [None, "", " \n", "one", "One  TWO", "one two", "a b c", "a B\tc", "x " * 50, "x " * 51]
    for size in (12, 60, 200):
        for _ in range(4):
            base = words(size)
            for _ in range(rng.randint(1, 12)):
                texts.append(" ".join(base))
                base = list(base)
                for _ in range(rng.randint(0, max(1, size // 60))):
                    base[rng.randrange(size)] = f"w{rng.randrange(4000)}"
    hub = words(300)
    for _ in range(40):  # near the hub, but not always near each other
        copy = list(hub)
        for place in rng.sample(range(300), rng.randint(1, 6)):
            copy[place] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(passage + words(rng.choice([4, 10, 18, 40]))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def expected(rows, shingle_words, percent):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        count = min(shingle_words, len(words))
        sets.append({tuple(words[i:i + count]) for i in range(len(words) - count + 1)} if words else set())
    groups = [{i} for i in range(len(rows))]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and groups[i] is not groups[j]:
                merged = groups[i] | groups[j]
                for k in merged:
                    groups[k] = merged
    return sorted(str((rows[i][0], len(s), min((rows[k][0] for k in groups[i] if rows[k][0] is not None), default=None)))
                  for i, s in enumerate(sets))


@pytest.mark.parametrize(("shingle_words", "percent", "worthwhile"), [(3, 90, 0.25), (5, 80, 1.0), (1, 60, 0.0)])
def test_groups_equal_all_pairs(spark, monkeypatch, shingle_words, percent, worthwhile):
    monkeypatch.setattr(jj, "WORTHWHILE", worthwhile)
    rows = [(i, text, None, None) for i, text in enumerate(made_texts(percent))]
    rows += [rows[20], rows[21], (None, rows[22][1], "x", 1), (None, "nobody else", None, None)]
    found = jj.jaccard_groups(spark.createDataFrame(rows, SCHEMA), shingle_words, percent).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found) == expected(rows, shingle_words, percent)


def test_similar_sets_share_the_matches_they_ask_for():
    rng = np.random.default_rng(2)
    chosen = set()
    for trial in range(300):
        shared = rng.integers(0, 1 << 63, rng.integers(20, 200), np.uint64)
        spare = len(shared) // 20
        sets = [np.unique(np.append(shared, rng.integers(0, 1 << 63, spare, np.uint64))) for _ in range(2)]
        common = trial % 3 * 50.0
        counts = [(shingles % np.uint64(7)).astype(float) + common for shingles in sets]
        (one, a), (other, b) = (jj.choose_prefix(s, c, 1.0, 90) for s, c in zip(sets, counts))
        assert len(np.intersect1d(a, b)) >= min(one, other)
        chosen |= {one, other}
    assert len(chosen) > 2


def test_similar_sets_share_as_many_part_keys_as_they_ask_for():
    """Pairs at the limit, of one size or as unlike in size as similar sets can be."""
    rng = np.random.default_rng(3)
    chosen = set()
    for trial in range(600):
        shared = np.unique(rng.integers(0, 1 << 64, rng.integers(1, 400), np.uint64))
        spare = len(shared) // 9  # shared / (shared + spare) is at least 0.9
        more = rng.integers(0, 1 << 64, spare, np.uint64)
        cut = spare // 2 if trial % 2 else 0
        sets = [np.unique(np.append(shared, part)) for part in (more[:cut], more[cut:])]
        (one, a), (other, b) = (jj.part_keys(s, 90) for s in sets)
        if len(sets[0]) != len(sets[1]) or not np.array_equal(*sets):
            assert len(np.intersect1d(a, b)) >= min(one, other) >= 1
        chosen |= {one, other}
    assert len(chosen) > 5


def test_usual_phrases_bring_no_candidates(spark, monkeypatch):
    """Texts of few different words share most shingles with some others, but are not similar."""
    rng, stored = random.Random(5), []

    def count_rows(df):
        kept = cut_lineage(df)
        stored.append(kept.count())
        return kept

    cut_lineage = jj.cut_lineage
    monkeypatch.setattr(jj, "cut_lineage", count_rows)
    rows = [(i, " ".join(rng.choice("abcdefghijkl") for _ in range(200)), None, None) for i in range(200)]
    found = jj.jaccard_groups(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i) for i in range(200)}
    assert max(stored) == 200


def test_empty_table(spark):
    assert jj.jaccard_groups(spark.createDataFrame([], SCHEMA)).count() == 0
