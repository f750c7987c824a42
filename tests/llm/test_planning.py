"""Packing, mixing and url rules against direct versions."""

import os
import random
import re
import zlib
from bisect import bisect_left, insort

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import cascade, url_rules
from tessera.llm.mixing import apportion, mix_sources, mixed_documents
from tessera.llm.packing import pack, plan_slots, tokenized_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, capacity):
    free, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(free, length)
        room = free.pop(at) if at < len(free) else capacity
        opened += room == capacity
        insort(free, room - length)
    return opened


@pytest.mark.parametrize(("capacity", "count", "longest"), [(10, 50, 10), (50, 500, 20), (2048, 3000, 2048)])
def test_plan_equals_best_fit_over_documents(capacity, count, longest):
    rng = random.Random(capacity)
    lengths = [min(longest, 1 + int(rng.expovariate(4 / longest))) for _ in range(count)]
    histogram = {length: lengths.count(length) for length in set(lengths)}
    placed = {}
    for length, first, last, sequence, each, offset in plan_slots(histogram, capacity):
        for number in range(last - first + 1):
            placed.setdefault(sequence + number // each, []).append((offset + number % each * length, length))
    assert sum(map(len, placed.values())) == count and len(placed) == best_fit(lengths, capacity)
    for slots in placed.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= capacity


def test_pieces_give_back_the_tokenizer_ids(spark):
    # odd texts, made up: no words, control strings, letters beyond ASCII, one longer than a sequence
    texts = [None, "", "It's 12,5% of <|endoftext|>x", "ÀÉß ÑANDÚ naïve's", "日本語 テキスト ΑΣ", "a b\x85c \xa0 d́", "word " * 90]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = pack(tokenized_pieces(docs, TOKENIZER, 32), 32).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for number, text in enumerate(texts):
        pieces = [r for r in found if r.doc_id == number]
        ids = b"".join(bytes(r.ids) for r in pieces)
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert memoryview(ids).cast("I").tolist() == expected
        assert [r.start for r in pieces] == list(range(0, len(expected), 32))
    short = tokenized_pieces(docs, TOKENIZER, 32, token_bytes=2).agg(F.sum(F.length("ids"))).first()[0]
    assert short * 2 == sum(len(r.ids) for r in found)
    assert pack(tokenized_pieces(docs.limit(0), TOKENIZER)).count() == 0
    assert zlib.crc32(found[0].ids) == zlib.crc32(bytes(4))


@pytest.mark.parametrize(("rows", "seats"), [(1, 5), (5, 7), (20, 1000), (20, 3), (4, 0)])
def test_apportionment_goes_to_the_highest_quotients(spark, rows, seats):
    rng = random.Random(rows)
    votes = [rng.randint(0, 1000) + n / 100 for n in range(rows)]
    quotas = [0] * rows
    for _ in range(seats):
        best = max(range(rows), key=lambda n: votes[n] / (2 * quotas[n] + 1))
        quotas[best] += 1
    units = spark.createDataFrame([(n, v, seats) for n, v in enumerate(votes)], "unit int, votes double, seats int")
    assert [r.quota for r in apportion(units, "votes", "seats").orderBy("unit").collect()] == quotas


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    sizes = {"a": 40, "b": 400, "c": 30, None: 200, "empty": 1}
    rows = [(f"{s} {n}", "" if s == "empty" else " ".join(["w"] * rng.randint(1, 90)) + " ", s, "clash")
            for s, count in sizes.items() for n in range(count)] + [("null", None, "a", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string, size string")
    mixed = mix_sources(docs, shard_words=2000).select(
        "doc.source", "doc.doc_id", "size", "source_size", "target", (F.col("laps") * F.col("size") + F.col("part")).alias("taken"))
    found = mixed.collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r["size"] for r in found)
    total = sum(words(text) for _, text, _, _ in rows)
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert sum(r.taken for r in found if r.source == source) == pytest.approx(target, rel=0.02, abs=2)
        assert target <= 3 * sum(r["size"] for r in found if r.source == source)
    assert sorted(map(str, found)) == sorted(map(str, mixed.collect()))
    documents = mixed_documents(docs, shard_words=2000)
    assert documents.columns == docs.columns
    assert sum(words(r.text) for r in documents.collect()) == sum(r.taken for r in found)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_mix_of_nothing(spark, texts):
    docs = spark.createDataFrame([(1, t, "s") for t in texts], "doc_id long, text string, source string")
    assert mix_sources(docs).where("laps > 0 or part > 0").count() == 0
    assert mix_sources(docs).count() == len(texts) and mixed_documents(docs).count() == 0


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de": "block", "org/fr/": "allow", "a.org/": "block"}


def plain_verdict(url):
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [rule for rule in RULES if ("." + host).endswith("." + rule.split("/")[0])
            and path.startswith(rule[rule.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_url_rules_equal_brute_force(spark):
    hosts = ["net", "x.NET", "example.net", "m.example.net", "notexample.net", "example.com", "a.org", "b.a.org", "", "É.org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ["", "/", "/en/x", "/en", "/de/1?u=http://a.org/", "/fr/#x", "?/en/"]]
    urls += [None, "", "net/", "x://y://z.net/", "http://a.org/"]
    pages = spark.createDataFrame(enumerate(urls), "page_id long, url string")
    rules = spark.createDataFrame([*RULES.items(), (None, "block")], "rule string, verdict string")
    found = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [plain_verdict(url) for url in urls]
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_long_rule_lists_are_joined_with_the_same_result(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://a.org/fr/")], "page_id long, url string")
    rules = spark.createDataFrame(list(RULES.items()), "rule string, verdict string")
    found = sorted(url_rules.judge_urls(pages, rules).collect())
    monkeypatch.setattr(url_rules, "MAX_FILTER_BITS", 0)
    assert sorted(url_rules.judge_urls(pages, rules).collect()) == found


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    monkeypatch.setattr(cascade, "BITS_PER_KEY", 4)  # many mistakes, so many levels
    keys = spark.range(20_000).selectExpr("concat('key ', id) as key", "id % 7 = 0 as listed")
    levels = cascade.build_cascade(keys.where("listed"), keys.where("not listed"))
    assert len(levels) > 2
    assert keys.where(cascade.in_cascade(levels, F.col("key")) != F.col("listed")).count() == 0


def test_mixing_keeps_columns_with_dots_in_their_names(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 7)], "doc_id long, text string, source string, `n.chars` int")
    found = mixed_documents(docs)
    assert found.columns == docs.columns and {row["n.chars"] for row in found.collect()} == {7}
