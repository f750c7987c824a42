"""URL rules looked up in Bloom filter cascades.

A rule is a host and a path, written together like ``example.com/de/``.  It
fits its host and all subdomains, if the url's path starts with the rule's.  So
the rules that can fit a url are few and known: its host's suffixes joined to
its path's beginnings.  These are its keys.

Whether a key is a rule is answered by Bloom filter cascades over all keys of
the corpus: without a join, and without error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.cascade import BITS_PER_KEY, MAX_FILTER_BITS, build_cascade, in_cascade
from tessera.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All rules that could fit: host suffixes joined to path beginnings of the lengths that rules have."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))
    paths = F.transform(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)),
                        lambda n: F.substring(path, F.lit(1), n))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def judge_urls(pages: DataFrame, rules: DataFrame, *, page_id: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Per row of ``pages``: page_id, host, path, the longest fitting rule and its verdict.

    ``rules`` has columns ``rule`` and ``verdict`` (``allow`` or ``block``); a
    rule given twice with both verdicts blocks.  Urls that no rule fits get
    ``otherwise`` and a null rule; so do null urls and those without ``://``.
    Repeated rows are judged each; no rules fit nothing.
    """
    listed = cut_lineage(rules.dropna().groupBy(F.col("rule").alias("key"))
                         .agg((F.max("verdict") == "block").alias("blocks")))
    path_length = F.length("key") - F.length(F.substring_index("key", "/", 1))
    lengths = [row[0] for row in listed.select(path_length).distinct().collect()]  # few: path lengths
    host, path = url_parts(F.col(url))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"),
                        host.alias("host"), path.alias("path"))
    keyed = urls.select("*", F.explode_outer(_keys(F.col("host"), F.col("path"), lengths)).alias("key"))
    if listed.count() * BITS_PER_KEY <= MAX_FILTER_BITS:
        universe = keyed.select("key").dropna().distinct()
        known = cut_lineage(universe.join(listed, "key", "left"))
        is_rule = build_cascade(known.where("blocks is not null"), known.where("blocks is null"))
        is_block = build_cascade(known.where("blocks"), known.where("not blocks"))
        found = keyed.withColumn("fits", in_cascade(is_rule, F.col("key"))).withColumn(
            "blocks", in_cascade(is_block, F.col("key")))
    else:
        found = keyed.join(listed, "key", "left").withColumn("fits", F.col("blocks").isNotNull())
    longest = F.max(F.when(F.col("fits"), F.struct(F.length("key"), F.length(F.substring_index("key", "/", 1)),
                                                   "key", "blocks")))
    return (found.groupBy("row", "page_id", "host", "path").agg(longest.alias("best"))
            .select("page_id", "host", "path", F.col("best.key").alias("rule"),
                    F.when(F.col("best").isNull(), F.lit(otherwise))
                    .when(F.col("best.blocks"), "block").otherwise("allow").alias("verdict")))
