"""Licence scans: passages compared with licence templates by Dice's coefficient.

A passage is a line, or a paragraph of several lines.  Passage and template
are lower-cased, reduced to words, and compared by their pairs of neighbouring
words: ``2 * shared / (pairs of one + pairs of the other)``, where a repeated
pair counts as often as both have it.  Two passages can only reach a
similarity ``s`` if neither has more than ``(2 - s) / s`` times the pairs of
the other, so most passages and templates are ruled out by size before any
pair is compared.

Licences inside longer passages are found by windows as long as a template.
They begin where they align one of its rarer word pairs with the text, and every
similar window has such a pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.license_templates import TEMPLATES
from tessera.session import cut_lineage

SIMILARITY = 0.8


def _pair_list(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def word_pairs(text: str) -> Counter:
    """The neighbouring words of a template, with how often each pair occurs."""
    return Counter(_pair_list(text))


def _count(part: Column, character: str) -> Column:
    return F.length(part) - F.length(F.replace(part, F.lit(character), F.lit("")))


def _passages(plain: Column, fewest: float, most: float) -> Column:
    """Lines, and paragraphs of two lines or more, that have ``fewest`` to ``most`` word pairs.

    ``plain`` holds words, single spaces and line breaks; a passage has a pair per space.
    """
    lines = F.transform(F.split(plain, "\n"), lambda part: F.trim(part))
    # a line break may stand between two spaces, so a longer paragraph is surely too long
    paragraphs = F.filter(F.split(plain, r"\n ?\n"), lambda part: F.contains(part, F.lit("\n"))
                          & (_count(part, " ") - 2 * _count(part, "\n") <= most))
    joined = F.transform(paragraphs, lambda part: F.trim(F.regexp_replace(part, r"[ \n]+", " ")))
    return F.filter(F.concat(lines, joined), lambda part: _count(part, " ").between(fewest, most))


def _anchors(pairs: Counter, factor: float) -> list[str]:
    """Word pairs of a template of which every similar passage has one or more; long ones are rarer in other texts."""
    missing, found = pairs.total() - pairs.total() / factor, []
    for pair in sorted(pairs, key=lambda pair: (-len(pair), pair)):
        found.append(pair)
        missing -= pairs[pair]
        if missing < -1e-9:
            break
    return found


def _pairs(words: Column) -> Column:
    """Neighbouring words, joined by a space."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), count), F.slice(words, F.lit(2), count),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def _similar(passages: DataFrame, index: DataFrame, similarity: float) -> DataFrame:
    """The passages (row, doc_id, place, passage) like a template, with the best one."""
    factor = (2 - similarity) / similarity
    passage = ["row", "doc_id", "place", "passage"]
    shared = (passages.select(*passage, F.explode(_pairs(F.split("passage", " "))).alias("pair"))
              .join(F.broadcast(index), "pair")
              .withColumn("size", _count(F.col("passage"), " "))
              .where((F.col("template_size") <= F.col("size") * factor)
                     & (F.col("size") <= F.col("template_size") * factor))
              .groupBy(*passage, "size", "template", "license", "template_size", "pair", "times").count()
              .groupBy(*passage, "size", "template", "license", "template_size")
              .agg(F.sum(F.least("count", "times")).alias("shared")))
    dice = 2.0 * F.col("shared") / (F.col("size") + F.col("template_size"))
    return (shared.withColumn("similarity", dice).where(F.col("similarity") >= similarity)
            .groupBy(*passage).agg(F.max(F.struct("similarity", "license")).alias("best"))
            .select(*passage, "best.license", "best.similarity"))


def _rest(plain: Column, found: Column) -> Column:
    """The words of a text without its paragraphs and lines in ``found``; a sign stands for each."""
    def without(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.when(
            F.array_contains(found, F.trim(F.regexp_replace(part, r"[ \n]+", " "))), F.lit("|")).otherwise(part))

    paragraphs = F.array_join(without(F.split(plain, r"\n ?\n")), "\n")
    lines = F.array_join(without(F.split(paragraphs, "\n")), " ")
    return F.split(F.trim(F.regexp_replace(lines, " +", " ")), " ")


def _apart(windows: DataFrame) -> DataFrame:
    """Of overlapping windows of a row the most similar one, of equals the longest."""
    window = F.struct((-F.col("similarity")).alias("rank"), (-_count(F.col("passage"), " ")).alias("length"),
                      F.col("place"), "license", "similarity", "passage")
    ordered = F.sort_array(F.collect_list(window))

    def add(kept: Column, new: Column) -> Column:
        overlaps = F.exists(kept, lambda old: (old["place"] <= new["place"] - new["length"])
                            & (new["place"] <= old["place"] - old["length"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(new)))

    return (windows.groupBy("row", "doc_id").agg(ordered.alias("all"))
            .select("doc_id", F.explode(F.aggregate("all", F.slice("all", 1, 0), add)).alias("w"))
            .select("doc_id", "w.license", "w.similarity", "w.passage"))


def license_passages(docs: DataFrame, similarity: float = SIMILARITY,
                     templates: Iterable[tuple[str, str]] = TEMPLATES, *,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages like a licence: doc_id, license, similarity and the passage's words.

    Passages are lines, paragraphs, and parts of the remaining text as long as a
    template.  Each is given with its most similar template (of equals, the last
    licence name).  Null, empty and one-word texts have no
    pairs and match nothing; repeated rows are scanned one by one.
    """
    templates = list(templates)
    known = [(name, pairs) for name, template in templates if (pairs := word_pairs(template))]
    if not known or not 0 < similarity <= 1:
        raise ValueError("licence scans need a template of two words and a similarity above 0, up to 1")
    factor = (2 - similarity) / similarity
    fewest, most = (bound(pairs.total() for _, pairs in known) for bound in (min, max))
    # as many rows as the templates have pairs
    index = docs.sparkSession.createDataFrame(
        [(pair, times, number, name, pairs.total())
         for number, (name, pairs) in enumerate(known) for pair, times in pairs.items()],
        "pair string, times long, template int, license string, template_size long")

    anchors = [(pair, offset, pairs.total())
               for (_, template), (_, pairs) in zip(((n, t) for n, t in templates if word_pairs(t)), known)
               for chosen in [set(_anchors(pairs, factor))]
               for offset, pair in enumerate(_pair_list(template)) if pair in chosen]
    starts = docs.sparkSession.createDataFrame(sorted(set(anchors)), "pair string, offset int, length int")
    any_anchor = "|".join(sorted({pair.replace(" ", r"[ \n]+") for pair, _, _ in anchors}))

    plain = F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}\n]+", " ")
    # few texts have an anchor; they are kept, so that rows have the same number below
    likely = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), plain.alias("plain"))
                         .where(F.col("plain").rlike(rf"(?<![^ \n])(?:{any_anchor})(?![^ \n])"))
                         .select(F.monotonically_increasing_id().alias("row"), "doc_id", "plain"))
    whole = cut_lineage(_similar(
        likely.select("row", "doc_id", F.posexplode(_passages(F.col("plain"), fewest / factor, most * factor))
                      .alias("place", "passage")), index, similarity))
    found = whole.groupBy("row").agg(F.collect_set("passage").alias("found"))
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    windows = (likely.join(found, "row", "left")
               .select("row", "doc_id", _rest(F.col("plain"), F.coalesce("found", F.array().cast("array<string>")))
                       .alias("words"))
               .select("row", "doc_id", "words", F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
               .join(F.broadcast(starts), "pair")
               .select("row", "doc_id", start.alias("place"),
                       F.array_join(F.slice("words", start + 1, F.col("length") + 1), " ").alias("passage"))
               .distinct())
    return whole.select("doc_id", "license", "similarity", "passage").unionByName(
        _apart(_similar(windows, index, similarity)))
