"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix has as many words as the corpus.  Every source has a target number of
words; the mix is dealt out in blocks of equally many words, first among the
sources and then among each source's shards, each block going to the highest
quotient ``votes / (2 * blocks so far + 1)``.  A shard's documents stand in a
seeded order; its blocks are taken from the front, and over again where the
quota is larger than the shard.

Everything is DataFrame expressions.  Documents of one source are spread over
shards of bounded size, so a source with a third of all rows is no hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHARD_WORDS = 1 << 20
FINEST_SHARDS = 1 << 16
MAX_BLOCK_WORDS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to (source, source_size): each source's words in the mix.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    all words.  No target passes ``max_repeats`` times the source's size; what
    is above goes to the others by weight.  That is one level ``x`` with
    ``sum(min(cap, x * weight))`` equal to all words: it follows from the first
    source, by rising ``cap / weight``, that ``x`` does not fill, which is also
    the largest such level.
    """
    everything = Window.partitionBy()  # one row per source
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = (sources
              .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1)))
              .withColumn("cap", F.col("source_size") * float(max_repeats))
              .withColumn("total", F.sum("source_size").over(everything).cast("double")))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .drop("weight", "cap", "total", "level"))


def apportion(units: DataFrame, votes: str, seats: str, within: Sequence[str] = ()) -> DataFrame:
    """Adds ``quota``: ``seats`` dealt among the rows of each group by Sainte-Lague.

    The last divisor lies so close to votes per seat that every row's quota is
    known up to a few seats; only those compete by their quotients, about two
    per row, however many seats there are.  Rows need distinct values; without
    votes there are no seats.
    """
    group = Window.partitionBy(*within)
    per_vote = lambda more: F.try_divide(
        F.greatest(F.col(seats) + more * F.count("*").over(group) / 2, F.lit(0.0)), F.sum(votes).over(group))
    known = (units
             .withColumn("__low", F.coalesce(F.greatest(F.ceil(F.col(votes) * per_vote(-1) - 0.5), F.lit(0)), F.lit(0)))
             .withColumn("__high", F.coalesce(F.floor(F.col(votes) * per_vote(1) + 0.5) + 1, F.lit(0)))
             .withColumn("__left", F.col(seats) - F.sum("__low").over(group)))
    contested = F.when((F.col(votes) > 0) & (F.col("__high") > F.col("__low")),
                       F.sequence("__low", F.col("__high") - 1))
    highest = Window.partitionBy(*within).orderBy(F.desc("__quotient"), *(F.col(c) for c in units.columns))
    return (known.select("*", F.explode_outer(contested).alias("__seat"))
            .withColumn("__quotient", F.col(votes) / (2 * F.col("__seat") + 1))
            .withColumn("__won", (F.col("__seat").isNotNull()
                                  & (F.row_number().over(highest) <= F.col("__left"))).cast("long"))
            .groupBy(*units.columns, "__low").agg(F.sum("__won").alias("__won"))
            .withColumn("quota", F.col("__low") + F.col("__won")).drop("__low", "__won"))


def _source_plan(sources: DataFrame, weights: Sequence[float], max_repeats: int,
                 shard_words: int) -> DataFrame:
    """Per source (``of``): its target, its number of shards and its quota of blocks.

    Blocks are small against the smallest source, so that rounding stays below
    half a percent of any target.
    """
    everything = Window.partitionBy()
    smallest = F.min(F.when(F.col("source_size") > 0, F.col("source_size"))).over(everything)
    shards = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.col("source_size") / shard_words, F.lit(1)))))
    plan = (source_targets(sources, weights, max_repeats)
            .withColumn("n_shards", F.least(shards, F.lit(FINEST_SHARDS)).cast("long"))
            .withColumn("block", F.coalesce(F.greatest(F.lit(1), F.least(F.lit(MAX_BLOCK_WORDS), F.floor(smallest / 256))), F.lit(1)))
            .withColumn("blocks", F.round(F.sum("source_size").over(everything) / F.col("block")).cast("long")))
    return (apportion(plan, "target", "blocks").drop("blocks")
            .withColumnRenamed("quota", "source_blocks").withColumnRenamed("source", "of"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17, *,
                max_repeats: int = MAX_REPEATS, shard_words: int = SHARD_WORDS,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` as struct ``doc``, with size, source_size, target, laps and part.

    The mix takes the whole document ``laps`` times and then its first ``part``
    words.  Null or blank texts have size zero and are taken zero times; null
    sources are one source; repeated rows are documents of their own; an empty
    table gives an empty mix.  The same rows and seed give the same mix.
    """
    order = F.xxhash64(F.lit(seed), F.col(f"doc.{doc_id}"), F.col(f"doc.{text}"))
    sized = docs.select(F.struct(*(docs[f"`{c}`"].alias(c) for c in docs.columns)).alias("doc")).select(
        "doc", F.col(f"doc.{source}").alias("source"), word_count(F.col(f"doc.{text}")).alias("size"),
        order.alias("order"))
    # one pass for all statistics: at most FINEST_SHARDS sums per source
    sums = cut_lineage(sized.groupBy("source", F.pmod("order", F.lit(FINEST_SHARDS)).alias("finest"))
                       .agg(F.sum("size").alias("size")))
    plan = _source_plan(sums.groupBy("source").agg(F.sum("size").alias("source_size")),
                        weights, max_repeats, shard_words)
    shards = (sums.join(plan, sums["source"].eqNullSafe(plan["of"]))
              .groupBy("of", F.pmod("finest", "n_shards").alias("shard"), "source_size", "target", "n_shards",
                       "block", "source_blocks")
              .agg(F.sum("size").alias("shard_size")))
    quotas = cut_lineage(apportion(shards, "shard_size", "source_blocks", ["of"]).select(
        "of", F.col("shard").alias("at"), "source_size", "target", "n_shards",
        F.greatest("shard_size", F.lit(1)).alias("shard_size"),
        F.least(F.col("quota") * F.col("block"), F.col("shard_size") * max_repeats).alias("words")))
    counts = quotas.groupBy(F.col("of").alias("named")).agg(F.max("n_shards").alias("n_shards"))
    before = (Window.partitionBy("source", "shard").orderBy("order")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (sized.join(counts, sized["source"].eqNullSafe(counts["named"]))
              .select("doc", "source", "size", "order", F.pmod("order", "n_shards").alias("shard"))
              .withColumn("start", F.sum("size").over(before) - F.col("size")))
    return (placed.join(quotas, placed["source"].eqNullSafe(quotas["of"]) & (placed["shard"] == quotas["at"]))
            .select("doc", "size", "source_size", "target",
                    F.floor(F.col("words") / F.col("shard_size")).alias("laps"),
                    F.greatest(F.lit(0), F.least(F.col("size"), F.col("words") % F.col("shard_size") - F.col("start")))
                    .alias("part")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17, *,
                    text: str = "text", **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per time a document is taken.

    A document taken in part keeps its first words, with the white space between them.
    """
    mixed = mix_sources(docs, weights, seed, text=text, **options)
    copies = F.filter(F.array_repeat(F.col("size"), F.col("laps").cast("int")), lambda n: n > 0)
    takes = F.concat(copies, F.filter(F.array("part"), lambda n: n > 0))
    words = F.regexp_extract_all(f"doc.{text}", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    first = F.array_join(F.slice(words, 1, F.col("take").cast("int")), "")
    whole = F.when(F.col("take") < F.col("size"), first).otherwise(F.col(f"doc.{text}"))
    return (mixed.select("doc", "size", F.explode(takes).alias("take"))
            .select(*((whole if c == text else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns)))
