"""The corpus operators applied to whole tables, with production parameters.

Each function takes the session and the folder that holds ``<table>.parquet``,
and returns the operator's full result.
"""

from __future__ import annotations

import os
import posixpath
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.alignment import align_texts, measure_texts, measures_of_documents
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.jaccard_join import jaccard_groups
from tessera.llm.licenses import license_passages
from tessera.llm.lm_scoring import score_documents
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import pack, tokenized_pieces
from tessera.llm.pseudonyms import pseudonymise
from tessera.llm.quality import fit_quality_model, quality_verdicts
from tessera.llm.simhash import simhash_groups
from tessera.llm.url_rules import judge_urls
from tessera.session import cut_lineage

PSEUDONYM_KEY_CONF = "spark.tessera.pseudonym.key"
TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Rule and verdict; the longest rule that fits a url decides.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{table}.parquet"))


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on?"""
    documents = read(spark, folder, "documents")
    return quality_verdicts(documents, fit_quality_model(documents, read(spark, folder, "labels")))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms of the same format.

    The key is the session's ``spark.tessera.pseudonym.key`` (hexadecimal).
    Without one, a fresh key links values within this run only.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    return pseudonymise(read(spark, folder, "documents"), bytes.fromhex(key) if key else secrets.token_bytes(32))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are nearly the same, by SimHash over three-word shingles, three bits apart?"""
    return simhash_groups(read(spark, folder, "documents"), shingle_words=3, max_distance=3)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages do the url rules allow or block?"""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return judge_urls(read(spark, folder, "pages"), rules)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where does every piece of every document lie in training sequences of 2048 tokens?"""
    pieces = tokenized_pieces(read(spark, folder, "documents"), tokenizer_path())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def lm_scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much more is each document like the good ones than like the corpus?"""
    good = read(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return score_documents(read(spark, folder, "documents"), good)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words does a mix with weighted sources take from each document?"""
    return mix_sources(read(spark, folder, "documents")).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("laps") * F.col("size") + F.col("part")).alias("taken"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of each group stays?"""
    return exact_duplicates(read(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def licensed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry a licence text or notice, and which one?"""
    return license_passages(read(spark, folder, "documents"))


def tokenizers_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """How do a byte-level and a sentence-piece tokenizer cut each document, and how usual are their pairs?"""
    documents = read(spark, folder, "documents")
    aligned = align_texts(documents, tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = cut_lineage(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return measures_of_documents(documents, measure_texts(aligned))


def similar_shingle_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have nearly the same three-word shingles, nine tenths of their union?"""
    return jaccard_groups(read(spark, folder, "documents"), shingle_words=3, percent=90)
