"""From raw documents to packed training sequences, in stages.

Each stage takes (session, documents, tables folder) and returns a DataFrame.
Stages are separated by Parquet tables, so a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

import posixpath
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import drop_exact_duplicates
from tessera.llm.mixing import mixed_documents
from tessera.llm.packing import pack, tokenized_pieces
from tessera.llm.quality import fit_quality_model, keep_good_documents
from tessera.llm.queries import read, tokenizer_path
from tessera.llm.simhash import keep_one_per_group
from tessera.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs, fit_quality_model(docs, read(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return keep_one_per_group(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated, cut or left out so that sources reach their target weights."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids (two bytes each) of every piece, with its training sequence and place there."""
    return pack(tokenized_pieces(docs, tokenizer_path(), token_bytes=2))


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's table lies in the shared checkpoint folder."""
    docs = read(spark, folder, "documents")
    tables = posixpath.join(checkpoint_dir(spark), f"corpus-{uuid4().hex}")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            path = posixpath.join(tables, f"{number}-{name.replace(' ', '-')}")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
