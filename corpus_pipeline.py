"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and is written before the
next one starts.  All but the last return documents with their own columns.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.languages import DIMENSIONS, UNKNOWN, identify_languages, language_prototypes
from perkline.llm.near_duplicates import near_duplicates
from perkline.llm.packing import pack_documents
from perkline.llm.quality import judge_quality
from perkline.llm.secrets import redacted, secret_spans
from perkline.llm.storage import stored


def _whole(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row as one column beside those an operator reads, so that no names can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language; those without any letter, or without text, go.

    A missing language is filled with the predicted one. If no document names
    its language there is none to predict, and it stays missing.
    """
    learned = language_prototypes(docs)
    # Without languages, one that nothing resembles still tells texts with letters from others.
    found = identify_languages(_whole(docs, "text"), learned or {"any": np.zeros(DIMENSIONS)}, key_col="document")
    kept = found.where(F.col("lang_pred") != UNKNOWN)
    if not learned:
        return kept.select("document.*")
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return kept.select(*[lang if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and the perplexity band of their language."""
    return judge_quality(_whole(docs, "text", "lang"), key_col="document").where("kept").select("document.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A row that repeats an id goes too; rows without an id all stay.
    """
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    unique = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unique.unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in all texts by a mark; every document stays, with its new length."""
    found = docs.withColumn("text", redacted(F.col("text"), secret_spans(F.col("text"))))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
