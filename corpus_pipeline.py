"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, works on all the
documents the step before kept, and is written as Parquet and read again before the next. All but the last
return the columns of the documents table. ``sf_dir`` holds that table and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillscope.llm import language, mixing, packing, simhash, toxicity
from fillscope.llm.common import read, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half. Null and empty texts stay."""
    score = toxicity.toxicity_model(docs, read(spark, sf_dir, "labels"))
    return docs.where(score(F.col("text")) < 0.5)


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; those without letters or null go."""
    predict = language.language_model(docs)
    found = docs.select(F.struct(*docs.columns).alias("doc"), predict(F.col("text")).alias("found"))
    return found.where((F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= 0.5)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; repeated rows count once.

    Ids may be null or stand for several texts, so rows are told apart by id and text.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"),
    )
    found = staged(simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, max_bits=2), "pipeline")
    others = found.where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"))
    kept = keyed.join(others, "key", "left_anti")
    repeated = not found.groupBy("doc_id").count().where("count > 1").isEmpty()
    return (kept.dropDuplicates(["key"]) if repeated else kept).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words are never taken."""
    sized = mixing.sized_documents(docs)
    return mixing.mixed(docs, sized, mixing.mix_plan(sized))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, in pieces with their places in training sequences."""
    ranks = packing.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(docs, ranks, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
