"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), with the columns of ``documents``, and
returns those it keeps; the last returns token pieces with their places.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall.llm.language import identify_documents
from rowcall.llm.near_duplicates import near_duplicates
from rowcall.llm.packing import pack_documents
from rowcall.llm.repeated_passages import remove_repeats
from rowcall.llm.toxicity import fit_severity, score_severity
from rowcall.sources.sinks import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents by id; rows without an id are judged nowhere and stay."""
    ids = rejected.select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(ids, docs["doc_id"] == F.col("rejected_id"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; ``lang`` becomes the language found."""
    docs = _documents(docs)
    found = identify_documents(docs).where("kept").groupBy("doc_id").agg(F.max("language").alias("found"))
    kept = docs.join(found.withColumnRenamed("doc_id", "found_id"), F.col("doc_id").eqNullSafe(F.col("found_id")))
    return kept.select("doc_id", "text", F.col("found").alias("lang"), "source", "n_chars")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than clean."""
    docs = _documents(docs)
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return _without(docs, score_severity(docs, fit_severity(docs, labels)).where("toxic"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows that repeat an id are copies."""
    docs = _documents(docs)
    kept = _without(docs, near_duplicates(docs).where("NOT kept"))
    key = F.coalesce("doc_id", F.xxhash64("text"))
    return kept.withColumn("row_key", key).dropDuplicates(["row_key"]).select(*COLUMNS)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that documents share; texts without any stay as they are."""
    cut = remove_repeats(_documents(docs))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    size = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("row.n_chars")).cast("long")
    return cut.select("row.doc_id", text.alias("text"), "row.lang", "row.source", size.alias("n_chars"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids, sequence and offset."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("shared passages", without_shared_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next reads it."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
