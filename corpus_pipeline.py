"""Prepare a text corpus for language-model training, stage by stage.

Documents whose language cannot be told go first, then lines that many documents
repeat, then near copies; what is left is mixed to the sources' target weights and
packed into training sequences.  Each stage's result is written as Parquet and read
again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import language_id, line_dedup, packing, simhash, source_mix
from estatelens.session import stage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter: no language can be told for them."""
    model = language_id.fit_languages(docs)
    found = language_id.identify(docs, model)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns) if model else docs


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that three or more documents share in one of them only."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that every source comes near its target."""
    return source_mix.repeat_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", unique_lines),
    ("near_copies", unlike_documents),
    ("source_mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
