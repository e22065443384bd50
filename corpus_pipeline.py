"""Prepare the documents of a corpus for language-model training.

Four stages, each on what the one before it kept: drop texts in no known language, drop texts of
low quality, keep one document of every group of near duplicates, pack the rest into training
sequences. Every stage is written as Parquet and read again before the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm.language_id import keep_known_languages
from ticketlens.llm.near_duplicates import keep_one_of_each
from ticketlens.llm.packing import pack
from ticketlens.llm.quality_rules import keep_good
from ticketlens.llm.tables import stored, table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good(docs, table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
