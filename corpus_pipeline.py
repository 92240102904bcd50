"""From raw documents to token files, in five stages.

Each stage reads what the one before it kept. Its result is stored as Parquet
below the session's checkpoint folder, so a lost executor costs one stage at
most. All stages but the last return documents with all their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.decontamination import without_benchmark
from tablewright.llm.language_id import fit_language_network, with_language
from tablewright.llm.mixing import mixed_corpus
from tablewright.llm.near_duplicates import without_near_duplicates
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.plans.workspace import materialize, run_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts whose language can't be told: those without a letter."""
    return with_language(docs, fit_language_network(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that the sources have their share of the words."""
    return mixed_corpus(docs)


def token_index(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files, and return each document's place in them."""
    path = run_dir(spark, "corpus_tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark", unseen_benchmark),
    ("mix", weighted_sources),
    ("tokens", token_index),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name=name.replace(" ", "_"))
    return docs
