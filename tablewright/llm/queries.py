"""The corpus operators as jobs over a folder of tables.

Each job takes a session and the folder that holds ``documents`` and the other
tables as Parquet, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import mixing, token_files
from tablewright.llm.collocations import frequent_phrases, rank_collocations
from tablewright.llm.decontamination import benchmark_matches
from tablewright.llm.filter_audit import COPIES, TEXT_FILTERS, audit_filters, failed_filters, with_labels
from tablewright.llm.language_id import fit_language_network, identify_languages
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.near_duplicates import near_duplicates
from tablewright.llm.near_vectors import near_duplicate_vectors
from tablewright.llm.quality import fit_form_classifier, score_quality
from tablewright.llm.sampling import labelled_sample
from tablewright.llm.secrets import KINDS, scan_secrets
from tablewright.llm.sharding import read_shards, size_of, write_shards
from tablewright.llm.toxicity import fit_toxicity, score_toxicity
from tablewright.plans.workspace import Scratch, materialize, run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """One fifth of all documents, by a checksum of their id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 1, 2 and 3 in turn and share as many words as the corpus has;
    none is taken more than three times over.
    """
    with Scratch(spark, "source_mix") as scratch:
        sizes = scratch.store(mixing.sized(_table(spark, folder, "documents")))
        slots = scratch.store(sizes.groupBy("source", "slot").agg(F.sum("size").alias("size")))
        plan = scratch.store(mixing.plan_mix(slots, mixing.repeating_weights(slots), max_repeats=3.0))
        taken = (F.col("size") * F.col("repeats")).alias("taken")
        return materialize(
            mixing.mix(sizes, plan).select("doc_id", "size", "source_size", "target", taken, "repeats"), name="source_mix"
        )


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and return each document's place in them."""
    path = run_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document among all documents that share 75% of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items of which a document holds a passage, whole or slightly edited."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, told from its text; a held-out fifth teaches nothing."""
    docs = _table(spark, folder, "documents")
    network = fit_language_network(docs.where(~_held_out()))
    found = identify_languages(docs, network)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each embedding among all that have a cosine of 0.95 or more, and its number of links."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, told from its text; a held-out fifth teaches nothing."""
    docs = _table(spark, folder, "documents")
    with Scratch(spark, "labelled") as scratch:
        labelled = labelled_sample(docs.where(~_held_out()), _table(spark, folder, "labels"), "toxic")
        model = fit_toxicity(scratch.store(labelled))
    scored = score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each known form, their places, and those found by novelty too."""

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = scan_secrets(_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s.kind != "novel")
    counts = [number(kind) for kind in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"), counts[3])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, by its form and the record of its source.

    A source stands for a host, and its documents in one language for a path."""
    docs = _table(spark, folder, "documents")
    with Scratch(spark, "labelled") as scratch:
        labelled = labelled_sample(docs.where(~_held_out()), _table(spark, folder, "labels"), "quality")
        classifier = fit_form_classifier(scratch.store(labelled))
    scored = score_quality(docs, classifier, host="source", path="lang")
    return scored.withColumn("kept", F.col("score") >= 0.5)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices that each document holds."""
    return scan_licenses(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as eight shards of nearly equal size, and return each document's place in them."""
    path = run_dir(spark, "shards")
    write_shards(_table(spark, folder, "documents"), path, shards=8)
    text = F.col("doc.text")
    return read_shards(spark, path).select(
        "doc.doc_id",
        size_of(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes after the others, in every order they may run in, for each language.

    A: under 200 words. B: under half of the words differ. C: over 3% capitals.
    D: holds a symbol of ``#$%&*|``. E: a copy of another document."""
    failed = failed_filters(_table(spark, folder, "documents"))
    return audit_filters(with_labels(failed, _table(spark, folder, "labels")), "".join([*TEXT_FILTERS, COPIES]))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language that hold together best, of those that occur ten times."""
    return rank_collocations(frequent_phrases(_table(spark, folder, "documents")))
