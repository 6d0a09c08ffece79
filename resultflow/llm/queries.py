"""The corpus jobs applied to a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from resultflow.llm import (balanced_shards, collocations, curve_packing, exact_duplicates, near_duplicates, pii_surrogates,
                            repeated_spans, source_mixing, topk_search, toxicity, warc_archives)
from resultflow.llm.frames import read_table, stored


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others."""
    vectors = topk_search.scaled_vectors(read_table(spark, folder, "embeddings"))
    return topk_search.top_k(vectors, vectors.where("id % 50 = 0"), 5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into sequences of 1024 tokens, similar ones side by side."""
    return curve_packing.pack(read_table(spark, folder, "documents"), length=1024)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mixed with weights 1, 2 and 3 by source and written in the order of training: words taken of each, and when they are due."""
    docs = read_table(spark, folder, "documents")
    sizes = source_mixing.document_sizes(docs)
    mixed = stored(source_mixing.mix(sizes, source_mixing.cyclic_schedule(sizes, WEIGHTS, OPENINGS)), "mix")
    return source_mixing.mix_and_count(docs, mixed).select("doc_id", "source", "size", "source_size", "target", "taken", "passes")


WEIGHTS = [1, 2, 3]
OPENINGS = [1.5, 1.0, 0.5]  # lightly weighted sources come early, heavily weighted ones late


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the sentences that cause it."""
    return toxicity.document_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, folder, "documents"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced.

    $SURROGATE_KEY is the key; runs with the same key give the same surrogates.  Without one, each run draws its own.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return pii_surrogates.with_surrogates(read_table(spark, folder, "documents"), key)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all web pages, written to ZIP packages of WARC files and read back."""
    return warc_archives.archive_round_trip(read_table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has too."""
    return repeated_spans.without_repeated_spans(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return balanced_shards.balanced_shards(read_table(spark, folder, "documents"), 40)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest two- and three-word phrases of each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
