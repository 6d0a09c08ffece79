"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder) and returns the documents it keeps; what it
returns is stored as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultflow.llm import curve_packing, exact_duplicates, near_duplicates, source_mixing, toxicity
from resultflow.llm.frames import read_table, stored
from resultflow.llm.queries import OPENINGS, WEIGHTS


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't more likely toxic than not."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_duplicates.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group connected through pairs that share 80 % of their shingles or more."""
    return near_duplicates.one_per_group(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as their source's weight asks for, in the order of training."""
    sizes = source_mixing.document_sizes(docs)
    schedule = source_mixing.cyclic_schedule(sizes, WEIGHTS, OPENINGS)
    return source_mixing.mixed_documents(docs, stored(source_mixing.mix(sizes, schedule), "mix"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids, each with its place in a sequence of 1024.

    The files of the mixed documents follow each other in training time, so their
    numbers keep the curriculum; the curve orders the documents of each file.
    """
    part = F.try_element_at(F.regexp_extract_all(F.input_file_name(), F.lit(r"part-([0-9]+)"), F.lit(1)), F.lit(-1))
    return curve_packing.pack(docs, length=1024, with_ids=True, period=F.coalesce(part.cast("int"), F.lit(0)))


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near copies", drop_near_copies),
          ("source mix", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
