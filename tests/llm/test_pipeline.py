"""The chain of corpus stages: what each stage must keep, and a run from end to end.  Texts of the small cases are made up."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from resultflow.llm import exact_duplicates, near_duplicates, source_mixing, toxicity


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdegiklmnoprstu"), 6)) for _ in range(words))


def test_a_copy_takes_no_other_text_of_its_id_along(spark):
    copy, unique = prose(1, 60), prose(2, 60)
    docs = spark.createDataFrame([(1, copy), (1, unique), (2, copy.upper()), (2, prose(3, 60))], "doc_id long, text string")
    assert sorted(tuple(r) for r in exact_duplicates.without_copies(docs).collect()) == sorted([(1, unique), (2, copy.upper()), (2, prose(3, 60))])
    docs = spark.createDataFrame([(2, copy), (2, unique), (1, copy + " end")], "doc_id long, text string")
    assert sorted(tuple(r) for r in near_duplicates.one_per_group(docs).collect()) == sorted([(2, unique), (1, copy + " end")])


def test_columns_with_names_that_stages_use(spark):
    extra = ["_score", "_Offending", "_id", "_hash", "_size", "_use", "_position", "_position_"]
    rows = [(i, prose(i, 20), "s", *["kept"] * len(extra)) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in extra))
    labels = spark.createDataFrame([(0, 1)], "doc_id long, toxic int")
    sizes = source_mixing.document_sizes(docs)
    mixed = source_mixing.mixed_documents(docs, source_mixing.mix(sizes, source_mixing.cyclic_schedule(sizes, [1], [1.0])))
    for kept in (toxicity.without_toxic(docs, labels.limit(0)), mixed):
        assert kept.columns == docs.columns
        assert sorted(tuple(r) for r in kept.collect()) == rows


def test_run_from_end_to_end(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    kept = {r["doc_id"] for r in pieces}
    assert 0 < len(kept) < len(texts) and kept <= texts.keys()
    lowered = [re.sub("[A-Z]", lambda m: m.group().lower(), texts[i]) for i in kept]
    assert len(set(lowered)) == len(lowered)
    toxic = {r["doc_id"] for r in toxicity.document_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")).where(F.col("predicted") == 1).collect()}
    assert not kept & toxic
    filled = {}
    for r in pieces:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["token_ids"]) == r["length"]
    lengths = [sum(length for _, length in parts) for parts in filled.values()]
    assert all(n == 1024 or n & (n - 1) == 0 for n in lengths) and max(lengths) <= 1024
    for parts in filled.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
