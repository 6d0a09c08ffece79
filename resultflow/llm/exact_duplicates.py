"""Find documents with equal texts through polynomial fingerprints that combine from chunks."""

from __future__ import annotations

import hashlib
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow.llm.arrow_text import text_bytes
from resultflow.llm.frames import stored

PRIMES = (2147483647, 2147483629)
BASE = 1_103_515_245
CHUNK = 65_536


@lru_cache
def _powers(prime: int) -> np.ndarray:
    """BASE**(CHUNK-1) ... BASE**0 modulo the prime."""
    powers = np.ones(CHUNK, np.uint64)
    for i in range(CHUNK - 2, -1, -1):
        powers[i] = int(powers[i + 1]) * BASE % prime
    return powers


def chunk_hash(chunk: np.ndarray, prime: int) -> int:
    """Polynomial hash of at most CHUNK bytes; with primes below 2**31 the sum stays within 64 bits."""
    return int(np.dot(chunk.astype(np.uint64) + np.uint64(1), _powers(prime)[CHUNK - len(chunk):]) % np.uint64(prime))


def combine(left: int, right: int, right_length: int, prime: int) -> int:
    """Hash of two stretches of text one after the other, from their hashes and the length of the second."""
    return (left * pow(BASE, right_length, prime) + right) % prime


def fingerprint(text: np.ndarray, primes: tuple[int, int] = PRIMES) -> int:
    """Fingerprint of a text of any length: its chunks' hashes, combined."""
    hashes = [0, 0]
    for start in range(0, len(text), CHUNK):
        chunk = text[start:start + CHUNK]
        hashes = [combine(h, chunk_hash(chunk, p), len(chunk), p) for h, p in zip(hashes, primes)]
    return hashes[0] << 31 | hashes[1]


def _fingerprints(primes: tuple[int, int]):
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            texts = [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([fingerprint(t, primes) for t in texts], pa.int64()),
                 pa.array(np.diff(offsets), pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                names=["doc_id", "fingerprint", "n_bytes", "text_sha256"])
    return run


def _chunks(batches):
    """Numbered chunks of texts, lower-cased; small batches, as a text may have any length."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        ids, numbers, chunks = [], [], []
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            for number, start in enumerate(range(a, b, CHUNK)):
                ids.append(row)
                numbers.append(number)
                chunks.append(data[start:min(start + CHUNK, b)].tobytes())
        rows = pa.array(ids, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("fingerprint").take(rows), batch.column("n_bytes").take(rows),
             pa.array(numbers, pa.int64()), pa.array(chunks, pa.binary())],
            names=["fingerprint", "n_bytes", "chunk_no", "chunk"])


def exact_duplicates(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest ``doc_id`` of a group stays.

    Texts are first grouped by fingerprint and length.  Groups of several
    documents are then compared chunk by chunk: if, at every place, the smallest
    and the largest chunk of the group are the same, all its texts are.  Both
    are found by combining within each task first, so a group may hold any part
    of the table.  Should different texts share a fingerprint, the SHA-256 of
    their whole texts tells them apart.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  A null text counts as empty.  Repeated rows of one document
    have the same answer, so readers that keep rows by ``kept`` should also drop
    repeated rows.  Without a ``doc_id`` a row is kept only if none of its group has one.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(
        _fingerprints(primes), "doc_id long, fingerprint long, n_bytes long, text_sha256 string"), "fingerprints")
    key = ["fingerprint", "n_bytes"]
    groups = prints.groupBy(*key).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    several = stored(groups.where("group_size > 1"), "groups")
    members = prints.join(several.select(*key), key, "left_semi").select("doc_id", *key)
    compared = (docs.select("doc_id", "text").where("text <> ''").join(members.distinct(), "doc_id")
                .select("text", *key).mapInArrow(_chunks, "fingerprint long, n_bytes long, chunk_no long, chunk binary")
                .groupBy(*key, "chunk_no").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most")))
    mixed = stored(compared.where("least <> most").select(*key).distinct(), "collisions")
    same = prints.join(mixed, key, "left_anti").join(several, key, "left")
    apart = prints.join(mixed, key, "left_semi")
    by_hash = apart.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    both = same.drop(*key).unionByName(apart.drop(*key).join(by_hash, "text_sha256"))
    keep = F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("doc_id"))
    return both.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                       F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one row each, with the columns of ``docs``.

    Of rows that share a ``doc_id`` only those with a text that another one has too go.
    """
    dropped = exact_duplicates(docs).where("not kept and doc_id is not null").select("doc_id", "text_sha256").distinct()
    lowered = F.translate(F.coalesce(docs["text"], F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return docs.join(dropped, (docs["doc_id"] == dropped["doc_id"]) & (F.sha2(lowered, 256) == dropped["text_sha256"]),
                     "left_anti").dropDuplicates(["doc_id", "text"])
