"""Remove passages that repeat across documents, found as equal runs of consecutive sentences."""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow.llm.frames import stored

SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+|\n|$)\s*")
WORD = re.compile(r"\S+\s*")
NEIGHBOURS = 3  # words on either side that decide with a word whether a long sentence is cut after it


def sentences(text: str, longest: int = 15) -> list[str]:
    """The text cut after each sentence or line; joined, the parts give the text again.

    Sentences of more than ``longest`` words are cut further, so that a long passage
    always spans several parts.  The words decide where: a cut follows each word
    whose hash is the smallest among its neighbours.  So equal passages are cut
    alike, wherever in a sentence they begin.
    """
    parts = []
    for sentence in SENTENCE.findall(text):
        words = sentence.lower().split()
        if len(words) <= longest:
            parts += [sentence] * bool(sentence)
            continue
        codes = [xxhash.xxh3_64_intdigest(word) for word in words]
        pieces = WORD.findall(sentence)
        pieces[0] = sentence[:len(sentence) - sum(map(len, pieces))] + pieces[0]
        start = 0
        for i, code in enumerate(codes, 1):
            if i == len(codes) or code == min(codes[max(0, i - 1 - NEIGHBOURS):i + NEIGHBOURS]):
                parts.append("".join(pieces[start:i]))
                start = i
    return parts


def runs(parts: list[str], length: int, min_words: int) -> list[tuple[int, int]]:
    """For each place a hash of the run from there and the place where it ends.

    A run has ``length`` sentences, or as many more as it takes to hold
    ``min_words`` words.  Places too near to the end for that have none.
    """
    words = [" ".join(part.lower().split()) for part in parts]
    before = [0, *accumulate(part.count(" ") + bool(part) for part in words)]
    found, end = [], length
    for start in range(len(parts)):
        end = max(end, start + length)
        while end < len(parts) and before[end] - before[start] < min_words:
            end += 1
        if end > len(parts) or before[end] - before[start] < min_words:
            break
        found.append((xxhash.xxh3_64_intdigest("\n".join(words[start:end])) - 2**63, end))
    return found


def _runs(length: int, min_words: int):
    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows, places, hashes = [], [], []
                part = batch.slice(start, 500)
                for row, text in enumerate(part.column("text").to_pylist()):
                    seen = {}
                    for place, (key, _) in enumerate(runs(sentences(text or ""), length, min_words)):
                        seen.setdefault(key, place)
                    rows += [row] * len(seen)
                    hashes += seen
                    places += seen.values()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(hashes, pa.int64()), pa.array(places, pa.int32())],
                    names=["doc_id", "run", "place"])
    return run


def _clean(length: int, min_words: int):
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def run(batches):
        for batch in batches:
            texts, counts, removed, cut = [], [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                parts = sentences(text or "")
                covered, gone_from, repeated = np.zeros(len(parts), bool), {}, set(places or ())
                for place, (key, end) in enumerate(runs(parts, length, min_words)):
                    if place >= gone_from.setdefault(key, place if place in repeated else end):
                        covered[place:end] = True
                texts.append(None if text is None else "".join(p for p, c in zip(parts, covered) if not c))
                counts.append(len(parts))
                removed.append(int(covered.sum()))
                ends = np.append(0, np.cumsum([len(p) for p in parts])).astype(int)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
                cut.append([{"start": ends[a], "length": ends[b] - ends[a]} for a, b in zip(edges[::2], edges[1::2])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(cut, spans)],
                names=["doc_id", "text", "sentences", "removed", "spans"])
    return run


def without_repeated_spans(docs: DataFrame, length: int = 3, min_words: int = 20) -> DataFrame:
    """Remove every sentence covered by a repeated run of ``length`` sentences, but for the run's first place.

    Runs are equal if their words are, whatever the case and white space.  A run of
    fewer than ``min_words`` words says too little to count, so short sentences make
    longer runs.  The first place is the earliest in the document with the smallest ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the number of
    ``sentences`` and of those ``removed``, and the removed ``spans`` (start and length
    in characters).  Null texts stay null; rows without a ``doc_id`` lose only what
    they repeat themselves; repeated rows of one document are treated alike.
    """
    found = stored(docs.select("doc_id", "text").mapInArrow(_runs(length, min_words), "doc_id long, run long, place int"), "runs")
    repeated = found.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    places = (found.join(repeated.select("run", "first_doc"), "run").where("doc_id > first_doc")
              .groupBy("doc_id").agg(F.collect_set("place").alias("places")))
    return docs.select("doc_id", "text").join(places, "doc_id", "left").mapInArrow(
        _clean(length, min_words), "doc_id long, text string, sentences long, removed long, spans array<struct<start: int, length: int>>")
