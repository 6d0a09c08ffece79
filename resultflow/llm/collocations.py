"""Find word pairs and triples that stand together more often than their parts would by chance.

Nearly all word sequences of a corpus are rare, so their text is never shuffled.
First every sequence is counted by a 64-bit fingerprint.  The fingerprints that are
frequent mark places of a bitmap of fixed size, and only sequences with a marked
place are looked up in the texts, which also tells sequences with equal fingerprints apart.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resultflow.llm.arrow_text import text_bytes
from resultflow.llm.frames import stored
from resultflow.llm.shingles import scramble

MAX_WORDS = 3
MARK_BITS = 27               # the bitmap of frequent fingerprints has 2^27 bits, 16 MiB, at any size of input
BUCKET_BITS = 15             # bits per row in which Spark builds it
PIECE_BYTES = 4_000_000      # text that is worked on at once
COUNTED_TOGETHER = 4_000_000 # fingerprints that a task counts before it hands them on
NO_LANGUAGE = "und"
BASE = np.uint64(0x9E3779B97F4A7C15)             # base of the polynomials, and its inverse modulo 2^64
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
BREAKS, GAPS = np.zeros(256, bool), np.zeros(256, bool)
BREAKS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True     # phrases don't go on past these
GAPS[np.frombuffer(b" \t", np.uint8)] = True


def _portions(column: pa.Array):
    """The texts' bytes, a break before each text, in portions that end where no phrase goes on."""
    data, offsets = text_bytes(column)
    data = np.insert(data, offsets[:-1], np.uint8(10))
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data) and not BREAKS[data[end:end + PIECE_BYTES]].any():
            end += PIECE_BYTES
        if end < len(data):
            end += int(np.argmax(BREAKS[data[end:end + PIECE_BYTES]]))
        yield data[start:end]
        start = end


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Phrases:
    """The words of a portion of text, and fingerprints of all sequences of them."""

    def __init__(self, data: np.ndarray, language: int):
        breaks = BREAKS[data]
        inside = ~(breaks | GAPS[data])
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        letters = np.append(0, np.cumsum(inside))
        heads = np.append(letters[starts], letters[-1]).astype(np.int32)
        words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(heads), pa.py_buffer(data[inside])])
        encoded = words.dictionary_encode()
        self.words, self.numbers = encoded.dictionary, encoded.indices.to_numpy()
        self.piece = np.cumsum(breaks)[starts]
        codes = self._codes()[self.numbers]
        self.sums = np.append(np.uint64(0), np.cumsum(codes * _powers(BASE, len(codes)), dtype=np.uint64))
        self.back = _powers(INVERSE, len(codes))
        self.language = np.array([language], np.uint64) << np.uint64(8)

    def _codes(self) -> np.ndarray:
        """A fingerprint of each distinct word, from the prefix sums of a polynomial over all their bytes."""
        _, offsets, data = self.words.buffers()
        offsets = np.frombuffer(offsets, np.int32)[:len(self.words) + 1]
        if not len(self.words):
            return np.zeros(0, np.uint64)
        data = np.frombuffer(data, np.uint8)[:offsets[-1]].astype(np.uint64) + np.uint64(1)
        sums = np.append(np.uint64(0), np.cumsum(data * _powers(BASE, len(data)), dtype=np.uint64))
        codes = (sums[offsets[1:]] - sums[offsets[:-1]]) * _powers(INVERSE, len(data) + 1)[offsets[:-1]]
        return scramble(codes)

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where sequences of ``size`` words begin, and their fingerprints, which differ by language."""
        count = max(0, len(self.numbers) - size + 1)
        at = np.flatnonzero(self.piece[:count] == self.piece[size - 1:])
        prints = (self.sums[at + size] - self.sums[at]) * self.back[at]
        return at, scramble(prints + scramble(self.language + np.uint64(size)))

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        words = [self.words.take(pa.array(self.numbers[at + i])) for i in range(size)]
        return pc.binary_join_element_wise(*words, b" ").cast(pa.string()) if size > 1 else words[0].cast(pa.string())


def _languages(batches):
    """Each portion of text with its language and a number for that, the same in every task."""
    for batch in batches:
        for start in range(0, len(batch), 2000):
            part = batch.slice(start, 2000)
            for language in part.column("lang").unique().to_pylist():
                texts = part.column("text").filter(pc.equal(part.column("lang"), language))
                number = int.from_bytes(language.encode()[-7:], "little") + len(language)
                for data in _portions(texts):
                    yield language, Phrases(data, number & (2**55 - 1))


def _count(batches):
    def counted(prints):
        prints, uses = np.unique(np.concatenate(prints), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(uses, pa.int64())], names=["print", "uses"])

    waiting = []
    for _, phrases in _languages(batches):
        waiting += [phrases.of(size)[1] for size in range(1, MAX_WORDS + 1)]
        if sum(map(len, waiting)) > COUNTED_TOGETHER:
            yield counted(waiting)
            waiting = []
    if waiting:
        yield counted(waiting)


def _locate(marks):
    def run(batches):
        marked = np.frombuffer(marks.value, np.uint8)
        for language, phrases in _languages(batches):
            yield _found([language], [0], pa.array([None], pa.string()), [len(phrases.numbers)])
            for size in range(1, MAX_WORDS + 1):
                at, prints = phrases.of(size)
                bits = (prints & np.uint64(2**MARK_BITS - 1)).astype(np.int64)
                at = at[(marked[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)]
                # Occurrences count as one phrase if their words are equal, whatever their fingerprints.
                key = phrases.numbers[at].astype(np.int64)
                for i in range(1, size):
                    key = np.unique(key, return_inverse=True)[1].ravel() * len(phrases.words) + phrases.numbers[at + i]
                _, first, uses = np.unique(key, return_index=True, return_counts=True)
                yield _found([language] * len(first), [size] * len(first), phrases.texts(at[first], size), uses)
    return run


def _found(languages, sizes, texts, uses) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(languages, pa.string()), pa.array(sizes, pa.int32()), texts, pa.array(uses, pa.int64())],
                                      names=["lang", "words", "phrase", "uses"])


def _marks(spark: SparkSession, frequent: DataFrame):
    """A bitmap on all executors in which every frequent fingerprint has its bit set; others may share it."""
    place = F.col("print").bitwiseAND(F.lit(2**MARK_BITS - 1))
    rows = (frequent.groupBy(F.shiftright(place, BUCKET_BITS).alias("bucket"))
            .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(2**BUCKET_BITS - 1))).alias("bits")).collect())
    marks = bytearray(2**MARK_BITS // 8)
    size = 2**BUCKET_BITS // 8
    for row in rows:  # at most 4096 rows of 4 KiB, however many fingerprints there are
        marks[row["bucket"] * size:(row["bucket"] + 1) * size] = row["bits"]
    return spark.sparkContext.broadcast(bytes(marks))


def frequent_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """Sequences of one to three words that occur ``least`` times or more in a language: ``lang, words, phrase, uses``.

    Every language also has a row without phrase, which counts all its words (``words`` is 0).
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    # Tasks have counted already; dealing the counts out first saves Spark from combining once more what hardly repeats.
    prints = texts.mapInArrow(_count, "print long, uses long").repartition("print").groupBy("print").agg(F.sum("uses").alias("uses"))
    marks = _marks(docs.sparkSession, prints.where(F.col("uses") >= least))
    located = texts.mapInArrow(_locate(marks), "lang string, words int, phrase string, uses long")
    counted = located.groupBy("lang", "words", "phrase").agg(F.sum("uses").alias("uses"))
    return stored(counted.where((F.col("uses") >= least) | F.col("phrase").isNull()), "phrases")


def collocations(docs: DataFrame, least: int = 10, best: int = 2000, absorbed_percent: int = 50) -> DataFrame:
    """The ``best`` collocations of each language.

    A phrase of two or three words that occurs ``a`` times (at least ``least``) is cut in two
    where that gives the lowest score, a * a / (l * r) in millionths, for parts that occur
    ``l`` and ``r`` times.  Phrases that make up a part of a longer one in ``absorbed_percent`` of their
    uses or more are left out.  Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being
    the number of words in the language; ties go to the more frequent phrase, then to the first in byte order.

    Texts are lower-cased (A-Z) and phrases end at punctuation and line ends.  Rows without a
    language count as 'und'; null and blank texts have no phrases; repeated rows count each time;
    an empty table gives no rows.
    """
    phrases = frequent_phrases(docs, least)
    parts = phrases.where("words between 1 and 2").select("lang", "phrase", "uses")
    words = F.split("phrase", " ")
    cuts = phrases.where("words > 1").select("lang", "words", "phrase", F.col("uses").alias("a"), words.alias("w"),
                                            F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "words", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("uses").alias(count)), ["lang", side])
    wide = {name: F.col(name).cast("decimal(18,0)") for name in "alr"}
    cuts = cuts.withColumn("above", wide["a"] * wide["a"] * 1_000_000).withColumn("below", wide["l"] * wide["r"])
    scored = cuts.withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = phrases.where(F.col("words") == MAX_WORDS).select("lang", "uses", words.alias("w"))
    within = reduce(DataFrame.unionByName, [longer.select("lang", F.array_join(F.slice("w", i, MAX_WORDS - 1), " ").alias("phrase"), "uses")
                                            for i in (1, 2)]).groupBy("lang", "phrase").agg(F.max("uses").alias("longer"))
    kept = lowest.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = phrases.where("phrase is null").select("lang", F.col("uses").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
