"""Find stretches in which a text repeats itself word by word, and collapse them to their first period.

A run is a stretch of consecutive words with smallest period ``q``: words ``q`` apart
are equal, and no neighbouring word continues that.  Every run of period ``q`` that counts
is longer than a grid of twice ``q`` is wide, so a comparison at each grid point, for every
``q``, meets all of them.  How far a match goes on from there is answered by common
extensions over a difference cover, in constant time however long it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24       # shorter stretches are no runs
MIN_PERIODS = 3      # nor are those that repeat less often
# A perfect difference set: each distance modulo 31 is that of exactly one pair, so any two places
# reach a pair of sampled places after fewer than 31 steps.
COVER, MODULUS = np.array([1, 5, 11, 24, 25, 27]), 31
PIECE_WORDS = 400_000    # words of texts that are searched together
PROBES = 100_000         # pairs of places that are extended together
RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"


class Extensions:
    """How many words two places of a sequence have in common from there on.

    Only suffixes that begin at sampled places are sorted, block by block of 31 words.
    Neighbours in that order know how many blocks they share, and the minimum over
    a range of neighbours, taken from a sparse table, tells it for any two.
    """

    def __init__(self, words: np.ndarray):
        ends = -np.arange(1, 3 * MODULUS + 1) - len(words) - 1  # no word equals them, nor do they each other
        self.words = np.append(words, ends).astype(np.int64)
        base = np.arange(0, len(words) + MODULUS, MODULUS)[:, None]
        samples = (base + COVER).ravel()
        self.sampled = np.full(samples[-1] + 1, -1)
        samples = samples[samples < len(words) + MODULUS]
        self.sampled[samples] = np.arange(len(samples))
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)[samples])
        blocks = blocks.view(np.dtype((np.void, blocks.itemsize * MODULUS))).ravel()
        ranks = [np.unique(blocks, return_inverse=True)[1].ravel() + 1]
        step = len(COVER)  # samples lie in order, so the next block's sample is as many places on
        while len(samples) and ranks[-1].max() < len(samples):
            later = np.append(ranks[-1][step:], np.zeros(min(step, len(samples)), np.int64))
            ranks.append(np.unique(ranks[-1] * (len(samples) + 1) + later, return_inverse=True)[1].ravel() + 1)
            step *= 2
        self.rank = ranks[-1] - 1
        order = np.argsort(self.rank)
        self.minima = [self._shared_blocks(order[:-1], order[1:], ranks)]
        while 2 ** len(self.minima) <= len(self.minima[0]):
            last, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))
        first, second = np.nonzero((COVER[:, None] - COVER[None, :]) % MODULUS)
        self.meeting = np.zeros(MODULUS, np.int64)
        self.meeting[(COVER[second] - COVER[first]) % MODULUS] = COVER[first]
        self.meeting[0] = COVER[0]

    @staticmethod
    def _shared_blocks(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        a, b, shared = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = np.maximum(a, b) < len(ranks[level])
            equal = np.zeros(len(a), bool)
            equal[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
            shared += equal * 2 ** level
            a, b = a + equal * len(COVER) * 2 ** level, b + equal * len(COVER) * 2 ** level
        return shared

    def _nearby(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words among the next 31."""
        steps = np.arange(MODULUS)
        differ = self.words[a[:, None] + steps] != self.words[b[:, None] + steps]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), MODULUS)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from each place of ``a`` and the other one of ``b`` on."""
        found = self._nearby(a, b)
        far = np.flatnonzero(found == MODULUS)
        if len(far):
            a, b = a[far], b[far]
            ahead = (self.meeting[(b - a) % MODULUS] - a) % MODULUS
            first, second = self.rank[self.sampled[a + ahead]], self.rank[self.sampled[b + ahead]]
            low, high = np.minimum(first, second), np.maximum(first, second)
            level = np.frexp(high - low)[1] - 1
            blocks = np.zeros(len(far), np.int64)
            for one in np.unique(level):
                at, table = level == one, self.minima[one]
                blocks[at] = np.minimum(table[low[at]], table[high[at] - 2 ** int(one)])
            ahead += blocks * MODULUS
            found[far] = ahead + self._nearby(a + ahead, b + ahead)
        return found


def _candidates(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods at which runs may lie; the texts stand one after the other, long ones first."""
    ends = np.cumsum(lengths + 1) - 1
    half = MIN_WORDS // 3  # a run's match goes on for so many words on one side of the grid point at least
    places, periods = [], []
    for period in range(1, int(lengths[0]) // MIN_PERIODS + 1):
        texts = int(np.searchsorted(-lengths, -max(MIN_WORDS, MIN_PERIODS * period), side="right"))
        if not texts:
            break
        end = ends[texts - 1]
        grid = max(MIN_WORDS - period, (MIN_PERIODS - 1) * period)
        at = np.flatnonzero(words[:end - period:grid] == words[period:end:grid]) * grid
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), period))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, periods = np.concatenate(places), np.concatenate(periods)
    padded = np.concatenate([np.arange(half) - 10**15, words, np.arange(half) - 10**16])
    after, before = np.ones(len(places), bool), np.ones(len(places), bool)
    far = np.minimum(places + periods, len(words))
    for i in range(half):
        after &= padded[half + places + i] == padded[np.minimum(half + far + i, len(padded) - 1)]
        before &= padded[half + places - 1 - i] == padded[half + far - 1 - i]
    likely = after | before
    return places[likely], periods[likely]


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given as word numbers: rows of start, length and period, by start and period."""
    found = [np.zeros((0, 3), np.int64) for _ in texts]
    order = sorted((i for i, words in enumerate(texts) if len(words) >= MIN_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return found

    def joined(chosen):  # texts end in marks that equal nothing
        lengths = np.array([len(texts[i]) for i in chosen])
        marks = [np.array([-1 - k]) for k in range(len(chosen))]
        return np.concatenate([part for i, mark in zip(chosen, marks) for part in (texts[i], mark)]), lengths

    words, lengths = joined(order)
    places, periods = _candidates(words, lengths)
    if not len(places):
        return found
    begins = np.cumsum(lengths + 1) - lengths - 1
    owner = np.searchsorted(begins, places, side="right") - 1
    live, owner_now = np.unique(owner, return_inverse=True)
    chosen = [order[k] for k in live]
    places = places - begins[owner]
    words, lengths = joined(chosen)
    begins = np.cumsum(lengths + 1) - lengths - 1
    places = places + begins[owner_now]
    ahead, back = Extensions(words), Extensions(words[::-1])
    rows = []
    for k in range(0, len(places), PROBES):
        place, period = places[k:k + PROBES], periods[k:k + PROBES]
        inside = place + period < len(words)
        place, period = place[inside], period[inside]
        after = ahead.common(place, place + period)
        before = back.common(len(words) - place, len(words) - place - period)
        length = before + after + period
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        rows.append(np.unique(np.stack([place - before, length, period], axis=1)[long], axis=0))
    rows = np.unique(np.concatenate(rows), axis=0)
    # The same stretch also shows up under multiples of its period; the smallest comes first.
    rows = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))[:len(rows)]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    owner = np.searchsorted(begins, rows[:, 0], side="right") - 1
    for k in np.unique(owner):
        own = rows[owner == k].copy()
        own[:, 0] -= begins[k]
        found[chosen[k]] = own
    return found


def _kept(count: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay: all but those that lie in a run after its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _collapse(batches):
    def result(ids, texts):
        split = [text.encode().split() if text else [] for text in texts]
        numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices
        ends = np.cumsum([len(words) for words in split])
        runs = find_runs(np.split(numbers.to_numpy(zero_copy_only=False).astype(np.int64), ends[:-1]))
        kept = []
        for words, own in zip(split, runs):
            if len(own):
                words = [words[i] for i in np.flatnonzero(_kept(len(words), own)).tolist()]
            kept.append(b" ".join(words).decode())
        rows = np.concatenate(runs)
        structs = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
        counts = np.append(0, np.cumsum([len(own) for own in runs]))
        return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(counts, pa.int32()), structs), pa.array(kept, pa.string())],
                                          names=["doc_id", "runs", "text"])

    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)) // (6 * PIECE_WORDS)
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                part = batch.slice(start, end - start)
                yield result(part.column("doc_id"), part.column("text").to_pylist())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document with its runs, and its text with every run cut down to its first period.

    Words are what white space (space, tab, line ends) separates, compared as they are written.
    A run has at least 24 words and three periods.  Returns one row per input row: ``doc_id``,
    ``runs`` (start as word number from 0, length and period in words, by start, then period)
    and ``text`` (the words that stay, one space between).  Null, empty and blank texts have no
    runs and give empty text; repeated rows are worked on like any other, and other columns don't
    matter.  An empty table gives no rows.  Whole texts are read, each in one task.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_collapse, RUNS)


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document of :func:`collapse_runs`: how many runs, the one that repeats most, and digests of the runs and the text.

    Of runs that repeat equally often the first counts.
    """
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    strongest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = F.col("best")
    return collapsed.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
