"""Score documents for toxicity and find the sentences that cause it, learned from labels of whole documents."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow.llm.frames import set_aside

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
STEMS = (4, 5, 6, 7, 8)
REMEMBERED = 400_000
NEVER = -10.0  # bias when nothing toxic is known


def word_forms(word: str) -> set[str]:
    """A word and its beginnings, so that inflected and compound forms share weights."""
    return {word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)}


def train(texts: list[str], labels: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-4,
          min_excess: float = 5.0) -> tuple[dict[str, float], float]:
    """Weights of word forms and the bias, from documents that are labelled as a whole.

    A sentence is toxic with chance p = sigmoid(bias + weights of its words), a
    document if any of its sentences is (noisy-or): 1 - product of (1 - p).  The
    gradient of the documents' log loss reaches the sentences in proportion to
    their own p, so the blame gathers on those that set toxic documents apart.
    Only forms that toxic documents hold more often than chance explains, by
    ``min_excess`` standard deviations, get a weight; the many others could only
    learn the sample by heart.
    """
    known: dict[str, int] = {}
    words, sentences, owners = [], [], []
    for number, text in enumerate(texts):
        for sentence in SENTENCE.findall(text.lower()):
            own = {known.setdefault(word, len(known)) for word in WORD.findall(sentence)}
            if own:
                words += own
                sentences += [len(owners)] * len(own)
                owners.append(number)
    if not owners or not 0 < labels.sum() < len(labels):
        return {}, -NEVER if len(labels) and labels.all() else NEVER
    words, sentences, owners = np.array(words), np.array(sentences), np.array(owners)
    forms: dict[str, int] = {}
    features, holders = [], []
    for number, word in enumerate(known):
        own = [forms.setdefault(form, len(forms)) for form in word_forms(word)]
        features += own
        holders += [number] * len(own)
    features, holders = np.array(features), np.array(holders)
    size = len(forms)
    uses = np.unique(np.stack([words, owners[sentences]]), axis=1)
    by_form = lambda by_use: np.bincount(features, np.bincount(uses[0], by_use, len(known))[holders], size)
    documents, share = by_form(np.ones(len(uses[0]))), labels.mean()
    excess = (by_form(labels[uses[1]]) - share * documents) / np.sqrt(documents * share * (1 - share))
    kept = excess[features] >= min_excess
    features, holders = features[kept], holders[kept]
    weights, bias = np.zeros(size + 1), -5.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    toxic = labels[owners] > 0
    for step in range(1, steps + 1):
        by_word = np.bincount(holders, weights[features], len(known))
        logit = np.clip(bias + weights[-1] + np.bincount(sentences, by_word[words], len(owners)), -30, 30)
        p = 1 / (1 + np.exp(-logit))
        any_toxic = -np.expm1(-np.bincount(owners, np.logaddexp(0, logit), len(texts)))
        blame = np.where(toxic, -p * (1 - any_toxic[owners]) / np.maximum(any_toxic[owners], 1e-12), p) / len(texts)
        slope = np.append(np.bincount(features, np.bincount(words, blame[sentences], len(known))[holders], size), blame.sum())
        slope[:-1] += decay * weights[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return {form: float(weights[i]) for form, i in forms.items() if abs(weights[i]) > 1e-3}, bias + float(weights[-1])


class Scorer:
    """Applies trained weights; remembers the weights of words it has seen."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias, self.known = weights, bias, {}

    def word(self, word: str) -> float:
        weight = self.known.get(word)
        if weight is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            weight = self.known[word] = sum(self.weights.get(form, 0.0) for form in sorted(word_forms(word)))
        return weight

    def score(self, text: str) -> tuple[float, list[dict]]:
        """Chance that the text is toxic, and its sentences that are more likely toxic than not."""
        lowered = text.lower()
        if len(lowered) != len(text):  # rare letters change their length; keep places right
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        clean, found = 0.0, []
        for sentence in SENTENCE.finditer(lowered):
            words = set(WORD.findall(sentence[0]))
            if words:
                logit = max(-30.0, min(30.0, self.bias + math.fsum(map(self.word, words))))
                clean -= math.log1p(math.exp(logit))
                if logit >= 0:
                    found.append({"start": sentence.start(), "length": len(sentence[0]), "score": 1 / (1 + math.exp(-logit))})
        return -math.expm1(clean), found


def _train(batches):
    texts, labels = [], []
    for batch in batches:
        texts += [text or "" for text in batch.column("text").to_pylist()]
        labels += batch.column("toxic").to_pylist()
    weights, bias = train(texts, np.array(labels, float))
    yield pa.RecordBatch.from_arrays([pa.array(["", *weights]), pa.array([bias, *weights.values()])], names=["form", "weight"])


def _score(weights: dict[str, float], bias: float):
    spans = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))

    def run(batches):
        scorer = Scorer(weights, bias)
        for batch in batches:
            scores, found = [], []
            for text in batch.column("text").to_pylist():
                score, sentences = scorer.score(text or "")
                scores.append(score)
                found.append(sentences)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(found, spans)],
                                             names=[*batch.schema.names, "_score", "_offending"])
    return run


def held_out(doc_id):
    """One document in five, by a checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def with_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = 8000) -> DataFrame:
    """Add ``_score`` (0 to 1) and ``_offending`` (start, length and score of toxic sentences) to documents.

    The classifier is fitted in one task on at most about ``training_rows``
    labelled documents, chosen by a hash of their ids among those not held out;
    only these are brought together, in the order of their ids, so reruns agree.
    Every document is scored on its whole text.  Null and empty texts score 0.
    Labels that are null or of documents not at hand are ignored; of several
    labels of one document the highest counts.  Without labels of both kinds all
    texts get the same low or high score.
    """
    usable = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    share = min(1.0, training_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**15)) < int(share * 10**15))
    model = dict(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                 .repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic")
                 .mapInArrow(_train, "form string, weight double").collect())
    bias = model.pop("", NEVER)
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema)
    return docs.mapInArrow(_score(model, bias),
                           f"{kinds}, _score double, _offending array<struct<start: int, length: int, score: double>>")


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id, held_out, score, predicted`` and ``offending`` sentences; see ``with_toxicity``."""
    return with_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_score").alias("score"),
        (F.col("_score") >= 0.5).cast("int").alias("predicted"), F.col("_offending").alias("offending"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't more likely toxic than not; columns are those of ``docs``."""
    docs, names = set_aside(docs, ["_score", "_offending"])
    return with_toxicity(docs, labels).where("_score < 0.5").drop("_score", "_offending").withColumnsRenamed(names)
