"""Collocations against a plain count of all word sequences, on made-up rows."""

from __future__ import annotations

import collections
import re

import numpy as np
import pyarrow as pa
import pytest

from resultflow.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string, uses long"


def counts(rows) -> dict:
    """How often every sequence of up to three words occurs in each language."""
    found = collections.defaultdict(collections.Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    found[lang or "und"][tuple(words[i:i + size])] += 1
    return found


def expected(rows, least, best):
    out = []
    for lang, uses in counts(rows).items():
        wanted = {p: a for p, a in uses.items() if len(p) > 1 and a >= least}
        longer = collections.Counter()
        for phrase, a in wanted.items():
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for phrase, a in wanted.items():
            if 100 * longer.get(phrase, 0) < 50 * a:
                score, k = min((1_000_000 * a * a // (uses[phrase[:k]] * uses[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), uses[phrase[:k]], uses[phrase[k:]]))
        words = sum(a for phrase, a in uses.items() if len(phrase) == 1)
        out += [(lang, i + 1, p.decode(), -a, l, r, words, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    words = ["New", "york", "city", "é", "É", "x", "of", "the", "ab c"]
    text = lambda n: "".join(w + s for w, s in zip(rng.choice(words, n), rng.choice([" ", "  ", "\t", ". ", "\n", "!"], n, p=[.7, .1, .05, .05, .05, .05])))
    texts = [None, "", " \t\n", "...", "one", *[text(60) for _ in range(30)], text(20_000), "ha " * 500]
    return [(i // 2, t, [None, "de", "en", "und", ""][i % 5], "clash", 1) for i, t in enumerate(texts + texts[-3:])]


def test_collocations(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    rows = [(i, t, "und" if lang is None else lang or "-", *rest) for i, t, lang, *rest in rows]
    for least, best in ((3, 2000), (10, 4)):
        want = [("" if lang == "-" else lang, *rest) for lang, *rest in expected(rows, least, best)]
        assert sorted(tuple(r) for r in collocations.collocations(docs, least, best).collect()) == sorted(want)
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_phrases_with_equal_marks_are_told_apart(rows):
    """With every bit set, all phrases pass for frequent ones and the texts decide."""
    class EveryBit:
        value = b"\xff" * (2**collocations.MARK_BITS // 8)

    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(rows)), pa.array([r[1] for r in rows])], names=["lang", "text"])
    found = collections.Counter()
    for part in collocations._locate(EveryBit)([batch]):
        for row in part.to_pylist():
            if row["phrase"] is not None:
                found[tuple(row["phrase"].split(" "))] += row["uses"]
    assert found == counts([(0, r[1], "en") for r in rows])["en"]


def test_long_texts_are_cut_where_phrases_end(monkeypatch):
    monkeypatch.setattr(collocations, "PIECE_BYTES", 10)
    text = "a b c d e f g h i j k l m n. a b c, d e\nf g h i j k l m n o p q r s t u v w x y z"
    portions = [bytes(p) for p in collocations._portions(pa.array([text, None, "", "end"]))]
    assert b"".join(portions) == b"\n" + text.encode() + b"\n\n\nend" and len(portions) > 3
    assert all(p[:1] in b"\n.," for p in portions)
