"""Periodic runs against a comparison of every word with the one a period later, on made-up rows."""

from __future__ import annotations

import numpy as np

from resultflow.llm import periodic_runs


def slow_runs(words) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda run: (run[0], run[2]))


def slow_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeating(rng, size: int, kinds: int) -> np.ndarray:
    words = rng.integers(0, kinds, size)
    for _ in range(rng.integers(0, 4)):
        start, period, length = rng.integers(0, max(1, size)), rng.integers(1, 40), rng.integers(1, 300)
        for i in range(start + period, min(size, start + length)):
            words[i] = words[i - period]
    return words.astype(np.int64)


def test_runs_of_many_texts_at_once():
    rng = np.random.default_rng(3)
    for _ in range(150):
        texts = [repeating(rng, int(rng.integers(0, 400)), int(rng.choice([1, 2, 3, 50]))) for _ in range(rng.integers(1, 6))]
        for words, runs in zip(texts, periodic_runs.find_runs(texts)):
            assert [tuple(run) for run in runs.tolist()] == slow_runs(words.tolist())


def test_collapsed_documents(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", " \n\t ", "a b c", "la " * 24, "la " * 23, "La la " * 12, "é b x\n" * 30, "one two three " * 9_000,
             *[" ".join(map(str, repeating(rng, 300, 3))) for _ in range(20)]]
    rows = [(i // 2, text, "clash", "clash") for i, text in enumerate(texts + texts[-4:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period string").repartition(3)
    want = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = slow_runs(words) if len(words) < 9_000 else [(0, 27_000, 3)]
        want.append((doc_id, runs, slow_collapse(words, runs)))
    collapsed = periodic_runs.collapse_runs(docs)
    assert sorted((r["doc_id"], [tuple(run) for run in r["runs"]], r["text"]) for r in collapsed.collect()) == sorted(want)
    reports = periodic_runs.run_report(collapsed.where("doc_id = 4")).collect()
    assert ("3", 27_000, 9_000_000) in {(str(r["period"]), r["length"], r["exponent_milli"]) for r in reports}
    assert periodic_runs.run_report(periodic_runs.collapse_runs(docs.limit(0))).collect() == []


def test_report_names_the_run_that_repeats_most(spark):
    given = spark.createDataFrame([(1, [(0, 30, 10), (40, 24, 8), (70, 31, 10), (110, 62, 20)], "x"), (2, [], "")], periodic_runs.RUNS)
    best = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in periodic_runs.run_report(given).collect()}
    assert best == {1: (4, 70, 31, 10, 3100), 2: (0, None, None, None, None)}
