"""Jobs over whole folders of files and their load log, against plain Python over the same tables."""

from __future__ import annotations

import collections
import math

import pandas as pd
import pytest

import brute
from resultflow import jobs
from resultflow.sinks.compaction import compact_store
from resultflow.sinks.store import Store

KEYED_READING = ["duration", "scenario", "time", "component", "zone", "parameter", "value"]


class Given:
    """The tables of one folder as plain rows, and its files read by brute force."""

    def __init__(self, folder):
        self.folder = folder
        table = lambda name: pd.read_parquet(f"{folder}/{name}.parquet").astype(object)
        listed, lines = table("result_files"), table("result_lines")
        self.files = {f.file_id: f for f in brute.load_files(list(zip(listed.file_id, listed.path)), zip(lines.file_id, lines.line_no, lines.line))}
        self.modified = dict(zip(listed.file_id, listed.modified_at))
        self.rows = lambda name: [{k: None if isinstance(v, float) and math.isnan(v) or v is pd.NaT else v for k, v in row.items()}
                                  for row in table(name).to_dict("records")]

    def accepted(self, kind):
        return [f for f in self.files.values() if f.kind == kind and not f.reason]

    def stored(self, table):
        """Stored facts with their key, (None, None) for unknown scenarios."""
        keys = {row["id"]: (row["duration"], row["scenario"]) for row in self.rows("store_scenarios")}
        return [(*keys.get(row["scenario_id"], (None, None)), row) for row in self.rows(table)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def given(request, data_dir):
    return Given(f"{data_dir}/{request.param}")


def bag(rows):
    return collections.Counter(tuple(x.to_pydatetime() if isinstance(x, pd.Timestamp) else x for x in row) for row in rows)


def label(part):
    return "nan" if part is None else part


def test_stitched_horizons(spark, given):
    want = {}
    for f in given.accepted("timeseries"):
        for line, pos, time, *names, value in sorted(f.numbered_rows(), key=lambda row: row[0]):
            if time is not None:
                first, count = want.get((f.file_id, pos, time), (None, None, value, 0))[-2:]
                want[f.file_id, pos, time] = (f.duration, f.scenario, *names, value, first if count else value, count + 1)
    got = jobs.stitch_horizons(spark, given.folder).collect()
    assert bag(got) == bag((*key, *row) for key, row in want.items())


def test_plan_changes(spark, given):
    exports = collections.defaultdict(list)
    for f in given.accepted("plan"):
        exports[f.duration, f.scenario].append((given.modified[f.file_id], f.name.encode(), f))
    want = []
    for key, chain in exports.items():
        states = [(f.file_id, {row[1:4]: (row[4], row[5]) for row in sorted(f.plan_rows(), key=lambda row: row[0])})
                  for *_, f in sorted(chain, key=lambda export: export[:2])]
        for (_, old), (file_id, new) in zip(states, states[1:]):
            for indicator in old.keys() | new.keys():
                before, after = old.get(indicator), new.get(indicator)
                if before != after:
                    change = "added" if before is None else "removed" if after is None else "changed"
                    (v0, u0), (v1, u1) = before or (None, None), after or (None, None)
                    want.append((file_id, *key, *indicator, change, v0, v1, u0, u1))
    assert bag(jobs.plan_changes(spark, given.folder).collect()) == bag(want)


def test_incoming_rule_breaks(spark, given):
    want = []
    limits = {"component": 100, "zone": 100, "parameter": 100}, {"component": 500, "zone": 500, "indicator": 500, "unit": 50, "alias": 100}
    for f in given.files.values():
        if f.reason:
            continue
        key = [f"{c}_length" for c, text in (("duration", f.duration), ("scenario", f.scenario)) if len(text) > 50]
        if f.kind == "timeseries":
            for line, pos, time, *names, _ in f.numbered_rows():
                rules = key + ["time_null"] * (time is None) + [f"{c}_length" for (c, n), t in zip(limits[0].items(), names) if t and len(t) > n]
                want += [("timeseries", f.file_id, line, pos, tuple(sorted(rules)))] if rules else []
        else:
            for line, component, zone, indicator, _, unit, alias in f.plan_rows():
                texts = zip(limits[1].items(), (component, zone, indicator, unit, alias))
                rules = key + [f"{c}_length" for (c, n), text in texts if text and len(text) > n]
                want += [("plan", f.file_id, line, 0, tuple(sorted(rules)))] if rules else []
    got = [(*row[:4], tuple(row[4])) for row in jobs.incoming_rule_breaks(spark, given.folder).collect()]
    assert bag(got) == bag(want)


def test_replacing_everything_in_one_commit(spark, given):
    facts = {("timeseries", 1): [(*k, row["value"]) for *k, row in given.stored("store_readings")],
             ("plan", 1): [(*k, row["value"]) for *k, row in given.stored("store_indicators")]}
    incoming = {"timeseries": [(f.duration, f.scenario, row[-1]) for f in given.accepted("timeseries") for row in f.numbered_rows()],
                "plan": [(f.duration, f.scenario, row[4]) for f in given.accepted("plan") for row in f.plan_rows()]}
    for kind, new in incoming.items():
        keys = {row[:2] for row in new}
        facts[kind, 2] = [row for row in facts[kind, 1] if row[:2] not in keys] + new
    want = []
    for (kind, version), rows in facts.items():
        by_key = collections.defaultdict(list)
        for *key, value in rows:
            by_key[tuple(key)].append(value)
        for key, values in by_key.items():
            finite = [v for v in values if v is not None and math.isfinite(v)]
            want.append((version, kind, *key, len(values), sum(v is not None for v in values), min(finite, default=None), max(finite, default=None)))
    assert bag(jobs.replace_in_one_commit(spark, given.folder).collect()) == bag(want)


def refreshed(given):
    """Stored readings after a refresh, and the files that it loads."""
    loaded = collections.defaultdict(list)
    for run in given.rows("store_runs"):
        if run["action"] in ("upload", "replace"):
            loaded[run["file_id"]].append(run["loaded_at"])
    newest = {}
    for f in given.accepted("timeseries"):
        newest[f.duration, f.scenario] = max(newest.get((f.duration, f.scenario), (given.modified[f.file_id], b"")),
                                             (given.modified[f.file_id], f.name.encode(), f), key=lambda export: export[:2])
    due = {key: f for key, (modified, _, f) in newest.items() if not any(at >= modified for at in loaded[f.file_id]) and f.numbered_rows()}
    kept = [(*key, *[row[c] for c in KEYED_READING[2:]]) for *key, row in given.stored("store_readings") if tuple(key) not in due]
    return kept + [(*key, row[2], *map(label, row[3:6]), row[6]) for key, f in due.items() for row in f.numbered_rows()], due


def test_compaction_keeps_every_row_in_fewer_files(spark, given):
    _, readings, indicators = jobs.stored(spark, given.folder)
    store = jobs.store_copy(spark, given.folder, "store")
    store.create(readings=readings.repartition(7), indicators=indicators.repartition(7))
    open_before = store.readings
    report = {r["tbl"]: (r["files_before"], r["files_after"]) for r in compact_store(store).collect()}
    assert report["readings"][1] <= report["readings"][0] / 3 and report["indicators"][1] <= report["indicators"][0]
    assert bag(store.readings.collect()) == bag(readings.collect()) == bag(open_before.collect())
    assert bag(store.indicators.collect()) == bag(indicators.collect())
    for path in store.readings.inputFiles():
        rows = pd.read_parquet(path.removeprefix("file://"))
        assert rows.sort_values(["component", "zone", "parameter", "time", "id"], key=lambda c: c.str.encode("utf-8") if c.dtype == object else c).index.is_monotonic_increasing
    compact_store(store, file_bytes=10_000)  # full files cut a table, not its rows
    assert bag(Store(spark, store.root).readings.collect()) == bag(readings.collect())
