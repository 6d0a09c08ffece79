"""Plain-Python restatement of the file rules, used as the expected side of tests.

It reads small inputs row by row with the standard csv module and applies
the rules directly (sorting and comparing whole series), with no hashing and
no Spark, so that it checks the distributed jobs independently.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", re.ASCII)
INF = re.compile(r"^\s*[+-]?inf(inity)?\s*$", re.ASCII | re.IGNORECASE)
INT = re.compile(r"^\s*[+-]?\d+\s*$", re.ASCII)
NAME = re.compile(r"^([^_]+)_([^.]+)\.(.+)$")
START = dt.datetime(2019, 1, 1)
TS_SUFFIX = "_results_rollinghorizon.csv"
PLAN_SUFFIX = "_results_PLAN.csv"


def split_line(line: str) -> list[str]:
    return next(csv.reader([line], delimiter=";", quotechar='"'), [])


def to_double(raw):
    if raw is None:
        return None
    if DEC.match(raw):
        return float(raw.strip())
    if INF.match(raw):
        return float("-inf") if raw.strip().startswith("-") else float("inf")
    return None


def to_time(raw):
    if raw is None or not DEC.match(raw):
        return None
    micros = (Decimal(raw.strip()) * 1_000_000).to_integral_value(rounding="ROUND_FLOOR")
    step = dt.timedelta(microseconds=1)
    if not (dt.datetime.min - START) // step <= micros <= (dt.datetime.max - START) // step:
        return None
    return START + dt.timedelta(microseconds=int(micros))


def missing(raw):
    return None if raw is None or raw in MISSING else raw


def kind_of(name: str) -> str:
    if name.endswith(TS_SUFFIX):
        return "timeseries"
    if name.endswith(PLAN_SUFFIX):
        return "plan"
    return "unknown"


def key_of(name: str, kind: str):
    base = name
    if kind == "timeseries":
        base = name[: -len(TS_SUFFIX)]
    elif kind == "plan":
        base = name[: -len(PLAN_SUFFIX)]
    parts = base.split("_")
    return parts[0], (parts[1] if len(parts) >= 2 else "Unknown")


def group_of(name: str) -> str:
    u, d = name.find("_"), name.find(".")
    return name[:u] if (u != -1 and d != -1 and u < d) else name


def name_parts(name: str):
    m = NAME.match(name)
    return (m.group(1), m.group(2), m.group(3)) if m else (None, None, None)


def named_fields(fields, plan: bool):
    kept = [(i, f) for i, f in enumerate(fields, start=1)
            if f != "" and not (f.lower().startswith("unnamed") if plan else f.startswith("Unnamed"))]
    taken, out = {f for _, f in kept}, []
    given = set()
    for i, f in kept:
        name, k = f, 0
        while name in given or (k and name in taken):
            k += 1
            name = f"{f}.{k}"
        given.add(name)
        out.append((i, name))
    return out


class File:
    def __init__(self, file_id, name, lines):
        self.file_id = file_id
        self.name = name
        self.kind = kind_of(name)
        self.duration, self.scenario = key_of(name, self.kind)
        content = sorted(set(lines))
        nonblank = [(n, l) for n, l in content if l.strip() != ""]
        self.header = split_line(nonblank[0][1]) if nonblank else None
        self.data = [(n, split_line(l)) for n, l in nonblank[1:]]
        self.named = named_fields(self.header, self.kind == "plan") if self.header is not None else []
        names = [n for _, n in self.named]
        self.time_pos = next((p for p, n in self.named if n == "Time"), None)
        self.series = [(p, n) for p, n in self.named if n != "Time"]
        self.reason = None
        if self.header is None:
            self.reason = "empty"
        elif self.kind == "timeseries" and self.time_pos is None:
            self.reason = "no_time"
        elif self.kind == "plan" and "Model" not in names:
            self.reason = "no_model"
        elif self.kind == "plan" and ("Component" in names or "Zone" in names):
            self.reason = "zone_column"
        elif any(len(f) > len(self.header) for _, f in self.data):
            self.reason = "long_row"
        elif self.kind == "timeseries" and any(
            missing(self.cell(f, self.time_pos)) is not None and not DEC.match(self.cell(f, self.time_pos))
            for _, f in self.data
        ):
            self.reason = "bad_time"

    @staticmethod
    def cell(fields, pos):
        return missing(fields[pos - 1]) if pos is not None and pos <= len(fields) else None

    def column(self, pos):
        return [self.cell(f, pos) for _, f in self.data]

    def value_type(self, pos):
        col = self.column(pos)
        if any(r is not None and to_double(r) is None for r in col):
            return "text"
        if all(r is not None and INT.match(r) for r in col):
            return "int"
        return "float"

    def flags(self, pos):
        col = self.column(pos)
        vt = self.value_type(pos)
        ok = vt != "text" and len(col) > 0 and all(r is not None for r in col)
        vals = [to_double(r) for r in col]
        return vt, ok and all(v == 0 for v in vals), ok and all(v == 1 for v in vals)

    def comparable(self, pos):
        vt = self.value_type(pos)
        col = self.column(pos)
        if vt == "text":
            return vt, col
        if vt == "int":
            return vt, [int(r) for r in col]
        return vt, [None if r is None else to_double(r) + 0.0 for r in col]

    def duplicates(self, positional: bool):
        """pos -> leftmost duplicate pos (or None) for eligible series."""
        groups = {}
        for p, n in self.series:
            groups.setdefault(group_of(n), []).append(p)
        out = {}
        if len(self.series) < 2 or not self.data:
            return out
        for members in groups.values():
            if len(members) < 2:
                continue
            cands = [p for p in members if not any(self.flags(p)[1:])]
            for p in cands:
                vt, vals = self.comparable(p)
                key = vals if positional else sorted(vals, key=lambda v: (v is None, str(type(v)), v if v is not None else 0))
                first = None
                for q in cands:
                    vq, valq = self.comparable(q)
                    kq = valq if positional else sorted(valq, key=lambda v: (v is None, str(type(v)), v if v is not None else 0))
                    if vq == vt and kq == key:
                        first = q
                        break
                out[p] = first if first < p else None
        return out

    def survivors(self, remove_duplicates=True, remove_zeros=True, positional=False):
        if len(self.series) <= 1 or not self.data or (not remove_duplicates and not remove_zeros):
            return [p for p, _ in self.series]
        groups = {}
        for p, n in self.series:
            groups.setdefault(group_of(n), []).append(p)
        dups = self.duplicates(positional)
        keep = []
        for p, n in self.series:
            if len(groups[group_of(n)]) == 1:
                keep.append(p)
                continue
            _, z, o = self.flags(p)
            if z or o:
                if not remove_zeros:
                    keep.append(p)
            elif not remove_duplicates or dups.get(p) is None:
                keep.append(p)
        return keep

    def long_rows(self, **kw):
        names = dict(self.series)
        out = []
        for p in self.survivors(**kw):
            c, z, pa = name_parts(names[p])
            for n, f in self.data:
                raw = self.cell(f, p)
                out.append((self.file_id, self.duration, self.scenario, to_time(self.cell(f, self.time_pos)),
                            c, z, pa, raw, to_double(raw)))
        return out

    def numbered_rows(self):
        """Surviving cells with line number and position: (line_no, pos, time, component, zone, parameter, value)."""
        names = dict(self.series)
        return [(n, p, to_time(self.cell(f, self.time_pos)), *name_parts(names[p]), to_double(self.cell(f, p)))
                for p in self.survivors() for n, f in self.data]

    def plan_rows(self):
        """(line_no, component, zone, indicator, value, unit, alias) of a plan file."""
        pos = {}
        for p, n in self.named:
            pos.setdefault(n, p)
        out = []
        for n, f in self.data:
            model, indicator, value, unit, alias = (self.cell(f, pos.get(c)) for c in ("Model", "Indicator", "Value", "Unit", "Alias"))
            component, _, zone = (model if model is not None else "nan").strip().partition("_")
            zone = zone if "_" in (model or "").strip() else "Central"
            out.append((n, component, zone, indicator if indicator is not None else "nan", to_double(value), unit, alias))
        return out


def load_files(listing_rows, line_rows, folder="data"):
    """listing_rows: (file_id, path); line_rows: (file_id, line_no, line)."""
    by_file = {}
    for fid, n, l in line_rows:
        by_file.setdefault(fid, []).append((n, l))
    files = []
    for fid, path in listing_rows:
        if not (path.startswith(folder + "/") and "/" not in path[len(folder) + 1:] and path.endswith(".csv")):
            continue
        name = path[len(folder) + 1:]
        if kind_of(name) == "unknown":
            continue
        files.append(File(fid, name, by_file.get(fid, [])))
    return files
