"""Cell and name rules on single values, against the plain-Python restatement in brute.py."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import brute
from resultflow import DEFAULT_START
from resultflow.functions.names import pruning_group, series_name_parts, split_model
from resultflow.functions.text import cell, count_fields, field_at, has_more_fields, missing_to_null, split_fields
from resultflow.functions.values import coerce_double, seconds_to_timestamp

CELLS = [
    "1", "-2", "+3", " 4 ", "1.5", ".5", "5.", "1e3", "1E-2", "-1.5e+2", "inf", "-Infinity", "INF",
    "nan", "NaN", "NA", "", "#N/A", "None", "null", "1,5", "≈3", "infeasible", "0x10", "1e", "e3", "--1",
    "0x1p3", "0X1P3", "5d", "5f", "1.5D", "2/", "/", ".", "-", "\t7", "\x017", "7\x01", "7 ", "1 2", "2026-01-01", "1e400", "٣",
    "3600.0", "-3600", "0.000001", "12345678901234567890", "-63000000000", "63000000000",
]
NAMES = [
    "Gas_North.Power", "Heat_Nord_1.Q", "Stack.v2_North.Eff", "_x.p", "Objective", "Total_cost",
    "A_B.c.d", "A_.c", "A_B.", "Value", "Time.1", "Pv_Süd.Power",
]


def test_cells_coerce_like_the_rules(spark):
    df = spark.createDataFrame([(c,) for c in CELLS], "raw string")
    raw = missing_to_null(F.col("raw"))
    rows = df.select("raw", coerce_double(raw).alias("v"), seconds_to_timestamp(raw, DEFAULT_START).alias("t")).collect()
    for r in rows:
        want = brute.to_double(brute.missing(r.raw))
        if want is None:
            assert r.v is None, r.raw
        else:
            assert r.v == want or (math.isinf(want) and r.v == want), r.raw
        assert r.t == brute.to_time(brute.missing(r.raw)), r.raw


def test_fields_are_found_without_cutting_the_line(spark):
    lines = ["1;2;3", "", ";", "NA;4", "7", '"a;b";2', '1;"x;y";', "Süd;≈3;"]
    df = spark.createDataFrame([(text, pos) for text in lines for pos in (1, 2, 5, None)], "line string, pos int")
    fields = split_fields(F.col("line"))
    for r in df.select("line", "pos", count_fields(F.col("line")).alias("n"), F.size(fields).alias("want_n"),
                       field_at(F.col("line"), F.col("pos")).alias("text"), cell(fields, F.col("pos")).alias("want")).collect():
        assert (r.n, r.text) == (r.want_n, r.want), (r.line, r.pos)


def test_lines_longer_than_a_header_are_found_without_counting(spark):
    lines = ["1;2;3", "", ";", "7", "1;2;", '"a;b";2', '1;"x;y";', "Süd;≈3;"]
    df = spark.createDataFrame([(text, n) for text in lines for n in (1, 2, 3, 4)], "line string, n int")
    for r in df.select("line", "n", has_more_fields(F.col("line"), F.col("n")).alias("more"), F.size(split_fields(F.col("line"))).alias("size")).collect():
        assert r.more == (r.size > r.n), (r.line, r.n)


def test_series_names_split_like_the_rules(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "name string")
    c, z, p = series_name_parts(F.col("name"))
    rows = df.select("name", c.alias("c"), z.alias("z"), p.alias("p"), pruning_group(F.col("name")).alias("g")).collect()
    for r in rows:
        assert (r.c, r.z, r.p) == brute.name_parts(r.name), r.name
        assert r.g == brute.group_of(r.name), r.name


def test_model_splits_at_first_underscore(spark):
    # made-up Model cells, including padded, bare and one-sided ones
    cases = {
        "Gas_North": ("Gas", "North"), " Gas ": ("Gas", "Central"), "_Zone": ("", "Zone"),
        "Comp_": ("Comp", ""), "A_B_C": ("A", "B_C"),
    }
    df = spark.createDataFrame([(m,) for m in cases], "model string")
    comp, zone = split_model(F.col("model"))
    got = {r.model: (r.c, r.z) for r in df.select("model", comp.alias("c"), zone.alias("z")).collect()}
    assert got == cases
