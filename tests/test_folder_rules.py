"""Folder reading, rejection and pruning checked against the plain-Python restatement in brute.py."""

from __future__ import annotations

import collections
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from resultflow.operators import file_reports, reshape, scenarios
from resultflow.sources.folder import ResultFolder

MODIFIED = dt.datetime(2026, 3, 5, 12, 0)

# Made-up result files for the test: every odd case the reader has to handle.
FILES = {
    1: ("data/1y_base_results_rollinghorizon.csv", [
        "Time;Gas_North.Power;Gas_South.Power;Gas_East.Power;Wind_North.On;Pv_North.Power;Objective",
        "0;1;3;0;1;2.5;7",
        "3600;2;2;0;1;NA;7",
        "3600.0;3;1;0;1;nan;7",
        "7200;4;4;0;1;1e2;7",
    ]),
    2: ("data/6m_Süd_v2_results_rollinghorizon.csv", [
        "Time;Heat_Süd.Q;Heat_Süd.Q;;Heat_Nord_1.Q;Value;",
        "-3600;1;1;9;1;x;",
        "0;2;2;9;2;infeasible;",
        "",
        "1.5;#N/A;#N/A;9;;1,5;",
    ]),
    3: ("data/1y_base_b012v2_results_rollinghorizon.csv", [
        "Time;Gas_North.Power;Gas_South.Power",
        "noon;1;2",
        "3600;1;2",
    ]),
    4: ("data/1y_low_results_rollinghorizon.csv", ["Time;A_B.c", "0;1;2", "3600;1"]),
    5: ("data/4w_high_results_rollinghorizon.csv", ["time;A_B.c", "0;1"]),
    6: ("data/4w_HIGH_results_rollinghorizon.csv", []),
    7: ("data/8760h_base_results_rollinghorizon.csv", ["Time;A_B.c;A_C.c"]),
    8: ("data/1y_base_results_PLAN.csv", [
        "Model;Indicator;Value;Unit;Alias;Comment",
        "Gas_North;Cost;1e3;EUR;g;\"a;b\"",
        " Gas ;Cost;optimal;;;",
        "_North;Emission;1,5;t;;",
    ]),
    9: ("data/1y_mid_results_PLAN.csv", ["Indicator;Value", "Cost;1"]),
    10: ("data/1y_zone_results_PLAN.csv", ["Model;Zone;Indicator;Value", "A;B;C;1"]),
    11: ("data/archive/1y_base_results_rollinghorizon.csv", ["Time;A_B.c", "0;1"]),
    12: ("data/1y_base_results_plan.csv", ["Model;Indicator;Value", "A;B;1"]),
    13: ("data/notes.log", ["hello"]),
    14: ("data/_1y_results_rollinghorizon.csv", ["Time;X_Y.z;X_W.z", "0;5;5", "1;6;6", "1;6;6"]),
    # integers that are the same double but not the same number, and as decimals the same
    16: ("data/1y_large_results_rollinghorizon.csv", [
        "Time;Id_A.n;Id_B.n;Id_C.n;Id_D.n;Id_E.n;Id_A.n.1;Id_A.n",
        "0;9007199254740992;9007199254740993;+9007199254740993;9007199254740992;9007199254740993;5;6",
        "1;3;3;3;3.0;3.0;7;8",
    ]),
    17: ("data/1y_large_results_PLAN.csv", ["Model;Indicator;Value;A;A.1;A;A", "Id_A;n;1;a;b;c;d"]),
    # the same outputs as file 1 under another scenario, one series changed and a blank line inside
    15: ("data/1y_high_results_rollinghorizon.csv", [
        "Time;Gas_North.Power;Gas_South.Power;Gas_East.Power;Wind_North.On;Pv_North.Power;Objective",
        "0;1;3;0;1;2.5;7",
        "",
        "3600;2;2;0;1;NA;7",
        "3600.0;3;1;0;1;nan;8",
        "7200;4;4;0;1;1e2;7",
    ]),
}


def listing_and_lines(spark):
    listing = [(fid, path, sum(len(x.encode()) + 1 for x in lines), MODIFIED) for fid, (path, lines) in FILES.items()]
    lines = [(fid, n, line) for fid, (_, ls) in FILES.items() for n, line in enumerate(ls, start=1)]
    # a repeated row, as the listing of lines sometimes holds
    lines.append((1, 3, FILES[1][1][2]))
    listing_df = spark.createDataFrame(listing, "file_id bigint, path string, size_bytes bigint, modified_at timestamp")
    lines_df = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    return listing, lines, listing_df, lines_df


def expected_and_actual(folder: ResultFolder, files, kw: dict):
    expected = collections.Counter()
    for f in files:
        if f.kind == "timeseries" and not f.reason:
            expected.update(f.long_rows(**kw))
    match = "positional" if kw.get("positional") else "multiset"
    options = {k: v for k, v in kw.items() if k != "positional"}
    rows = reshape.timeseries_to_long(folder, match=match, **options).collect()
    actual = collections.Counter(
        tuple(None if isinstance(x, float) and x != x else x for x in r) for r in rows
    )
    return expected, actual


SETTINGS = [dict(), dict(positional=True), dict(remove_duplicates=False), dict(remove_zeros=False),
            dict(remove_duplicates=False, remove_zeros=False)]


def test_made_up_folder_matches_brute_force(spark):
    listing, lines, listing_df, lines_df = listing_and_lines(spark)
    files = brute.load_files([(fid, path) for fid, path, _, _ in listing], lines)
    folder = ResultFolder(listing_df, lines_df)
    assert {r.file_id: r.reason for r in folder.rejects.collect()} == {f.file_id: f.reason for f in files if f.reason}
    for kw in SETTINGS:
        expected, actual = expected_and_actual(folder, files, kw)
        assert actual == expected, kw


def test_made_up_folder_prunes_as_expected(spark):
    _, _, listing_df, lines_df = listing_and_lines(spark)
    folder = ResultFolder(listing_df, lines_df)
    names = {(r.file_id, r.component, r.zone, r.parameter) for r in reshape.timeseries_to_long(folder).collect()}
    # all-zero and all-one series in a group with siblings go; the only Pv series stays
    assert (1, "Gas", "East", "Power") not in names
    assert (1, "Wind", "North", "On") in names  # alone in its group
    assert (1, "Pv", "North", "Power") in names
    # Gas_South equals Gas_North as a multiset of values (1..4 in another order)
    assert (1, "Gas", "South", "Power") not in names
    # the repeated header name is renamed and duplicates the first one
    assert sum(1 for n in names if n[0] == 2 and n[1] == "Heat" and n[2] == "Süd") == 1
    assert {n[2] for n in names if n[0] == 16 and n[3] == "n"} == {"A", "B", "D"}
    extras = next(r.extras for r in folder.plan_rows().collect() if r.file_id == 17)
    assert extras == ["A=a", "A.1=b", "A.2=c", "A.3=d"]
    positional = {(r.file_id, r.zone) for r in reshape.timeseries_to_long(folder, match="positional").collect()}
    assert (1, "South") in positional


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_tables_match_brute_force(spark, data_dir, scale):
    d = f"{data_dir}/{scale}"
    rf = pd.read_parquet(f"{d}/result_files.parquet")
    rl = pd.read_parquet(f"{d}/result_lines.parquet")
    files = brute.load_files(list(zip(rf.file_id, rf.path)), list(zip(rl.file_id, rl.line_no, rl.line)))
    folder = ResultFolder(spark.read.parquet(f"{d}/result_files.parquet"), spark.read.parquet(f"{d}/result_lines.parquet"))
    assert {r.file_id: r.reason for r in folder.rejects.collect()} == {f.file_id: f.reason for f in files if f.reason}
    for kw in SETTINGS[:4]:
        expected, actual = expected_and_actual(folder, files, kw)
        assert actual == expected, kw
    got = file_reports.cross_file_identical_series(folder)
    assert {(r.name, tuple(r.files), r.lines) for r in got.collect()} == identical_classes(files)


def test_counts_from_profiles_match_emitted_rows(spark, data_dir):
    """Row counts, scenario keys and time ranges, which emit no cells, against the brute-force rows."""
    d = f"{data_dir}/sf0.001"
    rf = pd.read_parquet(f"{d}/result_files.parquet")
    rl = pd.read_parquet(f"{d}/result_lines.parquet")
    files = brute.load_files(list(zip(rf.file_id, rf.path)), list(zip(rl.file_id, rl.line_no, rl.line)))
    folder = ResultFolder(spark.read.parquet(f"{d}/result_files.parquet"), spark.read.parquet(f"{d}/result_lines.parquet"))
    assert {r.file_id: r.reason for r in folder.rejects.collect()} == {f.file_id: f.reason for f in files if f.reason}
    counts = reshape.row_counts(folder).checkpoint()
    wide = {f.file_id: f.long_rows() for f in files if f.kind == "timeseries" and not f.reason}
    assert {r.file_id: r.rows for r in counts.where("kind = 'timeseries'").collect()} == {i: len(rows) for i, rows in wide.items()}
    plans = collections.Counter(r.file_id for r in reshape.plans_to_rows(folder, with_source=True).collect())
    assert {r.file_id: r.rows for r in counts.where("kind = 'plan' and rows > 0").collect()} == plans
    keys = {(r.duration, r.scenario): r.ts_rows for r in scenarios.distinct_scenarios(counts).where("ts_rows > 0").collect()}
    expected = collections.Counter(row[1:3] for rows in wide.values() for row in rows)
    assert keys == expected
    ranges = {r.file_id: (r.first_time, r.last_time, r.long_rows) for r in file_reports.time_range(folder).collect()}
    times = {i: [row[3] for row in rows if row[3] is not None] for i, rows in wide.items() if rows}
    assert ranges == {i: (min(t, default=None), max(t, default=None), len(wide[i])) for i, t in times.items()}


def identical_classes(files):
    """(name, sorted file ids, length) for series equal cell by cell in two or more files."""
    classes = collections.defaultdict(set)
    for f in files:
        if f.kind != "timeseries" or f.reason:
            continue
        names = dict(f.series)
        for p in f.survivors():
            classes[(names[p], tuple(f.column(p)))].add(f.file_id)
    return {(name, tuple(sorted(ids)), len(seq)) for (name, seq), ids in classes.items() if len(ids) >= 2}


def test_identical_series_across_files(spark):
    listing, lines, listing_df, lines_df = listing_and_lines(spark)
    files = brute.load_files([(fid, path) for fid, path, _, _ in listing], lines)
    folder = ResultFolder(listing_df, lines_df)
    got = file_reports.cross_file_identical_series(folder)
    found = {(r.name, tuple(r.files), r.lines) for r in got.collect()}
    assert found == identical_classes(files)
    assert ("Gas_North.Power", (1, 15), 4) in found
    assert not any(name == "Objective" for name, _, _ in found)


def test_neighbouring_lines_of_a_file_meet_in_one_task(spark):
    """However the lines are spread over the table, a series is summed up in few places."""
    lines = spark.range(4000).repartition(16).selectExpr(
        "id % 4 as file_id", "cast(id div 4 as int) as line_no", "concat(id, ';1') as line")
    listing = spark.createDataFrame([(i, f"data/1y_k{i}_results_rollinghorizon.csv", 1, None) for i in range(4)],
                                    "file_id long, path string, size_bytes long, modified_at timestamp")
    folder = ResultFolder(listing, lines.unionAll(lines.where("line_no < 10")))
    found = folder.distinct_lines(folder.candidates).withColumn("task", F.spark_partition_id()).groupBy("file_id").agg(
        F.count("*").alias("lines"), F.count_distinct("task").alias("tasks")).collect()
    assert [(r["lines"], r["tasks"]) for r in found] == [(1000, 1)] * 4


def test_tasks_grow_with_the_listed_text(spark):
    """Each cell gives a row, so large files are spread over tasks by their text and not by the small size of their shuffled lines."""
    lines = spark.range(40_000).selectExpr("id div 40000 + 1 as file_id", "cast(id as int) as line_no", "concat(id, ';1') as line")
    listing = spark.createDataFrame([(1, "data/1y_a_results_rollinghorizon.csv", 160 * 1024 * 1024, None)],
                                    "file_id long, path string, size_bytes long, modified_at timestamp")
    folder = ResultFolder(listing, lines)
    found = folder.distinct_lines(folder.candidates).withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count("line").alias("lines")).collect()
    assert sum(r["lines"] for r in found) == 40_000
    assert len(found) > 10


def rows_as_text(df, columns):
    return sorted(str(tuple(row)) for row in df.select(*columns).collect())


def test_rows_to_load_are_the_long_rows_without_text(spark):
    _, _, listing, lines = listing_and_lines(spark)
    folder = ResultFolder(listing, lines, kind="timeseries")
    whole, values = (reshape.timeseries_to_long(folder, with_positions=True, with_text=text) for text in (True, False))
    assert values.columns == [name for name in whole.columns if name != "raw"]
    assert rows_as_text(values, values.columns) == rows_as_text(whole, values.columns)


def test_restricted_folder_keeps_its_profile(spark):
    _, _, listing, lines = listing_and_lines(spark)
    folder, columns = ResultFolder(listing, lines), ["file_id", "pos", "duplicate_of", "is_zero", "is_one"]
    expected = rows_as_text(folder.series_profile.where("file_id in (1, 16)"), columns)
    part = folder.restricted(folder.candidates.where("file_id in (1, 16)").select("file_id"))
    assert "series_profile" in vars(part) and expected
    assert rows_as_text(part.series_profile, columns) == expected
