"""Stitching overlapping windows: no cell is shuffled, and the first and last line of a time count."""

from __future__ import annotations

import re

from resultflow.operators.horizons import stitch_horizons
from resultflow.sources.folder import ResultFolder


def test_lines_are_stitched_before_they_are_split(spark):
    texts = ["Time;Gas_North.Power;Pv_North.Power", "0;1;5", "3600;2;6", "3600;3;x", "7200;4;7"]
    listing = spark.createDataFrame([(1, "data/1y_base_results_rollinghorizon.csv", 1, None)],
                                    "file_id long, path string, size_bytes long, modified_at timestamp")
    lines = spark.createDataFrame([(1, i + 1, text) for i, text in enumerate(texts)], "file_id long, line_no int, line string")
    steps = stitch_horizons(ResultFolder(listing, lines))
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", steps._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not any("pos" in keys for keys in shuffles)
    got = sorted((r["component"], r["time"].hour, r["value"], r["first_value"], r["windows"]) for r in steps.collect())
    assert got == [("Gas", 0, 1.0, 1.0, 1), ("Gas", 1, 3.0, 2.0, 2), ("Gas", 2, 4.0, 4.0, 1),
                   ("Pv", 0, 5.0, 5.0, 1), ("Pv", 1, None, 6.0, 2), ("Pv", 2, 7.0, 7.0, 1)]
