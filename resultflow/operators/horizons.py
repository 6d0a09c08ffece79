"""One continuous series out of the overlapping windows of a rolling-horizon result file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow.functions.text import cell, split_fields
from resultflow.functions.values import coerce_double
from resultflow.operators.joins import join_file_frame
from resultflow.operators.pruning import kept_series
from resultflow.sources.folder import ResultFolder


def stitch_horizons(folder: ResultFolder) -> DataFrame:
    """One row per file, kept series and time: the value of the last line with that time, and that of the first.

    Windows follow each other in a file and overlap, so a time can stand on several lines (``windows`` of them).
    ``value`` is what the latest window says and ``first_value`` the earliest forecast; either is null
    where its cell is missing or text.  Lines without a time give no row.  The first and last line of each time
    are found before lines are split into cells, so no cell is shuffled.
    """
    series = kept_series(folder.series_profile).select("file_id", "pos", "name", "component", "zone", "parameter")
    plan = folder.file_plan(series)
    lines = folder.data_lines(plan.drop("emit")).where(F.col("time").isNotNull())
    steps = lines.groupBy("file_id", "time").agg(
        F.max_by("line", "line_no").alias("last"), F.min_by("line", "line_no").alias("first"), F.count(F.lit(1)).alias("windows"))
    joined = join_file_frame(steps, plan.select("file_id", "duration", "scenario", "emit"))
    # Lines are split before the explode, or they would be split again for every cell.
    split = joined.withColumns({"last": split_fields(F.col("last")), "first": split_fields(F.col("first"))})
    cells = split.select("file_id", "time", "duration", "scenario", "windows", "last", "first", F.explode("emit").alias("s"))
    return cells.select(
        "file_id", "s.pos", "time", "duration", "scenario", "s.component", "s.zone", "s.parameter",
        coerce_double(cell(F.col("last"), F.col("s.pos"))).alias("value"),
        coerce_double(cell(F.col("first"), F.col("s.pos"))).alias("first_value"), "windows")
