"""Wide time-series files to long rows, and plan files to indicator rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow.functions.names import MISSING_LABEL, split_model
from resultflow.functions.values import coerce_double
from resultflow.operators.pruning import MULTISET, kept_series, profile_of
from resultflow.sources.folder import ResultFolder

LONG_COLUMNS = ["file_id", "duration", "scenario", "time", "component", "zone", "parameter", "raw", "value"]
PLAN_ROW_COLUMNS = ["duration", "scenario", "component", "zone", "indicator", "value", "unit", "alias"]


def timeseries_to_long(folder: ResultFolder, remove_duplicates: bool = True, remove_zeros: bool = True,
                       match: str = MULTISET, with_positions: bool = False, with_text: bool = True) -> DataFrame:
    """Long rows of every accepted time-series file after pruning.

    One row per data line and surviving series: file_id, duration, scenario,
    time, component, zone, parameter, raw (cell text, null when missing) and
    value (raw as a number, null when not one).  Loads need no ``raw``; without ``with_text`` it is left out.
    """
    series = kept_series(profile_of(folder, match), remove_duplicates, remove_zeros)
    cells = folder.cells(series.select("file_id", "pos", "name", "component", "zone", "parameter"), with_text=with_text)
    cols = LONG_COLUMNS + (["line_no", "pos", "name", "width"] if with_positions else [])
    return cells.select(*[name for name in cols if with_text or name != "raw"])


def unpivot_series(folder: ResultFolder) -> DataFrame:
    """Every series and data line of accepted time-series files as a row, without pruning."""
    series = folder.series_catalog.select("file_id", "pos", "name", "component", "zone", "parameter")
    return folder.cells(series).select(
        "file_id", "line_no", "pos", "time", "component", "zone", "parameter", "raw"
    )


def scan_wide_csv(folder: ResultFolder) -> DataFrame:
    """Cells of every time-series file that has a header, accepted or not, each under its own header."""
    files = folder.headed_timeseries
    series = folder.catalog_of(files).select("file_id", "pos", "name", "component", "zone", "parameter")
    return folder.cells(series, files).select("file_id", "line_no", "pos", "name", "time_raw", "raw")


def row_counts(folder: ResultFolder, remove_duplicates: bool = True, remove_zeros: bool = True,
               match: str = MULTISET) -> DataFrame:
    """Rows that each accepted file gives after pruning: data lines times surviving ``series`` (plan files: data lines).

    The counts follow from the file and series profiles; no cell is emitted for them.
    """
    files = folder.file_info.where(F.col("reason").isNull()).select(
        "file_id", "kind", "name", "duration", "scenario", "data_lines")
    kept = kept_series(profile_of(folder, match), remove_duplicates, remove_zeros).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("series"))
    series = F.when(F.col("kind") == "plan", 1).otherwise(F.coalesce("series", F.lit(0)))
    return files.join(kept, "file_id", "left").withColumn("series", series.cast("bigint")).withColumn(
        "rows", (F.col("data_lines") * F.col("series")).cast("bigint")).drop("data_lines")


def plans_to_rows(folder: ResultFolder, with_source: bool = False) -> DataFrame:
    """Indicator rows of every accepted plan file, with component and zone split from Model."""
    rows = folder.plan_rows()
    component, zone = split_model(F.col("model"))
    out = rows.select(
        "file_id", "line_no", "duration", "scenario",
        component.alias("component"), zone.alias("zone"),
        F.coalesce(F.col("indicator"), F.lit(MISSING_LABEL)).alias("indicator"),
        coerce_double(F.col("value")).alias("value"),
        "unit", "alias",
        F.col("value").alias("value_raw"), F.col("indicator").alias("indicator_raw"), "extra_cells", "model",
    )
    if with_source:
        return out
    return out.select(*PLAN_ROW_COLUMNS)


def conform_timeseries(long_rows: DataFrame) -> DataFrame:
    """Long rows in the stored reading layout; missing name parts become 'nan'."""
    return long_rows.select(
        "duration", "scenario", F.col("time").cast("timestamp_ntz").alias("time"),
        *[F.coalesce(F.col(c), F.lit(MISSING_LABEL)).alias(c) for c in ("component", "zone", "parameter")],
        F.col("value").cast("double").alias("value"),
    )


def conform_plan(plan_rows: DataFrame) -> DataFrame:
    """Plan rows in the stored indicator layout, extra columns dropped."""
    return plan_rows.select(*PLAN_ROW_COLUMNS)
