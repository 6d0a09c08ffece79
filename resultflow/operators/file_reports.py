"""Reports about the result files: line integrity, headers, times, missing cells and re-exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resultflow.functions.hashing import PIECES, piece_sums
from resultflow.functions.names import split_model
from resultflow.functions.text import cell, split_fields
from resultflow.functions.values import coerce_double
from resultflow.operators.joins import join_file_frame
from resultflow.operators.pruning import kept_series
from resultflow.operators.ranking import previous_non_null, rank_in_sequence
from resultflow.operators.reshape import row_counts
from resultflow.sources.folder import ResultFolder
from resultflow.sources.listing import result_files


def line_integrity(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Per listed file: line rows, distinct numbers, copies, gaps, conflicting numbers and size check.

    Two aggregations with partial aggregation: per (file, line_no, line) and
    then per file, so a long file is never held by one task.
    """
    per_text = lines.groupBy("file_id", "line_no", "line").agg(F.count(F.lit(1)).alias("_rows"))
    per_no = per_text.groupBy("file_id", "line_no").agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_texts"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
    )
    per_file = per_no.groupBy("file_id").agg(
        F.sum("_rows").alias("line_rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("_texts").alias("_distinct"),
        F.count_if(F.col("_texts") >= 2).alias("conflicts"),
        F.max("line_no").alias("_max_no"),
        F.count_if(F.col("line_no").between(1, 1 << 31)).alias("_in_range"),
        F.sum("_bytes").alias("_bytes"),
    )
    out = listing.select("file_id", "size_bytes").join(per_file, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    max_no = F.coalesce(F.col("_max_no"), F.lit(0))
    return out.select(
        "file_id",
        F.coalesce("line_rows", zero).cast("bigint").alias("line_rows"),
        F.coalesce("lines", zero).cast("bigint").alias("lines"),
        (F.coalesce("line_rows", zero) - F.coalesce("_distinct", zero)).cast("bigint").alias("copies"),
        F.greatest(max_no - F.coalesce("_in_range", zero), F.lit(0)).cast("bigint").alias("gaps"),
        F.coalesce("conflicts", zero).cast("bigint").alias("conflicts"),
        (F.col("size_bytes") == F.coalesce("_bytes", zero)).alias("size_ok"),
    )


def header_families(folder: ResultFolder) -> DataFrame:
    """Distinct headers of accepted time-series files with the number of files sharing each."""
    files = folder.accepted("timeseries").select("file_id", F.transform("named", lambda x: x["name"]).alias("names"))
    return files.groupBy("names").agg(
        F.size(F.first("names")).alias("width"),
        F.count(F.lit(1)).alias("files"),
        F.min("file_id").alias("first_file_id"),
    ).select("names", F.col("width").cast("int"), "files", "first_file_id")


def time_lines(folder: ResultFolder) -> DataFrame:
    """Data lines of accepted time-series files: file_id, line_no, time_raw, time."""
    files = folder.accepted("timeseries").select("file_id", "kind", "header_line_no", "time_pos")
    return folder.data_lines(files).select("file_id", "line_no", "time_raw", "time")


def repeated_times(folder: ResultFolder) -> DataFrame:
    """Rolling-horizon overlap per file: repeated and backward time steps."""
    lines = time_lines(folder)
    per_time = lines.where(F.col("time").isNotNull()).groupBy("file_id", "time").agg(F.count(F.lit(1)).alias("_n"))
    distinct = per_time.groupBy("file_id").agg(F.count(F.lit(1)).alias("distinct_times"))
    with_prev = previous_non_null(lines, "file_id", "line_no", "time", "_prev")
    counts = with_prev.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("time").isNull()).alias("null_times"),
        F.count_if(F.col("time") < F.col("_prev")).alias("backward"),
    )
    out = counts.join(distinct, "file_id", "left")
    dt = F.coalesce("distinct_times", F.lit(0)).cast("bigint")
    return out.select(
        "file_id", "data_lines", "null_times", dt.alias("distinct_times"),
        (F.col("data_lines") - F.col("null_times") - dt).alias("repeated"), "backward",
    )


def missing_value_report(folder: ResultFolder) -> DataFrame:
    """Per series of accepted files: data lines, missing cells, text cells and value type."""
    return folder.series_profile.select(
        "file_id", "pos", "name", F.col("data_lines").cast("bigint").alias("cells"),
        F.col("missing").cast("bigint"), F.col("text").cast("bigint"), "value_type",
    )


def time_range(folder: ResultFolder) -> DataFrame:
    """Earliest and latest time, long rows after pruning and surviving series per file that has rows."""
    times = time_lines(folder).groupBy("file_id").agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    counts = row_counts(folder).where((F.col("kind") == "timeseries") & (F.col("rows") > 0))
    return counts.join(times, "file_id").select("file_id", "first_time", "last_time", F.col("rows").alias("long_rows"), "series")


def preview_rows(long_rows: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` long rows of each file in series then line order (a top-k per file)."""
    w = Window.partitionBy("file_id").orderBy("pos", "line_no")
    return long_rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "file_id", F.col("rank").cast("int"), "line_no", "pos", "time", "raw"
    )


def cross_file_identical_series(folder: ResultFolder) -> DataFrame:
    """Series that survive pruning, with equal names and equal cell sequences in different files.

    Each series is reduced to two order-sensitive hash sums over (position in
    the file's data lines, raw cell); series with equal name, length and sums
    form a class.  Lines get their position before they are split into cells, from
    bucketed ranking, not one window per file.
    """
    files = folder.accepted("timeseries").select("file_id", "kind", "header_line_no")
    data = folder.data_lines(files).select("file_id", "line_no", "line")
    ranked = data.join(rank_in_sequence(data.select("file_id", "line_no"), "file_id", "line_no"), ["file_id", "line_no"])
    series = kept_series(folder.series_profile).select("file_id", "pos", "name", "component", "zone", "parameter")
    emitted = join_file_frame(ranked.withColumn("fields", split_fields(F.col("line"))),
                              folder.file_plan(series).select("file_id", "emit"))
    cells = emitted.select("file_id", "seq", "fields", F.explode("emit").alias("s")).select(
        "file_id", "seq", F.col("s.name").alias("name"), cell(F.col("fields"), F.col("s.pos")).alias("raw"))
    sums = cells.groupBy("file_id", "name").agg(
        F.count(F.lit(1)).alias("lines"),
        *piece_sums(F.xxhash64(F.col("seq"), F.col("raw")), "_h1"),
        *piece_sums(F.xxhash64(F.lit("seq"), F.col("seq"), F.col("raw")), "_h2"),
    )
    signature = [f"_h{i}_{k}" for i in (1, 2) for k in range(PIECES)]
    return sums.groupBy("name", "lines", *signature).agg(
        F.array_sort(F.collect_list("file_id")).alias("files")
    ).where(F.size("files") >= 2).select("name", "files", "lines")


def reexport_series_drift(folder: ResultFolder) -> DataFrame:
    """Series names that appear or vanish between the earliest and latest export of a scenario key."""
    files = folder.accepted("timeseries").select("file_id", "duration", "scenario", "modified_at", "name")
    order = F.struct("modified_at", "name")
    ends = files.groupBy("duration", "scenario").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("file_id", order).alias("earliest"),
        F.max_by("file_id", order).alias("latest"),
    ).where(F.col("_n") >= 2)
    sides = ends.select("duration", "scenario", F.explode(F.array(
        F.struct(F.lit("earliest").alias("side"), F.col("earliest").alias("file_id")),
        F.struct(F.lit("latest").alias("side"), F.col("latest").alias("file_id")),
    )).alias("s")).select("duration", "scenario", "s.side", "s.file_id")
    names = folder.series_catalog.select("file_id", "name").distinct()
    present = sides.join(names, "file_id")
    counted = present.groupBy("duration", "scenario", "name").agg(
        F.count(F.lit(1)).alias("_sides"), F.first("side").alias("side"), F.first("file_id").alias("file_id")
    )
    return counted.where(F.col("_sides") == 1).select("duration", "scenario", "name", "side", "file_id")


def scenario_key_variants(scenarios: DataFrame, manifest: DataFrame) -> DataFrame:
    """Keys, stored or incoming, that differ only in case or surrounding white space."""
    def norm(c):
        return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))

    stored = scenarios.select("duration", "scenario", F.lit(1).alias("_stored"))
    incoming = result_files(manifest).select("duration", "scenario", F.lit(0).alias("_stored"))
    keys = stored.unionByName(incoming).groupBy("duration", "scenario").agg(F.sum("_stored").alias("_stored"))
    keys = keys.withColumn("norm_duration", norm("duration")).withColumn("norm_scenario", norm("scenario"))
    return keys.groupBy("norm_duration", "norm_scenario").agg(
        F.array_sort(F.collect_list(F.concat_ws("|", "duration", "scenario"))).alias("variants"),
        F.sum("_stored").cast("bigint").alias("stored"),
    ).where(F.size("variants") >= 2)


def series_catalog(folder: ResultFolder) -> DataFrame:
    return folder.series_catalog.select(
        "file_id", "pos", "name", "component", "zone", "parameter", "grp", F.col("group_size").cast("bigint")
    )


def scan_plan_csv(folder: ResultFolder) -> DataFrame:
    """String rows of plan files that have a header, addressed by header name."""
    return folder.plan_rows(accepted_only=False).select(
        "file_id", "line_no", "model", "indicator", "value", "unit", "alias", "extras"
    )


def split_model_report(folder: ResultFolder) -> DataFrame:
    rows = folder.plan_rows()
    component, zone = split_model(F.col("model"))
    return rows.select("file_id", "line_no", "model", component.alias("component"), zone.alias("zone"))


def coerce_value_report(unpivoted: DataFrame) -> DataFrame:
    return unpivoted.select("file_id", "line_no", "pos", "raw", coerce_double(F.col("raw")).alias("value"))


# The line check stated as plain SQL over result_files and result_lines, in
# DuckDB's dialect; the expected side of its test.
LINE_INTEGRITY_SQL = """
WITH per_file AS (
    SELECT file_id, count(*) AS line_rows, count(DISTINCT line_no) AS lines,
           max(line_no) AS max_no, count(DISTINCT line_no) FILTER (WHERE line_no >= 1) AS in_range
    FROM result_lines GROUP BY file_id
), texts AS (
    SELECT file_id, count(*) AS distinct_rows, sum(strlen(line) + 1) AS bytes
    FROM (SELECT DISTINCT file_id, line_no, line FROM result_lines) GROUP BY file_id
), conflicting AS (
    SELECT file_id, count(*) AS conflicts FROM (
        SELECT file_id, line_no FROM result_lines GROUP BY file_id, line_no HAVING count(DISTINCT line) >= 2
    ) GROUP BY file_id
)
SELECT f.file_id,
       coalesce(p.line_rows, 0) AS line_rows,
       coalesce(p.lines, 0) AS lines,
       coalesce(p.line_rows - t.distinct_rows, 0) AS copies,
       greatest(coalesce(p.max_no, 0) - coalesce(p.in_range, 0), 0) AS gaps,
       coalesce(c.conflicts, 0) AS conflicts,
       f.size_bytes = coalesce(t.bytes, 0) AS size_ok
FROM result_files f
LEFT JOIN per_file p USING (file_id)
LEFT JOIN texts t USING (file_id)
LEFT JOIN conflicting c USING (file_id)
"""
