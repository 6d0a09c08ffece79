"""The listing of a result folder: which files are result files, of which kind and scenario."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resultflow.functions.names import file_kind, scenario_key

DEFAULT_FOLDER = "data"


def file_manifest(listing: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """CSV files directly inside ``folder``, each classified by name.

    ``listing`` has one row per listed file (file_id, path, size_bytes,
    modified_at).  Files in subfolders and other extensions are left out;
    names starting with '_' and empty files are kept.  Columns: file_id, name,
    kind ('timeseries', 'plan' or 'unknown'), size_bytes, path, modified_at,
    duration, scenario.
    """
    prefix = folder.rstrip("/") + "/"
    escaped = prefix.replace("\\", "\\\\").replace(".", "\\.")
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    listed = listing.where(F.col("path").rlike("^" + escaped + r"[^/]*\.csv$") & F.col("path").startswith(prefix))
    with_kind = listed.select(
        "file_id", name.alias("name"), "size_bytes", "path", "modified_at"
    ).withColumn("kind", file_kind(F.col("name")))
    duration, scenario = scenario_key(F.col("name"), F.col("kind"))
    return with_kind.withColumn("duration", duration).withColumn("scenario", scenario).select(
        "file_id", "name", "kind", "size_bytes", "path", "modified_at", "duration", "scenario"
    )


def result_files(manifest: DataFrame) -> DataFrame:
    """Time-series and plan files of a manifest (unknown files are never read)."""
    return manifest.where(F.col("kind").isin("timeseries", "plan"))


def with_shared_flag(manifest: DataFrame) -> DataFrame:
    """Add ``shared``: another time-series or plan file of the same kind has the same key.

    Replacing a scenario acts on every file of its key, so shared keys matter
    when deciding what a load replaces.
    """
    keys = (
        result_files(manifest)
        .groupBy("kind", "duration", "scenario")
        .agg(F.count(F.lit(1)).alias("_files"))
    )
    return (
        manifest.join(keys, ["kind", "duration", "scenario"], "left")
        .withColumn("shared", F.coalesce(F.col("_files") > 1, F.lit(False)))
        .drop("_files")
    )


def latest_file_per_key(manifest: DataFrame) -> DataFrame:
    """For each (kind, duration, scenario), the most recently modified file among its re-exports.

    Ties on modification time go to the greatest name.
    """
    files = result_files(manifest)
    order = F.struct(F.col("modified_at"), F.col("name"), F.col("file_id"))
    return files.groupBy("kind", "duration", "scenario").agg(
        F.count(F.lit(1)).alias("files"),
        F.max_by(F.col("file_id"), order).alias("latest_file_id"),
        F.max_by(F.col("name"), order).alias("latest_name"),
        F.max(F.col("modified_at")).alias("latest_modified_at"),
    ).withColumn("latest_modified_at", F.col("latest_modified_at").cast("timestamp_ntz"))


# ---------------------------------------------------------------------------
# The same listing steps stated as plain SQL over the result_files table, in
# DuckDB's dialect, for the default folder 'data'.  They are an independent
# statement of the naming rules and serve as the expected side of the tests.

_MANIFEST = """
    SELECT file_id, substr(path, 6) AS name,
           CASE WHEN ends_with(path, '_results_rollinghorizon.csv') THEN 'timeseries'
                WHEN ends_with(path, '_results_PLAN.csv') THEN 'plan'
                ELSE 'unknown' END AS kind,
           size_bytes, modified_at
    FROM result_files
    WHERE starts_with(path, 'data/') AND NOT contains(substr(path, 6), '/') AND ends_with(path, '.csv')
"""

_KEYED = f"""
    SELECT *, string_split(CASE kind
                WHEN 'timeseries' THEN left(name, length(name) - length('_results_rollinghorizon.csv'))
                WHEN 'plan' THEN left(name, length(name) - length('_results_PLAN.csv'))
                ELSE name END, '_') AS tokens
    FROM ({_MANIFEST})
"""

FILE_MANIFEST_SQL = f"SELECT file_id, name, kind, size_bytes FROM ({_MANIFEST})"

SCENARIO_FROM_FILENAME_SQL = f"""
WITH keyed AS (
    SELECT file_id, kind, tokens[1] AS duration,
           CASE WHEN len(tokens) >= 2 THEN tokens[2] ELSE 'Unknown' END AS scenario
    FROM ({_KEYED})
)
SELECT file_id, kind, duration, scenario,
       kind IN ('timeseries', 'plan') AND count(*) OVER (PARTITION BY kind, duration, scenario) > 1 AS shared
FROM keyed
"""

LATEST_FILE_PER_KEY_SQL = f"""
WITH keyed AS (
    SELECT file_id, name, modified_at, kind, tokens[1] AS duration,
           CASE WHEN len(tokens) >= 2 THEN tokens[2] ELSE 'Unknown' END AS scenario
    FROM ({_KEYED}) WHERE kind IN ('timeseries', 'plan')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, duration, scenario ORDER BY modified_at DESC, name DESC) AS r,
           count(*) OVER (PARTITION BY kind, duration, scenario) AS files
    FROM keyed
)
SELECT kind, duration, scenario, files, file_id AS latest_file_id, name AS latest_name,
       modified_at AS latest_modified_at
FROM ranked WHERE r = 1
"""

# Listing steps with a plain SQL statement, by the name of the ready-made job.
LISTING_SQL = {
    "file_manifest": FILE_MANIFEST_SQL,
    "scenario_from_filename": SCENARIO_FROM_FILENAME_SQL,
    "latest_file_per_key": LATEST_FILE_PER_KEY_SQL,
}

__all__ = ["file_manifest", "result_files", "with_shared_flag", "latest_file_per_key", "LISTING_SQL", "Window"]
