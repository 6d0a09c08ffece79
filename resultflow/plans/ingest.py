"""One incremental run over a result folder.

The run lists and keys the files, asks the store which scenarios are loaded,
decides per file whether to upload, skip or replace (from the operator's
answers), reads only the files that are not skipped, rejects bad files with a
reason, reshapes the rest, exports the rows as CSV and loads the store.
New scenario keys and fact rows are written and checked against the store's
rules first and become visible in a single commit.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow import DEFAULT_START
from resultflow.functions.names import MISSING_LABEL
from resultflow.operators import reshape
from resultflow.operators.pruning import MULTISET
from resultflow.operators.quality import RAISE, check_before_write
from resultflow.operators.ranking import ordered_running_total
from resultflow.operators.scenarios import (
    KEY, REPLACE, SKIP, apply_load_policy, attach_scenario_id, assign_row_ids, load_status, new_scenario_rows,
)
from resultflow.sinks import export
from resultflow.sinks.store import COMPRESSION, Staged, Store
from resultflow.sources.folder import ResultFolder
from resultflow.sources.listing import DEFAULT_FOLDER, file_manifest, result_files

KINDS = ("timeseries", "plan", "unknown")
FACT_TABLE = {"timeseries": "readings", "plan": "indicators"}


class IngestPlan:
    """Everything a run decides and produces before it writes, as lazy DataFrames.

    ``scenarios``, ``readings`` and ``indicators`` are the store as it is
    before the run; ``answers`` holds the operator's answer per file.
    """

    def __init__(self, listing: DataFrame, lines: DataFrame, answers: DataFrame, scenarios: DataFrame,
                 readings: DataFrame, indicators: DataFrame, start: str = DEFAULT_START,
                 remove_duplicates: bool = True, remove_zeros: bool = True, match: str = MULTISET,
                 folder: str = DEFAULT_FOLDER):
        self.listing, self.lines, self.answers = listing, lines, answers
        self.scenarios, self.readings, self.indicators = scenarios, readings, indicators
        self.start, self.folder_name = start, folder
        self.flags = dict(remove_duplicates=remove_duplicates, remove_zeros=remove_zeros, match=match)

    @cached_property
    def manifest(self) -> DataFrame:
        return file_manifest(self.listing, self.folder_name)

    @cached_property
    def status(self) -> DataFrame:
        files = result_files(self.manifest).select("file_id", "kind", *KEY)
        return load_status(files, self.scenarios, self.readings, self.indicators)

    @cached_property
    def policy(self) -> DataFrame:
        return apply_load_policy(self.status, self.answers).checkpoint(eager=True)

    @cached_property
    def folder(self) -> ResultFolder:
        """The files to process: every time-series or plan file whose action is not 'skip'."""
        to_process = self.policy.where(F.col("action") != SKIP).select("file_id")
        return ResultFolder(self.listing, self.lines, self.start, self.folder_name, files=to_process)

    @cached_property
    def rejects(self) -> DataFrame:
        return self.folder.rejects

    @cached_property
    def long_rows(self) -> DataFrame:
        """Pruned long rows of processed files, with line_no, pos, name and header width."""
        return reshape.timeseries_to_long(self.folder, with_positions=True, **self.flags)

    @cached_property
    def readings_to_load(self) -> DataFrame:
        """The same rows without their text, as reading rows keyed by (duration, scenario)."""
        return readings_batch(reshape.timeseries_to_long(self.folder, with_positions=True, with_text=False, **self.flags))

    @cached_property
    def plan_rows(self) -> DataFrame:
        """Plan rows of processed files, with their source columns."""
        return reshape.plans_to_rows(self.folder, with_source=True)

    @cached_property
    def row_counts(self) -> DataFrame:
        return reshape.row_counts(self.folder, **self.flags)

    @cached_property
    def rows_by_kind(self) -> dict[str, int]:
        """Rows that the run produces of each kind, from the file profiles."""
        return {row["kind"]: row["rows"] for row in self.row_counts.groupBy("kind").agg(F.sum("rows").alias("rows")).collect()}

    def rows_per_file(self) -> DataFrame:
        """Rows produced per processed file (kind, file_id, rows); files producing none count 0."""
        return self.row_counts.select("kind", "file_id", "name", "rows")

    def run_summary(self) -> DataFrame:
        """Per kind: files found, to process after skips, rejected, processed, and rows produced."""
        found = self.manifest.groupBy("kind").agg(F.count(F.lit(1)).alias("found"))
        skipped = self.policy.where(F.col("action") == SKIP).groupBy("kind").agg(F.count(F.lit(1)).alias("_skip"))
        rejected = self.rejects.groupBy("kind").agg(F.count(F.lit(1)).alias("rejected"))
        rows = self.rows_per_file().groupBy("kind").agg(F.sum("rows").alias("rows"))
        kinds = self.manifest.sparkSession.createDataFrame([(k,) for k in KINDS], "kind string")
        out = kinds.join(found, "kind", "left").join(skipped, "kind", "left").join(rejected, "kind", "left") \
            .join(rows, "kind", "left")
        zero = F.lit(0).cast("bigint")
        found_c = F.coalesce("found", zero)
        to_process = F.when(F.col("kind") == "unknown", zero).otherwise(found_c - F.coalesce("_skip", zero))
        rejected_c = F.coalesce("rejected", zero)
        return out.select(
            "kind", found_c.cast("bigint").alias("found"), to_process.cast("bigint").alias("to_process"),
            rejected_c.cast("bigint").alias("rejected"), (to_process - rejected_c).cast("bigint").alias("processed"),
            F.coalesce("rows", zero).cast("bigint").alias("rows"),
        )

    def file_row_totals(self, n_ranges: int = 8) -> DataFrame:
        """Rows per processed file with a running total in file-name order, per kind."""
        per_file = self.rows_per_file()
        return ordered_running_total(
            per_file, ["kind"], [F.col("name"), F.col("file_id")], F.col("rows"), "running_rows", n_ranges
        ).select("kind", "file_id", "name", "rows", "running_rows")

    def incoming_vs_stored(self) -> DataFrame:
        """Per (kind, key): files by action, stored facts, incoming rows and rows after the run."""
        pol = self.policy
        files = pol.groupBy("kind", *KEY).agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("action") == "upload").alias("upload_files"),
            F.count_if(F.col("action") == SKIP).alias("skip_files"),
            F.count_if(F.col("action") == REPLACE).alias("replace_files"),
        )
        ids = self.scenarios.select(F.col("id").alias("scenario_id"), *KEY)
        stored_ts = self.readings.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("_n")) \
            .withColumn("kind", F.lit("timeseries"))
        stored_pl = self.indicators.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("_n")) \
            .withColumn("kind", F.lit("plan"))
        stored = stored_ts.unionByName(stored_pl).join(ids, "scenario_id").groupBy("kind", *KEY).agg(
            F.sum("_n").alias("stored_rows"))
        incoming = self.rows_per_file().join(
            pol.select("file_id", *KEY), "file_id"
        ).groupBy("kind", *KEY).agg(F.sum("rows").alias("incoming_rows"))
        out = files.join(stored, ["kind", *KEY], "left").join(incoming, ["kind", *KEY], "left")
        zero = F.lit(0).cast("bigint")
        stored_c = F.coalesce("stored_rows", zero)
        incoming_c = F.coalesce("incoming_rows", zero)
        after = F.when((F.col("replace_files") > 0) & (incoming_c > 0), incoming_c).otherwise(stored_c + incoming_c)
        return out.select(
            "kind", *KEY, "files", "upload_files", "skip_files", "replace_files",
            stored_c.cast("bigint").alias("stored_rows"), incoming_c.cast("bigint").alias("incoming_rows"),
            after.cast("bigint").alias("rows_after"),
        )


@dataclass
class IngestResult:
    plan: IngestPlan
    store: Store
    summary: DataFrame
    rejects: DataFrame
    new_scenarios: DataFrame
    violations: list


def reading_slot() -> F.Column:
    """A reading's place among all cells of its file, as a 64-bit number."""
    return (F.col("line_no").cast("bigint") - 1) * F.col("width") + (F.col("pos") - 1)


SLOTS = {"readings": reading_slot, "indicators": lambda: F.col("line_no") - 1}


def readings_batch(long_rows: DataFrame) -> DataFrame:
    """Long rows as reading rows keyed by (duration, scenario); unparsed parts 'nan', value coerced."""
    return long_rows.select(
        "file_id", "line_no", "pos", "width", *KEY, F.col("time").cast("timestamp_ntz").alias("time"),
        *[F.coalesce(F.col(c), F.lit(MISSING_LABEL)).alias(c) for c in ("component", "zone", "parameter")],
        "value",
    )


def indicators_batch(plan_rows: DataFrame) -> DataFrame:
    return plan_rows.select(
        "file_id", "line_no", *KEY, "component", "zone", "indicator", "value", "unit", "alias",
    )


def stage_facts(store: Store, scenarios: DataFrame, batch: DataFrame, table: str, slot: F.Column,
                sizes: DataFrame | None = None) -> Staged:
    """Attach scenario ids and row ids to a batch and write it beside the store's rows, not visible yet.

    ``scenarios`` is the dimension with the run's new keys.  ``sizes`` (file_id, size) bounds
    each file's slots, see :func:`assign_row_ids`.
    """
    return store.stage(table, assign_row_ids(attach_scenario_id(batch, scenarios), store.max_id(table), slot, sizes=sizes))


def replaced_ids(scenarios: DataFrame, staged: Staged, replace: DataFrame) -> list[int]:
    """The ids whose stored rows a batch takes the place of: all ids of each ``replace`` key that it has rows for."""
    if not staged.scenario_ids:
        return []
    keys = scenarios.where(F.col("id").isin(staged.scenario_ids)).join(replace.select(*KEY), KEY, "left_semi").select(*KEY)
    return [row["id"] for row in scenarios.join(keys.distinct(), KEY, "left_semi").select("id").collect()]


def load_facts(store: Store, batches: dict[str, DataFrame], keys: DataFrame,
               replace: dict[str, DataFrame], sizes: dict[str, DataFrame] | None = None,
               on_violation: str = RAISE, log=None) -> tuple[DataFrame, list]:
    """Load batches of fact rows, keyed by (duration, scenario), in a single commit.

    ``batches`` and ``sizes`` go by fact table, and so does ``replace``, the keys whose stored
    rows give way where the batch has rows for them.  ``keys`` are the keys to add to the
    dimension if they are new.  Everything is written and checked before the commit,
    so readers see the store either as it was or with the whole load, and a load that stops
    changes nothing.  ``log`` may turn the extended dimension into rows for the load log.
    Returns the new scenario rows and the rules that incoming rows break.
    """
    new = new_scenario_rows(store.scenarios, keys).checkpoint(eager=True)
    check_before_write(new)
    scenarios = store.scenarios.unionByName(new)
    staged, violations, drop = [], [], {}
    for table, batch in batches.items():
        part = stage_facts(store, scenarios, batch, table, SLOTS[table](), (sizes or {}).get(table))
        violations += check_before_write(scenarios, **{table: store.staged_rows(part)}, on_violation=on_violation)
        drop[table] = replaced_ids(scenarios, part, replace[table])
        staged.append(part)
    if not new.isEmpty():
        staged.append(store.stage("scenario", new))
    if log is not None:
        staged.append(store.stage("runs", log(scenarios)))
    store.commit(*staged, drop=drop)
    return new, violations


def ingest_directory(plan: IngestPlan, store: Store, export_dir: str | None = None,
                     load_plans: bool = True, on_violation: str = RAISE) -> IngestResult:
    """Run the incremental load of ``plan`` into ``store``; ``export_dir`` receives the CSV exports.

    For an export, incoming rows are written once, with their raw text, and both the export and
    the load read them from there; a load alone takes them as they are made.  They are checked against the store's rules before the
    store changes; ``on_violation`` decides whether a broken rule stops the run
    ('raise') or is only reported in the result ('report').
    """
    spark = store.spark
    work = f"{store.root}/_run-{uuid.uuid4().hex[:12]}"
    plan_rows = plan.plan_rows
    if export_dir:
        long_rows, plan_rows = _written(plan.long_rows.drop("name"), f"{work}/timeseries"), _written(plan_rows, f"{work}/plan")
        export.write_exports(long_rows, plan_rows, export_dir, plan.rows_by_kind)
        batches = {"readings": readings_batch(long_rows)}
    else:
        batches = {"readings": plan.readings_to_load}
    if load_plans:
        batches["indicators"] = indicators_batch(plan_rows)
    new, violations = load_facts(
        store, batches, plan.row_counts.where(F.col("rows") > 0).select(*KEY).distinct(),
        {table: _replace_keys(plan.policy, kind) for kind, table in FACT_TABLE.items()},
        {table: plan.folder.slot_sizes(kind) for kind, table in FACT_TABLE.items()}, on_violation)
    _remove_own_folder(spark, work)
    return IngestResult(plan, store, plan.run_summary(), plan.rejects, new, violations)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", COMPRESSION).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _replace_keys(policy: DataFrame, kind: str) -> DataFrame:
    return policy.where((F.col("kind") == kind) & (F.col("action") == REPLACE)).select(*KEY).distinct()


def _remove_own_folder(spark, path: str) -> None:
    """Delete the work folder this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def store_with_keys(store: Store) -> DataFrame:
    """Stored readings with the key of their scenario id (null for ids the dimension lacks)."""
    s = store.scenarios.select(F.col("id").alias("scenario_id"), *KEY)
    return store.readings.join(s, "scenario_id", "left").select(
        *KEY, "time", "component", "zone", "parameter", "value"
    )


def indicators_with_keys(store: Store) -> DataFrame:
    s = store.scenarios.select(F.col("id").alias("scenario_id"), *KEY)
    return store.indicators.join(s, "scenario_id", "left").select(
        *KEY, "component", "zone", "indicator", "value", "unit", "alias"
    )
