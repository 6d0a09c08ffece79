"""Ready-made jobs: each takes a session and a folder of input tables and returns a DataFrame.

The folder holds the Parquet tables named in :mod:`resultflow.tables`: the
listing and text lines of a result folder, the store as earlier loads left it,
and the operator's answers.  Jobs that write the store copy it into a fresh
folder beside the session's checkpoint folder first, so inputs never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultflow.operators import file_reports, merged_reports, planning_reports, pruning, quality, reshape, scenarios, store_reports
from resultflow.operators.horizons import stitch_horizons as _stitch
from resultflow.operators.lineage import load_lineage as _lineage
from resultflow.operators.plan_history import plan_changes as _plan_changes
from resultflow.operators.quality import REPORT
from resultflow.operators.quality import constraint_violations as _violations
from resultflow.operators.typical_days import typical_day_clusters as _typical_days
from resultflow.plans.ingest import (
    FACT_TABLE, IngestPlan, indicators_batch, indicators_with_keys, ingest_directory as _ingest, load_facts, reading_slot,
    readings_batch, store_with_keys,
)
from resultflow.plans.refresh import refresh_store as _refresh
from resultflow.session import ensure_checkpoint_dir, new_work_dir
from resultflow.sinks import export
from resultflow.sinks.store import Store, conform
from resultflow.sources.folder import ResultFolder
from resultflow.sources.listing import file_manifest as _manifest
from resultflow.sources.listing import latest_file_per_key as _latest
from resultflow.sources.listing import with_shared_flag
from resultflow.streaming import arrivals
from resultflow.tables import Tables

KEY = ["duration", "scenario"]


# ---------------------------------------------------------------- helpers
def tables(spark: SparkSession, folder: str) -> Tables:
    ensure_checkpoint_dir(spark)
    return Tables(spark, folder)


def stored(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored tables in the store's types."""
    t = tables(spark, folder)
    return (conform(t.store_scenarios, "scenario"), conform(t.store_readings, "readings"),
            conform(t.store_indicators, "indicators"))


def result_folder(spark: SparkSession, folder: str, kind: str | None = "timeseries") -> ResultFolder:
    """The folder's files of one kind, or of both with None."""
    t = tables(spark, folder)
    return ResultFolder(t.result_files, t.result_lines, kind=kind)


def ingest_plan(spark: SparkSession, folder: str, answers: DataFrame | None = None) -> IngestPlan:
    t = tables(spark, folder)
    s, r, i = stored(spark, folder)
    return IngestPlan(t.result_files, t.result_lines, t.load_answers if answers is None else answers, s, r, i)


def store_copy(spark: SparkSession, folder: str, label: str, *facts: str) -> Store:
    """A writable copy of the folder's store in a fresh work folder; ``facts`` names the fact tables needed (default: both)."""
    copied = dict(zip(("scenario", "readings", "indicators"), stored(spark, folder)))
    return Store(spark, new_work_dir(spark, label)).create(
        **{table: rows for table, rows in copied.items() if table == "scenario" or not facts or table in facts})


# ---------------------------------------------------------------- listing
def file_manifest(spark, folder):
    """CSV files directly in the result folder, classified as time series, plan or unknown."""
    return _manifest(tables(spark, folder).result_files).select("file_id", "name", "kind", "size_bytes")


def scenario_from_filename(spark, folder):
    """(duration, scenario) of every listed CSV file, and whether another file of its kind shares it."""
    m = with_shared_flag(_manifest(tables(spark, folder).result_files))
    return m.select("file_id", "kind", "duration", "scenario", "shared")


def latest_file_per_key(spark, folder):
    """Most recently modified file per scenario key and kind."""
    return _latest(_manifest(tables(spark, folder).result_files))


def scenario_key_variants(spark, folder):
    """Stored or incoming keys that differ only in case or surrounding white space."""
    t = tables(spark, folder)
    return file_reports.scenario_key_variants(t.store_scenarios, _manifest(t.result_files))


def line_integrity(spark, folder):
    """Copies, gaps, conflicts and size check of each listed file's lines."""
    t = tables(spark, folder)
    return file_reports.line_integrity(t.result_files, t.result_lines)


# ---------------------------------------------------------------- reading files
def scan_wide_csv(spark, folder):
    """Cells of every time-series file under its own header."""
    return reshape.scan_wide_csv(result_folder(spark, folder))


def scan_plan_csv(spark, folder):
    """String rows of every plan file, addressed by header name."""
    return file_reports.scan_plan_csv(result_folder(spark, folder, "plan"))


def reject_bad_files(spark, folder):
    """Time-series and plan files that contribute no rows, with the reason."""
    return result_folder(spark, folder, None).rejects


def series_catalog(spark, folder):
    """Series of accepted time-series files with name parts and pruning group."""
    return file_reports.series_catalog(result_folder(spark, folder))


def seconds_to_timestamp(spark, folder):
    """Each data line's Time offset as a timestamp from the run start."""
    return file_reports.time_lines(result_folder(spark, folder))


def unpivot_series(spark, folder):
    """Every series and data line of accepted time-series files, without pruning."""
    return reshape.unpivot_series(result_folder(spark, folder))


def coerce_value(spark, folder):
    """Raw cell text of every long row read as a double."""
    return file_reports.coerce_value_report(reshape.unpivot_series(result_folder(spark, folder)))


def split_model(spark, folder):
    """Component and zone of each plan row's Model."""
    return file_reports.split_model_report(result_folder(spark, folder, "plan"))


def header_families(spark, folder):
    """Distinct headers of accepted time-series files with their file counts."""
    return file_reports.header_families(result_folder(spark, folder))


def repeated_times(spark, folder):
    """Repeated and backward time steps per accepted time-series file."""
    return file_reports.repeated_times(result_folder(spark, folder))


def missing_value_report(spark, folder):
    """Missing and text cells per series of accepted time-series files."""
    return file_reports.missing_value_report(result_folder(spark, folder))


def reexport_series_drift(spark, folder):
    """Series that appear or vanish between the earliest and latest export of a key."""
    return file_reports.reexport_series_drift(result_folder(spark, folder))


# ---------------------------------------------------------------- pruning
def constant_series(spark, folder):
    """Numeric series that are all zero or all one."""
    return pruning.constant_series(result_folder(spark, folder).series_profile)


def series_signature_groups(spark, folder):
    """Sets of non-constant series with equal values regardless of row order."""
    return pruning.signature_groups(result_folder(spark, folder).series_profile)


def dedup_series(spark, folder):
    """Leftmost series each eligible series duplicates, as a multiset of values."""
    return pruning.dedup_series(result_folder(spark, folder).series_profile)


def dedup_series_positional(spark, folder):
    """Leftmost series each eligible series duplicates line by line."""
    return pruning.dedup_series(result_folder(spark, folder).positional_profile)


def prune_series(spark, folder):
    """Surviving series under each setting of the duplicate and constant flags."""
    return pruning.prune_series(result_folder(spark, folder).series_profile)


def prune_report(spark, folder):
    """Outcome of the default pruning per series, with group and file counts."""
    return pruning.prune_report(result_folder(spark, folder).series_profile)


# ---------------------------------------------------------------- long rows
def timeseries_to_long(spark, folder):
    """Pruned long rows of every accepted time-series file (default flags, multiset matching)."""
    return reshape.timeseries_to_long(result_folder(spark, folder))


def timeseries_to_long_positional(spark, folder):
    """Long rows where only line-by-line copies count as duplicates."""
    return reshape.timeseries_to_long(result_folder(spark, folder), match=pruning.POSITIONAL)


def plans_to_rows(spark, folder):
    """Indicator rows of every accepted plan file."""
    return reshape.plans_to_rows(result_folder(spark, folder, "plan"))


def conform_timeseries(spark, folder):
    """Long rows in the stored reading layout."""
    return reshape.conform_timeseries(reshape.timeseries_to_long(result_folder(spark, folder)))


def conform_plan(spark, folder):
    """Plan rows in the stored indicator layout."""
    return reshape.conform_plan(reshape.plans_to_rows(result_folder(spark, folder, "plan")))


def time_range(spark, folder):
    """First and last time, rows and kept series per accepted time-series file."""
    return file_reports.time_range(result_folder(spark, folder))


def preview_rows(spark, folder):
    """First ten long rows of each accepted time-series file."""
    long_rows = reshape.timeseries_to_long(result_folder(spark, folder), with_positions=True)
    return file_reports.preview_rows(long_rows)


def cross_file_identical_series(spark, folder):
    """Kept series that are identical, name and cell sequence, in different files."""
    return file_reports.cross_file_identical_series(result_folder(spark, folder))


def stitch_horizons(spark, folder):
    """One continuous series per file and kept series, later windows winning over earlier ones."""
    return _stitch(result_folder(spark, folder))


def plan_changes(spark, folder):
    """What each new export of a scenario's plan added, removed or changed."""
    return _plan_changes(result_folder(spark, folder, "plan"))


# ---------------------------------------------------------------- scenarios and decisions
def distinct_scenarios(spark, folder):
    """Scenario keys of this run's long and plan rows with row counts."""
    return scenarios.distinct_scenarios(reshape.row_counts(result_folder(spark, folder, None)))


def loaded_scenarios(spark, folder):
    """Scenario ids with stored facts, per fact table."""
    s, r, i = stored(spark, folder)
    return store_reports.loaded_scenarios(r, i, s)


def upsert_scenarios(spark, folder):
    """The scenario table extended with this run's new keys."""
    keys = distinct_scenarios(spark, folder)
    s, _, _ = stored(spark, folder)
    return scenarios.upsert_scenarios(s, keys)


def attach_scenario_id(spark, folder):
    """Conformed long rows with the id of their scenario key."""
    rf = result_folder(spark, folder, None)
    long_rows = reshape.timeseries_to_long(rf)
    keys = scenarios.distinct_scenarios(reshape.row_counts(rf))
    s, _, _ = stored(spark, folder)
    table = scenarios.upsert_scenarios(s, keys).drop("is_new")
    rows = reshape.conform_timeseries(long_rows)
    return scenarios.attach_scenario_id(rows, table).select(
        "scenario_id", *KEY, "time", "component", "zone", "parameter", "value"
    )


def assign_row_ids(spark, folder):
    """Conformed long rows with unique, stable ids above every stored id."""
    rf = result_folder(spark, folder)
    batch = readings_batch(reshape.timeseries_to_long(rf, with_positions=True, with_text=False))
    _, r, _ = stored(spark, folder)
    top = r.agg(F.max("id")).first()[0] or 0
    return scenarios.assign_row_ids(batch, int(top), reading_slot(), sizes=rf.slot_sizes("timeseries")).select(
        "id", "time", "component", "zone", "parameter", "value", *KEY
    )


def load_status(spark, folder):
    """Per time-series or plan file: new scenario, not loaded or loaded."""
    return ingest_plan(spark, folder).status


def apply_load_policy(spark, folder):
    """Upload, skip or replace per file from its status and the operator's answer."""
    return ingest_plan(spark, folder).policy


def split_replace_append(spark, folder):
    """Long rows of files that are not skipped, marked replace or upload by key."""
    plan = ingest_plan(spark, folder)
    return scenarios.split_replace_append(plan.long_rows, plan.policy).select(
        "file_id", *KEY, "time", "component", "zone", "parameter", "raw", "mode"
    )


def run_summary(spark, folder):
    """Files found, to process, rejected and processed, and rows produced, per kind."""
    return ingest_plan(spark, folder).run_summary()


def file_row_totals(spark, folder):
    """Rows per processed file with a running total in name order."""
    return ingest_plan(spark, folder).file_row_totals()


def incoming_vs_stored(spark, folder):
    """Dry run per key and kind: stored rows, incoming rows and rows after the run."""
    return ingest_plan(spark, folder).incoming_vs_stored()


def constraint_violations(spark, folder):
    """Stored rows breaking the store's not-null, length, primary-key and foreign-key rules."""
    s, r, i = stored(spark, folder)
    return _violations(s, r, i)


def incoming_rule_breaks(spark, folder):
    """Incoming rows that break a rule of the store, written to a table of their own."""
    rf, path = result_folder(spark, folder, None), new_work_dir(spark, "broken-rows")
    found = quality.incoming_rule_breaks(readings_batch(reshape.timeseries_to_long(rf, with_positions=True, with_text=False)),
                                         indicators_batch(reshape.plans_to_rows(rf, with_source=True)))
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def load_lineage(spark, folder):
    """Which file filled which scenario, and when a later load replaced its rows."""
    t = tables(spark, folder)
    return _lineage(t.store_runs, t.store_scenarios, t.result_files)


def facts_with_scenario(spark, folder):
    """Stored readings with their scenario key."""
    s, r, _ = stored(spark, folder)
    return store_reports.facts_with_scenario(r, s)


# ---------------------------------------------------------------- writing
def export_csv(spark, folder):
    """Write this run's rows as CSV exports and read the time-series export back."""
    plan = ingest_plan(spark, folder)
    out = new_work_dir(spark, "export")
    export.write_exports(plan.long_rows, plan.plan_rows, out, plan.rows_by_kind)
    return export.read_timeseries_export(spark, f"{out}/timeseries")


def _load_into(store: Store, rf: ResultFolder, kinds: tuple[str, ...], replace: bool) -> None:
    """Load all rows of the folder's files of some kinds in one commit, in place of stored ones or beside them."""
    batches, counts = {}, reshape.row_counts(rf).where("rows > 0")
    for kind in kinds:
        batches[FACT_TABLE[kind]] = (readings_batch(reshape.timeseries_to_long(rf, with_positions=True, with_text=False)) if kind == "timeseries"
                                     else indicators_batch(reshape.plans_to_rows(rf, with_source=True)))
    keys = {FACT_TABLE[kind]: counts.where(F.col("kind") == kind).where(F.lit(replace)).select(*KEY).distinct() for kind in kinds}
    # Rows that break a rule, such as readings without a time, are part of the run: they are loaded and reported.
    _, broken = load_facts(store, batches, counts.select(*KEY).distinct(), keys,
                           {FACT_TABLE[kind]: rf.slot_sizes(kind) for kind in kinds}, on_violation=REPORT)
    if broken:
        store.spark.createDataFrame(broken).write.parquet(f"{store.root}/_broken_rules")


def _load(spark, folder, kind: str, replace: bool) -> DataFrame:
    store = store_copy(spark, folder, "store", FACT_TABLE[kind])
    _load_into(store, result_folder(spark, folder, kind), (kind,), replace)
    return store_with_keys(store) if kind == "timeseries" else indicators_with_keys(store)


def load_timeseries_upload(spark, folder):
    """Store readings after appending every long row of the run."""
    return _load(spark, folder, "timeseries", replace=False)


def load_timeseries_replace(spark, folder):
    """Store readings after replacing every scenario the run has rows for."""
    return _load(spark, folder, "timeseries", replace=True)


def load_plan_upload(spark, folder):
    """Stored indicators after appending every plan row of the run."""
    return _load(spark, folder, "plan", replace=False)


def load_plan_replace(spark, folder):
    """Stored indicators after replacing every scenario the run has plan rows for."""
    return _load(spark, folder, "plan", replace=True)


def replace_in_one_commit(spark, folder):
    """What the store holds per scenario key before and after replacing readings and indicators in one commit."""
    store = store_copy(spark, folder, "store")
    _load_into(store, result_folder(spark, folder, None), ("timeseries", "plan"), replace=True)
    versions = {number: store.at(number) for number in store.versions()}
    return store_reports.version_report({number: (v.scenarios, v.readings, v.indicators) for number, v in versions.items()})


def delete_scenarios(spark, folder, key: tuple[str, str] = ("1y", "base")):
    """Stored readings after removing every scenario id of one key."""
    store = store_copy(spark, folder, "store", "readings")
    ids = store.scenarios.where((F.col("duration") == key[0]) & (F.col("scenario") == key[1])).select(
        F.col("id").alias("scenario_id"))
    return store.delete_scenarios("readings", ids)


def ingest_directory(spark, folder):
    """Stored readings with their keys after one incremental run over the result folder."""
    store = store_copy(spark, folder, "store")
    plan = IngestPlan(*_ingest_inputs(spark, folder, store))
    # Readings with a missing Time cell break the store's not-null rule but are
    # part of the run's rows; they are loaded and reported, not dropped.
    result = _ingest(plan, store, export_dir=f"{store.root}/export", on_violation=REPORT)
    result.summary.write.parquet(f"{store.root}/export/summary")
    result.rejects.write.parquet(f"{store.root}/export/rejected_files")
    if result.violations:
        spark.createDataFrame(result.violations).write.parquet(f"{store.root}/export/broken_rules")
    return store_with_keys(store)


def refresh_store(spark, folder):
    """Stored readings after replacing every scenario whose newest result file isn't loaded as it is now."""
    store, t = store_copy(spark, folder, "store"), tables(spark, folder)
    store.create(runs=t.store_runs)
    _refresh(t.result_files, t.result_lines, store, on_violation=REPORT).write.parquet(f"{store.root}/rejected_files")
    return store_with_keys(store)


def _ingest_inputs(spark, folder, store: Store, answers: DataFrame | None = None):
    t = tables(spark, folder)
    return (t.result_files, t.result_lines, t.load_answers if answers is None else answers,
            store.scenarios, store.readings, store.indicators)


# ---------------------------------------------------------------- store analyses
def _readings(spark, folder):
    return stored(spark, folder)[1]


def scenario_series_stats(spark, folder):
    return store_reports.scenario_series_stats(_readings(spark, folder))


def daily_means(spark, folder):
    return store_reports.daily_means(_readings(spark, folder))


def scenario_vs_baseline(spark, folder):
    s, r, _ = stored(spark, folder)
    return store_reports.scenario_vs_baseline(r, s)


def indicator_comparison(spark, folder):
    return store_reports.indicator_comparison(stored(spark, folder)[2])


def peak_readings_top3(spark, folder):
    return store_reports.peak_readings(_readings(spark, folder), 3)


def zone_hourly_power(spark, folder):
    return store_reports.zone_hourly_power(_readings(spark, folder))


def load_duration_curve(spark, folder):
    return store_reports.load_duration_curve(_readings(spark, folder))


def capacity_factor(spark, folder):
    """Mean over largest Power per scenario, component and zone."""
    return store_reports.capacity_factor(_readings(spark, folder))


def zone_energy_balance(spark, folder):
    """Supply, demand and net Power per scenario, zone and time step."""
    return store_reports.zone_energy_balance(_readings(spark, folder))


def component_on_share(spark, folder):
    return store_reports.component_on_share(_readings(spark, folder))


def series_coverage(spark, folder):
    s, r, _ = stored(spark, folder)
    return store_reports.series_coverage(r, s)


def hourly_gaps(spark, folder):
    return store_reports.hourly_gaps(_readings(spark, folder))


def indicator_unit_conflicts(spark, folder):
    return store_reports.indicator_unit_conflicts(stored(spark, folder)[2])


def store_duplicate_readings(spark, folder):
    return store_reports.duplicate_readings(_readings(spark, folder))


def stored_scenario_profile(spark, folder):
    s, r, i = stored(spark, folder)
    return store_reports.stored_scenario_profile(s, r, i)


def approx_distinct_series(spark, folder):
    return store_reports.approx_distinct_series(_readings(spark, folder))


def approx_series_quantiles(spark, folder):
    return store_reports.approx_series_quantiles(_readings(spark, folder))


def typical_day_clusters(spark, folder):
    """Daily profiles of stored series grouped into four typical days."""
    return _typical_days(_readings(spark, folder))


def _profiles(spark, folder):
    return conform(tables(spark, folder).store_profiles, "readings")


def _merged(spark, folder):
    return merged_reports.merge_readings(_readings(spark, folder), _profiles(spark, folder))


def merge_readings(spark, folder):
    """Both reading tables as one, written as a table of its own, with one reading per scenario, time and series."""
    merged, path = _merged(spark, folder), new_work_dir(spark, "merged-readings")
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def series_ramp_rates(spark, folder):
    """Largest rise and fall between consecutive readings of each series per scenario."""
    return merged_reports.series_ramp_rates(_merged(spark, folder))


def scenario_diff_readings(spark, folder, first: tuple[str, str] = ("1y", "base"), second: tuple[str, str] = ("1y", "low")):
    """Readings that two scenario keys share, side by side with their difference."""
    return merged_reports.scenario_diff_readings(_merged(spark, folder), stored(spark, folder)[0], first, second)


def operating_periods(spark, folder):
    """Continuous running periods of every plant per scenario."""
    return merged_reports.operating_periods(_merged(spark, folder))


def fill_hourly_gaps(spark, folder):
    """Every stored plant profile with one value per hour."""
    return merged_reports.fill_hourly_gaps(_profiles(spark, folder))


def plant_revenue(spark, folder):
    """Income and cost of each plant per scenario at the prices of its zone."""
    return planning_reports.plant_revenue(_profiles(spark, folder), _readings(spark, folder))


def results_cube(spark, folder):
    """Totals of all stored results at every level of zone, component and month, written as a table of their own."""
    cube, path = planning_reports.results_cube(_merged(spark, folder)), new_work_dir(spark, "results-cube")
    cube.write.parquet(path)
    return spark.read.schema(cube.schema).parquet(path)


def storage_need(spark, folder):
    """Energy and power of the storage that covers every shortage of a zone, per scenario."""
    return planning_reports.storage_need(_merged(spark, folder))


def unusual_readings(spark, folder):
    """Stored readings far outside the usual range of their series."""
    return planning_reports.unusual_readings(_merged(spark, folder))


# ---------------------------------------------------------------- streams
def _stream_dirs(spark, label):
    root = new_work_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint", root


def stream_arrivals_hourly(spark, folder):
    """Arriving files and bytes per kind and hour, as a running stream aggregate."""
    out, ckpt, _ = _stream_dirs(spark, "arrivals")
    return arrivals.arrivals_hourly(spark, f"{folder.rstrip('/')}/result_files.parquet", out, ckpt)


def stream_ingest_files(spark, folder):
    """Pruned long rows of each time-series file as it arrives."""
    out, ckpt, _ = _stream_dirs(spark, "ingest-stream")
    t = tables(spark, folder)
    return arrivals.ingest_files_stream(spark, f"{folder.rstrip('/')}/result_files.parquet", t.result_lines,
                                        out, ckpt, "timeseries")


def stream_plan_ingest(spark, folder):
    """Indicator rows of each plan file as it arrives."""
    out, ckpt, _ = _stream_dirs(spark, "plan-stream")
    t = tables(spark, folder)
    rows = arrivals.ingest_files_stream(spark, f"{folder.rstrip('/')}/result_files.parquet", t.result_lines,
                                        out, ckpt, "plan")
    return rows.select(*reshape.PLAN_ROW_COLUMNS)


def stream_store_series_stats(spark, folder):
    """Running statistics per stored series as readings are appended."""
    out, ckpt, _ = _stream_dirs(spark, "series-stream")
    stats = arrivals.store_series_stats_stream(spark, f"{folder.rstrip('/')}/store_readings.parquet", out, ckpt)
    return stats.select(*store_reports.SCENARIO_SERIES, "readings", "nulls", "min_value", "max_value", "sum_value")


def stream_incremental_load(spark, folder):
    """Stored readings with keys after loading arriving files batch by batch."""
    store = store_copy(spark, folder, "store")
    t = tables(spark, folder)
    _, ckpt, _ = _stream_dirs(spark, "load-stream")
    return arrivals.incremental_load_stream(spark, f"{folder.rstrip('/')}/result_files.parquet", t.result_lines,
                                            t.load_answers, store, ckpt, on_violation=REPORT)
