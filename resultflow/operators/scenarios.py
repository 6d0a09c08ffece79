"""Scenario keys, load decisions and ids for incoming fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow.operators.joins import join_file_frame
from resultflow.operators.ranking import keyed_offsets

KEY = ["duration", "scenario"]
UPLOAD, SKIP, REPLACE = "upload", "skip", "replace"
# The one answer that replaces an already loaded scenario, after trimming and lower-casing.
REPLACE_ANSWER = "r"


def distinct_scenarios(counts: DataFrame) -> DataFrame:
    """Distinct (duration, scenario) keys that a run has rows for, with row counts per kind.

    ``counts`` has kind, duration, scenario and rows, one row per file.
    """
    def of(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("rows")).otherwise(0)).cast("bigint")

    return counts.where(F.col("rows") > 0).groupBy(*KEY).agg(of("timeseries").alias("ts_rows"), of("plan").alias("plan_rows"))


def scenario_ids(scenarios: DataFrame) -> DataFrame:
    """One id per key: the smallest, when the store holds a key more than once."""
    return scenarios.groupBy(*KEY).agg(F.min("id").alias("scenario_id"))


def load_status(files: DataFrame, scenarios: DataFrame, readings: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per time-series or plan file: 'new_scenario', 'not_loaded' or 'loaded' for its kind.

    ``files`` has file_id, kind, duration, scenario.  A key counts as loaded
    for a kind when any of its scenario ids has a stored fact of that kind.
    """
    ts_ids = readings.select("scenario_id").distinct().withColumn("_ts", F.lit(True))
    plan_ids = indicators.select("scenario_id").distinct().withColumn("_plan", F.lit(True))
    keyed = (
        scenarios.select(F.col("id").alias("scenario_id"), *KEY)
        .join(ts_ids, "scenario_id", "left")
        .join(plan_ids, "scenario_id", "left")
        .groupBy(*KEY)
        .agg(
            F.bool_or(F.coalesce("_ts", F.lit(False))).alias("_has_ts"),
            F.bool_or(F.coalesce("_plan", F.lit(False))).alias("_has_plan"),
        )
        .withColumn("_known", F.lit(True))
    )
    joined = files.join(keyed, KEY, "left")
    loaded = F.when(F.col("kind") == "timeseries", F.col("_has_ts")).otherwise(F.col("_has_plan"))
    status = (
        F.when(F.col("_known").isNull(), F.lit("new_scenario"))
        .when(loaded, F.lit("loaded"))
        .otherwise(F.lit("not_loaded"))
    )
    return joined.select("file_id", "kind", *KEY, status.alias("status"))


def normalized_answer(answer) -> F.Column:
    return F.lower(F.regexp_replace(F.col(answer) if isinstance(answer, str) else answer, r"(?U)^\s+|\s+$", ""))


def apply_load_policy(status: DataFrame, answers: DataFrame) -> DataFrame:
    """Per file: 'upload' unless already loaded; a loaded file is replaced only on the answer 'r'.

    ``replace_key`` marks every file of a (kind, key) that has a replacing
    file, because replacing acts on the whole scenario.
    """
    ans = answers.select("file_id", normalized_answer("answer").alias("_answer"))
    joined = status.join(ans, "file_id", "left")
    action = (
        F.when(F.col("status") != "loaded", F.lit(UPLOAD))
        .when(F.coalesce(F.col("_answer") == REPLACE_ANSWER, F.lit(False)), F.lit(REPLACE))
        .otherwise(F.lit(SKIP))
    )
    decided = joined.withColumn("action", action).drop("_answer")
    keys = decided.groupBy("kind", *KEY).agg(F.bool_or(F.col("action") == REPLACE).alias("replace_key"))
    return decided.join(keys, ["kind", *KEY], "left").select(
        "file_id", "kind", *KEY, "status", "action", "replace_key"
    )


def replace_keys(policy: DataFrame, kind: str) -> DataFrame:
    """(duration, scenario) keys that a run replaces for one kind."""
    return policy.where((F.col("kind") == kind) & (F.col("action") == REPLACE)).select(*KEY).distinct()


def split_replace_append(rows: DataFrame, policy: DataFrame, kind: str = "timeseries") -> DataFrame:
    """Rows of files that are not skipped, with mode 'replace' or 'upload' by scenario key."""
    kept_files = policy.where((F.col("kind") == kind) & (F.col("action") != SKIP)).select("file_id")
    kept = join_file_frame(rows, kept_files, how="left_semi")
    keys = replace_keys(policy, kind).withColumn("_replace", F.lit(True))
    return join_file_frame(kept, keys.checkpoint(eager=True), KEY, "left").withColumn(
        "mode", F.when(F.col("_replace"), F.lit(REPLACE)).otherwise(F.lit(UPLOAD))
    ).drop("_replace")


def new_scenario_rows(scenarios: DataFrame, keys: DataFrame, n_buckets: int = 16) -> DataFrame:
    """Scenario rows for incoming keys that no stored row has, with fresh ids above every stored id."""
    top = scenarios.agg(F.max("id")).first()[0]
    base = int(top) if top is not None else 0
    new = keys.select(*KEY).distinct().join(scenarios.select(*KEY), KEY, "left_anti")
    numbered = keyed_offsets(new, KEY, F.lit(1), n_buckets)
    return numbered.select((F.lit(base) + F.col("offset") + 1).cast("int").alias("id"), *KEY)


def upsert_scenarios(scenarios: DataFrame, keys: DataFrame) -> DataFrame:
    """The scenario table extended with new keys; stored rows keep their ids."""
    new = new_scenario_rows(scenarios, keys)
    return scenarios.select("id", *KEY).withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )


def attach_scenario_id(rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Rows with the id of their (duration, scenario) key; every key must be in ``scenarios``.

    The rows stay where they are as long as the scenario table is small enough to be sent to them.
    """
    return join_file_frame(rows, scenario_ids(scenarios).checkpoint(eager=True), KEY)


def assign_row_ids(rows: DataFrame, base_id: int, slot: F.Column, n_buckets: int = 64,
                   sizes: DataFrame | None = None) -> DataFrame:
    """Add ``id``: unique, above ``base_id`` and stable for the same input.

    Rows are numbered by file: each file gets a range of ids as large as its
    largest ``slot`` + 1 (for example line number times header width plus
    position), and a row's id is its file's offset plus its slot.  Offsets come
    from a small per-file frame, so no window spans all rows.  ``sizes``
    (file_id, size) may give an upper bound of every file's slots instead;
    then the rows are not read an extra time to measure them.
    """
    slotted = rows.withColumn("_slot", slot.cast("bigint"))
    if sizes is None:
        sizes = slotted.groupBy("file_id").agg((F.max("_slot") + 1).alias("_size"))
    else:
        sizes = sizes.select("file_id", F.col("size").alias("_size"))
    offsets = keyed_offsets(sizes, ["file_id"], F.col("_size"), n_buckets).select("file_id", "offset")
    offsets = offsets.checkpoint(eager=True)
    joined = join_file_frame(slotted, offsets)
    return joined.withColumn("id", (F.lit(base_id) + F.col("offset") + F.col("_slot") + 1).cast("bigint")).drop(
        "offset", "_slot"
    )
