"""Store loads and streams checked against plain set arithmetic over the input tables."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from resultflow import jobs
from resultflow.operators import reshape

KEY = ["duration", "scenario"]
READING = ["duration", "scenario", "time", "component", "zone", "parameter", "value"]


def bag(df, cols):
    return collections.Counter(
        tuple(None if isinstance(x, float) and x != x else x for x in r) for r in df.select(*cols).collect()
    )


def stored_with_keys(spark, folder):
    s, r, _ = jobs.stored(spark, folder)
    keys = s.select(F.col("id").alias("scenario_id"), *KEY)
    return r.join(keys, "scenario_id", "left")


def incoming(spark, folder):
    return reshape.conform_timeseries(jobs.timeseries_to_long(spark, folder))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_upload_appends_every_row(spark, folder):
    got = bag(jobs.load_timeseries_upload(spark, folder), READING)
    want = bag(stored_with_keys(spark, folder), READING) + bag(incoming(spark, folder), READING)
    assert got == want


def test_replace_swaps_only_keys_in_the_batch(spark, folder):
    new = incoming(spark, folder)
    batch_keys = {tuple(r) for r in new.select(*KEY).distinct().collect()}
    kept = [r for r in stored_with_keys(spark, folder).select(*READING).collect()
            if (r["duration"], r["scenario"]) not in batch_keys]
    want = collections.Counter(tuple(r) for r in kept) + bag(new, READING)
    got = bag(jobs.load_timeseries_replace(spark, folder), READING)
    assert got == want


def test_delete_leaves_other_scenarios(spark, folder):
    s, r, _ = jobs.stored(spark, folder)
    base_ids = {row.id for row in s.where((F.col("duration") == "1y") & (F.col("scenario") == "base")).collect()}
    got = bag(jobs.delete_scenarios(spark, folder), ["id"])
    want = collections.Counter((row.id,) for row in r.collect() if row.scenario_id not in base_ids)
    assert got == want


def test_stream_gives_the_batch_rows(spark, folder):
    cols = ["file_id", "duration", "scenario", "time", "component", "zone", "parameter", "raw", "value"]
    assert bag(jobs.stream_ingest_files(spark, folder), cols) == bag(jobs.timeseries_to_long(spark, folder), cols)


def test_second_run_with_all_skips_changes_nothing(spark, folder):
    from resultflow.plans.ingest import IngestPlan, ingest_directory, store_with_keys

    store = jobs.store_copy(spark, folder, "store")
    t = jobs.tables(spark, folder)
    no_answers = spark.createDataFrame([], "file_id bigint, answer string, answered_at timestamp")
    ingest_directory(IngestPlan(t.result_files, t.result_lines, no_answers, store.scenarios, store.readings,
                                store.indicators), store, on_violation="report")
    first = bag(store_with_keys(store), READING)
    ingest_directory(IngestPlan(t.result_files, t.result_lines, no_answers, store.scenarios, store.readings,
                                store.indicators), store, on_violation="report")
    assert bag(store_with_keys(store), READING) == first


def test_plan_stream_gives_the_batch_rows(spark, folder):
    cols = ["duration", "scenario", "component", "zone", "indicator", "value", "unit", "alias"]
    assert bag(jobs.stream_plan_ingest(spark, folder), cols) == bag(jobs.plans_to_rows(spark, folder), cols)


def test_series_stats_stream_ends_like_the_batch_report(spark, folder):
    cols = ["scenario_id", "component", "zone", "parameter", "readings", "nulls", "min_value", "max_value"]
    streamed = jobs.stream_store_series_stats(spark, folder)
    batch = jobs.scenario_series_stats(spark, folder)
    assert bag(streamed, cols) == bag(batch, cols)
    sums = {tuple(r[:4]): r[4] for r in streamed.select(*cols[:4], "sum_value").collect()}
    for r in batch.select(*cols[:4], "sum_value").collect():
        s = sums[tuple(r[:4])]
        assert (s is None and r[4] is None) or abs(s - r[4]) <= 1e-9 * max(1.0, abs(r[4]))
