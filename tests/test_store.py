"""The result store: lasting deletes, replacing keys with several ids, large row ids, empty tables, and time rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from resultflow.functions.values import seconds_to_timestamp, whole_hour
from resultflow.plans.ingest import load_facts, reading_slot
from resultflow.session import new_work_dir
from resultflow.sinks.store import INDICATOR_SCHEMA, READING_SCHEMA, SCENARIO_SCHEMA, ConflictError, Store
from resultflow.streaming.arrivals import read_listing_stream, store_series_stats_stream

NOON = dt.datetime(2019, 6, 1, 12)


def reading(i, scenario_id, value=1.0):
    return i, NOON, "Gas", "North", "Power", value, scenario_id


def small_store(spark, readings):
    scenarios = spark.createDataFrame([(1, "1y", "base"), (2, "1y", "high"), (20, "1y", "base")], SCENARIO_SCHEMA)
    return Store(spark, new_work_dir(spark, "store")).create(
        scenario=scenarios, readings=spark.createDataFrame(readings, READING_SCHEMA))


def ids(store):
    return sorted(row["id"] for row in store.readings.collect())


def test_a_delete_lasts_when_the_store_is_opened_again(spark):
    store = small_store(spark, [reading(1, 1), reading(2, 2)])
    for gone, left in ((1, [2]), (2, [])):
        store.delete_scenarios("readings", spark.createDataFrame([(gone,)], "scenario_id int"))
        assert ids(store) == left
        assert ids(Store(spark, store.root)) == left


KEYED = "duration string, scenario string, file_id bigint, line_no int, width int, pos int, "


def batches(spark):
    """A reading and an indicator of a stored key, and a reading of a new one."""
    rows = [("1y", "base", 1, 2, 2, 2, *reading(0, 0)[1:6]), ("4w", "new", 2, 2, 2, 2, *reading(0, 0, None)[1:6])]
    return {"readings": spark.createDataFrame(rows, KEYED + "time timestamp_ntz, component string, zone string, parameter string, value double"),
            "indicators": spark.createDataFrame([("1y", "base", 3, 2, 1, 1, "Gas", "North", "Cost", 2.0, None, None)],
                                                KEYED + "component string, zone string, indicator string, value double, unit string, alias string")}


def load(spark, store, **options):
    keys = spark.createDataFrame([("1y", "base"), ("4w", "new"), ("1y", "high")], "duration string, scenario string")
    return load_facts(store, batches(spark), keys, {"readings": keys, "indicators": keys}, **options)


def test_replacing_a_key_removes_the_rows_of_all_its_ids_in_one_version(spark):
    store = small_store(spark, [reading(1, 1), reading(2, 20), reading(3, 2)])
    new, broken = load(spark, store)
    assert [tuple(r) for r in new.collect()] == [(21, "4w", "new")] and broken == []
    after = Store(spark, store.root)
    assert after.versions() == [1, 2] and after.version == 2
    assert sorted((r["id"] <= 3, r["scenario_id"]) for r in after.readings.collect()) == [(False, 1), (False, 21), (True, 2)]
    assert [r["scenario_id"] for r in after.indicators.collect()] == [1]
    before = after.at(1)
    assert (ids(before), before.indicators.count(), before.scenarios.count()) == ([1, 2, 3], 0, 3)


def test_a_load_that_stops_before_its_commit_changes_nothing(spark, monkeypatch):
    store = small_store(spark, [reading(1, 1), reading(3, 2)])

    def stop(*_args, **_options):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Store, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            load(spark, store)
    again = Store(spark, store.root)
    assert (again.versions(), ids(again), again.scenarios.count(), again.indicators.count()) == ([1], [1, 3], 3, 0)
    load(spark, again)
    assert Store(spark, store.root).readings.count() == 3


def test_the_second_of_two_loads_at_a_time_fails(spark):
    store = small_store(spark, [reading(1, 1)])
    other = Store(spark, store.root)
    store.create(readings=spark.createDataFrame([reading(2, None)], READING_SCHEMA))
    with pytest.raises(ConflictError):
        other.create(indicators=spark.createDataFrame([], INDICATOR_SCHEMA))
    assert ids(Store(spark, store.root)) == [2]


def test_places_in_very_long_files_exceed_32_bits(spark):
    cell = spark.createDataFrame([(3_000_000, 901, 5)], "line_no int, width int, pos int")
    assert cell.select(reading_slot()).first()[0] == 2_999_999 * 901 + 4


def test_far_times_and_whole_hours_in_any_time_zone(spark):
    frame = spark.createDataFrame([("70000000000",), ("-7200.5",), ("1e30",)], "raw string")
    far, early, never = (row[0] for row in frame.select(seconds_to_timestamp(F.col("raw"), "2019-01-01 00:00:00")).collect())
    assert far == dt.datetime(2019, 1, 1) + dt.timedelta(seconds=70_000_000_000)
    assert early == dt.datetime(2018, 12, 31, 21, 59, 59, 500_000) and never is None
    times = [dt.datetime(2019, 3, 31, 2, 30), dt.datetime(1969, 12, 31, 23, 59)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(whole_hour(F.col("t"))).collect()
            assert [row[0] for row in rows] == [t.replace(minute=0) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_streams_read_a_table_that_is_a_folder(spark):
    root = new_work_dir(spark, "stream")
    rows = spark.createDataFrame([reading(i, 1, float(i)) for i in range(6)], READING_SCHEMA)
    rows.repartition(3).write.parquet(f"{root}/store_readings.parquet")
    stats = store_series_stats_stream(spark, f"{root}/store_readings.parquet", f"{root}/out", f"{root}/checkpoint")
    assert [tuple(r) for r in stats.select("readings", "sum_value").collect()] == [(6, 15.0)]
    assert dict(read_listing_stream(spark, f"{root}/store_readings.parquet").dtypes)["modified_at"] == "timestamp_ntz"


def test_a_load_of_many_scenarios_writes_few_files_and_each_can_go(spark):
    store = small_store(spark, [reading(i, i % 50) for i in range(200)] + [reading(200, None)])
    store.create(readings=store.readings.coalesce(1))
    assert len(store.readings.inputFiles()) == 1
    store.delete_scenarios("readings", spark.createDataFrame([(i,) for i in range(1, 50)], "scenario_id int"))
    assert ids(store) == ids(Store(spark, store.root)) == [0, 50, 100, 150, 200]
    store.delete_scenarios("readings", spark.createDataFrame([(0,)], "scenario_id int"))
    assert ids(store) == [200] and len(ids(store.at(2))) == 201


def test_a_list_with_one_folder_per_scenario_stays_readable(spark):
    store = small_store(spark, [])
    spark.createDataFrame([reading(1, 1), reading(2, 2)], READING_SCHEMA).write.partitionBy("scenario_id").parquet(f"{store.root}/readings/batch=old")
    names = [f"readings/batch=old/scenario_id={i}" for i in (1, 2)]
    spark.createDataFrame([(json.dumps({"readings": names}),)], "value string").coalesce(1).write.text(f"{store.root}/versions/00000002.json")
    again = Store(spark, store.root)
    assert ids(again) == [1, 2]
    again.delete_scenarios("readings", spark.createDataFrame([(1,)], "scenario_id int"))
    assert [(r["id"], r["scenario_id"]) for r in Store(spark, store.root).readings.collect()] == [(2, 2)]
