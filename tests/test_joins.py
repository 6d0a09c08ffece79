"""Small frames are broadcast within the session's limit only."""

from __future__ import annotations

import pytest

from resultflow.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_limit, join_file_frame
from resultflow.operators.scenarios import attach_scenario_id

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def threshold(spark):
    before = spark.conf.get(THRESHOLD)
    yield lambda value: spark.conf.set(THRESHOLD, value)
    spark.conf.set(THRESHOLD, before)


@pytest.mark.parametrize("setting, limit", [
    ("-1", -1), ("10485760b", DEFAULT_BROADCAST_BYTES), ("500MB", 500 * 1024**2), ("2g", 2 * 1024**3), ("0", DEFAULT_BROADCAST_BYTES)])
def test_limit_follows_the_setting(spark, threshold, setting, limit):
    threshold(setting)
    assert broadcast_limit(spark) == limit


def test_nothing_is_broadcast_when_switched_off(spark, threshold):
    lines = spark.range(100).selectExpr("id % 7 AS file_id", "id AS line_no")
    files = spark.range(5).selectExpr("id AS file_id", "'a' AS kind")
    plan = lambda: join_file_frame(lines, files)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan()
    threshold("-1")
    assert "BroadcastHashJoin" not in plan()
    assert join_file_frame(lines, files).count() == sum(i % 7 < 5 for i in range(100))


def test_scenario_ids_are_sent_to_the_rows(spark):
    """A small scenario table, whose size Spark can't know, doesn't make all rows move."""
    scenarios = spark.createDataFrame([(7, "1y", "base"), (3, "1y", "base"), (4, "1y", "high")], "id int, duration string, scenario string")
    rows = spark.range(100).selectExpr("id", "'1y' as duration", "if(id % 2 = 0, 'base', 'high') as scenario")
    joined = attach_scenario_id(rows, scenarios.checkpoint(eager=True))
    assert "SortMergeJoin" not in joined._jdf.queryExecution().toString()
    assert {(r["id"] % 2, r["scenario_id"]) for r in joined.collect()} == {(0, 3), (1, 4)} and joined.count() == 100
