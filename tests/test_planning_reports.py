"""Storage, revenue, totals and outliers over small tables that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

from resultflow.operators import planning_reports

START = dt.datetime(2030, 1, 30)


def hourly(spark, values, component="Wind", zone="A", parameter="Power"):
    """Readings of one series in scenario 1, one an hour from two days before the end of January."""
    rows = [(i, 1, START + dt.timedelta(hours=i), component, zone, parameter, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, scenario_id int, time timestamp_ntz, component string, zone string, parameter string, value double")


def test_storage_covers_the_worst_stretch_across_months(spark):
    rng = random.Random(5)
    balances = [float(rng.randint(-9, 8)) for _ in range(120)]
    worst = max(-sum(balances[a:b]) for a in range(120) for b in range(a, 121))
    [row] = planning_reports.storage_need(hourly(spark, balances)).collect()
    assert tuple(row) == (1, "A", 120, -min(balances), worst)


def test_no_shortage_needs_no_storage(spark):
    [row] = planning_reports.storage_need(hourly(spark, [1.0, 0.0, 2.0, None, float("nan")])).collect()
    assert tuple(row) == (1, "A", 3, 0.0, 0.0)


def test_power_is_valued_at_the_last_price(spark):
    prices = hourly(spark, [None, 10.0, float("inf"), -20.0], "Market", parameter="Price.EUR")
    [row] = planning_reports.plant_revenue(hourly(spark, [5.0, 2.0, -3.0, 4.0, -1.0, None]), prices).collect()
    assert tuple(row) == (1, "Wind", "A", 5, 1, 6.0, 4.0, 2 * 10.0 + 4 * -20.0, 3 * 10.0 + 1 * -20.0)


def test_every_level_counts_all_readings(spark):
    readings = hourly(spark, [1.0] * 60).union(hourly(spark, [2.0] * 5, "Sun", "B"))
    rows = planning_reports.results_cube(readings).collect()
    levels = {}
    for row in rows:
        level = tuple(row[c] is None for c in ("zone", "component", "month"))
        levels[level] = levels.get(level, 0) + row["readings"]
    assert len(levels) == 8 and set(levels.values()) == {65}


def test_outliers_stay_the_same_when_values_are_scaled(spark):
    values = [float(i % 7) for i in range(50)] + [40.0, -30.0]
    found = [sorted(r["time"] for r in planning_reports.unusual_readings(hourly(spark, [v * k + 3 for v in values])).collect()) for k in (1, -2)]
    assert found[0] == found[1] == [START + dt.timedelta(hours=50), START + dt.timedelta(hours=51)]
    assert planning_reports.unusual_readings(hourly(spark, [1.0] * 9 + [50.0])).isEmpty()
