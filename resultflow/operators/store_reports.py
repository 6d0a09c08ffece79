"""Analyses of the stored readings and indicators.

Every report is a grouped aggregation with map-side partial aggregation, so
a scenario or series holding a large share of the rows is combined before the
shuffle.  Rankings inside a series use a row-number limit (partial top-k per
task) or range-partitioned running counts, never a window over a whole series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resultflow.functions.values import hours_between, whole_hour
from resultflow.operators.ranking import ordered_running_total

SERIES = ["component", "zone", "parameter"]
SCENARIO_SERIES = ["scenario_id", *SERIES]
BASELINE_KEY = ("1y", "base")


def scenario_series_stats(readings: DataFrame) -> DataFrame:
    """Summary statistics of every stored series per scenario."""
    return readings.groupBy(*SCENARIO_SERIES).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("time").alias("times"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.sum("value").alias("sum_value"),
    )


def daily_means(readings: DataFrame) -> DataFrame:
    """Readings resampled to calendar days per scenario and series."""
    return readings.groupBy(*SCENARIO_SERIES, F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def scenario_vs_baseline(readings: DataFrame, scenarios: DataFrame, baseline: tuple[str, str] = BASELINE_KEY) -> DataFrame:
    """Series totals of each scenario next to the totals of a baseline scenario.

    The baseline is every scenario id with exactly the given (duration,
    scenario).  Each other scenario gets a row for its own series and for every
    baseline series, so missing outputs show up with a null total.
    """
    base_ids = scenarios.where((F.col("duration") == baseline[0]) & (F.col("scenario") == baseline[1])).select(
        F.col("id").alias("scenario_id")
    )
    # One pass over the readings: per scenario and series totals (one row per
    # series and scenario, far fewer than readings), materialised so the three
    # uses below do not scan the readings again.
    totals = readings.groupBy(*SCENARIO_SERIES).agg(F.sum("value").alias("total")).checkpoint(eager=True)
    is_base = totals.join(base_ids, "scenario_id", "left_semi")
    base_totals = is_base.groupBy(*SERIES).agg(F.sum("total").alias("base_total"))
    others = totals.join(base_ids, "scenario_id", "left_anti")
    # Every baseline series is expected in every other scenario.  The other
    # scenario ids (a dimension: one per scenario, not per reading) come in as a
    # scalar subquery and each baseline series row is exploded over them.
    other_ids = others.select("scenario_id").distinct().agg(F.array_sort(F.collect_list("scenario_id")))
    expected = base_totals.select(F.explode(other_ids.scalar()).alias("scenario_id"), *SERIES)
    rows = others.join(expected, SCENARIO_SERIES, "full")
    return rows.join(base_totals, SERIES, "left").select(
        *SCENARIO_SERIES, "total", "base_total", (F.col("total") - F.col("base_total")).alias("diff")
    )


def indicator_comparison(indicators: DataFrame) -> DataFrame:
    """Spread of each indicator across scenarios, with the scenario holding the highest value."""
    valued = indicators.where(F.col("value").isNotNull())
    return valued.groupBy("component", "zone", "indicator", "unit").agg(
        F.count_distinct("scenario_id").alias("scenarios"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min_by("scenario_id", F.struct(-F.col("value"), F.col("scenario_id"))).alias("top_scenario_id"),
    )


def peak_readings(readings: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` highest readings of every series per scenario, ties by time then id."""
    w = Window.partitionBy(*SCENARIO_SERIES).orderBy(F.col("value").desc(), "time", "id")
    return (
        readings.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(*SCENARIO_SERIES, F.col("rank").cast("int"), "id", "time", "value")
    )


def zone_hourly_power(readings: DataFrame, parameter: str = "Power") -> DataFrame:
    """Net power per scenario, zone and time step: the sum over components of one parameter."""
    return readings.where(F.col("parameter") == parameter).groupBy("scenario_id", "zone", "time").agg(
        F.count_distinct("component").alias("components"),
        F.sum("value").alias("power"),
    )


def load_duration_curve(readings: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Rank of every non-null reading within its series, highest value first, for duration curves."""
    valued = readings.where(F.col("value").isNotNull()).select(*SCENARIO_SERIES, "id", "value", "time")
    counts = valued.groupBy(*SCENARIO_SERIES).agg(F.count(F.lit(1)).alias("_n"))
    ranges = n_ranges or int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = ordered_running_total(
        valued, SCENARIO_SERIES, [F.col("value").desc(), F.col("time"), F.col("id")], F.lit(1), "rank", ranges
    )
    return ranked.join(counts, SCENARIO_SERIES).select(
        *SCENARIO_SERIES, "id", "value", "rank", (F.col("rank") / F.col("_n")).alias("exceedance")
    )


def capacity_factor(readings: DataFrame, parameter: str = "Power") -> DataFrame:
    """How fully each plant is used: mean over largest value of one parameter, per scenario and plant.

    Only non-null readings count.  ``factor`` is null when the largest value
    is not positive, since a share of it means nothing then.
    """
    valued = readings.where((F.col("parameter") == parameter) & F.col("value").isNotNull())
    out = valued.groupBy("scenario_id", "component", "zone").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )
    return out.withColumn(
        "factor", F.when(F.col("max_value") > 0, F.col("mean_value") / F.col("max_value"))
    )


def zone_energy_balance(readings: DataFrame, parameter: str = "Power") -> DataFrame:
    """Per scenario, zone and time step: what components feed in, what they draw, and the net.

    Positive values of the parameter count as supply, negative ones as demand
    (reported as a positive amount); net = supply - demand.  Null values are
    left out; a step whose readings are all null is still listed, with zeros.
    """
    power = readings.where(F.col("parameter") == parameter)
    return power.groupBy("scenario_id", "zone", "time").agg(
        F.count(F.col("value")).alias("readings"),
        F.coalesce(F.sum(F.when(F.col("value") > 0, F.col("value"))), F.lit(0.0)).alias("supply"),
        F.coalesce(-F.sum(F.when(F.col("value") < 0, F.col("value"))), F.lit(0.0)).alias("demand"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("net"),
    )


def component_on_share(readings: DataFrame, parameter: str = "On") -> DataFrame:
    """Share of time steps each component is switched on, per scenario and zone."""
    on = readings.where((F.col("parameter") == parameter) & F.col("value").isNotNull())
    return on.groupBy("scenario_id", "component", "zone").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("value") == 1).alias("on_steps"),
    ).withColumn("on_share", F.col("on_steps") / F.col("steps"))


def series_coverage(readings: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Which series exist in which scenarios, and how many of those scenarios are known."""
    per = readings.groupBy(*SERIES, "scenario_id").agg(F.count(F.lit(1)).alias("_rows"))
    known_ids = scenarios.select(F.col("id").alias("scenario_id"), F.lit(True).alias("_known")).distinct()
    per = per.join(known_ids, "scenario_id", "left")
    return per.groupBy(*SERIES).agg(
        F.array_sort(F.collect_list(F.col("scenario_id"))).alias("scenarios"),
        F.count_if(F.col("_known").isNotNull()).alias("known"),
        F.sum("_rows").cast("bigint").alias("readings"),
    )


def hourly_gaps(readings: DataFrame) -> DataFrame:
    """Missing whole hours in each series between its first and last reading."""
    hour = whole_hour(F.col("time"))
    per_hour = readings.withColumn("hour", hour).groupBy(*SCENARIO_SERIES, "hour").agg(
        F.count_if(F.col("time") != F.col("hour")).alias("_off")
    )
    out = per_hour.groupBy(*SCENARIO_SERIES).agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("present"),
        F.sum("_off").cast("bigint").alias("off_grid"),
    )
    expected = hours_between(F.col("first_hour"), F.col("last_hour")) + 1
    return out.withColumn("expected", expected).withColumn("missing", F.col("expected") - F.col("present")).select(
        *SCENARIO_SERIES, "first_hour", "last_hour", "present", "expected", "missing", "off_grid"
    )


def indicator_unit_conflicts(indicators: DataFrame) -> DataFrame:
    """Indicators reported in more than one unit."""
    with_unit = indicators.where(F.col("unit").isNotNull())
    return with_unit.groupBy("indicator").agg(
        F.array_sort(F.collect_set("unit")).alias("units"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("scenario_id").alias("scenarios"),
    ).where(F.size("units") >= 2)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings that repeat the same scenario, time and series, as repeated uploads leave them."""
    return readings.groupBy("scenario_id", "time", *SERIES).agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct("value") + F.max(F.when(F.col("value").isNull(), 1).otherwise(0))).cast("bigint").alias("values"),
    ).where(F.col("copies") >= 2)


def stored_scenario_profile(scenarios: DataFrame, readings: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per stored scenario: reading and indicator counts, series count, time span and null values."""
    r = readings.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(*SERIES).alias("series"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
    i = indicators.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("indicators"))
    s = scenarios.withColumnRenamed("id", "scenario_id")
    out = s.join(r, "scenario_id", "left").join(i, "scenario_id", "left")
    return out.select(
        F.col("scenario_id").alias("id"), "duration", "scenario",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("indicators", F.lit(0)).cast("bigint").alias("indicators"),
        F.coalesce("series", F.lit(0)).cast("bigint").alias("series"),
        F.col("first_time").cast("timestamp_ntz").alias("first_time"),
        F.col("last_time").cast("timestamp_ntz").alias("last_time"),
        F.coalesce("null_values", F.lit(0)).cast("bigint").alias("null_values"),
    )


def version_report(versions: dict[int, tuple[DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    """Per version, kind and scenario key: stored facts, how many have a value, and the smallest and largest finite one.

    Each version comes as its scenario, reading and indicator tables.  Rows of unknown scenarios count together under a null key.
    """
    facts = reduce(DataFrame.unionByName, [
        rows.select(F.lit(version).alias("version"), F.lit(kind).alias("kind"), "scenario_id", "value").join(
            F.broadcast(scenarios.select(F.col("id").alias("scenario_id"), "duration", "scenario").dropDuplicates(["scenario_id"])),
            "scenario_id", "left")
        for version, (scenarios, *tables) in versions.items() for kind, rows in zip(("timeseries", "plan"), tables)])
    finite = F.when(~F.isnan("value") & (F.abs("value") < float("inf")), F.col("value"))
    return facts.groupBy("version", "kind", "duration", "scenario").agg(
        F.count(F.lit(1)).alias("facts"), F.count("value").alias("filled"), F.min(finite).alias("lowest"), F.max(finite).alias("highest"))


def approx_distinct_series(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reading count and estimated distinct series and times per scenario (HyperLogLog++)."""
    return readings.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(F.struct(*SERIES), rsd).cast("double").alias("series_est"),
        F.approx_count_distinct("time", rsd).cast("double").alias("times_est"),
    )


def approx_series_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of each series; rank error at most 1/accuracy of its size."""
    valued = readings.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return valued.groupBy(*SCENARIO_SERIES).agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        *SCENARIO_SERIES, "readings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def facts_with_scenario(readings: DataFrame, scenarios: DataFrame, key: tuple[str, str] | None = None) -> DataFrame:
    """Stored readings with their scenario key; orphans are left out; optionally one key only."""
    s = scenarios.select(F.col("id").alias("scenario_id"), "duration", "scenario")
    if key is not None:
        s = s.where((F.col("duration") == key[0]) & (F.col("scenario") == key[1]))
    return readings.join(s, "scenario_id").select(
        "id", "duration", "scenario", "time", *SERIES, "value"
    )


def loaded_scenarios(readings: DataFrame, indicators: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Scenario ids that have rows in either fact table, with row counts per table."""
    r = readings.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("readings"))
    i = indicators.groupBy("scenario_id").agg(F.count(F.lit(1)).alias("indicators"))
    s = scenarios.select(F.col("id").alias("scenario_id"), "duration", "scenario")
    both = r.join(i, "scenario_id", "full")
    return both.join(s, "scenario_id", "left").select(
        "scenario_id", "duration", "scenario",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("indicators", F.lit(0)).cast("bigint").alias("indicators"),
    )


# ---------------------------------------------------------------------------
# The same reports stated as plain SQL over the stored tables (views named
# store_readings, store_scenarios, store_indicators), in DuckDB's dialect.
# They are an independent statement of what each report returns and serve as
# the expected side of the tests.

SCENARIO_SERIES_STATS_SQL = """
SELECT scenario_id, component, zone, parameter,
       count(*) AS readings, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(DISTINCT time) AS times, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, sum(value) AS sum_value
FROM store_readings
GROUP BY scenario_id, component, zone, parameter
"""

DAILY_MEANS_SQL = """
SELECT scenario_id, component, zone, parameter, CAST(time AS DATE) AS day,
       count(*) AS readings, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM store_readings
GROUP BY scenario_id, component, zone, parameter, CAST(time AS DATE)
"""

SCENARIO_VS_BASELINE_SQL = """
WITH base_ids AS (
    SELECT id FROM store_scenarios WHERE duration = '1y' AND scenario = 'base'
), totals AS (
    SELECT scenario_id, component, zone, parameter, sum(value) AS total
    FROM store_readings GROUP BY ALL
), base AS (
    SELECT component, zone, parameter, sum(value) AS base_total
    FROM store_readings WHERE scenario_id IN (SELECT id FROM base_ids) GROUP BY ALL
), others AS (
    SELECT DISTINCT scenario_id FROM store_readings WHERE scenario_id NOT IN (SELECT id FROM base_ids)
), wanted AS (
    SELECT scenario_id, component, zone, parameter FROM totals
    WHERE scenario_id NOT IN (SELECT id FROM base_ids)
    UNION
    SELECT o.scenario_id, b.component, b.zone, b.parameter FROM others o, base b
)
SELECT w.scenario_id, w.component, w.zone, w.parameter, t.total, b.base_total, t.total - b.base_total AS diff
FROM wanted w
LEFT JOIN totals t ON t.scenario_id = w.scenario_id AND t.component IS NOT DISTINCT FROM w.component
     AND t.zone IS NOT DISTINCT FROM w.zone AND t.parameter IS NOT DISTINCT FROM w.parameter
LEFT JOIN base b ON b.component IS NOT DISTINCT FROM w.component
     AND b.zone IS NOT DISTINCT FROM w.zone AND b.parameter IS NOT DISTINCT FROM w.parameter
"""

INDICATOR_COMPARISON_SQL = """
SELECT component, zone, indicator, unit, count(DISTINCT scenario_id) AS scenarios,
       min(value) AS min_value, max(value) AS max_value,
       arg_min(scenario_id, (-value, scenario_id)) AS top_scenario_id
FROM store_indicators
WHERE value IS NOT NULL
GROUP BY component, zone, indicator, unit
"""

PEAK_READINGS_TOP3_SQL = """
SELECT scenario_id, component, zone, parameter, rank, id, time, value FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY scenario_id, component, zone, parameter
                                     ORDER BY value DESC, time, id) AS INTEGER) AS rank
    FROM store_readings WHERE value IS NOT NULL
) WHERE rank <= 3
"""

ZONE_HOURLY_POWER_SQL = """
SELECT scenario_id, zone, time, count(DISTINCT component) AS components, sum(value) AS power
FROM store_readings WHERE parameter = 'Power'
GROUP BY scenario_id, zone, time
"""

COMPONENT_ON_SHARE_SQL = """
SELECT scenario_id, component, zone, count(*) AS steps,
       count(*) FILTER (WHERE value = 1) AS on_steps,
       count(*) FILTER (WHERE value = 1) / count(*) AS on_share
FROM store_readings WHERE parameter = 'On' AND value IS NOT NULL
GROUP BY scenario_id, component, zone
"""

SERIES_COVERAGE_SQL = """
SELECT component, zone, parameter,
       list_sort(list(DISTINCT scenario_id)) AS scenarios,
       count(DISTINCT scenario_id) FILTER (WHERE scenario_id IN (SELECT id FROM store_scenarios)) AS known,
       count(*) AS readings
FROM store_readings
GROUP BY component, zone, parameter
"""

HOURLY_GAPS_SQL = """
SELECT scenario_id, component, zone, parameter,
       min(date_trunc('hour', time)) AS first_hour, max(date_trunc('hour', time)) AS last_hour,
       count(DISTINCT date_trunc('hour', time)) AS present,
       date_diff('hour', min(date_trunc('hour', time)), max(date_trunc('hour', time))) + 1 AS expected,
       date_diff('hour', min(date_trunc('hour', time)), max(date_trunc('hour', time))) + 1
           - count(DISTINCT date_trunc('hour', time)) AS missing,
       count(*) FILTER (WHERE time <> date_trunc('hour', time)) AS off_grid
FROM store_readings
GROUP BY scenario_id, component, zone, parameter
"""

INDICATOR_UNIT_CONFLICTS_SQL = """
SELECT indicator, list_sort(list(DISTINCT unit)) AS units, count(*) AS rows,
       count(DISTINCT scenario_id) AS scenarios
FROM store_indicators WHERE unit IS NOT NULL
GROUP BY indicator
HAVING count(DISTINCT unit) >= 2
"""

STORE_DUPLICATE_READINGS_SQL = """
SELECT scenario_id, time, component, zone, parameter, count(*) AS copies,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS values
FROM store_readings
GROUP BY scenario_id, time, component, zone, parameter
HAVING count(*) >= 2
"""

STORED_SCENARIO_PROFILE_SQL = """
SELECT s.id, s.duration, s.scenario,
       coalesce(r.readings, 0) AS readings, coalesce(i.indicators, 0) AS indicators,
       coalesce(r.series, 0) AS series, r.first_time, r.last_time, coalesce(r.null_values, 0) AS null_values
FROM store_scenarios s
LEFT JOIN (
    SELECT scenario_id, count(*) AS readings,
           count(DISTINCT (component, zone, parameter)) FILTER (
               WHERE component IS NOT NULL AND zone IS NOT NULL AND parameter IS NOT NULL) AS series,
           min(time) AS first_time, max(time) AS last_time,
           count(*) FILTER (WHERE value IS NULL) AS null_values
    FROM store_readings GROUP BY scenario_id
) r ON r.scenario_id = s.id
LEFT JOIN (SELECT scenario_id, count(*) AS indicators FROM store_indicators GROUP BY scenario_id) i
    ON i.scenario_id = s.id
"""

LOADED_SCENARIOS_SQL = """
WITH r AS (SELECT scenario_id, count(*) AS readings FROM store_readings GROUP BY scenario_id),
     i AS (SELECT scenario_id, count(*) AS indicators FROM store_indicators GROUP BY scenario_id),
     ids AS (SELECT scenario_id FROM r UNION SELECT scenario_id FROM i)
SELECT ids.scenario_id, s.duration, s.scenario,
       coalesce(r.readings, 0) AS readings, coalesce(i.indicators, 0) AS indicators
FROM ids
LEFT JOIN r USING (scenario_id)
LEFT JOIN i USING (scenario_id)
LEFT JOIN store_scenarios s ON s.id = ids.scenario_id
"""

FACTS_WITH_SCENARIO_SQL = """
SELECT r.id, s.duration, s.scenario, r.time, r.component, r.zone, r.parameter, r.value
FROM store_readings r JOIN store_scenarios s ON s.id = r.scenario_id
"""

CAPACITY_FACTOR_SQL = """
SELECT scenario_id, component, zone, count(*) AS readings, avg(value) AS mean_value, max(value) AS max_value,
       CASE WHEN max(value) > 0 THEN avg(value) / max(value) END AS factor
FROM store_readings WHERE parameter = 'Power' AND value IS NOT NULL
GROUP BY scenario_id, component, zone
"""

ZONE_ENERGY_BALANCE_SQL = """
SELECT scenario_id, zone, time, count(value) AS readings,
       coalesce(sum(value) FILTER (WHERE value > 0), 0.0) AS supply,
       coalesce(-sum(value) FILTER (WHERE value < 0), 0.0) AS demand,
       coalesce(sum(value), 0.0) AS net
FROM store_readings WHERE parameter = 'Power'
GROUP BY scenario_id, zone, time
"""

# Reports with a plain SQL statement, by the name of the ready-made job.
REPORT_SQL = {
    "scenario_series_stats": SCENARIO_SERIES_STATS_SQL,
    "daily_means": DAILY_MEANS_SQL,
    "scenario_vs_baseline": SCENARIO_VS_BASELINE_SQL,
    "indicator_comparison": INDICATOR_COMPARISON_SQL,
    "peak_readings_top3": PEAK_READINGS_TOP3_SQL,
    "zone_hourly_power": ZONE_HOURLY_POWER_SQL,
    "component_on_share": COMPONENT_ON_SHARE_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "hourly_gaps": HOURLY_GAPS_SQL,
    "indicator_unit_conflicts": INDICATOR_UNIT_CONFLICTS_SQL,
    "store_duplicate_readings": STORE_DUPLICATE_READINGS_SQL,
    "stored_scenario_profile": STORED_SCENARIO_PROFILE_SQL,
    "loaded_scenarios": LOADED_SCENARIOS_SQL,
    "facts_with_scenario": FACTS_WITH_SCENARIO_SQL,
    "capacity_factor": CAPACITY_FACTOR_SQL,
    "zone_energy_balance": ZONE_ENERGY_BALANCE_SQL,
}
