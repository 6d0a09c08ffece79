"""One reading per scenario, time and series, and the reports that need it: ramps, differences, running periods.

Merged readings hold each time step of a series once, so a series is as long
as the run's time grid, however often it was uploaded.  The windows below run
over single series and are bounded by that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resultflow.functions.values import hours_between, whole_hour
from resultflow.operators.store_reports import SCENARIO_SERIES, SERIES

READING = ["scenario_id", "time", *SERIES]


def merge_readings(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per scenario, time and series with the value that counts and the number of ``copies``.

    A reading from ``profiles`` counts before one from ``readings``; within a
    table the one with the highest id does, even if its value is null.
    """
    both = readings.select("id", *READING, "value", F.lit(False).alias("_profile")).unionByName(
        profiles.select("id", *READING, "value", F.lit(True).alias("_profile")))
    from_profile = F.max_by(F.when(F.col("_profile"), F.col("value")), F.when(F.col("_profile"), F.col("id")))
    return both.groupBy(*READING).agg(
        F.when(F.max("_profile"), from_profile).otherwise(F.max_by("value", "id")).alias("value"),
        F.count(F.lit(1)).alias("copies"),
    )


def series_ramp_rates(merged: DataFrame) -> DataFrame:
    """Largest rise and fall between consecutive finite readings of every series, and when they end."""
    value = F.col("value")
    finite = merged.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    in_time = Window.partitionBy(*SCENARIO_SERIES).orderBy("time")
    steps = finite.withColumn("step", value - F.lag("value").over(in_time))

    def largest(change):
        """Size and time of the largest positive ``change``, the earliest of equal ones."""
        up = change > 0
        size = F.when(F.count("step") > 0, F.coalesce(F.max(F.when(up, change)), F.lit(0.0)))
        return size, F.min_by("time", F.when(up, F.struct(-change, F.col("time"))))

    (rise, rise_at), (fall, fall_at) = largest(F.col("step")), largest(-F.col("step"))
    return steps.groupBy(*SCENARIO_SERIES).agg(
        F.count("step").alias("steps"), rise.alias("max_rise"), rise_at.alias("rise_at"),
        fall.alias("max_fall"), fall_at.alias("fall_at"),
    )


def scenario_diff_readings(merged: DataFrame, scenarios: DataFrame, first: tuple[str, str] = ("1y", "base"),
                           second: tuple[str, str] = ("1y", "low")) -> DataFrame:
    """Readings that two scenario keys both have, side by side, with second minus first.

    Of several ids of one key the highest counts.  Both sides come out of one
    aggregation, so the readings are not joined with themselves.
    """
    def has(key: tuple[str, str]):
        return (F.col("duration") == key[0]) & (F.col("scenario") == key[1])

    ids = scenarios.where(has(first) | has(second)).select(
        F.col("id").alias("scenario_id"), has(first).alias("_first"), has(second).alias("_second"))

    def side(name: str):
        return F.max_by(F.when(F.col(name), F.col("value")), F.when(F.col(name), F.col("scenario_id")))

    return merged.join(ids, "scenario_id").groupBy("time", *SERIES).agg(
        side("_first").alias("first_value"), side("_second").alias("second_value"),
        (F.max("_first") & F.max("_second")).alias("_both"),
    ).where("_both").select(
        "time", *SERIES, "first_value", "second_value", (F.col("second_value") - F.col("first_value")).alias("diff"))


def operating_periods(merged: DataFrame, parameter: str = "On") -> DataFrame:
    """Unbroken runs of readings with value 1 per scenario and plant; ``started`` if the plant was off before.

    A missing hour does not end a period.  The readings of one period share the
    number of readings before them that were not on.
    """
    plant = ["scenario_id", "component", "zone"]
    states = merged.where((F.col("parameter") == parameter) & F.col("value").isNotNull())
    off_before = F.count_if(F.col("value") != 1).over(Window.partitionBy(*plant).orderBy("time"))
    return states.withColumn("_off", off_before).where(F.col("value") == 1).groupBy(*plant, "_off").agg(
        F.min("time").alias("first_on"), F.max("time").alias("last_on"), F.count(F.lit(1)).alias("readings"),
    ).select(*plant, "first_on", "last_on", "readings", (F.col("_off") > 0).alias("started"))


def fill_hourly_gaps(profiles: DataFrame) -> DataFrame:
    """One value per whole hour of every series, from its first to its last reading.

    Of readings with the same time the one with the highest id counts; null
    values are left out.  Each remaining reading stands for the whole hours up
    to the next one.
    """
    latest = profiles.groupBy(*READING).agg(F.max_by("value", "id").alias("value")).where(F.col("value").isNotNull())
    following = F.lead("time").over(Window.partitionBy(*SCENARIO_SERIES).orderBy("time"))
    hour, one_hour, instant = whole_hour(F.col("time")), F.expr("interval 1 hour"), F.expr("interval 1 microsecond")
    spans = latest.withColumn("_next", following).withColumn(
        "_from", F.when(hour == F.col("time"), hour).otherwise(hour + one_hour)
    ).withColumn("_to", F.coalesce(whole_hour(F.col("_next") - instant), hour))
    hours = F.when(F.col("_to") >= F.col("_from"),
                   F.sequence(F.lit(0).cast("bigint"), hours_between(F.col("_from"), F.col("_to"))))
    each = spans.select(*SCENARIO_SERIES, F.col("time").alias("_read"), "value", "_from", F.explode(hours).alias("_n"))
    return each.withColumn("time", F.timestamp_add("HOUR", F.col("_n"), F.col("_from"))).select(
        *SCENARIO_SERIES, "time", "value", (F.col("time") != F.col("_read")).alias("filled"))


# The same results stated as plain SQL over the stored tables, in DuckDB's
# dialect; the expected side of the tests.
MERGE_READINGS_SQL = """
SELECT scenario_id, time, component, zone, parameter,
       first(value ORDER BY source DESC, id DESC) AS value, count(*) AS copies
FROM (SELECT *, 0 AS source FROM store_readings UNION ALL BY NAME SELECT *, 1 AS source FROM store_profiles)
GROUP BY scenario_id, time, component, zone, parameter
"""

SERIES_RAMP_RATES_SQL = f"""
WITH merged AS ({MERGE_READINGS_SQL}), steps AS (
    SELECT *, value - lag(value) OVER (PARTITION BY scenario_id, component, zone, parameter ORDER BY time) AS step
    FROM merged WHERE isfinite(value)
)
SELECT scenario_id, component, zone, parameter, count(step) AS steps,
       CASE WHEN count(step) > 0 THEN greatest(max(step), 0) END AS max_rise,
       first(time ORDER BY step DESC, time) FILTER (WHERE step > 0) AS rise_at,
       CASE WHEN count(step) > 0 THEN greatest(-min(step), 0) END AS max_fall,
       first(time ORDER BY step, time) FILTER (WHERE step < 0) AS fall_at
FROM steps GROUP BY scenario_id, component, zone, parameter
"""

SCENARIO_DIFF_READINGS_SQL = f"""
WITH merged AS ({MERGE_READINGS_SQL}), keyed AS (
    SELECT s.scenario, m.* FROM merged m JOIN store_scenarios s ON s.id = m.scenario_id
    WHERE s.duration = '1y' AND s.scenario IN ('base', 'low')
    QUALIFY row_number() OVER (PARTITION BY s.scenario, time, component, zone, parameter ORDER BY scenario_id DESC) = 1
)
SELECT a.time, a.component, a.zone, a.parameter, a.value AS first_value, b.value AS second_value, b.value - a.value AS diff
FROM keyed a JOIN keyed b USING (time, component, zone, parameter)
WHERE a.scenario = 'base' AND b.scenario = 'low'
"""

OPERATING_PERIODS_SQL = f"""
WITH merged AS ({MERGE_READINGS_SQL}), states AS (
    SELECT *, row_number() OVER (PARTITION BY scenario_id, component, zone ORDER BY time)
              - row_number() OVER (PARTITION BY scenario_id, component, zone, value = 1 ORDER BY time) AS off_before
    FROM merged WHERE parameter = 'On' AND value IS NOT NULL
)
SELECT scenario_id, component, zone, min(time) AS first_on, max(time) AS last_on, count(*) AS readings,
       off_before > 0 AS started
FROM states WHERE value = 1 GROUP BY scenario_id, component, zone, off_before
"""

FILL_HOURLY_GAPS_SQL = """
WITH latest AS (
    SELECT scenario_id, component, zone, parameter, time, first(value ORDER BY id DESC) AS value
    FROM store_profiles GROUP BY ALL
), kept AS (SELECT * FROM latest WHERE value IS NOT NULL), hours AS (
    SELECT scenario_id, component, zone, parameter,
           unnest(generate_series(date_trunc('hour', min(time)), max(time), INTERVAL 1 HOUR)) AS time
    FROM kept GROUP BY scenario_id, component, zone, parameter
)
SELECT h.scenario_id, h.component, h.zone, h.parameter, h.time, k.value, k.time <> h.time AS filled
FROM hours h ASOF JOIN kept k
  ON h.scenario_id = k.scenario_id AND h.component = k.component AND h.zone = k.zone AND h.parameter = k.parameter
 AND h.time >= k.time
"""

MERGED_SQL = {
    "merge_readings": MERGE_READINGS_SQL,
    "series_ramp_rates": SERIES_RAMP_RATES_SQL,
    "scenario_diff_readings": SCENARIO_DIFF_READINGS_SQL,
    "operating_periods": OPERATING_PERIODS_SQL,
    "fill_hourly_gaps": FILL_HOURLY_GAPS_SQL,
}
