"""Reports for planners: what plants earn, how much storage a zone needs, totals to drill into, readings to doubt.

All but the revenue start from merged readings (one per scenario, time and
series), so a series is at most as long as the run's time grid.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resultflow.operators.merged_reports import MERGE_READINGS_SQL, READING
from resultflow.operators.store_reports import SCENARIO_SERIES

OUTLIER_SCORE = 3.5  # distance from the median, in standard deviations of normally spread values
DEVIATION = 0.6745   # median distance from the median of normally spread values, in standard deviations


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def plant_revenue(profiles: DataFrame, readings: DataFrame, power: str = "Power", price: str = "Price.EUR") -> DataFrame:
    """What each plant earns and pays per scenario, its hourly power valued at the price then in force in its zone.

    A price holds until the zone's next one.  ``hours`` counts all readings of a plant; those before the
    first price are ``unpriced_hours`` and enter no sum.  Prices are carried forward over the time grid of
    a zone, which doesn't grow with its plants, and then joined with the readings.
    """
    place = ["scenario_id", "zone", "time"]
    used = profiles.where(F.col("parameter") == power)
    prices = readings.where((F.col("parameter") == price) & _finite(F.col("value")))
    grid = prices.select(*place, "id", "value").unionByName(used.select(*place).distinct(), allowMissingColumns=True)
    so_far = Window.partitionBy("scenario_id", "zone").orderBy("time")
    in_force = grid.groupBy(*place).agg(F.max_by("value", "id").alias("price")).withColumn("price", F.last("price", ignorenulls=True).over(so_far))
    # Partitioned by place from the start, readings need no further shuffle for the newest of each hour or for the join.
    newest = used.repartition(*place).groupBy(*READING).agg(F.max_by("value", "id").alias("value")).where(_finite(F.col("value")))
    priced, value = F.col("price").isNotNull(), F.col("value")

    def total(amount: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(priced & when, amount)), F.lit(0.0))

    return newest.join(in_force, place, "left").groupBy("scenario_id", "component", "zone").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(~priced).alias("unpriced_hours"),
        total(value, value > 0).alias("sold"), total(-value, value < 0).alias("bought"),
        total(value * F.col("price"), value > 0).alias("income"), total(-value * F.col("price"), value < 0).alias("cost"))


def results_cube(merged: DataFrame) -> DataFrame:
    """Readings, total, lowest and highest value at every level from one plant's month to the whole scenario.

    Zone, component and month are null where they are left open.  Readings are summed once, to the finest
    level; only those sums are repeated for the other seven.
    """
    kept, open_ = ["scenario_id", "parameter"], ["zone", "component", "month"]
    finest = merged.where(_finite(F.col("value"))).groupBy(*kept, "zone", "component", F.trunc("time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value").alias("total"), F.min("value").alias("lowest"), F.max("value").alias("highest"))
    levels = [[F.col(c) for c in [*kept, *given]] for size in range(len(open_) + 1) for given in combinations(open_, size)]
    return finest.groupingSets(levels, *kept, *open_).agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))


def _worst_stretch(hours: Column) -> Column:
    """Join stretches of time, given in order, to one.

    Each knows its total shortage and the largest one of any part of it: at its
    ``head``, at its ``tail`` and anywhere (``worst``).
    """
    nothing = F.struct(*[F.lit(0.0).alias(name) for name in ("total", "head", "tail", "worst")])
    return F.aggregate(hours, nothing, lambda before, after: F.struct(
        (before["total"] + after["total"]).alias("total"),
        F.greatest(before["head"], before["total"] + after["head"]).alias("head"),
        F.greatest(after["tail"], before["tail"] + after["total"]).alias("tail"),
        F.greatest(before["worst"], after["worst"], before["tail"] + after["head"]).alias("worst")))


def storage_need(merged: DataFrame, parameter: str = "Power") -> DataFrame:
    """Size of the lossless storage, full at the start, that covers every shortage of a zone.

    ``power_need`` is the largest shortage of one hour, ``energy_need`` the largest total over any unbroken
    sequence of hours.  Each month is reduced to one row first, so long runs spread over many tasks.
    """
    balance = merged.where((F.col("parameter") == parameter) & _finite(F.col("value"))).groupBy("scenario_id", "zone", "time").agg(
        (-F.sum("value")).alias("short"))
    need = F.greatest("short", F.lit(0.0))
    hour = F.struct("time", F.col("short").alias("total"), need.alias("head"), need.alias("tail"), need.alias("worst"))
    months = balance.groupBy("scenario_id", "zone", F.trunc("time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.max(need).alias("power_need"), _worst_stretch(F.array_sort(F.collect_list(hour))).alias("stretch"))
    return months.groupBy("scenario_id", "zone").agg(
        F.sum("hours").alias("hours"), F.max("power_need").alias("power_need"),
        _worst_stretch(F.array_sort(F.collect_list(F.struct("month", "stretch.*"))))["worst"].alias("energy_need"))


def unusual_readings(merged: DataFrame, least_score: float = OUTLIER_SCORE) -> DataFrame:
    """Readings far outside the usual range of their series, judged by medians, which outliers don't move.

    ``usual`` is the median of a series and ``spread`` the median distance from it.  Series with spread 0 have no unusual readings.
    """
    series = Window.partitionBy(*SCENARIO_SERIES)
    distance = F.abs(F.col("value") - F.col("usual"))
    return (merged.where(_finite(F.col("value")))
            .withColumns({"usual": F.median("value").over(series), "readings": F.count(F.lit(1)).over(series)})
            .withColumn("spread", F.median(distance).over(series)).where("spread > 0")
            .withColumn("score", DEVIATION * distance / F.col("spread")).where(F.col("score") > least_score)
            .select("scenario_id", "time", "component", "zone", "parameter", "value", "usual", "spread", "readings", "score"))


# The same results stated as plain SQL over the stored tables, in DuckDB's
# dialect; the expected side of the tests.
PLANT_REVENUE_SQL = """
WITH newest AS (
    SELECT scenario_id, time, component, zone, first(value ORDER BY id DESC) AS value
    FROM store_profiles WHERE parameter = 'Power' GROUP BY ALL
), prices AS (
    SELECT scenario_id, zone, time, first(value ORDER BY id DESC) AS price
    FROM store_readings WHERE parameter = 'Price.EUR' AND isfinite(value) GROUP BY ALL
), valued AS (
    SELECT n.*, p.price FROM newest n ASOF LEFT JOIN prices p
      ON n.scenario_id = p.scenario_id AND n.zone = p.zone AND n.time >= p.time
    WHERE isfinite(n.value)
)
SELECT scenario_id, component, zone, count(*) AS hours, count(*) FILTER (WHERE price IS NULL) AS unpriced_hours,
       coalesce(sum(value) FILTER (WHERE value > 0 AND price IS NOT NULL), 0) AS sold,
       coalesce(sum(-value) FILTER (WHERE value < 0 AND price IS NOT NULL), 0) AS bought,
       coalesce(sum(value * price) FILTER (WHERE value > 0), 0) AS income,
       coalesce(sum(-value * price) FILTER (WHERE value < 0), 0) AS cost
FROM valued GROUP BY scenario_id, component, zone
"""

RESULTS_CUBE_SQL = f"""
SELECT scenario_id, parameter, zone, component, month, count(*) AS readings,
       sum(value) AS total, min(value) AS lowest, max(value) AS highest
FROM (SELECT *, CAST(date_trunc('month', time) AS DATE) AS month FROM ({MERGE_READINGS_SQL}) WHERE isfinite(value))
GROUP BY scenario_id, parameter, CUBE (zone, component, month)
"""

STORAGE_NEED_SQL = f"""
WITH balances AS (
    SELECT scenario_id, zone, time, CAST(sum(value) AS DECIMAL(38, 12)) AS balance
    FROM ({MERGE_READINGS_SQL}) WHERE parameter = 'Power' AND isfinite(value) GROUP BY ALL
), levels AS (
    SELECT *, sum(balance) OVER (PARTITION BY scenario_id, zone ORDER BY time) AS level FROM balances
), falls AS (
    SELECT *, greatest(0, max(level) OVER (PARTITION BY scenario_id, zone ORDER BY time)) - level AS fall FROM levels
)
SELECT scenario_id, zone, count(*) AS hours, CAST(greatest(0, -min(balance)) AS DOUBLE) AS power_need,
       CAST(max(fall) AS DOUBLE) AS energy_need
FROM falls GROUP BY scenario_id, zone
"""

UNUSUAL_READINGS_SQL = f"""
WITH merged AS (SELECT * FROM ({MERGE_READINGS_SQL}) WHERE isfinite(value)), middles AS (
    SELECT scenario_id, component, zone, parameter, median(value) AS usual, count(*) AS readings FROM merged GROUP BY ALL
), spreads AS (
    SELECT scenario_id, component, zone, parameter, median(abs(value - usual)) AS spread
    FROM merged JOIN middles USING (scenario_id, component, zone, parameter) GROUP BY ALL
)
SELECT scenario_id, time, component, zone, parameter, value, usual, spread, readings,
       0.6745 * abs(value - usual) / spread AS score
FROM merged JOIN middles USING (scenario_id, component, zone, parameter) JOIN spreads USING (scenario_id, component, zone, parameter)
WHERE spread > 0 AND 0.6745 * abs(value - usual) / spread > 3.5
"""

PLANNING_SQL = {
    "plant_revenue": PLANT_REVENUE_SQL,
    "results_cube": RESULTS_CUBE_SQL,
    "storage_need": STORAGE_NEED_SQL,
    "unusual_readings": UNUSUAL_READINGS_SQL,
}
