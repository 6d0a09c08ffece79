"""What changes in a scenario's plan from one export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resultflow.operators import reshape
from resultflow.sources.folder import ResultFolder

INDICATOR = ["component", "zone", "indicator"]


def plan_changes(folder: ResultFolder) -> DataFrame:
    """Indicators that an export of a plan added, removed or changed against the export of the same key before it.

    Exports follow each other by modification time, then name.  Where a file repeats an indicator its last line
    counts; values and units that are both missing are equal.  The first export of a key gives no rows.

    Every indicator is sent to its own file and to the next one, where old and new meet in one
    aggregation, however many exports a key has.
    """
    chain = Window.partitionBy("duration", "scenario").orderBy("modified_at", "name", "file_id")
    files = folder.accepted("plan").select(
        "file_id", "duration", "scenario", F.lag("file_id").over(chain).alias("before"), F.lead("file_id").over(chain).alias("after"))
    rows = reshape.plans_to_rows(folder, with_source=True).groupBy("file_id", *INDICATOR).agg(
        F.max_by(F.struct("value", "unit"), "line_no").alias("fact"))
    sides = F.array(F.struct(F.col("file_id").alias("target"), F.col("fact").alias("new"), F.lit(None).cast("struct<value:double,unit:string>").alias("old")),
                    F.struct(F.col("after").alias("target"), F.lit(None).cast("struct<value:double,unit:string>").alias("new"), F.col("fact").alias("old")))
    met = (rows.join(files.select("file_id", "after"), "file_id").select(*INDICATOR, F.inline(sides)).where("target is not null")
           .groupBy(F.col("target").alias("file_id"), *INDICATOR).agg(F.max("new").alias("new"), F.max("old").alias("old")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return met.where(~F.col("new").eqNullSafe(F.col("old"))).join(files.where("before is not null"), "file_id").select(
        "file_id", "duration", "scenario", *INDICATOR, change.alias("change"), F.col("old.value").alias("old_value"),
        F.col("new.value").alias("new_value"), F.col("old.unit").alias("old_unit"), F.col("new.unit").alias("new_unit"))
