"""Helpers shared by the corpus jobs: stored intermediate tables and running totals over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resultflow.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to a fresh folder of the shared work space and read it back.

    The table replaces the lineage: later steps read it instead of computing it
    again, also after an executor is lost, and row ids given before stay as they are.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, names: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns that are called like one of ``names``; the second result gives ``withColumnsRenamed`` the way back."""
    taken = {c.lower() for c in df.columns} | set(names)
    back = {}
    for column in df.columns:
        if column.lower() in names:
            other = column
            while other.lower() in taken:
                other += "_"
            taken.add(other.lower())
            back[other] = column
    return df.withColumnsRenamed({column: other for other, column in back.items()}), back


def with_running_totals(df: DataFrame, order: list, totals: dict[str, str]) -> DataFrame:
    """Add, for each entry ``name: size``, the sum of ``size`` over all rows before this one.

    The rows are dealt out by range, so that no key, however frequent, has to
    fit one task; only one row per partition is summed in a single place.
    ``order`` should tell all rows apart that differ.  Pass a stored frame of
    small rows: finding the range bounds reads it once more.
    """
    placed = stored(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered")
    parts = placed.groupBy("_part").agg(*[F.sum(size).alias(f"_before_{name}") for name, size in totals.items()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", *[F.coalesce(F.sum(f"_before_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}")
                                    for name in totals])
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.select("*", *[F.coalesce(F.sum(size).over(within), F.lit(0)).alias(name)
                                  for name, size in totals.items()])
    return (summed.join(F.broadcast(parts), "_part")
            .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in totals})
            .drop("_part", *[f"_before_{name}" for name in totals]))
