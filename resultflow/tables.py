"""Loading the input tables of a run from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = [
    "result_files", "result_lines", "store_scenarios", "store_readings", "store_indicators", "load_answers",
    "store_profiles", "store_runs",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).result_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
