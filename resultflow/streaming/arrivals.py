"""Streams over the result-folder listing and the store.

A listing table (or folder of listing files) is read as a stream: each new
listing row is a file that arrived.  Aggregates run as stateful streaming
aggregations in complete mode and are written to a Parquet folder after every
micro-batch; per-file jobs run in ``foreachBatch`` on the files of the batch,
which is correct because every result file is processed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resultflow import DEFAULT_START
from resultflow.functions.names import file_kind
from resultflow.functions.values import whole_hour
from resultflow.operators import reshape
from resultflow.operators.scenarios import KEY
from resultflow.plans.ingest import IngestPlan, ingest_directory
from resultflow.session import is_file
from resultflow.sinks.store import Store
from resultflow.sources.folder import ResultFolder
from resultflow.sources.listing import DEFAULT_FOLDER

LISTING_SCHEMA = "file_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz"
READING_STREAM_SCHEMA = (
    "id bigint, time timestamp_ntz, component string, zone string, parameter string, value double, scenario_id int"
)


def _source(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a table, be it a folder or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_listing_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return _source(spark, path, LISTING_SCHEMA, files_per_trigger)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_each_batch(out: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    return write


def arrivals_hourly(spark: SparkSession, listing_path: str, out: str, checkpoint: str,
                    folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Files and bytes per kind and hour of modification, kept up to date as files arrive.

    Kinds are those of the manifest, with 'other' for rows that are not CSV
    files directly in the folder.  No row is dropped as late.
    """
    stream = read_listing_stream(spark, listing_path)
    prefix = folder.rstrip("/") + "/"
    name = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    listed = F.col("path").startswith(prefix) & name.rlike(r"^[^/]*\.csv$")
    kind = F.when(listed, file_kind(name)).otherwise(F.lit("other"))
    hour = whole_hour(F.col("modified_at"))
    agg = stream.groupBy(kind.alias("kind"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )
    q = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_overwrite_each_batch(out)).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(out)


def ingest_files_stream(spark: SparkSession, listing_path: str, lines: DataFrame, out: str, checkpoint: str,
                        kind: str = "timeseries", start: str = DEFAULT_START,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Turn each arriving time-series (or plan) file into pruned long rows (or indicator rows).

    ``lines`` is the text-line table the listing refers to.  Each micro-batch
    writes its own folder ``batch_id=<n>`` of ``out``, so a batch that is repeated
    after a stop takes the place of its first attempt.
    """
    stream = read_listing_stream(spark, listing_path, files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = ResultFolder(batch, lines, start, kind=kind)
        rows = reshape.timeseries_to_long(folder) if kind == "timeseries" else reshape.plans_to_rows(
            folder, with_source=True).drop("extra_cells")
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(out).drop("batch_id")


def store_series_stats_stream(spark: SparkSession, readings_path: str, out: str, checkpoint: str) -> DataFrame:
    """Running per-series statistics of stored readings as new readings are appended."""
    stream = _source(spark, readings_path, READING_STREAM_SCHEMA)
    agg = stream.groupBy("scenario_id", "component", "zone", "parameter").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.avg("value").alias("mean_value"),
    )
    q = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_overwrite_each_batch(out)).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(out)


def incremental_load_stream(spark: SparkSession, listing_path: str, lines: DataFrame, answers: DataFrame,
                            store: Store, checkpoint: str, files_per_trigger: int | None = None,
                            on_violation: str = "raise") -> DataFrame:
    """Load arriving files into the store continuously, deciding skip, replace or upload per batch.

    Each micro-batch is one incremental run over the files that arrived in
    it, against the store as earlier batches left it.
    """
    stream = read_listing_stream(spark, listing_path, files_per_trigger)

    def process(batch: DataFrame, _batch_id: int) -> None:
        listing = batch.checkpoint(eager=True)
        plan = IngestPlan(listing, lines, answers, store.scenarios, store.readings, store.indicators)
        ingest_directory(plan, store, on_violation=on_violation)

    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
         .trigger(availableNow=True).start())
    _run(q)
    s = store.scenarios.select(F.col("id").alias("scenario_id"), *KEY)
    return store.readings.join(s, "scenario_id", "left").select(
        *KEY, "time", "component", "zone", "parameter", "value"
    )
