"""Read the CSV files of a folder as a listing and numbered text lines, the input of the loading jobs.

Spark's own text reader numbers no lines and hides files whose names begin with '_' or '.'.
Here each task reads a range of bytes of one file.  Large files have several ranges;
their line ends are counted first, so that every range knows the number of its first line.
"""

from __future__ import annotations

import datetime as dt
import posixpath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resultflow.sources.listing import DEFAULT_FOLDER

RANGE_BYTES = 64 * 1024 * 1024
CHUNK_BYTES = 4 * 1024 * 1024    # what a task holds at once, besides a line that is longer
RANGES = "file_id long, name string, start long, end long, size long"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as URI or local path, and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def _count_line_ends(folder: str):
    def run(batches):
        store, root = open_store(folder)
        for batch in batches:
            counts = []
            for row in batch.to_pylist():
                with store.open_input_file(posixpath.join(root, row["name"])) as file:
                    found, at = 0, row["start"]
                    while at < row["end"]:
                        chunk = file.read_at(min(CHUNK_BYTES, row["end"] - at), at)
                        found, at = found + chunk.count(b"\n"), at + len(chunk)
                counts.append(found)
            yield batch.append_column("line_ends", pa.array(counts, pa.int64()))
    return run


def _lines_of_range(file, start: int, end: int, size: int):
    """Lists of the lines that begin in a range; the last one may end after it."""
    at, rest = start, b""
    while at < end:
        chunk = file.read_at(min(CHUNK_BYTES, end - at), at)
        at += len(chunk)
        *lines, rest = (rest + chunk).split(b"\n")
        yield lines
    if rest:
        tail = [rest]
        while at < size:
            chunk = file.read_at(min(CHUNK_BYTES, size - at), at)
            head, found, _ = chunk.partition(b"\n")
            tail.append(head)
            at = size if found else at + len(chunk)
        yield [b"".join(tail)]


def _texts(lines: list[bytes]) -> pa.Array:
    try:
        return pa.array(lines, pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())


def _read_ranges(folder: str):
    def run(batches):
        store, root = open_store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                number, skip = row["first_line"], False
                with store.open_input_file(posixpath.join(root, row["name"])) as file:
                    if row["start"] > 0:  # a line that goes on from the range before belongs there
                        skip = file.read_at(1, row["start"] - 1) != b"\n"
                    for lines in _lines_of_range(file, row["start"], row["end"], row["size"]):
                        if skip and lines:
                            lines, skip, number = lines[1:], False, number + 1
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row["file_id"]] * len(lines), pa.int64()), pa.array(range(number, number + len(lines)), pa.int32()),
                             _texts(lines)], names=["file_id", "line_no", "line"])
                        number += len(lines)
    return run


class CsvFiles:
    """The files of one folder, not of its subfolders, whose names end in '.csv'.

    ``listing`` has one row per file, empty ones included: ``file_id`` (from the name, so it is the same in
    every run), ``path``, ``size_bytes`` and ``modified_at``.  ``lines`` has one row per line: ``file_id``,
    ``line_no`` (from 1) and ``line``.  Only a newline ends a line; blank lines and spaces
    stay, and bytes that are no UTF-8 become U+FFFD.  Both fit
    :class:`resultflow.sources.folder.ResultFolder` and :class:`resultflow.plans.ingest.IngestPlan`.
    Every executor must reach the folder, be it a shared mount or a store that pyarrow knows.
    """

    def __init__(self, spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES):
        self.spark, self.folder, self.range_bytes = spark, folder.rstrip("/"), range_bytes
        store, root = open_store(self.folder)
        files = [(f.base_name, f.size, dt.datetime.fromtimestamp(f.mtime_ns / 1e9, dt.timezone.utc).replace(tzinfo=None))
                 for f in store.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.File and f.base_name.endswith(".csv")]
        listed = spark.createDataFrame(sorted(files), "name string, size_bytes long, modified_at timestamp_ntz")
        path = F.concat(F.lit(DEFAULT_FOLDER + "/"), F.col("name"))
        self.total = sum(size for _, size, _ in files)
        self._files = listed.select(F.xxhash64(path).alias("file_id"), path.alias("path"), "size_bytes", "modified_at", "name")

    @property
    def listing(self) -> DataFrame:
        return self._files.drop("name")

    @property
    def lines(self) -> DataFrame:
        size, step = F.col("size_bytes"), self.range_bytes
        ranges = self._files.where(size > 0).select(
            "file_id", "name", F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(step).cast("long"))).alias("start"), size.alias("size"))
        ranges = ranges.select("file_id", "name", "start", F.least(F.col("start") + step, "size").alias("end"), "size")
        single = ranges.where(F.col("size") <= step).withColumn("first_line", F.lit(1).cast("long"))
        counted = self._dealt(ranges.where(F.col("size") > step)).mapInArrow(_count_line_ends(self.folder), RANGES + ", line_ends long")
        before = Window.partitionBy("file_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        placed = counted.withColumn("first_line", F.coalesce(F.sum("line_ends").over(before), F.lit(0)) + 1).drop("line_ends")
        return self._dealt(single.unionByName(placed)).mapInArrow(_read_ranges(self.folder), "file_id long, line_no int, line string")

    def _dealt(self, ranges: DataFrame) -> DataFrame:
        """Spread over as many tasks as the bytes to read are worth."""
        cores = self.spark.sparkContext.defaultParallelism
        return ranges.repartition(max(cores, self.total // self.range_bytes + 1), "file_id", "start")
