"""The result store: a scenario dimension, two fact tables and a load log as Parquet files, in versions.

Rows are written to a folder of their own first, where no reader sees them.  A small
list of the folders that hold the current rows of each table makes them
visible: :meth:`Store.commit` writes the next list under the next version number, in one step
for all tables.  A load that stops before leaves the store as it was; replacing or
deleting a scenario notes beside each folder that its rows there are gone and rewrites nothing; earlier
versions stay readable.  A load writes as many files as it has tasks, however many scenarios it holds.  One load at a time may commit.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCENARIO_SCHEMA = "id int, duration string, scenario string"
READING_SCHEMA = (
    "id bigint, time timestamp_ntz, component string, zone string, parameter string, value double, scenario_id int"
)
INDICATOR_SCHEMA = (
    "id bigint, component string, zone string, indicator string, value double, unit string, alias string, "
    "scenario_id int"
)
RUN_SCHEMA = (
    "id bigint, run_id bigint, file_id bigint, kind string, scenario_id int, action string, loaded_at timestamp_ntz"
)
SCHEMAS = {"scenario": SCENARIO_SCHEMA, "readings": READING_SCHEMA, "indicators": INDICATOR_SCHEMA, "runs": RUN_SCHEMA}
FACT_TABLES = ("readings", "indicators")
COMPRESSION = "zstd"  # row ids and times follow patterns that faster codecs leave in the files


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of a store table, in its order."""
    spark = df.sparkSession
    target = spark.createDataFrame([], SCHEMAS[table]).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


class ConflictError(RuntimeError):
    """Raised when another load has committed since this store was opened."""


@dataclass(frozen=True)
class Staged:
    """Rows that are written but not part of any version yet: their folder, and for facts the scenarios found in it."""

    table: str
    folder: str
    found: tuple[int | None, ...] = ()

    @property
    def scenario_ids(self) -> list[int]:
        return [i for i in self.found if i is not None]

    def entry(self) -> dict:
        return {"folder": self.folder, "scenarios": list(self.found), "gone": []}


def _listed(entry: dict | str) -> dict:
    """An entry of a version's list; older lists name one folder per scenario."""
    if isinstance(entry, dict):
        return entry
    value = entry.rsplit("scenario_id=", 1)[-1]
    return {"folder": entry, "scenarios": [int(value) if value.lstrip("-").isdigit() else None], "gone": []}


def _without(entry: dict, ids: set[int]) -> dict:
    gone = [i for i in entry["scenarios"] if i in ids]
    return entry if not gone else entry | {"scenarios": [i for i in entry["scenarios"] if i not in ids], "gone": sorted(entry["gone"] + gone)}


class Store:
    """The tables under one root, as the newest version (or the given one) has them."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.version = max(self.versions(), default=0) if version is None else version
        self.folders = {table: [] for table in SCHEMAS}
        if self.version:
            listed = json.loads(spark.read.text(self._list_path(self.version), wholetext=True).first()[0])
            self.folders |= {table: [_listed(entry) for entry in entries] for table, entries in listed.items()}

    # ------------------------------------------------------------------ versions
    def _list_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}.json"

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def versions(self) -> list[int]:
        return [int(name[:8]) for name in self._names(f"{self.root}/versions") if name.endswith(".json")]

    def at(self, version: int) -> "Store":
        """The store as an earlier version had it."""
        return Store(self.spark, self.root, version)

    def commit(self, *added: Staged, drop: dict[str, list[int]] | None = None, rewritten: tuple[str, ...] = ()) -> int:
        """Make staged rows visible in one step, in place of the rows of the scenarios that ``drop`` names per table.

        Tables in ``rewritten`` lose all their former rows.  Returns the new version's number.
        """
        gone = {table: set(ids) for table, ids in (drop or {}).items()}
        folders = {table: [] if table in rewritten else [_without(entry, gone.get(table, set())) for entry in old]
                   for table, old in self.folders.items()}
        folders = {table: [e for e in entries if e["scenarios"] or not e["gone"]] for table, entries in folders.items()}
        for staged in added:
            folders[staged.table] = folders[staged.table] + [staged.entry()]
        version = self.version + 1
        draft, final = self._path(f"{self.root}/versions/_{uuid.uuid4().hex}"), self._path(self._list_path(version))
        stream = self._fs.create(draft)
        stream.write(json.dumps(folders).encode())
        stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise ConflictError(f"version {version} of {self.root} was committed by another load")
        self.version, self.folders = version, folders
        return version

    # ------------------------------------------------------------------ tables
    def stage(self, table: str, rows: DataFrame) -> Staged:
        """Write rows to a new folder without making them visible."""
        batch = f"{table}/batch={uuid.uuid4().hex[:12]}"
        conform(rows, table).write.option("compression", COMPRESSION).parquet(f"{self.root}/{batch}")
        staged = Staged(table, batch)
        if table not in FACT_TABLES:
            return staged
        found = self.staged_rows(staged).select("scenario_id").distinct().collect()  # one row per scenario
        return Staged(table, batch, tuple(row[0] for row in found))

    def _rows(self, table: str, entries: list[dict]) -> DataFrame:
        """The rows of some folders without those of scenarios that are gone; folders that lost the same ones are read together."""
        alike = {}
        for entry in entries:
            alike.setdefault((*entry["gone"], "scenario_id=" in entry["folder"]), []).append(entry)
        parts = []
        for same in alike.values():
            paths = [f"{self.root}/{entry['folder']}" for entry in same]
            rows = conform(self.spark.read.schema(SCHEMAS[table]).option("basePath", f"{self.root}/{table}").parquet(*paths), table)
            if gone := same[0]["gone"]:
                rows = rows.where(f"scenario_id is null or scenario_id not in ({', '.join(map(str, gone))})")
            parts.append(rows)
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], SCHEMAS[table])

    def staged_rows(self, staged: Staged) -> DataFrame:
        return self._rows(staged.table, [staged.entry()])

    def read(self, table: str) -> DataFrame:
        return self._rows(table, self.folders[table])

    def bytes(self, table: str) -> int:
        """Size of the files that hold a table's current rows."""
        return sum(self._fs.getContentSummary(self._path(f"{self.root}/{entry['folder']}")).getLength() for entry in self.folders[table])

    @property
    def scenarios(self) -> DataFrame:
        return self.read("scenario")

    @property
    def readings(self) -> DataFrame:
        return self.read("readings")

    @property
    def indicators(self) -> DataFrame:
        return self.read("indicators")

    @property
    def runs(self) -> DataFrame:
        return self.read("runs")

    def create(self, **tables: DataFrame) -> "Store":
        """Write the given tables (``scenario``, ``readings``, ``indicators``, ``runs``) in place of what they held, as one version."""
        self.commit(*[self.stage(table, rows) for table, rows in tables.items()], rewritten=tuple(tables))
        return self

    def delete_scenarios(self, table: str, scenario_ids: DataFrame) -> DataFrame:
        """Remove the rows of the given scenario ids (column ``scenario_id``) from one fact table and return the rest.

        No row is rewritten.  An empty frame removes nothing; rows of the scenario dimension stay.
        """
        ids = [row[0] for row in scenario_ids.select("scenario_id").distinct().collect()]  # one per scenario
        self.commit(drop={table: ids})
        return self.read(table)

    def max_id(self, table: str) -> int:
        top = self.read(table).agg(F.max("id")).first()[0]
        return int(top) if top is not None else 0
