"""Rewriting the small files that many loads leave into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from resultflow.sinks.store import FACT_TABLES, Store

FILE_BYTES = 256 * 1024 * 1024
# Rows that are looked up together lie together, so a filter on one series reads few row groups.
LAYOUT = {"readings": ["component", "zone", "parameter", "time", "id"],
          "indicators": ["component", "zone", "indicator", "id"]}


def compact_store(store: Store, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite both fact tables into files of about ``file_bytes``, each sorted by series and time.

    Readers keep the old files until the new ones are complete and take their place in one commit.
    A series is cut only where a file is full.  Returns ``tbl, files_before, files_after``.
    """
    staged, before = [], {}
    for table in FACT_TABLES:
        rows = store.read(table)
        before[table] = len(rows.inputFiles())
        count = max(1, round(store.bytes(table) / file_bytes))
        staged.append(store.stage(table, rows.repartitionByRange(count, *LAYOUT[table]).sortWithinPartitions(*LAYOUT[table])))
    store.commit(*staged, rewritten=FACT_TABLES)
    return store.spark.createDataFrame([(table, before[table], len(store.read(table).inputFiles())) for table in FACT_TABLES],
                                       "tbl string, files_before long, files_after long")
