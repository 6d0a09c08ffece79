"""Appending long rows to a relational table through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_BATCH_SIZE = 50_000
READING_COLUMNS = ["time", "component", "zone", "parameter", "value", "scenario_id"]


def write_jdbc(rows: DataFrame, url: str, table: str, batch_size: int = DEFAULT_BATCH_SIZE,
               properties: dict | None = None) -> bool:
    """Append conformed readings (time, component, zone, parameter, value, scenario_id) to ``table``.

    Each task inserts its rows in batches of ``batch_size`` statements.  Empty
    input writes nothing.  Returns whether anything was written.
    """
    if rows.isEmpty():
        return False
    opts = dict(properties or {})
    opts["batchsize"] = str(batch_size)
    rows.select(*READING_COLUMNS).write.mode("append").options(**opts).jdbc(url, table)
    return True
