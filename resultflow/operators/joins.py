"""Joins of row-level data with small per-file or per-key frames.

A frame with one row per file grows with the number of files, so it is
broadcast only after its size has been measured.  Beyond the limit the join is
a shuffle join, whose oversized partitions adaptive execution splits.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_limit(spark) -> int:
    """Largest size in bytes that may be broadcast; -1 where the session has switched broadcasts off."""
    configured = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)i?b?", configured).groups()
    value = int(number) * 1024 ** " kmgtp".index(unit or " ")
    return -1 if value < 0 else max(value, DEFAULT_BROADCAST_BYTES)


def estimated_bytes(small: DataFrame) -> int:
    """Rough serialized size of a frame: the sum of its string and array lengths plus a fixed row cost."""
    sizes = []
    for field in small.schema.fields:
        name = field.name
        type_name = field.dataType.typeName()
        if type_name == "string":
            sizes.append(F.coalesce(F.length(F.col(name)), F.lit(0)))
        elif type_name == "array":
            sizes.append(F.coalesce(F.length(F.to_json(F.col(name))), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    row = sizes[0] if sizes else F.lit(0)
    for s in sizes[1:]:
        row = row + s
    total = small.agg(F.sum(row + F.lit(16)).alias("b")).first()["b"]
    return int(total or 0)


def join_file_frame(big: DataFrame, small: DataFrame, key: str = "file_id", how: str = "inner") -> DataFrame:
    """Join row-level ``big`` with ``small``, which holds one row per ``key``.

    ``small`` should be materialised (checkpointed) already, because its size is
    measured here.
    """
    if estimated_bytes(small) <= broadcast_limit(big.sparkSession):
        small = F.broadcast(small)
    return big.join(small, key, how)
