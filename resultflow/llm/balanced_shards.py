"""Deal groups of equal texts into shards of nearly equal bytes by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resultflow.llm.frames import stored, with_running_totals


def difference(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every part, given partial partitions as rows of part sizes.

    Again and again the two partitions with the largest spread between their
    largest and smallest shard are combined, the largest shard of one with the
    smallest of the other.  The parts of a shard hang together in a chain, so a
    combination costs the same however many parts the shards hold.
    """
    count, width = sizes.shape
    follower = np.full(count * width, -1, np.int64)
    heap = []
    for i in range(count):
        order = np.argsort(-sizes[i], kind="stable")
        sums = np.zeros(shards, np.int64)
        head = np.full(shards, -1, np.int64)
        sums[:width] = sizes[i][order]
        head[:width] = order + i * width
        heap.append((int(sums[-1] - sums[0]), i, sums, head, head.copy()))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, sums, head, tail = heapq.heappop(heap)
        _, _, other, other_head, other_tail = heapq.heappop(heap)
        other_head, other_tail = other_head[::-1], other_tail[::-1]
        linked = (tail >= 0) & (other_head >= 0)
        follower[tail[linked]] = other_head[linked]
        sums = sums + other[::-1]
        head = np.where(head >= 0, head, other_head)
        tail = np.where(other_tail >= 0, other_tail, tail)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), i, sums, head[order], tail[order]))
    shard = np.zeros(count * width, np.int32)
    for number, part in enumerate(heap[0][3]):
        while part >= 0:
            shard[part] = number
            part = follower[part]
    return shard.reshape(count, width)


def _shard_groups(shards: int):
    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["bytes", "text_key"], ascending=[False, True])
        return rows.assign(slot=difference(rows["bytes"].to_numpy(np.int64)[:, None], shards)[:, 0])
    return deal


def _combine(shards: int):
    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows.pivot(index="node", columns="slot", values="bytes").reindex(columns=range(shards)).fillna(0)
        dealt = difference(sizes.to_numpy(np.int64), shards)
        return pd.DataFrame({"node": np.repeat(sizes.index.to_numpy(), shards), "slot": np.tile(np.arange(shards), len(sizes)),
                             "parent": rows["parent"].iloc[0], "parent_slot": dealt.ravel()})
    return deal


def balanced_shards(docs: DataFrame, shards: int = 40, record_overhead: int = 16,
                    groups_per_task: int = 8192, partitions_per_task: int = 256) -> DataFrame:
    """Put every document into a shard so that the shards' bytes come out nearly equal.

    Documents with equal texts form a group that stays whole, so a group larger
    than a fair share makes its shard that much larger.  Groups are dealt by
    differencing within bounded random portions; the portions' partial
    partitions are then combined in the same way, level by level.

    Returns one row per input row: ``doc_id, size`` (UTF-8 bytes plus
    ``record_overhead``), ``text_crc32, law, shard, slot`` (place in the shard,
    from 0) and ``grown_shard`` (null: this law promises nothing for another
    number of shards).  A null text counts as empty; repeated rows are separate
    documents of one group; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + record_overhead).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.unhex(F.md5(text.cast("binary"))).alias("text_key")), "sizes")
    groups = stored(rows.groupBy("text_key").agg(F.sum("size").alias("bytes")), "groups")
    nodes = max(1, -(-groups.count() // groups_per_task))
    dealt = stored(groups.withColumn("node", F.pmod(F.xxhash64("text_key"), F.lit(nodes)))
                   .groupBy("node").applyInPandas(_shard_groups(shards), "text_key binary, bytes long, node long, slot int"),
                   "portions")
    partials = stored(dealt.groupBy("node", "slot").agg(F.sum("bytes").alias("bytes")), "partials")
    places = dealt.select("text_key", "node", "slot")
    while nodes > 1:
        nodes = -(-nodes // partitions_per_task)
        moved = stored(partials.withColumn("parent", F.pmod("node", F.lit(nodes))).groupBy("parent")
                       .applyInPandas(_combine(shards), "node long, slot int, parent long, parent_slot int"), "combined")
        up = F.col("parent").alias("node"), F.col("parent_slot").alias("slot")
        places = places.join(moved, ["node", "slot"]).select("text_key", *up)
        partials = stored(partials.join(moved, ["node", "slot"]).select(*up, "bytes")
                          .groupBy("node", "slot").agg(F.sum("bytes").alias("bytes")), "partials")
    placed = stored(rows.join(places.select("text_key", F.col("slot").alias("shard")), "text_key").drop("text_key"), "placed")
    numbered = with_running_totals(placed.withColumn("one", F.lit(1).cast("long")),
                                   ["shard", "doc_id", "text_crc32", "size"], {"before": "one"})
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard").agg(F.count("*").alias("rows"))
              .select("shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first")))
    return numbered.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        (F.col("before") - F.col("first")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
