"""Connected components of a graph given as links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has the columns ``a`` and ``b``.  Returns ``id, component``, one row
    per id that occurs in a link.  First every id moves to the smallest of its neighbours
    and takes its links along, and those that become the same are kept once: of a group with very many
    links little is left.  The rest is settled in turns.
    """
    once = stored(links.where("a is not null and b is not null and a <> b")
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    nearest = stored(once.select(F.col("a").alias("id"), F.col("a").alias("near")).union(once.select("b", "a"))
                     .groupBy("id").agg(F.min("near").alias("near")), "nearest")
    moved = once
    for end in ("a", "b"):
        moved = moved.join(nearest.select(F.col("id").alias(end), F.col("near").alias(f"{end}_near")), end)
    settled = _settled(moved.select(F.col("a_near").alias("a"), F.col("b_near").alias("b")).where("a <> b").distinct())
    return nearest.join(settled.select(F.col("id").alias("near"), "component"), "near", "left").select(
        "id", F.coalesce("component", "near").alias("component"))


def _settled(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id of distinct links between different ids.

    Each turn gives every id the smallest label
    among its neighbours and then follows labels of labels, so long chains
    shrink by a growing factor; it ends when a turn changes nothing.  Minima are
    combined before the shuffle, so an id with very many links stays cheap.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id"))
                    .agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = (labels.join(near, "id")
                 .select("id", F.col("component").alias("old"), F.least("component", "near").alias("label")))
        ahead = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        moved = stored(lower.join(ahead, "label", "left")
                       .select("id", F.coalesce(F.least("label", "next"), "label").alias("component"), "old"), "labels")
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
