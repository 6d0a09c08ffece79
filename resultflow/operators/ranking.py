"""Positions and running totals computed without one global window.

Each helper splits rows into buckets, counts the buckets (a small frame),
turns the counts into offsets, and numbers rows inside their bucket only.  The
largest window partition is one bucket, never a whole key or table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES_PER_BUCKET = 4096


def rank_in_sequence(df: DataFrame, group: str, order: str, bucket_size: int = LINES_PER_BUCKET) -> DataFrame:
    """Add ``seq`` = 1-based position of each row in ``order`` within ``group``.

    ``order`` must be an integer column with distinct values per group (such as
    a line number).  Rows are bucketed by ``order div bucket_size``; bucket
    counts give offsets, so no window spans more than one bucket.
    """
    b = F.floor(F.col(order) / F.lit(bucket_size)).cast("bigint")
    with_bucket = df.withColumn("_bucket", b)
    counts = with_bucket.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_in = Window.partitionBy(group, "_bucket").orderBy(order)
    return (
        with_bucket.join(offsets, [group, "_bucket"])
        .withColumn("seq", F.col("_offset") + F.row_number().over(w_in))
        .drop("_bucket", "_offset")
    )


def previous_non_null(df: DataFrame, group: str, order: str, value: str, out: str,
                      bucket_size: int = LINES_PER_BUCKET) -> DataFrame:
    """Add ``out`` = the last non-null ``value`` before each row in ``order`` within ``group``."""
    b = F.floor(F.col(order) / F.lit(bucket_size)).cast("bigint")
    with_bucket = df.withColumn("_bucket", b)
    w_in = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_bucket.withColumn("_prev_in", F.last(value, ignorenulls=True).over(w_in))
    last_per_bucket = (
        with_bucket.where(F.col(value).isNotNull())
        .groupBy(group, "_bucket")
        .agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    )
    w_b = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # every bucket, also one without non-null values, takes the last value of earlier buckets
    buckets = with_bucket.select(group, "_bucket").distinct()
    carry_all = (
        buckets.join(last_per_bucket, [group, "_bucket"], "left")
        .withColumn("_carry_all", F.last("_last", ignorenulls=True).over(w_b))
        .select(group, "_bucket", "_carry_all")
    )
    return (
        local.join(carry_all, [group, "_bucket"], "left")
        .withColumn(out, F.coalesce(F.col("_prev_in"), F.col("_carry_all")))
        .drop("_bucket", "_prev_in", "_carry_all")
    )


def keyed_offsets(df: DataFrame, key_cols: list[str], size: Column, n_buckets: int) -> DataFrame:
    """Add ``offset`` = sum of ``size`` over rows before this one in a fixed total order.

    The order is (hash bucket of the key, key); the same rows always receive the
    same offsets.  Used to hand out id ranges without a global window.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(n_buckets))
    with_bucket = df.withColumn("_bucket", bucket).withColumn("_size", size.cast("bigint"))
    totals = with_bucket.groupBy("_bucket").agg(F.sum("_size").alias("_total"))
    w_b = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_base", F.coalesce(F.sum("_total").over(w_b), F.lit(0))).drop("_total")
    w_in = Window.partitionBy("_bucket").orderBy(*key_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_bucket.join(F.broadcast(offsets), "_bucket")
        .withColumn("offset", F.col("_base") + F.coalesce(F.sum("_size").over(w_in), F.lit(0)))
        .drop("_bucket", "_size", "_base")
    )


def ordered_running_total(df: DataFrame, partition_cols: list[str], order_cols: list[Column], value: Column,
                          out: str, n_ranges: int) -> DataFrame:
    """Add ``out`` = running sum of ``value`` within ``partition_cols`` in ``order_cols`` order.

    ``order_cols`` must order rows of a partition without ties.  Rows are
    range-partitioned on (partition, order) and checkpointed so that range
    boundaries stay fixed; each range adds the totals of the ranges before it
    to a running sum over its own rows.  A key with very many rows spreads
    over several ranges instead of one task.
    """
    ranged = (
        df.withColumn("_v", value)
        .repartitionByRange(n_ranges, *[F.col(c) for c in partition_cols], *order_cols)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(*partition_cols, "_range").agg(F.sum("_v").alias("_t"))
    w_r = Window.partitionBy(*partition_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_base", F.coalesce(F.sum("_t").over(w_r), F.lit(0))).drop("_t")
    w_in = Window.partitionBy(*partition_cols, "_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(offsets, [*partition_cols, "_range"])
        .withColumn(out, (F.col("_base") + F.sum("_v").over(w_in)).cast("bigint"))
        .drop("_range", "_base", "_v")
    )
