"""Removal of constant and duplicate series, and the reports that explain it.

Series are compared within one file and one pruning group (the component).
A numeric series that is all 0 or all 1 is constant.  Two non-constant series
are duplicates when they have the same type and the same values: as a
multiset by default (row order ignored), or line by line in positional mode.
Values are compared through hash sums computed in the profiling pass, so no
series is ever collected.  Groups of one series, files with at most one series
and files without data lines are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resultflow.sources.folder import ResultFolder

MULTISET = "multiset"
POSITIONAL = "positional"


def profile_of(folder: ResultFolder, match: str = MULTISET) -> DataFrame:
    """The folder's series profile with duplicates as ``match`` defines them."""
    if match == MULTISET:
        return folder.series_profile
    if match == POSITIONAL:
        return folder.positional_profile
    raise ValueError(f"match must be '{MULTISET}' or '{POSITIONAL}', not {match!r}")


def survives(remove_duplicates: Column | bool, remove_zeros: Column | bool) -> Column:
    """Whether a series of the profile survives under the two flags."""
    rd = F.lit(remove_duplicates) if isinstance(remove_duplicates, bool) else remove_duplicates
    rz = F.lit(remove_zeros) if isinstance(remove_zeros, bool) else remove_zeros
    dup = F.col("duplicate_of")
    untouched = (F.col("n_series") <= 1) | (F.col("data_lines") == 0) | (~rd & ~rz) | (F.col("group_size") == 1)
    constant = F.col("is_zero") | F.col("is_one")
    return untouched | F.when(constant, ~rz).otherwise(~rd | dup.isNull())


def kept_series(profile: DataFrame, remove_duplicates: bool = True, remove_zeros: bool = True) -> DataFrame:
    return profile.where(survives(remove_duplicates, remove_zeros))


def constant_series(profile: DataFrame) -> DataFrame:
    return profile.select(
        "file_id", "pos", "value_type", F.col("data_lines").cast("bigint").alias("n_lines"), "is_zero", "is_one"
    )


def dedup_series(profile: DataFrame) -> DataFrame:
    """Eligible series with the leftmost series they duplicate (null when kept)."""
    return profile.where(F.col("eligible")).select(
        "file_id", "pos", "duplicate_of"
    )


def signature_groups(profile: DataFrame) -> DataFrame:
    """Classes of two or more non-constant series with equal values regardless of row order."""
    candidates = profile.where(~F.col("is_zero") & ~F.col("is_one"))
    return (
        candidates.groupBy("file_id", "grp", "value_type", "missing", "signature")
        .agg(F.array_sort(F.collect_list("pos")).alias("members"))
        .where(F.size("members") >= 2)
        .select("file_id", "grp", "value_type", "members")
    )


def prune_series(profile: DataFrame) -> DataFrame:
    """Surviving series under each of the four flag settings."""
    settings = F.array(*[
        F.struct(F.lit(rd).alias("remove_duplicates"), F.lit(rz).alias("remove_zeros"))
        for rd in (True, False) for rz in (True, False)
    ])
    combos = profile.withColumn("_s", F.explode(settings)).select(
        "*", F.col("_s.remove_duplicates").alias("remove_duplicates"), F.col("_s.remove_zeros").alias("remove_zeros")
    )
    return combos.where(survives(F.col("remove_duplicates"), F.col("remove_zeros"))).select(
        "file_id", "pos", "remove_duplicates", "remove_zeros"
    )


def prune_report(profile: DataFrame) -> DataFrame:
    """Per series under the default flags: outcome, the series it duplicates, and group and file counts."""
    keep = survives(True, True)
    constant = F.col("is_zero") | F.col("is_one")
    outcome = F.when(keep, F.lit("kept")).when(constant, F.lit("constant")).otherwise(F.lit("duplicate"))
    with_outcome = profile.withColumn("outcome", outcome)
    names = profile.select("file_id", F.col("pos").alias("duplicate_of"), F.col("name").alias("duplicate_name"))
    w_grp = Window.partitionBy("file_id", "grp")
    w_file = Window.partitionBy("file_id")
    return (
        with_outcome.join(names, ["file_id", "duplicate_of"], "left")
        .withColumn("duplicate_of", F.when(F.col("outcome") == "duplicate", F.col("duplicate_name")))
        .withColumn("group_removed", F.sum(F.when(F.col("outcome") != "kept", 1).otherwise(0)).over(w_grp))
        .withColumn("file_remaining", F.sum(F.when(F.col("outcome") == "kept", 1).otherwise(0)).over(w_file))
        .select(
            "file_id", "pos", "name", "grp", "outcome", "duplicate_of",
            F.col("group_size").cast("bigint").alias("group_found"),
            F.col("group_removed").cast("bigint"), F.col("file_remaining").cast("bigint"),
        )
    )
