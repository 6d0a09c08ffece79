"""Parsing of series names, plan models and result-file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A series name is Component_Zone.Parameter; the zone may hold '_' and the parameter '.'.
SERIES_NAME_PATTERN = r"^([^_]+)_([^.]+)\.(.+)$"

TIMESERIES_SUFFIX = "_results_rollinghorizon.csv"
PLAN_SUFFIX = "_results_PLAN.csv"

# Zone given to a plan model that names no zone.
DEFAULT_ZONE = "Central"
# Text stored for a name part or label that is missing.
MISSING_LABEL = "nan"


def series_name_parts(name: Column) -> tuple[Column, Column, Column]:
    """Component, zone and parameter of a series name; all three null when it does not match."""
    parts = []
    for group in (1, 2, 3):
        parts.append(F.nullif(F.regexp_extract(name, SERIES_NAME_PATTERN, group), F.lit("")))
    matched = name.rlike(SERIES_NAME_PATTERN)
    return tuple(F.when(matched, p) for p in parts)


def pruning_group(name: Column) -> Column:
    """The component a series is compared within when pruning.

    The text before the first '_' when the name holds both '_' and '.' and the
    first '_' comes before the first '.'; otherwise the whole name.
    """
    underscore = F.instr(name, "_")
    dot = F.instr(name, ".")
    has_component = (underscore > 0) & (dot > 0) & (underscore < dot)
    return F.when(has_component, F.substring_index(name, "_", 1)).otherwise(name)


def split_model(model: Column) -> tuple[Column, Column]:
    """Component and zone of a plan model such as ``Tank_North_2``.

    The model is trimmed of surrounding white space (any Unicode space); a
    missing model reads as 'nan'.  It splits at the first '_'; without one the
    zone is 'Central'.
    """
    text = F.regexp_replace(F.coalesce(model, F.lit(MISSING_LABEL)), r"(?U)^\s+|\s+$", "")
    underscore = F.instr(text, "_")
    component = F.when(underscore > 0, F.substring_index(text, "_", 1)).otherwise(text)
    zone = F.when(underscore > 0, text.substr(underscore + 1, F.length(text))).otherwise(F.lit(DEFAULT_ZONE))
    return component, zone


def file_kind(name: Column) -> Column:
    """'timeseries', 'plan' or 'unknown', from the case-sensitive suffix of a file name."""
    return (
        F.when(name.endswith(TIMESERIES_SUFFIX), F.lit("timeseries"))
        .when(name.endswith(PLAN_SUFFIX), F.lit("plan"))
        .otherwise(F.lit("unknown"))
    )


def scenario_key(name: Column, kind: Column) -> tuple[Column, Column]:
    """(duration, scenario) from a file name.

    The known suffix is removed and the rest split on '_': the first token is
    the duration, the second the scenario ('Unknown' when there is none).  Later
    tokens are ignored, so re-exports such as ``1y_base_v2`` share ``(1y, base)``.
    """
    ts_len = len(TIMESERIES_SUFFIX)
    plan_len = len(PLAN_SUFFIX)
    base = (
        F.when(kind == "timeseries", name.substr(F.lit(1), F.length(name) - ts_len))
        .when(kind == "plan", name.substr(F.lit(1), F.length(name) - plan_len))
        .otherwise(name)
    )
    tokens = F.split(base, "_", -1)
    duration = F.coalesce(F.get(tokens, 0), F.lit(""))
    scenario = F.when(F.size(tokens) >= 2, F.get(tokens, 1)).otherwise(F.lit("Unknown"))
    return duration, scenario
