"""Spark jobs that turn folders of scenario result files into an analysis-ready store.

An optimisation model writes, per scenario, wide time-series files
(``<Duration>_<Scenario>_..._results_rollinghorizon.csv``) and indicator plan
files (``..._results_PLAN.csv``).  This package reads such folders as
DataFrames, reshapes the series into long rows, removes constant and duplicate
series, and loads a three-table star schema (scenario, readings, indicators)
incrementally, skipping or replacing scenarios that are already loaded.
"""

DEFAULT_START = "2019-01-01 00:00:00"
