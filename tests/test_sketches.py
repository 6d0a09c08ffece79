"""Approximate reports stay within their stated error of exact answers computed by DuckDB."""

from __future__ import annotations

import pytest

from compare import duckdb_result
from resultflow import jobs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_estimates_are_close(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = duckdb_result(folder, """
        SELECT scenario_id, count(*) AS readings,
               count(DISTINCT (coalesce(component, '\x01'), coalesce(zone, '\x01'), coalesce(parameter, '\x01'))) AS series,
               count(DISTINCT time) AS times
        FROM store_readings GROUP BY scenario_id""").set_index("scenario_id")
    got = jobs.approx_distinct_series(spark, folder).collect()
    assert {r.scenario_id for r in got} == set(exact.index)
    for r in got:
        e = exact.loc[r.scenario_id]
        assert r.readings == e.readings
        # HyperLogLog++ at 1% relative standard deviation: allow five of them
        assert abs(r.series_est - e.series) <= max(1, 0.05 * e.series)
        assert abs(r.times_est - e.times) <= max(1, 0.05 * e.times)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantiles_are_within_rank_error(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    values = duckdb_result(folder, """
        SELECT scenario_id, component, zone, parameter, list(value ORDER BY value) AS vs
        FROM store_readings WHERE value IS NOT NULL GROUP BY ALL""")
    exact = {(r.scenario_id, r.component, r.zone, r.parameter): list(r.vs) for r in values.itertuples()}
    got = jobs.approx_series_quantiles(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        vs = exact[(r.scenario_id, r.component, r.zone, r.parameter)]
        n = len(vs)
        assert r.readings == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # the estimate's rank lies within 1/accuracy of n (plus one step) of the wanted rank
            lo = sum(1 for v in vs if v < est)
            hi = sum(1 for v in vs if v <= est)
            want = q * n
            slack = n / 10_000 + 1
            assert lo - slack <= want <= hi + slack, (q, est)
