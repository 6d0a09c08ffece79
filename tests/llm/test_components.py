"""Connected groups of linked ids."""

from __future__ import annotations

import itertools

from resultflow.llm import components


def test_a_dense_group_is_settled_before_the_first_turn(spark, monkeypatch):
    left = []
    settled = components._settled
    monkeypatch.setattr(components, "_settled", lambda links: left.append(links.count()) or settled(links))
    dense = list(itertools.combinations(range(100, 140), 2))
    chain = [(i + 1, i) for i in range(1, 30)]
    links = spark.createDataFrame(dense + chain + [(7, 7), (None, 5), (200, 201)], "a long, b long")
    got = {r["id"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 140)} | {i: 1 for i in range(1, 31)} | {200: 200, 201: 200}
    assert left[0] <= len(chain)
