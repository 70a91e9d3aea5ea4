"""Draws of equal rows do not depend on how a large group is expanded."""

from __future__ import annotations

from tarmac.operators import sampling


def test_large_groups_of_equal_rows_draw_alike_in_blocks(spark, monkeypatch):
    table = spark.createDataFrame([("a", None)] * 95 + [("b", 1)] * 10 + [("c", 2), (None, None)], "x string, y int")
    once = sorted(map(str, sampling.with_draw(table, 7).collect()))
    monkeypatch.setattr(sampling, "BLOCK", 10)
    assert sorted(map(str, sampling.with_draw(table, 7).collect())) == once
    assert len(set(once)) == table.count()
