"""Rows held for several scans are computed once."""

from __future__ import annotations

from tarmac.operators.partitioning import held


def test_held_rows_are_shuffled_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    with held(spark.range(1000).mapInArrow(counted, "id long").groupBy("id").count()) as rows:
        assert rows.count() == rows.distinct().count() == 1000
    assert read.value == 1000
