"""Partitioning of intermediate data that is scanned many times or costly per row."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


def spread_over_slots(df: DataFrame) -> DataFrame:
    """Spread rows over at least the session's default parallelism, ahead of a persist.

    Model fitting and tuning scan the same persisted rows once per pass. When the
    input has fewer partitions than there are task slots (a few large files), every
    such pass would run on only a few cores; one round-robin shuffle of the narrow
    feature rows before persisting lets all of them use every slot. Use it only on
    rows that are persisted: otherwise each pass would repeat the shuffle. Rows that
    come out of a shuffle are spread already, and counting their partitions here would
    run that shuffle an extra time. Inputs
    already split finer are left as they are, so on a cluster reading many files
    this adds nothing.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` persisted for several scans; released at the end."""
    rows = df.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
