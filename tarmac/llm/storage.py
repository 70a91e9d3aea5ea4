"""Intermediate tables, written to the shared folder so that a lost executor costs no rework; schemas and
batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarmac.session import fresh_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared folder and read it back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the columns that ``more`` declares."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def small(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of ``rows``, so that few texts are held as Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
