"""Naming a result and querying it in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
