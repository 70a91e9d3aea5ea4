"""Joins against tables derived from data of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tarmac.session import fresh_dir


def join_dimension(facts: DataFrame, dimension: DataFrame, on: list[str] | str,
                   how: str = "inner") -> DataFrame:
    """Join a large fact table to a table that is usually an aggregate.

    The aggregate is written to the shared folder and read back, so it is computed once and Spark knows its
    size: it broadcasts it below ``spark.sql.autoBroadcastJoinThreshold``; beyond that it shuffles both sides
    and splits skewed keys.
    """
    spark, path = dimension.sparkSession, fresh_dir(dimension.sparkSession, "lookup")
    dimension.write.parquet(path)
    return facts.join(spark.read.schema(dimension.schema).parquet(path), on, how)
