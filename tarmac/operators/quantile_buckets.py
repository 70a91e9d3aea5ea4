"""Evenly filled buckets: edges learnt from one table, saved, and applied to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def learn_edges(values: DataFrame, buckets: dict[str, int]) -> DataFrame:
    """``feature`` and ``edges`` that cut each feature's values into parts of equal size.

    ``values`` has a column per key of ``buckets``. With n values in order, edge i of b - 1 is the value at
    place ceil(i n / b). Equal edges count once and the smallest value is no edge, so no bucket stays empty.
    Values are counted before they are put in order; nulls do not count.
    """
    counted = (values.select(list(buckets)).unpivot([], list(buckets), "feature", "value")
               .filter("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias("n")))
    wanted = F.create_map(*(F.lit(x) for pair in buckets.items() for x in pair))[F.col("feature")]
    whole, so_far = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("value")
    placed = counted.select("feature", "value", wanted.alias("b"), F.sum("n").over(whole).alias("total"),
                            F.min("value").over(whole).alias("lowest"), F.sum("n").over(so_far).alias("last"), "n")

    def ends_here(i):  # place ceil(i total / b) lies among this value's rows
        place = F.floor((i * F.col("total") + F.col("b") - 1) / F.col("b"))
        return (i < F.col("b")) & place.between(F.col("last") - F.col("n") + 1, F.col("last"))

    edge = F.when((F.col("value") > F.col("lowest")) & F.exists(F.sequence(F.lit(1), "b"), ends_here), F.col("value"))
    return placed.groupBy("feature").agg(F.sort_array(F.collect_list(edge)).alias("edges"))


def bucket(edges: Column | str, value: Column | str) -> Column:
    """The number of edges not above the value: 0 below the first edge."""
    value = F.col(value) if isinstance(value, str) else value
    return F.size(F.filter(edges, lambda edge: edge <= value))
