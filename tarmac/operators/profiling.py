"""Exploratory statistics over flights, to guide variable selection and cleaning.

Per-column statistics unpivot the columns into (column, value) pairs and aggregate
those pairs once: repeated values (most flags, codes and times) collapse in the
map-side partial aggregation, so the shuffle carries distinct values, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numbers import plain_long
from tarmac.operators.bookings import pearson
from tarmac.sources.tables import FLIGHT_COLUMNS

# Categorical flight features, in report order.
CATEGORICAL_FEATURES = ["Month", "DayOfWeek", "UniqueCarrier", "dep_part", "arr_part",
                        "distance_band", "origin_class"]
# Numeric variables correlated with arrival delay.
NUMERIC_FEATURES = ["DepDelay", "TaxiOut", "Distance", "CRSDepTime", "CRSArrTime"]


def column_profile(raw: DataFrame, columns: list[str] = FLIGHT_COLUMNS) -> DataFrame:
    """Per raw column: rows, nulls, 'NA' texts, distinct texts and the plain-integer range."""
    present = [c for c in columns if c in raw.columns]
    values = (raw.select([F.col(c).cast("string").alias(c) for c in present])
              .unpivot([], present, "column", "value")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    as_int = plain_long("value")
    return values.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value") == "NA", F.col("n")).otherwise(0)).alias("na_text"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(as_int.isNotNull(), F.col("n")).otherwise(0)).alias("integer_like"),
        F.min(as_int).alias("min_int"), F.max(as_int).alias("max_int"))


def delay_by_category(features: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical feature value: flights, mean and sample deviation of arrival delay."""
    wide = features.select("ArrDelay", *[F.col(c).cast("string").alias(c) for c in columns])
    long = wide.unpivot(["ArrDelay"], columns, "column", "value")
    delay = F.col("ArrDelay").cast("double")
    return long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("flights"), F.avg(delay).alias("mean_arr_delay"),
        F.stddev_samp(delay).alias("stddev_arr_delay"))


def delay_correlations(clean: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Pearson correlation of arrival delay with each numeric variable, from one pass."""
    stats = clean.agg(F.count(F.lit(1)).alias("n"),
                      *[pearson(c, "ArrDelay").alias(c) for c in columns])
    return stats.select("n", *columns).unpivot(["n"], columns, "feature", "r").select(
        "feature", "n", "r")


def delay_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per carrier: exact flight count and approximate 50th, 90th and 99th delay percentiles."""
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    stats = clean.groupBy("UniqueCarrier").agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
    return stats.select("UniqueCarrier", "flights", *[F.col("q")[i].cast("int").alias(name)
                                                      for i, name in enumerate(["p50", "p90", "p99"])])


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """n, RMSE, MSE, MAE and R² from one aggregation; R² is null when all labels are equal."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                       F.sum(F.abs(err)).alias("sae"), F.var_pop(y).alias("var_y"),
                       (F.min(y) < F.max(y)).alias("varies"))
    mse = F.try_divide(F.col("sse"), F.col("n"))
    return stats.select(
        "n", F.sqrt(mse).alias("rmse"), mse.alias("mse"),
        F.try_divide(F.col("sae"), F.col("n")).alias("mae"),
        F.when(F.col("varies"), 1 - F.try_divide(F.col("sse"), F.col("var_y") * F.col("n")))
        .alias("r2"))


def baseline_metrics(features: DataFrame) -> DataFrame:
    """Error of the rule of thumb ArrDelay ≈ DepDelay + TaxiOut − 15 over feature rows."""
    rule = F.col("DepDelay").cast("double") + F.col("TaxiOut").cast("double") - F.lit(15.0)
    scored = features.select(F.col("ArrDelay").alias("label"), rule.alias("prediction"))
    return regression_metrics(scored)


def delay_by_class_and_part(features: DataFrame) -> DataFrame:
    """Per origin size class and departure day part: flights and mean arrival delay."""
    return features.groupBy("origin_class", "dep_part").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.col("ArrDelay").cast("double")).alias("mean_arr_delay"))
