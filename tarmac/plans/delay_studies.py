"""Studies of what predicts arrival delay: other models, other features, and how well a model lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numbers import lenient_int
from tarmac.operators import aircraft as A
from tarmac.operators import flights as FL
from tarmac.operators.encoding import BLOCK_ORDER, CATEGORY_COLUMNS, NUMERIC_INPUTS
from tarmac.operators.partitioning import held, spread_over_slots
from tarmac.operators.products import feature_products, fit_linear
from tarmac.operators.quantile_buckets import bucket, learn_edges
from tarmac.operators.relevance import feature_relevance as relevance
from tarmac.operators.sampling import split_nested
from tarmac.operators.trees import tree_errors
from tarmac.session import fresh_dir
from tarmac.sources import tables
from tarmac.sources.sinks import write_table

BLOCKS = BLOCK_ORDER["lenient"]
BUCKETS = {"CRSDepTime": 4, "CRSArrTime": 4, "Distance": 3}
RELEVANT = ["Year", "Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "Origin", "Dest", "dep_part", "arr_part",
            "distance_band", "origin_class"]
FIRST_MONTHS = 12  # learnt from before the first month is tested


def delay_by_aircraft_type(spark: SparkSession, folder: str) -> DataFrame:
    """Flights and mean arrival delay per aircraft type, by the latest registration of each tail number."""
    clean = FL.clean_flights_lenient(tables.flights(spark, folder), ["TailNum"])
    return A.delay_by_aircraft_type(clean, tables.aircraft(spark, folder))


def previous_flight_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean flight with the arrival delay of the same aircraft's previous flight."""
    clean = FL.clean_flights_lenient(tables.flights(spark, folder), ["Year", "DayofMonth", "TailNum"])
    return A.with_previous_delay(clean).select("flight_date", "CRSDepTime", "TailNum", "UniqueCarrier", "Origin",
                                               "ArrDelay", "prev_arr_delay", "days_between")


def tree_delay_models(spark: SparkSession, folder: str, trees: int = 20, depth: int = 5) -> DataFrame:
    """Held-out error of a regression tree and a random forest on the lenient features."""
    clean = FL.clean_flights_lenient(tables.flights(spark, folder))
    with held(spread_over_slots(split_nested(FL.flight_features_lenient(clean)))) as split:
        found = tree_errors(split.filter("split = 'train'"), split.filter("split = 'test'"), trees, depth)
    return spark.createDataFrame(found, "family string, test_rows long, rmse double, r2 double")


def walk_forward_delay_error(spark: SparkSession, folder: str) -> DataFrame:
    """For each month after the first year: the error of a model learnt from all earlier months.

    One scan sums the feature products of each month; a model's rows are the sum of the months before.
    """
    clean = FL.clean_flights_lenient(tables.flights(spark, folder), ["Year"])
    year, month = lenient_int("Year"), lenient_int("Month")
    features = (FL.flight_features_lenient(clean, also=["Year"])
                .filter(year.between(1, 9999) & month.between(1, 12)).withColumn("at", 12 * year + month - 1))
    with held(spread_over_slots(features)) as rows:
        parts = feature_products(rows, "at", NUMERIC_INPUTS, CATEGORY_COLUMNS)
    months = {int(at): products for at, products in parts.items()}
    found, earlier = [], None
    for at in sorted(months):
        if earlier is not None and at >= min(months) + FIRST_MONTHS:
            m = fit_linear(earlier, "ridge", BLOCKS).metrics(months[at])
            found.append((f"{at // 12:04}-{at % 12 + 1:02}-01", earlier.rows, m["n"], m["rmse"], m["r2"]))
        earlier = months[at] if earlier is None else earlier + months[at]
    table = spark.createDataFrame(found, "month string, train_rows long, test_rows long, rmse double, r2 double")
    return table.withColumn("month", F.to_date("month"))


def delay_feature_gain(spark: SparkSession, folder: str) -> DataFrame:
    """How far the aircraft's previous delay and its type lower the held-out error of the delay model."""
    of_flight = ["Year", "DayofMonth", "CRSDepTime", "TailNum"]
    clean = FL.clean_flights_lenient(tables.flights(spark, folder), ["Year", "DayofMonth", "TailNum"])
    classes = FL.origin_size_classes(FL.clean_flights_lenient(tables.flights(spark, folder)))
    # Features come first: they are smaller than the columns behind them, and the join moves every flight.
    base_features = FL.flight_features_lenient(clean, classes=classes, also=of_flight)
    known = A.with_previous_delay(base_features, A.latest_types(tables.aircraft(spark, folder)))
    previous, kind = ["prev_arr_delay", "no_previous"], ["aircraft_type"]
    features = known.withColumns({"no_previous": F.col("prev_arr_delay").isNull().cast("int"),
                                  "prev_arr_delay": F.coalesce("prev_arr_delay", F.lit(0)),
                                  "aircraft_type": F.coalesce("aircraft_type", F.lit(""))}).select(
        *FL.LENIENT_FEATURE_COLUMNS, *previous, *kind)
    with held(split_nested(features)) as split:
        parts = feature_products(split, "split", NUMERIC_INPUTS + previous, CATEGORY_COLUMNS + kind)
    found, base = [], None
    for name, numeric, blocks in [("base", [], []), ("previous_flight", previous, []), ("aircraft_type", [], kind),
                                  ("both", previous, kind)]:
        model = fit_linear(parts["train"], "ridge", BLOCKS + blocks, numeric=NUMERIC_INPUTS + numeric)
        m = model.metrics(parts["test"])
        base = m["rmse"] if base is None else base
        found.append((name, m["n"], m["rmse"], m["r2"], base - m["rmse"]))
    return spark.createDataFrame(
        found, "feature_set string, test_rows long, rmse double, r2 double, rmse_gain double")


def equal_frequency_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Evenly filled time and distance buckets, learnt from earlier years and applied to the latest year."""
    clean = (FL.clean_flights_lenient(tables.flights(spark, folder), ["Year"])
             .withColumn("Year", lenient_int("Year")).filter("Year IS NOT NULL"))
    latest = clean.agg(F.max("Year")).first()[0]
    is_latest = F.col("Year") == F.lit(latest).cast("int")
    edges = write_table(learn_edges(clean.filter(~is_latest), BUCKETS), fresh_dir(spark, "bucket_edges"))
    rows = clean.select("ArrDelay", is_latest.alias("latest"), *BUCKETS).unpivot(
        ["ArrDelay", "latest"], list(BUCKETS), "feature", "value")
    counted = (rows.join(F.broadcast(edges), "feature").groupBy("feature", "edges", bucket("edges", "value").alias("bucket"))
               .agg(F.count_if(~F.col("latest")).alias("learned_rows"), F.count_if("latest").alias("applied_rows"),
                    F.avg(F.when(F.col("latest"), F.col("ArrDelay"))).alias("mean_arr_delay")))
    return counted.select("feature", "bucket", F.get("edges", F.col("bucket") - 1).alias("lower"),
                          F.get("edges", F.col("bucket")).alias("upper"), "learned_rows", "applied_rows",
                          "mean_arr_delay")


def feature_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each flight feature, alone and with another, tells about the arrival delay."""
    also = ["Year", "DayofMonth", "Dest"]
    clean = FL.clean_flights_lenient(tables.flights(spark, folder), also)
    classes = FL.origin_size_classes(clean)
    return relevance(FL.flight_features_lenient(clean, classes=classes, also=[*also, "Origin"]), RELEVANT)
