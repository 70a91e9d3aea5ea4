"""Forecast of cancelled bookings from what is known when a booking is made.

A logistic regression over categories only: numbers are cut into evenly filled buckets first, so that any shape
of dependence can be learnt and a missing number is just one more value.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import booking_date
from tarmac.operators.partitioning import held, spread_over_slots
from tarmac.operators.quantile_buckets import bucket, learn_edges

CATEGORIES = ["hotel", "arrival_date_month", "meal", "country", "market_segment", "distribution_channel",
              "reserved_room_type", "deposit_type", "customer_type", "agent", "company"]
# Numbers and how many buckets to cut each into.
NUMBERS = {"lead_time": 12, "stays_in_weekend_nights": 4, "stays_in_week_nights": 6, "nights": 8, "guests": 4, "adr": 8,
           "is_repeated_guest": 2, "previous_cancellations": 3, "previous_bookings_not_canceled": 3,
           "required_car_parking_spaces": 2, "total_of_special_requests": 4}
RARE = 1 / 200  # values of a smaller share of the learned rows are not told apart, so a column has at most 200
PENALTY = 0.005
PASSES = 30  # over the learned rows
SURE = 1e-6  # no forecast is nearer to 0 or 1


def cancellation_probability(learned: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with ``probability``, that a booking is cancelled, as learnt from ``learned``.

    Both have the columns in CATEGORIES and NUMBERS, and ``learned`` has ``is_canceled`` (0 or 1). Missing, rare and
    unseen values of a category share one place in the model, so every booking gets a forecast. Where the
    learned bookings all ended alike, or there are none, it is (cancelled + 1) / (all + 2) for each.
    """
    numbers = learned.select([F.col(c).cast("double").alias(c) for c in NUMBERS])
    edges = {r["feature"]: r["edges"] for r in learn_edges(numbers, NUMBERS).collect()}
    cut = {c: F.when(F.col(c).isNotNull(), bucket(F.lit(edges.get(c, [])).cast("array<double>"), c)) for c in NUMBERS}
    values = {c: F.col(c) for c in CATEGORIES} | cut
    # One term for each value; the first, which all bookings share, stands for having no frequent value.
    terms = F.array_compact(F.array(F.lit("booking"), *(F.concat(F.lit(f"{c}="), v.cast("string"))
                                                        for c, v in values.items())))

    labelled = learned.select(terms.alias("terms"), F.col("is_canceled").cast("double").alias("label"))
    with held(spread_over_slots(labelled)) as rows:
        total, cancelled = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        if cancelled in (0, total):
            return asked.withColumn("probability", F.lit((cancelled + 1) / (total + 2)))
        model = Pipeline(stages=[
            CountVectorizer(inputCol="terms", outputCol="features", minDF=RARE, binary=True),
            LogisticRegression(probabilityCol="both", regParam=PENALTY, standardization=False, maxIter=PASSES)]).fit(rows)
    scored = model.transform(asked.select(F.struct("*").alias("row"), terms.alias("terms")))
    chance = F.greatest(F.least(vector_to_array("both")[1], F.lit(1 - SURE)), F.lit(SURE))
    return scored.select("row.*", chance.alias("probability"))


def cancellation_forecast(bookings: DataFrame, cutoff: str) -> DataFrame:
    """Bookings, cancellations and expected cancellations per hotel and month of arrival from ``cutoff`` on.

    ``bookings`` are cleaned ones with all raw columns, ``guests`` and ``nights``. The model learns from arrivals
    before ``cutoff``. ``log_loss`` is the mean of -ln(probability given to what happened). Bookings without a
    real arrival date, or neither cancelled nor not, are left out.
    """
    arrival = booking_date("arrival_date_year", "arrival_date_month", "arrival_date_day_of_month")
    dated = (bookings.filter("is_canceled IN (0, 1)").withColumn("arrival", arrival)
             .withColumn("arrival_date_month", F.month("arrival")))  # its name may be written in several ways
    first = F.lit(cutoff).cast("date")
    scored = cancellation_probability(dated.filter(F.col("arrival") < first), dated.filter(F.col("arrival") >= first))
    happened = F.when(F.col("is_canceled") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return scored.groupBy("hotel", F.trunc("arrival", "month").alias("month")).agg(
        F.count("*").alias("bookings"), F.sum(F.col("is_canceled").cast("long")).alias("cancelled"),
        F.sum("probability").alias("expected_cancelled"), F.mean(-F.ln(happened)).alias("log_loss"))
